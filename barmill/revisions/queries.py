"""Predefined queries that revise stored bars and reports, using copies in a work directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.revisions.archive import (
    build_incremental_report,
    get_latest_loaded_rows,
    summarize_loads,
    backfill_missing_changes,
)
from barmill.revisions.corrections import (
    BarStore,
    get_latest_versions,
    compute_restatement,
)
from barmill.revisions.maintained import MaterializedReport
from barmill.schema import REPORT_COLUMNS
from barmill.sinks.files import read_files
from barmill.sinks.warehouse import working_copy
from barmill.sources.tables import read_bars, read_table
from barmill.storage import create_work_folder


def bars_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent or revised bars, keeping the latest version of each."""
    return get_latest_versions(read_bars(spark, data_dir))


def apply_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge amendments and cancellations into the stored bars as updates, inserts and deletes."""
    store = BarStore(spark, create_work_folder(spark, "bars"))
    store.create(read_bars(spark, data_dir))
    store.correct(read_table(spark, data_dir, "bar_corrections"))
    return store.read()


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report rows that change once corrections are applied."""
    return compute_restatement(
        read_bars(spark, data_dir), read_table(spark, data_dir, "bar_corrections")
    )


def report_upsert_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from bars received by their trade date, then upsert late-arriving bars."""
    bars = read_bars(spark, data_dir)
    is_late = as_date("arrived_at").cast("string") > F.col("trade_date")
    on_time_batch_id, late_batch_id = 0, 1
    report = MaterializedReport(spark, create_work_folder(spark, "report"))
    report.add_bars(bars.filter(~is_late), on_time_batch_id)
    report.add_bars(bars.filter(is_late), late_batch_id)
    merge_action = (
        F.when(F.col("inserted_in") == late_batch_id, "inserted")
        .when(F.col("updated_in") == late_batch_id, "updated")
        .otherwise("unchanged")
    )
    return report.read().select(*REPORT_COLUMNS, merge_action.alias("merge_action"))


def warehouse_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the warehouse table, keeping the latest load per instrument and day."""
    work_dir = create_work_folder(spark, "warehouse")
    with working_copy(
        read_table(spark, data_dir, "report_archive"), f"{work_dir}/loaded"
    ) as table:
        deduplicated_df = get_latest_loaded_rows(table.read())
        table.swap_in(deduplicated_df, f"{work_dir}/cleaned")
    return read_files(spark, f"{work_dir}/cleaned", "parquet", deduplicated_df.schema)


def warehouse_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit warehouse loads for duplicate rows and rows superseded by a later load."""
    return summarize_loads(read_table(spark, data_dir, "report_archive"))


def warehouse_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the percent changes that a one-day lookback left null after days without trades."""
    return backfill_missing_changes(read_table(spark, data_dir, "report_archive"))


def report_continued_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an incremental report from new bars and the warehouse's previous opening prices."""
    archive = read_table(spark, data_dir, "report_archive")
    return build_incremental_report(read_bars(spark, data_dir), archive)
