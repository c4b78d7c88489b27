"""Predefined queries that write files and read the results back.

Each writes to ``output`` or, by default, to a new work directory scoped to the application's
lifetime.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.defaults import FIRST_REPORT_DATE
from barmill.operators.bars import is_complete
from barmill.operators.history import get_latest_rows
from barmill.report.daily import build_report
from barmill.schema import BAR_COLUMNS, DAY_KEY, REPORT_SCHEMA
from barmill.session import use_library_defaults
from barmill.sinks.files import read_files, write_files
from barmill.sinks.partitioned import PartitionedStore
from barmill.sinks.snapshots import SnapshotStore
from barmill.sinks.sorted_export import read_with_positions, write_sorted
from barmill.sources.buckets import filter_dated_objects
from barmill.sources.csv_objects import parse_bars
from barmill.sources.tables import read_bars, read_table
from barmill.storage import create_work_folder


def bars_parquet_compaction(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compact the hourly CSV objects into date-partitioned Parquet and return daily aggregates."""
    objects = filter_dated_objects(read_table(spark, data_dir, "source_files"))
    bars = parse_bars(objects).withColumn(
        "source_day", F.substring("object_key", 1, 10)
    )
    store = PartitionedStore(
        spark, output or create_work_folder(spark, "bars"), ("source_day",)
    )
    with use_library_defaults(spark):
        store.replace_partitions(bars)

    compacted_df = store.read(bars.schema)
    return compacted_df.groupBy("source_day").agg(
        F.count_distinct("object_key").alias("objects"),
        F.count("*").alias("records"),
        F.count_if(is_complete(compacted_df)).alias("complete_records"),
        F.coalesce(F.sum("traded_volume"), F.lit(0)).alias("total_volume"),
        F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"),
    )


def bars_csv_export(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Export all bars and their remarks as round-trippable CSV and read them back."""
    bars = read_bars(spark, data_dir).select(*BAR_COLUMNS, "remark")
    path = output or create_work_folder(spark, "export")
    write_files(bars, path, "csv")
    return read_files(spark, path, "csv", bars.schema)


def report_sorted_export(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    output: str = "",
) -> DataFrame:
    """Export the daily report as CSV files sorted by instrument, then date."""
    path = output or create_work_folder(spark, "export")
    write_sorted(build_report(read_bars(spark, data_dir), first_date), path, DAY_KEY)
    # Keys are never null, so an empty key field represents an empty string.
    return read_with_positions(spark, path, REPORT_SCHEMA).fillna("")


def report_snapshots_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2021, 11, 24, 23, 30),
    output: str = "",
) -> DataFrame:
    """Store each warehouse load as a snapshot and rebuild the point-in-time report at ``as_of``."""
    archive = read_table(spark, data_dir, "report_archive")
    store = SnapshotStore(spark, output or create_work_folder(spark, "snapshots"))
    store.import_loads(archive, "loaded_at")
    snapshots_df = store.read(archive.schema, until=as_of)
    return get_latest_rows(snapshots_df, DAY_KEY, ["loaded_at"]).drop("loaded_at")
