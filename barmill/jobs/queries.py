"""Predefined report job scenarios, each returning the output it wrote to storage.

Scenarios use copies of the ledger and warehouse in a new work folder, so an initial load, backfill
or restart can be tested on real data without modifying the production tables.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.defaults import BUCKET_JOB, BUCKET_RUN_AT, FEEDS_RUN_AT, FIRST_REPORT_DATE
from barmill.jobs.end_of_day import run_end_of_day
from barmill.jobs.fleet import (
    JOB_REPORT_SCHEMA,
    export_job_reports,
    publish_named_reports,
    run_all_jobs,
)
from barmill.jobs.incremental import ReportJob, Target
from barmill.plans.ledger import SHARED_LEDGER_COLUMNS, Ledger
from barmill.schema import CHANGE, DAY_KEY, REPORT_COLUMNS, REPORT_SCHEMA, VOLUME
from barmill.sinks.files import read_files
from barmill.sinks.keyed import KeyedTable
from barmill.sinks.partitioned import PartitionedStore
from barmill.sinks.snapshots import SnapshotStore
from barmill.sinks.warehouse import working_copy
from barmill.sources.tables import read_bars, read_bucket, read_table
from barmill.storage import create_empty_df, create_work_folder

SCHEDULE = (
    datetime(2022, 2, 2, 22, 0),
    datetime(2022, 2, 6, 22, 0),
    datetime(2022, 2, 16, 12, 30),
    BUCKET_RUN_AT,
)

# Treat a column missing from every source object as a delivery gap, which yields an empty report.
_make_job = partial(ReportJob, require_columns=False)


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a run."""


@dataclass(frozen=True)
class _FailAfterPublishTarget:
    """A target that aborts the run after the report is written but before the ledger is updated."""

    target: Target

    def publish(self, report: DataFrame, run_at: datetime) -> str | None:
        self.target.publish(report, run_at)
        raise _SimulatedFailure


def _copy_job_ledger(spark: SparkSession, data_dir: str, work_dir: str) -> Ledger:
    ledger = Ledger(spark, f"{work_dir}/ledger")
    ledger.append(
        read_table(spark, data_dir, "run_ledger").filter(
            F.col("job_name") == BUCKET_JOB
        )
    )
    return ledger


def _copy_shared_ledger(spark: SparkSession, data_dir: str, work_dir: str) -> Ledger:
    ledger = Ledger(spark, f"{work_dir}/ledger", SHARED_LEDGER_COLUMNS)
    ledger.append(read_table(spark, data_dir, "run_ledger"))
    return ledger


def report_job_warehouse_append(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Append the report for pending dates to the warehouse table without updating the ledger."""
    work_dir = create_work_folder(spark, "job")
    ledger = _copy_job_ledger(spark, data_dir, work_dir)
    archive_df = read_table(spark, data_dir, "report_archive")
    with working_copy(archive_df, f"{work_dir}/warehouse") as warehouse:
        job = _make_job(
            read_bucket(spark, data_dir),
            ledger,
            warehouse,
            first_date,
            stamp_column="loaded_at",
            record_dates=False,
        )
        job.run(now)
    return read_files(spark, warehouse.location, "parquet", archive_df.schema)


def report_job_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    now: datetime = BUCKET_RUN_AT,
    key_prefix: str = "reports/main/daily_",
    stamp_format: str = "%Y%m%d_%H%M%S",
    file_format: str = "parquet",
) -> DataFrame:
    """Resume from the ledger, publish a timestamped snapshot and record the processed dates."""
    work_dir = create_work_folder(spark, "job")
    ledger = _copy_job_ledger(spark, data_dir, work_dir)
    snapshots = SnapshotStore(
        spark, f"{work_dir}/output", key_prefix, stamp_format, file_format
    )
    _make_job(read_bucket(spark, data_dir), ledger, snapshots, first_date).run(now)
    return snapshots.read(REPORT_SCHEMA)


def report_job_first_run(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Run the initial full load, create the ledger and return report metrics per recorded date."""
    work_dir = create_work_folder(spark, "job")
    ledger = Ledger(spark, f"{work_dir}/ledger")
    store = PartitionedStore(spark, f"{work_dir}/report")
    _make_job(read_bucket(spark, data_dir), ledger, store, first_date).run(now)

    daily_metrics_df = (
        store.read(REPORT_SCHEMA)
        .groupBy(F.col("trade_date").alias("source_date"))
        .agg(
            F.count("*").alias("report_rows"),
            F.count_if(F.col(CHANGE).isNull()).alias("null_changes"),
            F.sum(VOLUME).alias("total_volume"),
        )
    )
    return ledger.entries().join(daily_metrics_df, "source_date", "left").fillna(0)


def report_job_restart(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Fail between the report and ledger writes, then rerun twice with no loss or duplicates."""
    work_dir = create_work_folder(spark, "job")
    ledger = _copy_job_ledger(spark, data_dir, work_dir)
    store = PartitionedStore(spark, f"{work_dir}/report")
    initial_entries_df = ledger.entries()

    # Jobs hold only settings, so every attempt resumes from the state in storage.
    job = _make_job(read_bucket(spark, data_dir), ledger, store, first_date)
    with suppress(_SimulatedFailure):
        replace(job, target=_FailAfterPublishTarget(store)).run(now)
    job.run(now)
    job.run(now)

    # Small enough to broadcast: at most one row per day from first_date to now.
    new_entry_counts_df = (
        ledger.entries()
        .exceptAll(initial_entries_df)
        .groupBy(F.col("source_date").alias("trade_date"))
        .agg(F.count("*").alias("times_recorded"))
    )
    return (
        store.read(REPORT_SCHEMA)
        .join(F.broadcast(new_entry_counts_df), "trade_date", "left")
        .fillna({"times_recorded": 0})
        .select(*REPORT_COLUMNS, "times_recorded")
    )


def report_job_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    schedule: Sequence[datetime] = SCHEDULE,
) -> DataFrame:
    """Run the job on a schedule as new files arrive, resuming from the ledger each time."""
    work_dir = create_work_folder(spark, "job")
    bucket = read_bucket(spark, data_dir)
    ledger = Ledger(spark, f"{work_dir}/ledger")
    schema = f"run_at timestamp_ntz, {REPORT_SCHEMA}"
    with working_copy(create_empty_df(spark, schema), f"{work_dir}/report") as table:
        for now in schedule:
            _make_job(
                bucket.as_of(now), ledger, table, first_date, stamp_column="run_at"
            ).run(now)
    return read_files(spark, table.location, "parquet", schema)


def report_job_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    initial_run_at: datetime = datetime(2022, 2, 10, 12, 30),
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Backfill from the ledger's earliest gap, overwriting only the reprocessed date partitions."""
    work_dir = create_work_folder(spark, "job")
    bucket = read_bucket(spark, data_dir)
    store = PartitionedStore(spark, f"{work_dir}/report")
    initial_job = _make_job(
        bucket.as_of(initial_run_at),
        Ledger(spark, f"{work_dir}/ledger"),
        store,
        first_date,
        stamp_column="run_at",
    )
    initial_job.publish(initial_run_at)

    ledger = _copy_job_ledger(spark, data_dir, work_dir)
    replace(initial_job, source=bucket.as_of(now), ledger=ledger).run(now)
    return store.read(f"{REPORT_SCHEMA}, run_at timestamp_ntz")


def report_job_late_files(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    initial_run_at: datetime = datetime(2022, 2, 16, 22, 0),
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Run the job, then rerun it from the earliest date with late-arriving files."""
    work_dir = create_work_folder(spark, "job")
    bucket = read_bucket(spark, data_dir)
    store = PartitionedStore(spark, f"{work_dir}/report")
    job = _make_job(
        bucket,
        Ledger(spark, f"{work_dir}/ledger"),
        store,
        first_date,
        stamp_column="run_at",
        candle_store=f"{work_dir}/candles",
        redo_late_days=True,
    )
    for run_at in (initial_run_at, now):
        replace(job, source=bucket.as_of(run_at)).run(run_at)
    return store.read(f"{REPORT_SCHEMA}, run_at timestamp_ntz")


def report_job_distinct_objects(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    now: datetime = BUCKET_RUN_AT,
) -> DataFrame:
    """Run the job on deduplicated source objects so that redeliveries do not inflate the volume."""
    work_dir = create_work_folder(spark, "job")
    ledger = _copy_job_ledger(spark, data_dir, work_dir)
    bucket = read_bucket(spark, data_dir)
    snapshots = SnapshotStore(spark, f"{work_dir}/output")
    _make_job(bucket, ledger, snapshots, first_date, distinct_objects=True).run(now)
    return snapshots.read(REPORT_SCHEMA).select(*REPORT_COLUMNS)


def report_job_all_configs(
    spark: SparkSession, data_dir: str, now: datetime = FEEDS_RUN_AT
) -> DataFrame:
    """Run all configured report jobs together, each with its own feed and resume point."""
    work_dir = create_work_folder(spark, "jobs")
    ledger = _copy_shared_ledger(spark, data_dir, work_dir)
    table = KeyedTable(
        spark, f"{work_dir}/reports", ("job_name", *DAY_KEY), JOB_REPORT_SCHEMA
    )
    jobs_df = read_table(spark, data_dir, "report_jobs")
    run_all_jobs(jobs_df, read_bars(spark, data_dir), ledger, table, now)
    return table.read()


def report_job_named_outputs(
    spark: SparkSession, data_dir: str, now: datetime = FEEDS_RUN_AT, output: str = ""
) -> DataFrame:
    """Publish each job's report to a key built from its prefix, the run time and its format."""
    work_dir = create_work_folder(spark, "jobs")
    ledger = _copy_shared_ledger(spark, data_dir, work_dir)
    jobs_df = read_table(spark, data_dir, "report_jobs")
    bars_df = read_bars(spark, data_dir)
    return publish_named_reports(
        jobs_df, bars_df, ledger, output or f"{work_dir}/output", now
    )


def report_job_end_of_day(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Drop superseded bars, apply corrections, quarantine invalid bars and build the report."""
    return run_end_of_day(
        read_bars(spark, data_dir),
        read_table(spark, data_dir, "bar_corrections"),
        read_table(spark, data_dir, "trading_calendar"),
        output or create_work_folder(spark, "books"),
    )


def guarded_report_export(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export each job's report in its format, skipping empty reports and rejecting bad formats."""
    jobs_df = read_table(spark, data_dir, "report_jobs")
    bars_df = read_bars(spark, data_dir)
    return export_job_reports(
        jobs_df, bars_df, output or create_work_folder(spark, "exports")
    )
