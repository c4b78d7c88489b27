"""Predefined queries on the configured jobs and their shared ledger."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.defaults import FEEDS_RUN_AT, FEEDS_END_DATE
from barmill.plans.extraction import (
    compute_backlog,
    compute_job_progress,
    compute_lookback_coverage,
    find_missing_date_ranges,
    plan_extraction_days,
)
from barmill.plans.ledger import (
    SHARED_LEDGER_COLUMNS,
    Ledger,
    validate_ledger_schemas,
    get_processed_dates,
    build_ledger_entries,
)
from barmill.sources.tables import read_bars, read_bucket, read_table
from barmill.storage import create_work_folder


def _load_job_progress(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    jobs = read_table(spark, data_dir, "report_jobs")
    return compute_job_progress(jobs, read_table(spark, data_dir, "run_ledger"), today)


def extraction_plan(
    spark: SparkSession,
    data_dir: str,
    today: date = FEEDS_END_DATE,
    lookback_days: int = 1,
) -> DataFrame:
    """List the dates, if any, that each job must read for a first run, resume or backfill."""
    return plan_extraction_days(
        _load_job_progress(spark, data_dir, today), today, lookback_days
    )


def job_backlog(
    spark: SparkSession,
    data_dir: str,
    today: date = FEEDS_END_DATE,
    lookback_days: int = 1,
) -> DataFrame:
    """Report whether each job is new, behind or up to date, and how many days it must reprocess."""
    return compute_backlog(
        _load_job_progress(spark, data_dir, today), today, lookback_days
    )


def ledger_missing_dates(
    spark: SparkSession, data_dir: str, today: date = FEEDS_END_DATE
) -> DataFrame:
    """Find the ranges of calendar dates missing from the ledger for each job."""
    return find_missing_date_ranges(_load_job_progress(spark, data_dir, today))


def ledger_processed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the append-only ledger to one row per job and processed date."""
    return get_processed_dates(read_table(spark, data_dir, "run_ledger"))


def ledger_append(
    spark: SparkSession, data_dir: str, now: datetime = FEEDS_RUN_AT
) -> DataFrame:
    """Append every job's planned dates, timestamped ``now``, to a stored copy of the ledger."""
    ledger = Ledger(
        spark, f"{create_work_folder(spark, 'ledger')}/ledger", SHARED_LEDGER_COLUMNS
    )
    ledger.append(read_table(spark, data_dir, "run_ledger"))
    planned_dates = plan_extraction_days(
        _load_job_progress(spark, data_dir, now.date()), now.date(), lookback_days=0
    )
    ledger.append(build_ledger_entries(planned_dates, now))
    return ledger.entries()


def ledger_schema_check(
    spark: SparkSession, data_dir: str, prefix: str = "meta/"
) -> DataFrame:
    """Check which stored ledger files have a valid schema for planning and for appending."""
    return validate_ledger_schemas(read_bucket(spark, data_dir).objects([prefix]))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many percent changes each lookback length covers, to tune ``lookback_days``."""
    return compute_lookback_coverage(read_bars(spark, data_dir))
