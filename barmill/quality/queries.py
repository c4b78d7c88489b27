"""Predefined data quality checks to run before or after publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.defaults import (
    BUCKET_START_DATE,
    BUCKET_JOB,
    BUCKET_END_DATE,
    FEEDS_START_DATE,
    FEEDS_END_DATE,
)
from barmill.operators.series import aggregate_daily_ohlcv
from barmill.plans.ledger import get_processed_dates
from barmill.quality.consistency import (
    check_splits,
    reconcile_closes,
    build_ticker_history,
)
from barmill.quality.deliveries import (
    find_delivery_gaps,
    compute_delivery_lag_percentiles,
    find_late_objects,
    find_duplicate_objects,
)
from barmill.quality.validation import (
    find_price_spikes,
    quarantine_rejected_bars,
    with_rejection_reason,
)
from barmill.schema import BAR_KEY
from barmill.sources.buckets import filter_dated_objects
from barmill.sources.csv_objects import parse_bars
from barmill.sources.tables import read_bars, read_table
from barmill.storage import create_work_folder


def bar_validation_quarantine(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Split raw bars into accepted and quarantine tables, and return the rejected bars."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    checked_bars = with_rejection_reason(read_bars(spark, data_dir), calendar)
    _, rejected_bars = quarantine_rejected_bars(
        checked_bars, output or create_work_folder(spark, "validation")
    )
    return rejected_bars.select(*BAR_KEY, "arrived_at", "reason")


def price_spike_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars whose price deviates from the daily median by more than 5%."""
    return find_price_spikes(read_bars(spark, data_dir))


def feed_delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    first: date = FEEDS_START_DATE,
    last: date = FEEDS_END_DATE,
) -> DataFrame:
    """Check that every feed delivered data for every trading hour."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return find_delivery_gaps(read_bars(spark, data_dir), calendar, first, last)


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's delivery lag, to decide when a day can safely be reported."""
    return compute_delivery_lag_percentiles(read_bars(spark, data_dir))


def late_file_audit(
    spark: SparkSession, data_dir: str, job_name: str = BUCKET_JOB
) -> DataFrame:
    """Find files missing from reports because they arrived after their date was last processed."""
    entries = read_table(spark, data_dir, "run_ledger").filter(
        F.col("job_name") == job_name
    )
    return find_late_objects(
        read_table(spark, data_dir, "source_files"), get_processed_dates(entries)
    )


def source_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first: date = BUCKET_START_DATE,
    last: date = BUCKET_END_DATE,
) -> DataFrame:
    """Compare daily closes from the files with those from the feeds."""
    file_bars = parse_bars(
        filter_dated_objects(read_table(spark, data_dir, "source_files")), keep=()
    )
    return reconcile_closes(file_bars, read_bars(spark, data_dir), first, last)


def mnemonic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the history of each instrument's ticker, with validity ranges."""
    return build_ticker_history(read_bars(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another key, whose volume is double-counted in the report."""
    return find_duplicate_objects(
        filter_dated_objects(read_table(spark, data_dir, "source_files"))
    )


def split_price_check(
    spark: SparkSession, data_dir: str, factor: float = 1.2
) -> DataFrame:
    """Check announced splits against prices and find unannounced price jumps."""
    daily_ohlcv = aggregate_daily_ohlcv(read_bars(spark, data_dir))
    return check_splits(
        daily_ohlcv, read_table(spark, data_dir, "corporate_actions"), factor
    )
