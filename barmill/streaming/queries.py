"""Entry points that replay the stored tables through each streaming job.

Each one splits the input into several deliveries, restarts the job from its checkpoint for each
delivery, and returns the final output table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.defaults import FEEDS_RUN_AT, FIRST_REPORT_DATE
from barmill.schema import BAR_COLUMNS
from barmill.sources.tables import read_bars, read_table
from barmill.storage import create_work_folder
from barmill.streaming.feed_monitor import FeedMonitor
from barmill.streaming.ingest import BarDeduplicator, FileIngest
from barmill.streaming.matching import CorrectionMatcher
from barmill.streaming.patterns import PriceAlerts, TradingBursts
from barmill.streaming.replay import ReplayClock, replay
from barmill.streaming.reports import LiveReport, QuoteBoard, SectorActivity


def _bars(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return (
        read_bars(spark, data_dir).select("feed_id", *BAR_COLUMNS, "arrived_at"),
        "arrived_at",
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV objects exactly once as they land, and quarantine incomplete records."""
    job = FileIngest(spark, create_work_folder(spark, "ingest"))
    return replay(job, (read_table(spark, data_dir, "source_files"), "modified_at"))


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, emitting each distinct bar once."""
    return replay(
        BarDeduplicator(spark, create_work_folder(spark, "dedup")),
        _bars(spark, data_dir),
    )


def stream_daily_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Keep the daily report up to date, revising earlier days when late bars arrive."""
    job = LiveReport(spark, create_work_folder(spark, "report"), first_date)
    return replay(job, _bars(spark, data_dir))


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a quote board with each instrument's latest price and latest daily volume."""
    return replay(
        QuoteBoard(spark, create_work_folder(spark, "quotes")), _bars(spark, data_dir)
    )


def stream_sector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track trading activity per sector in sliding half-hour windows."""
    instruments = read_table(spark, data_dir, "instruments")
    job = SectorActivity(spark, create_work_folder(spark, "sectors"), instruments)
    return replay(job, _bars(spark, data_dir))


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Sessionize each instrument's bars into trading bursts separated by inactivity gaps."""
    job = TradingBursts(spark, create_work_folder(spark, "bursts"), pause_minutes)
    return replay(job, _bars(spark, data_dir))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per instrument and day when its price first moves over 3% from the open."""
    return replay(
        PriceAlerts(spark, create_work_folder(spark, "alerts")), _bars(spark, data_dir)
    )


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the correction stream to the bar stream, regardless of arrival order."""
    corrections = (read_table(spark, data_dir, "bar_corrections"), "issued_at")
    job = CorrectionMatcher(spark, create_work_folder(spark, "matches"))
    return replay(job, _bars(spark, data_dir), corrections)


def stream_feed_anomalies(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 4.0,
    now: datetime = FEEDS_RUN_AT,
) -> DataFrame:
    """Detect outages and other delivery anomalies against each feed's rolling baseline."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    clock = ReplayClock(now)
    job = FeedMonitor(
        spark, create_work_folder(spark, "feeds"), calendar, threshold, clock=clock
    )
    return replay(job, _bars(spark, data_dir), clock=clock)
