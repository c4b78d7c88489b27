"""End-of-day pipeline: deduplicate, correct and validate raw feeds, then report accepted bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.bars import is_complete
from barmill.operators.candles import build_candles, merge_candles
from barmill.quality.validation import quarantine_rejected_bars, with_rejection_reason
from barmill.report.daily import report_measures, with_previous_price
from barmill.revisions.corrections import corrected, get_latest_versions
from barmill.schema import BAR_COLUMNS, DAY_KEY
from barmill.sinks.files import read_files, write_files


def run_end_of_day(
    bars: DataFrame, corrections: DataFrame, calendar: DataFrame, root: str
) -> DataFrame:
    """Drop superseded bars, apply corrections, quarantine invalid bars and publish the report.

    Rejecting a bar does not restore an earlier version. Accepted and quarantined bars are written
    under ``{root}/bars``, then the report to ``{root}/report``; a rerun overwrites all three.
    Returns the report with ``accepted_bars``, ``amended_bars`` and ``rejected_bars`` counts per row.
    ``rejected_bars`` excludes incomplete bars, which are quarantined before deduplication.
    """
    incomplete_bars = bars.filter(~is_complete(bars)).select("feed_id", *BAR_COLUMNS)
    corrected_bars = corrected(get_latest_versions(bars), corrections)
    validated_bars = with_rejection_reason(
        corrected_bars.unionByName(incomplete_bars, True), calendar
    )
    accepted_bars, quarantined_bars = quarantine_rejected_bars(
        validated_bars, f"{root}/bars"
    )

    is_amended = F.col("correction_id").isNotNull().alias("amended")
    amended_count = F.sum(F.when(F.col("amended"), F.col("bars")).otherwise(0)).alias(
        "amended_bars"
    )
    partial_candles = build_candles(accepted_bars, [*DAY_KEY, is_amended]).repartition(
        "isin"
    )
    rejection_counts = (
        quarantined_bars.filter(F.col("reason") != "incomplete")
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("rejected_bars"))
    )
    report = (
        with_previous_price(merge_candles(partial_candles, DAY_KEY, amended_count))
        .select(
            *DAY_KEY,
            *report_measures(),
            F.col("bars").alias("accepted_bars"),
            "amended_bars",
        )
        .join(rejection_counts, list(DAY_KEY), "left")
        .fillna({"rejected_bars": 0})
    )
    write_files(report, f"{root}/report", "parquet")
    return read_files(bars.sparkSession, f"{root}/report", "parquet", report.schema)
