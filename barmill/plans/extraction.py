"""Incremental extraction planning: the dates a job must read and report, based on its ledger.

A job resumes at its earliest missing date and reprocesses everything from there through today,
including dates already recorded. It also reads a lookback day, which is only used to get the
previous opening price.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import (
    date_range,
    try_parse_date_prefix,
    try_parse_date,
    try_parse_timestamp,
)
from barmill.operators.bars import filter_complete_bars
from barmill.schema import DAY_KEY

# Placeholder start date for a job with no dates left to process.
UP_TO_DATE_SENTINEL = date(2200, 1, 1)


@dataclass(frozen=True)
class RunPlan:
    """A run's date range: read ``read_from`` through ``today`` and report from ``report_from``."""

    read_from: date
    report_from: date
    today: date

    @property
    def days_to_record(self) -> list[date]:
        """The reported dates, including non-trading days and excluding lookback days."""
        num_days = (self.today - self.report_from).days + 1
        return [self.report_from + timedelta(offset) for offset in range(num_days)]


def plan_run(
    entries: DataFrame, first_date: date, today: date, lookback_days: int = 1
) -> RunPlan | None:
    """Plan a run from a single job's ledger entries, or return ``None`` if it is up to date."""
    missing_dates = _missing_days(F.lit(first_date), today, _recorded_days())
    report_from = entries.agg(F.array_min(missing_dates)).first()[0]
    if report_from is None:
        return None
    return RunPlan(report_from - timedelta(lookback_days), report_from, today)


def filter_current_dates(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return a single job's recorded ``source_date`` values, excluding stale dates.

    A date is stale if one of its objects was modified after the date was last processed. Dates
    without a parseable processing timestamp are kept.
    """
    processed = entries.groupBy(try_parse_date_prefix("source_date").alias("day")).agg(
        F.max(try_parse_timestamp("datetime_of_processing")).alias("processed_at")
    )
    arrivals = objects.groupBy(try_parse_date_prefix("object_key").alias("day")).agg(
        F.max("modified_at").alias("landed_at")
    )
    is_stale = F.coalesce(F.col("landed_at") > F.col("processed_at"), F.lit(False))
    current = processed.join(arrivals, "day", "left").filter(~is_stale)
    return current.select(F.col("day").cast("string").alias("source_date"))


def compute_job_progress(jobs: DataFrame, entries: DataFrame, today: date) -> DataFrame:
    """Compute each configured job's progress from the shared ledger.

    Adds ``first_date`` (null if the setting is invalid), ``has_ledger``, ``missing`` (a sorted
    array of unrecorded dates) and ``report_from`` (the earliest of them). The collected set of
    recorded dates is bounded by the number of calendar days, however many entries a job has.
    """
    recorded_dates = entries.groupBy("job_name").agg(_recorded_days().alias("recorded"))
    return (
        jobs.withColumn("first_date", try_parse_date("first_extract_date"))
        .join(recorded_dates, "job_name", "left")
        .withColumn("has_ledger", F.col("recorded").isNotNull())
        .withColumn(
            "missing", _missing_days(F.col("first_date"), today, F.col("recorded"))
        )
        .withColumn("report_from", F.get("missing", 0))
        .drop("recorded")
    )


def plan_extraction_days(
    progress: DataFrame, today: date, lookback_days: int = 1
) -> DataFrame:
    """Return one row per job and date to read; ``is_lookback`` flags dates that aren't reported."""
    dates = date_range(F.date_sub("report_from", lookback_days), F.lit(today))
    return progress.withColumn("source_date", F.explode(dates)).select(
        "job_name",
        "source_date",
        (F.col("source_date") < F.col("report_from")).alias("is_lookback"),
    )


def find_missing_date_ranges(progress: DataFrame) -> DataFrame:
    """Return one row per job and contiguous range of missing dates."""
    missing_dates = F.col("missing")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            missing_dates,
            lambda day, i: ~F.get(missing_dates, i + step).eqNullSafe(
                F.date_add(day, step)
            ),
        )

    gaps = F.arrays_zip(
        find_boundaries(-1).alias("gap_start"), find_boundaries(1).alias("gap_end")
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).cast("bigint")
    return progress.select("job_name", F.inline(gaps)).withColumn("gap_days", gap_days)


def compute_backlog(
    progress: DataFrame, today: date, lookback_days: int = 1
) -> DataFrame:
    """Compute each job's state and how many recorded days it must reprocess after its first gap."""
    is_valid = F.col("first_date").isNotNull()
    missing_days = F.size("missing")
    reported_days = F.datediff(F.lit(today), "report_from") + 1
    state = (
        F.when(~is_valid, "invalid")
        .when(missing_days == 0, "up_to_date")
        .when(~F.col("has_ledger"), "first_run")
        .otherwise("resume")
    )

    def to_day_count(days: Column) -> Column:
        return F.when(is_valid, F.coalesce(days, F.lit(0))).cast("bigint")

    return progress.select(
        "job_name",
        state.alias("state"),
        to_day_count(missing_days).alias("missing_days"),
        F.when(is_valid, F.coalesce("report_from", F.lit(UP_TO_DATE_SENTINEL))).alias(
            "report_from"
        ),
        to_day_count(reported_days + lookback_days).alias("days_to_read"),
        to_day_count(reported_days - missing_days).alias("redone_days"),
    )


def compute_lookback_coverage(bars: DataFrame) -> DataFrame:
    """Count report rows by weekday and the lookback needed to reach their previous opening price.

    ``covered_share`` is the fraction of a weekday's percent changes that a run starting on that
    weekday can compute with the given ``lookback_days``. Monday is 1.
    """
    day = F.col("day")
    gap_days = F.datediff(day, F.lag(day).over(Window.partitionBy("isin").orderBy(day)))
    lookback_counts = (
        filter_complete_bars(bars)
        .select(*DAY_KEY)
        .distinct()
        .withColumn("day", try_parse_date("trade_date"))
        .select((F.weekday(day) + 1).alias("weekday"), gap_days.alias("lookback_days"))
        .dropna()
        .groupBy("weekday", "lookback_days")
        .agg(F.count("*").alias("report_rows"))
    )
    by_weekday = Window.partitionBy("weekday")
    row_count = F.sum("report_rows")
    coverage = row_count.over(by_weekday.orderBy("lookback_days")) / row_count.over(
        by_weekday
    )
    return lookback_counts.withColumn("covered_share", coverage)


def _recorded_days() -> Column:
    return F.collect_set(try_parse_date_prefix("source_date"))


def _missing_days(first_date: Column, today: date, recorded: Column) -> Column:
    return F.array_except(
        date_range(first_date, F.lit(today)), F.coalesce(recorded, F.array())
    )
