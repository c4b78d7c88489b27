"""Deduplicate, backfill and extend the append-only warehouse table of past reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import percent_change, round_cents
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import build_candles
from barmill.operators.history import get_latest_rows
from barmill.operators.series import by_day
from barmill.report.daily import report_measures
from barmill.schema import CHANGE, CLOSING, DAY_KEY, HIGH, LOW, OPENING, VOLUME


def get_latest_loaded_rows(archive: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each instrument and day.

    ``copies`` is the key's row count, and ``conflicting`` flags differing prices or volumes.
    """
    values = F.struct(OPENING, CLOSING, LOW, HIGH, VOLUME)
    conflicting = (F.min(values) != F.max(values)).alias("conflicting")
    return get_latest_rows(
        archive, DAY_KEY, ["loaded_at"], F.count("*").alias("copies"), conflicting
    )


def summarize_loads(archive: DataFrame) -> DataFrame:
    """Return each load's date range and its total, duplicate and superseded row counts."""
    loaded_at = F.col("loaded_at")
    return (
        archive.groupBy(*DAY_KEY, loaded_at)
        .count()
        .withColumn(
            "is_superseded",
            loaded_at < F.max(loaded_at).over(Window.partitionBy(*DAY_KEY)),
        )
        .groupBy(loaded_at)
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("count").alias("loaded_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.count_if("is_superseded").alias("superseded_rows"),
        )
    )


def backfill_missing_changes(archive: DataFrame) -> DataFrame:
    """Compute the percent changes left null by loads that did not read the previous trading day."""
    loads = archive.select(*DAY_KEY, OPENING, CHANGE, "loaded_at")
    latest = get_latest_rows(loads, DAY_KEY, ["loaded_at"]).withColumns(
        {
            "previous_date": F.lag("trade_date").over(by_day()),
            "previous_opening": F.lag(OPENING).over(by_day()),
        }
    )
    change = round_cents(percent_change(OPENING, "previous_opening"))
    return latest.filter(
        F.col(CHANGE).isNull() & F.col("previous_date").isNotNull()
    ).select(
        *DAY_KEY, "previous_date", "previous_opening", change.alias("repaired_change")
    )


def build_incremental_report(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Build the report for ``bars``, computing each instrument's first change against the archive.

    ``previous_date`` is the date of the previous opening price. Archived rows are unioned into the
    input of the window that the report already needs, which avoids a join.
    """
    loads = archive.select(
        *DAY_KEY, F.col(OPENING).alias("archived_price"), "loaded_at"
    )
    archived = get_latest_rows(loads, DAY_KEY, ["loaded_at"])
    daily = build_candles(filter_complete_bars(bars)).unionByName(
        archived, allowMissingColumns=True
    )

    # Archived rows sort after the new row for the same day, so its frame has only earlier days.
    window = (
        Window.partitionBy("isin")
        .orderBy("trade_date", F.col("opening").isNull())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = [
        F.last(
            F.when(price.isNotNull(), F.struct("trade_date", price.alias("price"))),
            True,
        )
        for price in (F.col("opening.price"), F.col("archived_price"))
    ]
    return (
        daily.withColumn(
            "previous", F.coalesce(*[expr.over(window) for expr in candidates])
        )
        .filter(F.col("opening").isNotNull())
        .withColumn("previous_price", F.col("previous.price"))
        .select(
            *DAY_KEY,
            *report_measures(),
            F.col("previous.trade_date").alias("previous_date")
        )
    )
