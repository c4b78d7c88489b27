"""Unrounded report measures aggregated by week, month and intraday time bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import (
    as_date,
    timestamp_at_minute,
    minute_of_day,
    explode_periods,
)
from barmill.functions.numbers import percent_change
from barmill.operators.bars import filter_valid_bars
from barmill.operators.candles import build_candles, merge_candles
from barmill.report.daily import with_previous_price
from barmill.schema import DAY_KEY


def candle_values() -> list[Column]:
    """Return a candle's unrounded prices and volume as flat columns."""
    return [
        F.col("opening.price").alias("opening_price"),
        F.col("closing.price").alias("closing_price"),
        F.col("low").alias("minimum_price"),
        F.col("high").alias("maximum_price"),
        F.col("volume"),
    ]


def roll_up(
    bars: DataFrame, period_types: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate valid bars into daily candles, then into one candle per instrument and period.

    ``change_percent`` compares the opening price with that of the previous period of the same type.
    """
    keys = ("isin", "period_type", "period_start")
    # Repartition by instrument so that the merge and the window share one shuffle.
    daily = build_candles(filter_valid_bars(bars)).repartition("isin")
    daily = daily.select("*", explode_periods(as_date("trade_date"), *period_types))
    periods = merge_candles(
        daily, keys, F.count("*").alias("days_traded"), across_days=True
    )
    return with_previous_price(periods, ("isin", "period_type"), "period_start").select(
        *keys,
        *candle_values(),
        "days_traded",
        percent_change("opening.price", "previous_price").alias("change_percent"),
    )


def resample(bars: DataFrame, widths: Sequence[int] = (15, 60)) -> DataFrame:
    """Resample valid bars to one candle per instrument, width and time bucket in a single shuffle.

    Widths are in minutes, and buckets are aligned to midnight.
    """
    minute = F.col("minute")
    width = F.col("width_minutes")
    exploded = (
        filter_valid_bars(bars)
        .withColumn("minute", minute_of_day("trade_time"))
        .withColumn("width_minutes", F.explode(F.lit(sorted(set(widths)))))
    )
    candles = build_candles(
        exploded, [*DAY_KEY, width, (minute - minute % width).alias("slot")]
    )
    slot_start = timestamp_at_minute("trade_date", "slot").alias("slot_start")
    return candles.select("isin", width, slot_start, *candle_values(), "bars")
