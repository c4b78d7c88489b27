"""Intraday variants of the daily report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import minute_of_day
from barmill.operators.bars import filter_valid_bars
from barmill.operators.candles import tick
from barmill.operators.joins import join_with_aggregate
from barmill.schema import CLOSING, DAY_KEY, OPENING
from barmill.storage import materialize


def with_open_close(bars: DataFrame) -> DataFrame:
    """Add the instrument's unrounded daily opening and closing prices to every bar.

    The prices are aggregated and joined back because a window over the bars would sort a heavily
    traded instrument's entire day in a single task.
    """
    prices = bars.groupBy(*DAY_KEY).agg(
        F.min(tick())["price"].alias(OPENING),
        F.max(tick())["price"].alias(CLOSING),
        F.count("*").alias("_bars"),
    )
    joined = join_with_aggregate(bars, materialize(prices), DAY_KEY, "_bars")
    return joined.select(*bars.columns, OPENING, CLOSING)


def build_running_report(bars: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Compute cumulative daily measures and rolling volume at each traded minute.

    Valid bars are first aggregated by minute, so a window partition has at most 1,440 rows.
    """
    per_minute = (
        filter_valid_bars(bars)
        .groupBy(*DAY_KEY, "trade_time")
        .agg(
            F.min("start_price").alias("first_price"),
            F.max("start_price").alias("latest_price"),
            F.min("min_price").alias("low"),
            F.max("max_price").alias("high"),
            F.sum("traded_volume").alias("volume"),
        )
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("minute")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = day_window.rangeBetween(1 - window_minutes, Window.currentRow)
    return per_minute.withColumn("minute", minute_of_day("trade_time")).select(
        *DAY_KEY,
        "trade_time",
        F.first("first_price").over(cumulative_window).alias("opening_price"),
        "latest_price",
        F.min("low").over(cumulative_window).alias("low_so_far"),
        F.max("high").over(cumulative_window).alias("high_so_far"),
        F.sum("volume").over(cumulative_window).alias("volume_so_far"),
        F.sum("volume").over(rolling_window).alias(f"volume_last_{window_minutes}"),
    )
