"""OHLCV candles: fixed-size, mergeable aggregates of any number of bars.

A candle has ``opening`` and ``closing`` (each a struct of ``time`` and ``price``), ``low``,
``high``, ``volume`` and ``bars``. All six are min, max or sum aggregates, so partial aggregation
applies and even the busiest instrument shuffles only one row per task and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.columns import ColumnOrName
from barmill.schema import DAY_KEY

CANDLE_COLUMNS = ("opening", "closing", "low", "high", "volume", "bars")
CANDLE_SCHEMA = (
    "opening struct<time: string, price: double>, closing struct<time: string, price: double>, "
    "low double, high double, volume bigint, bars bigint"
)


def tick(price_column: str = "start_price") -> Column:
    """Return a ``(time, price)`` struct that sorts by time, with price as a deterministic tiebreaker."""
    return F.struct(
        F.col("trade_time").alias("time"), F.col(price_column).alias("price")
    )


def build_candles(
    bars: DataFrame,
    keys: Sequence[ColumnOrName] = DAY_KEY,
    close_price: str = "start_price",
) -> DataFrame:
    """Aggregate bars into one candle per group, using the last ``close_price`` as the close."""
    return bars.groupBy(*keys).agg(
        F.min(tick()).alias("opening"),
        F.max(tick(close_price)).alias("closing"),
        F.min("min_price").alias("low"),
        F.max("max_price").alias("high"),
        F.sum("traded_volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def merge_candles(
    candles: DataFrame,
    keys: Sequence[ColumnOrName] = DAY_KEY,
    *extra_aggs: Column,
    across_days: bool = False,
) -> DataFrame:
    """Roll up candles to coarser ``keys``, with the same result as aggregating their bars directly.

    Set ``across_days`` if a group spans several values of ``trade_date``. ``extra_aggs`` are
    computed in the same aggregation.
    """
    date_columns = ["trade_date"] if across_days else []

    def build_sort_key(tick_column: str) -> Column:
        return F.when(
            F.col(tick_column).isNotNull(), F.struct(*date_columns, tick_column)
        )

    return candles.groupBy(*keys).agg(
        F.min(build_sort_key("opening"))["opening"].alias("opening"),
        F.max(build_sort_key("closing"))["closing"].alias("closing"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        F.sum("bars").alias("bars"),
        *extra_aggs,
    )
