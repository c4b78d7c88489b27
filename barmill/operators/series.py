"""Daily time series per instrument, the input to most analytics and models.

Bars are aggregated to one row per instrument and valid date before any windowing or collection
into arrays, so series length is bounded by the number of days, regardless of the number of bars.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.functions.numbers import clip
from barmill.operators.bars import filter_valid_bars
from barmill.operators.candles import build_candles

# Returns are clipped so that one stock split or mistyped price cannot dominate a statistic.
RETURN_LIMIT = 0.1


def by_day() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date."""
    return Window.partitionBy("isin").orderBy("trade_date")


def aggregate_daily_ohlcv(bars: DataFrame) -> DataFrame:
    """Aggregate valid bars into ``open, close, low, high, volume, bars`` per instrument and day.

    Values are not rounded. As in the daily report, the close is the last start price.
    """
    return build_candles(filter_valid_bars(bars)).select(
        "isin",
        "trade_date",
        F.col("opening.price").alias("open"),
        F.col("closing.price").alias("close"),
        "low",
        "high",
        "volume",
        "bars",
    )


def compute_daily_returns(
    daily_bars: DataFrame, limit: float = RETURN_LIMIT
) -> DataFrame:
    """Add the clipped close-to-close ``daily_return`` and drop each instrument's first day."""
    raw_return = F.col("close") / F.lag("close").over(by_day()) - 1
    return (
        daily_bars.withColumn("daily_return", raw_return)
        .filter(F.col("daily_return").isNotNull())
        .withColumn("daily_return", clip(F.col("daily_return"), -limit, limit))
    )


def collect_series(daily_df: DataFrame, *columns: str) -> DataFrame:
    """Collect ``trade_date`` and ``columns`` into date-ordered arrays, one row per instrument."""
    array_columns = ("trade_date", *columns)
    sorted_days = F.sort_array(F.collect_list(F.struct(*array_columns))).alias("days")
    series = daily_df.groupBy("isin").agg(sorted_days)
    return series.select(
        "isin", *[F.col("days")[name].alias(name) for name in array_columns]
    )


def collect_return_series(
    returns: DataFrame, min_days: int, moving_only: bool = True
) -> DataFrame:
    """Return ``isin, days, returns`` for instruments with at least ``min_days`` returns.

    ``days`` holds days since the Unix epoch. With ``moving_only``, all-zero series are excluded.
    """
    indexed_df = returns.withColumn("day", F.unix_date(as_date("trade_date")))
    series = collect_series(indexed_df, "day", "daily_return").select(
        "isin", F.col("day").alias("days"), F.col("daily_return").alias("returns")
    )
    series = series.filter(F.size("returns") >= min_days)
    return (
        series.filter(F.exists("returns", lambda value: value != 0))
        if moving_only
        else series
    )


def pad_series(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack variable-length series into a zero-padded matrix and a mask of observed values.

    This lets a recurrence over days be vectorized across a whole batch of instruments.
    """
    lengths = np.array([len(values) for values in series])
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = np.concatenate(list(series))
    return matrix, mask


def align_series(
    days: Sequence[np.ndarray],
    series: Sequence[np.ndarray],
    day_axis: np.ndarray,
    fill: float = 0.0,
) -> np.ndarray:
    """Stack series into a matrix with one column per day of the sorted ``day_axis``."""
    matrix = np.full((len(series), len(day_axis)), fill)
    row_indices = np.repeat(np.arange(len(series)), [len(values) for values in series])
    matrix[row_indices, np.searchsorted(day_axis, np.concatenate(list(days)))] = (
        np.concatenate(list(series))
    )
    return matrix


def build_day_axis(days: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct days across all series."""
    return np.unique(np.concatenate(list(days)))
