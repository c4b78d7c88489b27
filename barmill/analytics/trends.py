"""Technical indicators over each instrument's daily time series.

All functions take the output of :func:`barmill.operators.series.aggregate_daily_ohlcv`. Days
without bars are skipped, and no indicator has look-ahead bias.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import as_date, try_parse_date
from barmill.operators.history import get_latest_rows
from barmill.operators.series import by_day, collect_series, pad_series
from barmill.schema import DAY_KEY, HIGH, LOW

TRADING_DAYS_PER_YEAR = 252


def compute_rolling_statistics(
    ohlcv: DataFrame, sma_spans: Sequence[int] = (5, 20), volatility_span: int = 20
) -> DataFrame:
    """Compute moving averages of the close and annualised volatility; null for partial windows."""

    def rolling_agg(agg_expr: Column, window_size: int, min_periods: int) -> Column:
        value = agg_expr.over(by_day().rowsBetween(1 - window_size, Window.currentRow))
        return F.when(F.row_number().over(by_day()) >= min_periods, value)

    sma_cols = [
        rolling_agg(F.avg("close"), n, n).alias(f"average_{n}") for n in sma_spans
    ]
    stddev = rolling_agg(F.stddev_samp("change"), volatility_span, volatility_span + 1)
    return ohlcv.withColumn(
        "change", F.col("close") / F.lag("close").over(by_day()) - 1
    ).select(
        *DAY_KEY,
        F.col("close").alias("closing_price"),
        *sma_cols,
        (stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            f"volatility_{volatility_span}"
        ),
    )


def compute_macd(
    ohlcv: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs, the MACD and its signal line over the full history of closes.

    The EMA recurrence cannot be expressed as a window function, so it runs in NumPy on batches of
    instruments.
    """

    def compute_macd_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            closes, valid_mask = pad_series(batch["close"])
            fast_ema = _ema(closes, fast)
            slow_ema = _ema(closes, slow)
            macd = fast_ema - slow_ema
            yield pd.DataFrame(
                {
                    "isin": batch["isin"].to_numpy().repeat(valid_mask.sum(axis=1)),
                    "trade_date": np.concatenate(list(batch["trade_date"])),
                    f"ema_{fast}": fast_ema[valid_mask],
                    f"ema_{slow}": slow_ema[valid_mask],
                    "trend": macd[valid_mask],
                    "trend_signal": _ema(macd, signal)[valid_mask],
                }
            )

    return collect_series(ohlcv, "close").mapInPandas(
        compute_macd_batches,
        f"isin string, trade_date string, ema_{fast} double, ema_{slow} double, "
        "trend double, trend_signal double",
    )


def _ema(values: np.ndarray, span: int) -> np.ndarray:
    smoothed = values.copy()
    for day in range(1, values.shape[1]):
        previous = smoothed[:, day - 1]
        smoothed[:, day] = previous + (values[:, day] - previous) * 2 / (span + 1)
    return smoothed


def compute_max_drawdowns(ohlcv: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown on closes, with peak, trough and recovery dates.

    Ties are broken by earliest date. The dates are null if there is no drawdown.
    """
    close = F.col("close")
    day = F.col("trade_date")
    trough = F.col("trough")
    drawdown = F.struct((close / F.col("peak") - 1).alias("change"), day, "peak")
    with_trough = ohlcv.withColumn("peak", F.max(close).over(by_day())).withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy("isin"))
    )

    def find_first_date(condition: Column) -> Column:
        return F.min(F.when((trough.change < 0) & condition, day))

    return with_trough.groupBy("isin").agg(
        F.max(F.abs(trough.change)).alias("max_drawdown"),
        find_first_date(close == trough.peak).alias("peak_date"),
        find_first_date(day == trough.trade_date).alias("trough_date"),
        find_first_date((day > trough.trade_date) & (close >= trough.peak)).alias(
            "recovery_date"
        ),
    )


def detect_volume_spikes(
    ohlcv: DataFrame,
    factor: float = 5.0,
    lookback_days: int = 20,
    min_history_days: int = 10,
) -> DataFrame:
    """Return days whose volume exceeds ``factor`` times the exact median of the preceding days."""
    prior_volumes = F.collect_list("volume").over(
        by_day().rowsBetween(-lookback_days, -1)
    )
    size = F.size("history")
    lower, upper = (
        F.get("history", F.shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    volume = F.col("volume")
    median_volume = F.col("usual_volume")
    return (
        ohlcv.withColumn("history", F.sort_array(prior_volumes))
        .where(size >= min_history_days)
        .withColumn("usual_volume", (lower + upper) / 2)
        .where((median_volume > 0) & (volume > factor * median_volume))
        .select(
            *DAY_KEY,
            volume,
            median_volume,
            (volume / median_volume).alias("volume_ratio"),
        )
    )


def find_new_highs_lows(
    ohlcv: DataFrame,
    archive: DataFrame,
    calendar_days: int = 90,
    min_history_days: int = 20,
) -> DataFrame:
    """Return days that set a new high or low relative to the preceding ``calendar_days``.

    For days without bars, the history falls back to the most recently loaded ``archive`` rows.
    """
    archived = archive.where(try_parse_date("trade_date").isNotNull()).select(
        *DAY_KEY, F.col(HIGH).alias("high"), F.col(LOW).alias("low"), "loaded_at"
    )
    incoming = ohlcv.select(*DAY_KEY, "high", "low", F.lit(True).alias("is_fresh"))
    history = get_latest_rows(
        incoming.unionByName(archived, allowMissingColumns=True),
        DAY_KEY,
        ["is_fresh", "loaded_at"],
    )
    lookback_window = (
        Window.partitionBy("isin")
        .orderBy(F.unix_date(as_date("trade_date")))
        .rangeBetween(-calendar_days, -1)
    )
    with_prior_range = history.select(
        *DAY_KEY,
        "is_fresh",
        F.col("high").alias("day_high"),
        F.col("low").alias("day_low"),
        F.max("high").over(lookback_window).alias("prior_high"),
        F.min("low").over(lookback_window).alias("prior_low"),
        F.count("*").over(lookback_window).alias("prior_days"),
    )
    is_high = F.col("day_high") > F.col("prior_high")
    is_low = F.col("day_low") < F.col("prior_low")
    kind = (
        F.when(is_high & is_low, "both")
        .when(is_high, "high")
        .otherwise("low")
        .alias("kind")
    )
    is_eligible = F.col("is_fresh") & (F.col("prior_days") >= min_history_days)
    return with_prior_range.where(is_eligible & (is_high | is_low)).select(
        *DAY_KEY, kind, "day_high", "day_low", "prior_high", "prior_low", "prior_days"
    )
