"""Approximate aggregations over valid bars using compact, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import as_date, explode_periods
from barmill.operators.bars import filter_valid_bars


def build_daily_instrument_sketches(
    bars: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Compute the bar count and a HyperLogLog sketch of traded instruments for each ``day``.

    At 14 bits a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return (
        filter_valid_bars(bars)
        .groupBy(as_date("trade_date").alias("day"))
        .agg(
            F.count("*").alias("bars"),
            F.hll_sketch_agg(F.xxhash64("isin"), precision_bits).alias("instruments"),
        )
    )


def active_instruments(
    sketches: DataFrame, period_types: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Merge daily sketches to estimate the number of distinct instruments per period."""
    return (
        sketches.select("*", explode_periods(F.col("day"), *period_types))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("bars").alias("bars"),
            F.hll_sketch_estimate(F.hll_union_agg("instruments")).alias(
                "active_instruments"
            ),
        )
    )


def estimate_volume_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate bar volume quantiles per instrument, within a relative error of ``rank_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "traded_volume", probabilities, math.ceil(1 / rank_error)
    )
    summary = (
        filter_valid_bars(bars)
        .groupBy("isin")
        .agg(
            F.count("*").alias("bars"),
            estimates.alias("quantiles"),
            F.max("traded_volume").alias("max_volume"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"p{p}_volume") for i, p in enumerate(percentiles)
    ]
    return summary.select("isin", "bars", *quantile_cols, "max_volume")


def estimate_most_active_instruments(
    bars: DataFrame, count_error: float = 0.001
) -> DataFrame:
    """Find each day's heavy hitters by bar count, using one frequent-items sketch per day.

    ``count_error`` bounds the error as a fraction of the day's bars. Instruments with more than
    twice that share are always included, and those with less than that share never are.
    """
    top_k = math.ceil(1 / count_error)
    # A sketch with m counters has an error bound of 3.5 / m times the input size.
    num_counters = 10 * top_k
    top_items = F.call_function(
        "approx_top_k", F.col("isin"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        filter_valid_bars(bars)
        .groupBy("trade_date")
        .agg(F.count("*").alias("day_bars"), top_items.alias("frequent"))
        .select(
            "trade_date",
            "day_bars",
            F.inline("frequent").alias("isin", "estimated_bars"),
        )
        .filter(F.col("estimated_bars") > 1.5 * count_error * F.col("day_bars"))
        .select("trade_date", "isin", "day_bars", "estimated_bars")
    )
