"""Exact order statistics for groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.columns import all_of, any_of

Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return a function mapping group size to the percentile's rank, by the nearest-rank method."""
    return lambda size: F.greatest(F.floor((size * percent + 99) / 100), F.lit(1))


def select_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    band: Column,
    ranks: Mapping[str, Rank],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Select the exact values at the given ranks within each group.

    ``ranks`` maps each output name to a function from group size to a 1-based rank. ``band`` is a
    coarse, non-decreasing bucketing of ``value_column``. Row counts per band locate the band that
    contains each rank, and only that band's distinct values are sorted, so no task processes an
    entire group.

    Returns the keys, ``group_size``, the count of true values for each boolean column in
    ``flags``, and one column per rank. Rows with a null key or value are ignored.
    """
    band_keys = [*keys, "_band"]
    # Filter nulls before the join so that both uses of the histogram share one scan and shuffle.
    histogram = (
        df.withColumn("_band", band)
        .filter(all_of(F.col(name).isNotNull() for name in (*band_keys, value_column)))
        .groupBy(*band_keys, value_column, *flags)
        .agg(F.count("*").alias("_rows"))
    )
    target_ranks = {
        name: rank_fn(F.col("group_size")) for name, rank_fn in ranks.items()
    }

    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_band"))
    flag_counts = [
        F.sum(F.col(name).cast("int") * F.col("_rows")).alias(name) for name in flags
    ]
    target_bands = (
        histogram.groupBy(*band_keys)
        .agg(F.sum("_rows").alias("_rows"), *flag_counts)
        .select(
            *band_keys,
            (cumulative_count - F.col("_rows")).alias("_below"),
            cumulative_count.alias("_through"),
            F.sum("_rows").over(group_window).alias("group_size"),
            *[F.sum(name).over(group_window).alias(name) for name in flags],
        )
        .filter(
            any_of(
                r.between(F.col("_below") + 1, F.col("_through"))
                for r in target_ranks.values()
            )
        )
    )

    band_window = Window.partitionBy(*band_keys).orderBy(value_column)
    rank_aggs = [
        F.min(F.when(F.col("_reached") >= rank, F.col(value_column))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        histogram.drop(*flags)
        .join(target_bands, band_keys)
        .withColumn("_reached", F.col("_below") + F.sum("_rows").over(band_window))
        .groupBy(*keys, "group_size", *flags)
        .agg(*rank_aggs)
    )
