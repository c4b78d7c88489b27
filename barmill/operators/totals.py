"""Running totals over groups that are too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.joins import lookup_join
from barmill.storage import materialize


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value: Column,
) -> DataFrame:
    """Add ``before``, the running total of ``value`` per group, excluding the current row.

    ``bucket`` assigns rows to coarse ranges and must be non-decreasing along ``order_by``. Rows are
    sorted per group and bucket, then offset by the total of the preceding buckets, so no task has
    to sort a whole group. ``df`` is scanned twice.
    """
    keys = [*group_cols, "_band"]
    bucketed = df.withColumns({"_band": bucket, "_value": value})
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*group_cols).orderBy("_band").rowsBetween(*preceding)
    )
    row_window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*preceding)
    bucket_offsets = materialize(
        bucketed.groupBy(*keys)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *keys, F.zeroifnull(F.sum("_value").over(bucket_window)).alias("_start")
        )
    )
    return (
        lookup_join(bucketed, bucket_offsets, keys)
        .withColumn(
            "before", F.col("_start") + F.zeroifnull(F.sum("_value").over(row_window))
        )
        .drop("_band", "_value", "_start")
    )
