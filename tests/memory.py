"""Helpers for measuring the Arrow memory usage of Python tasks as they yield batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import SparkSession

from barmill.session import session_settings

MIB = 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def arrow_peak(spark: SparkSession) -> Iterator[Accumulator]:
    """Track peak Arrow bytes for ``mapInArrow`` calls in this context, with a 64 MB batch limit."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        addInPlace = staticmethod(max)

    peak_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def instrumented_map_in_arrow(df, func, schema):
        def track_memory(batches):
            baseline_bytes = pa.total_allocated_bytes()
            for batch in func(batches):
                peak_bytes.add(pa.total_allocated_bytes() - baseline_bytes)
                yield batch

        return original_map_in_arrow(df, track_memory, schema)

    large_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "64MB"}
    with patch.object(
        df_class, "mapInArrow", instrumented_map_in_arrow
    ), session_settings(spark, large_batch_conf):
        yield peak_bytes


@contextmanager
def large_batches(spark: SparkSession) -> Iterator[Accumulator]:
    """Count ``mapInArrow`` input and output batches over 3 MiB, with the batch size config unset."""
    large_batch_count = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    threshold_bytes = 3 * MIB
    original_map_in_arrow = df_class.mapInArrow

    def count_large(batches):
        for batch in batches:
            large_batch_count.add(int(batch.nbytes > threshold_bytes))
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: count_large(func(count_large(batches))), schema
        )

    with session_settings(spark, {BATCH_BYTES_CONF: "64MB"}):
        spark.conf.unset(BATCH_BYTES_CONF)
        with patch.object(df_class, "mapInArrow", instrumented_map_in_arrow):
            yield large_batch_count
