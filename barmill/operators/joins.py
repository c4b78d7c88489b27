"""Equi-joins for tables with skewed join keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from barmill.functions.columns import named
from barmill.session import get_broadcast_limit, get_shuffle_partitions

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_WORD_BYTES = 8
# A hot key is split into salt buckets of at most this fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.25
_SAMPLE_FRACTION = 0.02


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup``.

    Broadcasts the lookup if its estimated size fits ``spark.barmill.maxBroadcastBytes``, which
    avoids shuffling ``rows``; otherwise uses a salted join. Estimating the size takes an extra
    scan, so materialize the lookup first if it is expensive to compute.
    """
    return choose_join(lookup)(rows, lookup, keys, how)


def join_with_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Join ``rows`` to its own materialized aggregate, with per-key row counts in ``count_column``.

    The counts identify the hot keys, which avoids an extra scan to sample ``rows``.
    """
    if _fits_broadcast(aggregated_df):
        return _broadcast_join(rows, aggregated_df, keys, "inner")
    key_hash = F.xxhash64(*keys)
    if hot_keys := _pieces(
        aggregated_df.select(key_hash.alias("_key"), F.col(count_column).alias("count"))
    ):
        rows, aggregated_df = _salt(rows, aggregated_df, key_hash, hot_keys, "_salt")
        return rows.join(aggregated_df, [*keys, "_salt"]).drop("_salt")
    return rows.join(aggregated_df, list(keys))


def choose_join(lookup: DataFrame) -> Join:
    """Estimate the size of ``lookup`` once and return a join strategy for tables of that size."""
    return choose_join_for_size(
        lookup.sparkSession, lookup.agg(estimate_size_bytes(lookup)).first()[0]
    )


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an expression estimating the size of ``rows``, for use in an existing aggregation."""
    row_bytes = sum(
        _estimate_value_bytes(named(field.name), field.dataType)
        for field in rows.schema
    )
    return F.zeroifnull(F.sum(row_bytes))


def choose_join_for_size(spark: SparkSession, size_bytes: float) -> Join:
    """Return the join strategy for a lookup size given by :func:`estimate_size_bytes`."""
    return _broadcast_join if size_bytes <= get_broadcast_limit(spark) else salted_join


def stream_lookup_join(
    stream: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    pieces: int = 32,
) -> DataFrame:
    """Streaming variant of :func:`lookup_join`, where hot keys cannot be detected in advance.

    If the lookup exceeds the broadcast limit, every key is salted into ``pieces`` buckets.
    """
    if _fits_broadcast(lookup):
        return _broadcast_join(stream, lookup, keys, how)
    salted_stream = stream.withColumn("_salt", F.pmod(_salt_hash(stream), pieces))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))
    )
    return salted_stream.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(F.broadcast(lookup), list(keys), how)


def _fits_broadcast(rows: DataFrame) -> bool:
    return choose_join(rows) is _broadcast_join


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(word_bytes + F.octet_length(value), word_bytes)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        # Nested values take at least two characters of JSON for each word in memory.
        return F.coalesce(
            word_bytes + F.octet_length(F.to_json(value)) * word_bytes / 2, word_bytes
        )
    return word_bytes


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Hot keys are detected by sampling, which affects partitioning but never the result. Rows with
    a hot key are salted, and only the matching rows on the other side are replicated. Inner joins
    handle skew on both sides, other join types only in ``rows``. Set ``unique`` if the keys of
    ``rows`` are known to be unique, to skip its sampling scan.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a salted join is one of {_JOIN_TYPES}, not {how!r}")
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in keys]
    )
    row_hot_keys = None if unique else find_hot_keys(rows, key_hash)
    lookup_hot_keys = find_hot_keys(lookup, key_hash) if how == "inner" else None
    salt_columns = []
    if row_hot_keys:
        salt_columns.append("_salt")
        rows, lookup = _salt(rows, lookup, key_hash, row_hot_keys, salt_columns[-1])
    if lookup_hot_keys:
        salt_columns.append("_lookup_salt")
        lookup, rows = _salt(lookup, rows, key_hash, lookup_hot_keys, salt_columns[-1])
    return rows.join(lookup, [*keys, *salt_columns], how).drop(*salt_columns)


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: Column,
    hot_keys: pa.Table,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    bucket_counts = F.broadcast(skewed_df.sparkSession.createDataFrame(hot_keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key).join(bucket_counts, "_key", "left")
        return joined_df.withColumn(salt_column, salt).drop("_key", "_pieces")

    max_salt = F.coalesce(F.col("_pieces") - 1, F.lit(0))
    row_salt = F.when(max_salt > 0, F.pmod(_salt_hash(skewed_df), "_pieces")).otherwise(
        0
    )
    return with_salt(skewed_df, row_salt), with_salt(
        other_df, F.explode(F.sequence(F.lit(0), max_salt))
    )


def _salt_hash(rows: DataFrame) -> Column:
    """Hash row values and partition ID to keep salts stable on retry and spread duplicate rows."""
    return F.xxhash64(F.spark_partition_id(), *map(named, rows.columns))


def find_hot_keys(rows: DataFrame, key: Column) -> pa.Table:
    """Sample ``rows`` and return each hot ``_key`` with its salt bucket count, ``_pieces``."""
    sample = rows.select(key.alias("_key")).sample(_SAMPLE_FRACTION, seed=0)
    return _pieces(sample.groupBy("_key").count())


def _pieces(key_counts: DataFrame) -> pa.Table:
    """Return the keys that need multiple salt buckets; there are fewer than ``total_buckets``."""
    total_buckets = (
        get_shuffle_partitions(key_counts.sparkSession) / _SALT_BUCKET_FRACTION
    )
    total_rows = key_counts.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(F.col("count") * total_buckets / total_rows).alias("_pieces")
    return key_counts.select("_key", num_buckets).filter(F.col("_pieces") > 1).toArrow()
