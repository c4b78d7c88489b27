"""Approximate nearest neighbour search over instruments by cosine similarity of their returns.

Uses locality-sensitive hashing (LSH): each hash table buckets instruments by their closest random
directions, so similar instruments tend to collide. Large buckets are split into shards of bounded
size, each ranked with one matrix product, so the cost per table is linear in the number of
instruments. Tables are added until the results for a sample are within tolerance of exact search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.errors import ModelError
from barmill.operators.joins import lookup_join
from barmill.operators.series import align_series, build_day_axis
from barmill.storage import create_empty_df, materialize

_PAIR_SCHEMA = "isin string, neighbour_isin string, similarity double"
# The last table in each group of this size uses random buckets, so even opposite vectors can collide.
_INITIAL_HASH_TABLES = 6
_MAX_DIRECTIONS = 64
# Round off floating-point error, which varies with matrix shape, so that equal cosines tie.
_COSINE_DIGITS = 13


def find_nearest_neighbours(
    vectors: DataFrame,
    neighbours: int = 5,
    tolerance: float = 0.05,
    shard_size: int = 1024,
    sample_size: int = 256,
    max_tables: int | None = None,
) -> DataFrame:
    """Return ``isin, place, neighbour_isin, similarity``, ranked by descending exact cosine.

    Each instrument gets ``neighbours`` matches, or all other instruments if there are fewer. The
    search stops once the total similarity for ``sample_size`` instruments is within ``tolerance``
    of the optimum. Raises :class:`ModelError` if ``max_tables`` is set and is not enough.
    """
    count = vectors.count()
    top_neighbours = _select_top_neighbours(
        create_empty_df(vectors.sparkSession, _PAIR_SCHEMA), neighbours
    )
    if count < 2:
        return top_neighbours
    sample_rows = vectors.orderBy(F.xxhash64("isin"), "isin").take(sample_size)
    sample = pd.DataFrame(sample_rows, columns=vectors.columns)
    exact_sum = _exact_similarity_sum(vectors, sample, neighbours, shard_size)
    sample_similarity = F.when(
        F.col("isin").isin(list(sample["isin"])), F.col("similarity")
    )

    num_buckets = 2 * math.ceil(count / shard_size)
    tables = range(_INITIAL_HASH_TABLES)
    while max_tables is None or tables.stop <= max_tables:
        candidates = _search_hash_tables(
            vectors, tables, num_buckets, neighbours, shard_size
        )
        top_neighbours = materialize(
            _select_top_neighbours(
                top_neighbours.drop("place").unionByName(candidates), neighbours
            )
        )
        num_pairs, approx_sum = top_neighbours.agg(
            F.count("*"), F.sum(sample_similarity)
        ).first()
        is_complete = num_pairs == count * min(neighbours, count - 1)
        if is_complete and approx_sum >= exact_sum - tolerance * abs(exact_sum) - 1e-9:
            return top_neighbours
        tables = range(tables.stop, 2 * tables.stop)
    raise ModelError(
        f"{max_tables} hash tables left the neighbours too far off; raise shard_size"
    )


def _select_top_neighbours(pairs: DataFrame, neighbours: int) -> DataFrame:
    rank_window = Window.partitionBy("isin").orderBy(
        F.desc("similarity"), "neighbour_isin"
    )
    return (
        pairs.repartition("isin")
        .groupBy("isin", "neighbour_isin")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "isin",
            F.row_number().over(rank_window).alias("place"),
            "neighbour_isin",
            "similarity",
        )
        .where(F.col("place") <= neighbours)
    )


def _iter_batches(rows: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _exact_similarity_sum(
    vectors: DataFrame, sample: pd.DataFrame, neighbours: int, shard_size: int
) -> float:
    def rank_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            chunk for batch in batches for chunk in _iter_batches(batch, shard_size)
        )
        return (_brute_force_knn(sample, chunk, neighbours) for chunk in chunks)

    exact_neighbours = _select_top_neighbours(
        vectors.mapInPandas(rank_batches, _PAIR_SCHEMA), neighbours
    )
    return exact_neighbours.agg(F.sum("similarity")).first()[0]


def _search_hash_tables(
    vectors: DataFrame,
    tables: range,
    num_buckets: int,
    neighbours: int,
    shard_size: int,
) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def assign_buckets(series: pd.DataFrame) -> pd.Series:
        hashes = [
            _hash(chunk, tables, num_buckets)
            for chunk in _iter_batches(series, shard_size)
        ]
        return pd.Series(list(np.vstack(hashes)))

    def rank_shard(shard: pd.DataFrame) -> pd.DataFrame:
        return _brute_force_knn(shard, shard, neighbours)

    lsh_buckets = F.posexplode(assign_buckets(F.struct("days", "returns"))).alias(
        "table", "cell"
    )
    is_random_table = F.col("table") % _INITIAL_HASH_TABLES == _INITIAL_HASH_TABLES - 1
    random_bucket = F.pmod(
        F.xxhash64(F.col("table") + tables.start, "isin"), num_buckets
    )
    bucketed = vectors.select("*", lsh_buckets)
    bucketed = bucketed.withColumn(
        "cell", F.when(is_random_table, random_bucket).otherwise(F.col("cell"))
    )
    shard_counts = bucketed.groupBy("table", "cell").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    return (
        lookup_join(bucketed, materialize(shard_counts), ["table", "cell"])
        .withColumn(
            "shard", F.pmod(F.xxhash64("isin", F.col("table") + tables.start), "shards")
        )
        .groupBy("table", "cell", "shard")
        .applyInPandas(rank_shard, _PAIR_SCHEMA)
    )


def _hash(series: pd.DataFrame, tables: range, num_buckets: int) -> np.ndarray:
    """Hash the series into about ``num_buckets`` buckets per table by nearest random directions."""
    num_levels = math.ceil(math.log(num_buckets, _MAX_DIRECTIONS))
    num_directions = math.ceil(num_buckets ** (1 / num_levels))
    day_axis = build_day_axis(series["days"])
    # Seed the projections per day so that all tasks agree on them, whichever days they hold.
    shape = (len(tables), num_levels, num_directions)
    day_rngs = [
        np.random.default_rng([tables.start, day % 2**32]) for day in day_axis.tolist()
    ]
    projections = np.stack([rng.standard_normal(shape) for rng in day_rngs])
    nearest_directions = np.tensordot(
        _unit_rows(series, day_axis), projections, 1
    ).argmax(axis=3)
    return nearest_directions @ num_directions ** np.arange(num_levels)


def _brute_force_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, neighbours: int
) -> pd.DataFrame:
    """Return each query's nearest candidates, excluding itself and breaking ties by lowest isin."""
    candidates, day_axis = candidates.sort_values("isin"), build_day_axis(
        [*queries["days"], *candidates["days"]]
    )
    cosines = _unit_rows(queries, day_axis) @ _unit_rows(candidates, day_axis).T
    self_indices = pd.Index(candidates["isin"]).get_indexer(queries["isin"])
    cosines[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

    row_indices = np.arange(len(queries))
    neighbour_indices, similarities = [], []
    for _ in range(neighbours):
        neighbour_indices.append(cosines.argmax(axis=1))
        similarities.append(cosines[row_indices, neighbour_indices[-1]])
        cosines[row_indices, neighbour_indices[-1]] = -np.inf
    pairs = pd.DataFrame(
        {
            "isin": np.tile(queries["isin"], neighbours),
            "neighbour_isin": candidates["isin"].to_numpy()[
                np.concatenate(neighbour_indices)
            ],
            "similarity": np.concatenate(similarities).round(_COSINE_DIGITS),
        }
    )
    return pairs[np.isfinite(pairs["similarity"])]


def _unit_rows(series: pd.DataFrame, day_axis: np.ndarray) -> np.ndarray:
    matrix = align_series(series["days"], series["returns"], day_axis)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
