"""Cluster near-duplicate embeddings by cosine similarity using a random projection forest."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.corpus import bind_once, deduplicate_by_id
from barmill.llm.kernels import counts_to_offsets
from barmill.llm.projection_forest import ForestConfig, assign_leaves, unit_vectors
from barmill.llm.tiles import TILE_COLUMNS, into_tiles
from barmill.operators.graph import connected_components
from barmill.operators.joins import lookup_join
from barmill.storage import materialize

_MATCH_SCHEMA = "point_id bigint, links bigint, root bigint"
_CANDIDATE_SCHEMA = "kind bigint, point_id bigint, root bigint"
_SKETCH_MAX = 127
# Tolerance in radians for double-precision rounding error, sufficient even near a cosine of 1.
_ANGLE_MARGIN = 1e-6


def dedup_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    piece_rows: int = 768,
) -> DataFrame:
    """Cluster vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (minimum id in the
    connected component) and ``kept`` (true for the vector with that id). Every match is verified in
    double precision; a pair is missed only if it shares no leaf in any tree.

    Identical vectors are collapsed into one point. Leaves are prefiltered using int8 sketches, with
    a quantization tolerance that prevents false negatives, so only candidates are shuffled with
    their full embeddings. A leaf that cannot be split is compared in tiles of ``piece_rows`` by
    ``piece_rows``, which return match counts and spanning edges rather than all pairs.

    A vector never matches if its label is null, or if it is null, empty or zero or has a null or
    non-finite component. Vectors of different dimensions never match. Rows with a null ``vec_id``
    are dropped, duplicate ids resolve to the greatest row, and other columns are not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    vectors = deduplicate_by_id(vectors, "vec_id")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    points = materialize(
        vectors.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("point_id"), F.count("*").alias("copies"))
    )

    leaves = assign_leaves(points, forest, (2 - 2 * min_cosine) ** 0.5)
    leaves = materialize(
        _prefilter_leaves(points, leaves, min_cosine, forest.leaf_size, piece_rows)
    )
    matches = materialize(_compare_in_leaves(points, leaves, min_cosine, piece_rows))
    match_counts = matches.groupBy("point_id").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.select("point_id", "root").toDF("left", "right")
    )

    duplicate_points = points.filter(F.col("copies") > 1)
    component_id = F.coalesce("component", "point_id")
    return (
        lookup_join(vectors, duplicate_points, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("point_id", "vec_id").alias("point_id"), "copies")
        .transform(lookup_join, materialize(match_counts), ["point_id"], "left")
        .transform(
            lookup_join, components.toDF("point_id", "component"), ["point_id"], "left"
        )
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def sketch() -> Column:
    """Quantize ``embedding`` to int8, scaling by its maximum absolute value."""

    def quantize(max_abs: Column) -> Column:
        return F.transform("embedding", lambda x: F.rint(x / max_abs * _SKETCH_MAX))

    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return bind_once(max_abs, quantize).cast("array<tinyint>")


def candidate_pair_mask(sketches: pa.Array, min_cosine: float) -> np.ndarray:
    """Return a mask of the sketch pairs whose original vectors could reach ``min_cosine``."""
    vectors = (
        sketches.flatten().to_numpy().astype(np.float64).reshape(len(sketches), -1)
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    # The quantization error is at most 0.5 per component, which bounds each vector's angular error.
    angle_error = np.arcsin(min(np.sqrt(vectors.shape[1]) / 2 / norms.min(), 1))
    max_angle = np.arccos(min_cosine) + 2 * angle_error + _ANGLE_MARGIN
    vectors /= norms
    return vectors @ vectors.T >= (np.cos(max_angle) if max_angle < np.pi else -np.inf)


def _find_oversized_leaves(leaves: DataFrame, piece_rows: int) -> DataFrame:
    piece_counts = leaves.groupBy("leaf").agg(
        F.ceil(F.count("*") / piece_rows).alias("pieces")
    )
    return materialize(piece_counts.filter(F.col("pieces") > 1))


def _prefilter_leaves(
    points: DataFrame,
    leaves: DataFrame,
    min_cosine: float,
    leaf_size: int,
    piece_rows: int,
) -> DataFrame:
    """Prune leaf assignments, ensuring that matching points that shared a leaf still share one.

    Candidates are regrouped by the minimum id in their component, so neighbors found by every tree
    are compared only once. Oversized leaves pass through unchanged.
    """
    leaves = lookup_join(
        leaves, _find_oversized_leaves(leaves, piece_rows), ["leaf"], "left"
    )
    within_limit = F.col("pieces").isNull()
    blocking_key = F.xxhash64("label", F.size("embedding")).alias("kind")
    candidates = materialize(
        points.select("point_id", blocking_key, sketch().alias("sketch"))
        .join(leaves.filter(within_limit), "point_id")
        .groupBy("kind", "leaf")
        .agg(F.collect_list(F.struct("point_id", "sketch")).alias("members"))
        .mapInArrow(partial(_find_candidate_points, min_cosine), _CANDIDATE_SCHEMA)
        .distinct()
    )
    leaf_id = F.xxhash64(
        "kind", F.pmod(F.xxhash64("root"), candidates.count() // leaf_size + 1)
    )
    regrouped = candidates.select("point_id", leaf_id.alias("leaf")).distinct()
    return regrouped.union(leaves.filter(~within_limit).select("point_id", "leaf"))


def _find_candidate_points(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each leaf's candidate points with the minimum id in their connected component."""
    for batch in batches:
        members = batch["members"]
        ids, sketches = members.flatten().flatten()
        ids = ids.to_numpy()
        is_candidate = np.zeros(len(ids), bool)
        roots = ids.copy()
        for start, end in pairwise(
            counts_to_offsets(members.value_lengths().to_numpy())
        ):
            mask = candidate_pair_mask(sketches[start:end], min_cosine)
            local_idx = np.flatnonzero(mask.sum(axis=1) > 1)
            local_idx = local_idx[ids[start + local_idx].argsort()]
            batch_idx = start + local_idx
            is_candidate[batch_idx] = True
            roots[batch_idx] = ids[batch_idx][
                _connected_components(mask[np.ix_(local_idx, local_idx)])
            ]
        keys = batch["kind"].take(members.value_parent_indices())
        yield pa.record_batch({"kind": keys, "point_id": ids, "root": roots}).filter(
            is_candidate
        )


def _compare_in_leaves(
    points: DataFrame, leaves: DataFrame, min_cosine: float, piece_rows: int
) -> DataFrame:
    leaves_by_point = leaves.groupBy("point_id").agg(
        F.collect_list("leaf").alias("leaves")
    )
    members = points.join(leaves_by_point, "point_id").withColumn(
        "leaf", F.explode("leaves")
    )
    n_pieces = F.coalesce("pieces", F.lit(1))
    return (
        lookup_join(
            members, _find_oversized_leaves(leaves, piece_rows), ["leaf"], "left"
        )
        .transform(into_tiles, F.pmod(F.xxhash64("point_id"), n_pieces), n_pieces)
        .groupBy("label", "leaf", *TILE_COLUMNS)
        .applyInArrow(lambda tile: _match_tile(tile, min_cosine), _MATCH_SCHEMA)
    )


def _match_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the match count and component root (minimum id) of each matched point in a tile."""
    tile = tile.sort_by("point_id")
    vectors = unit_vectors(tile["embedding"].combine_chunks())
    adjacency = np.triu(vectors @ vectors.T >= min_cosine, 1)
    if tile["tile_row"][0] != tile["tile_column"][0]:
        piece_ids = tile["piece"].to_numpy()
        adjacency &= piece_ids[:, None] != piece_ids
    adjacency |= adjacency.T
    if adjacency.any():
        adjacency &= ~_share_earlier_leaf(tile)

    has_match = adjacency.any(axis=1)
    adjacency = adjacency[np.ix_(has_match, has_match)]
    ids, copies = (tile[name].to_numpy()[has_match] for name in ("point_id", "copies"))
    return pa.table(
        {
            "point_id": ids,
            "links": adjacency @ copies,
            "root": ids[_connected_components(adjacency)],
        }
    )


def _share_earlier_leaf(tile: pa.Table) -> np.ndarray:
    """Flag pairs that share a leaf with a lower id, so each pair is counted once per forest."""
    leaf_lists = tile["leaves"].combine_chunks()
    row_idx = leaf_lists.value_parent_indices().to_numpy()
    leaves = leaf_lists.flatten().to_numpy()
    _, codes, member_counts = np.unique(leaves, return_inverse=True, return_counts=True)
    is_shared = (leaves < tile["leaf"][0].as_py()) & (member_counts[codes] > 1)
    shared_codes, col_idx = np.unique(codes[is_shared], return_inverse=True)
    membership = np.zeros((len(tile), len(shared_codes)), np.float32)
    membership[row_idx[is_shared], col_idx] = 1
    return membership @ membership.T > 0


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the minimum index in its component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
