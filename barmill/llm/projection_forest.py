"""A forest of random-projection spill trees, built in Spark several levels per pass.

Each tree level has a random direction, and each node splits its points near their median projection
(Dasgupta and Freund, 2008). Points close to a split go to both children (Liu et al., 2004).
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.corpus import uniform
from barmill.operators.joins import lookup_join
from barmill.storage import materialize

_LEVELS_PER_PASS = 8
_SLOTS = 2**_LEVELS_PER_PASS
# A split must prune at least 10% of a node's pairs and avoid dense regions, where it would
# separate many neighbours. A node with no valid split remains a leaf regardless of its size.
_MAX_REMAINING_PAIR_FRACTION = 0.9
_MAX_SPILL_FRACTION = 0.15


@dataclass(frozen=True)
class ForestConfig:
    """Forest hyperparameters. Increasing ``trees`` or ``spill`` improves recall at a higher cost.

    ``spill`` is the overlap margin on each side of a split, as a fraction of the search distance.
    Split thresholds are fitted on about ``sample_size`` of a node's points and then applied to all
    of them.
    """

    trees: int = 8
    leaf_size: int = 128
    spill: float = 0.25
    sample_size: int = 4096
    seed: int = 0


def assign_leaves(
    points: DataFrame, config: ForestConfig, distance: float
) -> DataFrame:
    """Return a (``point_id``, ``leaf``) row for every leaf that each point is assigned to.

    ``points`` has a unique ``point_id``, a ``label`` and a finite, non-zero ``embedding``. Separate
    trees are built per label and embedding dimension. ``distance`` is measured between unit vectors.
    """
    tree_idx = F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1)))
    root_id = F.xxhash64("label", F.size("embedding"), "tree")
    frontier = points.withColumn("tree", tree_idx).select(
        "point_id", "tree", root_id.alias("node")
    )
    leaf_dfs = []
    for depth in count(0, _LEVELS_PER_PASS):
        node_sizes = frontier.groupBy("node").agg(F.count("*").alias("size"))
        oversized_nodes = materialize(
            node_sizes.filter(F.col("size") > config.leaf_size)
        )
        if oversized_nodes.isEmpty():
            break
        projected = points.select(
            "point_id", _random_projections(config, depth).alias("heights")
        )
        tree_projections = F.slice(
            "heights", F.col("tree") * _LEVELS_PER_PASS + 1, _LEVELS_PER_PASS
        )
        node_points = materialize(
            lookup_join(frontier, oversized_nodes, ["node"], "left")
            .join(projected, "point_id")
            .withColumn("heights", tree_projections)
        )
        routed = materialize(
            _split_oversized_nodes(node_points, config, config.spill * distance)
        )
        leaf_dfs.append(routed.filter("is_leaf").drop("is_leaf"))
        frontier = routed.filter(~F.col("is_leaf")).drop("is_leaf")
    assignments = reduce(DataFrame.union, leaf_dfs, frontier)
    return assignments.select("point_id", F.col("node").alias("leaf"))


def unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix with L2-normalized rows."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _random_projections(config: ForestConfig, depth: int) -> Column:
    """Project each point onto this pass's random directions, ordered by tree and then level."""
    width = config.trees * _LEVELS_PER_PASS

    def project(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        projections = np.empty((len(embeddings), width), np.float32)
        for dim in np.unique(dims):
            directions = np.random.default_rng([config.seed, depth]).normal(
                size=(dim, width)
            )
            mask = dims == dim
            projections[mask] = unit_vectors(embeddings.filter(mask)) @ directions
        return pa.ListArray.from_arrays(
            np.arange(len(projections) + 1) * width, projections.ravel()
        )

    return F.arrow_udf(project, "array<float>")("embedding")


def _split_oversized_nodes(
    node_points: DataFrame, config: ForestConfig, margin: float
) -> DataFrame:
    """Fit a subtree for each oversized node and route the node's points through it."""
    sample = node_points.filter(
        uniform("point_id", "node") * F.col("size") < config.sample_size
    )
    subtrees = sample.groupBy("node").applyInArrow(
        lambda group: _fit_subtree(group, config.leaf_size, margin),
        "node bigint, cuts array<float>",
    )
    routed = lookup_join(node_points, materialize(subtrees), ["node"], "left")
    routed = routed.withColumn("slot", F.lit(1))
    slot = F.col("slot")
    for level in range(_LEVELS_PER_PASS):
        signed_distance = F.col("heights")[level] - F.col("cuts")[slot]
        children = (
            F.when(signed_distance.isNull(), F.array(slot))
            .when(signed_distance < -margin, F.array(2 * slot))
            .when(signed_distance > margin, F.array(2 * slot + 1))
            .otherwise(F.array(2 * slot, 2 * slot + 1))
        )
        routed = routed.withColumn("slot", F.explode(children))
    node_id = F.xxhash64("node", slot).alias("node")
    return routed.select("point_id", "tree", node_id, (slot < _SLOTS).alias("is_leaf"))


def _fit_subtree(sample: pa.Table, leaf_size: int, margin: float) -> pa.Table:
    """Fit the split thresholds of one subtree.

    Slots are in heap order: 1 is the root, and ``n`` has children ``2n`` and ``2n + 1``.
    """
    projections = (
        sample["heights"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    points_per_row = sample["size"][0].as_py() / len(sample)
    thresholds = [None] * _SLOTS
    stack = [(1, projections)]
    while stack:
        slot, rows = stack.pop()
        if slot >= _SLOTS or len(rows) * points_per_row <= leaf_size:
            continue
        values = rows[:, slot.bit_length() - 1]
        if (threshold := _find_best_split(np.sort(values), margin)) is not None:
            thresholds[slot] = threshold
            stack.append((2 * slot, rows[values <= threshold + margin]))
            stack.append((2 * slot + 1, rows[values >= threshold - margin]))
    return pa.table(
        {
            "node": sample["node"][:1],
            "cuts": pa.array([thresholds], pa.list_(pa.float32())),
        }
    )


def _find_best_split(sorted_values: np.ndarray, margin: float) -> float | None:
    """Return the valid threshold that leaves the fewest candidate pairs, or None if there is none."""
    thresholds = (sorted_values[1:] + sorted_values[:-1]) / 2
    left_frac = np.searchsorted(sorted_values, thresholds + margin, "right") / len(
        sorted_values
    )
    right_frac = 1 - np.searchsorted(sorted_values, thresholds - margin, "left") / len(
        sorted_values
    )
    pair_frac = left_frac * left_frac + right_frac * right_frac
    is_valid = (pair_frac <= _MAX_REMAINING_PAIR_FRACTION) & (
        left_frac + right_frac - 1 <= _MAX_SPILL_FRACTION
    )
    return (
        float(thresholds[is_valid][pair_frac[is_valid].argmin()])
        if is_valid.any()
        else None
    )
