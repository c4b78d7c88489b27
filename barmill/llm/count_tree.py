"""Exact Jaccard self-join of the sets within one task, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by a vector of its counts per bucket.
The sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The upper
corner of a bounding box gives the same bound for all vectors inside it (Zhang et al., 2017, "An
Efficient Framework for Exact Set Similarity Search using Tree Structure Indexes").
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
_FAN_OUT = 4
# Fewer tokens per hash bucket give a tighter bound at the cost of longer vectors.
_TOKENS_PER_GROUP = 2
_MIN_GROUPS, _MAX_GROUPS = 16, 8192


class TreeNode(NamedTuple):
    """An R-tree node with its set indices, maximum count per bucket, and min and max set size."""

    members: np.ndarray
    upper: np.ndarray
    least: int
    greatest: int
    children: tuple


def cluster_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Assign each set the minimum label in its connected component.

    Each set is a sorted, non-empty array of token hashes. Two sets are connected if they share a
    label or their Jaccard similarity is at least ``percent`` percent. Already connected pairs are
    skipped, pruning whole subtrees where possible, so a cluster of near-duplicates costs about one
    verification per member.
    """
    labels = labels.copy()
    sizes = np.array([len(tokens) for tokens in sets])
    vectors = count_vectors(sets)
    root = _build_tree(np.arange(len(sets)), vectors, sizes)
    for rows, columns in _candidate_leaf_pairs(root, root, labels, percent):
        overlap_bounds = np.minimum(vectors[rows, None], vectors[columns]).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = _meets_jaccard_threshold(
            overlap_bounds, sizes[rows, None] + sizes[columns], percent
        )
        for row, column in zip(
            *np.nonzero(np.triu(is_candidate, 1) if rows is columns else is_candidate)
        ):
            left, right = rows[row], columns[column]
            min_label, max_label = sorted((labels[left], labels[right]))
            if min_label != max_label and _meets_jaccard_threshold(
                _overlap(sets[left], sets[right]), sizes[left] + sizes[right], percent
            ):
                labels[labels == max_label] = min_label
    return labels


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of token counts with one row per set and one column per hash bucket."""
    mean_size = sum(map(len, sets)) // len(sets)
    num_buckets = min(max(mean_size // _TOKENS_PER_GROUP, _MIN_GROUPS), _MAX_GROUPS)
    vectors = np.stack(
        [np.bincount(tokens % num_buckets, minlength=num_buckets) for tokens in sets]
    )
    return vectors.astype(np.min_scalar_type(vectors.max()))


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check whether ``100 * overlap >= percent * union`` using integer arithmetic."""
    return (100 + percent) * overlap >= percent * size_sum


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)


def _build_tree(
    members: np.ndarray, vectors: np.ndarray, sizes: np.ndarray
) -> TreeNode:
    """Bulk-load the tree top-down, splitting nodes on their widest dimension, set size included."""
    node_vectors = vectors[members]
    node_sizes = sizes[members]
    upper, children = node_vectors.max(axis=0), ()
    if len(members) > _LEAF_SIZE:
        widths = upper - node_vectors.min(axis=0)
        split_values = (
            node_sizes
            if np.ptp(node_sizes) > widths.max()
            else node_vectors[:, widths.argmax()]
        )
        num_children = min(_FAN_OUT, -(-len(members) // _LEAF_SIZE))
        partitions = np.array_split(
            members[np.argsort(split_values, kind="stable")], num_children
        )
        children = tuple(
            _build_tree(partition, vectors, sizes) for partition in partitions
        )
    return TreeNode(members, upper, node_sizes.min(), node_sizes.max(), children)


def _candidate_leaf_pairs(
    one: TreeNode, other: TreeNode, labels: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the members of leaf pairs that may contain a new match, given the current labels."""
    member_labels = labels[np.concatenate([one.members, other.members])]
    if member_labels.min() == member_labels.max():
        return
    bound = min(
        int(np.minimum(one.upper, other.upper).sum()), one.greatest, other.greatest
    )
    if not _meets_jaccard_threshold(
        bound, max(one.least, bound) + max(other.least, bound), percent
    ):
        return
    if not one.children and not other.children:
        yield one.members, other.members
        return
    if one is other:
        child_pairs = [*zip(one.children, one.children), *combinations(one.children, 2)]
    else:
        child_pairs = product(one.children or [one], other.children or [other])
    for pair in child_pairs:
        yield from _candidate_leaf_pairs(*pair, labels, percent)
