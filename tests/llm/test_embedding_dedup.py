"""Test embedding deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from barmill.llm.embedding_dedup import dedup_embeddings, candidate_pair_mask, sketch
from barmill.llm.projection_forest import ForestConfig, assign_leaves
from tests.llm.support import collect_by_id, brute_force_components
from tests.support import assert_rows, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _brute_force(vectors: np.ndarray, labels: np.ndarray) -> dict:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit @ unit.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )
    roots = brute_force_components(
        range(len(unit)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        node: (adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    }


@pytest.fixture(scope="module")
def planted(spark):
    """Return near-threshold pairs, a noisy cluster, duplicates and a chain, with ground truth."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 24))
    angles = np.arange(12) * 0.15
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:400] * 3 + rng.normal(0, 0.6, (400, 24)),
            base_vectors[500] + rng.normal(0, 0.13, (300, 24)),
            np.repeat(base_vectors[:1], 200, axis=0),
            np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 22))]),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return create_df(spark, SCHEMA, rows), _brute_force(vectors, labels)


def test_default_forest_matches_brute_force_with_small_tiles(planted):
    vectors, expected = planted
    result = dedup_embeddings(vectors, piece_rows=64)
    assert collect_by_id(result, "n_links", "component_id", "kept") == expected


def test_deep_trees_have_no_false_positives_and_high_recall(planted):
    vectors, expected = planted
    result = dedup_embeddings(vectors, forest=ForestConfig(leaf_size=12))
    actual = collect_by_id(result, "n_links", "component_id", "kept")
    links, true_links = (
        np.array([by_id[n][0] for n in expected]) for by_id in (actual, expected)
    )
    assert (links <= true_links).all() and links.sum() >= 0.999 * true_links.sum()
    assert all(actual[vec_id][1:] == values[1:] for vec_id, values in expected.items())


def test_trees_split_into_small_overlapping_leaves(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 16)).tolist()
    points = create_df(spark, SCHEMA, [(n, v, 0) for n, v in enumerate(vectors)])
    forest = ForestConfig(trees=1, leaf_size=50)
    leaves = assign_leaves(
        points.withColumnRenamed("vec_id", "point_id"), forest, 0.2
    ).toPandas()
    assert set(leaves.point_id) == set(range(2000))
    assert 2000 < len(leaves) < 3000 and leaves.leaf.value_counts().max() <= 50


@pytest.mark.parametrize("length", [2, 24, 768])
def test_sketch_filter_keeps_pairs_at_threshold_and_prunes_distant_pairs(spark, length):
    # Heavy tails produce vectors with one dominant component, which have the coarsest sketches.
    planes, _ = np.linalg.qr(np.random.default_rng(3).standard_cauchy((100, length, 2)))
    angles = np.arccos([1, 0.98, 0.85])
    vectors = (
        (planes @ [np.cos(angles), np.sin(angles)])
        .transpose(0, 2, 1)
        .reshape(-1, length)
    )
    df = create_df(
        spark, SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    sketches = df.orderBy("vec_id").select(sketch()).toArrow()[0].combine_chunks()
    for start in range(0, len(vectors), 3):
        assert candidate_pair_mask(sketches[start : start + 3], 0.98)[0].tolist() == [
            True,
            True,
            False,
        ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e300, 0.0], 1), (1, [1e300, 0.0], 1), (2, [1e-300, -0.0], 1)]
    rows += [(None, [1.0, 0.0], 1), (3, [1e-300, 0.0], 1)]
    vectors = create_df(spark, f"{SCHEMA}, kept string, point_id int", rows)
    linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert_rows(dedup_embeddings(vectors), singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_embeddings(create_df(spark, SCHEMA, [])), [])
