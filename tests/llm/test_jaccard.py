"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.errors import SettingsError
from barmill.llm import count_tree
from barmill.llm.jaccard import PieceSize, jaccard_groups
from barmill.llm.shingles import shingle_sets
from tests.llm.support import (
    collect_by_id,
    documents,
    brute_force_components,
    generate_text,
    words_of,
)
from tests.support import assert_rows, create_df


def _shingles(text: str | None, width: int = 5) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def _brute_force(sets: dict, percent: int) -> dict:
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    return brute_force_components(sets, edges)


def _generate_corpus() -> list[str]:
    rng = random.Random(3)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 2)] = generate_text(rng, 1, "bb").split()
        return " ".join(words)

    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(base, rng.randint(0, 5)) for _ in range(150)]
    texts += [f"{generate_text(rng, rng.randint(1, 40))} {passage}" for _ in range(100)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(100)]
    revision = generate_text(rng, 150)
    for _ in range(30):
        texts.append(revision := apply_random_edits(revision, 2))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "piece"), [(80, PieceSize(sets=8)), (55, PieceSize())]
)
def test_groups_match_brute_force(spark, percent, piece):
    texts = dict(enumerate(_generate_corpus()))
    sets = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    expected = {
        n: (len(sets[n]), root) for n, root in _brute_force(sets, percent).items()
    }
    result = jaccard_groups(
        documents(spark, texts.items()), percent=percent, piece=piece
    )
    assert collect_by_id(result, "n_shingles", "component_id") == expected


def test_handles_edge_case_rows_and_exact_threshold(spark):
    long_text = generate_text(random.Random(4), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  Words"),
        (5, "two\x0bwords\r\n"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
        (9, "a b c d e f g h"),
        (10, "a b c d e f g h i"),
        (10, "a b c d e f g h i"),
        (11, "k l m n o p q"),
        (12, "k l m n o p q r"),
        (None, "two words"),
        (-14, long_text),
        (13, f"{long_text} end"),
    ]
    size = len(_shingles(long_text))
    docs = create_df(
        spark, "doc_id bigint, text string, shingles int, component_id string", rows
    )
    assert collect_by_id(jaccard_groups(docs), "n_shingles", "component_id") == {
        **{
            1: (0, 1),
            2: (0, 2),
            3: (0, 3),
            4: (1, 4),
            5: (1, 4),
            6: (1, 6),
            7: (1, 7),
            8: (1, 8),
        },
        **{
            9: (4, 9),
            10: (5, 9),
            11: (3, 11),
            12: (4, 12),
            -14: (size, -14),
            13: (size + 1, -14),
        },
    }


def test_empty_input_returns_no_rows_and_invalid_settings_raise(spark):
    assert_rows(jaccard_groups(documents(spark, [])), [])
    with pytest.raises(SettingsError):
        jaccard_groups(documents(spark, []), percent=0)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sets(st.integers(-20, 20), min_size=1), min_size=1, max_size=70),
    st.integers(30, 100),
)
def test_count_tree_clusters_match_brute_force(sets, percent):
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    labels = count_tree.cluster_similar_sets(arrays, np.arange(len(sets)), percent)
    assert dict(enumerate(labels)) == _brute_force(dict(enumerate(sets)), percent)


def test_bound_prunes_unrelated_sets_and_duplicates_are_verified_once(monkeypatch):
    calls, overlap = [], count_tree._overlap
    monkeypatch.setattr(
        count_tree, "_overlap", lambda *pair: calls.append(1) or overlap(*pair)
    )
    unrelated = list(np.sort(np.random.default_rng(5).integers(0, 2**62, (300, 200))))
    count_tree.cluster_similar_sets(unrelated + unrelated[:1] * 300, np.arange(600), 80)
    assert len(calls) == 300


@settings(deadline=None)
@given(
    st.lists(st.text("aAb é\n\x0c\x1c\xa0", max_size=30), min_size=1), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(texts), width).to_pylist()
    ]
    unhashed = [_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected
