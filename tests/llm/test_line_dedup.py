"""Test cross-document line deduplication against a pure Python reference implementation."""

import random
from collections import defaultdict

import pytest

from barmill.llm.line_dedup import dedup_lines, build_keep_bitmaps
from barmill.session import session_settings
from tests.llm.support import collect_by_id, documents
from tests.support import assert_rows, create_df


def _brute_force(texts: dict, min_docs: int, min_chars: int, keep_first: bool) -> dict:
    occurrences_by_key = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate(text.split("\n")):
            occurrences_by_key[line.encode().strip().lower().decode()].append(
                (doc_id, line_no)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= min_chars
        and len({doc_id for doc_id, _ in occurrences}) >= min_docs
        for occurrence in occurrences[keep_first:]
    }
    results = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in dropped
        ]
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


@pytest.mark.parametrize(("min_chars", "keep_first"), [(1, False), (3, True)])
def test_keys_spanning_partitions_and_batches_match_brute_force(
    spark, min_chars, keep_first
):
    rng = random.Random(6)
    line_pool = (
        ["Hot line", " hot LINE\r"] * 40
        + ["", " ", "éé"] * 5
        + [f"é{n}" for n in range(110)]
    )
    texts = {
        n: "\n".join(rng.choices(line_pool, k=rng.randint(1, 20))) for n in range(200)
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        docs = documents(spark, texts.items())
        result = dedup_lines(docs, min_chars=min_chars, keep_first=keep_first)
    expected = _brute_force(texts, 10, min_chars, keep_first)
    assert collect_by_id(result, "text", "n_lines", "n_dropped") == expected


def test_bitmap_encodes_keep_drop_transitions(spark):
    docs = documents(spark, [(1, "x\nx\nown\nx"), (2, "first\nX"), (3, "alone")])
    bitmaps = build_keep_bitmaps(docs, min_docs=2, min_chars=1, keep_first=False)
    assert collect_by_id(bitmaps, "bitmap") == {1: ([0, 2, 3, 4],), 2: ([1, 2],)}


def test_handles_edge_case_rows(spark):
    unique_lines = [f"own {n}" for n in range(50_000)]
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "shared", "c"),
        (4, "\nshared\n".join(unique_lines), None),
        (5, "twice\ntwice\nÉ", "e"),
        (5, "twice\ntwice\nÉ", "e"),
        (None, "twice", "f"),
        (6, "é", "g"),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, bitmap string, n_lines string", rows
    )
    assert_rows(
        dedup_lines(docs, min_docs=2),
        [
            (1, "", "a", 1, 0),
            (2, "", "b", 1, 0),
            (3, "", "c", 1, 1),
            (4, "\n".join(unique_lines), None, 99_999, 49_999),
            (5, "twice\ntwice\nÉ", "e", 3, 0),
            (6, "é", "g", 1, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(documents(spark, [])), [])
