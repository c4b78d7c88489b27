"""Test token ids against the reference tokenizer, solver optimality and lossless packing."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.errors import SettingsError
from barmill.llm.packing import (
    ID_TYPE,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
    tokenize_into_pieces,
)
from barmill.llm.packing_plan import (
    exact_fit_combinations,
    plan_splits,
    plan_sequences,
    solve_repeats,
)
from barmill.llm.queries import TOKENIZER
from barmill.llm.tokens import TokenEncoder, read_tokenizer
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, create_df

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000'sré€😀1.,|",
    "  ",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
)
HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 500, 10**12]), min_size=1, max_size=40
)


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_word_lookup_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_tokenizer_is_cached_per_worker():
    texts = pa.array(["kalo mi nuta"])
    first_ids, _ = TokenEncoder(read_tokenizer(TOKENIZER)).encode(texts)
    with patch("barmill.llm.tokens.Tokenizer", wraps=Tokenizer) as mock_tokenizer:
        second_ids, _ = TokenEncoder(read_tokenizer(TOKENIZER)).encode(texts)
    assert not mock_tokenizer.from_str.called
    assert second_ids.tolist() == first_ids.tolist()


@settings(deadline=None)
@given(HISTOGRAMS)
def test_solution_satisfies_optimality_conditions(counts):
    histogram = np.array([0, *counts])
    combinations = exact_fit_combinations(len(counts))
    matrix = np.stack(
        [np.bincount(row, minlength=len(histogram))[1:] for row in combinations]
    )
    repeats = solve_repeats(combinations, histogram)
    gains = matrix @ (counts - repeats @ matrix) / max(*counts, 1)
    assert (
        repeats.min() >= 0 and gains.max() < 1e-6 and np.allclose(gains[repeats > 0], 0)
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_uses_every_piece_once_without_exceeding_window(counts):
    packed_counts = Counter()
    for contents, repeats in plan_sequences(np.array([0, *counts])):
        assert sum(contents.elements()) <= len(counts)
        packed_counts.update(
            {length: count * repeats for length, count in contents.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_solver_finds_perfect_packing_missed_by_greedy_longest_first():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    assert sum(pattern.repeats for pattern in plan_sequences(histogram)) == 900


def _check_round_trip_and_get_fill_ratio(packed, rows, tokenizer_json, window) -> float:
    """Assert that every token of ``rows`` is packed exactly once and return the fill ratio."""
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed, window=window).collect()
    }

    actual = Counter()
    for piece in packed.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        for i in range(piece.length):
            actual[
                piece.doc_id, piece.doc_tokens, piece.start + i, ids[piece.offset + i]
            ] += 1
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), i, token) for i, token in enumerate(ids))
    assert actual == expected
    assert sum(row.n_tokens for row in sequences.values()) == expected.total()
    assert sorted(sequences) == list(range(len(sequences)))
    return expected.total() / (window * len(sequences))


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(22)
    tokenizer_json = read_tokenizer(TOKENIZER)
    window = 64
    rows = [(doc_id, generate_text(rng, rng.randint(1, 40))) for doc_id in range(600)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, generate_text(rng, 20_000)),
        (None, "kalo"),
        rows[0],
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, length string, offset int", rows
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_json, window=window), window=window, cell=1
    )
    assert (
        _check_round_trip_and_get_fill_ratio(packed, rows, tokenizer_json, window)
        > 0.99
    )


@pytest.mark.parametrize("lengths", [[130], [156], [90], [135, 170, 230, 256 + 140]])
def test_poorly_fitting_documents_are_split_to_fill_windows(spark, lengths):
    tokenizer_json = read_tokenizer(TOKENIZER)
    window = 256
    rows = [
        (n, f" {n % 10} the" * (lengths[n % len(lengths)] // 2)) for n in range(800)
    ]
    rows += [(-1, None), (None, rows[0][1]), rows[1]]
    docs = create_df(spark, "doc_id bigint, text string, step string, mark int", rows)
    packed = pack_documents(docs, tokenizer_json, window=window, cell=2)
    assert (
        _check_round_trip_and_get_fill_ratio(packed, rows, tokenizer_json, window)
        > 0.96
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_splits_are_planned_only_when_savings_exceed_threshold(counts):
    histogram = np.array([0, *counts])
    patterns = plan_sequences(histogram)
    n_sequences = sum(pattern.repeats for pattern in patterns)
    min_sequences = -(-histogram @ np.arange(len(histogram)) // len(counts))
    splits = plan_splits(histogram, patterns, 0.02)
    assert (splits is None) == (n_sequences - min_sequences <= 0.02 * n_sequences)
    assert splits is None or (0 < max(splits.shares) <= 1 and min(splits.gaps) > 0)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (0, 0, 4, b"\1\0\0\0" * 4),
        (1, 0, 2, b"\2\0\0\0" * 2),
        (1, 2, 1, b"\3\0\0\0"),
    ]
    packed = create_df(
        spark, "sequence_id bigint, offset bigint, length bigint, ids binary", rows
    )
    sequences = (
        build_padded_sequences(packed, window=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    actual = [
        (np.frombuffer(row.ids, ID_TYPE).tolist(), row.offsets) for row in sequences
    ]
    assert actual == [([1, 1, 1, 1], [0]), ([2, 2, 3, 9, 9, 9], [0, 2])]


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert_rows(
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), read_tokenizer(TOKENIZER))
        ),
        [],
    )
    assert_rows(pack_documents(documents(spark, []), read_tokenizer(TOKENIZER)), [])
    with pytest.raises(SettingsError):
        pack_pieces(create_df(spark, "length bigint", [(1025,)]))
