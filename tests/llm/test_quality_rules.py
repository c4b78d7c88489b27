"""Test text statistics and likelihood ratios against pure Python reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from barmill.llm.quality_rules import apply_quality_rules, text_statistics
from tests.llm.support import collect_by_id, documents, generate_text, words_of
from tests.support import assert_rows, create_df, physical_plan


def _compute_text_stats(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(17)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ab ",
        "\n",
        "\r\n",
        " ",
        "😀#",
        "<é>",
        "\xa0",
        "\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "a a a", "a a a a", generate_text(rng, 100_000) * 2]
    expected = [
        (doc_id, *_compute_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(text_statistics(documents(spark, enumerate(texts))), expected)


def test_log_ratio_is_mean_multinomial_log_likelihood_ratio(spark):
    raw = ["a b a", "b c", "c !"]
    trusted = ["a b " * 50_000]
    buckets = 2**20

    def ngrams(text: str) -> list:
        return [*text.split(), *pairwise([*text.split(), ""])]

    raw_counts, trusted_counts = (
        Counter(g for t in corpus for g in ngrams(t)) for corpus in (raw, trusted)
    )

    def log_ratio(ngram) -> float:
        raw_prob = raw_counts[ngram] / raw_counts.total()
        smoothed_prob = (trusted_counts[ngram] + buckets * raw_prob) / (
            trusted_counts.total() + buckets
        )
        return math.log(smoothed_prob / raw_prob)

    corpora = (documents(spark, enumerate(corpus)) for corpus in (raw, trusted))
    actual = dict(
        apply_quality_rules(*corpora, buckets=buckets)[
            ["doc_id", "log_ratio"]
        ].collect()
    )
    expected = [sum(map(log_ratio, ngrams(text))) / len(ngrams(text)) for text in raw]
    assert actual == pytest.approx(dict(enumerate(expected)))


def test_quality_flags_for_clean_corrupted_and_edge_case_rows(spark):
    rng = random.Random(18)
    clean_texts = [generate_text(rng, 200) for _ in range(400)]
    repeated_passage = generate_text(rng, 25)
    rows = {
        -1: None,
        -2: generate_text(rng, 49),
        -3: generate_text(rng, 50),
        # Deliberately corrupted text.
        -4: generate_text(rng, 200).replace(" ", "%% "),
        -5: f"{repeated_passage} {generate_text(rng, 50)} {repeated_passage}",
        -6: f"{repeated_passage} {generate_text(rng, 49)} {repeated_passage}",
        None: clean_texts[0],
    }
    rows = [*rows.items(), *rows.items(), *enumerate(clean_texts)]
    docs = create_df(spark, "doc_id bigint, text string, kept int, bucket string", rows)
    result = apply_quality_rules(docs, documents(spark, enumerate(clean_texts[:200])))
    assert "Python" not in physical_plan(result)
    failed = (True, False)
    rejected = (False, False)
    kept = (False, True)
    edge_cases = {-1: failed, -2: failed, -3: kept, -4: rejected, -5: kept, -6: failed}
    assert collect_by_id(result, "base_failed", "kept") == edge_cases | dict.fromkeys(
        range(400), kept
    )


def test_handles_empty_input_or_trusted_corpus(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, generate_text(random.Random(19), 60))])
    assert_rows(apply_quality_rules(empty_df, single_doc_df), [])
    assert_rows(
        apply_quality_rules(single_doc_df, empty_df).select("kept", "log_ratio"),
        [(True, 0.0)],
    )
