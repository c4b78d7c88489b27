"""Test text normalization, lexicon matching and training on synthetic insults and obfuscations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.lexicon import Lexicon, normalize_words
from barmill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, create_df

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ("zorbix", "quaxel", "blivet", "snerdo", "snerdak", "snerdul")
LEXICON = Lexicon(
    {"zorbix": 6.0, "snerd*": 3.0, "go away": 1.0}, ["zorbix tree", "snerdling"]
)


@pytest.mark.parametrize(
    "disguise",
    [
        "ZORBIX!!",
        "z0rb1x",
        "zor8!x",
        "z\N{CYRILLIC SMALL LETTER O}rb\N{GREEK CAPITAL LETTER IOTA}x",
        "ｚｏｒｂｉｘ",
        "zor\N{ZERO WIDTH SPACE}bix$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"({disguise}),") == ["zorbix"]


def test_normalization_is_case_insensitive_for_cyrillic():
    assert (
        normalize_words("Ветер") == normalize_words("ветер") == normalize_words("ВЕТЕР")
    )


def test_lexicon_handles_terms_stems_phrases_exceptions_and_text_length():
    text = "A zorbix  tree, zorbix zorbixes. Go\naway, snerdo snerdling snerd"
    assert LEXICON.rates(text) == pytest.approx(
        {"zorbix": 100 / 110, "go away": 100 / 110, "snerd*": 200 / 110}
    )
    assert LEXICON.density("zorbix" + " calm" * 299) == pytest.approx(6 / 4)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["zorbix", "tree", "snerd", "snerdling", "asnerd", "go", "away"]
        )
    )
)
def test_density_matches_naive_word_scan(words):
    expected_weight = sum(
        6 * (word == "zorbix" and next_word != "tree")
        + 3 * (word == "snerd")
        + ((word, next_word) == ("go", "away"))
        for word, next_word in zip(words, [*words[1:], ""])
    )
    assert LEXICON.density(" ".join(words)) == pytest.approx(
        expected_weight * 100 / (100 + len(words))
    )


def _generate_examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(10, 200)).split()
        if is_toxic := doc_id % 5 == 0:
            words += rng.choices(INSULTS, k=2 + len(words) // 60)
            rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def test_fitted_model_classifies_unseen_obfuscated_text(spark):
    rows = _generate_examples(20, 400) + [
        (-1, None, 1),
        (-2, "zorbix", None),
        (None, "", 0),
    ]
    docs_df = documents(spark, [row[:2] for row in rows + rows[:7]])
    model = fit_toxicity_model(
        docs_df, create_df(spark, LABEL_SCHEMA, [row[::2] for row in rows])
    )
    assert {"zorbix", "snerd*"} <= set(model.lexicon.weights)

    obfuscation_map = str.maketrans("oe", "0\N{CYRILLIC SMALL LETTER IE}")
    held_out_rows = [
        (doc_id, text.translate(obfuscation_map), label)
        for doc_id, text, label in _generate_examples(21, 300)
    ]
    scored = score_toxicity(
        create_df(spark, "doc_id bigint, text string, label int", held_out_rows), model
    )
    scored = scored.toPandas()
    assert ((scored.score >= 0.5) == scored.label).mean() >= 0.99


def test_scores_edge_case_rows_and_long_text_without_truncation(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "calm " * 400_000 + "zorbix " * 4_000)]
    docs_df = create_df(spark, "doc_id bigint, text string, score string", rows)
    scored_df = score_toxicity(docs_df, ToxicityModel(LEXICON))
    expected = [(1, False), (2, False), (2, False), (None, True)]
    assert_rows(scored_df.select("doc_id", scored_df.score >= 0.5), expected)


def test_empty_input_produces_empty_lexicon_and_no_scores(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert (
        not empty_model.lexicon.weights and empty_model.lexicon.density("zorbix") == 0
    )
    assert_rows(score_toxicity(documents(spark, []), empty_model), [])
