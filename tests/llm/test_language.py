"""Test the language identification GRU's gradients and its accuracy on held-out text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm import gru
from barmill.llm.language import fit_language_model, identify_language
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import assert_rows, create_df


def _rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(8, 1, 1), k=count)
    return [
        (n, generate_text(rng, rng.randint(4, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (-1, None, "dd"),
        (-2, "123", "ee"),
        (-3, "kalo", None),
        (None, "kalo", "aa"),
    ]
    return fit_language_model(documents(spark, _rows(8, 300) + edge_cases), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(9)
    parameters = {k: v.astype(float) for k, v in gru.init_parameters(4, 3, rng).items()}
    windows = rng.integers(0, 6, (3, 7))
    labels = np.array([2, 0, 1])
    windows[1, 4:] = gru.PAD

    def compute_loss(params: dict) -> float:
        label_probs = gru.predict_byte_probabilities(params, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(label_probs[windows.T != gru.PAD]).mean()

    for name, gradient in gru.loss_gradient(parameters, windows, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape) * (parameters[name] != 0)
        loss_plus, loss_minus = (
            compute_loss(parameters | {name: parameters[name] + s})
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_padding_does_not_change_predictions(model):
    window = np.frombuffer(b"kalo ber", np.uint8)[None].astype(int)
    padded = np.pad(window, ((0, 0), (0, 9)), constant_values=gru.PAD)
    probs, padded_probs = (
        gru.predict_byte_probabilities(model.parameters, w) for w in (window, padded)
    )
    np.testing.assert_allclose(probs, padded_probs[:8], atol=1e-6)


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    predictions = identify_language(documents(spark, _rows(10, 300)), model).toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.99
    assert predictions.score.between(0.5, 1).all()


def test_long_text_probabilities_are_averaged_over_all_bytes(model):
    rng = random.Random(11)
    aa_text = generate_text(rng, 20_000, "aa")
    bb_text = generate_text(rng, 60_000, "bb")
    aa_fraction = len(aa_text) / len(f"{aa_text} {bb_text}".encode())
    probs = model.probabilities(pa.array([f"{aa_text} {bb_text}"]))
    np.testing.assert_allclose(probs, [[aa_fraction, 1 - aa_fraction, 0]], atol=0.02)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (None, "живано рыду"),
        (None, "живано рыду"),
    ]
    predictions = identify_language(
        create_df(spark, "doc_id bigint, text string, score string", rows), model
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred", predictions.score > 0),
        [(1, "und", False), (2, "und", False), (3, "und", False)]
        + [(None, "cc", True)] * 2,
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    untrained = fit_language_model(documents(spark, []))
    assert_rows(identify_language(documents(spark, []), untrained), [])
    assert untrained.predict(pa.array(["kalo"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
