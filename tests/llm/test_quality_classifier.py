"""Test the attention-based quality classifier's gradients and training on document-level labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm import attention
from barmill.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, create_df

LABEL_SCHEMA = "doc_id bigint, label int"


def _generate_spam(rng: random.Random) -> str:
    """Generate one deliberately corrupted passage."""
    return " ".join(f"{word.upper()}$$" for word in generate_text(rng, 48).split())


def _generate_examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate labeled documents, replacing one passage with spam in each negative example."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        passages = [generate_text(rng, 48) for _ in range(rng.randint(1, 12))]
        if has_spam := doc_id % 3 == 0:
            passages[rng.randrange(len(passages))] = _generate_spam(rng)
        rows.append((doc_id, " ".join(passages), int(not has_spam)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _generate_examples(12, 300) + [
        (-1, None, 1),
        (-2, "kalo", None),
        (-3, "kalo", 7),
        (None, "", 0),
    ]
    docs = documents(spark, [row[:2] for row in rows + rows[:5]])
    return fit_quality_model(
        docs, create_df(spark, LABEL_SCHEMA, [row[::2] for row in rows + rows[:9]])
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(13)
    parameters = {k: 8 * v for k, v in attention.init_parameters(5, 3, rng).items()}
    instances = rng.random((8, 5))
    sizes = np.array([3, 1, 4])
    labels = np.array([1, 0, 0])

    def compute_loss(params: dict) -> float:
        probability = attention.attention_pool(params, instances, sizes).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in attention.loss_gradient(
        parameters, instances, sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(parameters | {name: parameters[name] + s})
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_classifies_held_out_documents(spark, model):
    docs = create_df(
        spark, "doc_id bigint, text string, label int", _generate_examples(14, 200)
    )
    scored = score_quality(docs, model).toPandas()
    assert ((scored.score >= 0.7) == scored.label).mean() >= 0.98


def test_spam_passage_gets_highest_attention_weight(model):
    rng = random.Random(15)
    weights = model.passage_weights(
        f"{generate_text(rng, 48 * 7)} {_generate_spam(rng)} {generate_text(rng, 96)}"
    )
    assert len(weights) == 10 and weights.argmax() == 7 and weights[7] > 0.5


def test_handles_edge_case_rows_and_spam_at_end_of_long_text(spark, model):
    rng = random.Random(16)
    long_text = generate_text(rng, 48 * 4000)
    corrupted_text = " ".join([long_text, *[_generate_spam(rng) for _ in range(600)]])
    rows = [(1, None), (2, " \n"), (2, " \n"), (None, long_text), (3, corrupted_text)]
    scored = score_quality(
        create_df(spark, "doc_id bigint, text string, score string", rows), model
    )
    assert_rows(
        scored.select("doc_id", scored.score > 0, scored.score >= 0.7),
        [
            (1, False, False),
            *[(2, False, False)] * 2,
            (None, True, True),
            (3, True, False),
        ],
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    untrained = fit_quality_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert_rows(score_quality(documents(spark, []), untrained), [])
    assert untrained.scores(pa.array(["kalo", ""])).to_pylist() == [0.5, 0.0]
