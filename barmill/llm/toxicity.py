"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.corpus import labelled_sample
from barmill.llm.kernels import apply_text_kernel
from barmill.llm.lexicon import Lexicon, normalize_words
from barmill.llm.training import Parameters, adam, sigmoid
from barmill.storage import materialize

# Allowlist of common English phrases that use a potentially insulting word harmlessly.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag*",
    "trash can",
)

_STEM_LENGTHS = range(4, 9)
# Minimum toxic-to-clean frequency ratio and G statistic (p < 0.0001) for a candidate term.
_MIN_LIFT = 4.0
_MIN_EVIDENCE = 15.1
_PENALTY = 0.005
_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a bias, which is the log-odds for a text with no matching terms."""

    lexicon: Lexicon
    bias: float = -4.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text as the sigmoid of the bias plus its term density."""
        densities = np.fromiter(
            map(self.lexicon.density, texts.to_pylist()), np.float64
        )
        return pa.array(sigmoid(self.bias + densities))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    sample_size: int = 8_000,
    max_terms: int = 2_000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn a lexicon from documents for which ``labels`` has a ``doc_id`` and a 0 or 1 ``label``.

    Spark counts words and stems in a stratified sample of at most ``sample_size`` documents, with
    an equal quota per label, and selects up to ``max_terms`` that are far more frequent in toxic
    texts. Weights are fitted by non-negative logistic regression, which downweights terms that only
    co-occur with stronger ones. The lexicon is empty unless both labels are present.
    """
    sample = materialize(labelled_sample(docs, labels, sample_size, seed))
    terms = _select_candidate_terms(sample, max_terms)
    if not terms:
        return ToxicityModel(Lexicon({}, tuple(exceptions)))

    candidates = Lexicon(dict.fromkeys(terms, 1.0), tuple(exceptions))
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    hit_type = pa.struct([("term", pa.int32()), ("rate", pa.float32())])

    def find_hits(texts: pa.Array) -> pa.Array:
        term_rates = (candidates.rates(text).items() for text in texts.to_pylist())
        return pa.array(
            [[(term_ids[t], rate) for t, rate in row] for row in term_rates],
            pa.list_(hit_type),
        )

    hits = apply_text_kernel(find_hits, "array<struct<term: int, rate: float>>")
    fitted = _fit_weights(
        sample.withColumn("hits", hits).drop("text").toArrow(), len(terms)
    )
    weights = {
        term: weight
        for term, weight in zip(terms, fitted["weights"].tolist())
        if weight
    }
    return ToxicityModel(Lexicon(weights, tuple(exceptions)), fitted["bias"].item())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every row, without a shuffle.

    Texts are never truncated. A null or empty text matches no terms and is scored from the bias
    alone. Duplicate rows and other columns are preserved; an existing ``score`` is overwritten.
    """
    return docs.withColumn("score", apply_text_kernel(model.scores, "double"))


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = [
            list(dict.fromkeys(normalize_words(text))) for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    count_aggs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts = materialize(
        sample.select(
            F.explode(apply_text_kernel(extract_distinct_words, "array<string>")).alias(
                "word"
            ),
            F.col("label").alias("toxic"),
            (1 - F.col("label")).alias("clean"),
        )
        .groupBy("word")
        .agg(*count_aggs)
    )
    total_toxic, total_clean = word_counts.agg(*count_aggs).first()
    if not total_toxic or not total_clean:
        return []

    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")

    def compute_g_component(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = compute_g_component(toxic, total_toxic) + compute_g_component(
        clean, total_clean
    )
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in _STEM_LENGTHS
    ]
    top_terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("term")
        .agg(*count_aggs)
        .filter(
            (toxic / total_toxic >= _MIN_LIFT * clean / total_clean)
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return _drop_redundant_stems({row.term: row.toxic for row in top_terms})


def _drop_redundant_stems(toxic_counts: dict[str, int]) -> list[str]:
    """Drop stems that have the same count in toxic texts as a more specific term."""
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for length in _STEM_LENGTHS
        if (stem := f"{term[:length]}*") != term and toxic_counts.get(stem) == count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _fit_weights(sample: pa.Table, term_count: int) -> Parameters:
    sample = sample.sort_by("doc_id")
    hits = sample["hits"].combine_chunks()
    row_indices = hits.value_parent_indices().to_numpy()
    term_ids, rates = (field.to_numpy() for field in hits.flatten().flatten())
    labels, sample_weights = (
        sample["label"].to_numpy(),
        sample["sample_weight"].to_numpy(),
    )
    sample_weights = sample_weights / sample_weights.mean()

    def compute_gradient(parameters: Parameters) -> Parameters:
        weights = parameters["weights"]
        densities = np.bincount(row_indices, weights[term_ids] * rates, len(labels))
        errors = (sigmoid(parameters["bias"] + densities) - labels) * sample_weights
        return {
            "weights": np.bincount(term_ids, errors[row_indices] * rates, term_count)
            + _PENALTY * weights,
            "bias": errors.sum(keepdims=True),
        }

    initial = {"weights": np.zeros(term_count), "bias": np.zeros(1)}
    return adam(
        initial, compute_gradient, _STEPS, _LEARNING_RATE, non_negative=["weights"]
    )
