"""A multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. Passages are encoded as word shape and hashed word features,
and gated attention pooling weights their contribution to the document's score.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.llm import attention
from barmill.llm.corpus import labelled_sample
from barmill.llm.kernels import (
    WordBatch,
    byte_buffer,
    expand_runs,
    apply_text_kernel,
    counts_to_offsets,
    split_words,
)
from barmill.llm.training import Parameters, adam

_PASSAGE_WORDS = 48
# Each entry defines a byte class; all remaining bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_NUM_FEATURES = 2 * _CLASS_COUNT + _WORD_LENGTHS + _WORD_BUCKETS + 3

_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A trained passage encoder with its attention and classifier weights."""

    parameters: Parameters

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, or 0 for a text without words."""
        features, bag_sizes = encode_passages(texts)
        scores = np.zeros(len(texts))
        non_empty = bag_sizes > 0
        scores[non_empty] = attention.attention_pool(
            self.parameters, features, bag_sizes[non_empty]
        ).probability
        return pa.array(scores)

    def passage_weights(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in ``text``, to help explain its score."""
        features, bag_sizes = encode_passages(pa.array([text]))
        return attention.attention_pool(
            self.parameters, features, bag_sizes[bag_sizes > 0]
        ).attention


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 2_000,
    max_passages: int = 64,
    hidden: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on documents for which ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1.

    Collects at most ``sample_size`` documents to the driver, each as the features of at most
    ``max_passages`` evenly spaced passages. Both classes get an equal sampling quota, and the bias
    is then corrected for the true class priors. If no labelled text contains a word, all weights
    are zero and every text with words scores 0.5.
    """

    def build_training_bags(texts: pa.Array) -> pa.Array:
        features, bag_sizes = encode_passages(texts)
        n_sampled = np.minimum(bag_sizes, max_passages)
        doc_idx, ranks = expand_runs(n_sampled)
        sampled = features[
            counts_to_offsets(bag_sizes)[doc_idx]
            + ranks * bag_sizes[doc_idx] // n_sampled[doc_idx]
        ]
        return pa.ListArray.from_arrays(
            counts_to_offsets(n_sampled * _NUM_FEATURES), sampled.ravel()
        )

    sample = labelled_sample(docs, labels, sample_size, seed)
    sample = sample.withColumn(
        "bag", apply_text_kernel(build_training_bags, "array<float>")
    ).drop("text")
    sample = sample.toArrow().sort_by("doc_id")
    bags = [bag.values.to_numpy().reshape(-1, _NUM_FEATURES) for bag in sample["bag"]]
    bag_sizes = np.array([len(bag) for bag in bags])
    targets = sample["label"].to_numpy()

    rng = np.random.default_rng(seed)
    initial_parameters = attention.init_parameters(_NUM_FEATURES, hidden, rng)
    if not bag_sizes.any():
        return QualityModel(
            {name: np.zeros_like(value) for name, value in initial_parameters.items()}
        )

    def compute_gradients(parameters: Parameters) -> Parameters:
        batch = rng.choice(np.flatnonzero(bag_sizes), _TRAIN_BATCH_SIZE)
        features = np.concatenate([bags[index] for index in batch], dtype=np.float64)
        grads = attention.loss_gradient(
            parameters, features, bag_sizes[batch], targets[batch]
        )
        return {
            name: grad + _WEIGHT_DECAY * parameters[name]
            for name, grad in grads.items()
        }

    parameters = adam(initial_parameters, compute_gradients, steps, _LEARNING_RATE)
    class_weights = dict(zip(targets, sample["sample_weight"].to_numpy()))
    parameters["bias"] += np.log(class_weights.get(1, 1) / class_weights.get(0, 1))
    return QualityModel(parameters)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, without a shuffle.

    Texts are never truncated. Null texts and texts without words score 0. Duplicate rows and other
    columns are preserved, except that an existing ``score`` column is replaced.
    """
    return docs.withColumn("score", apply_text_kernel(model.scores, "double"))


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return their features and the count per text."""
    words = split_words(texts)
    bag_sizes = -(-words.counts // _PASSAGE_WORDS)
    n_passages = bag_sizes.sum()
    if not n_passages:
        return np.empty((0, _NUM_FEATURES), np.float32), bag_sizes
    doc_idx, word_idx = expand_runs(words.counts)
    passage_idx = (
        counts_to_offsets(bag_sizes)[doc_idx]
        + word_idx * bag_sizes[doc_idx] // words.counts[doc_idx]
    )
    lengths = np.bincount(passage_idx)

    counts = [
        np.bincount(
            passage_idx * cardinality + categories[words.codes],
            minlength=n_passages * cardinality,
        )
        for categories, cardinality in _categorize_words(words)
    ]
    # Count consecutive duplicate words, then duplicates anywhere in the same passage.
    word_keys = passage_idx * len(words.vocabulary) + words.codes
    for keys in (word_keys, np.sort(word_keys)):
        counts.append(
            np.bincount(passage_idx[1:][keys[1:] == keys[:-1]], minlength=n_passages)
        )
    frequencies = (
        np.hstack([count.reshape(n_passages, -1) for count in counts])
        / lengths[:, None]
    )
    return (
        np.column_stack([np.sqrt(frequencies), lengths / _PASSAGE_WORDS]).astype(
            np.float32
        ),
        bag_sizes,
    )


def _categorize_words(words: WordBatch) -> list[tuple[np.ndarray, int]]:
    """Return four categorical features of the vocabulary as (category ids, cardinality) pairs.

    The features are first byte class, last byte class, capped byte length and hash bucket.
    """
    byte_to_class = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = byte_buffer(words.vocabulary)
    return [
        (byte_to_class[data[offsets[:-1]]], _CLASS_COUNT),
        (byte_to_class[data[offsets[1:] - 1]], _CLASS_COUNT),
        (np.minimum(np.diff(offsets), _WORD_LENGTHS) - 1, _WORD_LENGTHS),
        ((words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS),
    ]
