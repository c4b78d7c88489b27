"""Language identification using a byte-level bidirectional GRU."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm import gru
from barmill.llm.corpus import balanced_sample, uniform
from barmill.llm.kernels import byte_buffer, expand_runs, apply_text_kernel
from barmill.llm.training import Parameters, adam

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Texts are split into non-overlapping windows to keep sequences short.
_WINDOW_BYTES = 64
# Windows per batch, chosen so that the arrays for one time step fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """Trained network parameters and the language label for each output class."""

    languages: tuple[str, ...]
    parameters: Parameters

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        windows, text_idx = _split_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            byte_probs = gru.predict_byte_probabilities(self.parameters, windows[batch])
            byte_probs *= (windows[batch].T != gru.PAD)[:, None, :]
            np.add.at(
                totals, text_idx[batch], byte_probs.sum(axis=0, dtype=np.float64).T
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities = self.probabilities(texts.filter(has_letter))
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 8_000,
    excerpt_bytes: int = 512,
    hidden_size: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample with equal quotas per language.

    Only the sample is collected to the driver: at most ``sample_size`` documents, with up to
    ``excerpt_bytes`` from a random offset in each. Rows with no language or no letters are
    excluded. If no rows remain, the returned model has no languages.
    """
    data = F.col("text").cast("binary")
    max_offset = F.greatest(F.length(data) - excerpt_bytes, F.lit(0))
    start = (uniform("doc_id", seed=seed + 1) * (max_offset + 1)).cast("int") + 1
    excerpt = F.when(
        F.col("text").rlike(_LETTER_PATTERN), F.substring(data, start, excerpt_bytes)
    )
    excerpts = docs.select("doc_id", "lang", excerpt.alias("excerpt"))
    sample = (
        balanced_sample(excerpts, "lang", sample_size, seed)
        .dropna(subset="excerpt")
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), {})

    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_idx = _split_byte_windows(sample["excerpt"].combine_chunks())
    labels = class_ids[text_idx]
    rng = np.random.default_rng(seed)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    batches = iter(
        rng.choice(len(windows), (steps, _TRAIN_BATCH_SIZE), p=sampling_probs)
    )

    def compute_gradient(parameters: Parameters) -> Parameters:
        batch = next(batches)
        return gru.loss_gradient(parameters, windows[batch], labels[batch])

    initial = gru.init_parameters(hidden_size, len(languages), rng)
    return LanguageModel(
        tuple(languages), adam(initial, compute_gradient, steps, _LEARNING_RATE)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, without a shuffle.

    Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first. Duplicate
    rows and other columns are preserved; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    prediction = apply_text_kernel(model.predict, "lang_pred string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, along with each window's source text index."""
    data, offsets = byte_buffer(texts)
    lengths = np.diff(offsets)
    text_idx, window_idx = expand_runs(-(-lengths // _WINDOW_BYTES))
    remaining_bytes = lengths[text_idx] - window_idx * _WINDOW_BYTES
    windows = np.full((len(text_idx), _WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(_WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, text_idx
