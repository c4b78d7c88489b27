"""Arrow and NumPy helpers for code that runs on executors."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.llm.corpus import text_or_empty

# Kernels use several times their input size in memory, so batches are processed in slices.
SLICE_BYTES = 2 * 2**20


class WordBatch(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. Text ``i`` has ``counts[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_idx = tokens.value_parent_indices().filter(is_word).to_numpy()
    counts = np.bincount(text_idx, minlength=len(texts))
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), counts)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 encoded Python ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of about ``max_bytes``, exceeding it by at most one text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // max_bytes, prepend=-1))
    for bounds in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(*bounds)
        release_memory()


def release_memory() -> None:
    """Release freed Arrow and libc memory to the OS; otherwise even idle workers retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """Return the glibc-only ``malloc_trim`` function, or None if it is unavailable."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to slices of ``text`` in an Arrow UDF, treating nulls as empty strings."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in iter_slices(texts)])

    return F.arrow_udf(apply_in_slices, result_type)(text_or_empty())
