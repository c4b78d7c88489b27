"""Sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.kernels import counts_to_offsets, split_words

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle of
    all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that no shingle crosses into the next one.
    padded = np.insert(
        words.vocabulary_hashes()[words.codes],
        counts_to_offsets(words.counts)[1:].repeat(width),
        0,
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= _HASH_MULTIPLIERS[step % 2]
        hashes ^= hashes >> np.uint64(31)

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = counts_to_offsets(words.counts + width)[:-1]
    offsets = counts_to_offsets(counts)
    shingles = hashes.view(np.int64)[
        np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(counts)
    ]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        counts_to_offsets(is_distinct)[offsets], shingles[is_distinct]
    )
