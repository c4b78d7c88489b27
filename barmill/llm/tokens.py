"""Tokenize texts with a word-level cache to avoid re-encoding repeated words."""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from barmill.errors import SettingsError
from barmill.llm.kernels import byte_buffer, counts_to_offsets, release_memory

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# A task's word cache is cleared when it exceeds this size.
_MEMORY_BYTES = 64 * 2**20
_WORDS_AT_ONCE, _WORDS_PER_RUN = 8192, 128
# The final UTF-8 byte of every whitespace character.
_WHITESPACE_LAST_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")


class TokenEncoder:
    """Caching encoder that returns the same ids as the tokenizer, without adding special tokens.

    Byte-level BPE tokens never cross word boundaries, so texts are split into words and each
    word's ids are looked up in the cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer, self._cuts, self._widths = _load_tokenizer(definition)
        self._forget()
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``len(texts) + 1`` offsets."""
        data, text_offsets = byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._can_cut(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = _strings_from_buffers(data, offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[offsets.searchsorted(text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Build the hash table from this batch's words, which are fewer than the cached words.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words, ids = words.filter(is_new), [self._ids]
        for start in range(0, len(new_words), _WORDS_AT_ONCE):
            ids.append(self._encode_new(new_words[start : start + _WORDS_AT_ONCE]))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, concatenated at safe split points to avoid one call per word."""
        data, offsets = byte_buffer(words)
        is_chunk_boundary = ~self._can_cut(data[offsets[1:-1] - 1], data[offsets[1:-1]])
        is_chunk_boundary[_WORDS_PER_RUN::_WORDS_PER_RUN] = True
        chunks = _strings_from_buffers(
            data, offsets[np.concatenate([[True], is_chunk_boundary, [True]])]
        ).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        if is_chunk_boundary.all():
            return ids
        token_offsets = counts_to_offsets(self._widths[ids.values.to_numpy()])
        return pa.LargeListArray.from_arrays(
            token_offsets.searchsorted(offsets), ids.values
        )

    def _can_cut(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        return self._cuts[left_bytes.astype(np.uint16) << 8 | right_bytes]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray, np.ndarray]:
    """Load the tokenizer once per worker, since reloading it leaks megabytes on every task."""
    # Disable parallelism because each task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return (
        tokenizer,
        _build_safe_split_table(tokenizer).ravel(),
        _byte_widths(tokenizer),
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _byte_widths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the length in bytes of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(token.content.encode())
    return widths


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Flag each byte pair at which a text can be split without changing its token ids."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
        or not isinstance(tokenizer.model, models.BPE)
        or tokenizer.model.continuing_subword_prefix
        or tokenizer.model.end_of_word_suffix
        or None in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        return can_split
    letters = list(string.ascii_letters.encode())
    can_split[np.ix_(letters, np.setdiff1d(range(128), letters))] = True
    can_split[
        np.ix_(np.setdiff1d(range(256), _WHITESPACE_LAST_BYTES), list(b" \n"))
    ] = True
    for token in added_tokens:
        content = list(token.content.encode())
        can_split[content[:-1], content[1:]] = False
    return can_split
