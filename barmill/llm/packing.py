"""Packs tokenized documents into fixed-length sequences with little padding."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.errors import SettingsError
from barmill.llm.corpus import text_or_empty, uniform, with_shuffled_running_total
from barmill.llm.kernels import (
    expand_runs,
    counts_to_offsets,
    release_memory,
    iter_slices,
)
from barmill.llm.packing_plan import (
    SplitPlan,
    PackingPattern,
    plan_splits,
    plan_sequences,
)
from barmill.llm.tokens import TokenEncoder
from barmill.storage import materialize

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = ("cells", "first_rank", "end_rank", "first_sequence", "per_sequence")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    window: int = 1024,
    cell: int = 4,
    end_id: int = 0,
    max_padding: float = 0.02,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenize ``docs`` with :func:`tokenize_into_pieces` and pack them as in :func:`pack_pieces`.

    Some lengths pack poorly, such as those just over half a window. If the fraction of sequences
    that could be saved exceeds ``max_padding``, the texts are tokenized again, pieces from the
    least-filled sequences are split to fit the gaps in the others, and the plan is recomputed.

    ``content`` is the expression stored for each piece's ``ids``. Pass a checksum to get only the
    layout, without storing or shuffling tokens. Nulls and duplicate rows are handled as in
    :func:`tokenize_into_pieces`.
    """

    def materialize_and_plan(
        pieces: DataFrame,
    ) -> tuple[DataFrame, np.ndarray, list[PackingPattern]]:
        materialized = materialize(
            pieces.select("doc_id", "start", "length", content, "doc_tokens")
        )
        histogram = _length_histogram(materialized, window, cell)
        return materialized, histogram, plan_sequences(histogram)

    pieces = tokenize_into_pieces(docs, tokenizer, window=window, end_id=end_id)
    materialized, histogram, patterns = materialize_and_plan(pieces)
    if split_plan := plan_splits(histogram, patterns, max_padding):
        materialized, _, patterns = materialize_and_plan(
            _split_to_fill_gaps(pieces, split_plan, cell)
        )
    return _assign_to_sequences(materialized, patterns, cell)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, *, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full windows plus a remainder.

    ``tokenizer`` is a JSON definition for the ``tokenizers`` library. Returns ``doc_id``, ``start``
    (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``, and a long text yields multiple pieces. Rows are
    not deduplicated, a null ``doc_id`` is passed through, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
                yield _pieces(
                    batch["doc_id"][row_slice], ids, np.diff(offsets) + 1, window
                )
        del encoder
        release_memory()

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, *, window: int = 1024, cell: int = 4) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that pieces are packed contiguously.

    Each row needs a ``length`` from 1 to ``window``, and all other columns must be orderable.
    Existing ``sequence_id`` and ``offset`` columns are replaced. For planning, lengths are rounded
    up to cells of ``cell`` tokens: smaller cells reduce padding but take longer to plan. Only the
    length histogram is collected to the driver. Pieces of each length fill that length's slots in a
    deterministic shuffled order, and duplicate rows get separate slots. Sequences are numbered from
    0 by packing pattern, not by input order.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    return _assign_to_sequences(
        pieces, plan_sequences(_length_histogram(pieces, window, cell)), cell
    )


def build_padded_sequences(
    packed: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and piece ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two. ``n_tokens`` is its
    length without padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .withColumns(
            {"ids": F.concat(concatenated, pad_bytes), "offsets": F.col("parts.offset")}
        )
        .drop("parts")
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_runs(-(-doc_lengths // window))
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * window, window)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_idx * window,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _split_to_fill_gaps(
    pieces: DataFrame, split_plan: SplitPlan, cell: int
) -> DataFrame:
    """Split a sample of the pieces into gap-sized chunks according to ``split_plan``.

    The first split point is random, so that leftover ends of different pieces can share a gap.
    """
    split_rand, gap_rand, shift_rand = (
        uniform("doc_id", "start", "ids", seed=seed) for seed in (1, 2, 3)
    )
    length = F.col("length")
    boundary = F.col("mark")
    step = F.col("step")
    should_split = split_rand < F.lit(split_plan.shares)[F.ceil(length / cell)]
    gap = F.lit(split_plan.gaps)[F.floor(gap_rand * len(split_plan.gaps))]
    shift = F.when(should_split, F.floor(shift_rand * gap) * cell).otherwise(0)
    chunk_start = F.greatest(boundary, F.lit(0))
    chunk_length = F.least(boundary + step, length) - chunk_start
    ids = F.substring(
        "ids", chunk_start * ID_TYPE.itemsize + 1, chunk_length * ID_TYPE.itemsize
    )
    return (
        pieces.withColumn("step", F.when(should_split, gap * cell).otherwise(length))
        .withColumn("mark", F.explode(F.sequence(-shift, length - 1, step)))
        .withColumns(
            {"start": F.col("start") + chunk_start, "length": chunk_length, "ids": ids}
        )
    )


def _length_histogram(pieces: DataFrame, window: int, cell: int) -> np.ndarray:
    """Count pieces by length, measured in cells."""
    if window % cell:
        raise SettingsError(
            f"a window of {window} tokens is no whole number of cells of {cell}"
        )
    length = F.col("length")
    bucket = F.when(length.between(1, window), F.ceil(length / cell)).otherwise(0)
    histogram = np.zeros(window // cell + 1, np.int64)
    for cells, count in pieces.groupBy(bucket).count().collect():
        histogram[cells] = count
    if histogram[0]:
        raise SettingsError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return histogram


def _assign_to_sequences(
    pieces: DataFrame, patterns: Sequence[PackingPattern], cell: int
) -> DataFrame:
    length = F.col("piece.length")
    binned = pieces.select(F.struct("*").alias("piece")).withColumn(
        "cells", F.ceil(length / cell)
    )
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(patterns))
    slot_idx = F.col("before") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.floor(slot_idx / F.col("per_sequence"))
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("cells"), "before")
    return (
        with_shuffled_running_total(binned, "cells", "piece", F.lit(1))
        .join(F.broadcast(slots), "cells")
        .filter((slot_idx >= 0) & (F.col("before") < F.col("end_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "piece.*",
            "sequence_id",
            (F.sum(length).over(window_spec) - length).alias("offset"),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table of the range of piece ranks assigned to each length in each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for contents, repeats in patterns:
        for cells, count in contents.items():
            first_rank = next_rank[cells]
            next_rank[cells] += count * repeats
            rows.append((cells, first_rank, next_rank[cells], first_sequence, count))
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
