"""Deduplicate lines across documents, sorting only hashes and joining back only bitmaps."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.corpus import bind_once, deduplicate_by_id, text_or_empty
from barmill.llm.kernels import as_bytes, expand_runs, iter_slices
from barmill.operators.joins import lookup_join
from barmill.storage import materialize

# The two halves of a key's 128-bit hash.
_HASH_COLUMNS = ("high", "low")
_SORT_COLUMNS = (*_HASH_COLUMNS, "doc_id", "line")
_OCCURRENCE_SCHEMA = "high bigint, low bigint, doc_id bigint, line int"


def dedup_lines(
    docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_docs`` documents.

    The key is the line after ASCII whitespace trimming and ASCII lowercasing. Keys shorter than
    ``min_chars`` code points are ignored. ``keep_first`` retains the first occurrence in the
    document with the lowest id. Adds ``n_lines`` (the original line count) and ``n_dropped``.

    Null or empty text counts as one empty line, and removing all lines leaves an empty string.
    Texts of any length are processed in full. Rows with a null ``doc_id`` are dropped, and
    duplicate ids resolve to the greatest row. Other columns are preserved; existing ``n_lines``
    and ``n_dropped`` columns are replaced.
    """
    docs = deduplicate_by_id(docs)
    bitmaps = build_keep_bitmaps(
        docs, min_docs=min_docs, min_chars=min_chars, keep_first=keep_first
    )
    return apply_bitmaps(docs, materialize(bitmaps))


def build_keep_bitmaps(
    docs: DataFrame, *, min_docs: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """Return the ``doc_id`` and ``bitmap`` of each document that has lines to drop.

    A bitmap has one bit per line and is run-length encoded: it starts in the "keep" state and lists
    the zero-based line indices at which the bit flips.

    Occurrences are range-partitioned by hash, document and line to avoid skew: a line found in a
    third of all documents is spread over many tasks. They are then classified in a streaming pass.
    For keys at a batch boundary, occurrences in the first ``min_docs`` documents are deferred and
    resolved in a second pass.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    occurrences = materialize(
        texts.mapInArrow(partial(_hash_lines, min_chars), _OCCURRENCE_SCHEMA)
    )
    flagged = materialize(
        occurrences.repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            partial(_judge, min_docs, keep_first),
            f"{_OCCURRENCE_SCHEMA}, deferred boolean",
        )
    )

    deferred = flagged.filter("deferred")
    position = F.struct("doc_id", "line")
    frequent_keys = materialize(
        deferred.groupBy(*_HASH_COLUMNS)
        .agg(F.count_distinct("doc_id").alias("docs"), F.min(position).alias("first"))
        .filter(F.col("docs") >= min_docs)
    )
    deferred_drops = lookup_join(deferred, frequent_keys, _HASH_COLUMNS)
    if keep_first:
        deferred_drops = deferred_drops.filter(position != F.col("first"))
    dropped = flagged.filter(~F.col("deferred")).unionByName(
        deferred_drops.select(*flagged.columns)
    )

    lines = F.col("lines")
    next_lines = F.transform("lines", lambda line: line + 1)
    flips = F.concat(
        F.array_except(lines, next_lines), F.array_except(next_lines, lines)
    )
    return (
        dropped.groupBy("doc_id")
        .agg(F.collect_list("line").alias("lines"))
        .select("doc_id", F.sort_array(flips).alias("bitmap"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap. Documents without one keep all lines."""
    # Alias the bitmap to an output column name to avoid colliding with other input columns.
    flips = F.coalesce("n_lines", F.array().cast("array<int>"))
    aliased_bitmaps = bitmaps.select("doc_id", F.col("bitmap").alias("n_lines"))
    joined = lookup_join(
        docs.drop("n_lines", "n_dropped"), aliased_bitmaps, ["doc_id"], "left"
    )

    def rebuild_text(lines: Column) -> Column:
        def slice_run(i: Column) -> Column:
            start = F.zeroifnull(F.get(flips, i - 1))
            return F.slice(
                lines, start + 1, F.coalesce(F.get(flips, i), F.size(lines)) - start
            )

        runs = F.transform(F.sequence(F.lit(0), F.size(flips), F.lit(2)), slice_run)
        return F.concat_ws("\n", F.flatten(runs))

    all_lines = F.split(text_or_empty(), "\n")
    signed_flips = F.transform(
        flips, lambda line, i: F.when(i % 2 == 0, -line).otherwise(line)
    )
    return joined.withColumns(
        {
            "text": bind_once(all_lines, rebuild_text),
            "n_lines": F.size(all_lines).cast("bigint"),
            "n_dropped": F.aggregate(
                signed_flips, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        }
    )


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            # On bytes, lower() and strip() affect only ASCII characters.
            texts = [
                text.lower().split(b"\n") for text in as_bytes(batch["text"][chunk])
            ]
            keys = [line.strip() for lines in texts for line in lines]
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8")
            text_idx, line_idx = expand_runs(np.array([len(lines) for lines in texts]))
            doc_ids = batch["doc_id"][chunk].take(text_idx)
            columns = [hashes[::2], hashes[1::2], doc_ids, line_idx.astype(np.int32)]
            # A UTF-8 code point is at most four bytes, so decoding this prefix is enough.
            prefixes = (key[: 4 * min_chars].decode(errors="replace") for key in keys)
            meets_min_chars = [len(prefix) >= min_chars for prefix in prefixes]
            yield pa.record_batch(columns, names=_SORT_COLUMNS).filter(meets_min_chars)


def _judge(
    min_docs: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences to drop, plus deferred ones that cannot be resolved within one batch."""
    for batch in batches:
        high, low, doc_ids = (batch[name].to_numpy() for name in _SORT_COLUMNS[:3])
        is_new_key = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        is_new_doc = is_new_key | np.append(True, doc_ids[1:] != doc_ids[:-1])
        key_idx = np.cumsum(is_new_key) - 1
        docs_seen = np.cumsum(is_new_doc)
        doc_rank = docs_seen - docs_seen[is_new_key][key_idx]
        is_frequent = np.bincount(key_idx[is_new_doc])[key_idx] >= min_docs

        is_deferred = ((key_idx == 0) | (key_idx == key_idx[-1])) & (
            doc_rank < min_docs
        )
        is_dropped = is_frequent & ~(is_new_key & keep_first)
        yield batch.append_column("deferred", pa.array(is_deferred)).filter(
            is_deferred | is_dropped
        )
