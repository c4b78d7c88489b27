"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barmill.errors import SettingsError
from barmill.llm.chat_grammar import ChatTemplate, Turn, unescape
from barmill.llm.corpus import text_or_empty
from barmill.operators.joins import lookup_join
from barmill.storage import as_struct, materialize

_PART_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_FORMATTED_SCHEMA = f"{_PART_SCHEMA}, n_escaped bigint, whole boolean"
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_LAST_SECTION = 2**63 - 1
_BATCH_CHARS = 2**21


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 256,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as text and verify that it round-trips.

    Returns ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` (end-exclusive code point
    ranges in ``text``), ``n_escaped`` and ``whole`` (true if the conversation has one output row).
    Long conversations are distributed across tasks in sections of ``section_turns`` turn numbers.
    Each section is split at turn boundaries into parts of about ``part_chars`` characters. To get
    the full text, concatenate the rows ordered by section and part.

    A null text or role is treated as an empty string. Rows with a null ``turn`` sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped, and other columns are not read.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section, is_multi_section), section_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            parts = _batch_rows((Turn(*row[3:]) for row in section_rows), part_chars)
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                is_single_part = not (is_multi_section or part_index or next_part)
                yield conv_id, section, part_index, *template.render(
                    part
                ), is_single_part

    section = F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(_LAST_SECTION))
    turns_df = (
        turns_df.where(F.col("conv_id").isNotNull())
        .select(
            "conv_id", section, "turn", F.coalesce("role", F.lit("")), text_or_empty()
        )
        .toDF("conv_id", "section", "turn", "role", "text")
    )
    split_flags_df = turns_df.groupBy("conv_id").agg(
        (F.min("section") < F.max("section")).alias("divided")
    )
    return (
        lookup_join(
            turns_df, materialize(split_flags_df.where("divided")), ["conv_id"], "left"
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .select("conv_id", "section", "divided", "role", "text")
        .transform(_map_rows, render_partition, _FORMATTED_SCHEMA)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for each one.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. Single-part conversations are audited without a shuffle. Hashing is
    sequential, so each multi-part conversation is streamed through one task, which holds only one
    batch of parts in memory at a time.
    """
    audit_columns = as_struct(_AUDIT_SCHEMA).names

    def audit_single_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, *part_key, text, spans, is_single_part in rows:
            if is_single_part:
                yield conv_id, *part_key, None, None, *_audit_conversation(
                    [(conv_id, text, spans)], template
                )
            else:
                yield conv_id, *part_key, text, spans, *[None] * len(audit_columns)

    def audit_multi_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, *_audit_conversation(parts, template))
            for conv_id, parts in groupby(rows, itemgetter(0))
        )

    parts_df = formatted_df.select(*as_struct(_PART_SCHEMA).names, "whole")
    partial_audit_df = materialize(
        _map_rows(parts_df, audit_single_part, f"{_PART_SCHEMA}, {_AUDIT_SCHEMA}")
    )
    return (
        partial_audit_df.where(F.col("n_turns").isNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .select("conv_id", "text", "loss_spans")
        .transform(_map_rows, audit_multi_part, f"conv_id bigint, {_AUDIT_SCHEMA}")
        .union(
            partial_audit_df.where(F.col("n_turns").isNotNull()).select(
                "conv_id", *audit_columns
            )
        )
    )


def _audit_conversation(
    parts: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for conv_id, text, spans in parts:
        if (turns := template.parse(text)) is None:
            raise SettingsError(
                f"conversation {conv_id} was not formatted with {template}"
            )
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_rows(
    table: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for chunk in _batch_rows(function(rows), _BATCH_CHARS):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return table.mapInArrow(map_batches, schema)


def _batch_rows(rows: Iterable[tuple], max_chars: int) -> Iterator[list[tuple]]:
    """Batch rows until their strings total ``max_chars``. Empty strings count as one character."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += sum(len(value) + 1 for value in row if isinstance(value, str))
        if batch_chars >= max_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
