"""Parse an Arrow batch of CSV objects into fields inside a Spark task.

Spark's CSV reader binds columns by position and cannot read bytes stored in a table, while source
schemas vary from one object to the next. Arrow's string kernels process many objects at once,
several times faster than the equivalent SQL expressions.
"""

import codecs
import io
import itertools
import re
import sys
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.errors import SettingsError

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_QUOTED = r'^"(?P<inner>(?:[^"]|"")*)"?(?P<rest>.*)$'
_BLANK_LINES = re.compile(r"(?:\r*\n)*")
_MISSING_INDEX = np.iinfo(np.int32).max
# Escape sequences for quoted line breaks and literal NULs, used while splitting lines.
_BREAK, _NUL = "\0\1", "\0\2"
# Amount of text parsed at once. Parsing takes many times this size in memory.
_SPAN_BYTES = 2**20


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Quotes inside quoted fields are escaped by doubling.

    ``encoding`` is any Python codec; undecodable bytes are replaced with U+FFFD. Each record is
    one line, unless ``multiline`` allows line breaks inside quoted fields.
    """

    encoding: str = "utf-8"
    separator: str = ","
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    multiline: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise SettingsError(f"{self.separator!r} cannot separate CSV fields")
        try:
            codecs.lookup(self.encoding)
        except LookupError as error:
            raise SettingsError(f"unknown encoding {self.encoding!r}") from error

    @property
    def has_plain_line_ends(self) -> bool:
        """Whether a newline is encoded as a single LF byte (false for UTF-16, for example)."""
        return "\n\n".encode(self.encoding).endswith(b"\n\n")


class CsvBatch:
    """Records from several CSV objects, with byte-order marks and blank lines removed.

    ``headers`` holds each object's column names, and ``owners`` holds each record's object index.
    """

    def __init__(self, bodies: pa.Array, dialect: CsvDialect) -> None:
        texts = [
            body.decode(dialect.encoding, "replace").removeprefix("\N{BYTE ORDER MARK}")
            for body in bodies.to_pylist()
        ]
        self._find_records(texts, dialect)

    def _find_records(self, texts: list[str], dialect: CsvDialect) -> None:
        self._dialect = dialect
        if dialect.multiline:
            texts = [
                _mask_quoted_line_breaks(text, dialect.separator) for text in texts
            ]
        lines_by_object = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
        lines = pc.ascii_rtrim(lines_by_object.flatten(), "\r")
        non_empty = pc.not_equal(lines, "")
        lines = lines.filter(non_empty)
        object_indices = (
            lines_by_object.value_parent_indices().filter(non_empty).to_numpy()
        )

        is_header = np.diff(object_indices, prepend=-1) != 0
        self.owners = object_indices[~is_header]
        self._lines = lines.filter(~is_header)

        fields = _split_fields(lines.filter(is_header), dialect.separator)
        names = pa.ListArray.from_arrays(fields.offsets, self._text(fields.values))
        headers_by_object = dict(
            zip(object_indices[is_header].tolist(), names.to_pylist())
        )
        self.headers: list[list[str]] = [
            headers_by_object.get(i, []) for i in range(len(texts))
        ]

    @cached_property
    def names(self) -> list[list[str]]:
        """The headers, with duplicate column names suffixed ``.1``, ``.2`` and so on."""
        return [make_names_unique(header) for header in self.headers]

    def parts(self) -> Iterator["CsvBatch"]:
        """Yield sub-batches with the same headers, each small enough to parse in memory."""
        for batch_slice in iter_batch_slices(self._lines):
            sub_batch = copy(self)
            sub_batch.names, sub_batch.owners, sub_batch._lines = (
                self.names,
                self.owners[batch_slice],
                self._lines[batch_slice],
            )
            sub_batch._fields = _split_fields(sub_batch._lines, self._dialect.separator)
            yield sub_batch

    def column(self, name: str) -> pa.Array:
        """Return each record's text for a column in :attr:`names`; null if absent or missing."""
        positions = [
            header.index(name) if name in header else _MISSING_INDEX
            for header in self.names
        ]
        return self.field(np.array(positions, np.int64)[self.owners])

    def field(self, position: np.ndarray | int) -> pa.Array:
        """Return each record's text at a zero-based position; null if absent or missing."""
        offsets = self._fields.offsets.to_numpy()
        indices = offsets[:-1] + position
        text = self._text(
            self._fields.values.take(pa.array(indices, mask=indices >= offsets[1:]))
        )
        is_missing = pc.is_in(text, pa.array(self._dialect.missing_tokens, text.type))
        return pc.if_else(is_missing, None, text)

    def count(self, mask: pa.Array | None = None) -> np.ndarray:
        """Count the records in each object, optionally only those where ``mask`` is true."""
        object_indices = (
            self.owners
            if mask is None
            else pa.array(self.owners).filter(mask).to_numpy()
        )
        return np.bincount(object_indices, minlength=len(self.headers))

    @cached_property
    def _fields(self) -> pa.ListArray:
        return _split_fields(self._lines, self._dialect.separator)

    def _text(self, fields: pa.Array) -> pa.Array:
        text = _unquote(fields)
        if not self._dialect.multiline:
            return text
        return pc.replace_substring(
            pc.replace_substring(text, _BREAK, "\n"), _NUL, "\0"
        )


class _CsvChunk(CsvBatch):
    """A decoded chunk of one object, containing its header and a subset of its records."""

    def __init__(self, text: str, dialect: CsvDialect) -> None:
        self._find_records([text], dialect)


def iter_csv_batches(bodies: pa.Array, dialect: CsvDialect) -> Iterator[CsvBatch]:
    """Yield at least one CSV batch for a slice of objects from :func:`iter_batch_slices`.

    A large object yields several batches, each with its header, to avoid decoding it all at once.
    """
    if len(bodies) > 1 or bodies.nbytes <= _SPAN_BYTES:
        yield CsvBatch(bodies, dialect)
    else:
        yield from (
            _CsvChunk(text, dialect)
            for text in _iter_text_chunks(bodies[0].as_buffer(), dialect)
        )


def _iter_text_chunks(body: pa.Buffer, dialect: CsvDialect) -> Iterator[str]:
    """Decode an object incrementally into chunks of complete records, each with the header."""
    record_pattern = r"[^\n]*+\n"
    if dialect.multiline:
        stray_quote = rf'(?<=[^{re.escape(dialect.separator)}\n])"'
        record_pattern = rf'(?:[^"\n]++|{_quoted_field_pattern(dialect.separator)}|{stray_quote})*+\n'
    complete_records_re = re.compile(f"(?:{record_pattern})*")
    record_re = re.compile(record_pattern)

    reader = _open_text_reader(body, dialect.encoding)
    header = ""
    buffer = reader.read(1).removeprefix("\N{BYTE ORDER MARK}")
    # Double the buffer to avoid rescanning a very long record once per MiB.
    while block := reader.read(max(_SPAN_BYTES, len(buffer))):
        buffer += block
        end = complete_records_re.match(buffer).end()
        chunk = header + buffer[:end]
        buffer = buffer[end:]
        if header_match := record_re.match(chunk, _BLANK_LINES.match(chunk).end()):
            header = header_match[0]
            yield chunk
    yield header + buffer


def _open_text_reader(body: pa.Buffer, encoding: str) -> io.TextIOWrapper:
    """Open a text reader that, like ``bytes.decode``, does not require a byte-order mark."""
    codec_name = codecs.lookup(encoding).name
    if codec_name in ("utf-16", "utf-32"):
        boms = tuple(
            "\N{BYTE ORDER MARK}".encode(f"{codec_name}-{order}")
            for order in ("le", "be")
        )
        if not body[:4].to_pybytes().startswith(boms):
            codec_name += "-le" if sys.byteorder == "little" else "-be"
    return io.TextIOWrapper(
        io.BufferedReader(pa.BufferReader(body)), codec_name, "replace", newline="\n"
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering at most 1 MiB of ``texts`` each; a larger value gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = byte_offset = 0
    while start < len(end_offsets):
        stop = max(
            int(np.searchsorted(end_offsets, byte_offset + _SPAN_BYTES, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def make_names_unique(names: list[str]) -> list[str]:
    """Return ``names`` with the lowest unused numeric suffix appended to each duplicate."""
    used_names, unique_names = set(names), {}
    if len(used_names) == len(names):
        return names
    for name in names:
        if name in unique_names:
            name = next(
                candidate
                for n in itertools.count(1)
                if (candidate := f"{name}.{n}") not in used_names
            )
            used_names.add(name)
        unique_names[name] = None
    return list(unique_names)


def _mask_quoted_line_breaks(text: str, separator: str) -> str:
    """Escape quoted line breaks so that each record is one line. Unclosed quotes are ignored."""
    text = text.replace("\0", _NUL)
    return re.sub(
        _quoted_field_pattern(separator),
        lambda match: match[0].replace("\n", _BREAK),
        text,
    )


def _quoted_field_pattern(separator: str) -> str:
    return f'"(?<![^{re.escape(separator)}\\n]")[^"]*+(?:""[^"]*+)*+"'


def _split_fields(lines: pa.Array, separator: str) -> pa.ListArray:
    """Split lines into fields, preserving their quotes.

    A separator is a field boundary if an even number of quotes precedes it. Boundaries are marked
    with newlines, which no line contains. The rare lines with a stray or unclosed quote fall back
    to per-line regex parsing.
    """
    segments = pc.split_pattern(lines, '"')
    offsets = segments.offsets.to_numpy()
    is_unquoted = (
        np.arange(offsets[-1]) - offsets[:-1].repeat(np.diff(offsets))
    ) % 2 == 0
    marked = pc.if_else(
        is_unquoted,
        pc.replace_substring(segments.values, separator, "\n"),
        segments.values,
    )
    quote = pa.scalar('"', lines.type)
    marked = pc.binary_join(pa.ListArray.from_arrays(segments.offsets, marked), quote)

    escaped_sep = re.escape(separator)
    valid_field = rf'(("[^"]*")+|[^"{escaped_sep}]*)'
    is_malformed = pc.invert(
        pc.match_substring_regex(lines, f"^{valid_field}({escaped_sep}{valid_field})*$")
    )
    field_re = re.compile(rf'{escaped_sep}((?:"[^"]*(?:""[^"]*)*"?)?[^{escaped_sep}]*)')
    reparsed = [
        "\n".join(field_re.findall(separator + line))
        for line in lines.filter(is_malformed).tolist()
    ]
    return pc.split_pattern(
        pc.replace_with_mask(marked, is_malformed, pa.array(reparsed, lines.type)), "\n"
    )


def _unquote(fields: pa.Array) -> pa.Array:
    is_quoted = pc.starts_with(fields, '"').fill_null(False)
    if not is_quoted.true_count:
        return fields
    inner, rest = pc.extract_regex(fields.filter(is_quoted), _QUOTED).flatten()
    inner = pc.replace_substring(inner, '""', '"')
    text = pc.binary_join_element_wise(inner, rest, pa.scalar("", fields.type))
    return pc.replace_with_mask(fields, is_quoted, text)


def is_integer(text: pa.Array) -> pa.Array:
    """Return true for digits with an optional sign."""
    return pc.match_substring_regex(text, _INTEGER)


def is_decimal(text: pa.Array) -> pa.Array:
    """Return true for numbers with an optional sign, decimal point and exponent."""
    return pc.match_substring_regex(text, _DECIMAL)


def overflows_int64(text: pa.Array) -> pa.Array:
    """Return true for integers outside the int64 range, which would lose precision if cast."""
    may_overflow = pc.greater(pc.binary_length(text), 18).fill_null(False)
    candidates = text.filter(may_overflow)
    overflows = pc.and_(is_integer(candidates), _read_bigint(candidates).is_null())
    return pc.replace_with_mask(may_overflow, may_overflow, overflows)


def unreadable_text(text: pa.Array) -> pa.Array:
    """Return the values that a numeric column cannot represent, and null for all others."""
    return _read_string(
        pc.if_else(pc.and_not(is_decimal(text), overflows_int64(text)), None, text)
    )


def _read_string(text: pa.Array) -> pa.Array:
    return text.cast(pa.string())


def _read_double(text: pa.Array) -> pa.Array:
    text = pc.ascii_trim(text, " ")
    return pc.if_else(is_decimal(text), text, None).cast(pa.float64())


def _read_bigint(text: pa.Array) -> pa.Array:
    """Parse integers, including forms like ``250.0``. Fractional values become null."""
    doubles = _read_double(text).to_numpy(zero_copy_only=False)
    is_valid = (np.floor(doubles) == doubles) & (np.abs(doubles) <= 2.0**63)
    values = np.where(is_valid & (np.abs(doubles) < 2.0**53), doubles, 0).astype(
        np.int64
    )
    for index in np.flatnonzero(is_valid & (np.abs(doubles) >= 2.0**53)):
        # Doubles lose precision beyond 53 bits, so reparse the original text.
        exact = Decimal(text[index].as_py())
        is_valid[index] = exact == int(exact) and -(2**63) <= exact < 2**63
        values[index] = int(exact) if is_valid[index] else 0
    return pa.array(values, mask=~is_valid)


# Parser for each supported type. Unparseable numbers become null.
READERS = {"string": _read_string, "double": _read_double, "bigint": _read_bigint}
