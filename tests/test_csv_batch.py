"""Test the CSV batch parser against Python's ``csv`` module. Malformed records are synthetic."""

import csv
import io
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.errors import SettingsError
from barmill.sources.csv_batch import (
    MISSING_TOKENS,
    READERS,
    CsvBatch,
    CsvDialect,
    iter_csv_batches,
)

FIELDS = st.text(alphabet='a,;|\t" \\é📈', max_size=6) | st.sampled_from(MISSING_TOKENS)
RECORDS = st.lists(st.fixed_dictionaries(dict.fromkeys("xyz", FIELDS)), max_size=4)
OBJECTS = st.tuples(
    st.permutations("xyz"), RECORDS, st.sampled_from(["\n", "\r\n"]), st.booleans()
)


def make_csv_batch(*bodies: bytes, **dialect_options) -> CsvBatch:
    return CsvBatch(pa.array(bodies, pa.binary()), CsvDialect(**dialect_options))


@settings(deadline=None, database=None)
@given(st.lists(OBJECTS, max_size=4), st.sampled_from(",;|\t"))
def test_round_trips_objects_with_different_headers(object_specs, separator):
    bodies = []
    for header, records, line_terminator, quote_all in object_specs:
        text = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        writer = csv.DictWriter(
            text,
            header,
            delimiter=separator,
            lineterminator=line_terminator,
            quoting=quoting,
        )
        writer.writeheader()
        writer.writerows(records)
        bodies.append(text.getvalue().encode())

    batch = make_csv_batch(*bodies, separator=separator)

    assert batch.headers == [list(header) for header, *_ in object_specs]
    assert batch.count().tolist() == [len(records) for _, records, *_ in object_specs]
    for name in "xyz":
        texts = [record[name] for _, records, *_ in object_specs for record in records]
        expected = [None if text in MISSING_TOKENS else text for text in texts]
        assert batch.column(name).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(alphabet='a,"', min_size=1, max_size=10), max_size=5))
def test_malformed_quoting_matches_python_csv_reader(lines):
    batch = make_csv_batch("\n".join(["header", *lines]).encode(), missing_tokens=())
    records = [next(csv.reader([line])) for line in lines]
    for position in range(4):
        expected = [
            record[position] if position < len(record) else None for record in records
        ]
        assert batch.field(position).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.text(alphabet='a,"\r\n\0📈\N{BYTE ORDER MARK}', min_size=8, max_size=40),
    st.sampled_from(
        [("utf-8", "utf-8"), ("utf-16", "utf-16"), ("utf-16-le", "utf-16")]
    ),
    st.sampled_from([b"", b"\xf0"]),
    st.booleans(),
    st.integers(1, 7),
)
def test_parsing_is_independent_of_chunk_boundaries(
    text, encodings, trailing_bytes, multiline, chunk_size
):
    write_encoding, read_encoding = encodings
    bodies = pa.array([text.encode(write_encoding) + trailing_bytes])
    dialect = CsvDialect(read_encoding, missing_tokens=(), multiline=multiline)
    full_batch = CsvBatch(bodies, dialect)
    with patch("barmill.sources.csv_batch._SPAN_BYTES", chunk_size):
        chunks = list(iter_csv_batches(bodies, dialect))

    assert chunks and all(chunk.headers == full_batch.headers for chunk in chunks)
    for position in range(4):
        actual = [
            field for chunk in chunks for field in chunk.field(position).to_pylist()
        ]
        assert actual == full_batch.field(position).to_pylist()


def test_handles_bom_blank_lines_and_truncated_records():
    batch = make_csv_batch(
        b"\xef\xbb\xbf\r\na,b\r\n\r\n1,2,3\r\n4", b"", b"b\n", b'b,a\n"open,5\n6,7'
    )
    assert batch.headers == [["a", "b"], [], ["b"], ["b", "a"]]
    assert batch.owners.tolist() == [0, 0, 3, 3]
    assert batch.column("a").to_pylist() == ["1", "4", None, "7"]
    assert batch.column("b").to_pylist() == ["2", None, "open,5", "6"]


def test_quote_in_unquoted_field_is_literal():
    assert make_csv_batch(b'a,b\n5" disk,x\n').column("a").to_pylist() == ['5" disk']


@pytest.mark.parametrize("encoding", ["latin-1", "cp1252", "utf-16", "utf-8-sig"])
def test_supports_python_codecs(encoding):
    batch = make_csv_batch("name\nMüller\n".encode(encoding), encoding=encoding)
    assert batch.column("name").to_pylist() == ["Müller"]


def test_replaces_undecodable_bytes():
    assert make_csv_batch(b"a\nx\xff\n").column("a").to_pylist() == [
        "x\N{REPLACEMENT CHARACTER}"
    ]


@pytest.mark.parametrize(
    ("text", "as_double", "as_bigint"),
    [
        ("250", 250.0, 250),
        ("250.0", 250.0, 250),
        (" +1e3 ", 1000.0, 1000),
        ("-.5", -0.5, None),
        ("7.", 7.0, 7),
        ("9007199254740993", 2.0**53, 2**53 + 1),
        ("1e30", 1e30, None),
        ("12,5", None, None),
        ("#ERR", None, None),
        ("1d", None, None),
        (None, None, None),
    ],
)
def test_parses_numeric_strings(text, as_double, as_bigint):
    texts = pa.array([text], pa.large_string())
    assert READERS["double"](texts).to_pylist() == [as_double]
    assert READERS["bigint"](texts).to_pylist() == [as_bigint]


@pytest.mark.parametrize(
    "dialect", [{"separator": "::"}, {"separator": '"'}, {"encoding": "?"}]
)
def test_rejects_invalid_dialects(dialect):
    with pytest.raises(SettingsError):
        CsvDialect(**dialect)
