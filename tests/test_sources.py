"""Tests for listing buckets and reading their objects. Malformed files are synthetic."""

import csv
import gzip
import io
from datetime import date

import pytest

from barmill.errors import SettingsError, StorageError
from barmill.schema import BAR_COLUMNS
from barmill.sources.buckets import (
    FolderBucket,
    TableBucket,
    day_prefixes,
    build_manifest,
)
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.csv_objects import (
    infer_column_types,
    parse_bars,
    parse_objects,
    read_csv,
)
from barmill.sources.queries import csv_union_scan
from barmill.sources.sql import DELIVERED_BARS
from barmill.sources.tables import read_bucket, read_parquet
from tests import worked_example
from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    objects,
    physical_plan,
)

KEYS = [
    "a/1.csv",
    "a/deep/2.txt",
    "a_retry/3.csv",
    "A/4.csv",
    "a/_x/.5",
    "b [x],{y} 5%+.csv",
]


@pytest.fixture(params=["folder", "table"])
def bucket(request, spark, tmp_path):
    if request.param == "table":
        return TableBucket(objects(spark, dict.fromkeys(KEYS, "x")))
    root = tmp_path / "odd [root] 1%"
    for key in KEYS:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text("x")
    return FolderBucket(spark, str(root))


def test_prefix_matches_literally_at_any_depth(bucket):
    prefixes = ["a", "a/", "b [x],{", "absent/"]
    manifest_df = build_manifest(bucket, prefixes).select(
        "prefix", "object_key", "size_bytes"
    )
    assert_rows(
        manifest_df,
        [(p, key, 1) for p in prefixes for key in KEYS if key.startswith(p)],
    )


@pytest.mark.parametrize("prefixes", [[], ["absent/"]])
def test_no_matching_objects_returns_empty_df_with_schema(bucket, prefixes):
    parsed_df = parse_bars(bucket.objects(prefixes))
    assert parsed_df.columns == [*BAR_COLUMNS, "object_key"]
    assert parsed_df.isEmpty() and build_manifest(bucket, prefixes).isEmpty()


def test_missing_bucket_raises(spark, tmp_path):
    with pytest.raises(SettingsError):
        FolderBucket(spark, str(tmp_path / "misspelt")).objects(["2022"])


def test_folder_bucket_reads_only_requested_days(spark, tmp_path):
    bucket = FolderBucket(spark, worked_example.write_source_files(tmp_path))
    objects_df = bucket.objects(day_prefixes(date(2021, 12, 16), date(2021, 12, 20)))
    assert objects_df.count() == 8
    assert_rows(parse_bars(objects_df, keep=()), worked_example.BARS[1:])


@pytest.mark.parametrize("encoding", ["utf-8-sig", "latin-1", "utf-16"])
def test_large_files_are_read_in_chunks_with_per_file_headers(
    spark, tmp_path, encoding
):
    numbers = range(400)
    files = {
        "large 1.csv": ["", "n,x", *[f'{n},"é,{n}"' for n in numbers]],
        "large 2.csv": ["x,n", *[f'"é,{n}",{n}' for n in numbers]],
        "small.csv": ["n,x", '0,"é,0"'],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode(encoding))
    dialect = CsvDialect(encoding)

    chunks_df = FolderBucket(spark, str(tmp_path), piece_bytes=100).csv_pieces(
        [""], dialect
    )
    parsed_df = parse_objects(
        chunks_df, {"n": "bigint", "x": "string"}, dialect, keep=()
    )
    assert_rows(parsed_df, [(n, f"é,{n}") for n in (*numbers, *numbers, 0)])
    assert chunks_df.count() > 50


@pytest.mark.parametrize("piece_bytes", [1, 7, 2**20])
def test_folder_and_table_buckets_return_same_objects_and_records(
    spark, tmp_path, piece_bytes
):
    bodies = {
        "d/empty.csv": b"",
        "d/_hidden.csv": b"n,x\n1,a",
        "d/_resent/.copy": b"\xef\xbb\xbf\r\n\nx,n\r\nb,2\r\n\r\n",
        "d/header twice.csv": b"n,x\n3,c\nn,x\n4,d\n",
        "d/plain.csv.gz": b"n,x\n5,e\n",
        "d/packed.csv.gz": gzip.compress(b"n,x\n6,f\n" * 9, mtime=0),
    }
    for key, body in bodies.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body)

    def read_outputs(bucket):
        parsed_df = parse_objects(
            bucket.csv_pieces(["d"], CsvDialect()), {"x": "string"}
        )
        return (
            build_manifest(bucket, ["d"]).drop("modified_at"),
            bucket.digests(["d"]),
            parsed_df,
        )

    folder_outputs = read_outputs(FolderBucket(spark, str(tmp_path), piece_bytes))
    for actual, expected in zip(
        folder_outputs, read_outputs(TableBucket(objects(spark, bodies)))
    ):
        assert_rows(actual, expected.collect())
    assert sorted(row.x for row in folder_outputs[-1].dropna().collect()) == list(
        "abcdex"
    )


def test_stream_raises_on_hidden_source_file(spark, tmp_path):
    bucket = FolderBucket(spark, worked_example.write_source_files(tmp_path))
    (tmp_path / "2021-12-17" / "_resent.csv").write_text("n\n1")
    with pytest.raises(StorageError, match="_resent"):
        bucket.stream()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_chunk_boundaries(
    spark, tmp_path, line_end
):
    remarks = ["a\nb", '"\n\n"', "\r\n", ',"",\n', "\0\1\n", " é\\", "x,n\n"] * 3
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("x", "n"), *zip(remarks, range(21))]
    )
    (tmp_path / "a.csv").write_bytes(f'{buffer.getvalue()}5" disk,21\nend,22'.encode())
    dialect = CsvDialect(multiline=True)
    for chunk_bytes in (5, 2**20):
        chunks_df = FolderBucket(spark, str(tmp_path), chunk_bytes).csv_pieces(
            [""], dialect
        )
        parsed_df = parse_objects(
            chunks_df, {"n": "bigint", "x": "string"}, dialect, keep=()
        )
        assert_rows(parsed_df, enumerate([*remarks, '5" disk', "end"]))


def test_key_range_filter_is_pushed_down_to_table_scan(spark, data_dir):
    objects_df = read_bucket(spark, data_dir).objects(
        day_prefixes(date(2022, 2, 1), date(2022, 2, 3))
    )
    assert "GreaterThanOrEqual(object_key,2022-02-01)" in physical_plan(objects_df)


def test_parse_objects_handles_reordered_extra_and_missing_columns(spark):
    bodies = {
        "1": "x,extra,n\na,?,1\n",
        "2": "n,x\n2.0,NA\n#ERR,c",
        "3": "x\nd\n",
        "4": "x,n\n",
    }
    column_types = {"x": "string", "n": "bigint"}
    expected = [("a", 1, "1"), (None, 2, "2"), ("c", None, "2"), ("d", None, "3")]
    assert_rows(parse_objects(objects(spark, bodies), column_types), expected)
    with_empty_df = parse_objects(objects(spark, bodies), column_types, keep_empty=True)
    assert_rows(with_empty_df, [*expected, (None, None, "4")])


def test_unsupported_column_type_raises(spark):
    with pytest.raises(SettingsError):
        parse_objects(objects(spark, {}), {"x": "date"})


def test_types_are_inferred_per_object(spark):
    bodies = {
        "full": "i,gap,d,none,t\n1,2,.5,,13:00\n-2,NA,1e3\n",
        "header": "i\n",
        "empty": "",
    }
    assert_rows(
        infer_column_types(objects(spark, bodies)),
        [
            ("full", 1, "i", "bigint", 2, 0),
            ("full", 2, "gap", "double", 2, 1),
            ("full", 3, "d", "double", 2, 0),
            ("full", 4, "none", "double", 2, 2),
            ("full", 5, "t", "string", 2, 1),
            ("header", 1, "i", "string", 0, 0),
        ],
    )


def test_inferred_schemas_are_merged_by_name_with_type_widening(spark):
    merged_df = read_csv(
        objects(spark, {"1": "a,b\n1,2\n", "2": "c.d,b\nx,2.5\n", "3": "a\n"})
    )
    assert merged_df.dtypes[:3] == [("a", "bigint"), ("b", "double"), ("c.d", "string")]
    assert_rows(merged_df, [(1, 2.0, None, "1"), (None, 2.5, "x", "2")])


def test_scan_with_inferred_schema_preserves_all_values(spark):
    lines = [
        "n,n,price",
        "9223372036854775807,1,#ERR",
        "99999999999999999999,2,",
        *["3,4,.5"] * 9,
    ]
    objects_df = objects(spark, {"k": "\n".join(lines)})
    parsed_df = read_csv(objects_df).drop("object_key")
    assert parsed_df.columns == [
        "n",
        "n.1",
        "price",
        "n_unreadable",
        "price_unreadable",
    ]
    malformed_rows = [
        (2**63 - 1, 1, None, None, "#ERR"),
        (None, 2, None, "9" * 20, None),
    ]
    assert_rows(parsed_df, malformed_rows + [(3, 4, 0.5, None, None)] * 9)
    assert dict(read_csv(objects_df, min_readable=1).dtypes)["n"] == "string"
    with pytest.raises(SettingsError):
        read_csv(objects_df, max_columns=2)


def test_scan_with_inferred_schema_preserves_all_records(spark, duck, data_dir):
    columns = ("isin", "trade_time", "description", "object_key")
    scanned_df = csv_union_scan(spark, data_dir).select(
        "ISIN", "Time", "Description", "object_key"
    )
    expected = duck.sql(
        f"SELECT {', '.join(columns)} FROM {DELIVERED_BARS}"
    ).to_arrow_table()
    assert_same_table(scanned_df.toDF(*columns).toArrow(), expected)


def test_read_parquet_merges_schemas_by_name(spark, tmp_path):
    create_df(spark, "a int", [(1,)]).write.parquet(f"{tmp_path}/1")
    create_df(spark, "b array<int>, a int", [([3], 2)]).write.parquet(f"{tmp_path}/2")
    merged_df = read_parquet(
        spark, f"{tmp_path}/1", f"{tmp_path}/2", merge_schemas=True
    )
    assert sorted(merged_df.select("a", "b").collect()) == [(1, None), (2, [3])]
