"""Tests for exports, snapshots, stores and the warehouse. Edge-case strings are synthetic."""

import csv
import math
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barmill.errors import FileFormatError, StorageError
from barmill.operators.scope import BatchScope
from barmill.session import session_settings
from barmill.sinks.files import export, read_files, write_files
from barmill.sinks.keyed import KeyedTable
from barmill.sinks.partitioned import PartitionedStore
from barmill.sinks.snapshots import SnapshotStore
from barmill.sinks.sorted_export import read_with_positions, write_sorted
from barmill.sinks.warehouse import Connector, WarehouseTable, working_copy
from tests.support import assert_rows, assert_same_table, create_df

NAME_AMOUNT_SCHEMA = "name string, amount bigint"
NOON = datetime(2022, 2, 1, 12)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, NAME_AMOUNT_SCHEMA, rows)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_overwrites_previous_export(spark, pairs, tmp_path, file_format):
    path = str(tmp_path / "out")
    assert export(pairs(("old", 0)), path, file_format)
    assert export(pairs(("a", 1), ("b", 2)), path, file_format)
    assert_rows(
        read_files(spark, path, file_format, NAME_AMOUNT_SCHEMA), [("a", 1), ("b", 2)]
    )


def test_export_does_not_overwrite_unrelated_files(pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StorageError):
            export(pairs(("a", 1)), str(path), "csv")
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("file_format", ["json", "CSV", " csv", None])
def test_unsupported_format_raises_only_for_non_empty_input(
    pairs, tmp_path, file_format
):
    assert not export(pairs(), str(tmp_path / "out"), file_format)
    with pytest.raises(FileFormatError):
        export(pairs(("a", 1)), str(tmp_path / "out"), file_format)
    assert not list(tmp_path.iterdir())


def test_large_csv_export_is_read_as_multiple_partitions(spark, tmp_path):
    source_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "id", "'two\\nlines' AS remark"
    )
    write_files(source_df, str(tmp_path), "csv")
    loaded_df = read_files(spark, str(tmp_path), "csv", source_df.schema)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        partition_counts = loaded_df.groupBy(F.spark_partition_id()).count().collect()
    assert sorted(row["count"] for row in partition_counts) == [
        100_000,
        250_000,
        250_000,
    ]
    assert_same_table(loaded_df.toArrow(), source_df.toArrow())


@pytest.mark.parametrize(("files", "written"), [(None, 2), (1, 1)])
def test_large_sorted_export_respects_sort_order_and_file_count(
    spark, tmp_path, files, written
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_sorted(spark.range(260_000, 0, -1), str(tmp_path), ["id"], files)
    parts = [path.read_text().split()[1:] for path in sorted(tmp_path.glob("part-*"))]
    assert len(parts) == written
    assert [int(line) for part in parts for line in part] == list(range(1, 260_001))


def test_csv_round_trip_handles_edge_case_values(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "\n\n",
        " a ",
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "#x",
        "NA",
        "\0",
        "日本",
    ]
    numbers = [0.1 + 0.2, 1e-320, 1.7e308, math.inf, -math.inf]
    rows = [(text, None, text) for text in [*texts, "x" * 30_000]]
    rows += [(None, number, None) for number in numbers]
    schema = "first string, number double, last string"
    write_files(
        create_df(spark, schema, [*rows, ("", math.nan, "")]), str(tmp_path), "csv"
    )
    assert_rows(
        read_files(spark, str(tmp_path), "csv", schema), [*rows, (None, None, None)]
    )


@pytest.mark.parametrize("files", [None, 5])
def test_sorted_export_is_ordered_within_and_across_files(
    spark, pairs, tmp_path, files
):
    rows = [(name, amount) for amount in range(20) for name in ("b", "é", " z", "B")]
    write_sorted(pairs(*rows).repartition(3), str(tmp_path), ["name", "amount"], files)

    written_rows = []
    for path in sorted(tmp_path.glob("*.csv")):
        header, *records = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert header == ["name", "amount"]
        written_rows += [(name, int(amount)) for name, amount in records]
    assert written_rows == sorted(rows)
    numbered_rows = [(*row, position) for position, row in enumerate(written_rows, 1)]
    assert_rows(
        read_with_positions(spark, str(tmp_path), NAME_AMOUNT_SCHEMA), numbered_rows
    )


def test_store_overwrites_only_partitions_present_in_input(spark, pairs, tmp_path):
    store = PartitionedStore(spark, str(tmp_path / "store"), ("name",))
    assert store.read(NAME_AMOUNT_SCHEMA).isEmpty()
    store.replace_partitions(pairs(("007", 1), ("a/b=c", 2), ("a/b=c", 3)))
    original_files = sorted((tmp_path / "store" / "name=007").iterdir())

    store.replace_partitions(pairs(("a/b=c", 4)))

    assert_rows(store.read(NAME_AMOUNT_SCHEMA), [("007", 1), ("a/b=c", 4)])
    assert sorted((tmp_path / "store" / "name=007").iterdir()) == original_files


def test_store_reads_only_requested_day_partitions(spark, tmp_path):
    rows = [(date(2022, 2, 1), 1), (date(2022, 2, 2), 2), (None, 3)]
    store = PartitionedStore(spark, str(tmp_path), ("day",))
    store.replace_partitions(create_df(spark, "day date, n int", rows))
    pruned_df = store.read_days(
        [date(2022, 2, 2), date(2022, 2, 3), None], "day date, n int"
    )
    assert_rows(pruned_df, rows[1:])
    assert len(pruned_df.inputFiles()) == 2


@pytest.mark.parametrize(
    ("stamp_format", "file_format", "key"),
    [
        ("%Y%m%d_%H%M%S", "parquet", "a b/daily_20220201_120000.parquet"),
        ("%Y/%m/%d+%H", "csv", "a b/daily_2022/02/01+12.csv"),
    ],
)
def test_snapshots_are_read_up_to_cutoff_time(
    spark, pairs, tmp_path, stamp_format, file_format, key
):
    store = SnapshotStore(spark, str(tmp_path), "a b/daily_", stamp_format, file_format)
    assert store.read(NAME_AMOUNT_SCHEMA).isEmpty()
    assert store.publish(pairs(("a", 1)), NOON) == key
    assert store.publish(pairs(), NOON.replace(hour=11)) is None
    store.publish(pairs(("b", 2)), NOON.replace(hour=13))
    (tmp_path / "a b" / f"daily_notes.{file_format}").write_text("not a snapshot")

    assert_rows(store.read(NAME_AMOUNT_SCHEMA, until=NOON), [("a", 1, key)])


def test_import_loads_creates_one_snapshot_per_second(spark, tmp_path):
    timestamps = [NOON, NOON.replace(microsecond=5), NOON.replace(second=1)]
    loads_df = create_df(
        spark, "at timestamp_ntz", [(timestamp,) for timestamp in timestamps]
    )
    store = SnapshotStore(spark, str(tmp_path))
    store.import_loads(loads_df, "at")
    assert list(store.stamps().values()) == [timestamps[0], timestamps[2]]
    with pytest.raises(StorageError):
        store.import_loads(loads_df, "at")
    assert store.read(loads_df.schema).count() == 3


def test_warehouse_appends_by_column_name_and_skips_empty_reports(spark, pairs):
    table = WarehouseTable(spark, f"report_{uuid.uuid4().hex}")
    assert table.publish(pairs(), NOON) is None
    assert not spark.catalog.tableExists(table.name)
    table.publish(pairs(("a", 1)), NOON)
    table.publish(pairs(("a", 1)).select("amount", "name"), NOON)
    assert_rows(table.read(), [("a", 1)] * 2)


def test_swapping_in_deduplicated_rows_preserves_old_files(spark, pairs, tmp_path):
    with working_copy(pairs(("a", 1), ("a", 1)), f"{tmp_path}/old") as table:
        table.swap_in(table.read().distinct(), f"{tmp_path}/new")
        assert_rows(table.read(), [("a", 1)])
    assert not spark.catalog.tableExists(table.name)
    assert (
        read_files(spark, f"{tmp_path}/old", "parquet", NAME_AMOUNT_SCHEMA).count() == 2
    )


def test_connector_appends_to_configured_data_source(spark, pairs, tmp_path):
    connector = Connector("orc", {"path": f"{tmp_path}/table"})
    assert connector.publish(pairs(), NOON) is None
    connector.publish(pairs(("a", 1)), NOON)
    connector.publish(pairs(("b", 2)), NOON)
    assert_rows(spark.read.orc(f"{tmp_path}/table"), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("compact_every", [2, 20])
def test_keyed_table_upsert_updates_inserts_and_deletes(
    spark, pairs, tmp_path, compact_every
):
    table = KeyedTable(
        spark, str(tmp_path), ["name"], NAME_AMOUNT_SCHEMA, compact_every
    )
    table.create(pairs(("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 3)))
    first_version = table.read()
    cdc_schema = f"{NAME_AMOUNT_SCHEMA}, deleted boolean"
    table.upsert(
        create_df(
            spark, cdc_schema, [("a", 5, False), ("b", None, True), ("d", 4, False)]
        ),
        1,
    )
    table.upsert(create_df(spark, cdc_schema, [("d", None, True)]), 2)
    table.upsert(pairs(("b", 6)), 5)

    assert_rows(table.read(), [("a", 5), ("b", 6), ("c", 3), ("c", 3)])
    assert first_version.count() == 5
    with pytest.raises(StorageError):
        table.create(pairs())


def test_keyed_table_skips_replayed_batches_and_rewrites_uncommitted_ones(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["name"], NAME_AMOUNT_SCHEMA)
    table.upsert(pairs(("a", 1)), 0)
    table.upsert(pairs(("a", 9)), 0)
    table.upsert(pairs(("b", 9)), 1)
    max(tmp_path.glob("changes/*/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 1)])

    table.upsert(pairs(("c", 2)), table.next_batch_id())
    assert_rows(table.read(), [("a", 1), ("c", 2)])


def test_day_partitioned_table_compacts_and_reads_only_relevant_partitions(
    spark, tmp_path
):
    schema = "isin string, trade_date string, n int"
    table = KeyedTable(
        spark, str(tmp_path), ["isin", "trade_date"], schema, 2, by_day=True
    )
    day1, day2, day3 = (f"2022-02-0{day}" for day in (1, 2, 3))
    batches = [
        [("A", day1, 1, False), ("A", day2, 1, False), ("B", day2, 1, False)],
        [("A", day3, 1, False), ("A", "junk", 1, False)],
        [("A", day2, 2, False), ("A", day3, None, True)],
        [("B", "junk", 2, False)],
        [("B", day2, 3, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(create_df(spark, f"{schema}, deleted boolean", rows), batch_id)

    expected = [("A", day1, 1), ("A", day2, 2), ("B", day2, 3), ("A", "junk", 1)]
    assert_rows(table.read(), [*expected, ("B", "junk", 2)])
    assert [len(list(tmp_path.glob(f"full/*/day={day}"))) for day in (day1, day2)] == [
        1,
        2,
    ]
    scoped_df = table.read(
        BatchScope(create_df(spark, "isin string, trade_date string", [("A", day2)]))
    )
    assert_rows(scoped_df, [("A", day2, 2)])
    assert all(
        f"3/day={day2}" in path for path in scoped_df.inputFiles() if "/full/" in path
    )
