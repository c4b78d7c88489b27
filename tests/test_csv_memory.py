"""Test that CSV parsing keeps memory usage low regardless of task size, using synthetic files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barmill.catalog import get_all_queries
from barmill.jobs.folder import run_folder_report
from barmill.schema import REPORT_SCHEMA, VOLUME
from barmill.session import session_settings
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.csv_objects import (
    infer_column_types,
    read_object_headers,
    parse_objects,
)
from tests.memory import BATCH_BYTES_CONF, MIB, arrow_peak, large_batches
from tests.support import CSV_HEADER, assert_rows, bar, bars, create_df, objects

QUERIES = get_all_queries()
RECORD_COUNT = 12_000
PADDING = "x" * 1000
CSV_FILES = {
    f"2022-02-01/{file_index}.csv": f"{CSV_HEADER},Description\n"
    + f"I{file_index},M,2022-02-01,09:00,1,1,1,1,1,{PADDING}\n" * 100
    for file_index in range(RECORD_COUNT // 100)
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create a data directory with 12 MB of source files in a single partition."""
    tables_dir = tmp_path_factory.mktemp("tables")
    ledger_schema = "job_name string, source_date string, datetime_of_processing string"
    for table_name, df in {
        "source_files": objects(spark, CSV_FILES),
        "minute_bars": bars(spark, bar()),
        "run_ledger": create_df(spark, ledger_schema, []),
        "report_archive": create_df(
            spark, f"{REPORT_SCHEMA}, loaded_at timestamp_ntz", []
        ),
    }.items():
        df.coalesce(1).write.parquet(f"{tables_dir}/{table_name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    ("name", "volume"),
    [
        ("report_job_first_run", "total_volume"),
        ("report_job_distinct_objects", VOLUME),
        ("csv_union_scan", "TradedVolume"),
        ("source_reconciliation", "file_volume"),
        ("report_job_late_files", VOLUME),
        ("report_job_scheduled_runs", VOLUME),
        ("report_job_snapshot", VOLUME),
        ("bars_parquet_compaction", "total_volume"),
        ("report_job_backfill", VOLUME),
        ("extract_dates", "traded_volume"),
        ("report_job_warehouse_append", VOLUME),
    ],
)
def test_parses_many_objects_with_bounded_memory(spark, tables, name, volume):
    with arrow_peak(spark) as peak_bytes:
        assert_rows(QUERIES[name](spark, tables).agg(F.sum(volume)), [(RECORD_COUNT,)])
    assert 0 < peak_bytes.value < 8 * MIB


@pytest.mark.parametrize(
    ("name", "volume"),
    [
        ("report_job_distinct_objects", VOLUME),
        ("report_job_late_files", VOLUME),
        ("report_job_scheduled_runs", VOLUME),
        ("report_job_snapshot", VOLUME),
        ("bars_parquet_compaction", "total_volume"),
        ("report_job_backfill", VOLUME),
        ("report_job_warehouse_append", VOLUME),
    ],
)
def test_materialized_steps_use_small_batches_by_default(spark, tables, name, volume):
    with large_batches(spark) as large_batch_count:
        assert_rows(QUERIES[name](spark, tables).agg(F.sum(volume)), [(RECORD_COUNT,)])
        assert spark.conf.get(BATCH_BYTES_CONF, None) is None
    assert large_batch_count.value == 0


def test_reads_headers_with_bounded_memory(spark):
    with arrow_peak(spark) as peak_bytes:
        headers_df = read_object_headers(objects(spark, CSV_FILES).coalesce(1))
        assert_rows(headers_df.drop("header"), [(key, 100) for key in CSV_FILES])
    assert 0 < peak_bytes.value < 8 * MIB


def test_parses_large_object_in_chunks(spark):
    large_body = "n,x\n" + "".join(f"{n},{PADDING}\n" for n in range(RECORD_COUNT))
    bodies = {"empty": "", "large": large_body, "header": "n\n", "small": "x,n\na,-1"}
    with arrow_peak(spark) as peak_bytes:
        parsed_df = parse_objects(
            objects(spark, bodies).coalesce(1), {"n": "bigint"}, keep_empty=True
        )
        small_object_rows = [(None, "empty"), (None, "header"), (-1, "small")]
        assert_rows(
            parsed_df, small_object_rows + [(n, "large") for n in range(RECORD_COUNT)]
        )
    assert 0 < peak_bytes.value < len(large_body) + 8 * MIB


def test_infers_types_with_bounded_memory(spark, tables):
    with arrow_peak(spark) as peak_bytes:
        volume_types_df = QUERIES["csv_type_inference"](spark, tables).filter(
            "column_position = 9"
        )
        assert_rows(
            volume_types_df,
            [(key, 9, "TradedVolume", "bigint", 100, 0) for key in CSV_FILES],
        )
    assert 0 < peak_bytes.value < 8 * MIB


def test_type_inference_scans_all_records_of_large_object(spark):
    large_body = (
        "a,b,c,x\nNA,1,1\n" + f"1,1,1,{PADDING}\n" * RECORD_COUNT + "1,1,text\n"
    )
    expected_columns = [
        ("a", "double", 1),
        ("b", "bigint", 0),
        ("c", "string", 0),
        ("x", "string", 2),
    ]
    with arrow_peak(spark) as peak_bytes:
        types_df = infer_column_types(
            objects(spark, {"empty": "", "large": large_body}).coalesce(1)
        )
        actual_df = types_df.select(
            "column_name", "inferred_type", "missing", "records"
        )
        assert_rows(
            actual_df, [(*column, RECORD_COUNT + 2) for column in expected_columns]
        )
    assert 0 < peak_bytes.value < len(large_body) + 8 * MIB


def test_parses_multiline_records_with_bounded_memory(spark):
    body = "x,n\r\n" + "".join(f'"{PADDING}\r\n\n""{n}""",{n}\r\n' for n in range(1500))
    objects_df = objects(spark, dict.fromkeys("abcdefgh", body)).coalesce(1)
    column_types = {"n": "bigint", "x": "string"}
    dialect = CsvDialect(multiline=True)
    with arrow_peak(spark) as peak_bytes:
        parsed_df = parse_objects(objects_df, column_types, dialect, keep=())
        assert_rows(parsed_df, [(n, f'{PADDING}\r\n\n"{n}"') for n in range(1500)] * 8)
    assert 0 < peak_bytes.value < 8 * MIB


@pytest.mark.parametrize("line_break", ["", "\r\n\n"])
def test_decodes_large_object_incrementally(spark, line_break):
    body = "x,n\r\n" + "".join(
        f'"{PADDING}{line_break}""é""",{n}\r\n' for n in range(RECORD_COUNT)
    )
    column_types = {"n": "bigint", "x": "string"}
    dialect = CsvDialect(multiline=bool(line_break))
    objects_df = objects(spark, {"large": body})
    with arrow_peak(spark) as peak_bytes:
        parsed_df = parse_objects(
            objects_df, column_types, dialect, keep=(), keep_empty=True
        )
        assert_rows(
            parsed_df, [(n, f'{PADDING}{line_break}"é"') for n in range(RECORD_COUNT)]
        )
        header_rows = read_object_headers(objects_df, dialect).collect()
        assert header_rows == [("large", ["x", "n"], RECORD_COUNT)]
    assert 0 < peak_bytes.value < 8 * MIB


def test_folder_report_parses_many_files_with_bounded_memory(spark, tmp_path):
    (tmp_path / "in" / "2022-02-01").mkdir(parents=True)
    for key, body in CSV_FILES.items():
        (tmp_path / "in" / key).write_text(body)
    now = datetime(2022, 2, 1, 22)
    with arrow_peak(spark) as peak_bytes, session_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        files_df = run_folder_report(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", now.date(), now
        )
        assert_rows(
            files_df.drop("size_bytes"), [(key, 100, 100, 100) for key in CSV_FILES]
        )
    assert 0 < peak_bytes.value < 16 * MIB
