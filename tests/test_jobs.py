"""Integration tests for the incremental job, through the Python API and the CLI."""

import json
import os
import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from barmill.cli import main
from barmill.errors import (
    FileFormatError,
    LedgerError,
    MissingColumnError,
    SettingsError,
)
from barmill.jobs.fleet import (
    JOB_REPORT_SCHEMA,
    export_job_reports,
    publish_named_reports,
    run_all_jobs,
)
from barmill.jobs.folder import run_folder_report
from barmill.jobs.incremental import ReportJob
from barmill.jobs.settings import job_from_settings, load_settings
from barmill.plans.ledger import SHARED_LEDGER_COLUMNS, Ledger
from barmill.schema import CHANGE, DAY_KEY, REPORT_COLUMNS, REPORT_SCHEMA, VOLUME
from barmill.sinks.keyed import KeyedTable
from barmill.sinks.partitioned import PartitionedStore
from barmill.sinks.snapshots import SnapshotStore
from barmill.sources.buckets import FolderBucket, TableBucket
from tests import worked_example
from tests.support import CSV_HEADER, OBJECT_SCHEMA, assert_rows, bar, bars, create_df

NOW = datetime(2021, 12, 20, 6)
JOB_SCHEMA = (
    "job_name string, feed_id bigint, first_extract_date string, dest_format string"
)
EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "daily_report.yaml"


@pytest.fixture
def job(spark, tmp_path):
    return ReportJob(
        FolderBucket(spark, worked_example.write_source_files(tmp_path / "bucket")),
        Ledger(spark, f"{tmp_path}/ledger"),
        PartitionedStore(spark, f"{tmp_path}/report"),
        first_date=date(2021, 12, 17),
    )


def test_first_run_records_all_dates_and_rerun_is_noop(job, tmp_path):
    job.run(NOW)
    assert_rows(job.target.read(REPORT_SCHEMA), worked_example.EXPECTED_REPORT)
    expected_entries = [
        (f"2021-12-{day}", "2021-12-20 06:00:00") for day in range(17, 21)
    ]
    assert_rows(job.ledger.entries(), expected_entries)

    files_before = sorted(tmp_path.rglob("*"))
    assert job.run(NOW.replace(hour=9)).plan is None
    assert sorted(tmp_path.rglob("*")) == files_before


def test_retry_after_ledger_write_failure_is_idempotent(job, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Ledger, "record", raise_connection_error)
        job.run(NOW)
    assert (
        job.ledger.entries().isEmpty() and not job.target.read(REPORT_SCHEMA).isEmpty()
    )

    job.run(NOW)
    assert_rows(job.target.read(REPORT_SCHEMA), worked_example.EXPECTED_REPORT)
    assert job.ledger.entries().count() == 4


def test_incremental_runs_match_full_run(job):
    job.run(datetime(2021, 12, 17, 22))
    assert job.run(NOW).plan.read_from == date(2021, 12, 17)
    assert_rows(job.target.read(REPORT_SCHEMA), worked_example.EXPECTED_REPORT)


def test_late_file_triggers_reprocessing_only_when_enabled(job, tmp_path):
    for file in tmp_path.glob("bucket/*/*.csv"):
        modified_at = NOW + timedelta(
            days=1 if file.name == "2021-12-18_h08.csv" else -1
        )
        os.utime(file, (modified_at.timestamp(),) * 2)
    job.run(NOW)
    assert job.plan(NOW.date()) is None
    reprocessing_job = replace(
        job, redo_late_days=True, candle_store=f"{tmp_path}/candles"
    )
    assert reprocessing_job.plan(NOW.date()).report_from == date(2021, 12, 18)


def test_reprocessing_monday_matches_full_run(spark, job, tmp_path):
    def make_csv_object(key: str, arrival_day: int, *trades: tuple) -> tuple:
        lines = [
            f"{isin},M,2022-02-{day:02},{t},{p},{p},{p},{p},1"
            for isin, day, t, p in trades
        ]
        return (
            key,
            datetime(2022, 2, arrival_day),
            "\n".join([CSV_HEADER, *lines]).encode(),
        )

    files = [
        make_csv_object("2022-02-04", 4, ("paused", 4, "09:00", 1.004)),
        make_csv_object(
            "2022-02-11", 11, ("A", 11, "09:00", 2.004), ("B", 11, "09:00", 7)
        ),
        make_csv_object(
            "2022-02-14", 14, ("A", 14, "09:00", 3), ("paused", 14, "09:00", 2)
        ),
        make_csv_object(
            "2022-02-14/late", 16, ("A", 14, "08:00", 4), ("B", 11, "08:00", 5)
        ),
        make_csv_object("2022-02-16", 16, ("A", 16, "09:00", 5), ("B", 16, "09:00", 6)),
    ]
    bucket = TableBucket(create_df(spark, OBJECT_SCHEMA, files))
    full_job = replace(job, source=bucket, first_date=date(2022, 2, 1))
    expected = full_job.report(full_job.plan(date(2022, 2, 16))).collect()

    incremental_job = replace(
        full_job, redo_late_days=True, candle_store=f"{tmp_path}/candles"
    )
    for now in (datetime(2022, 2, 15, 22), datetime(2022, 2, 16, 22)):
        result = replace(incremental_job, source=bucket.as_of(now)).run(now)
    assert result.plan.report_from == date(2022, 2, 14)
    assert_rows(job.target.read(REPORT_SCHEMA), expected)


def test_folder_report_audits_hidden_and_empty_files(spark, tmp_path):
    source = worked_example.write_source_files(tmp_path / "bucket")
    hidden_csv = f"{CSV_HEADER}\n{CSV_HEADER}\nB,M,2021-12-17,09:00,1,1,1,1,5\n"
    (tmp_path / "bucket" / "2021-12-17" / "_b.csv").write_text(hidden_csv)
    (tmp_path / "bucket" / "2021-12-17" / ".empty").touch()
    audit_df = run_folder_report(
        spark, source, f"{tmp_path}/out", date(2021, 12, 17), NOW
    )
    assert_rows(
        audit_df.filter("file_path RLIKE '/[_.]'"),
        [
            ("2021-12-17/_b.csv", len(hidden_csv), 2, 1, 5),
            ("2021-12-17/.empty", 0, 0, 0, 0),
        ],
    )
    published_volume = (
        spark.read.parquet(f"{tmp_path}/out/report").groupBy().sum(VOLUME).collect()
    )
    assert_rows(audit_df.groupBy().sum("reported_volume"), published_volume)


@pytest.mark.skipif(
    not os.path.exists("/proc/self/mem"), reason="needs an unreadable file"
)
def test_unreadable_file_fails_run_before_ledger_write(job, tmp_path):
    # /proc/self/mem can be listed and opened like a regular file, but reading at offset 0 fails.
    (tmp_path / "bucket" / "2021-12-18" / "broken.csv").symlink_to("/proc/self/mem")
    with pytest.raises(PythonException, match="OSError"):
        job.run(NOW)
    assert not (tmp_path / "ledger").exists()


def test_distinct_objects_deduplicates_identical_files(job, tmp_path):
    shutil.copytree(
        tmp_path / "bucket" / "2021-12-18", tmp_path / "bucket" / "2021-12-19_retry"
    )
    replace(job, distinct_objects=True).run(NOW)
    assert_rows(job.target.read(REPORT_SCHEMA), worked_example.EXPECTED_REPORT)


def test_days_without_data_are_recorded_but_not_published(job, tmp_path):
    assert replace(job, first_date=NOW.date()).run(NOW).published_to is None
    assert not (tmp_path / "report").exists()
    assert job.ledger.entries().count() == 1


def test_column_missing_from_all_files_fails_run(job, tmp_path):
    with pytest.raises(MissingColumnError, match="Ticker"):
        replace(job, columns={**job.columns, "Ticker": "string"}).run(NOW)
    assert not (tmp_path / "ledger").exists()


def test_failed_publish_does_not_update_ledger(spark, job, tmp_path):
    with pytest.raises(FileFormatError):
        replace(
            job, target=SnapshotStore(spark, str(tmp_path), file_format="json")
        ).run(NOW)
    assert not (tmp_path / "ledger").exists()


def test_non_appendable_ledger_fails_run_before_publish(job, tmp_path):
    (tmp_path / "ledger").write_text("source_date\n2021-12-17\n")
    with pytest.raises(LedgerError):
        job.run(NOW)
    assert not (tmp_path / "report").exists()

    replace(job, record_dates=False).run(NOW)
    assert_rows(job.target.read(REPORT_SCHEMA), worked_example.EXPECTED_REPORT[1:])


def test_jobs_sharing_a_feed_track_progress_independently(spark, tmp_path):
    settings = [
        ("early", 1, "2022-01-07"),
        ("late", 1, "2022-01-10"),
        ("bad", 1, "soon"),
    ]
    jobs_df = create_df(spark, JOB_SCHEMA, [*settings, ("no feed", None, "2022-01-07")])
    bars_df = bars(
        spark, bar(day="2022-01-07", price=4.0), bar(day="2022-01-10", price=5.0)
    )
    ledger = Ledger(spark, f"{tmp_path}/ledger", SHARED_LEDGER_COLUMNS)
    table = KeyedTable(
        spark, f"{tmp_path}/reports", ["job_name", *DAY_KEY], JOB_REPORT_SCHEMA
    )

    for _ in range(2):
        run_all_jobs(jobs_df, bars_df, ledger, table, datetime(2022, 1, 10, 22))

    assert_rows(
        table.read().select("job_name", "trade_date", CHANGE),
        [
            ("early", "2022-01-07", None),
            ("early", "2022-01-10", 25),
            ("late", "2022-01-10", None),
        ],
    )
    assert_rows(
        ledger.entries().groupBy("job_name").count(), [("early", 4), ("late", 1)]
    )


def test_export_creates_partitions_only_for_written_reports(spark, tmp_path):
    formats = {"001": "csv", "p": "parquet", "refused": None}
    settings = [
        (name, 1, "2022-01-01", file_format) for name, file_format in formats.items()
    ]
    jobs_df = create_df(
        spark, JOB_SCHEMA, [*settings, ("idle", 2, "2022-01-01", "json")]
    )
    assert_rows(
        export_job_reports(jobs_df, bars(spark, bar(volume=7)), str(tmp_path)),
        [
            ("001", "written", 1, 7),
            ("p", "written", 1, 7),
            ("refused", "wrong_format", 0, 0),
            ("idle", "empty", 0, 0),
        ],
    )
    partition_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/job_name=*")
    }
    assert partition_dirs == {"csv/job_name=001", "parquet/job_name=p"}


def test_named_reports_use_dest_key_and_rejected_jobs_are_not_recorded(spark, tmp_path):
    configs = {
        "c": (1, "csv", "_a b/c%_"),
        "p": (1, "parquet", "p_"),
        "idle": (2, "json", "i_"),
        "no feed": (None, "csv", "twin_"),
        "twin": (1, "csv", "twin_"),
        "up": (1, "csv", "../u_"),
        "json": (1, None, "j_"),
    }
    settings = [
        (name, feed, "2022-02-01", fmt, key)
        for name, (feed, fmt, key) in configs.items()
    ]
    jobs_df = create_df(spark, f"{JOB_SCHEMA}, dest_key string", settings)
    bars_df = bars(spark, bar("A\nB", volume=7))
    ledger = Ledger(spark, f"{tmp_path}/ledger", SHARED_LEDGER_COLUMNS)
    out_dir = tmp_path / "out"
    (out_dir / "p_earlier").mkdir(parents=True)
    names = ["_a b/c%_20220202_060000.csv", "p_20220202_060000.parquet"]
    assert_rows(
        publish_named_reports(
            jobs_df, bars_df, ledger, str(out_dir), datetime(2022, 2, 2, 6)
        ),
        [
            ("c", "written", names[0], 1, 7, 2),
            ("p", "written", names[1], 1, 7, 2),
            ("idle", "empty", None, 0, 0, 2),
            ("no feed", "skipped", None, 0, 0, 0),
            ("twin", "bad_key", None, 0, 0, 0),
            ("up", "bad_key", None, 0, 0, 0),
            ("json", "wrong_format", None, 0, 0, 0),
        ],
    )
    assert (
        sorted(
            str(file.parent.relative_to(out_dir)) for file in out_dir.rglob("part-*")
        )
        == names
    )
    assert tuple(spark.read.parquet(str(out_dir / names[1])).columns) == REPORT_COLUMNS
    assert (out_dir / "p_earlier").exists()


def test_example_settings_match_defaults(spark):
    settings = load_settings(str(EXAMPLE_CONFIG_PATH))
    del settings["logging"]
    actual = job_from_settings(spark, settings)
    assert actual == ReportJob(
        actual.source, actual.ledger, actual.target, date(2022, 1, 31)
    )


@pytest.mark.parametrize(
    "change",
    [
        {"look_back": 2},
        {"first_date": "soon"},
        {"target": {"kind": "mail"}},
        {"lookback_days": -1},
    ],
)
def test_invalid_settings_are_rejected(spark, change):
    settings = load_settings(str(EXAMPLE_CONFIG_PATH))
    del settings["logging"]
    with pytest.raises(SettingsError):
        job_from_settings(spark, settings | change)


@pytest.mark.parametrize("content", [None, "", "a: [", "- a"])
def test_cli_reports_missing_or_invalid_settings_file(tmp_path, capsys, content):
    if content is not None:
        (tmp_path / "job.yaml").write_text(content)
    assert main(["run", f"{tmp_path}/job.yaml"]) == 1
    assert "job.yaml" in capsys.readouterr().err


def test_cli_runs_job(spark, tmp_path):
    settings = {
        "first_date": "2021-12-17",
        "source": {
            "kind": "folder",
            "path": worked_example.write_source_files(tmp_path / "bucket"),
        },
        "ledger": f"{tmp_path}/ledger",
        "target": {"kind": "snapshot", "root": f"{tmp_path}/out"},
        "names": {"instrument": "ISIN", "date": "Date", "change": "change_%"},
    }
    (tmp_path / "job.json").write_text(json.dumps(settings))

    assert main(["run", f"{tmp_path}/job.json", "--now", str(NOW)]) == 0

    snapshot_df = spark.read.parquet(f"{tmp_path}/out/daily_20211220_060000.parquet")
    assert snapshot_df.columns[:2] + snapshot_df.columns[-1:] == [
        "ISIN",
        "Date",
        "change_%",
    ]
    assert_rows(snapshot_df, worked_example.EXPECTED_REPORT)


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_movers" in capsys.readouterr().out

    command = ["query", "top_movers", data_dir, "--to", f"{tmp_path}/out", "--set"]
    assert main([*command, "place=1"]) == 1
    assert "places" in capsys.readouterr().err
    assert main([*command, "places=1"]) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("place").distinct(), [(1,)]
    )
