"""Tests for ledger storage and run planning. The malformed ledgers are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from barmill.errors import LedgerError
from barmill.plans.extraction import (
    RunPlan,
    compute_backlog,
    compute_job_progress,
    find_missing_date_ranges,
    plan_run,
)
from barmill.plans.ledger import Ledger, validate_ledger_schemas
from barmill.plans.queries import ledger_append
from barmill.sources.tables import read_table
from tests.support import assert_rows, create_df, objects

TODAY = date(2022, 2, 2)
NOW = datetime(2022, 2, 2, 22, 0, 5)
NOW_STR = "2022-02-02 22:00:05"


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture
def path(tmp_path):
    return tmp_path / "run [1] 5%.csv"


@pytest.fixture
def ledger(spark, path):
    return Ledger(spark, str(path))


@pytest.mark.parametrize(
    ("recorded", "first", "report_from"),
    [
        ([], 2, 2),
        ([3, 4], 1, 1),
        ([3, 4], 4, 2),
        ([3, 4], 7, 7),
        ([0, 1], 0, None),
        ([], -1, None),
    ],
)
def test_run_resumes_from_earliest_missing_date(spark, recorded, first, report_from):
    date_strs = [f"{days_ago(days)} 00:00:00" for days in recorded] + ["pending", None]
    plan = plan_run(
        create_df(spark, "source_date string", zip(date_strs)), days_ago(first), TODAY
    )
    expected = report_from and RunPlan(
        days_ago(report_from + 1), days_ago(report_from), TODAY
    )
    assert plan == expected


def test_lookback_days_are_read_but_not_recorded(ledger):
    plan = plan_run(ledger.entries(), days_ago(1), TODAY, lookback_days=4)
    assert (plan.read_from, plan.days_to_record) == (days_ago(5), [days_ago(1), TODAY])


def test_record_creates_ledger_and_preserves_existing_entries(ledger, path):
    ledger.record([], NOW)
    assert not path.exists()
    ledger.record([days_ago(2), days_ago(1)], datetime(2022, 2, 1))
    ledger.record([days_ago(1)], NOW)
    existing_entries = [(str(days_ago(days)), "2022-02-01 00:00:00") for days in (1, 2)]
    assert_rows(ledger.entries(), [*existing_entries, (str(days_ago(1)), NOW_STR)])
    for file in path.glob("*.csv"):
        assert file.read_text().startswith("source_date,datetime_of_processing\n")


def test_append_to_single_file_ledger_preserves_original_file(ledger, path):
    content = (
        b"\xef\xbb\xbfdatetime_of_processing,source_date\r\n2022-02-01,2022-01-31\r\n"
    )
    path.write_bytes(content)
    ledger.record([TODAY], NOW)
    assert_rows(ledger.entries(), [("2022-01-31", "2022-02-01"), (str(TODAY), NOW_STR)])
    assert path.read_bytes() == content


@pytest.mark.parametrize(
    ("content", "can_plan"),
    [
        ("source_day,datetime_of_processing\n2022-02-02,2022-02-02\n", False),
        ("Source_Date,datetime_of_processing\n", False),
        ("", False),
        ("source_date\n2022-02-02\n", True),
        ("operator,source_date,datetime_of_processing\nnight,2022-02-02,\n", True),
        ("source_date,source_date,datetime_of_processing\n2022-02-02,,\n", True),
    ],
)
def test_invalid_ledger_schema_raises_without_writing(
    spark, ledger, path, content, can_plan
):
    path.write_text(content)
    if can_plan:
        assert plan_run(ledger.entries(), TODAY, TODAY) is None
    else:
        with pytest.raises(LedgerError):
            ledger.entries()
    with pytest.raises(LedgerError):
        ledger.record([TODAY], NOW)
    assert list(path.parent.iterdir()) == [path] and path.read_text() == content
    validation = validate_ledger_schemas(objects(spark, {"ledger": content})).first()
    assert (validation.can_plan, validation.can_append) == (can_plan, False)


def test_missing_ranges_and_backlog_are_computed_per_job(spark):
    start_dates = {
        "new": "2022-02-01",
        "gaps": "2022-01-28",
        "future": "2022-03-01",
        "bad": "1.2.2022",
    }
    jobs_df = create_df(
        spark, "job_name string, first_extract_date string", start_dates.items()
    )
    recorded = [
        "2022-01-01",
        "2022-01-28",
        "2022-01-31",
        "2022-01-31",
        "2022-02-01",
        "2022-02-09",
    ]
    ledger_df = create_df(
        spark, "job_name string, source_date string", [("gaps", d) for d in recorded]
    )
    progress_df = compute_job_progress(jobs_df, ledger_df, TODAY)
    assert_rows(
        find_missing_date_ranges(progress_df),
        [
            ("new", days_ago(1), TODAY, 2),
            ("gaps", days_ago(4), days_ago(3), 2),
            ("gaps", TODAY, TODAY, 1),
        ],
    )
    assert_rows(
        compute_backlog(progress_df, TODAY),
        [
            ("new", "first_run", 2, days_ago(1), 3, 0),
            ("gaps", "resume", 3, days_ago(4), 6, 2),
            ("future", "up_to_date", 0, date(2200, 1, 1), 0, 0),
            ("bad", "invalid", None, None, None, None),
        ],
    )


def test_no_pending_dates_after_ledger_append(spark, data_dir):
    jobs_df = read_table(spark, data_dir, "report_jobs")
    progress_df = compute_job_progress(
        jobs_df, ledger_append(spark, data_dir), date(2022, 3, 31)
    )
    assert progress_df.filter("report_from IS NOT NULL").isEmpty()
