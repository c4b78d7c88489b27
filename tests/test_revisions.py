"""Tests for corrections, late-arriving bars and the warehouse archive on small inputs."""

from datetime import date, datetime, timedelta

from barmill.jobs.end_of_day import run_end_of_day
from barmill.report.daily import build_report
from barmill.revisions.archive import build_incremental_report
from barmill.revisions.corrections import BarStore, compute_restatement
from barmill.revisions.maintained import MaterializedReport
from barmill.schema import CHANGE, OPENING, REPORT_COLUMNS
from barmill.sinks.keyed import KeyedTable
from tests.support import FEED_BAR_SCHEMA, assert_rows, bar, bars, create_df


def create_corrections_df(spark, *corrections: tuple[str, dict]):
    """Create corrections with the same ``issued_at`` and sequential IDs in argument order."""
    schema = f"{FEED_BAR_SCHEMA}, correction_id bigint, change_type string, issued_at timestamp_ntz"
    rows = [
        values
        | {
            "correction_id": i,
            "change_type": change_type,
            "issued_at": datetime(2022, 2, 9),
        }
        for i, (change_type, values) in enumerate(corrections)
    ]
    return create_df(spark, schema, rows)


def test_latest_valid_correction_is_applied_idempotently(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.create(
        bars(spark, *[bar(isin) for isin in ("amended", "cancelled", "kept") * 2])
    )
    corrections_df = create_corrections_df(
        spark,
        ("cancel", bar("amended")),
        ("amend", bar("amended", volume=5)),
        ("amend", bar("amended", volume=None)),
        ("cancel", bar("cancelled", price=None)),
        ("Cancel", bar("kept")),
        ("cancel", bar("kept", time=None)),
        ("amend", bar("new")),
    )
    for _ in range(2):
        store.correct(corrections_df)
        assert_rows(
            store.read().select("isin", "traded_volume", "correction_id"),
            [("amended", 5, 1), ("kept", 1, None), ("kept", 1, None), ("new", 1, 6)],
        )


def test_out_of_order_correction_does_not_overwrite_newer_one(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.create(bars(spark, bar("A"), bar("B")))
    older_corrections = [("cancel", bar("A")), ("amend", bar("B")), ("amend", bar("C"))]
    corrections_df = create_corrections_df(
        spark, *older_corrections, ("amend", bar("A", volume=5)), ("cancel", bar("B"))
    )
    store.correct(corrections_df.filter("correction_id >= 3"))
    store.correct(corrections_df.filter("correction_id < 3"))
    assert_rows(store.read().select("isin", "traded_volume"), [("A", 5), ("C", 1)])


def test_end_of_day_does_not_restore_superseded_bars(spark, tmp_path):
    resent_bar = bar(time="09:01", price=-1.0, arrived_at=datetime(2022, 2, 2))
    times = ("09:00", "09:00", "09:01", "09:02", "09:03", "09:04", "17:00")
    raw_df = bars(
        spark, *[bar(time=time) for time in times], resent_bar, bar(volume=None)
    )
    corrections_df = create_corrections_df(
        spark,
        ("amend", bar(time="09:02", volume=5)),
        ("amend", bar(time="09:03", volume=-5)),
        ("cancel", bar(time="09:04")),
    )
    calendar_df = create_df(
        spark,
        "calendar_date date, is_trading_day boolean, open_time string, close_time string",
        [(date(2022, 2, 1), True, "09:00", "17:00")],
    )
    for _ in range(2):
        report = run_end_of_day(raw_df, corrections_df, calendar_df, str(tmp_path))
        assert_rows(
            report, [("A", "2022-02-01", 10.0, 10.0, 10.0, 10.0, 6, None, 2, 1, 3)]
        )
    reasons_df = spark.read.parquet(f"{tmp_path}/bars/verdict=rejected").select(
        "reason"
    )
    assert_rows(
        reasons_df, [("bad_price",), ("bad_volume",), ("off_session",), ("incomplete",)]
    )


def test_rows_read_for_late_bar_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    data_row_counts = []
    index_row_counts = []
    original_read = KeyedTable.read

    def read_spy(table, scope=None):
        df = original_read(table, scope)
        if scope:
            (data_row_counts if table.by_day else index_row_counts).append(df.count())
        return df

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    days = [str(date(2022, 1, 1) + timedelta(2 * i)) for i in range(31)]
    batches = [
        [bar(isin, day, price=1.0 + n) for isin in "ABC"] for n, day in enumerate(days)
    ]
    for batch_id in (4, 18, 25):
        batches[batch_id] = [bar("A", days[1], f"08:{59 - batch_id}", float(batch_id))]
    batches[30] = [bar("B", "2022-01-04")]
    report = MaterializedReport(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        report.add_bars(bars(spark, *batch), batch_id)

    assert [data_row_counts[batch_id] for batch_id in (4, 18, 25, 30)] == [
        3,
        3,
        3,
        2,
    ] and max(data_row_counts) == 3
    assert [index_row_counts[batch_id] for batch_id in (4, 18, 25, 30)] == [1] * 4
    assert any(tmp_path.glob("full/*/day=*"))
    expected = build_report(
        bars(spark, *[row for batch in batches for row in batch])
    ).collect()
    assert_rows(report.read().select(*REPORT_COLUMNS), expected)


def test_restatement_includes_recomputed_change_for_next_day(spark):
    daily_bars = [bar(day=f"2022-02-0{day}", price=2.0**day) for day in range(1, 5)]
    corrections_df = create_corrections_df(
        spark,
        ("cancel", daily_bars[1]),
        ("amend", daily_bars[3]),
        ("amend", bar("new")),
    )
    restatement_df = compute_restatement(bars(spark, *daily_bars), corrections_df)
    assert_rows(
        restatement_df.select(
            "isin", "trade_date", "status", "old_change", "new_change"
        ),
        [
            ("A", "2022-02-02", "removed", 100.0, None),
            ("A", "2022-02-03", "changed", 100.0, 300.0),
            ("new", "2022-02-01", "added", None, None),
        ],
    )


def test_late_batch_merge_is_idempotent_and_rewrites_only_affected_rows(
    spark, tmp_path
):
    initial_bars = [
        bar(day=f"2022-02-0{day}", price=1.004 * day) for day in range(1, 6)
    ]
    late_bars = [bar(day="2022-02-02", time="08:00", price=1.5)]
    report = MaterializedReport(spark, str(tmp_path))
    report.add_bars(bars(spark, *initial_bars), 0)
    for _ in range(2):
        report.add_bars(bars(spark, *late_bars), 1)

    expected = build_report(bars(spark, *initial_bars, *late_bars)).collect()
    assert_rows(report.read().select(*REPORT_COLUMNS), expected)
    rewritten_df = spark.read.parquet(str(max(tmp_path.glob("changes/*"))))
    assert_rows(rewritten_df.select("trade_date"), [("2022-02-02",), ("2022-02-03",)])


def test_incremental_report_uses_archive_only_for_first_row_per_isin(spark):
    archive_df = create_df(
        spark,
        f"isin string, trade_date string, {OPENING} double, loaded_at timestamp_ntz",
        [
            ("A", "2022-01-31", 1.0, datetime(2022, 2, 1)),
            ("A", "2022-01-31", 5.0, datetime(2022, 2, 2)),
            ("A", "2022-02-01", 7.0, datetime(2022, 2, 2)),
            ("A", "2022-02-02", 7.0, datetime(2022, 2, 3)),
        ],
    )
    report = build_incremental_report(
        bars(spark, bar(), bar(day="2022-02-03"), bar("B")), archive_df
    )
    assert_rows(
        report.select("isin", CHANGE, "previous_date"),
        [("A", 100.0, "2022-01-31"), ("A", 0.0, "2022-02-01"), ("B", None, None)],
    )
