"""Tests for streaming jobs: late bars, duplicates and crashes between batch write and commit."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmill.operators.scope import scope_of
from barmill.report.daily import build_report
from barmill.schema import BAR_KEY
from barmill.session import BROADCAST_LIMIT, session_settings
from barmill.sinks.partitioned import PartitionedStore
from barmill.sources.buckets import FolderBucket
from barmill.streaming.base import BatchLog
from barmill.streaming.ingest import BarDeduplicator, FileIngest
from barmill.streaming.matching import CorrectionMatcher
from barmill.streaming.patterns import PriceAlerts, TradingBursts
from barmill.streaming.reports import LiveReport, QuoteBoard, SectorActivity
from tests import worked_example
from tests.support import CSV_HEADER, assert_rows, bar, bars, create_df, physical_plan


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2022-02-01 {time}")


def run_streaming_job(job, *streams, crash: bool = False):
    """Run the job. If ``crash`` is set, fail once between batch write and commit, then restart."""
    if crash:
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise ConnectionError("made-up outage")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            job.start(*streams).awaitTermination()
        del job.store
    job.start(*streams).awaitTermination()
    return job.result()


def ingest_and_run_job(job, *input_dfs, crash: bool = False):
    streams = []
    for i, df in enumerate(input_dfs):
        df.write.mode("append").parquet(f"{job.root}/in{i}")
        streams.append(
            job.spark.readStream.schema(df.schema).parquet(f"{job.root}/in{i}")
        )
    return run_streaming_job(job, *streams, crash=crash)


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    bucket = FolderBucket(spark, worked_example.write_source_files(tmp_path / "bucket"))
    job = FileIngest(spark, f"{tmp_path}/job")
    run_streaming_job(job, bucket.stream())
    (tmp_path / "bucket" / "2021-12-01_cut.csv").write_text(
        f"{CSV_HEADER}\nA,M,2021-12-01"
    )
    (tmp_path / "bucket" / "2021-12-01_idle.csv").write_text(CSV_HEADER)
    (tmp_path / "bucket" / "notes.txt").write_text("not\nbars")

    file_stats_df = run_streaming_job(job, bucket.stream(), crash=True)

    assert_rows(job.bars.read().drop("object_key"), worked_example.BARS)
    assert_rows(
        file_stats_df.filter("accepted_records = 0"),
        [("2021-12-01_cut.csv", 0, 1, 0), ("2021-12-01_idle.csv", 0, 0, 0)],
    )


def test_duplicates_are_dropped_regardless_of_arrival_time(spark, tmp_path):
    job = BarDeduplicator(spark, str(tmp_path))
    ingest_and_run_job(job, bars(spark, bar(), bar(), bar(day="junk")))
    late_bars = [
        bar(arrived_at=datetime(2030, 1, 1)),
        bar(day="junk"),
        bar(volume=2),
        bar(isin=None),
    ]
    assert_rows(
        ingest_and_run_job(job, bars(spark, *late_bars), crash=True).select(
            "trade_date", "traded_volume"
        ),
        [("2022-02-01", 1), ("junk", 1), ("2022-02-01", 2)],
    )


def test_late_bars_update_report_for_same_and_next_trading_day(spark, tmp_path):
    initial_bars = [
        bar(isin, f"2022-02-0{day}", price=day) for isin in "AB" for day in (1, 3, 4)
    ]
    late_bars = [
        bar("A", "2022-02-01", "08:00", 6.0),
        bar("B", "2022-02-02", price=2.0),
        bar("C"),
    ]
    job = LiveReport(spark, str(tmp_path))
    assert_rows(
        ingest_and_run_job(job, bars(spark, *initial_bars)),
        build_report(bars(spark, *initial_bars)).collect(),
    )
    expected = build_report(bars(spark, *initial_bars, *late_bars)).collect()
    assert_rows(ingest_and_run_job(job, bars(spark, *late_bars), crash=True), expected)


def test_late_bar_does_not_overwrite_latest_quote(spark, tmp_path):
    job = QuoteBoard(spark, str(tmp_path))
    ingest_and_run_job(job, bars(spark, bar("A", time="10:00"), bar("B"), bar("C")))
    late_bars = [
        bar("A", price=99.0),
        bar("A", "2022-01-31"),
        bar("B", "2022-02-02", volume=5),
    ]
    assert_rows(
        ingest_and_run_job(job, bars(spark, *late_bars), crash=True),
        [
            ("A", "2022-02-01", "10:00", 10.0, 2, 3),
            ("B", "2022-02-02", "09:00", 10.0, 5, 2),
            ("C", "2022-02-01", "09:00", 10.0, 1, 1),
        ],
    )


def test_running_query_processes_new_files(spark, tmp_path):
    bar_df = bars(spark, bar())
    landing_dir = f"{tmp_path}/landing"
    bar_df.write.parquet(landing_dir)
    job = QuoteBoard(spark, f"{tmp_path}/job")
    query = job.start(
        spark.readStream.schema(bar_df.schema).parquet(landing_dir), every="1 second"
    )
    try:
        query.processAllAvailable()
        bar_df.write.mode("append").parquet(landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("bars_seen"), [(2,)])


def test_sector_windows_include_late_bars(spark, tmp_path):
    job = SectorActivity(
        spark, str(tmp_path), create_df(spark, "isin string, sector string", [])
    )
    ingest_and_run_job(job, bars(spark, bar(time="09:10")))
    counts = {"08:40": 1, "08:50": 2, "09:00": 2, "09:10": 1}
    assert_rows(
        ingest_and_run_job(job, bars(spark, bar(time="09:09")), crash=True),
        [("unknown", at(start), n, n, 10.0 * n) for start, n in counts.items()],
    )


def test_late_bars_merge_and_extend_bursts(spark, tmp_path):
    job = TradingBursts(spark, str(tmp_path))
    initial_bars = [bar(time=time) for time in ("09:00", "10:00", "10:31")]
    assert ingest_and_run_job(job, bars(spark, *initial_bars)).count() == 3
    late_bars = [bar(time=time) for time in ("09:30", "08:45", "09:00")]
    assert_rows(
        ingest_and_run_job(job, bars(spark, *late_bars), crash=True),
        [("A", at("08:45"), at("10:00"), 5, 5), ("A", at("10:31"), at("10:31"), 1, 1)],
    )


def test_late_bars_retract_update_and_trigger_alerts(spark, tmp_path):
    job = PriceAlerts(spark, str(tmp_path))
    prices_at_ten = {"withdrawn": 104.0, "moved": 104.0, "raised": 102.0}
    initial_bars = [bar(isin, price=100.0) for isin in prices_at_ten]
    initial_bars += [
        bar(isin, time="10:00", price=price) for isin, price in prices_at_ten.items()
    ]
    assert_rows(
        ingest_and_run_job(job, bars(spark, *initial_bars)).select("isin"),
        [("withdrawn",), ("moved",)],
    )
    late_bars = [
        bar("withdrawn", time="08:00", price=102.0),
        bar("moved", time="09:30", price=96.0),
        bar("raised", time="08:00", price=98.0),
    ]
    assert_rows(
        ingest_and_run_job(job, bars(spark, *late_bars), crash=True).drop("trade_date"),
        [
            ("moved", 100.0, "09:30", 96.0, "down"),
            ("raised", 98.0, "10:00", 102.0, "up"),
        ],
    )


def test_corrections_match_bars_regardless_of_arrival_order(spark, tmp_path):
    def create_amendments_df(*isins):
        schema = (
            "correction_id bigint, change_type string, feed_id bigint, isin string, "
            "trade_date string, trade_time string, issued_at timestamp_ntz"
        )
        rows = [
            (ord(isin), "amend", 1, isin, "2022-02-01", "09:00", at("10:00"))
            for isin in isins
        ]
        return create_df(spark, schema, rows)

    job = CorrectionMatcher(spark, str(tmp_path))
    ingest_and_run_job(
        job,
        bars(spark, bar("A"), bar("A"), bar("C")),
        create_amendments_df("B", "C", "C"),
    )
    cutoff = at("10:00") + timedelta(hours=72)
    late_bars = [
        bar("B", arrived_at=cutoff),
        bar("B", volume=2, arrived_at=cutoff + timedelta(seconds=1)),
    ]
    matches_df = ingest_and_run_job(
        job, bars(spark, *late_bars), create_amendments_df("A", "C"), crash=True
    )
    assert_rows(
        matches_df.select("isin", "old_volume"),
        [("A", 1), ("A", 1), ("B", 1), ("C", 1)],
    )


def test_bursts_span_midnight_and_handle_min_and_max_timestamps(spark, tmp_path):
    job = TradingBursts(spark, str(tmp_path))
    ingest_and_run_job(
        job, bars(spark, bar(time="23:20"), bar(day="2022-02-02", time="00:20"))
    )
    late_bars = [
        bar(time="23:50"),
        bar(day="9999-12-31", time="23:59"),
        bar("B", "0001-01-01", "00:00"),
    ]
    min_ts = datetime.min
    max_ts = datetime(9999, 12, 31, 23, 59)
    overnight_burst = ("A", at("23:20"), datetime(2022, 2, 2, 0, 20), 3, 3)
    bursts = ingest_and_run_job(job, bars(spark, *late_bars)).toArrow().to_pylist()
    expected = [
        overnight_burst,
        ("A", max_ts, max_ts, 1, 1),
        ("B", min_ts, min_ts, 1, 1),
    ]
    assert sorted(tuple(burst.values()) for burst in bursts) == expected


def test_late_bar_reads_only_required_rows_from_batch_log(spark, tmp_path, monkeypatch):
    row_counts = []
    original_earlier = BatchLog.earlier

    def earlier_spy(log, batch_id, scope):
        df = original_earlier(log, batch_id, scope)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(BatchLog, "earlier", earlier_spy)
    initial_bars = [
        bar(isin, time=f"{hour}:00") for isin in "ABCD" for hour in range(10, 15)
    ]
    for i, job_class in enumerate((BarDeduplicator, PriceAlerts)):
        job = job_class(spark, f"{tmp_path}/{i}")
        for rows in (initial_bars, [bar(time="12:00", price=11.0)], [bar(price=9.0)]):
            ingest_and_run_job(job, bars(spark, *rows))
    # Deduplication reads the bar's minute. Alerts read its day, only if the opening price changed.
    assert row_counts == [0, 1, 0, 0, 0, 6]


def test_batch_above_broadcast_threshold_reads_logged_bars_once(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_days = PartitionedStore.read_days

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_days_spy(store, days, schema):
        return original_read_days(store, days, schema).mapInArrow(count_rows, schema)

    job = BarDeduplicator(spark, str(tmp_path))
    same_minute_bars = [bar(volume=volume) for volume in range(20)]
    ingest_and_run_job(job, bars(spark, *same_minute_bars))
    monkeypatch.setattr(PartitionedStore, "read_days", read_days_spy)
    with session_settings(spark, {BROADCAST_LIMIT: "0"}):
        assert (
            ingest_and_run_job(job, bars(spark, bar(volume=19), bar(volume=20))).count()
            == 21
        )
    assert rows_read.value == len(same_minute_bars)


def test_duplicate_lookup_matches_by_value_and_checks_only_logged_days(spark, tmp_path):
    job = BarDeduplicator(spark, str(tmp_path))
    job.bars.append(bars(spark, bar(price=0.0), bar(volume=2)), 0)
    batch_df = job.prepare(
        bars(spark, bar(price=-0.0), bar(day="2022-02-02"), bar(day="junk"))
    )
    batch_df = batch_df.withColumn("traded_volume", batch_df.traded_volume.cast("int"))
    candidates_df = job.bars.on_logged_days(batch_df)
    assert_rows(candidates_df.select("trade_date"), [("2022-02-01",)])
    with session_settings(spark, {BROADCAST_LIMIT: "0"}):
        with scope_of(batch_df, BAR_KEY, copies_of=candidates_df) as scope:
            assert_rows(job.bars.earlier(1, scope).select("traded_volume"), [(1,)])


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT: "0"}], ids=["broadcast", "salted"]
)
def test_deduplication_handles_edge_case_dates_and_empty_batches(
    spark, tmp_path, settings
):
    # The malformed dates are synthetic.
    days = [
        "2022-02-01",
        "0001-01-01",
        "9999-12-31",
        "2022-02-30",
        "2022-2-1",
        " 2022-02-01",
        "",
    ]
    edge_case_bars = [bar(day=day) for day in days]
    incomplete_bars = [bar(day=None), bar(time=None), bar(price=float("nan"))]
    null_feed_bars = [bar(feed_id=None), bar(feed_id=None)]
    job = BarDeduplicator(spark, str(tmp_path))
    with session_settings(spark, settings):
        for rows in (
            incomplete_bars,
            edge_case_bars[:1],
            edge_case_bars + null_feed_bars,
            [],
        ):
            ingest_and_run_job(job, bars(spark, *rows))
        result_df = ingest_and_run_job(
            job,
            bars(spark, *edge_case_bars, *incomplete_bars, bar(day="2022-02-02")),
            crash=True,
        )
    assert_rows(
        result_df.select("feed_id", "trade_date"),
        [(None, "2022-02-01"), (1, "2022-02-02"), *((1, day) for day in days)],
    )


def create_corrections_df(spark, *rows: dict):
    """Create one amendment per bar, using its ``correction_id`` and issued at its arrival time."""
    schema = (
        "correction_id bigint, change_type string, feed_id bigint, isin string, "
        "trade_date string, trade_time string, issued_at timestamp_ntz"
    )
    corrections = [
        row | {"change_type": "amend", "issued_at": row["arrived_at"]} for row in rows
    ]
    return create_df(spark, schema, corrections)


def test_matcher_log_lookup_uses_broadcast_join_for_large_bar_batch(
    spark, tmp_path, monkeypatch
):
    lookups, original_earlier = [], BatchLog.earlier

    def earlier_spy(log, batch_id, scope):
        df = original_earlier(log, batch_id, scope)
        lookups.append((scope.keys.count(), physical_plan(df)))
        return df

    job = CorrectionMatcher(spark, str(tmp_path))
    ingest_and_run_job(
        job,
        bars(spark, *map(bar, "ABC")),
        create_corrections_df(spark, bar("B", correction_id=1)),
    )
    [log_file] = (tmp_path / "arrivals").rglob("*.parquet")
    logged_correction_ids = pq.ParquetFile(log_file).read()["correction_id"].to_pylist()
    monkeypatch.setattr(BatchLog, "earlier", earlier_spy)
    same_day_bars = [bar("B", time=f"09:{minute:02d}") for minute in range(60)]
    next_day_bars = [bar(f"I{i}", "2022-02-02") for i in range(60)]
    with session_settings(spark, {BROADCAST_LIMIT: "1000"}):
        assert (
            ingest_and_run_job(
                job,
                bars(spark, *same_day_bars, *next_day_bars),
                create_corrections_df(spark),
            ).count()
            == 2
        )
    [(key_count, plan)] = lookups
    assert key_count == 1 and "BroadcastHashJoin" in plan
    assert logged_correction_ids == [None, None, None, 1]


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT: "0"}], ids=["broadcast", "salted"]
)
def test_edge_case_join_keys_and_duplicate_corrections_match_once(
    spark, tmp_path, settings
):
    # The malformed dates are synthetic.
    keys = [
        {},
        {"day": "2022-02-30"},
        {"day": ""},
        {"time": "09:01"},
        {"time": "09:02"},
    ]
    keys += [{"day": None}, {"time": None}, {"isin": None}, {"feed_id": None}]
    rows = [bar(volume=i, correction_id=i, **key) for i, key in enumerate(keys)]
    same_batch, bar_first, correction_first, next_minute, unmatched, *null_key_rows = (
        rows
    )
    batches = [
        (
            [same_batch, bar_first, *null_key_rows],
            [same_batch, correction_first, unmatched],
        ),
        ([], []),
        (
            [correction_first, next_minute, next_minute],
            [bar_first, next_minute, *null_key_rows],
        ),
        (null_key_rows, rows + rows),
    ]
    job = CorrectionMatcher(spark, str(tmp_path))
    with session_settings(spark, settings):
        for bar_rows, correction_rows in batches:
            matches_df = ingest_and_run_job(
                job,
                bars(spark, *bar_rows),
                create_corrections_df(spark, *correction_rows),
            )
    assert_rows(
        matches_df.select("correction_id", "old_volume"),
        [(n, n) for n in (0, 1, 2, 3, 3)],
    )
