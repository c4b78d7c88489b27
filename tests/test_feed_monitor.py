"""Test the feed monitor on synthetic feeds with injected anomalies."""

from datetime import date, datetime, time, timedelta

import pytest

from barmill.streaming.feed_monitor import FeedMonitor
from barmill.streaming.replay import ReplayClock, replay
from tests.support import assert_rows, assert_same_table, bar, bars, create_df

DAYS = [date(2022, 1, 1) + timedelta(offset) for offset in range(60)]
HOLIDAY = DAYS[30]
BAD_DAY = DAYS[37]
LAST_DELIVERY = DAYS[57]
FAULTS = {
    "silent": (0, {}),
    "few_bars": (3, {}),
    "many_bars": (90, {"traded_volume": 3}),
    "faulty_bars": (30, {"start_price": -1.0}),
    "high_volume": (30, {"traded_volume": 10**6}),
}
DEAD_FEED, NEW_FEED = 8, 9


def get_due_time(day: date) -> datetime:
    return datetime.combine(day, time(10))


def make_baseline_bar(day: date, feed_id: int) -> dict:
    return bar(
        day=str(day),
        volume=10,
        arrived_at=get_due_time(day) + timedelta(minutes=2),
        feed_id=feed_id,
    )


@pytest.fixture
def calendar(spark):
    return create_df(
        spark,
        "calendar_date date, is_trading_day boolean, open_time string, close_time string",
        [(day, day != HOLIDAY, "09:00", "10:00") for day in DAYS],
    )


def test_reports_only_injected_anomalies_regardless_of_batching(
    spark, calendar, tmp_path
):
    off_hours_time = datetime.combine(BAD_DAY, time(3))
    rows = [make_baseline_bar(BAD_DAY, NEW_FEED) | {"trade_date": str(DAYS[0])}] * 30
    rows += [make_baseline_bar(BAD_DAY, 1) | {"arrived_at": off_hours_time}] * 200
    rows += [make_baseline_bar(BAD_DAY, 2) | {"arrived_at": off_hours_time}] * 2
    rows += [make_baseline_bar(day, DEAD_FEED) for day in DAYS[:15]] * 30
    for day in (day for day in DAYS if day != HOLIDAY and day <= LAST_DELIVERY):
        for feed_id, fault in enumerate(FAULTS.values()):
            count, overrides = fault if day == BAD_DAY else (28 + day.day % 5, {})
            rows += [make_baseline_bar(day, feed_id) | overrides] * count
        rows += [make_baseline_bar(day, NEW_FEED)] * 30 * (day >= DAYS[20])

    def run_monitor(num_batches: int):
        clock = ReplayClock(get_due_time(DAYS[-1]) + timedelta(hours=1))
        job = FeedMonitor(
            spark, f"{tmp_path}/{num_batches}", calendar, history_days=14, clock=clock
        )
        return replay(
            job, (bars(spark, *rows), "arrived_at"), deliveries=num_batches, clock=clock
        )

    expected = [
        (feed_id, get_due_time(BAD_DAY), anomaly)
        for feed_id, anomaly in enumerate(FAULTS)
    ]
    expected += [
        (NEW_FEED, get_due_time(BAD_DAY), "stale_bars"),
        (1, off_hours_time, "off_hours"),
    ]
    expected += [
        (DEAD_FEED, get_due_time(day), "silent") for day in DAYS[15:] if day != HOLIDAY
    ]
    expected += [
        (feed_id, get_due_time(day), "silent")
        for feed_id in (*range(5), NEW_FEED)
        for day in DAYS[58:]
    ]
    multi_batch_df = run_monitor(5)
    assert_rows(multi_batch_df.select("feed_id", "delivery_hour", "anomaly"), expected)
    assert_same_table(multi_batch_df.toArrow(), run_monitor(1).toArrow())


def test_monitor_time_advances_without_new_data_and_ignores_future_timestamps(
    spark, calendar, tmp_path
):
    rows = [make_baseline_bar(day, 1) for day in DAYS[:12]] * 30
    landing_df = bars(
        spark,
        *rows,
        make_baseline_bar(DAYS[0], 1) | {"arrived_at": datetime(2023, 1, 1)},
    )
    landing_df.write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(landing_df.schema).parquet(
        f"{tmp_path}/landing"
    )

    def run_monitor_at(now: datetime):
        job = FeedMonitor(spark, f"{tmp_path}/job", calendar, clock=lambda: now)
        job.start(stream_df).awaitTermination()
        return job.result().select("delivery_hour", "anomaly")

    assert_rows(run_monitor_at(get_due_time(DAYS[12]) + timedelta(minutes=59)), [])
    assert_rows(
        run_monitor_at(get_due_time(DAYS[12]) + timedelta(hours=1)),
        [(get_due_time(DAYS[12]), "silent")],
    )
