"""Tests for data quality checks on small inputs. The invalid bars are synthetic."""

import math
from datetime import date, datetime

import pytest

from barmill.operators.series import aggregate_daily_ohlcv
from barmill.quality.consistency import check_splits, build_ticker_history
from barmill.quality.deliveries import (
    find_delivery_gaps,
    compute_delivery_lag_percentiles,
)
from barmill.quality.validation import (
    find_price_spikes,
    quarantine_rejected_bars,
    with_rejection_reason,
)
from tests.support import ACTION_SCHEMA, assert_rows, bar, bars, create_df


@pytest.fixture
def calendar(spark):
    return create_df(
        spark,
        "calendar_date date, is_trading_day boolean, open_time string, close_time string",
        [
            (date(2022, 2, 1), True, "08:30", "11:00"),
            (date(2022, 2, 2), True, None, "11:00"),
            (date(2022, 2, 3), False, None, None),
        ],
    )


def test_bars_are_accepted_or_quarantined_with_first_rejection_reason(
    spark, calendar, tmp_path
):
    accepted = [bar(time="08:30"), bar(day="2022-02-02", time="00:00", volume=0)]
    rejected = [
        bar("incomplete", day="junk", end_price=math.nan),
        bar("bad_date", day="2022-02-30", time="9:00"),
        bar("bad_time", time="9:00", price=0.0),
        bar("bad_price", volume=-1, max_price=math.inf),
        bar("bad_volume", volume=-1, end_price=99.0),
        bar("bad_range", day="2022-02-03", end_price=99.0),
        bar("closed_day", day="2022-02-03"),
        bar("closed_day", day="2030-01-01"),
        bar("off_session", time="11:00"),
    ]
    checked_df = with_rejection_reason(bars(spark, *accepted, *rejected), calendar)
    valid_df, quarantine_df = quarantine_rejected_bars(checked_df, str(tmp_path))

    assert_rows(valid_df, bars(spark, *accepted).collect())
    reasons_df = quarantine_df.select("isin", "reason")
    assert_rows(reasons_df, [(row["isin"], row["isin"]) for row in rejected])


def test_spikes_are_measured_against_exact_median(spark):
    even_bars = [
        bar("even", price=price) for price in (1.0, 95.0, 99.0, 101.0, 105.0, 106.0)
    ]
    sparse_bars = [bar("thin", price=price) for price in (1.0, 100.0, 100.0, 100.0)]
    spikes_df = find_price_spikes(bars(spark, *even_bars, *sparse_bars)).select(
        "isin", "day_median", "price_ratio"
    )
    assert_rows(spikes_df, [("even", 100.0, 0.01), ("even", 100.0, 1.06)])


def test_delivery_gaps_include_partial_hours_and_inactive_feeds(spark, calendar):
    complete_feed = [
        bar(time=time, mnemonic=None) for time in ("08:00", "09:59", "10:00")
    ]
    partial_feed = [
        bar(time=time, feed_id=2) for time in ("08:45", "9:10", "10:10", "11:00")
    ]
    bars_df = bars(spark, *complete_feed, *partial_feed, bar(day=None, feed_id=3))
    gaps_df = find_delivery_gaps(bars_df, calendar, date(2022, 2, 1), date(2022, 2, 3))
    assert_rows(
        gaps_df, [(2, date(2022, 2, 1), 3, 1, 9), (3, date(2022, 2, 1), 3, 3, 8)]
    )


def test_lags_may_be_negative_or_cross_midnight(spark):
    arrivals = [datetime(2022, 2, 1, 8, 59, 59, 500_000), datetime(2022, 2, 2)]
    lags_df = compute_delivery_lag_percentiles(
        bars(spark, *[bar(arrived_at=ts) for ts in arrivals])
    )
    assert_rows(lags_df, [(1, 2, -1, 54_000, 54_000, 54_000, 1)])


def test_reused_ticker_starts_new_validity_range(spark):
    tickers = {
        "2022-02-01": "X",
        "2022-02-04": "X",
        "2022-02-07": "x",
        "2022-02-08": "X",
    }
    history_df = build_ticker_history(
        bars(spark, *[bar(day=d, mnemonic=m) for d, m in tickers.items()])
    )
    assert_rows(
        history_df.drop("isin"),
        [
            ("2022-02-01", "2022-02-07", "X", 2),
            ("2022-02-07", "2022-02-08", "x", 1),
            ("2022-02-08", None, "X", 1),
        ],
    )


def test_split_check_requires_matching_and_persistent_price_change(spark):
    # Each case is (daily prices, split ratio announced for day 3, expected status).
    cases = {
        "split": ([10, 10, 5, 5], 2.0, "confirmed"),
        "small split": ([11, 11, 10, 10], 1.1, "confirmed"),
        "unmoved": ([10, 10, 10, 10], 1.1, "inconclusive"),
        "dip on the day": ([10, 10, 5, 10], 2.0, "inconclusive"),
        "called off": ([10, 10, 10, 10], 2.0, "contradicted"),
        "unannounced": ([10, 10, 5, 5], None, "unannounced"),
        "too recent": ([10, 10, 5], None, "inconclusive"),
        "dip": ([10, 10, 1, 10, 10], None, None),
        "typo": ([10, 10, 10, 10], None, None),
    }
    rows = [bar("typo", f"2022-02-0{day}", price=1.0) for day in (3, 4)]
    for isin, (prices, _, _) in cases.items():
        rows += [
            bar(isin, f"2022-02-0{day}", price=price)
            for day, price in enumerate(prices, 1)
        ]
    splits = [
        (1, isin, "split", date(2022, 2, 3), ratio)
        for isin, (_, ratio, _) in cases.items()
    ]
    checked_df = check_splits(
        aggregate_daily_ohlcv(bars(spark, *rows)),
        create_df(spark, ACTION_SCHEMA, splits),
    )
    expected = [
        (isin, "2022-02-03", status) for isin, (_, _, status) in cases.items() if status
    ]
    # The rebound from the post-split price counts as a separate jump on the last available date.
    expected.append(("dip on the day", "2022-02-04", "inconclusive"))
    assert_rows(checked_df.select("isin", "trade_date", "status"), expected)
    jumps_df = checked_df.dropna(subset="jump_ratio").select(
        "announced_ratio", "jump_ratio"
    )
    assert_rows(jumps_df, [(2.0, 2.0), (1.0, 0.5), (1.0, 0.5), (1.0, 2.0)])
