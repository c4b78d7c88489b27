"""Tests for the daily report and its variants on small inputs."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barmill.errors import MissingColumnError, SettingsError
from barmill.operators.series import aggregate_daily_ohlcv
from barmill.report.corporate import (
    adjust_for_splits,
    resolve_identifiers,
    compute_dividend_yields,
)
from barmill.report.currency import build_euro_report
from barmill.report.daily import build_report
from barmill.report.periods import resample
from barmill.report.settings import BarRoles, ChangeRule, ReportNames
from barmill.schema import BAR_SCHEMA, CHANGE, REPORT_SCHEMA
from tests import worked_example
from tests.support import ACTION_SCHEMA, assert_rows, bar, bars, create_df

FRIDAY = "2022-01-07"
SATURDAY = "2022-01-08"
MONDAY = "2022-01-10"


def test_report_matches_worked_example(spark):
    report = build_report(
        create_df(spark, BAR_SCHEMA, worked_example.BARS), date(2021, 12, 17)
    )
    assert (
        report.orderBy("isin", "trade_date").collect() == worked_example.EXPECTED_REPORT
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_report_handles_edge_cases_regardless_of_row_order(spark, partitions):
    rows = [
        *[bar("repeated", FRIDAY, price=5.0, volume=10)] * 2,
        bar("weekend", FRIDAY, price=10.0),
        bar("weekend", MONDAY, price=11.0),
        bar("incomplete", FRIDAY, "08:00", 1.0, mnemonic=None),
        bar("incomplete", FRIDAY, "09:00", 2.0, currency=None),
        bar("incomplete", FRIDAY, "10:00", 3.0, end_price=math.nan),
        bar("halves", "2022-01-06", price=0.125),
        bar("halves", FRIDAY, "09:00", 0.545, min_price=0.125),
        bar("halves", FRIDAY, "10:00", 1.015),
        bar("tied", FRIDAY, price=8.0),
        bar("tied", FRIDAY, price=7.0),
        bar("unpadded", FRIDAY, "9:05", 1.0),
        bar("unpadded", FRIDAY, "10:05", 2.0),
        bar("zero", "2022-01-06", price=0.0),
        bar("zero", FRIDAY, price=0.0),
        bar("zero", SATURDAY, price=1.0),
    ]
    random.Random(partitions).shuffle(rows)
    assert_rows(
        build_report(bars(spark, *rows).repartition(partitions), date(2022, 1, 7)),
        [
            ("repeated", FRIDAY, 5.0, 5.0, 5.0, 5.0, 20, None),
            ("weekend", FRIDAY, 10.0, 10.0, 10.0, 10.0, 1, None),
            ("weekend", MONDAY, 11.0, 11.0, 11.0, 11.0, 1, 10.0),
            ("incomplete", FRIDAY, 2.0, 2.0, 2.0, 2.0, 1, None),
            ("halves", FRIDAY, 0.55, 1.01, 0.12, 1.01, 2, 336.0),
            ("tied", FRIDAY, 7.0, 8.0, 7.0, 8.0, 2, None),
            ("unpadded", FRIDAY, 2.0, 1.0, 1.0, 2.0, 2, None),
            ("zero", FRIDAY, 0.0, 0.0, 0.0, 0.0, 1, None),
            ("zero", SATURDAY, 1.0, 1.0, 1.0, 1.0, 1, math.inf),
        ],
    )


def test_empty_input_returns_empty_report_with_schema(spark):
    report = build_report(bars(spark))
    assert (
        report.isEmpty() and report.dtypes == create_df(spark, REPORT_SCHEMA, []).dtypes
    )


def test_missing_columns_and_invalid_settings_fail_fast(spark):
    with pytest.raises(MissingColumnError, match="end_price"):
        build_report(bars(spark).drop("end_price"))
    with pytest.raises(MissingColumnError, match="units"):
        build_report(bars(spark), roles=BarRoles(volume="units"))
    with pytest.raises(SettingsError):
        ChangeRule("high")


def test_roles_support_special_character_names_and_other_types(spark):
    schema = "`id.x` int, day date, at string, `p``x` int, size double"
    rows = [
        (1, date(2022, 1, 6), "09:00", 4, 1.0),
        (1, date(2022, 1, 7), "09:00", 5, 0.126),
    ]
    roles = BarRoles("id.x", "day", "at", "p`x", "p`x", "p`x", "size", required=())
    names = ReportNames(instrument="ISIN", change="change_%")
    report = build_report(
        create_df(spark, schema, rows), date(2022, 1, 7), roles, names
    )
    assert (report.columns[0], report.columns[-1]) == ("ISIN", "change_%")
    assert_rows(report, [(1, date(2022, 1, 7), 5.0, 5.0, 5.0, 5.0, 0.13, 25.0)])


def test_close_to_close_change_uses_last_end_prices(spark):
    end_prices = {"2022-01-06": 0.0, FRIDAY: 4.0, MONDAY: 5.0}
    report = build_report(
        bars(
            spark, *[bar(day=day, end_price=price) for day, price in end_prices.items()]
        ),
        roles=BarRoles(close_price="end_price"),
        change=ChangeRule("closing", null_on_zero=True),
    )
    assert_rows(
        report.select("closing_price_eur", CHANGE), [(0, None), (4, None), (5, 25)]
    )


def test_resample_supports_widths_that_are_not_multiples(spark):
    rows = [bar(time=time) for time in ("00:09", "00:10", "00:14", "00:15")]
    resampled_df = resample(bars(spark, *rows), [10, 15])
    counts_df = resampled_df.select("width_minutes", F.minute("slot_start"), "bars")
    assert_rows(counts_df, [(10, 0, 1), (10, 10, 3), (15, 0, 3), (15, 15, 1)])


def test_currency_conversion_uses_latest_valid_rate(spark):
    rates_df = create_df(
        spark,
        "currency string, rate_date date, eur_per_unit double, published_at timestamp_ntz",
        [
            ("USD", date(2022, 1, 7), 0.9, datetime(2022, 1, 7)),
            ("USD", date(2022, 1, 7), 0.5, datetime(2022, 1, 9)),
            ("USD", date(2022, 1, 8), 0.0, datetime(2022, 1, 8)),
        ],
    )
    rows = [
        bar(day="2022-01-06", currency="USD"),
        bar(day=MONDAY, time="08:00", currency=None),
        bar(day=MONDAY, price=10.0, currency="USD"),
        bar(day=MONDAY, price=6.0),
    ]
    assert_rows(
        build_euro_report(bars(spark, *rows), rates_df),
        [
            ("A", "2022-01-06", None, None, None, None, 1, 1),
            ("A", MONDAY, 5, 6, 5, 6, 3, 1),
        ],
    )


def test_split_adjusts_prior_days_using_latest_valid_ratio(spark):
    splits = [
        (n, "A", "split", date(2022, 1, 10), r) for n, r in enumerate([4.0, 2.0, 0.0])
    ]
    actions_df = create_df(spark, ACTION_SCHEMA, splits)
    daily_df = aggregate_daily_ohlcv(
        bars(spark, bar(day=FRIDAY, price=10.0), bar(day=MONDAY, price=5.0))
    )
    assert_rows(
        adjust_for_splits(daily_df, actions_df),
        [("A", FRIDAY, 2, 5, 5, 2, None), ("A", MONDAY, 1, 5, 5, 1, 1)],
    )


def test_dividend_yield_uses_last_close_strictly_before_ex_date(spark):
    dividends = [
        (day, "A", "dividend", date(2022, 1, day), None, 1.0) for day in (7, 10, 30)
    ]
    daily_df = aggregate_daily_ohlcv(
        bars(spark, bar(day=FRIDAY, price=10.0), bar(day=MONDAY, price=5.0))
    )
    yields_df = compute_dividend_yields(
        daily_df, create_df(spark, ACTION_SCHEMA, dividends)
    )
    assert_rows(
        yields_df.select(F.day("ex_date"), "yield_percent"),
        [(7, None), (10, 10), (30, 20)],
    )


def test_resolve_identifiers_uses_latest_valid_change(spark):
    changes = [
        ("A", 1, "X"),
        ("A", 2, "B"),
        ("B", 1, "C"),
        ("B", 2, None),
        ("L", 1, "L"),
    ]
    rows = [
        (action_id, old_isin, "isin_change", date(2022, 1, day), None, None, new_isin)
        for action_id, (old_isin, day, new_isin) in enumerate(changes)
    ]
    assert_rows(
        resolve_identifiers(create_df(spark, ACTION_SCHEMA, rows)),
        [("A", "C", 2, False), ("B", "C", 1, False), ("L", None, None, True)],
    )
