"""Tests for catalog queries on small tables with hand-computed expected results."""

import math
import statistics
from datetime import date, datetime, timedelta

import pytest

from barmill.catalog import get_all_queries
from barmill.schema import CHANGE, CLOSING, OPENING, REPORT_SCHEMA, VOLUME
from tests.support import (
    ACTION_SCHEMA,
    CSV_HEADER,
    FEED_BAR_SCHEMA,
    OBJECT_SCHEMA,
    bar,
    create_df,
)

SCHEMAS = {
    "minute_bars": FEED_BAR_SCHEMA,
    "source_files": OBJECT_SCHEMA,
    "corporate_actions": ACTION_SCHEMA,
    "run_ledger": "job_name string, source_date string, datetime_of_processing string",
    "report_archive": f"{REPORT_SCHEMA}, loaded_at timestamp_ntz",
    "instruments": "isin string, sector string, security_type string",
    "trading_calendar": "calendar_date date, is_trading_day boolean",
    "holdings": "portfolio_id bigint, isin string, units bigint, valid_from date, valid_to date",
}
EARLY = datetime(2022, 2, 2)
LATE = datetime(2022, 2, 3)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and compares the selected columns, ignoring row order."""

    def assert_query_result(
        name: str, columns: str, expected: list[tuple], where: str = "true", **tables
    ) -> None:
        for table, rows in tables.items():
            input_df = create_df(spark, SCHEMAS[table], rows).coalesce(1)
            input_df.write.parquet(f"{tmp_path}/{table}.parquet")
        result_df = (
            get_all_queries()[name](spark, str(tmp_path))
            .filter(where)
            .select(*columns.split())
        )
        actual = sorted(map(tuple, result_df.collect()), key=repr)
        approx_expected = [
            [_approx_if_float(value) for value in row]
            for row in sorted(expected, key=repr)
        ]
        assert [list(row) for row in actual] == approx_expected

    return assert_query_result


def _approx_if_float(value):
    return pytest.approx(value, abs=1e-9) if isinstance(value, float) else value


def day(day_number: int) -> str:
    """Return the ISO date for a day number, where day 1 is Tuesday, 2022-02-01."""
    return str(date(2022, 1, 31) + timedelta(day_number))


def make_source_file_row(key: str, *records: str, landed: datetime = EARLY) -> tuple:
    return key, landed, "\n".join([CSV_HEADER, *records]).encode()


def record(isin="A", on=day(1), time="09:00", price=10, volume=1) -> str:
    return f"{isin},M,{on},{time},{price},{price},{price},{price},{volume}"


def make_archive_row(
    isin="A", on=day(1), price=10.0, change=None, loaded=EARLY
) -> tuple:
    return isin, on, price, price, price, price, 1, change, loaded


def test_open_and_close_are_ordered_by_time_string_then_price(check):
    ticks = [("10:00", 2.004), ("10:00", 3.0), ("9:05", 1.0), ("9:05", 1.5)]
    rows = [bar(time=time, price=price) for time, price in ticks]
    rows += [rows[0], bar(time="08:00", mnemonic=None), bar(day="junk", end_price=7.0)]
    expected = [(price, 2.004, 1.5) for price in (2.004, 2.004, 3.0, 1.0, 1.5)] + [
        (10.0,) * 3
    ]
    check(
        "bars_with_open_close",
        f"start_price {OPENING} {CLOSING}",
        expected,
        minute_bars=rows,
    )


def test_rolling_volume_looks_back_29_minutes_and_resets_daily(check):
    ticks = [("09:00", 5.0, 1), ("09:00", 4.0, 2), ("09:29", 6.0, 4), ("09:30", 3.0, 8)]
    check(
        "intraday_running_report",
        "opening_price latest_price low_so_far high_so_far volume_so_far volume_last_30",
        [
            (4.0, 5.0, 4.0, 5.0, 3, 3),
            (4.0, 6.0, 4.0, 6.0, 7, 7),
            (4.0, 3.0, 3.0, 6.0, 15, 12),
            (10.0, 10.0, 10.0, 10.0, 1, 1),
        ],
        minute_bars=[
            *[bar("A", day(1), *tick) for tick in ticks],
            bar(day=day(2)),
            bar(volume=-1),
        ],
    )


def test_week_ends_on_sunday_and_may_span_two_months(check):
    check(
        "period_report",
        "period_type period_start opening_price closing_price days_traded change_percent",
        [
            ("week", date(2022, 1, 24), 1.0, 1.0, 1, None),
            ("week", date(2022, 1, 31), 2.0, 4.0, 2, 100.0),
            ("month", date(2022, 1, 1), 1.0, 2.0, 2, None),
            ("month", date(2022, 2, 1), 4.0, 4.0, 1, 300.0),
        ],
        minute_bars=[
            bar("A", day(n), f"1{1 - n}:00", 2.0 ** (n + 1)) for n in (-1, 0, 1, 1)
        ],
    )


def test_lineage_merges_former_isins_unless_cyclic(check):
    isin_changes = [
        ("old", "wrong"),
        ("old", "mid"),
        ("mid", "A"),
        ("loop", "loop"),
        ("A", None),
    ]
    check(
        "lineage_daily_report",
        f"isin {VOLUME} {CHANGE} former_bars",
        [("A", 2, 25.0, 1), ("loop", 1, None, 0)],
        minute_bars=[bar("old", day(-5), price=8.0), bar("mid"), bar("A"), bar("loop")],
        corporate_actions=[
            (action_id, isin, "isin_change", date(2020, 1, 1), None, None, successor)
            for action_id, (isin, successor) in enumerate(isin_changes)
        ],
    )


def test_compaction_partitions_records_by_object_key_date(check):
    check(
        "bars_parquet_compaction",
        "*",
        [(day(1), 2, 3, 2, 6, 3.0, 10.0), (day(2), 1, 1, 0, 0, None, None)],
        source_files=[
            make_source_file_row(
                f"{day(1)}/a", record(on=day(0)), record(price=3, volume="NA")
            ),
            make_source_file_row(f"{day(1)}_retry", record(volume="5.0")),
            make_source_file_row(f"{day(1)}/idle"),
            make_source_file_row(f"{day(2)}/cut", "A,M"),
            make_source_file_row("2022-02-30/a", record()),
        ],
    )


def test_ledger_dates_and_timestamps_are_parsed_strictly(check):
    entries = [
        (day(1), "2022-02-03 00:00:00"),
        (f"{day(1)} 00:00:00", "2022-02-02"),
        (day(1), "2022-02-09T10:00:00"),
        (day(2), None),
        (day(2), "2022-02-02 24:00:00"),
        ("2022-02-30", "2022-02-02"),
        (None, "2022-02-02"),
    ]
    check(
        "ledger_processed_dates",
        "*",
        [
            ("j", date(2022, 2, 1), 3, EARLY, LATE),
            ("j", date(2022, 2, 2), 2, None, None),
        ],
        run_ledger=[("j", *entry) for entry in entries],
    )


def test_monday_requires_three_day_lookback(check):
    trading_days_by_isin = {"A": (4, 7, 8), "B": (4, 7, 7), "C": (6, 7)}
    rows = [
        bar(isin, day(n)) for isin, days in trading_days_by_isin.items() for n in days
    ]
    expected = [(1, 1, 1, 1 / 3), (1, 3, 2, 1.0), (2, 1, 1, 1.0)]
    check("lookback_coverage", "*", expected, minute_bars=[*rows, bar(day="junk")])


def test_file_is_late_only_after_its_date_was_last_processed(check):
    ledger_rows = [
        ("main", day(1), "2022-02-01"),
        ("main", day(1), day(2)),
        ("other", day(2), day(2)),
    ]
    check(
        "late_file_audit",
        "object_key processed_at missed_bars missed_volume",
        [(f"{day(1)}/late", EARLY, 2, 8), (f"{day(1)}/idle", EARLY, 0, 0)],
        run_ledger=ledger_rows,
        source_files=[
            make_source_file_row(f"{day(1)}/on the stamp", record()),
            make_source_file_row(
                f"{day(1)}/late", *[record(volume=4)] * 2, record(price=""), landed=LATE
            ),
            make_source_file_row(f"{day(1)}/idle", landed=LATE),
            make_source_file_row(f"{day(2)}/unrecorded", record(), landed=LATE),
        ],
    )


def test_closing_prices_reconcile_within_inclusive_one_percent_tolerance(check):
    records = [record("edge", price=101), record("far", price=101.01), record("files")]
    check(
        "source_reconciliation",
        "isin status",
        [
            ("edge", "agree"),
            ("far", "differ"),
            ("files", "files_only"),
            ("feeds", "feeds_only"),
        ],
        source_files=[
            make_source_file_row(day(1), *records, record("outside", on=day(26)))
        ],
        minute_bars=[bar(isin, price=100.0) for isin in ("edge", "far", "feeds")],
    )


def test_duplicate_deliveries_treat_earliest_file_as_original(check):
    check(
        "duplicate_deliveries",
        "object_key original_key doubled_bars doubled_volume",
        [(f"{day(1)}/a", f"{day(1)}/b", 1, 3), (f"{day(1)}/c", f"{day(1)}/b", 1, 3)],
        source_files=[
            make_source_file_row(f"{day(1)}/a", record(volume=3), landed=LATE),
            *[
                make_source_file_row(f"{day(1)}/{name}", record(volume=3))
                for name in "bc"
            ],
            make_source_file_row(f"{day(1)}/another line end", record(volume=3), ""),
            *[make_source_file_row(f"{day(1)}/idle {name}") for name in "ab"],
        ],
    )


def test_bar_dedup_keeps_latest_complete_version_and_breaks_ties_by_volume(check):
    rows = [
        bar(volume=9),
        bar(price=99.0, arrived_at=EARLY),
        bar(volume=2, arrived_at=EARLY),
    ]
    rows += [rows[2], bar(price=float("nan"), arrived_at=LATE), bar(feed_id=2)]
    expected = [(1, 10.0, 2, 4), (2, 10.0, 1, 1)]
    columns = "feed_id end_price traded_volume versions"
    check("bars_dedup_latest", columns, expected, minute_bars=rows)


def test_warehouse_dedup_keeps_latest_load_even_with_null_change(check):
    rows = [make_archive_row(change=1.0), *[make_archive_row(loaded=LATE)] * 2]
    rows += [make_archive_row("B"), make_archive_row("B", price=11.0, loaded=LATE)]
    expected = [("A", 10.0, None, 3, False), ("B", 11.0, None, 2, True)]
    columns = f"isin {OPENING} {CHANGE} copies conflicting"
    check("warehouse_dedup", columns, expected, report_archive=rows)


def test_load_audit_counts_duplicate_and_superseded_rows(check):
    rows = [
        make_archive_row(),
        *[make_archive_row(on=day(2))] * 3,
        make_archive_row(on=day(2), loaded=LATE),
    ]
    expected = [(EARLY, day(1), day(2), 4, 2, 1), (LATE, day(2), day(2), 1, 0, 0)]
    check("warehouse_load_audit", "*", expected, report_archive=rows)


def test_change_repair_uses_latest_loads(check):
    opening_prices = {1: 3.0, 9: 4.0, 10: 0.0, 11: 0.0, 12: 2.0}
    rows = [
        make_archive_row(on=day(n), price=price, loaded=LATE)
        for n, price in opening_prices.items()
    ]
    rows += [make_archive_row(price=99.0), make_archive_row(on=day(13), change=5.0)]
    expected = [(day(1), 33.33), (day(9), -100.0), (day(10), None), (day(11), math.inf)]
    check(
        "warehouse_change_repair",
        "previous_date repaired_change",
        expected,
        report_archive=rows,
    )


def test_twap_weights_by_gap_to_next_minute_and_last_minute_by_one(check):
    rows = [
        bar(price=1.0),
        bar(price=3.0, volume=3),
        bar(time="09:03", price=10.0, volume=0),
    ]
    expected = [(4, 10.0, 2.5, 4.0), (0, 0.0, None, 10.0)]
    rows.append(bar("B", volume=0))
    check("daily_vwap_twap", "volume turnover vwap twap", expected, minute_bars=rows)


def test_realized_volatility_uses_max_price_per_traded_minute(check):
    ticks = [("09:00", -1), ("09:00", 0), ("09:01", 3), ("15:00", -1)]
    rows = [bar(time=time, price=math.exp(log_price)) for time, log_price in ticks] + [
        bar(day=day(2))
    ]
    columns = "minutes_traded realized_volatility largest_move"
    check(
        "realized_volatility",
        columns,
        [(3, 5.0, 4.0), (1, None, None)],
        minute_bars=rows,
    )


def test_volume_profile_buckets_align_to_half_hours(check):
    rows = [
        bar(),
        bar(day=day(2), time="09:29", volume=2),
        bar(time="09:30"),
        bar("B", volume=0),
    ]
    expected = [("A", "09:00", 3, 2, 0.75, 0.75), ("A", "09:30", 1, 1, 0.25, 1.0)]
    expected.append(("B", "09:00", 0, 1, None, None))
    check("intraday_volume_profile", "*", expected, minute_bars=rows)


def test_rolling_indicators_are_null_until_row_window_is_full(check):
    volatility = statistics.stdev(1 / n for n in range(1, 21)) * math.sqrt(252)
    check(
        "rolling_indicators",
        "average_5 average_20 volatility_20",
        [(None,) * 3, (3.0, None, None), (18.0, 10.5, None), (19.0, 11.5, volatility)],
        where="closing_price IN (4, 5, 20, 21)",
        minute_bars=[bar(day=day(2 * n), price=float(n)) for n in range(1, 22)],
    )


def test_ema_is_seeded_with_first_close(check):
    rows = [bar(price=100.0), bar(day=day(9), price=451.0)]
    expected = [(100.0, 100.0, 0.0, 0.0), (154.0, 126.0, 28.0, 5.6)]
    check("ema_trend", "ema_12 ema_26 trend trend_signal", expected, minute_bars=rows)


def test_volume_spike_exceeds_five_times_median_of_at_least_ten_days(check):
    baseline = [1, 2] * 5
    volumes = {
        "A": [*baseline, 8],
        "edge": [2] * 10 + [10],
        "short": [*baseline[1:], 99],
    }
    volumes["idle"] = [0] * 10 + [5]
    rows = [
        bar(isin, day(n), volume=v)
        for isin in volumes
        for n, v in enumerate(volumes[isin])
    ]
    check("volume_spikes", "*", [("A", day(10), 8, 1.5, 8 / 1.5)], minute_bars=rows)


def test_new_highs_and_lows_use_exact_ninety_day_lookback(check):
    isins = ("high", "equal", "reach", "both")
    history = [make_archive_row(isin, day(-n)) for isin in isins for n in range(20)]
    history += [
        make_archive_row("high", day(-90), 50.0),
        make_archive_row("reach", day(-89), 50.0),
    ]
    history += [make_archive_row("short", day(-n)) for n in range(19)]
    rows = [bar(isin, price=11.0) for isin in ("high", "reach", "short")]
    rows += [bar("equal"), bar("both", min_price=9.0, max_price=11.0)]
    expected = [("high", "high", 10.0, 20), ("both", "both", 10.0, 20)]
    columns = "isin kind prior_high prior_days"
    check("new_highs_lows", columns, expected, minute_bars=rows, report_archive=history)


def _make_two_day_bars(price_pairs: dict[str, tuple]) -> list[dict]:
    """Build bars before and in the report period; only the first ISIN has in-period volume."""
    prior_bars = [
        bar(isin, day(-1), price=pair[0]) for isin, pair in price_pairs.items()
    ]
    volumes = {next(iter(price_pairs)): 1}
    return prior_bars + [
        bar(isin, price=pair[1], volume=volumes.get(isin, 0))
        for isin, pair in price_pairs.items()
    ]


def test_top_movers_tie_on_rounded_change_and_exclude_infinite_change(check):
    price_pairs = {
        "a": (100, 101.004),
        "B": (100, 101),
        "c": (100, 99),
        "d": (0, 1),
        "e": (100, 100.004),
    }
    expected = [
        ("gainers", 1, "B"),
        ("gainers", 2, "a"),
        ("losers", 1, "c"),
        ("volume", 1, "a"),
    ]
    check(
        "top_movers",
        "list_name place isin",
        expected,
        minute_bars=_make_two_day_bars(price_pairs),
    )


def test_market_breadth_includes_subtotals_and_unknown_sector(check):
    check(
        "market_breadth",
        "group_level sector security_type advancers decliners unchanged null_changes total_volume",
        [
            ("type", "food", "share", 1, 1, 0, 0, 1),
            ("type", "food", "unknown", 0, 0, 1, 0, 0),
            ("type", "unknown", "unknown", 0, 0, 0, 1, 0),
            ("sector", "food", "all", 1, 1, 1, 0, 1),
            ("sector", "unknown", "all", 0, 0, 0, 1, 0),
            ("market", "all", "all", 1, 1, 1, 1, 1),
        ],
        minute_bars=_make_two_day_bars(
            {"a": (0, 1), "b": (2, 1), "c": (100, 100.004), "d": (None, 1)}
        ),
        instruments=[
            ("a", "food", "share"),
            ("b", "food", "share"),
            ("c", "food", None),
        ],
    )


def test_beta_benchmark_includes_the_instrument_itself(check):
    rows, prices = [], {"double": 1.0, "single": 1.0, "flat": 1.0}
    for n in range(21):
        rows += [bar(isin, day(n), price=price) for isin, price in prices.items()]
        market_return = (0.01, -0.02)[n % 2]
        prices = {
            isin: prices[isin] * (1 + market_return * (2 - i))
            for i, isin in enumerate(prices)
        }
    expected = [("double", 20, 2.0, 0.0, 1.0), ("single", 20, 1.0, 0.0, 1.0)]
    check(
        "market_beta", "*", [*expected, ("flat", 20, 0.0, 0.0, None)], minute_bars=rows
    )


def test_close_is_forward_filled_even_from_non_trading_day(check):
    check(
        "report_calendar_fill",
        "calendar_date closing_price volume is_filled",
        [(date(2022, 2, 2), 2.0, 1, False), (date(2022, 2, 4), 3.0, 0, True)]
        + [(date(2022, 2, 5), 5.0, 1, False)],
        minute_bars=[bar(day=day(n), price=float(n)) for n in (2, 3, 5)],
        trading_calendar=[(date(2022, 2, n), n != 3) for n in range(1, 8)],
    )


def test_price_range_regression_recovers_linear_relationship(check):
    ranges = [0.01, 0.15, 0.04, 0.12, 0.02]
    while len(ranges) < 13:
        ranges.append(0.01 + 0.5 * ranges[-1] + 0.25 * statistics.mean(ranges[-5:]))
    # The only day after the training period is an outlier, and its range is capped at 0.2.
    highs = [math.exp(log_range) for log_range in (*ranges[:-1], 3.0)]
    rows = [
        bar(day=day(17 + n), price=1.0, max_price=high) for n, high in enumerate(highs)
    ]
    check(
        "price_range_regression",
        "*",
        [("A", "2022-03-01", 0.2, ranges[-1])],
        minute_bars=rows,
    )


def test_split_is_applied_before_same_day_dividend(check):
    actions = [
        (1, 9.0, None),
        (2, None, 1.0),
        (3, None, 2.0),
        (3, 2.0, None),
        (9, 5.0, None),
    ]
    check(
        "total_return_report",
        "units_held adjusted_close return_ratio",
        [(1.0, 4.0, None), (3.0, 5.0, 1.25), (3.0, 6.0, 1.2)],
        minute_bars=[
            bar(day=day(n), price=price) for n, price in ((1, 12.0), (3, 5.0), (4, 6.0))
        ],
        corporate_actions=[
            (
                action_id,
                "A",
                "split" if ratio else "dividend",
                date(2022, 2, day_number),
                ratio,
                cash,
            )
            for action_id, (day_number, ratio, cash) in enumerate(actions)
        ],
    )


def test_value_at_risk_tail_is_two_largest_losses_of_21_scenarios(check):
    closes = [100.0, 90.0, 36.0, 40.0]
    valid_from = date(2022, 1, 1)
    check(
        "portfolio_value_at_risk",
        "*",
        [(1, 400.0, 1, 40.0, 60.0), (2, -360.0, 0, 0.0, 20.0)],
        minute_bars=[bar(day=day(n), price=close) for n, close in enumerate(closes, 1)],
        corporate_actions=[(1, "A", "split", date(2022, 2, 3), 2.0)],
        trading_calendar=[(date(2022, 2, n), True) for n in range(1, 22)],
        holdings=[
            (1, "A", 5, valid_from),
            (1, "A", 5, valid_from),
            (1, "B", 1, valid_from),
            (2, "A", -9, valid_from),
        ]
        + [(3, "B", 1, valid_from), (4, "A", 1, valid_from, date(2022, 3, 31))],
    )


def test_identical_objects_are_deduplicated_within_planned_dates(check):
    keys = [f"{day(-9)}/unplanned", f"{day(1)}/a", f"{day(2)}/copy"]
    files = [make_source_file_row(key, record(), record()) for key in keys]
    files.append(
        make_source_file_row(f"{day(1)}/another line end", record(), record(), "")
    )
    check(
        "report_job_distinct_objects", VOLUME, [(4,)], source_files=files, run_ledger=[]
    )


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_append",
        "snapshot",
        "first_run",
        "restart",
        "scheduled_runs",
        "backfill",
    ],
)
def test_report_is_empty_when_column_is_missing_from_all_objects(check, name):
    body = f"{CSV_HEADER.replace('Mnemonic', 'Ticker')}\n{record()}".encode()
    columns, expected = (
        ("report_rows", [(0,)] * 27) if name == "first_run" else ("isin", [])
    )
    tables = {
        "source_files": [(day(1), EARLY, body)],
        "run_ledger": [],
        "report_archive": [],
    }
    check(f"report_job_{name}", columns, expected, **tables)
