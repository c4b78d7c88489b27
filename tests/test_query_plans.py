"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from barmill.catalog import get_all_queries
from barmill.session import session_settings
from tests.support import physical_plan

QUERIES = get_all_queries()
BAR_WINDOW_QUERIES = (
    "daily_report",
    "daily_vwap_twap",
    "delivery_lag_percentiles",
    "intraday_running_report",
    "max_drawdown",
    "mnemonic_history",
    "new_highs_lows",
    "period_report",
    "realized_volatility",
    "report_continued_from_archive",
    "rolling_indicators",
    "volume_spikes",
)


def test_daily_report_uses_two_shuffles_and_one_pruned_scan(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(QUERIES["daily_report"](spark, data_dir))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 1)
    assert "IsNotNull(mnemonic)" in plan
    assert "remark" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", BAR_WINDOW_QUERIES)
def test_bars_are_partially_aggregated_before_first_shuffle(spark, data_dir, name):
    plan = physical_plan(QUERIES[name](spark, data_dir))
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    assert all("partial_" in stage for stage in scan_stages)
    assert "SinglePartition" not in plan


def test_top_movers_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(QUERIES["top_movers"](spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["extract_dates", "csv_type_inference", "file_manifest"]
)
def test_object_queries_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    ["dividend_yields", "feed_delivery_gaps", "portfolio_valuation", "report_in_eur"],
)
def test_time_range_queries_use_equi_joins(spark, data_dir, name):
    plan = physical_plan(QUERIES[name](spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
