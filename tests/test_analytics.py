"""Test analytics on small inputs and compare sketch estimates with exact counts."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmill.analytics import queries, sketches
from barmill.analytics.correlation import (
    cluster_within_industries,
    correlate_within_industries,
)
from barmill.analytics.market import compute_index_weights
from barmill.analytics.trends import compute_max_drawdowns
from barmill.analytics.valuation import value_portfolios
from barmill.operators.series import aggregate_daily_ohlcv
from barmill.operators.sql import VALID_BARS
from tests.support import assert_rows, bar, bars, create_df

INDUSTRY_SCHEMA = "isin string, industry_id bigint"


def day(day_of_year: int) -> date:
    return date(2022, 1, 1) + timedelta(day_of_year - 1)


@pytest.fixture(scope="module")
def crowded_day(spark):
    """Return one day of skewed bars with far more instruments than a sketch has counters."""
    rank = F.floor(F.exp(F.pmod(F.xxhash64("id"), 10**6) / 10**6 * 13))
    literal_cols = [F.lit(value).alias(name) for name, value in bar().items()]
    bars_df = spark.range(200_000, numPartitions=8).select("id", *literal_cols)
    return bars_df.withColumn("isin", rank.cast("string"))


@pytest.mark.parametrize("block_size", [3, 512])
def test_correlations_are_independent_of_block_size(spark, block_size):
    rng = np.random.default_rng(1)
    returns_pdf = pd.DataFrame(
        rng.normal(0, 0.02, (30, 10)), columns=list("abcdefghéZ")
    )
    returns_pdf = returns_pdf.mask(rng.random(returns_pdf.shape) < 0.2).assign(
        flat=0.1, still=0.0
    )
    rows = [
        (isin, str(day(n + 1)), value)
        for (n, isin), value in returns_pdf.stack().dropna().items()
    ]
    returns_df = create_df(
        spark, "isin string, trade_date string, daily_return double", rows
    )
    instruments_df = create_df(
        spark,
        INDUSTRY_SCHEMA,
        [(isin, None if isin == "a" else 1) for isin in returns_pdf],
    )

    actual = correlate_within_industries(
        returns_df, instruments_df, block_size=block_size
    ).collect()

    expected = []
    for pair in combinations(sorted(returns_pdf.columns.drop("a")), 2):
        overlap_pdf = returns_pdf[list(pair)].dropna()
        if len(overlap_pdf) >= 20:
            value = (
                pytest.approx(overlap_pdf.corr().iloc[0, 1])
                if overlap_pdf.nunique().min() > 1
                else None
            )
            expected.append((1, *pair, len(overlap_pdf), value))
    assert sorted(actual) == expected


@pytest.mark.parametrize("block_size", [3, 512])
def test_clustering_is_transitive_across_blocks(spark, block_size):
    """Phase-shifted sine waves form one cluster, though each correlates only with its neighbours."""
    phases = {isin: 0.7 * index for index, isin in enumerate("fcgaebd")} | {
        "other industry": 0.0
    }
    rows = [
        (isin, str(day(n + 1)), np.sin(n * np.pi / 12 + phase) / 100)
        for isin, phase in phases.items()
        for n in range(24)
    ]
    returns_df = create_df(
        spark, "isin string, trade_date string, daily_return double", rows
    )
    instruments_df = create_df(
        spark, INDUSTRY_SCHEMA, [(isin, len(isin)) for isin in phases]
    )
    assert_rows(
        cluster_within_industries(returns_df, instruments_df, block_size=block_size),
        [(isin, "a", 7, 1 if isin in "fd" else 2) for isin in "abcdefg"],
    )


def test_index_weight_cap_holds_after_redistribution(spark):
    volumes = {
        "a": 10**15,
        "b": 1000,
        "c": 4,
        "d": 3,
        "e": 2,
        "f": 1,
        "idle": 0,
        "x": 9,
        "y": 1,
    }
    instruments_df = create_df(
        spark, INDUSTRY_SCHEMA, [(isin, int(isin in "xy")) for isin in volumes]
    )
    bars_df = bars(
        spark, *[bar(isin, volume=volume) for isin, volume in volumes.items()]
    )
    weights = dict(
        compute_index_weights(bars_df, instruments_df)
        .select("isin", "index_weight")
        .collect()
    )
    expected = dict.fromkeys("abcd", 0.2) | {
        "e": 0.4 / 3,
        "f": 0.2 / 3,
        "x": 0.5,
        "y": 0.5,
    }
    assert weights == pytest.approx(expected, rel=1e-12)


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    closes = {"twice": [8, 8, 4, 8, 4], "sunk": [8, 6], "rising": [1, 1, 2]}
    rows = [
        bar(isin, str(day(day_of_year)), price=float(price))
        for isin, prices in closes.items()
        for day_of_year, price in enumerate(prices, 1)
    ]
    assert_rows(
        compute_max_drawdowns(aggregate_daily_ohlcv(bars(spark, *rows))),
        [
            ("twice", 0.5, "2022-01-01", "2022-01-03", "2022-01-04"),
            ("sunk", 0.25, "2022-01-01", "2022-01-02", None),
            ("rising", 0.0, None, None, None),
        ],
    )


def test_values_lots_at_latest_close_during_holding_period(spark):
    calendar_df = create_df(
        spark,
        "calendar_date date, is_trading_day boolean",
        [(day(n), n != 4) for n in range(1, 8)],
    )
    closes = [
        ("A", "2021-06-01", 2.0),
        ("A", "2022-01-04", 3.0),
        ("B", "2022-01-05", 10.0),
    ]
    daily_df = aggregate_daily_ohlcv(
        bars(
            spark,
            *[bar(isin, trade_date, price=price) for isin, trade_date, price in closes],
        )
    )
    holdings_df = create_df(
        spark,
        "portfolio_id bigint, isin string, units bigint, valid_from date, valid_to date",
        [
            *[(1, "A", 5, day(1), day(6))] * 2,
            (1, "B", -1, day(1), None),
            (2, "never traded", 1, day(6), None),
            (3, "A", 1, day(5), day(3)),
            (3, "A", None, day(1), None),
        ],
    )
    assert_rows(
        value_portfolios(holdings_df, daily_df, calendar_df, day(3), day(6)),
        [
            (1, day(3), 3, 1, 20.0),
            (1, day(5), 3, 0, 20.0),
            (1, day(6), 1, 0, -10.0),
            (2, day(6), 1, 1, None),
        ],
    )


def test_approx_active_instruments_are_within_error_bounds(spark, duck, data_dir):
    exact_counts = duck.sql(f"""
        SELECT kind, date_trunc(kind, trade_day)::DATE, count(*), count(DISTINCT isin)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM {VALID_BARS})
        GROUP BY ALL ORDER BY ALL""").fetchall()
    expected = [
        (*period, pytest.approx(active_count, rel=0.05, abs=2))
        for *period, active_count in exact_counts
    ]
    assert (
        sorted(queries.approx_active_instruments(spark, data_dir).collect()) == expected
    )


def test_distinct_count_estimate_is_accurate_at_high_cardinality(crowded_day):
    daily_sketches_df = sketches.build_daily_instrument_sketches(crowded_day)
    estimate = (
        sketches.active_instruments(daily_sketches_df, ["week"])
        .first()
        .active_instruments
    )
    assert estimate == pytest.approx(
        crowded_day.select("isin").distinct().count(), rel=0.03
    )


def test_volume_quantiles_are_within_rank_error_bounds(spark, duck, data_dir):
    volumes_sql = f"SELECT isin, list(traded_volume) FROM {VALID_BARS} GROUP BY isin"
    volumes_by_isin = {
        isin: np.array(values) for isin, values in duck.sql(volumes_sql).fetchall()
    }
    actual = queries.approx_bar_volume_quantiles(spark, data_dir).collect()
    assert sorted(row.isin for row in actual) == sorted(volumes_by_isin)
    for isin, count, *estimates, max_volume in actual:
        volumes = volumes_by_isin[isin]
        assert (count, max_volume) == (len(volumes), volumes.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in volumes
            assert (volumes < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (volumes <= estimate).sum() >= (quantile - 0.005) * count - 1


def check_heavy_hitters(estimates_df, counts_pdf: pd.DataFrame) -> None:
    counts_pdf = counts_pdf.assign(
        total=counts_pdf.groupby("trade_date")["count"].transform("sum")
    )
    joined_pdf = counts_pdf.merge(
        estimates_df.toPandas(), "outer", on=["trade_date", "isin"], validate="1:1"
    )
    reported_pdf = joined_pdf[joined_pdf["day_bars"].notna()]
    omitted_pdf = joined_pdf[joined_pdf["day_bars"].isna()]
    assert (omitted_pdf["count"] <= 0.002 * omitted_pdf["total"]).all()
    assert (reported_pdf["count"] >= 0.001 * reported_pdf["total"]).all()
    assert (reported_pdf["day_bars"] == reported_pdf["total"]).all()
    assert (
        (reported_pdf["estimated_bars"] - reported_pdf["count"]).abs()
        <= 0.001 * reported_pdf["total"]
    ).all()


def test_finds_heavy_hitters_in_sample_tables(spark, duck, data_dir):
    exact_counts = duck.sql(
        f"SELECT trade_date, isin, count(*) AS count FROM {VALID_BARS} GROUP BY ALL"
    )
    check_heavy_hitters(
        queries.approx_busiest_instruments(spark, data_dir), exact_counts.df()
    )


def test_finds_heavy_hitters_at_high_cardinality(crowded_day):
    counts_pdf = crowded_day.groupBy("trade_date", "isin").count().toPandas()
    check_heavy_hitters(
        sketches.estimate_most_active_instruments(crowded_day), counts_pdf
    )
