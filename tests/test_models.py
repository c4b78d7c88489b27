"""Model tests using brute-force references, holdout accuracy and synthetic signals."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barmill.defaults import TRAIN_END_DATE
from barmill.models import queries
from barmill.models.correction_risk import score_correction_risk
from barmill.models.factor import compute_factor_loadings
from barmill.models.forecasts import fit_least_squares, forecast_volumes
from barmill.models.neighbours import find_nearest_neighbours
from barmill.models.regimes import (
    RegimeModel,
    fit_regimes,
    label_regimes,
    build_regime_features,
)
from barmill.models.segments import build_hourly_profiles, segment_profiles
from barmill.models.vectors import build_return_vectors
from barmill.operators.series import aggregate_daily_ohlcv
from barmill.operators.sql import BAR_KEY, DAILY_RETURNS, VALID_BARS, TRADING_DAYS
from barmill.sources.tables import read_bars, read_table
from tests.support import assert_rows, assert_same_table, bar, bars, create_df


def dates(count: int) -> list[str]:
    return [str(date(2022, 1, 1) + timedelta(offset)) for offset in range(count)]


def create_returns_df(spark, returns_pdf: pd.DataFrame):
    rows = [(*key, value) for key, value in returns_pdf.stack().items()]
    return create_df(spark, "isin string, trade_date string, daily_return double", rows)


@pytest.fixture(scope="module")
def returns(duck) -> pd.DataFrame:
    """Pivot the sample returns by ISIN and date, excluding instruments with all-zero returns."""
    returns_pdf = (
        duck.sql(f"FROM {DAILY_RETURNS}").df().pivot(index="isin", columns="trade_date")
    )
    return returns_pdf[returns_pdf.abs().sum(axis=1) > 0]


def test_least_squares_recovers_weights_and_detects_collinearity(spark):
    rows = [
        (x, x * x, 2.0 * x, 0.1, 1 + 2 * x - 3 * x * x) for x in np.linspace(0, 1, 20)
    ]
    train_df = create_df(
        spark, "x double, xx double, twice double, flat double, y double", rows
    )
    model = fit_least_squares(train_df, ["x", "xx"], "y")
    assert model.unique
    assert [model.intercept, *model.weights.values()] == pytest.approx([1, 2, -3])
    assert not fit_least_squares(train_df, ["x", "twice"], "y").unique
    assert not fit_least_squares(train_df, ["x", "flat"], "y").unique
    assert not fit_least_squares(train_df.limit(0), ["x"], "y").unique


def test_volume_forecast_beats_previous_day_baseline(spark, duck, data_dir):
    result = queries.daily_volume_forecast(spark, data_dir).toArrow()
    expected = duck.sql(
        f"""
        SELECT isin, trade_date, ln(1 + volume) AS log_volume,
               lag(ln(1 + volume)) OVER (PARTITION BY isin ORDER BY trade_date) previous_log_volume
        FROM {TRADING_DAYS} QUALIFY trade_date > '2022-02-28' AND previous_log_volume >= 0"""
    )
    assert_same_table(result.drop_columns("forecast"), expected.to_arrow_table())
    actual, previous, forecast = (column.to_numpy() for column in result.columns[2:])
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(previous - actual)


def test_volume_forecast_has_no_lookahead_bias(spark, data_dir):
    daily_df = aggregate_daily_ohlcv(read_bars(spark, data_dir))
    is_holdout = F.col("trade_date") >= "2022-03-01"
    altered_df = daily_df.withColumn(
        "volume", F.when(is_holdout, 7).otherwise(F.col("volume"))
    ).repartition(5)
    expected_df, actual_df = (
        forecast_volumes(df, TRAIN_END_DATE)
        .where("trade_date = '2022-03-01'")
        .drop("log_volume")
        for df in (daily_df, altered_df)
    )
    assert_same_table(expected_df.toArrow(), actual_df.toArrow())


def test_correction_risk_meets_auc_threshold_without_label_leakage(
    spark, duck, data_dir
):
    result = queries.correction_risk_model(spark, data_dir).toArrow()
    expected = duck.sql(f"""
        SELECT {BAR_KEY}, count(correction_id) > 0 AS was_corrected
        FROM {VALID_BARS} LEFT JOIN bar_corrections USING ({BAR_KEY})
        WHERE trade_date > '2022-02-28' GROUP BY ALL""")
    assert_same_table(result.drop_columns("risk"), expected.to_arrow_table())

    scores = result.to_pandas()
    assert scores["risk"].between(0, 1).all()
    ranks = scores["risk"].rank()[scores["was_corrected"]]
    assert (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks)) >= 0.75

    train_corrections_df = read_table(spark, data_dir, "bar_corrections").where(
        "trade_date <= '2022-02-28'"
    )
    rescored_df = score_correction_risk(
        read_bars(spark, data_dir).repartition(3), train_corrections_df, TRAIN_END_DATE
    )
    assert_same_table(
        rescored_df.drop("was_corrected").toArrow(),
        result.drop_columns("was_corrected"),
    )


def test_risk_is_zero_without_historical_corrections(spark):
    bars_df = bars(spark, bar(day="2022-02-01"), bar(day="2022-03-01"))
    scored_df = score_correction_risk(bars_df, bars(spark), TRAIN_END_DATE)
    assert_rows(scored_df.select("was_corrected", "risk"), [(False, 0.0)])


def test_segments_are_compact_and_deterministic(spark, duck, data_dir):
    hourly_sql = f"SELECT isin, trade_time[1:2]::INT AS h, count(*) AS n FROM {VALID_BARS} GROUP BY ALL"
    counts = (
        duck.sql(hourly_sql).df().pivot(index="isin", columns="h", values="n").fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 50]
    segments_df = queries.trading_pattern_segments(spark, data_dir)
    result = segments_df.toPandas().set_index("isin").sort_index()
    assert result["bars"].to_dict() == counts.sum(axis=1).to_dict()
    assert result["peak_hour"].to_dict() == counts.idxmax(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result["segment"]]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    rerun_df = segment_profiles(
        build_hourly_profiles(read_bars(spark, data_dir)).repartition(7)
    )
    assert_rows(rerun_df, segments_df.collect())


@pytest.mark.parametrize("hours", [[], [9], [9, 9, 15], [15, 8, 12, 10]])
def test_segments_of_small_inputs_are_numbered_by_time_of_day(spark, hours):
    rows = [bar(str(i), time=f"{hour:02}:00") for i, hour in enumerate(hours)]
    segments_df = segment_profiles(
        build_hourly_profiles(bars(spark, *rows), min_bars=1)
    )
    expected = [(hour, sorted(set(hours)).index(hour)) for hour in hours]
    assert_rows(segments_df.select("peak_hour", "segment"), expected)


def test_factor_loadings_match_svd(spark, data_dir, returns):
    returns_pdf = returns[returns.count(axis=1) >= 20]
    matrix = returns_pdf.fillna(0).to_numpy()
    loadings = matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    result = (
        queries.market_factor_loadings(spark, data_dir).toPandas().sort_values("isin")
    )
    assert (
        dict(zip(result["isin"], result["return_days"]))
        == returns_pdf.count(axis=1).to_dict()
    )
    np.testing.assert_allclose(result["loading"], loadings, atol=1e-10)
    explained_shares = loadings**2 / (matrix**2).sum(axis=1)
    np.testing.assert_allclose(result["explained_share"], explained_shares, atol=1e-10)


def check_neighbours(result, returns_pdf: pd.DataFrame) -> None:
    unit_vectors = returns_pdf.fillna(0).div(
        np.sqrt((returns_pdf**2).sum(axis=1)), axis=0
    )
    similarities = (unit_vectors @ unit_vectors.T).mask(
        np.eye(len(unit_vectors), dtype=bool)
    )
    k = min(5, len(unit_vectors) - 1)
    result = result.toPandas().sort_values(
        ["similarity", "neighbour_isin"], ascending=[False, True]
    )
    assert set(result["isin"]) == set(unit_vectors.index)
    for isin, group in result.groupby("isin"):
        assert (
            list(group["place"]) == list(range(1, k + 1))
            and group["neighbour_isin"].is_unique
        )
        expected = similarities.loc[isin, group["neighbour_isin"]]
        np.testing.assert_allclose(group["similarity"], expected, atol=1e-12)
    exact_top_k_sum = -np.sort(-similarities.to_numpy())[:, :k].sum()
    assert result["similarity"].sum() >= exact_top_k_sum - 0.1 * abs(exact_top_k_sum)


def test_neighbours_on_sample_tables(spark, data_dir, returns):
    neighbours_df = queries.approx_similar_instruments(spark, data_dir)
    check_neighbours(neighbours_df, returns[returns.count(axis=1) >= 20])


def test_neighbours_with_many_shards_and_one_skewed_cell(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(60, 30)).repeat(10, axis=0) + rng.normal(size=(600, 30))
    matrix = np.vstack([matrix, np.tile(rng.normal(size=30), (300, 1))]) / 100
    returns_pdf = pd.DataFrame(matrix, [f"i{i}" for i in range(900)], dates(30))
    vectors = build_return_vectors(create_returns_df(spark, returns_pdf))
    check_neighbours(find_nearest_neighbours(vectors, shard_size=64), returns_pdf)


def test_neighbours_and_factor_loadings_scale_to_thousands_of_dates(spark):
    rng = np.random.default_rng(6)
    matrix = np.outer(rng.normal(size=40), rng.normal(size=6000))
    matrix += rng.normal(size=matrix.shape)
    matrix[rng.random(matrix.shape) < 0.85] = np.nan
    returns_pdf = pd.DataFrame(
        matrix / 100, [f"i{i:02}" for i in range(40)], dates(6000)
    )
    vectors = build_return_vectors(
        create_returns_df(spark, returns_pdf).where("NOT isnan(daily_return)").dropna()
    )
    check_neighbours(find_nearest_neighbours(vectors), returns_pdf)

    dense = returns_pdf.fillna(0).to_numpy()
    loadings = dense @ np.linalg.svd(dense, full_matrices=False).Vh[0]
    result = compute_factor_loadings(vectors).toPandas().sort_values("isin")
    np.testing.assert_allclose(
        result["loading"], loadings * np.sign(loadings.sum()), atol=1e-9
    )


def test_anticorrelated_pair_are_mutual_neighbours(spark):
    returns_pdf = pd.DataFrame(
        np.outer([1, -1], np.arange(1, 21)) / 1000, list("ab"), dates(20)
    )
    check_neighbours(
        find_nearest_neighbours(
            build_return_vectors(create_returns_df(spark, returns_pdf))
        ),
        returns_pdf,
    )


def test_neighbour_count_is_limited_by_available_instruments(spark):
    returns_pdf = pd.DataFrame(
        np.random.default_rng(4).normal(size=(3, 20)), list("abc"), dates(20)
    )
    check_neighbours(
        find_nearest_neighbours(
            build_return_vectors(create_returns_df(spark, returns_pdf))
        ),
        returns_pdf,
    )
    assert find_nearest_neighbours(
        build_return_vectors(create_returns_df(spark, returns_pdf[:1]))
    ).isEmpty()


def test_garch_fit_matches_or_beats_grid_search(spark, data_dir, returns):
    def evaluate_garch(squared_returns, alpha, beta):
        variance = base_variance = sum(squared_returns) / len(squared_returns)
        log_likelihood = 0.0
        for squared_return in squared_returns:
            log_likelihood -= 0.5 * (math.log(variance) + squared_return / variance)
            variance = (
                (1 - alpha - beta) * base_variance
                + alpha * squared_return
                + beta * variance
            )
        return log_likelihood, variance, base_variance

    fits = queries.garch_volatility_fit(spark, data_dir).collect()
    assert sorted(row.isin for row in fits) == list(
        returns.index[returns.count(axis=1) >= 30]
    )
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]
    for row in fits:
        squared_returns = (returns.loc[row.isin].dropna() ** 2).tolist()
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.99
        assert row.return_days == len(squared_returns)
        actual = (row.log_likelihood, row.next_variance, row.base_variance)
        assert actual == pytest.approx(
            evaluate_garch(squared_returns, row.alpha, row.beta), rel=1e-10
        )
        assert (
            row.log_likelihood
            >= max(evaluate_garch(squared_returns, *params)[0] for params in grid)
            - 1e-9
        )


def test_regime_posteriors_match_path_enumeration():
    model = RegimeModel(
        start=np.array([0.6, 0.4]),
        transition=np.array([[0.9, 0.1], [0.3, 0.7]]),
        means=np.array([[-1.0], [1.0]]),
        variances=np.ones((2, 1)),
    )
    observations = np.array([0.5, -2.0, 1.0])
    paths = np.array(list(product((0, 1), repeat=len(observations))))
    densities = np.exp(-0.5 * (observations - model.means[paths, 0]) ** 2) / math.sqrt(
        2 * math.pi
    )
    transition_probs = model.transition[paths[:, :-1], paths[:, 1:]]
    weights = (
        model.start[paths[:, 0]]
        * transition_probs.prod(axis=1)
        * densities.prod(axis=1)
    )

    padded = np.append(observations, 0.0)[None, :, None]
    posteriors, transition_counts, log_likelihood = model.smooth(
        padded, np.array([[True, True, True, False]])
    )

    np.testing.assert_allclose(posteriors[0, :3, 1], weights @ paths / weights.sum())
    assert (transition_counts.sum(), log_likelihood) == pytest.approx(
        (2, math.log(weights.sum()))
    )


@pytest.mark.parametrize(("with_spells", "factor"), [(100, 4), (15, 2.5), (0, 1)])
def test_regime_model_detects_injected_turbulence_and_ignores_noise(
    spark, with_spells, factor
):
    rng = np.random.default_rng(5)
    rows = [("one day", "2022-01-01", 1.0, 1.0, 1.0, 0)]
    injected = set()
    for instrument_id in range(100):
        close = 50.0
        base_volume = 10 ** rng.uniform(2, 6)
        start = rng.integers(5, 40)
        noise = rng.uniform(0.2, 0.6)
        for index, day in enumerate(dates(60)):
            scale = (
                factor
                if instrument_id < with_spells and start <= index < start + 15
                else 1
            )
            close *= math.exp(rng.normal(0, 0.005 * scale))
            spread, volume = scale * rng.lognormal(0, noise, 2) * (0.01, base_volume)
            rows.append(
                (
                    str(instrument_id),
                    day,
                    close,
                    close,
                    close * (1 + spread),
                    int(volume),
                )
            )
            injected.update([(str(instrument_id), day)] * (scale > 1))
    schema = "isin string, trade_date string, close double, low double, high double, volume bigint"

    features_df = build_regime_features(create_df(spark, schema, rows))
    labelled = label_regimes(features_df, fit_regimes(features_df)).collect()

    detected = {
        (row.isin, row.trade_date) for row in labelled if row.regime == "turbulent"
    }
    assert len(labelled) == len(rows) and len(detected ^ injected) < 0.03 * len(rows)
    assert len(detected & injected) >= 0.85 * len(injected) and len(
        detected - injected
    ) < 0.01 * len(rows)


def test_non_convergence_is_logged_at_max_passes(spark, data_dir, caplog):
    bars_df = read_bars(spark, data_dir)
    fit_regimes(
        build_regime_features(aggregate_daily_ohlcv(bars_df)), max_passes=1, min_gain=0
    )
    segment_profiles(build_hourly_profiles(bars_df), max_passes=1)
    assert caplog.text.count("not converged") == 2


def test_every_trading_day_is_assigned_a_regime(spark, duck, data_dir):
    result = queries.price_regime_detection(spark, data_dir).toArrow()
    expected_keys = duck.sql(
        f"SELECT isin, trade_date FROM {TRADING_DAYS}"
    ).to_arrow_table()
    assert_same_table(result.select(["isin", "trade_date"]), expected_keys)
    means = result.to_pandas().groupby("regime").mean(numeric_only=True)
    assert (means.loc["turbulent"] > means.loc["calm"]).all()
