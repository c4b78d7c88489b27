"""Predefined queries that fit a model and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.defaults import TRAIN_END_DATE
from barmill.models.correction_risk import score_correction_risk
from barmill.models.factor import compute_factor_loadings
from barmill.models.forecasts import forecast_ranges, forecast_volumes
from barmill.models.garch import fit_garch
from barmill.models.neighbours import find_nearest_neighbours
from barmill.models.regimes import fit_regimes, label_regimes, build_regime_features
from barmill.models.segments import build_hourly_profiles, segment_profiles
from barmill.models.vectors import build_return_vectors
from barmill.operators.series import compute_daily_returns, aggregate_daily_ohlcv
from barmill.sources.tables import read_bars, read_table


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_returns(aggregate_daily_ohlcv(read_bars(spark, data_dir)))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, train_through: date = TRAIN_END_DATE
) -> DataFrame:
    """Forecast each instrument's daily volume from its history."""
    return forecast_volumes(
        aggregate_daily_ohlcv(read_bars(spark, data_dir)), train_through
    )


def price_range_regression(
    spark: SparkSession, data_dir: str, train_through: date = TRAIN_END_DATE
) -> DataFrame:
    """Forecast the daily high-low range from recent ranges with one market-wide linear model."""
    return forecast_ranges(
        aggregate_daily_ohlcv(read_bars(spark, data_dir)), train_through
    )


def correction_risk_model(
    spark: SparkSession, data_dir: str, train_through: date = TRAIN_END_DATE
) -> DataFrame:
    """Score new bars by their probability of correction to prioritize them for review."""
    corrections = read_table(spark, data_dir, "bar_corrections")
    return score_correction_risk(read_bars(spark, data_dir), corrections, train_through)


def trading_pattern_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Segment instruments by their intraday trading profile."""
    return segment_profiles(build_hourly_profiles(read_bars(spark, data_dir)), segments)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the principal factor of all returns and compute each instrument's loading on it."""
    return compute_factor_loadings(
        build_return_vectors(_load_daily_returns(spark, data_dir))
    )


def approx_similar_instruments(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours by return similarity, for use as proxies or hedges."""
    return find_nearest_neighbours(
        build_return_vectors(_load_daily_returns(spark, data_dir)), neighbours
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH volatility model to each instrument and forecast its next-day variance."""
    return fit_garch(_load_daily_returns(spark, data_dir))


def price_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low- and high-volatility regimes across all instruments and label each instrument-day."""
    series = build_regime_features(aggregate_daily_ohlcv(read_bars(spark, data_dir)))
    return label_regimes(series, fit_regimes(series))
