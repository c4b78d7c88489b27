"""Predefined market analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import correlation, intraday, market, sketches, trends, valuation
from barmill.defaults import FEEDS_START_DATE, FEEDS_END_DATE, FIRST_REPORT_DATE
from barmill.operators.series import compute_daily_returns, aggregate_daily_ohlcv
from barmill.report.daily import build_report
from barmill.sinks.files import read_files, write_files
from barmill.sources.tables import read_bars, read_table
from barmill.storage import create_work_folder


def _load_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_ohlcv(read_bars(spark, data_dir))


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and volume- and time-weighted average prices per instrument and day."""
    return intraday.compute_vwap_twap(read_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily realized volatility from minute-level log returns."""
    return intraday.compute_realized_volatility(read_bars(spark, data_dir))


def intraday_volume_profile(
    spark: SparkSession, data_dir: str, slot_minutes: int = 30
) -> DataFrame:
    """Compute each instrument's volume distribution by intraday time slot."""
    return intraday.compute_volume_profile(read_bars(spark, data_dir), slot_minutes)


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility over each instrument's daily closes."""
    return trends.compute_rolling_statistics(_load_trading_days(spark, data_dir))


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of daily closes, the MACD and its signal line."""
    return trends.compute_macd(_load_trading_days(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery date, if any."""
    return trends.compute_max_drawdowns(_load_trading_days(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Find days when an instrument's volume exceeds ``factor`` times its trailing median."""
    return trends.detect_volume_spikes(_load_trading_days(spark, data_dir), factor)


def new_highs_lows(
    spark: SparkSession, data_dir: str, calendar_days: int = 90
) -> DataFrame:
    """Find new highs and lows over a lookback window spanning warehouse history and new bars."""
    archive = read_table(spark, data_dir, "report_archive")
    return trends.find_new_highs_lows(
        _load_trading_days(spark, data_dir), archive, calendar_days
    )


def top_movers(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    places: int = 10,
) -> DataFrame:
    """List each day's biggest gainers, losers and most traded instruments."""
    return market.rank_top_movers(
        build_report(read_bars(spark, data_dir), first_date), places
    )


def market_breadth(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Summarise each day's report by sector and security type, with subtotals."""
    report = build_report(read_bars(spark, data_dir), first_date)
    return market.compute_market_breadth(
        report, read_table(spark, data_dir, "instruments")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's beta against the equal-weighted market return."""
    return market.compute_betas(
        compute_daily_returns(_load_trading_days(spark, data_dir))
    )


def capped_index_weights(
    spark: SparkSession, data_dir: str, cap: float = 0.2
) -> DataFrame:
    """Compute capped, turnover-based constituent weights for each industry's monthly index."""
    instruments = read_table(spark, data_dir, "instruments")
    return market.compute_index_weights(read_bars(spark, data_dir), instruments, cap)


def report_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instrument and trading day, forward-filling missing closes."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return valuation.forward_fill_calendar(
        _load_trading_days(spark, data_dir), calendar
    )


def portfolio_valuation(
    spark: SparkSession,
    data_dir: str,
    first: date = FEEDS_START_DATE,
    last: date = FEEDS_END_DATE,
) -> DataFrame:
    """Compute each portfolio's market value per trading day using the latest available closes."""
    holdings = read_table(spark, data_dir, "holdings")
    calendar = read_table(spark, data_dir, "trading_calendar")
    return valuation.value_portfolios(
        holdings, _load_trading_days(spark, data_dir), calendar, first, last
    )


def portfolio_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    after: date = FEEDS_START_DATE,
    as_of: date = FEEDS_END_DATE,
) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk by historical simulation."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    day = calendar["calendar_date"]
    return valuation.value_at_risk(
        read_table(spark, data_dir, "holdings"),
        _load_trading_days(spark, data_dir),
        read_table(spark, data_dir, "corporate_actions"),
        calendar.filter(calendar["is_trading_day"] & (day > after) & (day <= as_of)),
        as_of,
    )


def industry_correlations(
    spark: SparkSession, data_dir: str, at_least: float | None = None
) -> DataFrame:
    """Compute pairwise correlations of daily returns within each industry."""
    returns = compute_daily_returns(_load_trading_days(spark, data_dir))
    instruments = read_table(spark, data_dir, "instruments")
    return correlation.correlate_within_industries(returns, instruments, at_least)


def correlation_clusters(
    spark: SparkSession, data_dir: str, at_least: float = 0.6
) -> DataFrame:
    """Cluster instruments connected directly or transitively by strong return correlations."""
    returns = compute_daily_returns(_load_trading_days(spark, data_dir))
    instruments = read_table(spark, data_dir, "instruments")
    return correlation.cluster_within_industries(returns, instruments, at_least)


def approx_active_instruments(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate distinct instruments per period."""
    daily_sketches = sketches.build_daily_instrument_sketches(
        read_bars(spark, data_dir)
    )
    path = output or create_work_folder(spark, "sketches")
    write_files(daily_sketches, path, "parquet")
    return sketches.active_instruments(
        read_files(spark, path, "parquet", daily_sketches.schema)
    )


def approx_bar_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each instrument's minute bar volumes."""
    return sketches.estimate_volume_quantiles(read_bars(spark, data_dir))


def approx_busiest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most active instruments by bar count, with bounded count error."""
    return sketches.estimate_most_active_instruments(read_bars(spark, data_dir))
