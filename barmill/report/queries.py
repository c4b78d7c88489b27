"""Predefined queries for the daily report and its variants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.defaults import FIRST_REPORT_DATE
from barmill.operators.bars import filter_complete_bars
from barmill.operators.series import aggregate_daily_ohlcv
from barmill.report import corporate, currency, intraday, periods
from barmill.report.daily import build_report
from barmill.report.settings import BarRoles, ChangeRule, ReportNames
from barmill.schema import BAR_KEY
from barmill.sources.tables import read_bars, read_table

TICKER_ROLES = BarRoles(
    instrument="mnemonic", price="end_price", volume="trade_count", required=()
)
TICKER_NAMES = ReportNames(
    instrument="ticker",
    date="session_date",
    opening="first_price",
    closing="last_price",
    low="low_price",
    high="high_price",
    volume="trades",
    change="change_percent",
)


def daily_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Aggregate minute bars to open, close, low, high, volume and change per instrument and day."""
    return build_report(read_bars(spark, data_dir), first_date)


def report_custom_columns(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    roles: BarRoles = TICKER_ROLES,
    names: ReportNames = TICKER_NAMES,
) -> DataFrame:
    """Build the report with custom column mappings (default: ticker, end price and trade count)."""
    return build_report(read_bars(spark, data_dir), first_date, roles, names)


def report_close_to_close(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Build the report with the last end price as the close and a close-to-close change."""
    return build_report(
        read_bars(spark, data_dir),
        first_date,
        roles=BarRoles(close_price="end_price"),
        change=ChangeRule("closing", null_on_zero=True),
    )


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day's opening and closing prices to every complete bar."""
    bars = filter_complete_bars(read_bars(spark, data_dir))
    return intraday.with_open_close(bars.select(*BAR_KEY, "start_price"))


def intraday_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running report as of each traded minute."""
    return intraday.build_running_report(read_bars(spark, data_dir))


def intraday_resample(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (15, 60)
) -> DataFrame:
    """Resample minute bars to the given widths, 15 and 60 minutes by default."""
    return periods.resample(read_bars(spark, data_dir), widths)


def period_report(
    spark: SparkSession, data_dir: str, period_types: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll the report up to weeks and months."""
    return periods.roll_up(read_bars(spark, data_dir), period_types)


def report_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report in euros, converting other currencies at the rate as of each trade date."""
    return currency.build_euro_report(
        read_bars(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def split_adjusted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes for splits so that they do not appear as price drops."""
    daily = aggregate_daily_ohlcv(read_bars(spark, data_dir))
    return corporate.adjust_for_splits(
        daily, read_table(spark, data_dir, "corporate_actions")
    )


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dividend's yield from the instrument's last close before the ex-date."""
    daily = aggregate_daily_ohlcv(read_bars(spark, data_dir))
    return corporate.compute_dividend_yields(
        daily, read_table(spark, data_dir, "corporate_actions")
    )


def total_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total returns by adjusting closes for splits and reinvested dividends."""
    daily = aggregate_daily_ohlcv(read_bars(spark, data_dir))
    return corporate.compute_total_returns(
        daily, read_table(spark, data_dir, "corporate_actions")
    )


def isin_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former ISIN to its current one by following the chain of identifier changes."""
    return corporate.resolve_identifiers(
        read_table(spark, data_dir, "corporate_actions")
    )


def lineage_daily_report(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Build the report by current ISIN so that history is continuous across identifier changes."""
    return corporate.build_lineage_report(
        read_bars(spark, data_dir), isin_lineage(spark, data_dir), first_date
    )
