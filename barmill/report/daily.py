"""The daily report: open, close, low, high, volume and percent change per instrument and day.

Two defaults are unconventional, for compatibility with existing consumers: the close is the last
*start* price, and the change compares *opening* prices. Use :class:`BarRoles` and
:class:`ChangeRule` for the conventional definitions. Dates and times are compared without parsing.
"""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.columns import named
from barmill.functions.numbers import percent_change, round_cents
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import build_candles
from barmill.report.settings import BarRoles, ChangeRule, ReportNames
from barmill.schema import CHANGE, CLOSING, DAY_KEY, HIGH, LOW, OPENING, VOLUME


def build_report(
    bars: DataFrame,
    first_date: date | None = None,
    roles: BarRoles = BarRoles(),
    names: ReportNames = ReportNames(),
    change: ChangeRule = ChangeRule(),
) -> DataFrame:
    """Aggregate complete bars into the daily report.

    Days before ``first_date`` are only used to compute the change. There are two shuffles, by
    instrument and day and then by instrument, and both move daily aggregates instead of bars.
    """
    candles = build_candles(apply_column_roles(bars, roles), close_price="close_price")
    return build_report_from_candles(candles, first_date, names, change)


def build_report_from_candles(
    candles: DataFrame,
    first_date: date | str | None,
    names: ReportNames,
    change: ChangeRule,
) -> DataFrame:
    """Build the report from one candle per instrument and day."""
    report = with_previous_price(candles, basis=change.basis).select(
        *DAY_KEY, *report_measures(change)
    )
    if dict(report.dtypes)[VOLUME] == "double":
        report = report.withColumn(VOLUME, round_cents(VOLUME))
    return filter_from_date(report, first_date).toDF(*astuple(names))


def apply_column_roles(
    bars: DataFrame, roles: BarRoles, *extra_cols: Column
) -> DataFrame:
    """Drop incomplete bars and rename the role columns to the names the operators expect."""
    price_cols = {
        "start_price": roles.price,
        "close_price": roles.close_price or roles.price,
        "min_price": roles.low,
        "max_price": roles.high,
    }
    other_cols = {
        "isin": roles.instrument,
        "trade_date": roles.date,
        "trade_time": roles.time,
        "traded_volume": roles.volume,
    }
    required = list(
        dict.fromkeys([*roles.required, *other_cols.values(), *price_cols.values()])
    )
    return filter_complete_bars(bars, required).select(
        *[named(source).alias(name) for name, source in other_cols.items()],
        *[
            named(source).cast("double").alias(name)
            for name, source in price_cols.items()
        ],
        *extra_cols,
    )


def with_previous_price(
    candles: DataFrame,
    partition_cols: Sequence[str] = ("isin",),
    order_col: str = "trade_date",
    basis: str = "opening",
) -> DataFrame:
    """Add ``previous_date`` and ``previous_price`` from the prior candle, regardless of gaps."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return candles.select(
        "*",
        F.lag(order_col).over(window).alias("previous_date"),
        F.lag(f"{basis}.price").over(window).alias("previous_price"),
    )


def report_measures(change: ChangeRule = ChangeRule()) -> list[Column]:
    """Return the six measure columns for candles that have ``previous_price``.

    The change is computed from unrounded prices.
    """
    percent = percent_change(
        f"{change.basis}.price", "previous_price", change.null_on_zero
    )
    return [
        round_cents("opening.price").alias(OPENING),
        round_cents("closing.price").alias(CLOSING),
        round_cents("low").alias(LOW),
        round_cents("high").alias(HIGH),
        F.col("volume").alias(VOLUME),
        round_cents(percent).alias(CHANGE),
    ]


def filter_from_date(report: DataFrame, first_date: date | str | None) -> DataFrame:
    """Drop lookback rows before ``first_date``. Call this only after computing the change."""
    return (
        report
        if first_date is None
        else report.filter(F.col("trade_date") >= str(first_date))
    )
