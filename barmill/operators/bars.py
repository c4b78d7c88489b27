"""Two levels of validation for minute bars.

A bar is *complete* if none of its nine values is null or NaN; the daily report requires only this.
It is *valid* if it also has a valid date and time, finite positive prices and a non-negative
volume; analytics and models use valid bars.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.errors import MissingColumnError
from barmill.functions.columns import all_of, quote_identifier
from barmill.functions.dates import (
    timestamp_at_minute,
    is_valid_time,
    minute_of_day,
    try_parse_date,
)
from barmill.functions.numbers import is_finite_positive
from barmill.schema import BAR_COLUMNS, PRICE_COLUMNS


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnError` if ``df`` lacks any of ``columns`` (case-sensitive)."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnError(
            f"missing columns {missing}; the input has {df.columns}"
        )


def is_complete(df: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> Column:
    """Return true for rows with no null or NaN in ``columns``."""
    require_columns(df, columns)
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    null_checks = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    nan_checks = [
        f"NOT isnan({quote_identifier(name)})"
        for name in columns
        if name in float_columns
    ]
    return F.expr(" AND ".join(null_checks + nan_checks))


def filter_complete_bars(
    bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Drop the rows with a null or NaN in ``columns``."""
    return bars.filter(is_complete(bars, columns))


def has_valid_prices() -> Column:
    """Return true if all four prices of a bar are finite and positive."""
    return all_of(is_finite_positive(name) for name in PRICE_COLUMNS)


def is_valid_bar() -> Column:
    """Return true for valid bars, and false or null otherwise."""
    return (
        F.col("isin").isNotNull()
        & F.col("mnemonic").isNotNull()
        & (F.col("traded_volume") >= 0)
        & has_valid_prices()
        & is_valid_time("trade_time")
        & try_parse_date("trade_date").isNotNull()
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep the valid bars, without deduplicating them."""
    require_columns(bars, BAR_COLUMNS)
    return bars.filter(is_valid_bar())


def bar_time() -> Column:
    """Return a bar's start as a timestamp without time zone. Requires a valid date and time."""
    return timestamp_at_minute("trade_date", minute_of_day("trade_time"))


def turnover() -> Column:
    """Return a bar's start price times its volume, in the bar's own currency."""
    return F.col("start_price") * F.col("traded_volume")
