"""Strict parsing of date and time strings, and timezone-independent date arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def try_parse_date(column: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    column = as_column(column)
    return F.when(column.rlike(rf"^{_DATE_PATTERN}\z"), column.try_cast("date"))


def try_parse_date_prefix(column: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date and ignore the rest, returning null if it is invalid."""
    return try_parse_date(F.substring(column, 1, 10))


def as_date(column: ColumnOrName) -> Column:
    """Cast an already validated date string to a date."""
    return as_column(column).try_cast("date")


def try_parse_timestamp(column: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss``, or a date alone as midnight; otherwise return null."""
    column = as_column(column)
    matches_format = column.rlike(
        rf"^{_DATE_PATTERN}(?: {_TIME_PATTERN}:[0-5][0-9])?\z"
    )
    return F.when(matches_format, column.try_cast("timestamp_ntz"))


def is_valid_time(column: ColumnOrName) -> Column:
    """Check whether ``column`` is a strict ``HH:mm`` string from 00:00 to 23:59."""
    return as_column(column).rlike(rf"^{_TIME_PATTERN}\z")


def hour_of_day(time: ColumnOrName) -> Column:
    """Extract the hour from a valid ``HH:mm`` string."""
    return F.substring(time, 1, 2).try_cast("int")


def minute_of_day(time: ColumnOrName) -> Column:
    """Convert a valid ``HH:mm`` string to minutes since midnight."""
    return hour_of_day(time) * 60 + F.substring(time, 4, 2).try_cast("int")


def timestamp_at_minute(date_col: ColumnOrName, minute: ColumnOrName) -> Column:
    """Return the ``timestamp_ntz`` that is ``minute`` minutes after midnight on a valid date."""
    return as_date(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        mins=as_column(minute)
    )


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would bind the value to a time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed between two ``timestamp_ntz`` values, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, empty if ``start > end``."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def explode_periods(date_col: Column, *period_types: str) -> Column:
    """Explode a date into one ``period_type, period_start`` row per type (day, week or month).

    Weeks start on Monday.
    """
    periods = [
        F.struct(
            F.lit(period_type).alias("period_type"),
            (
                date_col if period_type == "day" else F.trunc(date_col, period_type)
            ).alias("period_start"),
        )
        for period_type in period_types
    ]
    return F.inline(F.array(*periods))
