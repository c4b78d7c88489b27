"""Price arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(as_column(value), F.lit(None))


def round_cents(value: ColumnOrName) -> Column:
    """Round to two decimals as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values such as
    0.545. Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(as_column(value) * 100.0) / 100.0 + 0.0


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, null_on_zero: bool = False
) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if it is undefined.

    A change from zero yields signed infinity, or null if ``null_on_zero`` is set.
    """
    current = as_column(current)
    previous = as_column(previous)
    change = F.try_divide(current - previous, previous) * 100.0
    if not null_on_zero:
        change = F.when(previous == 0, current * math.inf).otherwise(change)
    return nan_to_null(change)


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check that ``value`` is finite and positive. NaN fails, as Spark sorts it above infinity."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
