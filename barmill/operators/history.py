"""Operators for versioned rows: deduplication, validity intervals and forward filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.columns import named
from barmill.functions.dates import date_range


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    The remaining columns break ties from left to right. ``extra_aggs`` are computed over all rows
    of the key. Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*map(named, (*order_by, *other_columns)))).alias(
        "_latest"
    )
    aggregated_df = df.groupBy(*keys).agg(latest_row, *extra_aggs)
    extra_columns = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select("*", "_latest.*").select(
        *map(named, (*df.columns, *extra_columns))
    )


def with_valid_to(
    history: DataFrame, keys: Sequence[str], valid_from: str
) -> DataFrame:
    """Add ``valid_to``: the ``valid_from`` of the key's next row, or null on its last row."""
    return history.withColumn(
        "valid_to",
        F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from)),
    )


def get_date_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the min and max date in ``column`` as literals, both null if there are no dates."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def forward_fill(
    history: DataFrame,
    keys: Sequence[str],
    valid_from: str,
    date_bounds: tuple[Column, Column],
    extend_last_row: bool = True,
) -> DataFrame:
    """Repeat each row for every ``calendar_date`` within ``date_bounds`` on which it is current.

    This turns an as-of join into an equi-join on key and day. ``history`` must have at most one
    row per key and day. A key's last row is filled through the end date, or covers only its own
    day if ``extend_last_row`` is false.
    """
    start_date, end_date = date_bounds
    last_valid_date = F.coalesce(
        F.date_sub("valid_to", 1), end_date if extend_last_row else F.col(valid_from)
    )
    dates = date_range(
        F.greatest(F.col(valid_from), start_date), F.least(last_valid_date, end_date)
    )
    intervals = with_valid_to(history, keys, valid_from)
    return intervals.withColumn("calendar_date", F.explode(dates)).drop("valid_to")
