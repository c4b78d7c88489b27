"""Checks for missing, late and duplicate feed and file deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import (
    as_date,
    hour_of_day,
    is_valid_time,
    minute_of_day,
    seconds_between,
    try_parse_date,
)
from barmill.operators.bars import bar_time, is_complete
from barmill.operators.joins import lookup_join
from barmill.operators.quantiles import percentile_rank, select_values_at_ranks
from barmill.sources.buckets import filter_dated_objects
from barmill.sources.csv_objects import parse_bars
from barmill.storage import materialize

_SECONDS_PER_BAND = 600


def get_trading_hours(calendar: DataFrame) -> DataFrame:
    """Return ``calendar_date, first_hour, last_hour`` for each trading day with a valid session."""
    open_minute = minute_of_day("open_time")
    close_minute = minute_of_day("close_time")
    has_session = (
        is_valid_time("open_time")
        & is_valid_time("close_time")
        & (open_minute < close_minute)
    )
    return calendar.filter(F.col("is_trading_day") & has_session).select(
        "calendar_date",
        hour_of_day("open_time").alias("first_hour"),
        F.floor((close_minute - 1) / 60).cast("int").alias("last_hour"),
    )


def find_delivery_gaps(
    bars: DataFrame, calendar: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per feed and trading day with no bars for at least one trading hour.

    Each day's hours are encoded as an integer bitmask, so a feed's delivery history fits in one
    small map, which is compared with the trading schedule from ``start_date`` to ``end_date``.
    """
    day = F.when(
        F.col("trade_date").between(str(start_date), str(end_date)),
        try_parse_date("trade_date"),
    )
    hour_mask = F.when(
        is_valid_time("trade_time"), _bit_mask(hour_of_day("trade_time"))
    )
    deliveries = (
        bars.groupBy("feed_id", "trade_date")
        .agg(F.bit_or(hour_mask).alias("hours"))
        .groupBy("feed_id")
        .agg(
            F.collect_list(F.when(day.isNotNull(), F.struct(day, "hours"))).alias(
                "days"
            )
        )
        .select("feed_id", F.map_from_entries("days").alias("delivered"))
    )
    expected_mask = (
        _bit_mask(F.col("last_hour") + 1) - _bit_mask(F.col("first_hour"))
    ).alias("expected")
    schedule = (
        get_trading_hours(calendar)
        .filter(F.col("calendar_date").between(start_date, end_date))
        .agg(F.collect_list(F.struct("calendar_date", expected_mask)))
    )
    received_mask = F.coalesce(F.try_element_at("delivered", "calendar_date"), F.lit(0))
    missing_mask = F.col("expected").bitwiseAND(F.bitwise_not(received_mask))
    return (
        deliveries.withColumn("schedule", schedule.scalar())
        .select("feed_id", "delivered", F.inline("schedule"))
        .filter(missing_mask != 0)
        .select(
            "feed_id",
            "calendar_date",
            F.bit_count("expected").alias("expected_hours"),
            F.bit_count(missing_mask).alias("missing_hours"),
            F.bit_count(missing_mask.bitwiseAND(-missing_mask) - 1).alias(
                "first_missing_hour"
            ),
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), position)


def compute_delivery_lag_percentiles(
    bars: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact per-feed percentiles of the lag in seconds from bar time to arrival time."""
    lags = bars.filter(
        try_parse_date("trade_date").isNotNull() & is_valid_time("trade_time")
    ).select(
        "feed_id",
        seconds_between(bar_time(), "arrived_at").alias("lag"),
        (as_date("arrived_at") > as_date("trade_date")).alias("next_day_bars"),
    )
    ranks = {
        f"p{percentile}_seconds": percentile_rank(percentile)
        for percentile in percentiles
    }
    ranks["max_seconds"] = percentile_rank(100)
    bucket = F.floor(F.col("lag") / _SECONDS_PER_BAND)
    lag_stats = select_values_at_ranks(
        lags, ["feed_id"], "lag", bucket, ranks, flags=["next_day_bars"]
    )
    return lag_stats.select(
        "feed_id", F.col("group_size").alias("bars"), *ranks, "next_day_bars"
    )


def find_late_objects(objects: DataFrame, processed_dates: DataFrame) -> DataFrame:
    """Find objects that arrived after their date was last processed and count their complete bars.

    ``processed_dates`` holds ``source_date`` and ``last_processed_at`` for a single job. Only late
    objects are parsed.
    """
    last_processed = processed_dates.select(
        "source_date", F.col("last_processed_at").alias("processed_at")
    )
    late_objects = lookup_join(
        filter_dated_objects(objects), last_processed, ["source_date"]
    ).filter(F.col("modified_at") > F.col("processed_at"))
    metadata_cols = ("object_key", "source_date", "processed_at", "modified_at")
    records = parse_bars(late_objects, keep=metadata_cols, keep_empty=True)
    is_complete_bar = is_complete(records)
    return records.groupBy(*metadata_cols).agg(
        F.count_if(is_complete_bar).alias("missed_bars"),
        F.sum(F.when(is_complete_bar, F.col("traded_volume")).otherwise(0)).alias(
            "missed_volume"
        ),
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find byte-identical duplicates of earlier objects and count the complete bars they repeat.

    Objects are compared by content hash, and only duplicates are parsed. Duplicates without any
    complete bars are harmless and are excluded.
    """
    digests = materialize(
        objects.select("object_key", "modified_at", F.sha2("body", 256).alias("digest"))
    )
    original_key = F.min(F.struct("modified_at", "object_key"))["object_key"].alias(
        "original_key"
    )
    originals = digests.groupBy("digest").agg(
        original_key, F.count("*").alias("copies")
    )
    duplicates = (
        lookup_join(digests, originals.filter(F.col("copies") > 1), ["digest"])
        .filter(F.col("object_key") != F.col("original_key"))
        .select("object_key", "original_key")
    )
    metadata_cols = ("object_key", "original_key", "modified_at")
    records = parse_bars(
        lookup_join(objects, materialize(duplicates), ["object_key"]),
        keep=metadata_cols,
    )
    return (
        records.filter(is_complete(records))
        .groupBy(*metadata_cols)
        .agg(
            F.count("*").alias("doubled_bars"),
            F.sum("traded_volume").alias("doubled_volume"),
        )
    )
