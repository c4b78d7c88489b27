"""Row-level bar validation and intraday price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import is_valid_time, try_parse_date
from barmill.operators.bars import has_valid_prices, is_complete, filter_valid_bars
from barmill.operators.joins import lookup_join, join_with_aggregate
from barmill.operators.quantiles import select_values_at_ranks
from barmill.schema import BAR_KEY, DAY_KEY
from barmill.sinks.files import read_files, write_files
from barmill.storage import materialize

# The median search uses log-price buckets that are 0.1% wide.
_BANDS_PER_LOG_PRICE = 1000


def with_rejection_reason(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a bar fails, or null. Values are not trimmed or repaired."""
    sessions = calendar.filter("is_trading_day").select(
        F.col("calendar_date").cast("string").alias("trade_date"),
        "is_trading_day",
        "open_time",
        "close_time",
    )
    trade_time = F.col("trade_time")
    out_of_range = (F.least("start_price", "end_price") < F.col("min_price")) | (
        F.greatest("start_price", "end_price") > F.col("max_price")
    )
    reason = (
        F.when(~is_complete(bars), "incomplete")
        .when(try_parse_date("trade_date").isNull(), "bad_date")
        .when(~is_valid_time(trade_time), "bad_time")
        .when(~has_valid_prices(), "bad_price")
        .when(F.col("traded_volume") < 0, "bad_volume")
        .when(out_of_range, "bad_range")
        .when(F.col("is_trading_day").isNull(), "closed_day")
        .when(
            (trade_time < F.col("open_time")) | (trade_time >= F.col("close_time")),
            "off_session",
        )
    )
    with_session = lookup_join(bars, sessions, ["trade_date"], "left")
    return with_session.select(*bars.columns, reason.alias("reason"))


def quarantine_rejected_bars(
    checked_bars: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write bars to Parquet partitioned by ``verdict``, and read back ``(accepted, rejected)``.

    ``{path}/verdict=accepted`` and ``{path}/verdict=rejected`` are written in one pass and commit.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    labeled_bars = checked_bars.withColumn("verdict", verdict)
    write_files(labeled_bars, path, "parquet", split_by="verdict")
    stored_bars = read_files(
        checked_bars.sparkSession, path, "parquet", labeled_bars.schema
    )
    accepted_bars = stored_bars.filter(F.col("verdict") == "accepted").drop(
        "verdict", "reason"
    )
    return accepted_bars, stored_bars.filter(F.col("verdict") == "rejected").drop(
        "verdict"
    )


def find_price_spikes(
    bars: DataFrame, ratio_bounds: tuple[float, float] = (0.95, 1.05), min_bars: int = 5
) -> DataFrame:
    """Find valid bars whose ratio of start price to exact daily median is outside ``ratio_bounds``.

    Days with fewer than ``min_bars`` bars are skipped.
    """
    prices = filter_valid_bars(bars).select(*BAR_KEY, "start_price")
    middle_prices = select_values_at_ranks(
        prices,
        DAY_KEY,
        "start_price",
        band=F.floor(F.log("start_price") * _BANDS_PER_LOG_PRICE),
        ranks={
            "lower": lambda n: F.floor((n + 1) / 2),
            "upper": lambda n: F.floor(n / 2) + 1,
        },
    )
    medians = middle_prices.filter(F.col("group_size") >= min_bars).select(
        *DAY_KEY,
        "group_size",
        ((F.col("lower") + F.col("upper")) / 2).alias("day_median")
    )
    ratio = F.try_divide("start_price", "day_median")
    return (
        join_with_aggregate(prices, materialize(medians), DAY_KEY, "group_size")
        .filter(~ratio.between(*ratio_bounds))
        .select(*prices.columns, "day_median", ratio.alias("price_ratio"))
    )
