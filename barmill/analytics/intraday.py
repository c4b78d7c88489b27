"""Intraday price and volume statistics.

Valid bars are pre-aggregated by minute or time slot, so no window partition exceeds 1,440 rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import minute_of_day
from barmill.operators.bars import filter_valid_bars, turnover
from barmill.schema import DAY_KEY


def compute_vwap_twap(bars: DataFrame) -> DataFrame:
    """Compute volume, turnover, VWAP and TWAP per instrument and day, using bar start prices.

    TWAP weights each minute's mean price by the minutes until the next traded minute. The last
    minute has a weight of 1.
    """
    minute_bars = (
        filter_valid_bars(bars)
        .groupBy(*DAY_KEY, minute_of_day("trade_time").alias("minute"))
        .agg(
            F.avg("start_price").alias("price"),
            F.sum("traded_volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
        )
    )
    next_minute = F.lead("minute").over(Window.partitionBy(*DAY_KEY).orderBy("minute"))
    return (
        minute_bars.withColumn(
            "weight", F.coalesce(next_minute - F.col("minute"), F.lit(1))
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
            F.try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            (F.sum(F.col("price") * F.col("weight")) / F.sum("weight")).alias("twap"),
        )
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily realized volatility and the max absolute log return between traded minutes."""
    minute_bars = (
        filter_valid_bars(bars)
        .groupBy(*DAY_KEY, minute_of_day("trade_time").alias("minute"))
        .agg(F.max("start_price").alias("price"))
    )
    prev_price = F.lag("price").over(Window.partitionBy(*DAY_KEY).orderBy("minute"))
    log_return = F.col("move")
    return (
        minute_bars.withColumn("move", F.log(F.col("price") / prev_price))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("minutes_traded"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each instrument's volume distribution by intraday time slot, across all days."""
    minute = minute_of_day("trade_time")
    slot_start = F.col("start")
    slot_volumes = (
        filter_valid_bars(bars)
        .groupBy("isin", (minute - minute % slot_minutes).alias("start"))
        .agg(
            F.sum("traded_volume").alias("volume"),
            F.count_distinct("trade_date").alias("days_active"),
        )
    )
    instrument_window = Window.partitionBy("isin")
    total_volume = F.sum("volume").over(instrument_window)
    cumulative_volume = F.sum("volume").over(instrument_window.orderBy(slot_start))
    return slot_volumes.select(
        "isin",
        F.format_string("%02d:%02d", F.floor(slot_start / 60), slot_start % 60).alias(
            "slot"
        ),
        "volume",
        "days_active",
        F.try_divide("volume", total_volume).alias("volume_share"),
        F.try_divide(cumulative_volume, total_volume).alias("cumulative_share"),
    )
