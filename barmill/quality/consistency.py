"""Consistency checks across sources and across an instrument's trading days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.columns import all_of
from barmill.operators.bars import filter_complete_bars, filter_valid_bars
from barmill.operators.candles import build_candles
from barmill.operators.history import with_valid_to
from barmill.operators.series import by_day
from barmill.report.corporate import with_split_factor
from barmill.schema import DAY_KEY


def reconcile_closes(
    file_bars: DataFrame,
    feed_bars: DataFrame,
    start_date: date,
    end_date: date,
    tolerance: float = 0.01,
) -> DataFrame:
    """Reconcile daily closes from files and feeds; ``tolerance`` is relative to the feed close."""

    def get_daily_closes(bars: DataFrame, source: str) -> DataFrame:
        bars_in_range = filter_complete_bars(bars).filter(
            F.col("trade_date").between(str(start_date), str(end_date))
        )
        return build_candles(bars_in_range).select(
            *DAY_KEY,
            F.col("closing.price").alias(f"{source}_close"),
            F.col("volume").alias(f"{source}_volume"),
        )

    file_close = F.col("file_close")
    feed_close = F.col("feed_close")
    status = (
        F.when(feed_close.isNull(), "files_only")
        .when(file_close.isNull(), "feeds_only")
        .when(F.abs(file_close - feed_close) <= tolerance * F.abs(feed_close), "agree")
        .otherwise("differ")
    )
    joined = get_daily_closes(file_bars, "file").join(
        get_daily_closes(feed_bars, "feed"), list(DAY_KEY), "full"
    )
    return joined.select(
        *DAY_KEY,
        file_close,
        feed_close,
        "file_volume",
        "feed_volume",
        status.alias("status"),
    )


def build_ticker_history(bars: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each instrument's ticker.

    Each row covers consecutive traded days with the same ticker and is valid until the next change.
    The ticker for a day is taken from its last valid bar.
    """
    daily_tickers = (
        filter_valid_bars(bars)
        .groupBy(*DAY_KEY)
        .agg(F.max(F.struct("trade_time", "mnemonic"))["mnemonic"].alias("mnemonic"))
        .withColumn(
            "is_new", ~F.col("mnemonic").eqNullSafe(F.lag("mnemonic").over(by_day()))
        )
        .withColumn("run", F.count_if("is_new").over(by_day()))
    )
    ticker_periods = daily_tickers.groupBy("isin", "run", "mnemonic").agg(
        F.min("trade_date").alias("valid_from"), F.count("*").alias("days_seen")
    )
    return with_valid_to(ticker_periods, ["isin"], "valid_from").select(
        "isin", "valid_from", "valid_to", "mnemonic", "days_seen"
    )


def check_splits(
    daily_ohlcv: DataFrame, actions: DataFrame, factor: float = 1.2
) -> DataFrame:
    """Check announced splits against prices and detect unannounced level shifts.

    A day is a jump if its whole split-adjusted price range is more than ``factor`` times above or
    below that of the instrument's previous day, which a single bad bar among good ones cannot
    cause. A jump is a level shift if it also holds against the day before that and persists on the
    next day.

    ``status`` is ``confirmed`` for a split with no jump whose price move is closer to the split
    ratio than to 1, ``contradicted`` for a split with a level shift, and ``unannounced`` for a
    level shift without a split. Any other split is ``inconclusive``, as is a jump with too few
    surrounding days. Transient jumps are excluded.
    """
    split_factor = F.col("split_factor")
    low = F.try_divide("low", split_factor)
    high = F.try_divide("high", split_factor)

    def value_at(offset: int, value: Column) -> Column:
        return F.lead(value, offset).over(by_day())

    def jump_ratio(from_offset: int, to_offset: int) -> Column:
        """Return two days' price gap as a ratio: 1 within ``factor``, null if a day is missing."""
        rise = F.try_divide(value_at(to_offset, low), value_at(from_offset, high))
        fall = F.try_divide(value_at(to_offset, high), value_at(from_offset, low))
        return (
            F.when(rise > factor, rise)
            .when(fall * factor < 1, fall)
            .when(rise > 0, 1.0)
        )

    log_price = (F.log("open") + F.log("close")) / 2
    price_changes = with_split_factor(daily_ohlcv, actions).select(
        *DAY_KEY,
        value_at(-1, F.col("trade_date")).alias("previous_date"),
        F.try_divide(value_at(-1, split_factor), split_factor).alias("announced_ratio"),
        F.nullif(jump_ratio(-1, 0), F.lit(1.0)).alias("jump_ratio"),
        jump_ratio(-2, 0).alias("from_earlier"),
        jump_ratio(-1, 1).alias("to_later"),
        (value_at(-1, log_price) - log_price).alias("drop"),
    )
    is_announced = F.col("announced_ratio") != 1
    direction = F.signum(F.col("jump_ratio") - 1)
    is_level_shift = all_of(
        F.signum(F.col(name) - 1) == direction for name in ("from_earlier", "to_later")
    )
    matches_ratio = F.abs(F.col("drop") - F.log("announced_ratio")) < F.abs("drop")
    is_stable = F.coalesce(F.col("to_later") == 1, F.lit(True))
    status = (
        F.when(
            is_level_shift,
            F.when(is_announced, "contradicted").otherwise("unannounced"),
        )
        .when(
            is_announced & direction.isNull() & matches_ratio & is_stable, "confirmed"
        )
        .when(
            is_announced | (direction.isNotNull() & is_level_shift.isNull()),
            "inconclusive",
        )
    )
    classified = price_changes.withColumn("status", status).filter(
        F.col("status").isNotNull()
    )
    return classified.drop("from_earlier", "to_later", "drop")
