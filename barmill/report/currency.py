"""The daily report with foreign-currency prices converted to euros."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.functions.numbers import is_finite_positive
from barmill.operators.bars import filter_valid_bars
from barmill.operators.candles import build_candles, merge_candles
from barmill.operators.history import forward_fill, get_date_bounds, get_latest_rows
from barmill.operators.joins import lookup_join
from barmill.schema import CLOSING, DAY_KEY, HIGH, LOW, OPENING, VOLUME


def with_euro_rate(df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate``: the latest valid rate for ``currency`` on or before ``trade_date``, or null.

    If a day has multiple rates, the most recently published one is used. The EUR rate is always 1.
    """
    valid_rates = fx_rates.filter(is_finite_positive("eur_per_unit"))
    min_date, max_date = get_date_bounds(valid_rates, "rate_date")
    latest_rates = get_latest_rows(
        valid_rates, ["currency", "rate_date"], ["published_at"]
    )
    daily_rates = forward_fill(
        latest_rates, ["currency"], "rate_date", (min_date, max_date)
    )
    join_keys = ["currency", "calendar_date"]
    keyed = df.withColumn("calendar_date", F.least(as_date("trade_date"), max_date))
    rate = F.when(F.col("currency") == "EUR", 1.0).otherwise(F.col("eur_per_unit"))
    joined = lookup_join(
        keyed, daily_rates.select(*join_keys, "eur_per_unit"), join_keys, "left"
    )
    return joined.select(*df.columns, rate.alias("rate"))


def build_euro_report(bars: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute unrounded daily prices in euros. Bars without a rate contribute volume but no price.

    A positive rate preserves price ordering, so it is applied to one candle per instrument, day and
    currency instead of to every bar.
    """
    candles = with_euro_rate(
        build_candles(filter_valid_bars(bars), [*DAY_KEY, "currency"]), fx_rates
    )
    rate = F.col("rate")
    ticks = {
        name: F.when(
            rate.isNotNull(), F.col(name).withField("price", F.col(name).price * rate)
        )
        for name in ("opening", "closing")
    }
    converted = candles.withColumns(
        ticks | {name: F.col(name) * rate for name in ("low", "high")}
    )
    unconverted_count = F.sum(F.when(rate.isNull(), F.col("bars")).otherwise(0))
    return merge_candles(
        converted, DAY_KEY, unconverted_count.alias("unconverted_bars")
    ).select(
        *DAY_KEY,
        F.col("opening.price").alias(OPENING),
        F.col("closing.price").alias(CLOSING),
        F.col("low").alias(LOW),
        F.col("high").alias(HIGH),
        F.col("volume").alias(VOLUME),
        "unconverted_bars",
    )
