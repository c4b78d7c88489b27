"""Forward-filled closing prices, portfolio valuation and value at risk."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.operators.history import forward_fill, get_date_bounds
from barmill.operators.joins import lookup_join
from barmill.operators.series import by_day
from barmill.report.corporate import with_split_factor
from barmill.storage import materialize


def forward_fill_calendar(
    daily_candles: DataFrame, calendar: DataFrame, past_last_trade: bool = False
) -> DataFrame:
    """Forward-fill closing prices to one row per instrument and trading day.

    Rows start at the instrument's first trade and end at its last, unless ``past_last_trade`` is set.
    """
    trading_days = calendar.filter("is_trading_day").select("calendar_date")
    closes = daily_candles.select(
        "isin", as_date("trade_date").alias("price_date"), "close", "volume"
    )
    date_bounds = get_date_bounds(trading_days, "calendar_date")
    filled_closes = forward_fill(
        closes, ["isin"], "price_date", date_bounds, past_last_trade
    )
    is_filled = F.col("price_date") < F.col("calendar_date")
    return lookup_join(
        filled_closes, trading_days, ["calendar_date"], "left_semi"
    ).select(
        "isin",
        "calendar_date",
        "price_date",
        F.col("close").alias("closing_price"),
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )


def value_portfolios(
    holdings: DataFrame,
    daily_candles: DataFrame,
    calendar: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return lot counts and market value per portfolio and trading day in the inclusive date range.

    Lots are netted by portfolio, instrument and validity period, then joined to one price array per
    instrument. Dates are exploded only after that join, and each task partially aggregates its
    positions before the final shuffle.
    """
    trading_days = calendar.filter(
        F.col("is_trading_day") & F.col("calendar_date").between(start_date, end_date)
    )
    price_history = F.sort_array(
        F.collect_list(F.struct("calendar_date", "closing_price")), False
    )
    prices = (
        forward_fill_calendar(daily_candles, trading_days, past_last_trade=True)
        .groupBy("isin")
        .agg(price_history["closing_price"].alias("prices"))
    )
    positions = (
        holdings.dropna(subset=["isin", "units", "valid_from"])
        .groupBy("portfolio_id", "isin", "valid_from", "valid_to")
        .agg(F.sum("units").alias("units"), F.count("*").alias("lots"))
    )

    # Both arrays are sorted by date descending; a price array ends at the instrument's first price.
    schedule = trading_days.agg(
        F.sort_array(F.collect_list("calendar_date"), False)
    ).scalar()
    calendar_date = F.col("calendar_date")
    price = F.get("prices", "days_back")
    return (
        lookup_join(positions, materialize(prices), ["isin"], "left")
        .withColumn("schedule", schedule)
        .select("*", F.posexplode("schedule").alias("days_back", "calendar_date"))
        .filter(
            (F.col("valid_from") <= calendar_date)
            & F.coalesce(F.col("valid_to") > calendar_date, F.lit(True))
        )
        .groupBy("portfolio_id", calendar_date)
        .agg(
            F.sum("lots").alias("lots"),
            F.sum(F.when(price.isNull(), F.col("lots")).otherwise(0)).alias(
                "unpriced_lots"
            ),
            F.sum(F.col("units") * price).alias("market_value"),
        )
    )


def value_at_risk(
    holdings: DataFrame,
    daily_candles: DataFrame,
    corporate_actions: DataFrame,
    scenarios: DataFrame,
    as_of: date,
    tail_percent: int = 5,
) -> DataFrame:
    """Compute value at risk by historical simulation for the lots held on ``as_of``.

    Each ``calendar_date`` in ``scenarios`` supplies split-adjusted close-to-close returns; an
    instrument that did not trade that day has no return. ``value_at_risk`` is the minimum and
    ``expected_shortfall`` the mean of the worst ``tail_percent`` percent of a portfolio's losses.
    Only portfolios with at least one priced lot are returned.

    Each task partially aggregates its positions by scenario, so the list of losses collected per
    portfolio is bounded by the number of calendar dates.
    """
    scenario_count = scenarios.count()
    tail_size = math.ceil(scenario_count * tail_percent / 100)
    adjusted_close = F.try_divide("close", "split_factor")
    daily_returns = with_split_factor(daily_candles, corporate_actions).select(
        "isin",
        as_date("trade_date").alias("calendar_date"),
        "close",
        (F.try_divide(adjusted_close, F.lag(adjusted_close).over(by_day())) - 1).alias(
            "move"
        ),
    )
    scenario_dates = scenarios.select("calendar_date", F.lit(True).alias("is_replayed"))
    calendar_date = F.col("calendar_date")
    instruments = (
        lookup_join(daily_returns, scenario_dates, ["calendar_date"], "left")
        .groupBy("isin")
        .agg(
            F.max_by("close", F.when(calendar_date <= as_of, calendar_date)).alias(
                "price"
            ),
            F.collect_list(
                F.when(F.col("is_replayed"), F.struct(calendar_date, "move"))
            ).alias("moves"),
        )
    )
    is_held = (F.col("valid_from") <= as_of) & F.coalesce(
        F.col("valid_to") > as_of, F.lit(True)
    )
    positions = (
        holdings.dropna(subset=["isin", "units"])
        .filter(is_held)
        .groupBy("portfolio_id", "isin")
        .agg(
            F.sum(F.col("units").cast("double")).alias("units"),
            F.count("*").alias("lots"),
        )
        .transform(lookup_join, materialize(instruments), ["isin"], "left")
        .withColumn("value", F.col("units") * F.col("price"))
    )

    position_value = F.col("value")
    totals = positions.groupBy("portfolio_id").agg(
        F.sum(position_value).alias("market_value"),
        F.sum(F.when(position_value.isNull(), F.col("lots")).otherwise(0)).alias(
            "unpriced_lots"
        ),
    )
    losses = (
        positions.select("portfolio_id", position_value, F.inline("moves"))
        .groupBy("portfolio_id", calendar_date)
        .agg((0.0 - F.sum(position_value * F.col("move"))).alias("loss"))
        .groupBy("portfolio_id")
        .agg(F.collect_list("loss").alias("losses"))
    )
    scenario_losses = F.coalesce("losses", F.array())
    padded_losses = F.concat(
        scenario_losses,
        F.array_repeat(F.lit(0.0), scenario_count - F.size(scenario_losses)),
    )
    tail_losses = F.slice(F.sort_array(padded_losses, asc=False), 1, tail_size)
    expected_shortfall = F.try_divide(
        F.aggregate(tail_losses, F.lit(0.0), lambda acc, x: acc + x), F.lit(tail_size)
    )
    return (
        totals.filter(F.col("market_value").isNotNull())
        .join(losses, "portfolio_id", "left")
        .withColumns(
            {
                "value_at_risk": F.array_min(tail_losses),
                "expected_shortfall": expected_shortfall,
            }
        )
        .drop("losses")
    )
