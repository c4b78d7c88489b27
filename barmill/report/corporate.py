"""Reports adjusted for corporate actions: splits, dividends and identifier changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.functions.numbers import is_finite_positive
from barmill.operators.bars import filter_complete_bars
from barmill.operators.candles import build_candles, merge_candles
from barmill.operators.graph import resolve_roots
from barmill.operators.history import get_latest_rows, with_valid_to
from barmill.operators.series import by_day
from barmill.report.daily import filter_from_date, report_measures, with_previous_price
from barmill.schema import DAY_KEY


def get_latest_terms(actions: DataFrame, action_type: str, term_col: str) -> DataFrame:
    """Return the latest finite, positive ``term_col`` value per ``isin`` and ``ex_date``."""
    valid = actions.filter(
        (F.col("action_type") == action_type)
        & F.col("ex_date").isNotNull()
        & is_finite_positive(term_col)
    )
    return valid.groupBy("isin", "ex_date").agg(
        F.max_by(term_col, "action_id").alias(term_col)
    )


def with_split_factor(daily: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``split_factor``: the product of the instrument's later split ratios, or 1 if none."""
    splits = (
        get_latest_terms(actions, "split", "split_ratio")
        .groupBy("isin")
        .agg(
            F.sort_array(F.collect_list(F.struct("ex_date", "split_ratio"))).alias(
                "splits"
            )
        )
    )
    later_splits = F.filter(
        "splits", lambda split: split.ex_date > as_date("trade_date")
    )
    product = F.aggregate(
        later_splits, F.lit(1.0), lambda acc, split: acc * split.split_ratio
    )
    factor = F.coalesce(product, F.lit(1.0)).alias("split_factor")
    return daily.join(splits, "isin", "left").select(*daily.columns, factor)


def adjust_for_splits(daily: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each trading day's prices and volume for all later splits."""
    adjusted = with_split_factor(daily, actions).select(
        *DAY_KEY,
        "split_factor",
        F.try_divide("open", "split_factor").alias("adjusted_open"),
        F.try_divide("close", "split_factor").alias("adjusted_close"),
        (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
    )
    return adjusted.withColumn(
        "open_ratio",
        F.try_divide("adjusted_open", F.lag("adjusted_open").over(by_day())),
    )


def compute_dividend_yields(daily: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each dividend as a percentage of the last close before its ex-date, if any."""
    dividends = get_latest_terms(actions, "dividend", "cash_amount")
    closes = daily.select(
        F.col("isin").alias("priced_isin"),
        as_date("trade_date").alias("price_date"),
        F.col("close").alias("prior_close"),
    )
    is_prior = (
        (F.col("priced_isin") == F.col("isin"))
        & (F.col("price_date") < F.col("ex_date"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("ex_date")))
    )
    joined = dividends.join(
        with_valid_to(closes, ["priced_isin"], "price_date"), is_prior, "left"
    )
    yield_percent = (F.col("cash_amount") / F.col("prior_close") * 100).alias(
        "yield_percent"
    )
    return joined.select(
        "isin", "ex_date", "cash_amount", "price_date", "prior_close", yield_percent
    )


def compute_total_returns(daily: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute total returns by adjusting closes for splits and reinvested dividends.

    ``units_held`` starts at 1. Each day applies the actions since the instrument's previous trading
    day in ex-date order, splits first on ties, and reinvests the dividends at that day's close.
    ``adjusted_close`` is the position's value, scaled so that the last close is unchanged.
    """
    splits = get_latest_terms(actions, "split", "split_ratio").withColumn(
        "cash_amount", F.lit(0.0)
    )
    dividends = get_latest_terms(actions, "dividend", "cash_amount").withColumn(
        "split_ratio", F.lit(1.0)
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct("ex_date", "cash_amount", "split_ratio"))
    )
    events = (
        splits.unionByName(dividends).groupBy("isin").agg(sorted_events.alias("events"))
    )

    def make_position(units: Column, cash: Column) -> Column:
        return F.struct(units.alias("units"), cash.alias("cash"))

    def apply_action(acc: Column, action: Column) -> Column:
        return make_position(
            acc.units * action.split_ratio, acc.cash + acc.units * action.cash_amount
        )

    day, close = as_date("trade_date"), F.col("close")
    growth = F.aggregate(
        F.filter(
            "events", lambda e: (e.ex_date > F.col("day_before")) & (e.ex_date <= day)
        ),
        make_position(F.lit(1.0), F.lit(0.0)),
        apply_action,
        lambda acc: acc.units + acc.cash / close,
    )
    full_window = by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjusted = F.try_divide(
        close * F.col("units_held"), F.last("units_held").over(full_window)
    )
    return_ratio = F.try_divide(
        "adjusted_close", F.lag("adjusted_close").over(by_day())
    )
    return (
        daily.withColumn("day_before", F.lag(day).over(by_day()))
        .join(events, "isin", "left")
        .withColumn(
            "units_held", F.product(F.coalesce(growth, F.lit(1.0))).over(by_day())
        )
        .withColumn("adjusted_close", adjusted)
        .select(*DAY_KEY, close.alias("closing_price"), "units_held", "adjusted_close")
        .withColumn("return_ratio", return_ratio)
    )


def resolve_identifiers(actions: DataFrame) -> DataFrame:
    """Resolve each former ISIN to its current one, following the latest change at each hop.

    Chains can be any length. ``looped`` flags those that reach a cycle; ``current_isin`` is null
    for them.
    """
    changes = actions.filter(
        (F.col("action_type") == "isin_change")
        & F.col("ex_date").isNotNull()
        & F.col("new_isin").isNotNull()
    ).select(
        F.col("isin").alias("node"),
        F.col("new_isin").alias("target"),
        "ex_date",
        "action_id",
    )
    return resolve_roots(
        get_latest_rows(changes, ["node"], ["ex_date", "action_id"])
    ).select(
        F.col("node").alias("isin"),
        F.col("root").alias("current_isin"),
        F.col("hops").cast("int"),
        F.col("root").isNull().alias("looped"),
    )


def build_lineage_report(
    bars: DataFrame, lineage: DataFrame, first_date: date | None = None
) -> DataFrame:
    """Build the daily report with the bars of former ISINs merged under the current ISIN.

    ISINs are remapped after aggregating to daily candles, which avoids a bar-level join.
    """
    daily = build_candles(filter_complete_bars(bars)).join(lineage, "isin", "left")
    former_bar_count = F.when(
        F.col("current_isin").isNotNull(), F.col("bars")
    ).otherwise(0)
    merged = merge_candles(
        daily.withColumn("isin", F.coalesce("current_isin", "isin")),
        DAY_KEY,
        F.sum(former_bar_count).alias("former_bars"),
    )
    report = with_previous_price(merged).select(
        *DAY_KEY, *report_measures(), "former_bars"
    )
    return filter_from_date(report, first_date)
