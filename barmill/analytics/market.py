"""Market-wide analytics: rankings, breadth, betas and index weights."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.dates import as_date
from barmill.functions.numbers import is_finite_positive
from barmill.operators.bars import filter_valid_bars, turnover
from barmill.operators.joins import lookup_join
from barmill.schema import CHANGE, CLOSING, DAY_KEY, VOLUME
from barmill.storage import materialize

UNKNOWN = "unknown"


def rank_top_movers(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top ``gainers``, ``losers`` and ``volume``, breaking ties by ascending ISIN.

    Spark applies the limit within each task before the shuffle, avoiding a full sort of each day.
    """
    change = F.col(CHANGE)
    volume = F.col(VOLUME)
    list_name = F.col("list_name")
    list_names = F.array(
        F.when(is_finite_positive(change), "gainers"),
        F.when(is_finite_positive(-change), "losers"),
        F.when(volume > 0, "volume"),
    )
    rank_window = Window.partitionBy("trade_date", list_name).orderBy(
        F.when(list_name == "volume", volume).desc(),
        F.when(list_name != "volume", F.abs(change)).desc(),
        "isin",
    )
    return (
        report.withColumn("list_name", F.explode(F.array_compact(list_names)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", list_name, "place", "isin", CLOSING, VOLUME, CHANGE)
    )


def compute_market_breadth(report: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up daily advancers, decliners and volume from security type to sector to market."""
    dimensions = ("sector", "security_type")
    enriched = report.join(
        instruments.select("isin", *dimensions), "isin", "left"
    ).fillna(UNKNOWN, dimensions)
    change = F.col(CHANGE)
    level = (
        F.when(F.grouping("sector") == 1, "market")
        .when(F.grouping("security_type") == 1, "sector")
        .otherwise("type")
    )
    metrics = {
        "instrument_count": F.count("*"),
        "advancers": F.count_if(change > 0),
        "decliners": F.count_if(change < 0),
        "unchanged": F.count_if(change == 0),
        "null_changes": F.count_if(change.isNull()),
        "total_volume": F.sum(VOLUME),
    }
    grouping_sets = [
        ("trade_date", *dimensions[:depth]) for depth in range(len(dimensions) + 1)
    ]
    return (
        enriched.groupingSets(grouping_sets, "trade_date", *dimensions)
        .agg(
            level.alias("group_level"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .fillna("all", dimensions)
        .select("trade_date", "group_level", *dimensions, *metrics)
    )


def compute_betas(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress each instrument's daily returns on the equal-weighted market return."""
    returns = materialize(returns.select(*DAY_KEY, "daily_return"))
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    y = F.col("daily_return")
    x = F.col("market_return")

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    return (
        lookup_join(returns, market_returns, ["trade_date"])
        .groupBy("isin")
        .agg(
            F.count("*").alias("return_days"),
            F.when(has_variance(x), F.regr_slope(y, x)).alias("beta"),
            F.when(has_variance(x), F.regr_intercept(y, x)).alias("alpha"),
            F.when(has_variance(x) & has_variance(y), F.regr_r2(y, x)).alias(
                "r_squared"
            ),
        )
        .filter(F.col("return_days") >= min_days)
    )


def compute_index_weights(
    bars: DataFrame, instruments: DataFrame, cap: float = 0.2
) -> DataFrame:
    """Weight each industry's constituents by monthly turnover, capping each weight at ``cap``.

    Each weight is ``min(cap, scale * turnover)``. If the top ``k`` constituents are capped, the
    rest share ``1 - k * cap``, and the correct scale is the maximum over all ``k``. Fewer than
    ``1 / cap`` constituents can be capped, so only their turnovers and the sum of the rest are
    needed, which avoids iteration and a full sort of the industry. Industries with too few
    constituents to satisfy the cap are equal-weighted.
    """
    index_key = ["industry_id", "month_start"]
    constituents = materialize(
        filter_valid_bars(bars)
        .groupBy("isin", F.trunc(as_date("trade_date"), "month").alias("month_start"))
        .agg(F.sum(turnover()).alias("turnover"))
        .filter(F.col("turnover") > 0)
        .join(instruments.select("isin", "industry_id").dropna(), "isin")
    )
    top_n = math.ceil(1 / cap)
    rank = F.row_number().over(
        Window.partitionBy(*index_key).orderBy(F.desc("turnover"), "isin")
    )
    top_ranked = constituents.select("isin", "month_start", rank.alias("place")).filter(
        f"place <= {top_n}"
    )
    is_top_n = F.col("place").isNotNull()
    turnover_col = F.col("turnover")
    totals = (
        constituents.join(top_ranked, ["isin", "month_start"], "left")
        .groupBy(*index_key)
        .agg(
            F.count("*").alias("members"),
            F.sort_array(
                F.collect_list(F.when(is_top_n, turnover_col)), asc=False
            ).alias("largest"),
            F.sum(F.when(is_top_n, 0.0).otherwise(turnover_col)).alias("rest"),
        )
    )
    candidate_scales = [
        F.try_divide(
            F.lit(1 - num_capped * cap),
            F.aggregate(
                F.slice("largest", num_capped + 1, top_n),
                "rest",
                lambda acc, x: acc + x,
            ),
        )
        for num_capped in range(top_n)
    ]
    scales = totals.select(
        *index_key, "members", F.array_max(F.array(*candidate_scales)).alias("scale")
    )
    weight = F.when(
        F.col("members") <= math.floor(1 / cap), 1 / F.col("members")
    ).otherwise(F.least(F.lit(cap), F.col("scale") * turnover_col))
    return lookup_join(constituents, materialize(scales), index_key).select(
        "isin", "month_start", "industry_id", "turnover", weight.alias("index_weight")
    )
