"""Predict which bars are likely to be corrected, based on historical corrections.

Erroneous bars are price or volume outliers for their instrument and day. Each feature is encoded
as threshold indicators for a logistic regression. Spark counts the examples and corrections per
indicator combination in one pass; those few hundred counts are sufficient statistics for the fit.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.operators.bars import filter_valid_bars
from barmill.operators.joins import join_with_aggregate
from barmill.schema import BAR_KEY, DAY_KEY
from barmill.storage import materialize

logger = logging.getLogger(__name__)

# Each threshold becomes a binary indicator that is set when the feature exceeds it.
_FEATURE_THRESHOLDS = {
    "price_gap": (0.01, 0.02, 0.03, 0.045, 0.07, 0.15, 0.5),
    "price_score": (0.9, 1.3, 2.0, 3.0, 4.5),
    "volume_excess": (1.5, 2.0, 2.5, 3.0, 3.5, 4.0),
}
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 200
# Prevents a single tick from producing a large z-score on a day with nearly constant prices.
_STDDEV_FLOOR = 0.002


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Return one row per bar key with its valid bars' maximum deviations from the daily mean.

    ``price_gap`` is the absolute deviation in log price. ``price_score`` is the same in standard
    deviations, which distinguishes an erroneous bar from its neighbours. ``volume_excess`` is the
    log volume minus its daily mean.
    """
    log_bars = filter_valid_bars(bars).select(
        *BAR_KEY,
        F.log("start_price").alias("price"),
        F.log1p("traded_volume").alias("volume")
    )
    daily_stats = log_bars.groupBy(*DAY_KEY).agg(
        F.avg("price").alias("mean_price"),
        F.stddev_pop("price").alias("price_spread"),
        F.avg("volume").alias("mean_volume"),
        F.count("*").alias("bars"),
    )
    price_gap = F.abs(F.col("price") - F.col("mean_price"))
    return (
        join_with_aggregate(log_bars, materialize(daily_stats), DAY_KEY, "bars")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(price_gap).alias("price_gap"),
            F.max(price_gap / (F.col("price_spread") + _STDDEV_FLOOR)).alias(
                "price_score"
            ),
            F.max(F.col("volume") - F.col("mean_volume")).alias("volume_excess"),
        )
    )


def score_correction_risk(
    bars: DataFrame, corrections: DataFrame, train_through: date
) -> DataFrame:
    """Train on bar keys through ``train_through`` and score later ones with a ``risk`` from 0 to 1.

    The ``was_corrected`` label is returned for evaluation; later labels never leak into training.
    """
    corrected_keys = (
        corrections.select(*BAR_KEY).distinct().withColumn("was_corrected", F.lit(True))
    )
    examples = (
        compute_bar_features(bars)
        .join(corrected_keys, list(BAR_KEY), "left")
        .fillna(False)
    )
    is_training = F.col("trade_date") <= str(train_through)
    risk = _fit_risk_model(examples.filter(is_training))
    return examples.filter(~is_training).select(
        *BAR_KEY, "was_corrected", risk.alias("risk")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    indicators = [
        (F.col(name) > threshold).cast("int")
        for name, thresholds in _FEATURE_THRESHOLDS.items()
        for threshold in thresholds
    ]
    group_counts = examples.groupBy(*indicators).agg(
        F.count_if("was_corrected"), F.count("*")
    )
    groups = np.array(sorted(group_counts.collect()), float).reshape(
        -1, len(indicators) + 2
    )
    positives, totals = groups[:, -2], groups[:, -1]
    if not positives.any():
        return F.lit(0.0)
    features = np.column_stack([np.ones(len(groups)), groups[:, :-2]])
    intercept, *weights = _fit_logistic_regression(features, positives, totals).tolist()
    log_odds = sum(
        (indicator * weight for indicator, weight in zip(indicators, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with an L2 penalty, changing each weight by at most 1 per step."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        risk = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (totals * risk - positives) + _L2_PENALTY * weights
        hessian = (features.T * (totals * risk * (1 - risk))) @ features
        update = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= update / max(1.0, np.abs(update).max())
        if np.abs(update).max() < 1e-10:
            return weights
    logger.warning(
        "the risk weights have not converged after %d updates", _MAX_ITERATIONS
    )
    return weights
