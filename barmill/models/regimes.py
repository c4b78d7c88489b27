"""Calm and turbulent regime detection with a two-state hidden Markov model (HMM).

The daily features are absolute return, high-low range and volume, each expressed as a log ratio to
the instrument's median so that a single model fits both liquid and illiquid instruments. The daily
market mean is added to capture turbulence that an illiquid instrument's noise would hide. The model
is fitted by expectation maximisation (EM): each iteration runs the forward-backward algorithm on
the executors, and Spark sums a few dozen sufficient statistics.

Even pure noise can be split into two states. The turbulent regime must therefore be well separated
from the calm one and persistent, and it is kept only if it outperforms i.i.d. baseline models.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import clip
from barmill.operators.joins import lookup_join
from barmill.operators.series import by_day, collect_series, pad_series
from barmill.schema import DAY_KEY
from barmill.storage import materialize

logger = logging.getLogger(__name__)

OWN_FEATURES = ("move_score", "range_score", "volume_score")
FEATURES = (*OWN_FEATURES, "market_score")

# Offset that avoids log(0) on days with no price movement.
_CALM_MOVE_THRESHOLD = 0.002
_SCORE_LIMIT = 3.0
# Keeps a regime from collapsing onto one repeated value, such as a range of zero.
_MIN_VARIANCE = 0.2
# Turbulent returns and ranges must be at least 1.5x the calm ones; other features must not be lower.
_MIN_GAPS = np.log([1.5, 1.5, 1.0, 1.0])
# The expected regime duration is at least 40 days for calm and 5 days for turbulent.
_MAX_SWITCH_ODDS = (1 / 40, 1 / 5)
# Parameter count for the BIC penalty: four means, two transition probabilities, one start probability.
_EXTRA_PARAMETERS = 7
# Shrinks the market mean towards zero so that a handful of instruments cannot determine it.
_PRIOR_WEIGHT = 10
# Floating-point sums depend on row order, so round fitted values to keep them reproducible.
_FITTED_DIGITS = 8
_MOMENTS = ("weights", "sums", "squares")


@dataclass(frozen=True)
class RegimeModel:
    """Start and transition probabilities and Gaussian emission parameters by regime, calm first."""

    start: np.ndarray
    transition: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def smooth(
        self, scores: np.ndarray, mask: np.ndarray, noise: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the daily regime posteriors, expected transition counts and log likelihood.

        ``scores`` has shape (instruments, days, features), and ``mask`` is false for padding.
        ``noise`` scales the variances per instrument and feature.
        """
        variances = self.variances * (1.0 if noise is None else noise[:, None, None, :])
        distances = (scores[:, :, None, :] - self.means) ** 2 / variances
        density = (
            np.exp(-0.5 * (distances + np.log(2 * np.pi * variances)).sum(axis=3))
            + 1e-300
        )
        density[~mask] = 1.0

        forward = np.empty_like(density)
        scale = np.empty(mask.shape)
        prior = self.start
        for day in range(mask.shape[1]):
            joint = prior * density[:, day]
            scale[:, day] = joint.sum(axis=1)
            forward[:, day] = joint / scale[:, day, None]
            prior = forward[:, day] @ self.transition

        backward = np.ones_like(density)
        transition_counts = np.zeros((2, 2))
        for day in range(mask.shape[1] - 1, 0, -1):
            message = density[:, day] * backward[:, day] / scale[:, day, None]
            backward[:, day - 1] = message @ self.transition.T
            transition_counts += self.transition * (
                forward[mask[:, day], day - 1].T @ message[mask[:, day]]
            )
        return forward * backward, transition_counts, np.log(scale[mask]).sum()


def build_regime_features(daily_bars: DataFrame) -> DataFrame:
    """Materialize one row of daily feature arrays per instrument, with undefined scores set to 0."""
    close = F.col("close")
    abs_return = F.abs(F.log(close / F.lag(close).over(by_day())))
    log_range = F.abs(F.log(F.col("high") / F.col("low")))
    raw_features = (
        F.log(abs_return + _CALM_MOVE_THRESHOLD),
        F.log(log_range + _CALM_MOVE_THRESHOLD),
        F.log1p("volume"),
    )
    features_df = daily_bars.select(
        *DAY_KEY, *[value.alias(name) for value, name in zip(raw_features, FEATURES)]
    )

    isin_window = Window.partitionBy("isin")
    scores = {}
    for name in OWN_FEATURES:
        score = F.col(name) - F.median(name).over(isin_window)
        scores[name] = F.coalesce(clip(score, -_SCORE_LIMIT, _SCORE_LIMIT), F.lit(0.0))
    mean_score = sum(F.col(name) for name in OWN_FEATURES) / len(OWN_FEATURES)
    inverse_variance = F.count("*").over(isin_window) / (
        1 + F.sum(mean_score**2).over(isin_window)
    )
    scored_df = materialize(
        features_df.withColumns(scores).withColumn("weight", inverse_variance)
    )

    market_mean = F.sum(mean_score * F.col("weight")) / (
        F.sum("weight") + _PRIOR_WEIGHT
    )
    market_df = materialize(
        scored_df.groupBy("trade_date").agg(market_mean.alias("market_score"))
    )
    return materialize(
        collect_series(lookup_join(scored_df, market_df, ["trade_date"]), *FEATURES)
    )


def fit_regimes(
    series: DataFrame, max_passes: int = 30, min_gain: float = 1e-3
) -> RegimeModel:
    """Run EM from fixed initial values until the log likelihood gain per day is below ``min_gain``.

    Logs a warning if EM does not converge within ``max_passes``. If the data show no evidence of
    regimes, the returned model always stays in the calm state.
    """
    model = RegimeModel(
        start=np.array([0.9, 0.1]),
        transition=np.array([[0.98, 0.02], [0.15, 0.85]]),
        means=np.outer([0.0, 0.5], [1.0, 1.0, 1.0, 0.5]),
        variances=np.ones((2, len(FEATURES))),
    )
    stats = _compute_sufficient_stats(series, model)
    if not stats:
        return model
    num_days = stats["days"].sum()
    for _ in range(max_passes):
        model = _maximisation_step(stats)
        previous_log_likelihood = stats["likelihood"].sum()
        stats = _compute_sufficient_stats(series, model)
        if stats["likelihood"].sum() - previous_log_likelihood < min_gain * num_days:
            break
    else:
        logger.warning("the regimes have not converged after %d passes", max_passes)

    gain = stats["likelihood"].sum() - _baseline_log_likelihood(series, model, stats)
    if gain > _EXTRA_PARAMETERS / 2 * np.log(num_days):
        return model
    always_calm = np.array([1.0, 0.0])
    return replace(model, start=always_calm, transition=np.tile(always_calm, (2, 1)))


def _baseline_log_likelihood(
    series: DataFrame, model: RegimeModel, stats: dict[str, np.ndarray]
) -> float:
    """Return the higher log likelihood of a single Gaussian and an i.i.d. two-Gaussian mixture."""
    num_days = stats["days"].sum()
    total_weight, weighted_sum, sum_squares = (
        stats[name].reshape(2, -1).sum(axis=0) for name in _MOMENTS
    )
    variance = np.maximum(
        (sum_squares - weighted_sum**2 / total_weight) / num_days, _MIN_VARIANCE
    )
    means, variances = (
        np.tile(row, (2, 1)) for row in (weighted_sum / total_weight, variance)
    )
    single_gaussian = replace(model, means=means, variances=variances)
    mixture_weights = stats["days"] / num_days
    mixture = replace(
        model, start=mixture_weights, transition=np.tile(mixture_weights, (2, 1))
    )
    return max(
        _compute_sufficient_stats(series, baseline)["likelihood"].sum()
        for baseline in (single_gaussian, mixture)
    )


def _extract_features(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded scores, the mask of observed days and each instrument's noise variance.

    Noise is estimated from first differences, which a persistent regime barely affects. It
    down-weights illiquid instruments without changing the separation between the regime means.
    """
    matrices, masks = zip(*(pad_series(batch[name]) for name in FEATURES))
    scores = np.stack(matrices, axis=2)
    mask = masks[0]
    diffs = np.diff(scores, axis=1) * mask[:, 1:, None]
    noise = (1 + (diffs**2).sum(axis=1) / 2) / mask.sum(axis=1, keepdims=True)
    return scores, mask, noise


def _compute_sufficient_stats(
    series: DataFrame, model: RegimeModel
) -> dict[str, np.ndarray]:
    def compute_partial_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, mask, noise = _extract_features(batch)
            posteriors, transition_counts, log_likelihood = model.smooth(
                scores, mask, noise
            )
            weights = 1 / noise.repeat(mask.sum(axis=1), axis=0)
            stats = {
                "likelihood": log_likelihood,
                "starts": posteriors[:, 0].sum(axis=0),
                "moves": transition_counts,
                "days": posteriors[mask].sum(axis=0),
                "weights": posteriors[mask].T @ weights,
                "sums": posteriors[mask].T @ (weights * scores[mask]),
                "squares": posteriors[mask].T @ (weights * scores[mask] ** 2),
            }
            yield pd.DataFrame(
                [
                    (name, *cell)
                    for name, stat in stats.items()
                    for cell in enumerate(stat.flat)
                ],
                columns=["name", "cell", "value"],
            )

    partial_stats = series.select(*FEATURES).mapInPandas(
        compute_partial_stats, "name string, cell int, value double"
    )
    values_by_stat = defaultdict(list)
    for name, _, value in sorted(
        partial_stats.groupBy("name", "cell").sum("value").collect()
    ):
        values_by_stat[name].append(value)
    return {name: np.array(values) for name, values in values_by_stat.items()}


def _maximisation_step(stats: dict[str, np.ndarray]) -> RegimeModel:
    """Re-estimate the model parameters, using add-one smoothing to avoid zero probabilities."""
    weights, sums, sum_squares = (stats[name].reshape(2, -1) for name in _MOMENTS)
    means = sums / (weights + 1)
    means[1] = np.maximum(means[1], means[0] + _MIN_GAPS)
    scatter = (sum_squares - 2 * means * sums + weights * means**2).sum(axis=0)
    variances = np.maximum(scatter / stats["days"].sum(), _MIN_VARIANCE)
    start_counts = stats["starts"] + 1
    transition_counts = stats["moves"].reshape(2, 2) + 1
    p_to_turbulent, p_to_calm = np.minimum(
        1 - transition_counts.diagonal() / transition_counts.sum(axis=1),
        _MAX_SWITCH_ODDS,
    )
    transition = np.array(
        [[1 - p_to_turbulent, p_to_turbulent], [p_to_calm, 1 - p_to_calm]]
    )
    params = (
        start_counts / start_counts.sum(),
        transition,
        means,
        np.tile(variances, (2, 1)),
    )
    return RegimeModel(*(param.round(_FITTED_DIGITS) for param in params))


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the scores, ``regime`` and ``turbulent_probability`` for each instrument and day.

    Labels are retrospective: smoothing uses both earlier and later observations.
    """

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, mask, noise = _extract_features(batch)
            p_turbulent = model.smooth(scores, mask, noise)[0][mask, 1].round(
                _FITTED_DIGITS
            )
            yield pd.DataFrame(
                {
                    "isin": batch["isin"].to_numpy().repeat(mask.sum(axis=1)),
                    "trade_date": np.concatenate(list(batch["trade_date"])),
                    "regime": np.where(p_turbulent > 0.5, "turbulent", "calm"),
                    "turbulent_probability": p_turbulent,
                    **dict(zip(FEATURES, scores[mask].T)),
                }
            )

    return series.mapInPandas(
        label_batches,
        "isin string, trade_date string, regime string, turbulent_probability double, "
        + ", ".join(f"{name} double" for name in FEATURES),
    )
