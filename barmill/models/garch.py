"""A GARCH(1, 1) volatility model for each instrument, with the long-run variance held fixed.

After a return ``r``, variance ``h`` becomes ``(1 - alpha - beta) * v + alpha * r**2 + beta * h``,
where ``v`` is the mean squared return. The likelihood of a short series can have several local
maxima, so a coarse grid search covers the feasible region and a fine one refines the best pair.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barmill.operators.series import pad_series, collect_return_series

# Grid values are in units of 0.01.
_MAX_PERSISTENCE = 99
_COARSE_STEP = 5
_INSTRUMENT_BATCH_SIZE = 256


def fit_garch(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit each instrument with at least ``min_days`` returns and forecast its next variance."""

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _INSTRUMENT_BATCH_SIZE):
                yield _fit_batch(batch.iloc[start : start + _INSTRUMENT_BATCH_SIZE])

    return (
        collect_return_series(returns, min_days)
        .select("isin", "returns")
        .mapInPandas(
            fit_batches,
            "isin string, return_days bigint, base_variance double, alpha double, beta double, "
            "log_likelihood double, next_variance double",
        )
    )


def _fit_batch(series: pd.DataFrame) -> pd.DataFrame:
    returns, observed_mask = pad_series(series["returns"])
    squared_returns = returns**2
    row_indices = np.arange(len(series))
    base_variance = squared_returns.sum(axis=1) / observed_mask.sum(axis=1)

    coarse_grid = _parameter_grid(range(0, _MAX_PERSISTENCE + 1, _COARSE_STEP))
    coarse_grid = coarse_grid[coarse_grid.sum(axis=1) <= _MAX_PERSISTENCE]
    log_likelihoods, _ = _evaluate_parameters(
        squared_returns, observed_mask, base_variance, coarse_grid[None] / 100
    )
    coarse_best = coarse_grid[log_likelihoods.argmax(axis=1), None]

    fine_grid = (
        coarse_best + _parameter_grid(range(1 - _COARSE_STEP, _COARSE_STEP))
    ) / 100
    is_feasible = (fine_grid.min(axis=2) >= 0) & (
        fine_grid.sum(axis=2) <= _MAX_PERSISTENCE / 100
    )
    fine_grid = np.where(is_feasible[..., None], fine_grid, coarse_best / 100)
    log_likelihoods, variances = _evaluate_parameters(
        squared_returns, observed_mask, base_variance, fine_grid
    )
    best_indices = log_likelihoods.argmax(axis=1)
    return pd.DataFrame(
        {
            "isin": series["isin"].to_numpy(),
            "return_days": observed_mask.sum(axis=1),
            "base_variance": base_variance,
            "alpha": fine_grid[row_indices, best_indices, 0],
            "beta": fine_grid[row_indices, best_indices, 1],
            "log_likelihood": log_likelihoods[row_indices, best_indices],
            "next_variance": variances[row_indices, best_indices],
        }
    )


def _parameter_grid(values: range) -> np.ndarray:
    return np.array([(alpha, beta) for alpha in values for beta in values])


def _evaluate_parameters(
    squared_returns: np.ndarray,
    observed_mask: np.ndarray,
    base_variance: np.ndarray,
    grid: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and next variance for each instrument and parameter pair."""
    alpha, beta = grid[..., 0], grid[..., 1]
    omega = (1 - alpha - beta) * base_variance[:, None]
    variance = np.broadcast_to(base_variance[:, None], omega.shape)
    loss = np.zeros(omega.shape)
    for squared_return, is_observed in zip(
        squared_returns.T[..., None], observed_mask.T[..., None]
    ):
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alpha * squared_return + beta * variance, variance
        )
    return -0.5 * loss, variance
