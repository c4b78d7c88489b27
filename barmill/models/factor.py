"""The principal factor (first singular vector) of all instruments' returns.

Uses block power iteration with Rayleigh-Ritz steps, so the days-by-days Gram matrix is never
materialized. Each pass multiplies it by a few trial vectors, with every task processing its own
sparse series, and refines the best approximation in the subspace spanned by the trials so far.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.errors import ModelError
from barmill.operators.joins import lookup_join

# More trial vectors converge in fewer passes. Long day axes use fewer to limit the values per pass.
_MAX_TRIALS, _VALUES_PER_PASS = 32, 2**21
_TOLERANCE = 1e-11


def compute_principal_factor(vectors: DataFrame, max_passes: int = 500) -> pa.Table:
    """Return the unit-norm principal factor as ``day, weight``, signed so loadings sum to >= 0.

    Raises :class:`ModelError` if it does not converge within ``max_passes``.
    """
    totals = (
        _explode_vectors(vectors)
        .groupBy("day")
        .agg(F.sum("value"))
        .toArrow()
        .sort_by("day")
    )
    day_axis, sums = (column.to_numpy() for column in totals.columns)
    if not len(day_axis):
        return pa.table({"day": day_axis, "weight": sums})

    block_size = min(max(_VALUES_PER_PASS // len(day_axis), 2), _MAX_TRIALS)
    basis = gram_products = np.zeros((len(day_axis), 0))
    trials = np.random.default_rng(0).standard_normal((len(day_axis), block_size))
    for _ in range(max_passes):
        trials = np.linalg.qr(np.hstack([basis, trials])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, trials])
        gram_products = np.hstack(
            [gram_products, _multiply_gram_matrix(vectors, day_axis, trials)]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        top_k = slice(-3 * block_size, None)
        basis = basis @ eigenvectors[:, top_k]
        gram_products = gram_products @ eigenvectors[:, top_k]
        trials = (gram_products - basis * eigenvalues[top_k])[:, : -block_size - 1 : -1]
        if np.linalg.norm(trials[:, 0]) <= _TOLERANCE * eigenvalues[-1]:
            factor = basis[:, -1]
            return pa.table(
                {"day": day_axis, "weight": -factor if sums @ factor < 0 else factor}
            )
    raise ModelError(f"the main factor has not settled after {max_passes} passes")


def compute_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute each instrument's principal factor loading (dot product) and explained share."""
    factor = vectors.sparkSession.createDataFrame(compute_principal_factor(vectors))
    value = F.col("value")
    loading = F.sum(value * F.col("weight"))
    return (
        lookup_join(_explode_vectors(vectors), factor, ["day"])
        .groupBy("isin")
        .agg(
            F.count("*").alias("return_days"),
            loading.alias("loading"),
            (loading**2 / F.sum(value * value)).alias("explained_share"),
        )
    )


def _explode_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "isin", F.inline(F.arrays_zip("days", "returns")).alias("day", "value")
    )


def _multiply_gram_matrix(
    vectors: DataFrame, day_axis: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ trials``, where ``X`` is the instruments-by-days matrix of returns."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(trials.shape)
        for batch in batches:
            day_indices = np.searchsorted(day_axis, np.concatenate(list(batch["days"])))
            values = np.concatenate(list(batch["returns"]))
            row_indices = np.arange(len(batch)).repeat(batch["days"].map(len))
            for trial, total in zip(trials.T, sums.T):
                dot_products = np.bincount(row_indices, values * trial[day_indices])
                total += np.bincount(
                    day_indices, values * dot_products[row_indices], len(day_axis)
                )
        flat_indices = np.flatnonzero(sums)
        yield pd.DataFrame({"cell": flat_indices, "value": sums.flat[flat_indices]})

    partial_sums = vectors.drop("isin").mapInPandas(
        compute_partial_sums, "cell bigint, value double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(flat_indices.to_numpy(), values.to_numpy(), trials.size).reshape(
        trials.shape
    )
