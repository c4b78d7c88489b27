"""Instruments as sparse vectors of daily returns."""

from pyspark.sql import DataFrame

from barmill.operators.series import collect_return_series
from barmill.storage import materialize


def build_return_vectors(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Materialize ``isin, days, returns`` for instruments with at least ``min_days`` returns.

    All-zero series are excluded. Missing days are implicit zeros, so the date range is not limited.
    """
    return materialize(collect_return_series(returns, min_days))
