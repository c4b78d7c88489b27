"""Market-wide linear models that forecast daily range and volume from each instrument's history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import clip
from barmill.operators.series import by_day
from barmill.schema import DAY_KEY
from barmill.storage import materialize

# Features are treated as collinear if their correlation matrix has a singular value below this
# fraction of the largest.
_RANK_TOLERANCE = 1e-10
# Floating-point sums depend on row order, so round the coefficients to keep them deterministic.
_FITTED_DIGITS = 12


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit. If it is not ``unique``, it is the minimum-norm solution."""

    intercept: float
    weights: Mapping[str, float]
    unique: bool

    def predict(self) -> Column:
        """Return the prediction as an expression over the model's feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares from means and covariances aggregated in one Spark pass."""
    columns = [*features, label]
    means, covariances = examples.agg(
        F.array(*[F.avg(name) for name in columns]),
        F.array(*[F.covar_pop(row, column) for row in features for column in columns]),
    ).first()
    if means[0] is None:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), unique=False)

    means = np.array(means)
    moments = np.reshape(covariances, (len(features), len(columns)))
    stddevs = np.sqrt(moments.diagonal())
    scale = np.where(stddevs > _RANK_TOLERANCE * np.abs(means[:-1]), stddevs, np.inf)
    solution, _, rank, _ = np.linalg.lstsq(
        moments[:, :-1] / np.outer(scale, scale),
        moments[:, -1] / scale,
        rcond=_RANK_TOLERANCE,
    )
    weights = (solution / scale).round(_FITTED_DIGITS)
    return LinearModel(
        intercept=float((means[-1] - weights @ means[:-1]).round(_FITTED_DIGITS)),
        weights=dict(zip(features, weights.tolist())),
        unique=bool(rank == len(features)),
    )


def forecast_ranges(
    daily_bars: DataFrame, train_through: date, max_log_range: float = 0.2
) -> DataFrame:
    """Forecast the log high-low range for each day after ``train_through``.

    The features are the previous range and the mean of the previous five. ``forecast`` is null if
    the training data has no unique least-squares solution.
    """
    trailing_window = by_day().rowsBetween(-5, -1)
    log_range = clip(F.log(F.col("high") / F.col("low")), 0.0, max_log_range)
    examples = materialize(
        daily_bars.select(*DAY_KEY, log_range.alias("log_range"))
        .withColumn("last", F.lag("log_range").over(by_day()))
        .withColumn("mean_of_five", F.avg("log_range").over(trailing_window))
        .withColumn("earlier_days", F.count("*").over(trailing_window))
        .filter(F.col("earlier_days") == 5)
    )
    is_training = F.col("trade_date") <= str(train_through)
    model = fit_least_squares(
        examples.filter(is_training), ["last", "mean_of_five"], "log_range"
    )
    forecast = model.predict() if model.unique else F.lit(None).cast("double")
    return examples.filter(~is_training).select(
        *DAY_KEY, "log_range", forecast.alias("forecast")
    )


def forecast_volumes(daily_bars: DataFrame, train_through: date) -> DataFrame:
    """Forecast the log volume for each day after ``train_through`` from the instrument's history.

    The baseline is the instrument's expanding mean. The model learns how much of the previous
    day's, week's and month's deviation from that mean persists, which is similar for illiquid and
    liquid instruments.
    """

    def compute_trailing_mean(start: int) -> Column:
        return F.avg("log_volume").over(by_day().rowsBetween(start, -1))

    level = compute_trailing_mean(Window.unboundedPreceding)
    features = {
        f"last_{span}": compute_trailing_mean(-span) - level for span in (1, 5, 20)
    }
    examples = materialize(
        daily_bars.select(*DAY_KEY, F.log1p("volume").alias("log_volume"))
        .withColumns(
            {
                "previous_log_volume": F.lag("log_volume").over(by_day()),
                "level": level,
                "departure": F.col("log_volume") - level,
                **features,
            }
        )
        .filter(F.col("level").isNotNull())
    )
    is_training = F.col("trade_date") <= str(train_through)
    model = fit_least_squares(examples.filter(is_training), list(features), "departure")
    forecast = (F.col("level") + model.predict()).alias("forecast")
    return examples.filter(~is_training).select(
        *DAY_KEY, "log_volume", "previous_log_volume", forecast
    )
