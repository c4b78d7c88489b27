"""Cluster instruments into segments by their intraday trading activity."""

import logging
import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.dates import hour_of_day
from barmill.operators.bars import filter_valid_bars
from barmill.storage import cached, materialize

logger = logging.getLogger(__name__)

_HOURS = 24
_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 4


def build_hourly_profiles(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Return each instrument's hourly share of valid bars and its peak hour (earliest on ties)."""
    hourly_counts = (
        filter_valid_bars(bars)
        .groupBy("isin", hour_of_day("trade_time").alias("hour"))
        .count()
    )
    dense_counts = F.transform(
        F.sequence(F.lit(0), F.lit(_HOURS - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)),
    )
    return (
        hourly_counts.groupBy("isin")
        .agg(
            F.sum("count").alias("bars"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("bars") >= min_bars)
        .withColumn("counts", dense_counts)
        .select(
            "isin",
            "bars",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("bars")).alias("profile"),
        )
    )


def segment_profiles(
    profiles: DataFrame, num_segments: int = 4, seed: int = 1, max_passes: int = 100
) -> DataFrame:
    """Cluster profiles with k-means, capping ``num_segments`` at the number of distinct profiles.

    Segments are numbered by mean trading hour, with 0 the earliest. Logs a warning if k-means
    does not converge within ``max_passes``.
    """
    profiles = materialize(profiles).withColumn("features", array_to_vector("profile"))
    output_columns = ("isin", "bars", "peak_hour")
    num_profiles, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct(F.xxhash64("profile"))
    ).first()
    num_segments = min(num_segments, num_distinct)
    if num_segments < 2:
        return profiles.select(*output_columns, F.lit(0).alias("segment"))

    # Initialisation samples per partition, so partitioning must depend on the data, not the cluster.
    num_partitions = max(_MIN_TASKS, math.ceil(num_profiles / _PROFILES_PER_TASK))
    k_means = KMeans(
        k=num_segments, seed=seed, initSteps=num_segments, maxIter=max_passes, tol=1e-9
    )
    with cached(
        profiles.repartition(num_partitions, "isin").sortWithinPartitions("isin")
    ) as training_df:
        model = k_means.fit(training_df)
    if model.summary.numIter >= max_passes:
        logger.warning("the segments have not converged after %d passes", max_passes)

    mean_hours = np.array(model.clusterCenters()) @ np.arange(_HOURS)
    segment_ids = F.lit(mean_hours.argsort().argsort().tolist())
    return model.transform(profiles).select(
        *output_columns, segment_ids[F.col("prediction")].alias("segment")
    )
