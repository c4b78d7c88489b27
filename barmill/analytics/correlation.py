"""Pairwise return correlations and correlation-based clustering within industries.

To avoid a self-join of daily returns, each industry is hashed into blocks of bounded size. Each
pair of blocks (a tile) is correlated in one task with a few matrix multiplications, so the work
stays distributed under heavy skew, such as one industry holding a third of the market.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barmill.operators.graph import connected_components
from barmill.operators.joins import lookup_join
from barmill.operators.series import align_series, build_day_axis, collect_return_series
from barmill.storage import materialize

# Below this ratio of variance to mean square, catastrophic cancellation makes results unreliable.
_CANCELLATION_THRESHOLD = 1e-6


def correlate_within_industries(
    returns: DataFrame,
    instruments: DataFrame,
    min_correlation: float | None = None,
    min_days: int = 20,
    block_size: int = 512,
) -> DataFrame:
    """Compute Pearson correlations for same-industry pairs with at least ``min_days`` common days.

    The correlation is null if either series is constant. Without ``min_correlation`` the output is
    quadratic in industry size; with it, pairs below the threshold are filtered out in each task.
    """

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        isins, pairs = _correlate_tile(tile, min_days, min_correlation)
        return pairs.assign(
            industry_id=tile["industry_id"].iloc[0],
            isin_a=isins[pairs["isin_a"]],
            isin_b=isins[pairs["isin_b"]],
        )

    return _group_by_block_pair(
        returns, instruments, min_days, block_size
    ).applyInPandas(
        correlate,
        "industry_id bigint, isin_a string, isin_b string, common_days bigint, correlation double",
    )


def cluster_within_industries(
    returns: DataFrame,
    instruments: DataFrame,
    min_correlation: float = 0.6,
    min_days: int = 20,
    block_size: int = 512,
) -> DataFrame:
    """Cluster instruments into the connected components of their correlation graph.

    An edge is a pair whose correlation is at least ``min_correlation``. ``cluster_isin`` is the
    cluster's minimum ISIN, and ``links`` is the instrument's degree. To avoid shuffling all pairs,
    each tile emits one row per connected instrument with the minimum ISIN of its local component.
    """

    def build_local_edges(tile: pd.DataFrame) -> pd.DataFrame:
        isins, pairs = _correlate_tile(tile, min_days, min_correlation)
        endpoints = pairs[["isin_a", "isin_b"]].to_numpy()
        local_degrees = np.bincount(endpoints.ravel(), minlength=len(isins))
        roots = isins[_connected_components(endpoints, len(isins))]
        return pd.DataFrame({"left": roots, "right": isins, "links": local_degrees})[
            local_degrees > 0
        ]

    tiles = _group_by_block_pair(returns, instruments, min_days, block_size)
    edges = materialize(
        tiles.applyInPandas(
            build_local_edges, "left string, right string, links bigint"
        )
    )
    clusters = connected_components(edges).toDF("isin", "cluster_isin")
    sizes = clusters.groupBy("cluster_isin").agg(F.count("*").alias("cluster_size"))
    degrees = edges.groupBy(F.col("right").alias("isin")).agg(
        F.sum("links").alias("links")
    )
    return (
        lookup_join(clusters, sizes, ["cluster_isin"])
        .join(degrees, "isin")
        .select("isin", "cluster_isin", "cluster_size", "links")
    )


def _group_by_block_pair(
    returns: DataFrame, instruments: DataFrame, min_days: int, block_size: int
) -> GroupedData:
    """Group return series by industry and unordered block pair, including self-pairs."""
    series = collect_return_series(returns, min_days, moving_only=False)
    members = materialize(
        series.join(instruments.select("isin", "industry_id").dropna(), "isin")
    )
    blocks = members.groupBy("industry_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(members, blocks, ["industry_id"])
        .withColumn("block", F.pmod(F.xxhash64("isin"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile_row", F.least("block", "partner"))
        .withColumn("tile_column", F.greatest("block", "partner"))
        .groupBy("industry_id", "tile_row", "tile_column")
    )


def _correlate_tile(
    tile: pd.DataFrame, min_days: int, min_correlation: float | None
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return a tile's sorted ISINs and its pairwise correlations, keyed by ISIN index."""
    tile = tile.sort_values("isin")
    matrix = align_series(
        tile["days"], tile["returns"], build_day_axis(tile["days"]), fill=np.nan
    )
    rows = np.flatnonzero(tile["block"] == tile["tile_row"])
    columns = np.flatnonzero(tile["block"] == tile["tile_column"])
    common_days, correlation = pairwise_pearson(matrix[rows], matrix[columns], min_days)

    mask = common_days >= min_days
    if min_correlation is not None:
        mask &= correlation >= min_correlation
    if np.array_equal(rows, columns):
        mask = np.triu(mask, 1)
    row_idx, col_idx = np.nonzero(mask)
    pairs = {
        "isin_a": np.minimum(rows[row_idx], columns[col_idx]),
        "isin_b": np.maximum(rows[row_idx], columns[col_idx]),
        "common_days": common_days[mask].astype(np.int64),
        "correlation": correlation[mask],
    }
    return tile["isin"].to_numpy(), pd.DataFrame(pairs)


def _connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[edges[:, 0]] != labels[edges[:, 1]]).any():
        np.minimum.at(labels, edges, labels[edges[:, ::-1]])
        labels = labels[labels]
    return labels


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-day counts and correlations between all rows of ``left`` and ``right``.

    NaN denotes a missing value in the input and an undefined correlation in the output.
    """
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    counts = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_ss_x = sum_sq_x - sum_x**2 / counts
        centered_ss_y = sum_sq_y - sum_y**2 / counts
        correlation = (x @ y.T - sum_x * sum_y / counts) / np.sqrt(
            centered_ss_x * centered_ss_y
        )

    is_unstable = (centered_ss_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        centered_ss_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row, column in np.argwhere(is_unstable & (counts >= min_days)):
        pair = np.stack([left[row], right[column]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        both_vary = np.ptp(pair, axis=1).all()
        correlation[row, column] = np.corrcoef(pair)[0, 1] if both_vary else np.nan
    return counts, np.clip(correlation, -1, 1)
