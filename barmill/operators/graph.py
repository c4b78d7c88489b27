"""Root resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barmill.operators.joins import Join, choose_join, salted_join
from barmill.storage import materialize

# Broadcast joins need no shuffle, so each iteration performs several pointer jumps.
_BROADCAST_JUMPS = 4


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges to each node's root, the first node with no outgoing edge.

    ``edges`` has one row per node. Returns ``node``, ``root`` and ``hops``; the last two are null
    if the path leads into a cycle.

    Uses pointer jumping, which at least doubles the distance covered in each iteration. Every
    unresolved acyclic path has a node that the next iteration resolves, so an iteration with no
    progress proves that all remaining nodes lead into cycles.
    """
    is_resolved = F.col("ended")
    initial_state = {"hops": F.lit(1).cast("bigint"), "ended": F.lit(False)}
    paths, num_unresolved = _store(
        edges.select("node", "target").withColumns(initial_state), ~is_resolved
    )
    join = choose_join(paths)
    previous_unresolved = None
    while num_unresolved not in (0, previous_unresolved):
        previous_unresolved = num_unresolved
        paths, num_unresolved = _store(_extend_paths(paths, join), ~is_resolved)
    return paths.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("root"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``left, right`` edges with its component's smallest node.

    Returns ``node`` and ``component``. Each iteration links every node to its smallest neighbour,
    contracts the resulting trees to their roots and continues with the edges between trees.
    The number of nodes that still have an edge at least halves every two iterations.
    """
    nodes = edges.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    edges, num_edges = _normalize_edges(edges), None
    while num_edges != 0:
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("target")
        )
        roots = resolve_roots(parents).select("node", "root")
        join = choose_join(roots)
        labels = materialize(_replace_with_root(labels, "component", roots, join))
        for endpoint in ("left", "right"):
            edges = _replace_with_root(edges, endpoint, roots, join)
        edges, num_edges = _store(_normalize_edges(edges).distinct(), F.lit(True))
    return labels.select("node", "component")


def _store(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def _extend_paths(paths: DataFrame, join: Join) -> DataFrame:
    next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
    updated_columns = (
        "node",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        F.coalesce("next_ended", F.lit(True)).alias("ended"),
    )
    for _ in range(1 if join is salted_join else _BROADCAST_JUMPS):
        paths = join(paths, next_paths, ["target"], "left").select(*updated_columns)
    return paths


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )


def _replace_with_root(
    df: DataFrame, column: str, roots: DataFrame, join: Join
) -> DataFrame:
    joined_df = join(df, roots.toDF(column, "root"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")
