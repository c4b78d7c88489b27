"""Tests for the shared operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from barmill.operators.graph import connected_components, resolve_roots
from barmill.operators.history import forward_fill, get_latest_rows
from barmill.operators.joins import lookup_join, salted_join, stream_lookup_join
from barmill.operators.quantiles import percentile_rank, select_values_at_ranks
from barmill.session import BROADCAST_LIMIT, session_settings
from tests.support import assert_rows, create_df, physical_plan

SHUFFLE_JOIN_CONF = {
    BROADCAST_LIMIT: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows duplicate one hot key and a quarter have null keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(4000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key int, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows(salted_join(skewed, lookup_df, ["key"], how), expected)


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(4000).withColumnRenamed("id", "key")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup_join(skewed, lookup_df, ["key"], "left")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4000 * 0.3


def test_salted_inner_join_handles_lookup_side_skew(spark, skewed):
    left_df = create_df(
        spark, "key bigint, n int", [(0, n) for n in range(3)] + [(5, 3)]
    )
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(left_df, skewed, ["key"])
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert_rows(joined_df, left_df.join(skewed, "key").collect())
        assert salted_join(skewed, skewed, ["key"]).count() == 2000 * 2000 + 1000
    assert max(row["count"] for row in partition_sizes) < 6000 * 0.5


@pytest.mark.parametrize("join", [lookup_join, stream_lookup_join])
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, join):
    small_df, large_df = (
        create_df(spark, "key bigint, text string", [(0, "x" * n)]) for n in (10, 2000)
    )
    with session_settings(spark, {BROADCAST_LIMIT: "1024"}):
        assert "_salt" not in physical_plan(join(skewed, small_df, ["key"]))
        salted_df = join(skewed, large_df, ["key"])
        assert "_salt" in physical_plan(salted_df) and salted_df.count() == 2000


def test_get_latest_rows_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "value int, key string, at int",
        [(9, "a", 1), (None, "a", 2), (1, "b", 1)],
    )
    latest_df = get_latest_rows(df, ["key"], ["at"], F.count("*").alias("copies"))
    assert_rows(latest_df, [(None, "a", 2, 2), (1, "b", 1, 1)])


def test_forward_fill_stays_within_date_range(spark):
    history_df = create_df(
        spark, "key int, since date", [(1, date(1900, 1, 1)), (1, date(2022, 1, 3))]
    )
    date_range = (F.lit(date(2022, 1, 2)), F.lit(date(2022, 1, 4)))
    for fill_to_end, expected_days in ((True, [3, 4]), (False, [3])):
        filled_df = forward_fill(history_df, ["key"], "since", date_range, fill_to_end)
        expected = [(1900, 2), *[(2022, day) for day in expected_days]]
        assert_rows(filled_df.select(F.year("since"), F.day("calendar_date")), expected)


@pytest.mark.parametrize("band_width", [1, 7, 10_000])
def test_percentiles_are_exact_for_any_band_width(spark, band_width):
    rng = random.Random(band_width)
    groups = {
        size: sorted(rng.randint(-30, 30) for _ in range(size))
        for size in (1, 2, 20, 500)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (0, 50, 95, 100)}
    band = F.floor(F.col("value") / band_width)

    df = create_df(spark, "key int, value int", rows)
    percentiles_df = select_values_at_ranks(df, ["key"], "value", band, ranks)

    def exact_percentile(values, percent):
        return next(
            v for n, v in enumerate(values, 1) if n * 100 >= percent * len(values)
        )

    assert_rows(
        percentiles_df,
        [
            (
                key,
                len(values),
                *[exact_percentile(values, percent) for percent in (0, 50, 95, 100)],
            )
            for key, values in groups.items()
        ],
    )


def test_resolve_roots_matches_sequential_traversal(spark):
    rng = random.Random(1)
    parents = {node: node + 1 for node in range(300)}
    parents |= {node: rng.randrange(1000, 1110) for node in range(1000, 1100)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001}

    def find_root(node):
        for hops in range(len(parents) + 1):
            if node not in parents:
                return node, hops
            node = parents[node]
        return None, None

    roots_df = resolve_roots(create_df(spark, "node int, target int", parents.items()))
    assert_rows(roots_df, [(node, *find_root(node)) for node in parents])


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        (200, 200),
        *[(leaf, 310) for leaf in range(300, 310)],
    ]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(30)]
    components = defaultdict(set)
    for left, right in edges:
        merged = components[left] | components[right] | {left, right}
        components.update(dict.fromkeys(merged, merged))

    components_df = connected_components(create_df(spark, "left int, right int", edges))
    assert_rows(
        components_df, [(node, min(nodes)) for node, nodes in components.items()]
    )


def test_graph_operators_handle_empty_input(spark):
    assert resolve_roots(create_df(spark, "node int, target int", [])).isEmpty()
    assert connected_components(create_df(spark, "left int, right int", [])).isEmpty()
