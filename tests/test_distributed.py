"""Test the skew-resistant primitives against pure-Python references and standard joins."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_multiset, collect_by_key
from tillbook.distributed.actions import run_concurrently
from tillbook.distributed.graphs import connected_components, find_tree_roots
from tillbook.distributed.joins import fits_broadcast, lookup_join
from tillbook.distributed.latest import get_latest_by_key
from tillbook.distributed.ordered import with_running_aggregates


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 997 END AS key"
    return spark.range(num_rows).selectExpr("id", key_expr)


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 6_000)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, "key", spread_by="id", how=how)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, as_if_large, fixed_partitions
):
    df = make_skewed_df(spark, 60_000)
    lookup_df = spark.range(997).selectExpr("id AS key")
    assert max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(lookup_join(df, lookup_df, "key", spread_by="id"))
        < 1 / 5
    )


@pytest.mark.parametrize(
    ("limit", "fits"), [("-1", False), ("7k", False), ("8KB", True)]
)
def test_fits_broadcast_respects_session_threshold(spark, as_if_large, limit, fits):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(spark.range(1_000)) == fits


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_partitioned_running_aggregates_match_reference(spark, as_if_large, group_by):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", 'q"é', "", None]
    rows = [
        (rng.choice(keys), f"{n}", rng.randint(-9, 9), rng.choice([None, None, n % 71]))
        for n in range(900)
    ]
    result_df = with_running_aggregates(
        make_df(spark, rows, "key", "id", "amount", "mark"),
        group_by,
        ["id"],
        sums={"through": F.col("amount")},
        maxima={"highest": F.col("mark")},
        previous={"before": F.col("mark")},
    )
    expected, state = {}, {}
    for key, row_id, amount, mark in sorted(rows, key=lambda row: row[1]):
        group = key if group_by else None
        running_sum, running_max, previous_mark = state.get(group, (0, None, None))
        running_max = max(
            (m for m in (running_max, mark) if m is not None), default=None
        )
        expected[row_id] = (running_sum + amount, running_max, previous_mark)
        state[group] = (running_sum + amount, running_max, mark)
    assert collect_by_key(result_df, "id", "through", "highest", "before") == expected


def test_running_aggregates_spread_hot_key_across_partitions(
    spark, as_if_large, fixed_partitions
):
    numbered_df = with_running_aggregates(
        make_skewed_df(spark, 60_000), ["key"], ["id"], sums={"nth": F.lit(1)}
    )
    assert max_partition_fraction(numbered_df.filter("nth > 0")) < 1 / 4


def test_latest_by_key_treats_null_version_as_oldest(spark):
    rows = [
        ("a", None, "start"),
        ("b", None, "start"),
        ("b", 1, "edit"),
        ("b", 1, "edit"),
    ]
    latest_df = get_latest_by_key(
        make_df(spark, rows, "key", "version", "value"), ["key"], ["version"]
    )
    assert collect_by_key(latest_df, "key", "value") == {"a": "start", "b": "edit"}


def test_finds_roots_of_deep_and_wide_trees(spark):
    rng = random.Random(2)
    parents = {n: n - 1 for n in range(1, 70)}
    parents |= {n: rng.choice([100, rng.randrange(100, n)]) for n in range(101, 300)}

    def find_root_and_depth(node, depth=0):
        return (
            find_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots_df = find_tree_roots(make_df(spark, parents.items(), "node", "parent"))
    assert collect_by_key(roots_df, "node", "root", "depth") == {
        node: find_root_and_depth(node) for node in parents
    }


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(80), 80)
    edges = [*itertools.pairwise(chain), *((150, n) for n in range(100, 150))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    edges += [(400, 401), (401, 400), (400, 401), (500, 500)]
    expected = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in range(len(expected)):
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = connected_components(make_df(spark, edges, "a", "b"))
    assert collect_by_key(components_df, "node", "component") == expected


def test_run_concurrently_raises_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
