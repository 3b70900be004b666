"""Tests for the generic operators that mitigate data skew from hot keys."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from postsift.operators.bags import find_missing_rows, repeat_rows
from postsift.operators.graphs import connected_components, aggregate_ancestors
from postsift.operators.lookup import BROADCAST_LIMIT_CONF, LookupTable
from postsift.operators.ranking import first_per_group, nulls_last, top_per_group
from postsift.session import default_settings, get_task_count
from tests import brute_force
from tests.helpers import assert_rows, make_df, collect_rows


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def no_adaptive_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    keys = (
        [("hot", 1)] * 9
        + [(None, 1)] * 5
        + [("absent", 1)] * 3
        + [("cold", 1), ("cold", 2), ("cold", None)]
    )
    df = make_df(
        spark,
        "number int, a string, b bigint",
        [(i, *key) for i, key in enumerate(keys)],
    )
    lookup_df = make_df(
        spark,
        "a string, b int, value int",
        [("hot", 1, 10), ("cold", 1, None), (None, 1, 30), ("x", 1, 40)],
    )
    assert_rows(
        LookupTable(lookup_df, ["a", "b"]).attach(df, how),
        collect_rows(df.join(lookup_df, ["a", "b"], how)),
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_avoids_partition_skew_on_hot_key(
    spark, no_broadcasts, no_adaptive_plans, hot_key
):
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    lookup = LookupTable(
        spark.range(40_000).select(
            F.col("id").alias("key"), F.col("id").alias("value")
        ),
        "key",
    )
    joined = lookup.attach(
        spark.range(40_000, numPartitions=8).withColumn("key", join_key)
    )
    assert not lookup.is_small
    assert largest_partition_fraction(joined) < 0.3


def test_large_lookup_is_pruned_to_small_batch_keys(spark):
    lookup_df = spark.range(10_000).withColumn("value", -F.col("id"))
    batch_df = make_df(spark, "id bigint", [(1,), (1,), (2,), (None,), (-5,)])
    with default_settings(spark, {BROADCAST_LIMIT_CONF: "1000"}):
        lookup = LookupTable(lookup_df, "id")
        assert not lookup.is_small
        assert_rows(
            lookup.attach(batch_df),
            [(1, -1), (1, -1), (2, -2), (None, None), (-5, None)],
        )


def test_find_missing_rows_matches_except_all(spark):
    rng = Random(0)
    source_df, existing_df = (
        make_df(
            spark,
            "a string, b int",
            [(rng.choice([None, "", "x"]), rng.randint(0, 9)) for _ in range(count)],
        )
        for count in (90, 60)
    )
    assert_rows(
        find_missing_rows(source_df, existing_df),
        collect_rows(source_df.exceptAll(existing_df)),
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 100, "over": 101, "hot": 20_050}
    copies = repeat_rows(
        make_df(spark, "name string, copies bigint", counts.items()),
        "copies",
        chunk=100,
    )
    assert_rows(copies, [(name,) for name in Counter(counts).elements()])
    assert largest_partition_fraction(copies) < 2 / get_task_count(spark)


def test_first_per_group_returns_whole_row_with_nulls_last(spark):
    rows = [(None, 1, 0), ("é", 1, 1), ("z", 1, 3), ("z", 1, 2), (None, None, 4)]
    df = make_df(spark, "a string, key int, b int", rows)
    actual = first_per_group(df, ["key"], nulls_last("a"), F.count("*").alias("n"))
    assert_rows(actual, [("z", 1, 2, 4), (None, None, 4, 1)])


@pytest.mark.parametrize("count", [2, 1500])
def test_top_rows_per_group(spark, count):
    df = spark.range(4000).withColumn("small", F.col("id") < 100)
    groups = {True: range(99, -1, -1), False: range(3999, 99, -1)}
    expected = [
        (key, is_small, rank)
        for is_small, keys in groups.items()
        for rank, key in enumerate(keys[:count], 1)
    ]
    assert_rows(top_per_group(df, ["small"], [F.desc("id")], count, "rank"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    shuffled = rng.sample(range(400, 800), 400)
    edges = (
        [(n, n + 1) for n in range(399)]
        + list(zip(shuffled, shuffled[1:]))
        + [(899, n) for n in range(800, 900)]
    )
    edges += [(rng.randint(900, 1199), rng.randint(900, 1199)) for _ in range(200)]
    undirected_edges = {*edges, *((b, a) for a, b in edges)}
    components = brute_force.components(
        range(1200), lambda a, b: (a, b) in undirected_edges
    )
    actual = connected_components(
        spark.range(1200).toDF("node"), make_df(spark, "a bigint, b bigint", edges)
    )
    assert_rows(
        actual.select("node", "component"),
        [(node, min(component)) for component in components for node in component],
    )


def test_aggregate_ancestors_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="own ancestor"):
        aggregate_ancestors(
            make_df(spark, "node int, parent int, value int", [(1, 2, 1), (2, 1, 1)]),
            lambda a, b: a + b,
        )
