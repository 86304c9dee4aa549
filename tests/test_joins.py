"""Test lookup and as-of joins against plain Python on the small- and large-table code paths."""

from __future__ import annotations

import re
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tillhouse.operators.lookup import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    lookup_join,
    prefilter_by_size,
)
from tillhouse.sources.scratch import materialise


def make_skewed_df(spark, num_rows, tasks=8):
    """Build a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(num_rows, numPartitions=tasks).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_spark, how):
    df = make_skewed_df(any_spark, 600)
    lookup_df = any_spark.range(0, 600, 2).selectExpr("int(id) AS key", "-id AS value")
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup_join(df, lookup_df, "key", how).collect(), expected)


def test_only_hot_keys_are_salted(spark_at_scale):
    salt_buckets = find_hot_keys(make_skewed_df(spark_at_scale, 600).select("key"))
    assert list(salt_buckets.values()) == [10, 10]


def test_hot_keys_are_spread_across_partitions_even_for_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS_SETTING, "200")
    duplicates_df = make_skewed_df(session, 30_000, tasks=50).select("key")
    joined_df = lookup_join(duplicates_df, session.range(30_000).toDF("key"), "key")
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 6


@pytest.mark.parametrize(
    ("table_rows", "join"),
    [
        (100, "BroadcastHashJoin"),
        (2_000_000, "ShuffledHashJoin"),
        (10**8, "SortMergeJoin"),
    ],
)
def test_lookup_table_size_determines_join_strategy(spark, table_rows, join):
    plan = get_physical_plan(
        lookup_join(spark.range(10**7), spark.range(table_rows), "id")
    )
    bitmap_prefilter = ["BroadcastHashJoin LeftSemi"] * (table_rows > 10**7)
    assert re.findall(r"\w+Join [A-Z]\w+", plan) == [
        f"{join} LeftOuter",
        *bitmap_prefilter,
    ]


def test_only_tiny_tables_are_broadcast_when_auto_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(10_000)
    assert "Broadcast" in get_physical_plan(lookup_join(df, session.range(100), "id"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, session.range(2000), "id")
    )


def test_large_table_is_prefiltered_only_for_small_key_sets(spark):
    lookup_df = materialise(spark.range(100_000))
    assert (
        prefilter_by_size(lookup_df, spark.range(5).union(spark.range(5))).count() == 5
    )
    assert prefilter_by_size(lookup_df, spark.range(50_000)) is lookup_df
