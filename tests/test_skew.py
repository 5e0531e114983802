"""Skew handling distributes hot keys across tasks without dropping or duplicating rows."""

import pytest
from pyspark.sql import functions as F

from tastegrid.operators import ordering, similarity, sizing, skew
from tastegrid.session import session_settings
from tests.support import create_df, get_physical_plan, collect_sorted


def make_skewed_df(spark, n_rows, value_col):
    """Create a DataFrame in which about a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200)
    return spark.range(n_rows).select(key.alias("key"), F.col("id").alias(value_col))


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def split_rows(monkeypatch):
    """Capture each DataFrame returned by Salt.split, along with its salt columns."""
    original_split, captured = skew.Salt.split, []

    def split_spy(salt, df):
        captured.append((original_split(salt, df), salt.columns))
        return captured[-1][0]

    monkeypatch.setattr(skew.Salt, "split", split_spy)
    return captured


def test_hash_sample_filters_before_limit(spark):
    sample = ordering.hash_sample(spark.range(50_000), "id", 10, 50_000, "test")
    assert "Filter" in get_physical_plan(sample)
    unfiltered = ordering.hash_sample(spark.range(50_000), "id", 10, 0, "test")
    assert collect_sorted(sample) == collect_sorted(unfiltered)


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(
        skew.lookup(
            make_skewed_df(spark, 90_000, "a"), spark.range(9).toDF("key"), ["key"]
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_only_small_inputs_use_fewer_tasks_than_configured_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert (
            sizing.tasks_for(spark.range(10)) == spark.sparkContext.defaultParallelism
        )
        assert sizing.tasks_for(spark.range(10), spark.range(10**10)) == 5000


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = ordering.top_k(make_skewed_df(spark, 900, "a"), ["key"], [F.desc("a")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert collect_sorted(top_df.where("key = 0")) == [(0, 894, 2), (0, 897, 1)]


def test_dense_index_is_contiguous_across_partitions(spark):
    ids = [-(2**63), -1, *range(0, 2**50, 2**42), 2**63 - 1]
    df = create_df(spark, "id bigint", [(key,) for key in ids * 2])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = ordering.dense_index(df, "id", "index")
    assert collect_sorted(indexed_df) == [(key, index) for index, key in enumerate(ids)]
