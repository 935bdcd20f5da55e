"""Tests for skew-aware joins, distributed ordering and materialization of intermediate results."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from matrixframe.plans import workspace
from matrixframe.plans.ordering import (
    sort_by_key,
    top_k_per_group,
    with_offset,
    with_running_total,
)
from matrixframe.plans.skew import (
    HotKeys,
    Lookup,
    skew_aware_join,
    salted_join,
    with_bounded_salt,
)
from matrixframe.session import session_settings
from tests.support import get_physical_plan, collect_sorted_tuples

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, two thirds of which have key 0."""
    return spark.range(30_000).selectExpr("if(id % 3 = 0, id % 500, 0) AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "id * 10 AS value")
    assert collect_sorted_tuples(
        salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key")
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.66
        assert (
            largest_partition_fraction(
                salted_join(skewed, lookup_df, ["key"], spread_by="id")
            )
            < 0.25
        )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert HotKeys.measure(spark.range(30_000), ["id"]).shares is None


def test_skew_aware_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(900).selectExpr("if(id < 600, 0, id) AS key", "id AS l")
    right_df = spark.range(1_000).selectExpr("if(id < 400, 0, id) AS key", "id AS r")
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(key, l, r))")
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = skew_aware_join(left_df, right_df, ["key"], spread_by=("l", "r"))
        assert (
            joined_df.selectExpr(*checksum_exprs).first()
            == left_df.join(right_df, "key").selectExpr(*checksum_exprs).first()
        )
        assert largest_partition_fraction(joined_df) < 0.25


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, request):
    lookup = Lookup.of(
        spark.range(500).selectExpr("id AS key", "id * 10 AS value"), ["key"]
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        broadcast_join_df = lookup.join(skewed, spread_by="id")
        request.getfixturevalue("as_if_large")
        shuffle_join_df = lookup.join(skewed, spread_by="id")
        assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
        assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
        assert collect_sorted_tuples(broadcast_join_df) == collect_sorted_tuples(
            shuffle_join_df
        )


def test_running_total_continues_across_blocks_and_resets_per_group(spark):
    df = (
        spark.range(200)
        .selectExpr("id % 2 AS g", "id div 16 AS block", "id")
        .repartition(4)
    )
    totals_df = with_running_total(
        df, "before", col("id"), group=["g"], block=["block"], order="id"
    )
    assert collect_sorted_tuples(totals_df.select("id", "before")) == [
        (n, sum(range(n % 2, n, 2))) for n in range(200)
    ]


def test_sort_by_key_is_stable_and_splits_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        sorted_rows = (
            sort_by_key(skewed, "key")
            .withColumn("part", spark_partition_id())
            .collect()
        )
    assert [row[:2] for row in sorted_rows] == collect_sorted_tuples(skewed)
    assert len({row.part for row in sorted_rows if row.key == 0}) >= 4


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert collect_sorted_tuples(top_k_df.where("key = 0")) == [
        (0, 29_998, 2),
        (0, 29_999, 1),
    ]
    assert "Partial" in get_physical_plan(top_k_df)


def test_session_settings_are_restored_after_overlapping_contexts(spark):
    conf_key = "spark.sql.shuffle.partitions"
    first_stack = ExitStack()
    second_stack = ExitStack()
    first_stack.enter_context(session_settings(spark, {conf_key: "2"}))
    second_stack.enter_context(session_settings(spark, {conf_key: "3"}))
    first_stack.close()
    assert spark.conf.get(conf_key) == "3"
    second_stack.close()
    assert spark.conf.get(conf_key) == "8"


def get_materialized_dir(materialized_df) -> Path:
    return Path(urlparse(materialized_df.inputFiles()[0]).path).parent


def test_materialized_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = get_materialized_dir(workspace.materialize(spark.range(2)))
    with workspace.scratch_scope(spark):
        first_df = workspace.materialize(spark.range(3))
        second_df = workspace.materialize(spark.range(4))
        scoped_dirs = get_materialized_dir(first_df), get_materialized_dir(second_df)
        workspace.release_materialized(first_df)
        workspace.release_materialized(spark.read.parquet(str(scoped_dirs[1])))
        assert [path.exists() for path in scoped_dirs] == [False, True]
    assert not scoped_dirs[1].exists()
    assert (
        unscoped_dir.exists()
        and Path(urlparse(workspace.get_checkpoint_dir(spark)).path)
        in unscoped_dir.parents
    )


def test_checkpoint_dir_is_required_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=fake_context)
        )


def test_with_offset_follows_global_order_and_preserves_session_conf(spark, skewed):
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        original_conf = spark.conf.getAll
        offsets_df = with_offset(
            skewed.withColumn("two", lit(2)), "offset", "two", ["key", "id"]
        )
        assert (offsets_df.sparkSession, spark.conf.getAll) == (spark, original_conf)
    assert [row[-1] for row in collect_sorted_tuples(offsets_df)] == list(
        range(0, 60_000, 2)
    )


def test_bounded_salt_splits_only_hot_keys(skewed):
    group_counts_df = (
        with_bounded_salt(skewed, "group", "key", lit(1), 1_000, spread_by="id")
        .groupBy("key", "group")
        .count()
    )
    assert group_counts_df.where("key > 0").count() == 499
    assert group_counts_df.agg(F.max("count")).first()[0] < 1_200
