"""Tests for temporary tables, salted joins and global ordering."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from edgeloom.plans.introspection import checkpoint_path, estimated_bytes
from edgeloom.plans.ordering import top_rows, top_rows_per_key, with_position
from edgeloom.plans.partitioning import partitions_for, with_shuffle_partitions
from edgeloom.plans.skew import (
    broadcast_if_small,
    fan_out_join,
    find_hot_keys,
    find_uneven_keys,
    lookup,
)
from edgeloom.plans.workspace import (
    CHECKPOINT_DIR,
    MAX_SIZE_ESTIMATE,
    Workspace,
    shared_folder,
)
from edgeloom.session import BROADCAST_ROWS, shuffle_partitions
from tests.support import physical_plan, collect_sorted_tuples


def generate_skewed_edges(spark: SparkSession, num_rows: int = 3000) -> DataFrame:
    """Generate edges where two thirds of the rows have ``src = -1``."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, id, -1) AS src", "id AS dst"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_workspace_writes_to_shared_folder_and_cleans_up_temporary_data(spark):
    shared_dir = Path(shared_folder(spark).path.removeprefix("file:"))
    with Workspace(spark, "test") as workspace:
        first_df = workspace.store(spark.range(5))
        table_dir = (
            Path(first_df.inputFiles()[0].removeprefix("file:")).resolve().parent
        )
        second_df, metrics = workspace.advance(
            first_df, first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
        )
        checkpoint_dir = Path(checkpoint_path(second_df).removeprefix("file:"))
        assert metrics == {"total": 15}
        assert table_dir.is_relative_to(shared_dir) and not table_dir.exists()
        assert checkpoint_dir.is_relative_to(shared_dir) and checkpoint_dir.exists()
        cached_df = workspace.cache(spark.range(7))
        retained_df = workspace.keep(workspace.store(second_df))
    assert not checkpoint_dir.exists() and not cached_df.is_cached
    assert retained_df.count() == 5


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    with Workspace(spark, "test") as workspace:
        state = spark.range(1000)
        for _ in range(8):
            state, _ = workspace.advance(
                state, state.join(state, "id").join(state, "id")
            )
            assert estimated_bytes(state) <= MAX_SIZE_ESTIMATE
        assert state.count() == 1000


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_count_scales_with_table_size(spark, strained):
    session = with_shuffle_partitions(strained, 5000)
    assert partitions_for(session.range(10)) == spark.sparkContext.defaultParallelism
    assert partitions_for(session.range(10**12)) == 5000
    assert session.conf.get(BROADCAST_ROWS) == strained.conf.get(BROADCAST_ROWS)
    assert shuffle_partitions(strained) == shuffle_partitions(spark)


def test_hot_keys_are_limited_to_frequent_keys_in_large_inputs(spark, strained):
    assert set(find_hot_keys(generate_skewed_edges(strained), "src", "dst").salts) == {
        -1
    }
    assert not find_hot_keys(generate_skewed_edges(spark), "src").salts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [-1, 0])
def test_salted_lookup_matches_unsalted_join(strained, how, first_key):
    edges = generate_skewed_edges(strained, 300).union(
        strained.sql("SELECT bigint(NULL), 1L")
    )
    lookup_df = strained.range(first_key, 100).selectExpr(
        "id AS src", "explode(array(1, 2)) AS value"
    )
    assert Counter(lookup(edges, lookup_df, "src", how).collect()) == Counter(
        edges.join(lookup_df, "src", how).collect()
    )


def test_fan_out_join_distributes_hot_keys_from_either_side(strained):
    df = strained.range(600)
    left = df.selectExpr(
        "CASE WHEN id < 500 THEN 0 WHEN id < 503 THEN 1 ELSE id END AS key", "id AS a"
    )
    right = df.selectExpr(
        "CASE WHEN id < 9 THEN 0 WHEN id < 550 THEN 1 ELSE id END AS key", "id AS b"
    )
    joined = fan_out_join(left, right, "key")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        left.join(right, "key")
    )
    assert largest_task_share(joined.filter("key = 0")) < 0.5
    assert largest_task_share(joined.filter("key = 1")) < 0.5


def test_broadcast_hint_applies_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS, "10")
    plans = [
        physical_plan(
            session.range(50).join(broadcast_if_small(session.range(n), n), "id")
        )
        for n in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_with_position_ranks_correctly_across_partitions_and_ties(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(400).selectExpr(
        "id", "if(id % 3 = 0, 50, id * id % 97) AS value"
    )
    ranked_rows = with_position(df, place="value").collect()
    assert len(ranked_rows) == 400
    assert all(
        row.place == 1 + sum(other.value > row.value for other in ranked_rows)
        for row in ranked_rows
    )


def test_top_rows_are_limited_before_shuffle(spark):
    assert "TakeOrderedAndProject" in physical_plan(
        top_rows(generate_skewed_edges(spark), 3, "src")
    )
    assert (
        "Partial"
        in physical_plan(
            top_rows_per_key(generate_skewed_edges(spark), "src", 3, "dst")
        ).split("Exchange")[-1]
    )


def test_key_exceeding_mean_partition_size_is_uneven_below_hot_key_threshold(spark):
    assert not find_hot_keys(generate_skewed_edges(spark), "src").salts
    assert find_uneven_keys(generate_skewed_edges(spark), "src").salts.keys() == {-1}
    assert not find_uneven_keys(generate_skewed_edges(spark), "dst").salts
