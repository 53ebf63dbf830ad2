"""Tests for shuffle and write volume in bucketed, versioned tables."""

from __future__ import annotations

import pytest

from edgeloom.jobs.maintenance import EdgeTable, FollowerCountTable
from edgeloom.session import BUCKET_ROWS, HOT_KEY_ROWS, TASK_ROWS
from edgeloom.sources.stored_table import VersionedTable
from tests.support import (
    create_edges_df,
    physical_plan,
    collect_task_metrics,
    collect_sorted_tuples,
    count_written_rows,
)


@pytest.fixture
def bucketing(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS, "500")
    session.conf.set(TASK_ROWS, "1000")
    return session


def test_initial_load_shuffles_and_writes_once(bucketing, tmp_path):
    edges_df = bucketing.range(3000).selectExpr(
        "int(id % 2500) AS src", "int(id % 10) AS dst"
    )
    table = EdgeTable(bucketing, str(tmp_path))
    task_metrics = collect_task_metrics(bucketing, lambda: table.create(edges_df))
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 1.1 * 3000
    )
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics) == 2500
    )
    assert len(table.read().inputFiles()) == 8
    assert collect_sorted_tuples(table.read()) == [
        (src, src % 10, None) for src in range(2500)
    ]
    assert collect_sorted_tuples(
        table.pairs.lookup(create_edges_df(bucketing, [(17, 7), (17, 8)])).select(
            "src", "dst"
        )
    ) == [(17, 7)]


def test_hot_key_edge_is_deduplicated_into_correct_bucket(bucketing, tmp_path):
    bucketing.conf.set(HOT_KEY_ROWS, "100")
    table = EdgeTable(bucketing, str(tmp_path))
    edges = [(src, 1) for src in range(300)]
    table.create(create_edges_df(bucketing, edges + [(5, 1)] * 2000))
    assert collect_sorted_tuples(table.read().select("src", "dst")) == edges
    assert table.pairs.lookup(create_edges_df(bucketing, [(5, 1)])).count() == 1


def test_batch_is_written_only_to_journal_and_edge_table(bucketing, tmp_path):
    events = bucketing.range(1000).selectExpr(
        "id AS event_id",
        "id AS follower_id",
        "id % 10 AS user_id",
        "'follow' AS event_kind",
        "timestamp_seconds(id) AS event_time",
        "timestamp_seconds(id) AS logged_at",
    )
    table = FollowerCountTable(bucketing, str(tmp_path))
    table.create(bucketing.range(100).selectExpr("id AS src", "id % 10 AS dst"))
    assert (
        count_written_rows(
            bucketing, lambda: table.merge_events(events.union(events), "events")
        )
        < 2.1 * 1000
    )
    assert collect_sorted_tuples(table.read()) == [
        (id, 10, 90, 0, 100) for id in range(10)
    ]


def test_large_lookup_uses_single_join_across_versions(strained, tmp_path):
    table = VersionedTable(
        strained, str(tmp_path), "version int, id bigint", key=["id"], bucket_by=["id"]
    )
    for version in range(3):
        table.merge(
            strained.range(version, 5).selectExpr("id", f"{version} AS version"),
            f"batch-{version}",
        )
    result_df = table.lookup(
        strained.range(8).selectExpr("int(nullif(id % 4, 3)) AS id")
    )
    assert physical_plan(result_df).count("SortMergeJoin") == 1
    assert collect_sorted_tuples(result_df) == [(0, 0), (1, 1), (2, 2)]


def test_overestimated_row_count_does_not_affect_merge_result(bucketing, tmp_path):
    table = VersionedTable(
        bucketing,
        str(tmp_path),
        "id bigint",
        key=["id"],
        max_changes=1,
        bucket_by=["id"],
    )
    for batch_index, (num_rows, estimated_rows) in enumerate(
        [(0, 2000), (0, 10), (3, 2000), (600, 600)]
    ):
        table.merge(
            bucketing.range(1000).filter(f"id < {num_rows}"),
            f"batch-{batch_index}",
            estimated_rows,
        )
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(table.lookup(bucketing.range(1000)))
            == [(id,) for id in range(num_rows)]
        )
