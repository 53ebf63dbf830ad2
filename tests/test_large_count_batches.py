"""Tests for follower count updates when a batch's pair count exceeds the broadcast threshold."""

from __future__ import annotations

from edgeloom.jobs.maintenance import FollowerCountTable
from edgeloom.session import BROADCAST_ROWS
from tests.support import count_shuffled_rows, collect_sorted_tuples


def test_large_batch_does_not_shuffle_stored_edges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges_df = session.range(6000).selectExpr("id AS src", "id % 10 AS dst")
    events_df = session.range(100).selectExpr(
        "id AS event_id",
        "id AS follower_id",
        "id % 10 AS user_id",
        "'unfollow' AS event_kind",
        "timestamp_seconds(id) AS event_time",
        "timestamp_seconds(id) AS logged_at",
    )
    table = FollowerCountTable(session, str(tmp_path))
    table.create(edges_df)
    assert (
        count_shuffled_rows(session, lambda: table.merge_events(events_df, "events"))
        < 2000
    )
    assert collect_sorted_tuples(table.read()) == [
        (id, 600, 0, 10, 590) for id in range(10)
    ]
