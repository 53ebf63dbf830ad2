"""Tests for follow origins whose paths include static edges."""

from __future__ import annotations

from edgeloom.operators import history
from tests.support import create_edges_df, collect_sorted_tuples


def test_point_in_time_lookup_skips_static_edges(spark, monkeypatch):
    edges = create_edges_df(
        spark, [edge for mid in range(10, 60) for edge in ((1, mid), (mid, 2))]
    )
    events = spark.sql(
        """SELECT *, timestamp_seconds(event_id) AS event_time, timestamp_seconds(event_id) AS logged_at
           FROM VALUES (1L, 1L, 10L, 'unfollow'), (2L, 1L, 2L, 'follow'), (3L, 11L, 2L, 'unfollow')
           AS log(event_id, follower_id, user_id, event_kind)"""
    )
    row_counts, original = [], history._existing
    monkeypatch.setattr(
        history,
        "_existing",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    assert collect_sorted_tuples(history.new_follow_origins(edges, events)) == [
        (2, 1, 2, False, 49, 0)
    ]
    assert row_counts == [3]
