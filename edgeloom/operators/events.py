"""Validate follow and unfollow events and apply them to a graph.

Raw events use the schema of the ``follow_events`` table. They may arrive late, out of order or more than
once; rows with the same ``event_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from edgeloom.operators.triangle_search import TriangleSearch
from edgeloom.plans.partitioning import aggregate_evenly
from edgeloom.plans.skew import HotKeys, broadcast_if_small, find_hot_keys
from edgeloom.plans.workspace import Workspace, materialize
from edgeloom.session import max_broadcast_rows
from edgeloom.sources.literals import materialize_summary

PAIR_STATE_SCHEMA = "src bigint, dst bigint, is_following boolean, changed_at timestamp, last_event_id bigint"


def valid_events(events: DataFrame) -> DataFrame:
    """Keep follow and unfollow events with non-null account ids and event time. Does not deduplicate.

    The output columns are ``(event_id, src, dst, is_follow, event_time, logged_at)``.
    """
    non_null_events = events.dropna(subset=["follower_id", "user_id", "event_time"])
    return non_null_events.filter("event_kind IN ('follow', 'unfollow')").selectExpr(
        "event_id",
        "follower_id AS src",
        "user_id AS dst",
        "event_kind = 'follow' AS is_follow",
        "event_time",
        "logged_at",
    )


def pair_states(events: DataFrame) -> DataFrame:
    """Return the latest state of each pair: ``(src, dst, is_following, changed_at, last_event_id)``.

    Takes the latest event by event time, breaking ties by highest event id. The max aggregation is
    unaffected by duplicates and arrival order, and supports streaming DataFrames.
    """
    latest = F.max(struct("event_time", "event_id", "is_follow")).alias("latest")
    return (
        valid_events(events)
        .groupBy("src", "dst")
        .agg(latest)
        .selectExpr(
            "src",
            "dst",
            "latest.is_follow AS is_following",
            "latest.event_time AS changed_at",
            "latest.event_id AS last_event_id",
        )
    )


def edge_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(src, dst, before, after)`` for each distinct edge that exists before or after the events."""
    initial_edges = edges.selectExpr(
        "src", "dst", "true AS before", "boolean(NULL) AS is_following"
    )
    latest = expr(
        "max(struct(event_time, event_id, is_follow)).is_follow AS is_following"
    )
    latest_states = materialize(
        aggregate_evenly(valid_events(events), ["src", "dst"], latest),
        "deciding-events",
    )
    return aggregate_evenly(
        initial_edges.unionByName(latest_states.withColumn("before", lit(False))),
        ["src", "dst"],
        expr("bool_or(before) AS before"),
        expr("coalesce(bool_or(is_following), true) AS after"),
    ).filter("before OR after")


def apply_events(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct edges that exist after applying the events."""
    return edge_changes(edges, events).filter("after").select("src", "dst")


def triangle_changes(
    changes: DataFrame, triangles_before: int | None = None
) -> DataFrame:
    """Summarize ``edge_changes`` output as one ``(triangles_before, created, destroyed, triangles_after)`` row.

    The old and new graphs are searched together, so a triangle with several changed edges is counted
    once. If ``triangles_before`` is given, only changed edges and their adjacent edges are searched.
    """
    with Workspace(changes.sparkSession, "edge-changes") as work:
        candidate_edges = work.store(
            changes
            if triangles_before is None
            else _filter_edges_near_changes(changes, work)
        )
        search = TriangleSearch(
            candidate_edges, work, weight="int(before) + 2 * int(after)"
        )
        # Bitmask: 1 = old graph, 2 = new graph. A triangle is in a graph only if all three of its edges are.
        graph_masks = search.cycles().selectExpr("ab & bc & ca AS graphs")
        before_count = (
            expr("count_if(graphs IN (1, 3))")
            if triangles_before is None
            else lit(triangles_before)
        )
        counts = graph_masks.agg(
            before_count.cast("bigint").alias("triangles_before"),
            expr("count_if(graphs = 2) AS created"),
            expr("count_if(graphs = 1) AS destroyed"),
        )
        return materialize_summary(
            counts.withColumn(
                "triangles_after", expr("triangles_before + created - destroyed")
            )
        )


def _filter_edges_near_changes(changes: DataFrame, work: Workspace) -> DataFrame:
    """Keep changed edges and the edges leading into or out of them; no others can share a triangle with them.

    A small change set is broadcast, so the other edges are filtered without a shuffle.
    """
    changed_edges, num_changed = work.store_counted(changes.filter("before <> after"))
    hot_keys = (
        HotKeys()
        if num_changed <= max_broadcast_rows(work.spark)
        else find_hot_keys(changes, "src", "dst")
    )
    changed_dsts = broadcast_if_small(
        changed_edges.selectExpr("dst AS src", "true AS continues").distinct(),
        num_changed,
    )
    changed_srcs = broadcast_if_small(
        changed_edges.selectExpr("src AS dst", "true AS precedes").distinct(),
        num_changed,
    )
    flagged_edges = hot_keys.lookup(
        hot_keys.lookup(changes, changed_dsts, "src", "left"),
        changed_srcs,
        "dst",
        "left",
    )
    return flagged_edges.filter("before <> after OR continues OR precedes").select(
        *changes.columns
    )
