"""Follow history: validity periods (SCD Type 2) and point-in-time graph features for new follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64

from edgeloom.operators.degrees import degrees
from edgeloom.operators.events import valid_events
from edgeloom.plans.ordering import with_row_number, with_preceding_sum
from edgeloom.plans.skew import fan_out_join, find_hot_keys
from edgeloom.plans.workspace import Workspace

EDGE_KEY = ["src", "dst"]


def follow_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each edge's validity periods as ``(src, dst, period_no, valid_from, valid_to)``.

    ``edges`` is the initial snapshot, whose periods have a null ``valid_from``; open periods have a null
    ``valid_to``. Events are applied in (event time, event id) order, and no-op events are ignored.
    """
    with Workspace(edges.sparkSession, "follow-periods") as work:
        periods = _build_validity_periods(edges, events, work)
        history = periods.selectExpr(
            *EDGE_KEY,
            "period_no",
            "opened.time AS valid_from",
            "closed.time AS valid_to",
        )
        return work.keep(work.store(history))


def new_follow_origins(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(event_id, src, dst, follows_back, via_count, triangles_closed)`` for each follow that added an edge.

    The three features are computed as of just before the event: whether ``dst`` followed ``src``, and the
    number of two-hop paths from ``src`` to ``dst`` and from ``dst`` to ``src``. Self-follows are ignored.
    """
    with Workspace(edges.sparkSession, "follow-origins") as work:
        periods = _build_validity_periods(
            edges.filter("src <> dst"), events.filter("follower_id <> user_id"), work
        )
        periods = work.store(periods)
        new_follows = periods.filter("opened.time IS NOT NULL").selectExpr(
            *EDGE_KEY, "opened AS moment"
        )
        path_queries = new_follows.selectExpr(
            "moment",
            "stack(2, true, src, dst, false, dst, src) AS (onward, start, end)",
        )
        # A ``steady`` edge exists for the entire history, so it needs no point-in-time lookup.
        all_edges = periods.filter("period_no = 1").selectExpr(
            *EDGE_KEY, "opened.time IS NULL AND closed IS NULL AS steady"
        )
        paths = work.store(_find_candidate_paths(path_queries, all_edges, work))
        unpivot_hops_sql = "stack(2, start, mid, start_steady, mid, end, end_steady) AS (src, dst, steady)"
        hops = paths.selectExpr(
            "moment",
            "onward",
            "mid",
            "int(start_steady OR end_steady) AS given",
            unpivot_hops_sql,
        )
        reverse_queries = new_follows.selectExpr("moment", "dst AS src", "src AS dst")
        edge_queries = (
            hops.filter("NOT steady")
            .drop("steady")
            .unionByName(reverse_queries, allowMissingColumns=True)
        )
        matches = (
            _existing(edge_queries, periods, work)
            .groupBy("moment", "onward", "mid", "given")
            .count()
        )
        matches = matches.filter("mid IS NULL OR given + count = 2").select(
            "moment", "onward", "mid"
        )
        matches = matches.union(
            paths.filter("start_steady AND end_steady").select(*matches.columns)
        )
        features = matches.groupBy("moment").agg(
            expr("bool_or(mid IS NULL) AS follows_back"),
            expr("count_if(onward) AS via_count"),
            expr("count_if(NOT onward) AS triangles_closed"),
        )
        features = new_follows.join(features, "moment", "left").fillna(False).fillna(0)
        return work.keep(
            work.store(
                features.selectExpr("moment.id AS event_id", "* EXCEPT (moment)")
            )
        )


def _build_validity_periods(
    edges: DataFrame, events: DataFrame, work: Workspace
) -> DataFrame:
    """Build ``(src, dst, period_no, opened, closed)`` validity periods from the initial snapshot and events.

    ``opened`` and ``closed`` are (time, event id) structs; a null time denotes the initial snapshot.
    Consecutive events are joined on a global row number, so no task has to hold all events for a pair.
    """
    event_moment_sql = "named_struct('time', event_time, 'id', event_id) AS moment"
    edge_events = valid_events(events).selectExpr(
        *EDGE_KEY, event_moment_sql, "is_follow"
    )
    initial_moment_sql = (
        "named_struct('time', timestamp(NULL), 'id', bigint(NULL)) AS moment"
    )
    initial_edges = (
        edges.select(*EDGE_KEY)
        .distinct()
        .join(
            edge_events.selectExpr(*EDGE_KEY, "true AS is_follow").distinct(),
            EDGE_KEY,
            "left",
        )
    )
    initial_edges = work.store(
        initial_edges.selectExpr(*EDGE_KEY, initial_moment_sql, "is_follow")
    )

    timeline = work.store(
        edge_events.distinct().unionByName(initial_edges.filter("is_follow"))
    )
    numbered_events = work.store(with_row_number(timeline, "step", *EDGE_KEY, "moment"))
    prev_states = numbered_events.selectExpr(
        "step + 1 AS step", *EDGE_KEY, "is_follow AS was_following"
    )
    transitions = numbered_events.join(prev_states, ["step", *EDGE_KEY], "left").filter(
        "is_follow <> coalesce(was_following, false)"
    )
    transitions = work.store(with_row_number(transitions, "flip", "step"))

    first_transitions = work.store(
        transitions.groupBy(*EDGE_KEY).agg(F.min("flip").alias("first"))
    )
    period_ends = transitions.filter("NOT is_follow").selectExpr(
        "flip - 1 AS flip", "moment AS closed"
    )
    changed = (
        transitions.filter("is_follow")
        .join(period_ends, "flip", "left")
        .join(first_transitions, EDGE_KEY)
    )
    changed = changed.selectExpr(
        *EDGE_KEY,
        "int((flip - first) div 2 + 1) AS period_no",
        "moment AS opened",
        "closed",
    )
    unchanged = initial_edges.filter("is_follow IS NULL").selectExpr(
        *EDGE_KEY, "1 AS period_no", "moment AS opened"
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


def _find_candidate_paths(
    path_queries: DataFrame, edges: DataFrame, work: Workspace
) -> DataFrame:
    """Expand ``path_queries`` to one row per two-hop path ``start`` -> ``mid`` -> ``end``.

    Each distinct pair is searched once, from its lower-degree endpoint.
    """
    pair_hash = xxhash64("start", "end")
    pairs = path_queries.select("start", "end").distinct()
    pairs = work.store(
        find_hot_keys(edges, *EDGE_KEY).attach(
            pairs, work.store(degrees(edges)), "start", "end"
        )
    )
    from_start = expr("start_out_degree <= end_in_degree")
    hops = {
        "start": edges.toDF("start", "mid", "start_steady"),
        "end": edges.toDF("mid", "end", "end_steady"),
    }

    def join_hops(endpoints: DataFrame, from_col: str, to_col: str) -> DataFrame:
        return fan_out_join(
            endpoints.select("start", "end"), hops[from_col], from_col
        ).join(hops[to_col], ["mid", to_col])

    forward = join_hops(pairs.filter(from_start), "start", "end")
    backward = join_hops(pairs.filter(~from_start), "end", "start")
    pair_paths = work.store(forward.unionByName(backward)).withColumn("ends", pair_hash)
    pair_paths = pair_paths.withColumnsRenamed({"start": "first", "end": "last"})
    paths = fan_out_join(path_queries.withColumn("ends", pair_hash), pair_paths, "ends")
    return paths.filter("start = first AND end = last").drop("ends", "first", "last")


def _existing(questions: DataFrame, periods: DataFrame, work: Workspace) -> DataFrame:
    """Return the rows of ``questions`` whose edge ``(src, dst)`` exists as of their ``moment``.

    Lookup rows and period boundaries are sorted together for a running sum. A period adds 1 when it opens
    and subtracts 1 when it closes, or after the pair's last row if it is still open. The cost per pair is
    therefore the sum of its lookups and periods rather than their product.
    """
    queried_periods = periods.join(
        questions.select(*EDGE_KEY).distinct(), EDGE_KEY, "left_semi"
    )
    transitions = queried_periods.selectExpr(
        *EDGE_KEY, "stack(2, opened, 1L, closed, -1L) AS (moment, change)"
    )
    timeline = work.store(
        questions.selectExpr("*", "0L AS change").unionByName(
            transitions, allowMissingColumns=True
        )
    )
    running_totals = with_preceding_sum(
        timeline, "open", "change", *EDGE_KEY, asc_nulls_last("moment")
    )
    return running_totals.filter("change = 0 AND open = 1")
