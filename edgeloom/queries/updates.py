"""Incremental updates that apply the event log to results computed from the crawl snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from edgeloom.jobs.maintenance import (
    EdgeTable,
    FollowerCountTable,
    publish_follow_history,
)
from edgeloom.jobs.ranking import RankTable
from edgeloom.operators import history
from edgeloom.operators.edges import distinct_edges
from edgeloom.operators.events import apply_events, edge_changes, triangle_changes
from edgeloom.queries.folders import output_folder
from edgeloom.queries.sql import EDGE_CHANGES, rank_iterations
from edgeloom.sources import tables
from edgeloom.streaming.replay import DEFAULT_NUM_BATCHES, assign_batch_by_arrival

CURRENT_EDGES_SQL = f"WITH {EDGE_CHANGES} SELECT src, dst, event_time AS changed_at FROM changes WHERE is_new"


def edge_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into the stored edge table in batches and return the result."""
    return _catch_up(EdgeTable(spark, output_folder(spark)), spark, data_dir)


FOLLOWER_CHANGES_SQL = f"""
WITH {EDGE_CHANGES}
SELECT dst AS id, count(*) FILTER (is_old) AS followers_before, count(*) FILTER (NOT is_old) AS gained,
       count(*) FILTER (NOT is_new) AS lost, count(*) FILTER (is_new) AS followers
FROM changes WHERE is_old OR is_new GROUP BY dst"""


def follower_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert follower counts from the event log and return them with each account's gains and losses."""
    return _catch_up(FollowerCountTable(spark, output_folder(spark)), spark, data_dir)


TRIANGLE_CHANGES_SQL = f"""
WITH {EDGE_CHANGES},
cycles AS (
    SELECT x.is_old AND y.is_old AND z.is_old AS was_there, x.is_new AND y.is_new AND z.is_new AS is_there
    FROM changes x JOIN changes y ON y.src = x.dst JOIN changes z ON z.src = y.dst AND z.dst = x.src
    WHERE x.src < y.src AND x.src < z.src AND y.src <> z.src)
SELECT count(*) FILTER (was_there) AS triangles_before, count(*) FILTER (is_there AND NOT was_there) AS created,
       count(*) FILTER (was_there AND NOT is_there) AS destroyed, count(*) FILTER (is_there) AS triangles_after
FROM cycles"""


def triangle_count_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles created and destroyed by applying the event log."""
    return triangle_changes(
        edge_changes(
            tables.follows(spark, data_dir), tables.follow_events(spark, data_dir)
        )
    )


_WARM_START = """
SELECT id, coalesce(rank, 1 / n) / sum(coalesce(rank, 1 / n)) OVER () AS rank
FROM later_pages LEFT JOIN earlier_rank10 USING (id)"""

REFRESHED_RANKS_SQL = f"""
WITH {EDGE_CHANGES},
earlier AS (SELECT src, dst FROM changes WHERE is_old), {rank_iterations(10, graph="earlier")},
later AS (SELECT src, dst FROM changes WHERE is_new), {rank_iterations(5, start=_WARM_START, graph="later")}
SELECT id, earlier_rank10.rank AS old_rank, later_rank5.rank FROM later_rank5 LEFT JOIN earlier_rank10 USING (id)"""


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event log and warm-start PageRank from the stored ranks, using five iterations instead of ten."""
    follows = tables.follows(spark, data_dir)
    table = RankTable(spark, output_folder(spark))
    table.publish(distinct_edges(follows))
    return table.refresh(
        apply_events(follows, tables.follow_events(spark, data_dir)), iterations=5
    )


_PERIODS = """
timeline AS (
    SELECT follower_id AS src, user_id AS dst, NULL AS event_time, NULL AS event_id, true AS is_follow, 0 AS moment
    FROM follow_edges
    UNION
    SELECT follower_id, user_id, event_time, event_id, event_kind = 'follow',
           dense_rank() OVER (ORDER BY event_time, event_id)
    FROM follow_events WHERE event_kind IN ('follow', 'unfollow') AND event_time IS NOT NULL),
flips AS (
    FROM timeline WHERE src IS NOT NULL AND dst IS NOT NULL
    QUALIFY is_follow <> lag(is_follow, 1, false) OVER (PARTITION BY src, dst ORDER BY moment)),
periods AS (
    SELECT src, dst, ((row_number() OVER pair + 1) // 2)::INT AS period_no, event_time AS valid_from,
           lead(event_time) OVER pair AS valid_to, event_id, moment AS opened, lead(moment, 1, 1e18) OVER pair AS closed
    FROM flips WINDOW pair AS (PARTITION BY src, dst ORDER BY moment) QUALIFY is_follow)"""

FOLLOW_PERIODS_SQL = (
    f"WITH {_PERIODS} SELECT src, dst, period_no, valid_from, valid_to FROM periods"
)


def follow_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validity intervals of each follow edge (SCD Type 2) for point-in-time queries."""
    follows = tables.follows(spark, data_dir)
    events = tables.follow_events(spark, data_dir)
    return publish_follow_history(follows, events, output_folder(spark))


FOLLOW_ORIGINS_SQL = f"""
WITH {_PERIODS},
spans AS (FROM periods WHERE src <> dst),
paths AS (
    SELECT x.src, y.dst, greatest(x.opened, y.opened) AS opened, least(x.closed, y.closed) AS closed
    FROM spans x JOIN spans y ON y.src = x.dst)
SELECT event_id, src, dst,
       EXISTS (FROM spans p WHERE p.src = n.dst AND p.dst = n.src AND n.opened BETWEEN p.opened AND p.closed)
           AS follows_back,
       (SELECT count(*) FROM paths p WHERE p.src = n.src AND p.dst = n.dst AND n.opened BETWEEN p.opened AND p.closed)
           AS via_count,
       (SELECT count(*) FROM paths p WHERE p.src = n.dst AND p.dst = n.src AND n.opened BETWEEN p.opened AND p.closed)
           AS triangles_closed
FROM spans n WHERE opened > 0"""


def new_follow_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new follow, flag reciprocity and count existing two-hop paths to its target and triangles it closed."""
    return history.new_follow_origins(
        tables.follows(spark, data_dir), tables.follow_events(spark, data_dir)
    )


def _catch_up(
    table: EdgeTable | FollowerCountTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    table.create(tables.follows(spark, data_dir))
    events = tables.follow_events(spark, data_dir)
    batch_col = assign_batch_by_arrival(events, unix_micros("logged_at"))
    for batch_id in range(DEFAULT_NUM_BATCHES):
        table.merge_events(
            events.filter(batch_col == batch_id), batch=f"events-{batch_id}"
        )
    return table.read()
