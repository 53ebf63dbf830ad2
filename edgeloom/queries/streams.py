"""Queries that replay a table through each streaming job until all input is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from edgeloom.queries.folders import output_folder
from edgeloom.queries.sql import (
    CLOSED_WALKS,
    LATEST_EVENTS,
    FOLLOWS,
    LATER_FOLLOWS,
    SIMPLE_FOLLOWS,
    VALID_EVENTS,
)
from edgeloom.sources import tables
from edgeloom.sources.edge_files import parse_edges
from edgeloom.streaming.edges import (
    FollowerCountStream,
    PathCountStream,
    TriangleCountStream,
)
from edgeloom.streaming.events import (
    DailyFollowStream,
    EdgeStateStream,
    FollowBackStream,
    FollowBurstStream,
    TrendingStream,
)
from edgeloom.streaming.job import StreamJob
from edgeloom.streaming.replay import (
    assign_batch_by_arrival,
    assign_batch_by_hash,
    replay,
)

RAW_FOLLOWER_COUNT_SQL = f"WITH {LATER_FOLLOWS} SELECT dst AS id, count(*) AS followers FROM edges GROUP BY dst"


def stream_follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update follower counts as raw edge files arrive."""
    lines = tables.edge_lines(spark, data_dir)
    batched_lines = lines.select(
        "line_text", assign_batch_by_arrival(lines, col("line_no")).alias("delivery")
    )
    return replay(
        FollowerCountStream(spark, output_folder(spark)),
        batched_lines,
        partial(parse_edges, on_error="drop"),
    )


EDGE_AND_PATH_TOTALS_SQL = f"""
WITH {FOLLOWS}
SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS paths FROM edges x JOIN edges y ON x.dst = y.src"""


def stream_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the two-hop path count as edges arrive."""
    return _replay_edges(PathCountStream(spark, output_folder(spark)), data_dir)


EDGE_AND_TRIANGLE_TOTALS_SQL = f"""
WITH {SIMPLE_FOLLOWS}, {CLOSED_WALKS}
SELECT (SELECT count(*) FROM edges) AS edges, count(*) // 3 AS triangles FROM closed_walks"""


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the triangle count as edges arrive."""
    return _replay_edges(TriangleCountStream(spark, output_folder(spark)), data_dir)


PAIR_STATES_SQL = f"""
WITH {LATEST_EVENTS}
SELECT src, dst, is_follow AS is_following, event_time AS changed_at, event_id AS last_event_id FROM deciding"""


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current follow state of each pair in the event log, handling late and duplicate events."""
    return _replay_events(EdgeStateStream(spark, output_folder(spark)), data_dir)


DAILY_FOLLOWS_SQL = f"""
WITH {VALID_EVENTS}
SELECT dst AS id, make_timestamp(epoch_us(event_time))::DATE AS event_date,
       count(*) FILTER (is_follow) AS follow_count, count(*) FILTER (NOT is_follow) AS unfollow_count,
       follow_count - unfollow_count AS net
FROM valid WHERE logged_at <= event_time + INTERVAL 24 HOURS GROUP BY 1, 2"""


def stream_daily_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily follows and unfollows per account, excluding events that arrive more than 24 hours late."""
    return _replay_events(DailyFollowStream(spark, output_folder(spark)), data_dir)


TRENDING_ACCOUNTS_SQL = f"""
WITH {VALID_EVENTS}
SELECT dst AS id, to_timestamp((floor(epoch(event_time) / 3600) - hours_back) * 3600) AS window_start,
       count(DISTINCT src) AS new_followers
FROM (SELECT *, unnest(range(6)) AS hours_back FROM valid WHERE is_follow AND src <> dst)
GROUP BY 1, 2 HAVING new_followers >= 10"""


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that gained at least ten followers in a six-hour sliding window."""
    return _replay_events(TrendingStream(spark, output_folder(spark)), data_dir)


FOLLOW_BURSTS_SQL = f"""
WITH {VALID_EVENTS},
marked AS (
    SELECT src, event_time,
           event_time > lag(event_time) OVER (PARTITION BY src ORDER BY event_time) + INTERVAL 10 MINUTES AS after_gap
    FROM valid WHERE is_follow),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY src ORDER BY event_time) AS number FROM marked)
SELECT src AS id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS follow_count
FROM numbered GROUP BY src, number HAVING follow_count >= 10"""


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session windows with at least ten follow events from the same account."""
    return _replay_events(FollowBurstStream(spark, output_folder(spark)), data_dir)


FOLLOW_BACKS_SQL = f"""
WITH {VALID_EVENTS}
SELECT x.event_id, y.event_id AS back_event_id, x.src, x.dst,
       (epoch_us(y.event_time) - epoch_us(x.event_time)) // 1000000 AS delay_seconds
FROM valid x JOIN valid y ON x.src = y.dst AND x.dst = y.src
WHERE x.is_follow AND y.is_follow AND x.src <> x.dst
  AND y.event_time > x.event_time AND y.event_time <= x.event_time + INTERVAL 24 HOURS"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each follow event to its reciprocal follows within the next 24 hours."""
    return _replay_events(FollowBackStream(spark, output_folder(spark)), data_dir)


def _replay_edges(job: StreamJob, data_dir: str) -> DataFrame:
    raw_edges = tables.follow_rows(job.spark, data_dir)
    return replay(
        job, raw_edges.withColumn("delivery", assign_batch_by_hash(raw_edges))
    )


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    events = tables.follow_events(job.spark, data_dir)
    return replay(
        job,
        events.withColumn(
            "delivery", assign_batch_by_arrival(events, unix_micros("logged_at"))
        ),
    )
