"""Queries for two-hop paths, multi-hop walk counts and follow suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import paths, similarity, two_hop_reach
from edgeloom.queries.sql import DEGREES, FOLLOWS, LATER_FOLLOWS, SIMPLE_FOLLOWS
from edgeloom.sources import tables

TWO_HOP_PATHS_SQL = f"""
WITH {FOLLOWS}
SELECT x.src, x.dst AS mid, y.dst, x.src = y.dst AS is_return FROM edges x JOIN edges y ON x.dst = y.src"""


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate all two-hop paths, flagging those that return to their source."""
    return paths.two_hop_paths(tables.follows(spark, data_dir), keep_returns=True)


TWO_HOP_COUNT_SQL = f"SELECT count(*) AS paths FROM ({TWO_HOP_PATHS_SQL})"


def two_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-hop paths without enumerating them."""
    return paths.two_hop_count(tables.follows(spark, data_dir))


CLOSING_EDGES_SQL = f"SELECT p.dst AS src, p.src AS dst FROM ({TWO_HOP_PATHS_SQL}) p WHERE NOT is_return"


def closing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge that would close each open two-hop path into a triangle."""
    return paths.closing_edges(tables.follows(spark, data_dir))


CLOSING_EDGE_COUNTS_SQL = f"""
WITH {FOLLOWS}
SELECT src, dst, count(*) FILTER (is_real) AS edges, count(*) FILTER (NOT is_real) AS paths
FROM (SELECT *, true AS is_real FROM edges UNION ALL SELECT *, false FROM ({CLOSING_EDGES_SQL}))
GROUP BY src, dst"""


def closing_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair, count the existing edges and the two-hop paths that such an edge would close."""
    return paths.closing_edge_counts(tables.follows(spark, data_dir))


PATH_HUBS_SQL = f"""
WITH {LATER_FOLLOWS}, {DEGREES},
through AS (SELECT id, in_degree * out_degree AS paths FROM degrees),
returning_paths AS (
    SELECT x.dst AS id, count(*) AS n FROM edges x JOIN edges y ON x.dst = y.src AND y.dst = x.src GROUP BY 1)
SELECT (row_number() OVER (ORDER BY paths DESC, id))::INTEGER AS position, id, paths,
       coalesce(n, 0) AS return_paths, paths / sum(paths) OVER () AS share
FROM through LEFT JOIN returning_paths USING (id) WHERE paths > 0 ORDER BY 1 LIMIT 100"""


def path_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later crawl's top 100 accounts by the number of two-hop paths through them."""
    return paths.path_hubs(tables.read_later_crawl_edges(spark, data_dir), k=100)


WALK_COUNTS_SQL = f"""
WITH RECURSIVE {LATER_FOLLOWS},
ending(hops, id, walks) AS (
    SELECT 1, dst, count(*)::HUGEINT FROM edges GROUP BY dst
    UNION ALL
    SELECT hops + 1, dst, sum(walks) FROM ending JOIN edges ON src = id WHERE hops < 6 GROUP BY hops, dst)
SELECT hops::INTEGER AS hops, coalesce(sum(walks), 0)::DECIMAL(38, 0) AS walks
FROM range(1, 7) lengths(hops) LEFT JOIN ending USING (hops) GROUP BY hops"""


def walk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count walks of one to six hops in the later crawl, showing how path jobs scale with path length."""
    return paths.walk_counts(tables.read_later_crawl_edges(spark, data_dir), max_hops=6)


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {SIMPLE_FOLLOWS},
candidates AS (
    SELECT x.src, y.dst, count(*) AS via_count
    FROM edges x JOIN edges y ON x.dst = y.src WHERE x.src <> y.dst GROUP BY ALL)
SELECT src AS id, (row_number() OVER (PARTITION BY src ORDER BY via_count DESC, dst))::INTEGER AS position,
       dst AS suggested_id, via_count
FROM candidates ANTI JOIN edges USING (src, dst) QUALIFY position <= 10"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10 follow suggestions per account, drawn from the followees of its followees."""
    return two_hop_reach.follow_suggestions(tables.follows(spark, data_dir), k=10)


TWO_HOP_AUDIENCE_SQL = f"""
WITH {SIMPLE_FOLLOWS}
SELECT dst AS id, count(*) FILTER (hops = 1) AS followers, count(DISTINCT src) AS audience
FROM (SELECT src, dst, 1 AS hops FROM edges
      UNION ALL SELECT x.src, y.dst, 2 FROM edges x JOIN edges y ON x.dst = y.src)
WHERE src <> dst GROUP BY dst"""


def two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct audience: its followers and their followers."""
    return two_hop_reach.two_hop_audience(tables.follows(spark, data_dir))


SIMILAR_ACCOUNTS_SQL = f"""
WITH {SIMPLE_FOLLOWS}, {DEGREES},
pairs AS (
    SELECT x.dst AS id, y.dst AS similar_id, count(*) AS common
    FROM edges x JOIN edges y USING (src) WHERE x.dst <> y.dst GROUP BY ALL HAVING common >= 2),
scored AS (
    SELECT pairs.*, common / (a.in_degree + b.in_degree - common) AS jaccard
    FROM pairs JOIN degrees a ON a.id = pairs.id JOIN degrees b ON b.id = similar_id)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, similar_id))::INTEGER AS position,
       similar_id, common, jaccard
FROM scored QUALIFY position <= 5"""


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five matches by Jaccard similarity of their follower sets."""
    return similarity.similar_accounts(
        tables.follows(spark, data_dir), k=5, min_common=2
    )
