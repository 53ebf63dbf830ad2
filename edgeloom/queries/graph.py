"""Degree statistics, edge transformations and profiling queries for the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import degrees as degree_operators
from edgeloom.operators import edges
from edgeloom.queries.sql import (
    DEGREES,
    FOLLOWS,
    LATER_FOLLOWS,
    SIMPLE_FOLLOWS,
    WEIGHTED,
)
from edgeloom.sources import tables

FOLLOWER_COUNT_SQL = (
    f"WITH {FOLLOWS} SELECT dst AS id, count(*) AS followers FROM edges GROUP BY dst"
)


def follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming edges of each followed account."""
    return degree_operators.follower_count(tables.follows(spark, data_dir))


DEGREES_SQL = f"WITH {FOLLOWS}, {DEGREES} SELECT * FROM degrees"


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree and out-degree."""
    return degree_operators.degrees(tables.follows(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {FOLLOWS}, {DEGREES},
histogram AS (
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS accounts FROM degrees GROUP BY in_degree
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree)
SELECT *, sum(accounts) OVER (PARTITION BY direction ORDER BY degree DESC)
          / (SELECT count(*) FROM degrees) AS share_at_least
FROM histogram"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in- and out-degree histograms, with the share of accounts at or above each degree."""
    return degree_operators.degree_distribution(tables.follows(spark, data_dir))


TOP_FOLLOWED_SQL = f"""
SELECT (row_number() OVER by_size)::INTEGER AS position, id, followers,
       sum(followers) OVER by_size / sum(followers) OVER () AS cumulative_share
FROM ({FOLLOWER_COUNT_SQL})
WINDOW by_size AS (ORDER BY followers DESC, id)
ORDER BY 1 LIMIT 100"""


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most followed accounts with their cumulative share of all follows."""
    return degree_operators.top_followed(tables.follows(spark, data_dir), k=100)


GRAPH_PROFILE_SQL = f"""
WITH {FOLLOWS}, {DEGREES}, {WEIGHTED}
SELECT (SELECT count(*) FROM follow_edges WHERE follower_id IS NULL OR user_id IS NULL) AS null_rows,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM weighted) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_follows,
       count(*) AS accounts,
       count(*) FILTER (in_degree = 0) AS without_followers,
       count(*) FILTER (out_degree = 0) AS following_nobody,
       coalesce(max(in_degree), 0) AS max_in_degree,
       coalesce(max(out_degree), 0) AS max_out_degree,
       (SELECT count(*) FROM edges x JOIN edges y ON x.dst = y.src WHERE x.src <> y.dst) AS paths_no_return
FROM degrees"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the crawl's size, data quality, skew and path count. Useful before running more expensive jobs."""
    return degree_operators.graph_profile(tables.follow_rows(spark, data_dir))


CAPPED_SUBGRAPH_SQL = (
    f"WITH {FOLLOWS} SELECT * FROM edges WHERE src < 20000 AND dst < 20000"
)


def capped_subgraph(
    spark: SparkSession, data_dir: str, max_id: int = 20_000
) -> DataFrame:
    """Return the subgraph induced by the oldest accounts, those with ids below ``max_id``."""
    return edges.cap_ids(tables.follows(spark, data_dir), max_id)


REVERSE_EDGES_SQL = f"WITH {FOLLOWS} SELECT e.dst AS src, e.src AS dst FROM edges e"


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the edges so that they point from each account to its followers."""
    return edges.reverse_edges(tables.follows(spark, data_dir))


WEIGHTED_EDGES_SQL = f"WITH {FOLLOWS}, {WEIGHTED} SELECT * FROM weighted"


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges, weighted by occurrence count."""
    return edges.weighted_edges(tables.follows(spark, data_dir))


ADJACENCY_SET_SQL = f"""
WITH {FOLLOWS} SELECT dst AS id, list(DISTINCT src ORDER BY src) AS neighbors FROM edges GROUP BY dst"""


def adjacency_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct followers as a sorted adjacency list."""
    return edges.follower_lists(tables.follows(spark, data_dir))


ADJACENCY_BAG_SQL = f"WITH {FOLLOWS} SELECT dst AS id, list(src ORDER BY src) AS neighbors FROM edges GROUP BY dst"


def adjacency_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's followers as a sorted adjacency list, keeping duplicates."""
    return edges.follower_lists(tables.follows(spark, data_dir), keep_repeats=True)


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct followers in pages of about 1,000, for lists too large for one row."""
    return edges.follower_pages(tables.follows(spark, data_dir), page_size=1000)


MUTUAL_FOLLOWS_SQL = f"""
WITH {SIMPLE_FOLLOWS}
SELECT x.src AS low_id, x.dst AS high_id
FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of accounts that follow each other."""
    return edges.mutual_follows(tables.follows(spark, data_dir))


CRAWL_DIFF_SQL = f"""
WITH earlier AS (WITH {FOLLOWS} SELECT * FROM edges), later AS (WITH {LATER_FOLLOWS} SELECT * FROM edges)
SELECT * FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
WHERE src IN (SELECT src FROM earlier) AND src IN (SELECT src FROM later)"""


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added or removed between the two crawls, for followers present in both."""
    return edges.crawl_diff(
        tables.follows(spark, data_dir), tables.read_later_crawl_edges(spark, data_dir)
    )
