"""Follower counts, degrees and degree-based reports.

Duplicate edges and self-follows are counted unless a function states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from edgeloom.operators.edges import ties
from edgeloom.plans.ordering import top_rows
from edgeloom.plans.partitioning import aggregate_evenly


def follower_count(edges: DataFrame) -> DataFrame:
    """Return ``(id, followers)`` for each account with an incoming edge."""
    return edges.groupBy(col("dst").alias("id")).agg(count("*").alias("followers"))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Unpivot each edge into one ``(id, other, incoming)`` row per endpoint."""
    return edges.selectExpr(
        "stack(2, dst, src, true, src, dst, false) AS (id, other, incoming)"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``(id, in_degree, out_degree)`` for each account in one scan and one shuffle."""
    return (
        edge_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr("count_if(incoming) AS in_degree"),
            F.expr("count_if(NOT incoming) AS out_degree"),
        )
    )


def degrees_with_returns(edges: DataFrame) -> DataFrame:
    """Compute ``degrees`` plus each account's ``return_paths``, ``self_follows`` and ``distinct_out`` counts.

    A return path is a pair of edges a->id->a. Counting them requires both directions of a pair in
    the same row, which costs one more shuffle than ``degrees``.
    """
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS low", "greatest(src, dst) AS high", "src <= dst AS upward"
    )
    count_exprs = F.expr("count_if(upward) AS up"), F.expr(
        "count_if(NOT upward OR (upward AND low = high)) AS down"
    )
    pairs = aggregate_evenly(canonical_edges, ["low", "high"], *count_exprs)
    endpoints = pairs.selectExpr(
        "stack(2, low, down, up, nullif(high, low), up, down) AS (id, received, sent)",
        "low = high AS is_loop",
    )
    return (
        endpoints.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("sum(received) AS in_degree"),
            F.expr("sum(sent) AS out_degree"),
            F.expr("sum(received * sent) AS return_paths"),
            F.expr("sum(if(is_loop, sent, 0)) AS self_follows"),
            F.expr("count_if(sent > 0) AS distinct_out"),
        )
    )


def relation_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, followers, followees, mutuals)``, ignoring duplicate edges and self-follows."""
    endpoints = ties(edges).selectExpr(
        "stack(2, low, down, up, high, up, down) AS (id, received, sent)"
    )
    return endpoints.groupBy("id").agg(
        F.expr("count_if(received > 0) AS followers"),
        F.expr("count_if(sent > 0) AS followees"),
        F.expr("count_if(received > 0 AND sent > 0) AS mutuals"),
    )


def degrees_by_direction(edges: DataFrame) -> DataFrame:
    """Return two ``(direction, degree)`` rows per account, one for ``in`` and one for ``out``."""
    return degrees(edges).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count ``accounts`` per direction and degree, with the fraction at or above that degree as ``share_at_least``.

    The window runs over distinct degrees, and a graph with M edges has at most about sqrt(2M) of them.
    """
    histogram = (
        degrees_by_direction(edges)
        .groupBy("direction", "degree")
        .agg(count("*").alias("accounts"))
    )
    window = Window.partitionBy("direction")
    cumulative_count = F.sum("accounts").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("accounts").over(window)
    )


def top_followed(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most followed accounts with their ``cumulative_share`` of all edges."""
    top_accounts = top_rows(follower_count(edges), k, desc("followers"), "id")
    running_total = F.sum("followers").over(Window.orderBy("position"))
    return top_accounts.withColumn(
        "cumulative_share", running_total / edges.select(count("*")).scalar()
    )


def graph_profile(raw_edges: DataFrame) -> DataFrame:
    """Return one row of size, data quality, skew and path count metrics for a nullable ``(src, dst)`` table."""
    metric_exprs = {
        "edges": "sum(out_degree)",
        "distinct_edges": "sum(distinct_out)",
        "self_follows": "sum(self_follows)",
        "accounts": "count(*)",
        "without_followers": "count_if(in_degree = 0)",
        "following_nobody": "count_if(out_degree = 0)",
        "max_in_degree": "max(in_degree)",
        "max_out_degree": "max(out_degree)",
        "paths_no_return": "sum(in_degree * out_degree - return_paths)",
    }
    profile = degrees_with_returns(raw_edges.dropna(subset=["src", "dst"])).selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metric_exprs.items())
    )
    null_rows = raw_edges.selectExpr("count_if(src IS NULL OR dst IS NULL)").scalar()
    return profile.select(null_rows.alias("null_rows"), "*")
