"""Count and enumerate two-hop paths, and count longer walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, greatest, lit, sqrt

from edgeloom.operators.degrees import degrees, degrees_with_returns
from edgeloom.operators.edges import cap_ids, weighted_edges
from edgeloom.operators.hop_lists import HopLists
from edgeloom.plans.ordering import top_rows
from edgeloom.plans.routing import EdgeRouter
from edgeloom.plans.skew import find_fan_out
from edgeloom.plans.workspace import Workspace, materialize
from edgeloom.sources.literals import create_dataframe

# When enumerating paths, an edge with more copies than this is split into multiple blocks.
COPIES_PER_BLOCK = 256
WALK_COUNT_TYPE = "decimal(38,0)"


def two_hop_count(edges: DataFrame) -> DataFrame:
    """Count the edge pairs a->b, b->c, including round trips (a = c) and duplicate edges.

    The result is one row, ``paths``: the sum of in-degree times out-degree, so no path is materialised.
    """
    return degrees(edges).selectExpr(
        "coalesce(sum(in_degree * out_degree), 0) AS paths"
    )


def path_hubs(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` accounts by two-hop paths through them, with their ``share`` of all paths."""
    path_counts = degrees_with_returns(edges).selectExpr(
        "id", "in_degree * out_degree AS paths", "return_paths"
    )
    path_counts = materialize(path_counts.filter("paths > 0"), "path-hubs")
    total_paths = path_counts.select(F.sum(col("paths").cast("double"))).scalar()
    return top_rows(path_counts, k, desc("paths"), "id").withColumn(
        "share", col("paths") / total_paths
    )


def join_hops(edges: DataFrame, source_edges: DataFrame) -> DataFrame:
    """Self-join ``edges``, which must have no duplicate rows, into ``(src, mid, dst)`` paths.

    Any other column appears twice, prefixed with ``first_`` and ``second_``. Skewed join keys are
    detected in ``source_edges``, the table that ``edges`` is derived from.
    """
    extra_cols = [name for name in edges.columns if name not in ("src", "dst")]
    first_hop = edges.selectExpr(
        "src", "dst AS mid", *(f"{name} AS first_{name}" for name in extra_cols)
    )
    second_hop = edges.selectExpr(
        "src AS mid", "dst", *(f"{name} AS second_{name}" for name in extra_cols)
    )
    return find_fan_out(source_edges.select("dst"), source_edges.select("src")).join(
        first_hop, second_hop, "mid"
    )


def two_hop_paths(
    edges: DataFrame, max_id: int | None = None, keep_returns: bool = True
) -> DataFrame:
    """Return one row per pair of edges src->mid, mid->dst; ``is_return`` flags those with src = dst.

    Duplicate edges are grouped into blocks for the join and exploded afterwards. An edge with
    w copies yields about sqrt(w) blocks, so even one that dominates the table is spread across tasks.
    """
    edges = cap_ids(edges, max_id)
    blocks = (
        weighted_edges(edges)
        .withColumn("size", greatest(lit(COPIES_PER_BLOCK), ceil(sqrt("weight"))))
        .withColumn("start", expr("explode(sequence(0L, weight - 1, size))"))
        .selectExpr("src", "dst", "start", "int(least(size, weight - start)) AS copies")
    )
    paths = join_hops(blocks, edges)
    if not keep_returns:
        paths = paths.filter("src <> dst")
    for copies_col in ("first_copies", "second_copies"):
        paths = paths.withColumn(
            "copy", expr(f"explode(array_repeat(0, {copies_col}))")
        )
    return paths.selectExpr("src", "mid", "dst", "src = dst AS is_return")


def closing_edges(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """For every path a->b->c with a != c, return the edge c->a that would close it."""
    return two_hop_paths(edges, max_id, keep_returns=False).selectExpr(
        "dst AS src", "src AS dst"
    )


def closing_edge_counts(edges: DataFrame) -> DataFrame:
    """For each ordered pair, count its existing ``edges`` and the two-hop ``paths`` such an edge would close."""
    weighted = weighted_edges(edges)
    hops = HopLists(edges)
    first_hop = weighted.toDF("src", "mid", "first_weight")
    second_hop = hops.lists(weighted).withColumnRenamed("src", "mid")
    paths = find_fan_out(edges.select("dst"), edges.select("src")).join(
        first_hop, second_hop, "mid"
    )
    path_counts = paths.selectExpr(
        "src", "ends", "0L AS edges", "first_weight * weight AS paths"
    )
    # Reverse the existing edges, since an edge points the opposite way to the paths it closes.
    edge_counts = weighted.selectExpr(
        "dst AS src", "array(src) AS ends", "weight AS edges", "0L AS paths"
    )

    def sum_by_pair(df: DataFrame) -> DataFrame:
        pairs = df.filter("src <> dst OR edges > 0").groupBy("src", "dst")
        return pairs.agg(F.sum("edges").alias("edges"), F.sum("paths").alias("paths"))

    return hops.gather(edge_counts.unionByName(path_counts), sum_by_pair).selectExpr(
        "dst AS src", "src AS dst", "edges", "paths"
    )


def walk_counts(edges: DataFrame, max_hops: int = 6) -> DataFrame:
    """Return ``(hops, walks)``, the exact number of walks of each length. A walk may reuse edges.

    The only state per account is the number of walks that end at it, so each hop costs one pass over
    the edges regardless of the number of walks.
    """
    spark = edges.sparkSession
    totals = []
    with Workspace(spark, "walks") as workspace:
        weighted = workspace.store(weighted_edges(edges))
        router = EdgeRouter(weighted, workspace)
        messages = weighted.selectExpr(
            "dst AS id", f"CAST(weight AS {WALK_COUNT_TYPE}) AS walks"
        )
        counts = None
        for hops in range(1, max_hops + 1):
            next_counts = messages.groupBy("id").agg(F.sum("walks").alias("walks"))
            counts, metrics = workspace.advance(
                counts, next_counts, walks=F.sum("walks")
            )
            totals.append((hops, metrics["walks"] or 0))
            messages = router.send(counts).selectExpr(
                "dst AS id", "walks * weight AS walks"
            )
    return create_dataframe(spark, totals, f"hops int, walks {WALK_COUNT_TYPE}")
