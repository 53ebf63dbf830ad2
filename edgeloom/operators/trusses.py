"""K-truss decomposition. Edge direction, duplicate edges and self-loops are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from edgeloom.operators.levels import backed_levels, few_fell, follow_falls
from edgeloom.operators.triangle_search import TriangleSearch
from edgeloom.plans.skew import find_hot_keys
from edgeloom.plans.workspace import (
    ShuffleCleanupWorkspace,
    Workspace,
    save_with_metrics,
)

EDGE_KEY = ["low_id", "high_id"]
SIDES = ("ab", "bc", "ac")


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(low_id, high_id, support, truss)``: each edge's triangle count and the highest k-truss containing it.

    Every edge of a k-truss is in at least k - 2 of its triangles. An edge's level starts at its support and
    is lowered to the h-index of its triangles' minimum levels until convergence (Sariyüce, Seshadhri and
    Pinar, 2018). Any triangle guarantees its edges level 1, so triangles with an edge at that level are pruned.
    Once few levels decrease in an iteration, only edges sharing a triangle with a changed edge are recomputed.
    """
    with ShuffleCleanupWorkspace(edges.sparkSession, "trusses") as workspace:
        search = TriangleSearch(edges, workspace)
        triangle_vertices = workspace.store(search.triples().select("a", "b", "c"))
        sides = triangle_vertices.select(
            inline(array(*(struct(*_canonical_edge(*side)) for side in SIDES)))
        )
        support = sides.groupBy(*EDGE_KEY).agg(count("*").alias("support"))
        support = workspace.store(
            support.withColumn("id", monotonically_increasing_id())
        )
        triangles = triangle_vertices
        for side in SIDES:
            edge_ids = support.selectExpr(*EDGE_KEY, f"id AS {side}")
            triangles = (
                triangles.select("*", *_canonical_edge(*side))
                .join(edge_ids, EDGE_KEY)
                .drop(*EDGE_KEY)
            )

        triangles = workspace.store(triangles.select(*SIDES))
        levels = _converge_levels(
            triangles, support.selectExpr("id", "support AS level"), workspace
        )
        edge_stats = (
            search.ties()
            .select(*_canonical_edge("a", "b"))
            .join(support.join(levels, "id", "left"), EDGE_KEY, "left")
        )
        truss_expr = "int(coalesce(level, sign(support), 0)) + 2 AS truss"
        return workspace.keep(
            workspace.store(
                edge_stats.selectExpr(
                    *EDGE_KEY, "coalesce(support, 0) AS support", truss_expr
                )
            )
        )


def _canonical_edge(left_col: str, right_col: str) -> tuple:
    return least(left_col, right_col).alias("low_id"), greatest(
        left_col, right_col
    ).alias("high_id")


def _converge_levels(
    triangles: DataFrame, levels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Iterate to convergence and return ``(id, level)`` for edges whose final level is above 1."""
    hot_keys = find_hot_keys(triangles, *SIDES)
    metric_exprs = {"count": count("*"), "fell": count_if("fell")}
    while True:
        previous = triangles, levels
        triangles = workspace.store(
            hot_keys.attach(
                triangles.select(*SIDES),
                levels.filter("level > 1").drop("fell"),
                *SIDES,
            )
        )
        levels, metrics = save_with_metrics(
            backed_levels(triangles, SIDES), workspace.store, **metric_exprs
        )
        workspace.release(*previous)
        if metrics["fell"] and few_fell(
            workspace.spark, metrics["fell"], metrics["count"]
        ):
            updated, _ = follow_falls(
                triangles, SIDES, levels.filter("fell"), workspace
            )
            unchanged = levels.join(updated, "id", "left_anti").withColumn(
                "fell", lit(False)
            )
            levels, metrics = save_with_metrics(
                unchanged.union(updated), workspace.store, **metric_exprs
            )
        if not metrics["fell"]:
            return levels.filter("level > 1").drop("fell")
