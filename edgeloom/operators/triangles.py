"""Counts and metrics for directed triangles (cycles a->b->c->a) and undirected triangles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from edgeloom.operators.degrees import edge_endpoints, relation_counts
from edgeloom.operators.edges import cap_ids, neighbour_counts, ties
from edgeloom.operators.triangle_search import TriangleSearch, build_persistent_search
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.literals import materialize_summary

# How duplicate edges and self-loops are counted, where A(x,y) is the number of edges x->y. Each term is
# summed over all ordered triples and then integer-divided by 3. All modes agree on simple graphs.
#   walks       A(a,b) * A(b,c) * A(c,a)
#   no_return   the same, only where a differs from c
#   set_lookup  A(a,b), where A(b,c) and A(c,a) are positive
MODES = ("walks", "no_return", "set_lookup")

TRIAD_PATTERNS = (
    "cycle",
    "transitive",
    "follows_both",
    "followed_by_both",
    "relay",
    "two_mutual",
    "all_mutual",
)


def triangle_count(
    edges: DataFrame,
    max_id: int | None = None,
    mode: str = "walks",
    strategy: str = "auto",
) -> DataFrame:
    """Return a single row with the ``triangles`` count for ids below ``max_id``. See ``MODES`` and ``STRATEGIES``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    with Workspace(edges.sparkSession, "triangle-count") as workspace:
        terms = _triangle_terms(cap_ids(edges, max_id), workspace, strategy)
        return materialize_summary(
            terms.selectExpr(f"coalesce(sum({mode}), 0) div 3 AS triangles")
        )


def triangle_list(edges: DataFrame) -> DataFrame:
    """Return each directed triangle once, as ``(a, b, c)`` starting at its lowest id."""
    rotated = (
        build_persistent_search(edges)
        .cycles()
        .selectExpr(
            "CASE least(a, b, c) WHEN a THEN array(a, b, c) WHEN b THEN array(b, c, a) ELSE array(c, a, b) END AS ids"
        )
    )
    return rotated.selectExpr("ids[0] AS a", "ids[1] AS b", "ids[2] AS c")


def triangles_through(edges: DataFrame) -> DataFrame:
    """Return ``(id, triangles)`` for each account in at least one directed triangle."""
    return _count_members(build_persistent_search(edges).cycles(), "triangles")


def triangles_per_account(edges: DataFrame) -> DataFrame:
    """Count the ``triangles`` and two-hop ``paths`` through each account, and compute their ratio, ``closure``.

    Duplicate edges, self-loops and paths that return to their start are ignored.
    """
    paths = relation_counts(edges).selectExpr(
        "id", "followers * followees - mutuals AS paths"
    )
    counts = paths.join(triangles_through(edges), "id", "left").fillna(0, ["triangles"])
    return counts.withColumn("closure", try_divide("triangles", "paths"))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return each account's undirected ``degree``, ``linked_pairs`` of neighbours and clustering ``coefficient``."""
    linked_pairs = _count_members(
        build_persistent_search(edges).triples(), "linked_pairs"
    )
    counts = (
        neighbour_counts(ties(edges))
        .join(linked_pairs, "id", "left")
        .fillna(0, ["linked_pairs"])
    )
    return counts.withColumn(
        "coefficient",
        expr("try_divide(linked_pairs, double(degree) * (degree - 1) / 2)"),
    )


def closed_triad_census(edges: DataFrame) -> DataFrame:
    """Return ``(pattern, triads)``: the number of closed triads matching each of the ``TRIAD_PATTERNS``."""
    with Workspace(edges.sparkSession, "triad-census") as workspace:
        return materialize_summary(
            _count_patterns(TriangleSearch(edges, workspace).triples())
        )


def _count_patterns(triangles: DataFrame) -> DataFrame:
    edge_flags = triangles.selectExpr(
        *(f"int({edge} > 0) AS {edge}" for edge in ("ab", "ba", "bc", "cb", "ca", "ac"))
    )
    # A triad's edge count, minimum out-degree and minimum in-degree identify its pattern.
    triad_stats = edge_flags.selectExpr(
        "ab + ba + bc + cb + ca + ac AS edges",
        "least(ab + ac, ba + bc, ca + cb) AS least_out",
        "least(ba + ca, ab + cb, ac + bc) AS least_in",
    )
    patterns = triad_stats.selectExpr("""CASE WHEN edges = 6 THEN 'all_mutual'
                WHEN edges = 5 THEN 'two_mutual'
                WHEN edges = 3 THEN if(least_out = 1, 'cycle', 'transitive')
                WHEN least_in = 0 THEN 'follows_both'
                WHEN least_out = 0 THEN 'followed_by_both'
                ELSE 'relay' END AS pattern""")
    counts = patterns.selectExpr(
        *(f"count_if(pattern = '{name}') AS {name}" for name in TRIAD_PATTERNS)
    )
    return counts.unpivot([], list(TRIAD_PATTERNS), "pattern", "triads")


def id_cap_sweep(
    edges: DataFrame, caps: Sequence[int | None] = (20_000, 50_000, 200_000, None)
) -> DataFrame:
    """Count edges, two-hop paths and triangles in all three modes for each id cap (``None`` for no cap).

    The graph is searched once; a path or triangle then counts towards every cap above its highest id.
    """
    caps_by_label = {"none" if cap is None else str(cap): cap for cap in caps}

    def sum_by_cap(*metrics: str) -> Column:
        """Sum each metric for every cap in a single aggregate, to avoid duplicating rows per cap."""
        cap_structs = []
        for label, cap in caps_by_label.items():
            is_below_cap = lit(True) if cap is None else col("top_id") < cap
            sums = (
                F.sum(when(is_below_cap, col(metric))).alias(metric)
                for metric in metrics
            )
            cap_structs.append(struct(lit(label).alias("cap"), *sums))
        return array(*cap_structs).alias("per_cap")

    endpoints = edge_endpoints(edges).selectExpr(
        "id", "greatest(id, other) AS top_id", "int(incoming) AS ins", "1 - ins AS outs"
    )
    degrees = (
        endpoints.groupBy("id").agg(sum_by_cap("ins", "outs")).select(inline("per_cap"))
    )
    sizes = degrees.groupBy("cap").agg(
        expr("sum(outs) AS edges"), expr("sum(ins * outs) AS paths")
    )
    with Workspace(edges.sparkSession, "id-cap-sweep") as workspace:
        sums = materialize_summary(
            _triangle_terms(edges, workspace)
            .agg(sum_by_cap(*MODES))
            .select(inline("per_cap"))
        )
    triangle_exprs = (f"{mode} div 3 AS triangles_{mode}" for mode in MODES)
    return (
        sums.join(sizes, "cap", "left")
        .selectExpr("cap", "edges", "paths", *triangle_exprs)
        .fillna(0)
    )


def _triangle_terms(
    edges: DataFrame, workspace: Workspace, strategy: str = "auto"
) -> DataFrame:
    """Return each account group's contribution to the sum for each mode, with its highest id as ``top_id``.

    A closed walk of length three visits three distinct accounts, two mutual followers of which one
    has a self-loop, or a single account with a self-loop.
    """
    search = TriangleSearch(edges, workspace, strategy=strategy)
    cycle_terms = search.cycles().selectExpr(
        "greatest(a, b, c) AS top_id",
        "3 * ab * bc * ca AS walks",
        "3 * ab * bc * ca AS no_return",
        "ab + bc + ca AS set_lookup",
    )
    self_loops = (
        edges.filter("src = dst")
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("loops"))
    )
    mutual_pairs = (
        search.ties()
        .filter("ab > 0 AND ba > 0")
        .selectExpr("explode(array(a, b)) AS id", "*")
    )
    pair_terms = search.lookup(mutual_pairs, self_loops, "id").selectExpr(
        "greatest(a, b) AS top_id",
        "3 * loops * ab * ba AS walks",
        "2 * loops * ab * ba AS no_return",
        "loops + ab + ba AS set_lookup",
    )
    self_loop_terms = self_loops.selectExpr(
        "id AS top_id",
        "loops * loops * loops AS walks",
        "0L AS no_return",
        "loops AS set_lookup",
    )
    return cycle_terms.unionByName(pair_terms).unionByName(self_loop_terms)


def _count_members(triangles: DataFrame, count_col: str) -> DataFrame:
    return (
        triangles.selectExpr("explode(array(a, b, c)) AS id")
        .groupBy("id")
        .agg(count("*").alias(count_col))
    )
