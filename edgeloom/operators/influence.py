"""Link analysis algorithms: topic-sensitive PageRank and HITS (hubs and authorities)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgeloom.operators.degrees import degrees
from edgeloom.operators.edges import as_edges, reverse_edges, weighted_edges
from edgeloom.operators.pagerank import (
    ITERATIONS,
    JUMP_PROBABILITY,
    validate_iterations,
)
from edgeloom.plans.link_blocks import (
    LinkBlocks,
    compute_id_ranges,
    total,
    explode_blocks,
)
from edgeloom.plans.routing import EdgeRouter
from edgeloom.plans.workspace import Workspace


def topic_pagerank(
    edges: DataFrame,
    sources: DataFrame,
    alpha: float = JUMP_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """``(topic, id, rank)``: PageRank in which jumps and dangling mass return to a topic's sources.

    ``sources`` holds ``(topic, id)``; ids without an edge are ignored. All topics advance together,
    and only the accounts that a topic has reached have a row (Haveliwala, 2002).
    """
    validate_iterations(iterations)
    with Workspace(edges.sparkSession, "topic-rank") as work:
        out_degrees = work.store(degrees(edges).select("id", "out_degree"))
        valid_sources = (
            sources.select("topic", "id")
            .distinct()
            .join(out_degrees.select("id"), "id")
        )
        source_weights = valid_sources.groupBy("topic").agg(
            (1 / count("*")).alias("share")
        )
        teleport_weights = work.keep(
            work.store(valid_sources.join(source_weights, "topic"))
        )

        # Route dangling accounts (no outgoing edges) to a null id, which accumulates each topic's dangling mass.
        sink_edges = out_degrees.filter("out_degree = 0").selectExpr(
            "id AS src", "bigint(NULL) AS dst", "1L AS weight"
        )
        router = EdgeRouter(
            work.store(weighted_edges(edges)).unionByName(sink_edges), work, out_degrees
        )
        damped_rank = expr("sum(rank * weight / greatest(out_degree, 1))") * (1 - alpha)

        received = ranks = teleport_weights.selectExpr("topic", "id", "share AS rank")
        for _ in range(iterations):
            contributions = router.send(ranks).groupBy("topic", col("dst").alias("id"))
            received, _ = work.advance(
                received, contributions.agg(damped_rank.alias("rank"))
            )
            dangling = received.filter("id IS NULL").selectExpr(
                "topic", "rank AS dangling"
            )
            redistributed = teleport_weights.join(dangling, "topic", "left").selectExpr(
                "topic", "id", f"share * (coalesce(dangling, 0) + {alpha}D) AS rank"
            )
            ranks = received.filter("id IS NOT NULL").unionByName(redistributed)
        work.keep(received)
    return ranks.groupBy("topic", "id").agg(F.sum("rank").alias("rank"))


def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute HITS scores as ``(id, hub, authority)``, each normalized to sum to 1 (Kleinberg, 1999).

    An account's authority score is the sum of its followers' hub scores, and its hub score is the sum
    of its followees' authority scores. Duplicate edges and self-follows are ignored.
    """
    validate_iterations(iterations)
    with Workspace(edges.sparkSession, "hubs") as work:
        follows = work.store(as_edges(edges).filter("src <> dst"))
        ranges = compute_id_ranges(follows)
        forward_links = LinkBlocks(follows, ranges, work, repeats=False)
        reverse_links = LinkBlocks(reverse_edges(follows), ranges, work, repeats=False)
        work.release(follows)
        scores, hubs = None, forward_links.blocks.selectExpr(
            "block", "array_repeat(1D, size(ids)) AS values"
        )
        sum_exprs = {name: expr(total(name)) for name in ("hub", "authority")}
        # Normalizing the hubs cancels any scale factor in the authorities, so those are only normalized at the end.
        for _ in range(iterations):
            authorities = work.checkpoint(
                forward_links.spread(hubs).selectExpr("block", "received AS values")
            )
            next_scores = reverse_links.spread(authorities).selectExpr(
                "block", "ids", "received AS hub", "values AS authority"
            )
            scores, sums = work.advance(scores, next_scores, **sum_exprs)
            work.release(authorities)
            normalized_exprs = {
                name: f"transform({name}, score -> score / {sums[name] or 1.0}D)"
                for name in sum_exprs
            }
            hubs = scores.selectExpr("block", f"{normalized_exprs['hub']} AS values")
        return explode_blocks(work.keep(scores), **normalized_exprs)
