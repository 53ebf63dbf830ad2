"""Reports on PageRank results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint

from edgeloom.operators.degrees import follower_count, relation_counts
from edgeloom.operators.edges import simple_edges
from edgeloom.operators.pagerank import pagerank, without_sink
from edgeloom.operators.triangles import triangles_through
from edgeloom.plans.ordering import top_rows, with_position
from edgeloom.plans.workspace import materialize

# Mathematically equal ranks can differ by floating-point error, so they are compared at this precision.
SCORE_DECIMALS = 6


def top_ranks(ranks: DataFrame, k: int = 100, sink: int | None = None) -> DataFrame:
    """Return ``(position, id, rank)`` for the top ``k`` ranks, excluding the sink. Ties are broken by lowest id."""
    return top_rows(
        _with_score(without_sink(ranks, sink)), k, desc("score"), "id"
    ).drop("score")


def first_ranks(ranks: DataFrame, n: int) -> DataFrame:
    """Return the ranks of the ``n`` lowest ids."""
    return ranks.orderBy("id").limit(n)


def rank_vs_followers(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each account's ``follower_position`` and ``rank_position``. Ties share a position."""
    influence = materialize(
        ranks.join(follower_count(edges), "id", "left").fillna(0, ["followers"]),
        "influence",
    )
    ranked = with_position(
        _with_score(influence), follower_position="followers", rank_position="score"
    )
    return ranked.select(
        "id", "rank", "followers", "follower_position", "rank_position"
    )


def account_summary(edges: DataFrame) -> DataFrame:
    """Return ``(id, followers, followees, mutuals, triangles, rank)``, ignoring duplicate edges and self-follows."""
    deduped_edges = materialize(simple_edges(edges), "simple-edges")
    counts = (
        relation_counts(deduped_edges)
        .join(triangles_through(deduped_edges), "id", "left")
        .fillna(0, ["triangles"])
    )
    return counts.join(pagerank(deduped_edges), "id")


def _with_score(ranks: DataFrame) -> DataFrame:
    """Add a ``score`` column: rank times N as a fixed-point integer with ``SCORE_DECIMALS`` decimal places."""
    scaled = F.round(col("rank") * ranks.count(), SCORE_DECIMALS) * 10**SCORE_DECIMALS
    return ranks.withColumn("score", rint(scaled).cast("bigint"))
