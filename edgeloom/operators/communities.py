"""Community detection by label propagation over mutual follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from edgeloom.operators.edges import to_bidirectional_edges, mutual_follows
from edgeloom.plans.routing import EdgeRouter
from edgeloom.plans.skew import lookup
from edgeloom.plans.workspace import Workspace

# Each iteration reads the labels only once, so several fit in one query plan before its lineage is truncated.
ITERATIONS_PER_CHECKPOINT = 2


def label_communities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``(id, community, community_size)`` for each account with a mutual follow.

    Uses synchronous label propagation (Raghavan et al., 2007). Each account starts with its own id as its
    label, and in each iteration adopts the most frequent label among itself and its mutual follows.
    Ties go to the lowest label.
    """
    with Workspace(edges.sparkSession, "labels") as work:
        mutual_edges = work.store(
            to_bidirectional_edges(mutual_follows(edges).toDF("low", "high"))
        )
        initial_labels = work.store(
            mutual_edges.selectExpr("src AS id", "src AS community").distinct()
        )
        router = EdgeRouter(
            mutual_edges.unionByName(initial_labels.toDF("src", "dst")), work
        )
        labels, checkpoint = initial_labels, None
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                labels = checkpoint = work.advance(checkpoint, labels)[0]
            label_counts = (
                router.send(labels).groupBy(col("dst").alias("id"), "community").count()
            )
            labels = label_counts.groupBy("id").agg(
                expr("min_by(community, struct(-count, community)) AS community")
            )
        labels = work.keep(work.store(labels))
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return lookup(labels, sizes, "community").select(
        "id", "community", "community_size"
    )
