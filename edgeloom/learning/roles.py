"""Cluster accounts into roles, such as lurkers, mass followers and celebrities."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from edgeloom.operators.degrees import relation_counts
from edgeloom.plans.workspace import Workspace, materialize

COUNTS = ("followers", "followees", "mutuals")


def cluster_account_roles(edges: DataFrame, k: int = 8, n_init: int = 2) -> DataFrame:
    """Run k-means on log-transformed counts and return ``(id, followers, followees, mutuals, cluster)``.

    Most accounts share their counts with many others, so the model is fitted to the distinct
    points, weighted by number of accounts. The lowest-cost model from ``n_init`` runs is used, and
    its clusters are numbered in ascending order of follower count.
    """
    counts = materialize(relation_counts(edges), "relation-counts")
    with Workspace(edges.sparkSession, "roles") as workspace:
        points, point_count = workspace.store_counted(
            counts.groupBy(*COUNTS).count().sortWithinPartitions(*COUNTS)
        )
        if point_count < 2:
            return counts.withColumn("cluster", lit(0))
        points = points.withColumn(
            "features", array_to_vector(array(*map(log1p, COUNTS)))
        )
        models = (
            KMeans(k=k, weightCol="count", maxIter=100, tol=0.01, seed=seed).fit(points)
            for seed in range(n_init)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances_sql = ", ".join(
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(COUNTS, centroid, strict=True)
        )
        for centroid in sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    )
    distances_df = counts.withColumn("distances", expr(f"array({distances_sql})"))
    return distances_df.selectExpr(
        "id",
        *COUNTS,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )
