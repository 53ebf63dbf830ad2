"""Spam scoring trained on moderation verdicts and graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from edgeloom.learning.classifier import Scored, evaluate, fit_probability, split_by
from edgeloom.learning.features import account_features, neighbour_features
from edgeloom.operators.degrees import relation_counts
from edgeloom.plans.workspace import Workspace, materialize


def score_spam_accounts(edges: DataFrame, verdicts: DataFrame) -> Scored:
    """Score every account, producing ``(id, label, split, spam_probability)`` rows.

    ``verdicts`` has columns ``(id, is_spam)``; an account is labelled spam if any verdict is true. Features
    use only the graph and the model is fitted only on the train split, so test labels cannot leak into scores.
    """
    with Workspace(edges.sparkSession, "spam") as workspace:
        counts = workspace.store(relation_counts(edges))
        neighbours = neighbour_features(edges, counts)
        labels = verdicts.groupBy("id").agg(bool_or("is_spam").alias("label"))
        split = when(col("label").isNull(), "unlabelled").otherwise(split_by("id"))
        features_df = (
            counts.join(neighbours, "id")
            .join(labels, "id", "left")
            .withColumn("split", split)
        )
        features_df = materialize(features_df, "spam-features")
    features = [*account_features().values(), *neighbours.drop("id").columns]
    probability = fit_probability(
        features_df.filter("split = 'train'"), features, "label"
    )
    scores = features_df.select(
        "id", "label", "split", probability.alias("spam_probability")
    )
    return evaluate(scores, "label", "spam_probability")
