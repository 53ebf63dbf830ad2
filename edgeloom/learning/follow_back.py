"""Predict which one-way follows will be reciprocated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.learning.classifier import Scored, evaluate, fit_probability, split_by
from edgeloom.learning.features import account_features
from edgeloom.operators.degrees import relation_counts
from edgeloom.operators.edges import ties
from edgeloom.plans.skew import find_hot_keys
from edgeloom.plans.workspace import Workspace, materialize


def score_follow_backs(edges: DataFrame, events: DataFrame) -> Scored:
    """Score every one-way follow: ``(src, dst, followed_back, split, probability)``.

    The raw ``events`` are used only for labels. Features for both accounts come from the crawl, and
    the train/test split is by follower, so no follower appears in both sets.
    """
    one_way = ties(edges).filter("up = 0 OR down = 0")
    follows = one_way.selectExpr(
        "if(up > 0, low, high) AS src", "if(up > 0, high, low) AS dst"
    )
    follow_events = events.filter("event_kind = 'follow'")
    follow_backs = follow_events.selectExpr(
        "user_id AS src", "follower_id AS dst", "true AS followed_back"
    ).distinct()
    labeled = follows.join(follow_backs, ["src", "dst"], "left").fillna(
        False, ["followed_back"]
    )
    with Workspace(edges.sparkSession, "follow-back") as workspace:
        counts = workspace.store(relation_counts(edges))
        features_df = find_hot_keys(edges, "src", "dst").attach(
            labeled, counts, "src", "dst"
        )
        features_df = materialize(features_df, "follow-back-features").withColumn(
            "split", split_by("src")
        )
    feature_cols = [
        *account_features("src_").values(),
        *account_features("dst_").values(),
    ]
    probability = fit_probability(
        features_df.filter("split = 'train'"), feature_cols, "followed_back"
    )
    scores = features_df.select(
        "src", "dst", "followed_back", "split", probability.alias("probability")
    )
    return evaluate(scores, "followed_back", "probability")
