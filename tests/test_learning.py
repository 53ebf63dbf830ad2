"""Tests that evaluate the ML models on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from edgeloom.learning.follow_back import score_follow_backs
from edgeloom.learning.roles import cluster_account_roles
from edgeloom.learning.spam import score_spam_accounts
from edgeloom.sources import tables
from edgeloom.sources.literals import create_dataframe
from tests import brute_force
from tests.support import Edge, create_edges_df, collect_as_dict, collect_sorted_tuples


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def split_train_test(
    edges: list[Edge], test_fraction: float
) -> tuple[list[Edge], list[Edge]]:
    """Split distinct non-loop edges into train and test sets, dropping test edges with accounts unseen in training."""
    distinct_edges = sorted({(src, dst) for src, dst in edges if src != dst})
    random.Random(12).shuffle(distinct_edges)
    test_size = int(test_fraction * len(distinct_edges))
    train_ids = brute_force.ids(distinct_edges[test_size:])
    return distinct_edges[test_size:], [
        edge for edge in distinct_edges[:test_size] if train_ids.issuperset(edge)
    ]


def test_spam_model_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    follows_df = tables.follows(spark, medium_dir)
    labels_df = tables.account_labels(spark, medium_dir)
    scored = score_spam_accounts(follows_df, labels_df)
    test_pdf = scored.rows.where("split = 'test'").toPandas()
    assert scored.test_auc == pytest.approx(
        area_under_curve(test_pdf.label, test_pdf.spam_probability)
    )
    assert scored.test_auc > 0.85
    scored_flipped = score_spam_accounts(
        follows_df, labels_df.selectExpr("id", "is_spam <> (id % 5 = 0) AS is_spam")
    )
    assert collect_as_dict(
        scored_flipped.rows, "id", "spam_probability"
    ) == pytest.approx(collect_as_dict(scored.rows, "id", "spam_probability"), rel=1e-9)


def test_spam_model_handles_conflicting_labels_and_single_class(spark):
    labels = [(1, True), (1, False), (2, None), (-5, False), (-5, None), (9, False)]
    edges_df = create_edges_df(spark, [(1, 2), (2, -5), (9, 9)])
    scored = score_spam_accounts(
        edges_df, create_dataframe(spark, labels, "id bigint, is_spam boolean")
    )
    base_rate = pytest.approx(2 / 3)
    assert collect_sorted_tuples(scored.rows) == [
        (-5, False, "test", base_rate),
        (1, True, "train", base_rate),
        (2, None, "unlabelled", base_rate),
    ]
    assert scored.test_auc is None


def test_follow_back_model_meets_auc_threshold(spark, medium_dir):
    scored = score_follow_backs(
        tables.follows(spark, medium_dir), tables.follow_events(spark, medium_dir)
    )
    test_pdf = scored.rows.where("split = 'test'").toPandas()
    assert scored.test_auc == pytest.approx(
        area_under_curve(test_pdf.followed_back, test_pdf.probability)
    )
    assert scored.test_auc > 0.75


def test_role_clustering_handles_fewer_points_than_clusters(spark):
    assert collect_sorted_tuples(
        cluster_account_roles(create_edges_df(spark, [(1, 2), (2, 1), (3, 3)]))
    ) == [(1, 1, 1, 1, 0), (2, 1, 1, 1, 0)]
