"""Tests that sampling and sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from edgeloom.operators.betweenness import approx_betweenness
from edgeloom.operators.copycats import copycat_accounts
from edgeloom.operators.triangles import triangle_list
from tests import brute_force
from tests.support import (
    create_edges_df,
    collect_as_dict,
    random_edges,
    shuffled_chain,
    collect_sorted_tuples,
)


def test_copycat_accounts_have_no_false_positives_and_high_recall(strained):
    rng = random.Random(10)
    edges = random_edges(seed=10, accounts=100, count=1200)
    for cluster in range(1, 6):
        shared_followees = [0, *rng.sample(range(1, 400), 8 + 3 * cluster)]
        for member in range(1000 * cluster, 1000 * cluster + 25):
            edges += [
                (member, dst)
                for dst in [*shared_followees, member, 0]
                if member % 3 == 0 or rng.random() < 0.9
            ]
    followee_sets = {
        account: ids
        for account, ids in brute_force.followees(edges).items()
        if len(ids) >= 10
    }
    expected = {
        (low, high, jaccard)
        for low, high, _, jaccard in brute_force.overlaps(followee_sets)
        if jaccard >= 0.8
    }
    actual = collect_sorted_tuples(copycat_accounts(create_edges_df(strained, edges)))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 0.02 * len(expected) and all(
        jaccard < 1 for *_, jaccard in false_negatives
    )


def test_betweenness_is_exact_when_every_account_is_a_pivot(strained):
    edges = (
        random_edges(seed=11, accounts=70, count=400)
        + [(-1, -2), (-2, 2**62)]
        + shuffled_chain(1, 100, 11)
    )
    actual = collect_as_dict(
        approx_betweenness(create_edges_df(strained, edges)), "id", "betweenness"
    )
    assert actual == pytest.approx(brute_force.betweenness(edges))
