"""Compare components, distances, cores, communities and similarity with reference implementations."""

from __future__ import annotations

import random

import pytest

from edgeloom.operators.components import weak_components
from edgeloom.operators.similarity import similar_accounts
from edgeloom.operators.strong_components import strong_components
from edgeloom.operators.trusses import truss_numbers
from tests import brute_force
from tests.support import (
    create_edges_df,
    random_edges,
    shuffled_chain,
    collect_sorted_tuples,
)

EXTREME_ID_EDGES = [
    (2**63 - 1, -(2**63)),
    (-(2**63), 2**63 - 1),
    (-5, -5),
    (-7, -6),
    (-7, -6),
]
STAR_EDGES = [(leaf, 0) for leaf in range(200, 260)]
# A hop-by-hop traversal would need one Spark job per hop and take far longer than the test suite.
LONG_CHAIN = shuffled_chain(seed=1, first_id=1000, length=3000)


def test_weak_components(strained):
    edges = (
        random_edges(seed=4, accounts=150, count=110)
        + STAR_EDGES
        + EXTREME_ID_EDGES
        + LONG_CHAIN
    )
    assert collect_sorted_tuples(
        weak_components(create_edges_df(strained, edges))
    ) == brute_force.components(edges, strong=False)


def test_strong_components(strained):
    cycle_edges = [
        (10 * cycle + i, 10 * cycle + (i + 1) % 3)
        for cycle in range(30, 34)
        for i in range(3)
    ]
    bridges = [(300, 310), (310, 320), (320, 330), (330, 0)]
    edges = (
        random_edges(seed=5, accounts=60, count=130)
        + cycle_edges
        + bridges
        + STAR_EDGES
        + EXTREME_ID_EDGES
    )
    assert collect_sorted_tuples(
        strong_components(create_edges_df(strained, edges))
    ) == brute_force.components(edges, strong=True)


def test_long_cycle_is_single_strong_component(spark):
    cycle = [*LONG_CHAIN, (LONG_CHAIN[-1][1], LONG_CHAIN[0][0])]
    assert collect_sorted_tuples(
        strong_components(create_edges_df(spark, cycle)).drop("id").distinct()
    ) == [(1000, 3000)]


def test_truss_numbers(strained):
    clique = [(src, dst) for src in range(-8, 0) for dst in range(-8, src)]
    edges = (
        random_edges(seed=16, accounts=40, count=260)
        + clique
        + STAR_EDGES
        + [(leaf, 1) for leaf, _ in STAR_EDGES]
        + EXTREME_ID_EDGES
    )
    assert collect_sorted_tuples(
        truss_numbers(create_edges_df(strained, edges))
    ) == brute_force.truss_numbers(edges)


@pytest.mark.parametrize("min_common", [1, 2, 3])
def test_similar_accounts_are_exact_with_high_out_degree_followers(
    strained, min_common
):
    rng = random.Random(9)
    hub_edges = [
        (-1 - i, dst)
        for i, prob in enumerate([1, 0.8, 0.5, 0.4])
        for dst in range(150)
        if rng.random() < prob
    ]
    edges = random_edges(seed=9, accounts=150, count=400) + hub_edges
    result_df = similar_accounts(
        create_edges_df(strained, edges), k=3, min_common=min_common, mass_following=20
    )
    assert collect_sorted_tuples(result_df) == brute_force.similar_accounts(
        edges, 3, min_common
    )
