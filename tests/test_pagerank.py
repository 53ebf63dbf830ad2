"""Tests for PageRank against known values and a pure-Python reference implementation."""

from __future__ import annotations

import math
from itertools import islice, pairwise

import pytest

from edgeloom.operators.pagerank import RankGraph, pagerank, pagerank_converged
from edgeloom.operators.rank_reports import top_ranks
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.edge_files import RANK_SCHEMA
from edgeloom.sources.generators import generate_chain_graph
from edgeloom.sources.literals import create_dataframe
from tests import brute_force
from tests.support import (
    create_edges_df,
    collect_as_dict,
    physical_plan,
    random_edges,
    collect_sorted_tuples,
)

# Expected ranks after ten iterations on k chains of k pages, keyed by position in the chain (0 is the sink).
RANKS_WITHOUT_JUMPS = {
    1: 1.0090360841261088e-9,
    2: 2.017064140196183e-9,
    9: 9.045120210252258e-9,
    10: 1.0045120210252272e-8,
    11: 1.0100451202102523e-6,
}
RANKS_WITH_JUMPS = {
    0: 0.010448538066009925,
    1: 1.588812573561084e-5,
    10: 8.501325886262293e-5,
    11: 1.047006992966952e-4,
}


def test_chain_graph(spark):
    assert collect_sorted_tuples(generate_chain_graph(spark, 2)) == [
        (1, 2),
        (2, 0),
        (3, 4),
        (4, 0),
    ]


@pytest.mark.parametrize(
    ("k", "alpha", "expected"),
    [(1000, 0.0, RANKS_WITHOUT_JUMPS), (100, 0.15, RANKS_WITH_JUMPS)],
)
def test_known_ranks_on_chains(spark, k, alpha, expected):
    ranks_df = pagerank(generate_chain_graph(spark, k), alpha, sink=0, keep_sink=True)
    assert collect_as_dict(
        ranks_df.filter(ranks_df.id.isin(*expected)), "id", "rank"
    ) == pytest.approx(expected, rel=1e-12, abs=0)
    assert [row.id for row in top_ranks(ranks_df, 3, sink=0).collect()] == [11, 12, 13]


def test_single_page_retains_all_rank(spark):
    assert collect_sorted_tuples(
        pagerank(generate_chain_graph(spark, 1), iterations=2, sink=0)
    ) == [(1, pytest.approx(1.0))]


def test_convergence_stops_at_first_delta_below_tolerance(strained):
    edges = random_edges(seed=3, accounts=40, count=90) + [
        (0, dst) for dst in range(50)
    ]
    steps = enumerate(pairwise(brute_force.pagerank_iterations(edges)), start=1)
    iterations, expected = next(
        (n, new)
        for n, (old, new) in steps
        if sum(abs(new[i] - old[i]) for i in old) < 1e-4
    )
    result_df = pagerank_converged(create_edges_df(strained, edges))
    assert collect_as_dict(result_df, "id", "rank") == pytest.approx(expected, rel=1e-9)
    assert {row.iterations for row in result_df.collect()} == {iterations}


def test_convergence_stops_at_max_iterations(spark):
    result_df = pagerank_converged(
        create_edges_df(spark, [(1, 2)]), tolerance=0, max_iterations=2
    )
    assert result_df.first().iterations == 2


def test_plan_size_is_constant_across_iterations(spark):
    with Workspace(spark, "test") as workspace:
        graph = RankGraph(create_edges_df(spark, [(1, 2), (2, 3)]), workspace)
        rankings = [graph.advance(graph.uniform_start())]
        plan_sizes = []
        for _ in range(3):
            plan_sizes.append(physical_plan(graph.update(rankings[-1])).count("\n"))
            rankings.append(graph.advance(rankings[-1]))
    assert len(set(plan_sizes)) == 1


def test_recovers_from_loss_of_all_cached_blocks(spark):
    edges = random_edges(seed=16, accounts=20, count=50)
    with Workspace(spark, "test") as workspace:
        graph = RankGraph(create_edges_df(spark, edges), workspace)
        ranking = graph.uniform_start()
        for _ in range(3):
            ranking = graph.advance(ranking)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        ranks = collect_as_dict(ranking.ranks, "id", "rank")
    assert ranks == pytest.approx(
        next(islice(brute_force.pagerank_iterations(edges), 3, None))
    )


@pytest.mark.parametrize(
    "ranks",
    [
        pytest.param([(1, 0.5)], id="missing"),
        pytest.param([(1, 0.5), (2, 0.5), (2, 0.5)], id="repeated"),
        pytest.param([(1, 0.5), (2, 0.5), (3, 0.0)], id="unknown"),
        pytest.param([(1, 0.5), (2, 0.5), (None, 0.0)], id="no id"),
        pytest.param([(1, 0.5), (2, math.nan)], id="not a number"),
        pytest.param([(1, 0.5), (2, None)], id="null"),
    ],
)
def test_rejects_invalid_initial_ranks(spark, ranks):
    with pytest.raises(ValueError, match="exactly one usable rank"):
        pagerank(
            create_edges_df(spark, [(1, 2)]),
            initial=create_dataframe(spark, ranks, RANK_SCHEMA),
        )


@pytest.mark.parametrize(
    "argument", [{"alpha": 1.5}, {"iterations": 0}, {"keep_sink": True}]
)
def test_rejects_invalid_parameters(spark, argument):
    with pytest.raises(ValueError):
        pagerank(create_edges_df(spark, [(1, 2)]), **argument)
