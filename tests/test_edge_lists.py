"""Tests for partitioning edges into PageRank blocks."""

from __future__ import annotations

from itertools import islice

import pytest

from edgeloom.operators.pagerank import RankGraph, pagerank
from edgeloom.plans.link_blocks import compute_id_ranges
from edgeloom.plans.workspace import Workspace
from edgeloom.session import TASK_ROWS
from tests import brute_force
from tests.support import (
    create_edges_df,
    collect_as_dict,
    random_edges,
    count_shuffled_rows,
)


def test_graph_partitioning_avoids_per_edge_shuffle(small_tasks):
    edges_df = create_edges_df(
        small_tasks, random_edges(seed=5, accounts=300, count=1000)
    ).coalesce(2)
    with Workspace(small_tasks, "test") as workspace:
        assert (
            count_shuffled_rows(small_tasks, lambda: RankGraph(edges_df, workspace))
            < 100
        )


def test_pagerank_handles_cross_batch_duplicates_and_full_int64_range(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "100")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    ids = [
        -(2**63),
        2**63 - 1,
        *(i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(1, 29)),
    ]
    edges = [
        (ids[src], ids[dst])
        for src, dst in random_edges(seed=6, accounts=30, count=500)
    ]
    ranks = collect_as_dict(
        pagerank(create_edges_df(session, edges).coalesce(1), iterations=2),
        "id",
        "rank",
    )
    assert ranks == pytest.approx(
        next(islice(brute_force.pagerank_iterations(edges), 2, None)), rel=1e-12
    )


def test_account_split_across_partitions_distributes_rank_once(small_tasks):
    edges = (
        random_edges(seed=8, accounts=200, count=500)
        + [(90, dst) for dst in range(-200, 400)] * 3
    )
    edges_df = create_edges_df(small_tasks, edges)
    assert max(compute_id_ranges(edges_df).widths) > 1
    ranks = collect_as_dict(pagerank(edges_df, iterations=2), "id", "rank")
    assert ranks == pytest.approx(
        next(islice(brute_force.pagerank_iterations(edges), 2, None)), rel=1e-12
    )
