"""Tests for shuffle volume in the rank vs. followers report."""

from __future__ import annotations

from edgeloom.operators.pagerank import pagerank
from edgeloom.operators.rank_reports import rank_vs_followers
from tests.support import create_edges_df, random_edges, count_shuffled_rows


def test_pagerank_iterations_add_little_shuffle_to_report(small_tasks):
    edges = create_edges_df(small_tasks, random_edges(seed=4, accounts=300, count=1000))

    def run_report():
        rank_vs_followers(edges, pagerank(edges, iterations=4)).collect()

    assert count_shuffled_rows(small_tasks, run_report) < 5 * 1000
