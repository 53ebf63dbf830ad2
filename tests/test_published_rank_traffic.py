"""Tests for shuffle volume when publishing ranks."""

from __future__ import annotations

from edgeloom.jobs.ranking import RankTable
from tests.support import create_edges_df, random_edges, count_shuffled_rows


def test_edges_are_shuffled_once_for_all_iterations(small_tasks, tmp_path):
    edges = create_edges_df(small_tasks, random_edges(seed=4, accounts=300, count=1000))

    def publish_ranks():
        RankTable(small_tasks, str(tmp_path)).publish(edges, iterations=3)

    assert count_shuffled_rows(small_tasks, publish_ranks) < 1.25 * 1000
