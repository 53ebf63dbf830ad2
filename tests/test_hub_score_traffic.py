"""Tests for shuffle volume when computing HITS hub and authority scores."""

from __future__ import annotations

from edgeloom.operators.influence import hubs_and_authorities
from tests.support import create_edges_df, random_edges, count_shuffled_rows


def test_edges_are_shuffled_once_per_direction(small_tasks):
    edges_df = create_edges_df(
        small_tasks, random_edges(seed=4, accounts=300, count=1000)
    )

    def run_hits():
        hubs_and_authorities(edges_df, iterations=3).collect()

    assert count_shuffled_rows(small_tasks, run_hits) < 2.5 * 1000
