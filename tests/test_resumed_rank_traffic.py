"""Tests for shuffle volume in resumable PageRank, which checkpoints every iteration."""

from __future__ import annotations

from edgeloom.jobs.ranking import ResumableRanking
from tests.support import create_edges_df, random_edges, count_shuffled_rows


def test_checkpointed_iterations_are_not_reshuffled(small_tasks, tmp_path):
    edges = create_edges_df(small_tasks, random_edges(seed=4, accounts=300, count=1000))

    def run_ranking():
        ResumableRanking(small_tasks, str(tmp_path)).run(edges, iterations=3)

    assert count_shuffled_rows(small_tasks, run_ranking) < 1.25 * 1000
