"""Tests that cycle search prunes wedges that do not form a directed path."""

from __future__ import annotations

from edgeloom.operators.triangle_search import TriangleSearch
from edgeloom.plans.workspace import Workspace
from tests.support import create_edges_df, count_shuffled_rows, collect_sorted_tuples


def test_accounts_without_followers_emit_no_wedges(small_tasks):
    hub_edges = [
        (follower, hub) for follower in range(100) for hub in range(1000, 1010)
    ]
    cycles = []
    with Workspace(small_tasks, "test") as workspace:
        search = TriangleSearch(
            create_edges_df(small_tasks, [*hub_edges, (1000, 1001), (1001, 5)]),
            workspace,
        )
        shuffled_rows = count_shuffled_rows(
            small_tasks,
            lambda: cycles.extend(
                collect_sorted_tuples(search.cycles().select("a", "b", "c"))
            ),
        )
    assert [sorted(cycle) for cycle in cycles] == [[5, 1000, 1001]]
    assert shuffled_rows < len(hub_edges) / 4
