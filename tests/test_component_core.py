"""Tests for strongly connected components when the graph's core is contracted first."""

from __future__ import annotations

from edgeloom.operators import strong_components as search
from tests.support import create_edges_df, collect_sorted_tuples


def test_label_propagation_runs_only_outside_core(small_tasks, monkeypatch):
    star = [edge for leaf in range(101, 400) for edge in ((100, leaf), (leaf, 100))]
    # The core search stops before fully traversing this cycle, which contains the component's minimum id.
    cycle = [(101, 3), (3, 1), (1, 2), (2, 102)]
    periphery = [(100, 500), (500, 501), (501, 500), (600, 100), (100, 700), (800, 800)]
    edge_counts = []
    original_first_in_reach = search._first_in_reach

    def spy_first_in_reach(edges_df, *args):
        edge_counts.append(edges_df.count())
        return original_first_in_reach(edges_df, *args)

    monkeypatch.setattr(search, "_first_in_reach", spy_first_in_reach)
    monkeypatch.setattr(search, "MAX_CORE_STEPS", 2)
    actual = collect_sorted_tuples(
        search.strong_components(create_edges_df(small_tasks, star + cycle + periphery))
    )
    components = [[1, 2, 3, *range(100, 400)], [500, 501], [600], [700], [800]]
    assert actual == [
        (id, component[0], len(component))
        for component in components
        for id in component
    ]
    assert max(edge_counts) < 10
