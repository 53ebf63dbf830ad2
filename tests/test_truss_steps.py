"""Tests for truss decomposition when each peeling iteration removes only a few edges."""

from __future__ import annotations

from itertools import combinations

from edgeloom.operators.trusses import truss_numbers
from edgeloom.plans.skew import HotKeys
from tests import brute_force
from tests.support import create_edges_df, collect_sorted_tuples


def test_slow_peeling_avoids_full_triangle_join_per_iteration(spark, monkeypatch):
    attach_calls, original_attach = [], HotKeys.attach
    monkeypatch.setattr(
        HotKeys,
        "attach",
        lambda *args: attach_calls.append(args) or original_attach(*args),
    )
    clique_edges = [
        edge
        for start_id in range(100, 2100, 5)
        for edge in combinations(range(start_id, start_id + 5), 2)
    ]
    # A triangulated cylinder, whose edges are peeled gradually from its two open ends.
    cylinder_edges = [
        (node, node + offset) for node in range(24) for offset in (1, 4, 5)
    ]
    assert collect_sorted_tuples(
        truss_numbers(create_edges_df(spark, clique_edges + cylinder_edges))
    ) == brute_force.truss_numbers(clique_edges + cylinder_edges)
    assert len(attach_calls) <= 2
