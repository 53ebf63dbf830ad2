"""Tests for rank trap detection in link graphs with long chains."""

from __future__ import annotations

from unittest.mock import Mock

from edgeloom.operators import strong_components
from edgeloom.operators.traps import trapped_pages
from tests import brute_force
from tests.support import (
    create_edges_df,
    random_edges,
    shuffled_chain,
    collect_sorted_tuples,
)


def brute_force_traps(links):
    adjacency = brute_force.followees(links)
    reachable = {
        page: set(brute_force.bfs_distances(adjacency, page))
        for page in brute_force.ids(links)
    }
    src_pages = {src for src, _ in links}
    return sorted(
        (page, min(reachable[page]))
        for page in src_pages
        if all(page in reachable[dst] for dst in reachable[page])
    )


def test_long_chains_do_not_require_one_iteration_per_page(spark, monkeypatch):
    lowest_spy = Mock(wraps=strong_components._lowest)
    monkeypatch.setattr(strong_components, "_lowest", lowest_spy)
    cycle, to_cycle, detour, to_detour, to_sink = (
        shuffled_chain(seed, 1000 * seed, 200) for seed in range(1, 6)
    )
    links = [
        *cycle,
        (cycle[-1][1], cycle[0][0]),
        *to_cycle,
        (to_cycle[-1][1], cycle[70][0]),
    ]
    links += [
        (1, 2),
        (2, 1),
        (2, detour[0][0]),
        *detour,
        (detour[-1][1], 1),
        *to_detour,
        (to_detour[-1][1], detour[90][0]),
    ]
    links += [(3, 4), (4, 3), (4, to_sink[0][0]), *to_sink, (to_sink[-1][1], 0)]
    assert collect_sorted_tuples(
        trapped_pages(create_edges_df(spark, links), sink=0)
    ) == brute_force_traps(links)
    assert lowest_spy.call_count < 10


def test_traps_in_branching_graphs_match_brute_force(strained):
    subgraphs = (
        random_edges(seed, accounts=6, count=6 + seed % 9) for seed in range(150)
    )
    links = [
        (10 * i + src, 10 * i + dst)
        for i, edges in enumerate(subgraphs)
        for src, dst in edges
    ]
    assert collect_sorted_tuples(
        trapped_pages(create_edges_df(strained, links))
    ) == brute_force_traps(links)
