"""Tests for edge, path and text operators: hand-computed results and physical plans."""

from __future__ import annotations

from collections import Counter

import pytest

from edgeloom.operators import paths, text
from edgeloom.operators.edges import cap_ids, follower_pages
from edgeloom.queries import graph
from edgeloom.sources.literals import create_dataframe
from tests.support import (
    create_edges_df,
    collect_as_dict,
    physical_plan,
    collect_sorted_tuples,
)

LOOP_EDGES = [(4, 4), (4, 5), (5, 4)]


@pytest.mark.parametrize(
    ("line", "even_tokens", "last_field", "second_field"),
    [
        ("1,2", ["2"], ["2"], ["2"]),
        ("1,2,3", ["2"], ["3"], ["2"]),
        ("1,2,3,4", ["2", "4"], ["4"], ["2"]),
        ("1,,2", ["2"], ["2"], [""]),
        ("1,", [], ["1"], []),
        ("7", [], ["7"], []),
        (",", [], [], []),
        ("", [], [""], []),
    ],
)
def test_parsing_rules(spark, line, even_tokens, last_field, second_field):
    lines_df = create_dataframe(spark, [(line,)], "line_text string")
    actual = {
        rule: [row.token for row in parse(lines_df).collect()]
        for rule, parse in text.PARSING_RULES.items()
    }
    assert actual == {
        "even_tokens": even_tokens,
        "last_field": last_field,
        "second_field": second_field,
    }


def test_separators_are_matched_literally(spark):
    lines_df = create_dataframe(spark, [("a|b||",), ("b",)], "line_text string")
    assert collect_sorted_tuples(text.word_count(lines_df, "|")) == [
        ("a", 1, 0),
        ("b", 2, 2),
    ]
    assert collect_sorted_tuples(text.last_token_count(lines_df, "|")) == [("b", 2)]


def test_id_cap_is_exclusive(spark):
    assert collect_sorted_tuples(
        cap_ids(create_edges_df(spark, [(-1, 0), (2, 2), (2, 3), (3, 1)]), 3)
    ) == [(-1, 0), (2, 2)]


def test_id_cap_is_pushed_down_and_counts_preaggregate_before_single_shuffle(
    spark, small_dir
):
    assert "LessThan(follower_id,20000)" in physical_plan(
        graph.capped_subgraph(spark, small_dir)
    )
    for query in (graph.follower_count, graph.degrees):
        _, before_shuffle = physical_plan(query(spark, small_dir)).split("Exchange")
        assert "partial_count" in before_shuffle


def test_two_hop_paths_can_exclude_round_trips(spark):
    edges_df = create_edges_df(spark, LOOP_EDGES)
    assert Counter(
        row.is_return for row in paths.two_hop_paths(edges_df).collect()
    ) == {True: 3, False: 2}
    assert collect_sorted_tuples(paths.two_hop_paths(edges_df, keep_returns=False)) == [
        (4, 4, 5, False),
        (5, 4, 4, False),
    ]


def test_duplicate_edges_spanning_multiple_blocks_are_fully_expanded(strained):
    multiplicity = 2 * paths.COPIES_PER_BLOCK + 7
    edges_df = create_edges_df(
        strained, [(1, 2)] * multiplicity + [(2, 3)] * 300 + [(2, 4)]
    )
    counts_df = paths.two_hop_paths(edges_df).groupBy("dst").count()
    assert collect_as_dict(counts_df, "dst", "count") == {
        3: multiplicity * 300,
        4: multiplicity,
    }


def test_two_hop_count_exceeds_32_bits_without_join(spark):
    star_df = spark.range(1, 100_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)"
    )
    total_df = paths.two_hop_count(star_df)
    assert "Join" not in physical_plan(total_df)
    assert total_df.first().paths == 100_000**2 + 100_000


def test_walk_counts_beyond_64_bits_are_exact(spark):
    walks_df = paths.walk_counts(create_edges_df(spark, [(1, 1)] * 9999))
    assert collect_as_dict(walks_df, "hops", "walks") == {
        hops: 9999**hops for hops in range(1, 7)
    }


def test_follower_pages_are_bounded_and_complete(strained):
    edges = [(follower, 0) for follower in range(1000)] + [(5, 0), (1, 2), (3, 2)]
    pages = follower_pages(create_edges_df(strained, edges), page_size=100).collect()
    assert sorted(
        (follower, page.id) for page in pages for follower in page.neighbors
    ) == sorted(set(edges))
    assert Counter(page.id for page in pages) == {0: 10, 2: 1}
    assert max(len(page.neighbors) for page in pages) < 150
