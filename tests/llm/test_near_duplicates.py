"""Tests for near-duplicate grouping and deduplication."""

from __future__ import annotations

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import near_duplicates, queries
from edgeloom.llm.minhash import (
    COORDINATES,
    ShingleSets,
    match_threshold,
    build_shingle_sets,
)
from edgeloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from edgeloom.llm.prefix_filter import PrefixIndex
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    make_near_duplicate,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)


def generate_corpus():
    """Generate variants above and below the threshold, a transitive chain, exact duplicates and unrelated texts."""
    base_text = generate_prose(1, 120)
    chain_text = generate_prose(2, 200)
    texts = [make_near_duplicate(base_text, seed, seed % 10) for seed in range(60)]
    for step in range(12):
        chain_text = make_near_duplicate(chain_text, step, 4)
        texts.append(chain_text)
    texts += [generate_prose(100 + seed, 3 * seed) for seed in range(20)]
    texts += [
        "Two Words",
        "two\twords ",
        "ÉTÉ",
        "été",
        "one",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return assign_doc_ids(texts, first_id=-3)


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_groups_match_brute_force(spark, shingle_words):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, generate_corpus()),
        NearDuplicateConfig(shingle_words),
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(generate_corpus(), shingle_words)
    )


def test_groups_match_brute_force_with_long_posting_lists_and_many_blocks(strained):
    groups_df = find_near_duplicate_groups(
        create_documents_df(strained, generate_corpus()),
        NearDuplicateConfig(2, list_rows=8, block_shingles=400),
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(generate_corpus(), 2))


def test_cost_is_linear_in_size_of_large_duplicate_group(spark, monkeypatch):
    tile_row_counts = []
    original_link = near_duplicates._link

    def spy_link(docs, tiles, config, work):
        tile_row_counts.append(tiles.count())
        return original_link(docs, tiles, config, work)

    monkeypatch.setattr(near_duplicates, "_link", spy_link)
    base_text = generate_prose(3, 100)
    docs = assign_doc_ids(
        make_near_duplicate(base_text, seed, min(seed, 4)) for seed in range(3000)
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, docs),
        NearDuplicateConfig(2, list_rows=100, block_shingles=10_000),
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(tile_row_counts) < 3 * len(docs)
    assert len(tile_row_counts) == 2


def test_outliers_are_compared_across_blocks_without_counting_shingles(
    spark, monkeypatch
):
    spy_across_blocks = Mock(wraps=near_duplicates._across_blocks)
    monkeypatch.setattr(near_duplicates, "_across_blocks", spy_across_blocks)
    monkeypatch.delattr(near_duplicates, "_rare_postings")
    base_text = generate_prose(4, 100)
    docs = assign_doc_ids(
        make_near_duplicate(base_text, seed, n_edits)
        for seed, n_edits in enumerate([1] * 150 + [5, 6, 7, 8] * 4)
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, docs), NearDuplicateConfig(2, block_shingles=5000)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(docs, 2))
    spy_across_blocks.assert_called_once()


def generate_templated_docs(count: int) -> list[brute_force.Document]:
    """Generate ``count`` documents from one template, plus a near duplicate of every tenth.

    Each has 160 shared words and 40 random ones, giving a pairwise Jaccard similarity of about 67%.
    """
    texts = [
        f"{generate_prose(-1, 160)} {generate_prose(seed + 1000, 40)}"
        for seed in range(count)
    ]
    return assign_doc_ids(
        texts
        + [make_near_duplicate(text, seed, 3) for seed, text in enumerate(texts[::10])]
    )


def test_verification_count_scales_linearly_for_templated_documents(monkeypatch):
    verification_counts = []
    original_overlaps = ShingleSets.overlaps

    def spy_overlaps(shingle_sets, probe, candidates):
        verification_counts[-1] += len(candidates)
        return original_overlaps(shingle_sets, probe, candidates)

    monkeypatch.setattr(ShingleSets, "overlaps", spy_overlaps)
    for count in (500, 1000):
        verification_counts.append(0)
        fields = {"tile": 0, "typicality": 0, "probes": True, "probed": True}
        rows = [
            {"doc_id": doc_id, "component_id": doc_id, "text": text, **fields}
            for doc_id, text in generate_templated_docs(count)
        ]
        ((low_ids, high_ids, _),) = near_duplicates._link_tiles(
            pa.RecordBatch.from_pylist(rows), NearDuplicateConfig(2)
        )
        assert sorted(map(sorted, zip(low_ids, high_ids))) == [
            [10 * i, count + i] for i in range(count // 10)
        ]
    assert verification_counts[1] < 2.5 * verification_counts[0] < 2500


def test_templated_documents_skip_pairwise_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_across_blocks")
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, generate_templated_docs(300)),
        NearDuplicateConfig(2, block_shingles=5000),
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(generate_templated_docs(300), 2)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from("abcdefghijkl"), min_size=1), min_size=1, max_size=12
    ),
    st.integers(30, 100),
)
def test_prefix_filter_has_no_false_negatives(sets, min_percent):
    index = PrefixIndex(
        build_shingle_sets(pa.array(map(" ".join, sets)), 1), min_percent
    )
    for i, set_a in enumerate(sets):
        similar = {
            j
            for j, set_b in enumerate(sets)
            if 100 * len(set_a & set_b) >= min_percent * len(set_a | set_b)
        }
        assert similar - {i} <= set(index.partners(i, np.arange(len(sets))))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100)]
    long_text = generate_prose(4, 120_000)
    docs = [
        (1, " ".join(words[:50])),
        (2, " ".join(words[:40])),
        (3, " ".join(words[50:])),
        (4, " ".join(words[61:])),
    ]
    docs += [
        (5, long_text),
        (6, make_near_duplicate(long_text, 1, 500)),
        (7, long_text[:40_000]),
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, docs), NearDuplicateConfig(shingle_words=1)
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
    }


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = generate_prose(5, 80)
    text_b = generate_prose(6, 80)
    docs = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, make_near_duplicate(text_b, 1, 1)),
        (None, text_a),
        (4, None),
        (4, None),
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, docs)),
        brute_force.near_duplicate_groups(docs, 5),
    )
    conflicting_df = with_conflicting_columns(
        create_documents_df(spark, docs), "kept", "component_id", "text_hash", "count"
    )
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    expected = [(1, text_a, "extra"), (None, text_a, "extra"), (4, None, "extra")]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "kept"), expected)


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    spans = range(90), range(10, 100)
    texts = [
        " ".join(f"p{pair}w{word}" for word in span)
        for pair in range(4000)
        for span in spans
    ]
    signatures = build_shingle_sets(pa.array(texts), 1).signatures()
    collisions = np.count_nonzero(signatures[0::2] == signatures[1::2], axis=1)
    assert collisions.mean() == pytest.approx(0.8 * COORDINATES, abs=0.2)
    assert collisions.var() == pytest.approx(0.16 * COORDINATES, rel=0.1)
    assert collisions.min() >= match_threshold(0.8, 1e-6)


def test_report_matches_brute_force(spark, medium_dir):
    report_df = queries.near_duplicates(spark, medium_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(report_df, brute_force.near_duplicate_groups(docs, 2))
