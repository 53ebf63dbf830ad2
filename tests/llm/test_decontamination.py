"""Tests for detecting and removing benchmark contamination in documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from edgeloom.llm import decontamination, queries
from edgeloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from edgeloom.sources.literals import create_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

QUESTION = (
    "Which of the twelve moons of Zébulon was first seen from the old harbour wall"
)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"Answer briefly: {QUESTION}"),
    (10, f"Answer briefly: {QUESTION}"),
    (3, "Short-item!"),
    (3, "a second text"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
]
DOCS = assign_doc_ids(
    [
        f"Before. {QUESTION.replace(' ', ', ').replace('moons', 'MOONS')}? After.",
        " ".join(QUESTION.split()[:9]),
        " ".join(QUESTION.split()[9:]),
        QUESTION.replace("é", "É"),
        "short_item short items, a SECOND text",
        "la " * 25,
        "a nameless item",
        f"{generate_prose(1, 200_000)} {QUESTION}",
        *EDGE_CASE_TEXTS,
    ]
) + [(None, QUESTION), (99, QUESTION), (99, QUESTION)]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_dataframe(spark, items, "item_id bigint, text string")


def hits(marked_df):
    return marked_df.select("doc_id", "n_words", "n_hit", "item_ids")


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 150])
def test_hits_match_brute_force_regardless_of_benchmark_partitioning(spark, part_bytes):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, DOCS), "n_hit", "item_ids", "HIT_SPANS"
    )
    marked_df = mark_contamination(
        docs_df, create_benchmark_df(spark), part_bytes=part_bytes
    )
    assert_same_rows(
        hits(marked_df), brute_force.benchmark_hits(DOCS, BENCHMARK_ITEMS, 10)
    )


def test_hash_collisions_are_caught_by_verification(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    marked_df = mark_contamination(
        create_documents_df(spark, DOCS), create_benchmark_df(spark)
    )
    assert_same_rows(
        hits(marked_df), brute_force.benchmark_hits(DOCS, BENCHMARK_ITEMS, 10)
    )


def test_removes_contaminated_documents_or_spans_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [DOCS[0], DOCS[1], (7, None)]),
        "n_hit",
        "document",
        "hit_spans",
    )
    filtered_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    cleaned_df = remove_contaminated_spans(docs_df, create_benchmark_df(spark))
    assert filtered_df.dtypes == cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "n_hit"), [(1, "extra"), (7, "extra")]
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(0, "Before. ? After."), DOCS[1], (7, None)],
    )


def test_empty_tables(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert_same_rows(
        hits(
            mark_contamination(
                create_documents_df(spark, DOCS[:1]), create_benchmark_df(spark, [])
            )
        ),
        [(0, 17, 0, [])],
    )


def test_report_matches_brute_force_without_shuffle(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.benchmark_hits(
            docs, items, 10
        )
    ]
    report_df = queries.benchmark_overlap(spark, medium_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in physical_plan(
        report_df
    )
    assert_same_rows(report_df, expected)
