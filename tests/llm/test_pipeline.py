"""End-to-end tests for the corpus pipeline on synthetic cases. The insult is made up for the test."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from edgeloom.llm.sentence_pieces import load_model
from edgeloom.sources.literals import create_dataframe
from tests.llm.support import (
    assert_same_rows,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_prose(1, 60)
ITEM = generate_prose(2, 25)

UNCHANGED_DOCS = {
    1: generate_prose(3, 200),
    2: f"{generate_prose(4, 150)} <{PASSAGE}>",
    3: None,
    4: "",
    5: generate_prose(5, 60_000),
    None: "no id",
}
REMOVED_DOCS = {
    10: UNCHANGED_DOCS[1],
    11: make_near_duplicate(UNCHANGED_DOCS[1], 0, 2),
    12: f"{generate_prose(6, 100)}. You are a worthless idiot.",
    13: f"{generate_prose(7, 100)} {ITEM.title()} {generate_prose(8, 100)}",
    14: PASSAGE,
}
TRIMMED_DOCS = {
    20: (f"{generate_prose(9, 150)} ({PASSAGE})", f"{generate_prose(9, 150)} ()")
}


def write_tables(spark, output_dir, docs):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in docs
    ]
    conflicting_columns = (
        "score",
        "kept",
        "document",
        "repeated_spans",
        "n_hit",
        "ids",
        "n_tokens",
    )
    with_conflicting_columns(
        create_dataframe(spark, rows, SCHEMA), *conflicting_columns
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_dataframe(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    create_dataframe(
        spark, [(1, 0), (2, 0), (12, 1)], "doc_id bigint, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    docs = [
        *UNCHANGED_DOCS.items(),
        (2, UNCHANGED_DOCS[2]),
        *REMOVED_DOCS.items(),
        *((doc_id, text) for doc_id, (text, _) in TRIMMED_DOCS.items()),
    ]
    return write_tables(spark, tmp_path, docs)


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, planted_dir, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs_df, sf_dir):
            stage_inputs[name] = docs_df.dtypes, {
                row.doc_id for row in docs_df.collect()
            }
            return stage(session, docs_df, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, planted_dir)
    schemas, doc_ids = zip(*stage_inputs.values(), strict=True)
    assert all(schema == schemas[0] for schema in schemas)
    assert [before - after for before, after in zip(doc_ids, doc_ids[1:])] == [
        {12},
        {10, 11},
        {14},
        {13},
    ]

    processor = SentencePieceProcessor(model_proto=load_model().serialized)
    texts = UNCHANGED_DOCS | {
        doc_id: text for doc_id, (_, text) in TRIMMED_DOCS.items()
    }
    expected = [
        (
            (doc_id, None, None)
            if text is None
            else (doc_id, processor.encode(text), len(text))
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "n_chars"), expected)
    assert all(
        row.n_tokens == len(row.ids or []) and row.score == "extra"
        for row in result_df.collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
