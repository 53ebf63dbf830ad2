"""Tests for the divergence-based quality rules and the rule ensemble. The junk texts are deliberately corrupted."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from edgeloom.llm import queries
from edgeloom.llm.language_references import build_language_references
from edgeloom.llm.quality_classifier import (
    RuleEnsemble,
    fit_quality_model,
    score_quality,
)
from edgeloom.llm.quality_rules import jensen_shannon_distances, apply_quality_rules
from edgeloom.sources.literals import create_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TAGGED_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, label int"

JUNK_TRANSFORMS = {
    "shouting": str.upper,
    "symbols": lambda text: text.replace(" ", "### "),
    "menu": lambda text: text.replace(" ", " | "),
    "numbers": lambda text: " ".join(
        f"{word} {zlib.crc32(word.encode())}" for word in text.split()
    ),
}


def expected_base_rows(docs: list[brute_force.Document]) -> list[tuple]:
    return [(doc_id, *brute_force.base_statistics(text)) for doc_id, text in docs]


def matches_rule(rule: str, statistics) -> bool:
    conditions = (
        condition.removeprefix("statistics.").rstrip("D").split()
        for condition in rule.split(" AND ")
    )
    return all(
        (statistics[name] > float(threshold)) == (operator == ">")
        for name, operator, threshold in conditions
    )


def keywords(text: str) -> str:
    return " ".join(
        word for word in text.split() if word.strip(".") not in COMMON_WORDS
    )


@pytest.fixture(scope="module")
def no_references(spark):
    return build_language_references(create_dataframe(spark, [], TAGGED_SCHEMA))


def test_base_counts_match_brute_force(spark, no_references):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aéb#<😀  \n\r", k=rng.randrange(150))) for _ in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(40)]
    docs = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, generate_prose(2, 150_000) * 2]
    ) + [(None, "twice"), (None, "twice")]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            create_documents_df(spark, docs), "kept", "n_words", "tag"
        ),
        no_references,
    )
    assert_same_rows(result_df.select(*BASE_COLUMNS), expected_base_rows(docs))
    assert (
        result_df.filter("kept = base_failed OR word_distance IS NOT NULL").collect()
        == []
    )


def test_jensen_shannon_distances_match_known_values():
    distances = jensen_shannon_distances(
        np.array([[3, 0], [0, 7], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_divergent_texts_unless_below_min_length(spark):
    clean = [generate_prose(seed, 20 + 10 * seed) for seed in range(60)]
    junk = [
        transform(generate_prose(99, 300))
        for transform in (*JUNK_TRANSFORMS.values(), keywords)
    ]
    short = [generate_prose(98, 12).upper(), keywords(generate_prose(98, 40))]
    rows = [
        (doc_id, text, "en" if doc_id % 3 else None)
        for doc_id, text in assign_doc_ids(clean + junk)
    ]
    rows += [(-1, None, "en"), (-2, "", "en"), (-3, junk[0], "rare")]
    references_df = build_language_references(
        create_dataframe(spark, rows, TAGGED_SCHEMA)
    )
    (reference,) = references_df.collect()
    assert reference.lang == "en" and {
        word.decode() for word in reference.words
    } >= set(COMMON_WORDS)

    kept_by_id = collect_as_dict(
        apply_quality_rules(
            create_documents_df(spark, assign_doc_ids(clean + junk + short)),
            references_df,
        ),
        "doc_id",
        "kept",
    )
    assert [kept_by_id[doc_id] for doc_id in sorted(kept_by_id)] == [True] * len(
        clean
    ) + [False] * len(junk) + [True] * len(short)


def test_builds_reference_for_rarest_of_many_languages(spark):
    shift_table = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "bcdefghijklmnopqrstuvwxyza"
    )
    rare_docs = assign_doc_ids(
        generate_prose(seed, 300).translate(shift_table) for seed in range(10)
    )
    rows = [
        (seed, generate_prose(seed, 30), f"tag{seed % 300}") for seed in range(10, 3310)
    ]
    tagged_df = create_dataframe(
        spark, rows + [(*doc, "rare") for doc in rare_docs], TAGGED_SCHEMA
    )
    references_df = build_language_references(tagged_df)
    assert apply_quality_rules(tagged_df.filter("lang = 'rare'"), references_df).filter(
        "kept"
    ).count() == len(rare_docs)
    assert references_df.count() == 301


def test_junk_with_null_or_rare_tag_is_excluded_from_references(spark):
    transforms = [*JUNK_TRANSFORMS.values(), keywords]
    rows = [
        (seed, generate_prose(seed, 200), "en" if seed % 4 else None)
        for seed in range(120)
    ]
    for tag in ("en", None, "own"):
        for seed in range(50 if tag != "en" else 10):
            text = transforms[seed % 5](generate_prose(len(rows), 300))
            rows.append((len(rows), text, f"junk{seed % 5}" if tag == "own" else tag))
    tagged_df = create_dataframe(spark, rows, TAGGED_SCHEMA)
    assert_same_rows(
        apply_quality_rules(tagged_df, build_language_references(tagged_df))
        .filter("kept")
        .select("doc_id"),
        zip(range(120)),
    )
    assert {
        row.lang
        for row in build_language_references(tagged_df, trusted=["junk0"]).collect()
    } == {"en", "junk0"}


def test_references_distances_and_kept_flags_match_brute_force(strained):
    shift_table = str.maketrans("aeiot", "eioua")
    rng = random.Random(3)
    rows = [
        (
            seed,
            generate_prose(seed, rng.randrange(150)),
            ["en", "xx", None, "en", "rare"][seed % 5],
        )
        for seed in range(44)
    ]
    rows += [
        (seed, generate_prose(seed, rng.randrange(1, 150)).translate(shift_table), "xx")
        for seed in range(50, 80)
    ]
    rows += [
        (80 + seed, transform(generate_prose(seed, 90)), "en")
        for seed, transform in enumerate([*JUNK_TRANSFORMS.values(), keywords])
    ]
    rows += [(90 + seed, text, None) for seed, text in enumerate(EDGE_CASE_TEXTS)]
    tagged_df = create_dataframe(strained, rows, TAGGED_SCHEMA)
    texts_by_lang = {
        tag: [text for _, text, lang in rows if lang == tag] for tag in ("en", "xx")
    }
    references = {
        tag: brute_force.language_reference(texts)
        for tag, texts in texts_by_lang.items()
    }
    for row in apply_quality_rules(
        tagged_df, build_language_references(tagged_df)
    ).collect():
        candidate_references = (
            [references[row.lang]]
            if row.lang in references
            else list(references.values())
        )
        expected = brute_force.quality_verdict(row.text, candidate_references)
        assert (row.kept, row.character_distance, row.word_distance) == pytest.approx(
            expected
        )


def test_empty_tables(spark, no_references):
    assert no_references.collect() == []
    assert (
        build_language_references(
            create_dataframe(spark, [(1, "?!", "en")] * 10, TAGGED_SCHEMA)
        ).collect()
        == []
    )
    assert (
        apply_quality_rules(create_documents_df(spark, []), no_references).collect()
        == []
    )
    model = fit_quality_model(
        create_documents_df(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model == RuleEnsemble(0.0, {})
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_rule_results_agree_with_labels(spark, medium_dir):
    report_df = queries.quality_rule_results(spark, medium_dir)
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(report_df.select(*BASE_COLUMNS), expected_base_rows(docs))
    kept_by_id = collect_as_dict(report_df, "doc_id", "kept")
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    for target_label in (0, 1):
        assert (
            np.mean(
                [
                    kept_by_id[doc_id] == label
                    for doc_id, label in labels
                    if label == target_label
                ]
            )
            >= 0.95
        )


def test_sparse_ensemble_learns_conjunction_and_scores_edge_cases(spark):
    def make_example(seed: int) -> tuple[str, int]:
        """Return a text and its label, which is 0 only if the text is both long and uppercase."""
        is_long, is_uppercase = seed % 2, seed % 3 == 0
        text = generate_prose(seed, 30 + seed % 20 + 200 * is_long)
        return text.upper() if is_uppercase else text, int(
            not (is_long and is_uppercase)
        )

    texts, labels = zip(*map(make_example, range(400)), strict=True)
    docs_df = create_documents_df(
        spark,
        assign_doc_ids([*texts, *EDGE_CASE_TEXTS, generate_prose(1, 150_000)])
        + [(None, None)] * 2,
    )
    model = fit_quality_model(
        docs_df, create_dataframe(spark, assign_doc_ids(labels[:300]), LABEL_SCHEMA)
    )
    assert 0 < len(model.rules) < 40 and any(" AND " in rule for rule in model.rules)

    scored_rows = (
        score_quality(with_conflicting_columns(docs_df, "score", "statistics"), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(300, 400)] == list(
        labels[300:]
    )
    assert scores[None] == scores[400 + EDGE_CASE_TEXTS.index("")]
    for row in score_quality(docs_df, model).select("statistics", "score").collect():
        margin = model.intercept + sum(
            weight
            for rule, weight in model.rules.items()
            if matches_rule(rule, row.statistics)
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_uninformative_features_yield_base_rate_model(spark):
    docs_df = create_documents_df(spark, assign_doc_ids(["aa", "bb", "cc"]))
    assert fit_quality_model(
        docs_df, create_dataframe(spark, assign_doc_ids([1, 1, 0]), LABEL_SCHEMA)
    ) == RuleEnsemble(np.log(1.5), {})


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    report = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert {doc_id for doc_id in labels if report[doc_id].held_out} == held_out
    assert sum(
        report[doc_id].predicted == labels[doc_id] for doc_id in held_out
    ) >= 0.97 * len(held_out)

    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == report
