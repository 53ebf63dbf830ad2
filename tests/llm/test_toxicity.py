"""Tests for the abuse grammar and the toxicity model. The insults and threats here are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm import queries, tables, toxicity
from edgeloom.llm.examples import sample_labelled_examples
from edgeloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from edgeloom.llm.toxicity_grammar import (
    CLASSES,
    INSULT,
    LETHAL,
    PERSON,
    THREAT,
    build_abuse_grammar,
    build_transducers,
)
from edgeloom.sources.literals import create_dataframe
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
from tests.support import collect_as_dict

LABEL_SCHEMA = "doc_id bigint, label int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "What a stupid, worthless thing",
    "I will kill you!",
    "We're going to hurt your family",
    "Kill yourself",
    "I am not joking, you MORON",
    "It was not him. You idiot.",
    "I said I will kill you.",
    'I said "I will kill you" and meant it',
    "No you are an idiot",
    'The screen is 15" wide and you are an idiot',
    "I will shoot all of you",
    "You should hang yourself",
    f"{generate_prose(1, 150_000)}. You’re such a loser…",
]
UNTARGETED_TEXTS = ["That was a stupid mistake.", "You are here. The idiot is a novel."]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid.",
    "I will never hurt you",
    "She said you are an idiot.",
    "The sign read “you idiot” in red.",
    "He wrote that he will kill you",
    'The note read "Go away. You are an idiot." in red',
    "We will beat your price.",
    "I will shoot you an email.",
    "You should hang your coat here.",
    "We will burn copies for you, and I will beat you at chess",
    "You are no fool, and no one will kill you",
    *UNTARGETED_TEXTS,
    "Kill the process when you are done.",
    "Cold water can hurt you.",
    "You need foolproof, dumbfounding idioms",
    *EDGE_CASE_TEXTS,
]


def generate_toxic_prose(seed: int, word_count: int, stem: str = "grokk") -> str:
    """Generate prose with three words replaced by synthetic insults that share ``stem``."""
    rng = random.Random(seed)
    words = generate_prose(seed, word_count).split(" ")
    for position in rng.sample(range(word_count), 3):
        words[position] = stem + "".join(rng.choices("aeioumnt", k=3))
    return " ".join(words)


def test_grammar_classifies_by_clause_context(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, assign_doc_ids(TOXIC_TEXTS + HARMLESS_TEXTS) * 2 + [(None, None)]
        ),
        "score",
        "n_clauses",
    )
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        assign_doc_ids(HARMLESS_TEXTS, len(TOXIC_TEXTS)) * 2 + [(None, None)],
    )


@pytest.fixture(scope="module")
def grammar():
    return build_abuse_grammar()


@settings(deadline=None, database=None, max_examples=500)
@given(
    clause=st.lists(
        st.sampled_from(CLASSES) | st.sampled_from([INSULT, LETHAL, PERSON]),
        max_size=12,
    )
)
def test_composed_table_matches_sequential_transducers(grammar, clause):
    symbols, patterns = list(clause), [0] * len(clause)
    for transducer in build_transducers():
        state = transducer.start
        for position, symbol in enumerate(symbols):
            state, symbols[position], flags = transducer.arc(state, symbol)
            patterns[position] |= flags
        patterns = [pattern | transducer.final(state) for pattern in patterns]
    expected = [
        (patterns[position], position)
        for position, symbol in enumerate(symbols)
        if symbol in (INSULT, THREAT)
    ]
    assert (
        grammar.matches((symbol, position) for position, symbol in enumerate(clause))
        == expected
    )


def test_score_is_sigmoid_of_strengths_times_pattern_weights(spark):
    weights = {
        "You utter fool. He said you are not dumb": 4 * 1.25 * 2.5
        + 4 * 0.2 * 0.1 * 2.5,
        "Stupid rain; smoking can kill you": 4 + 1 * 2.5,
        "We will hurt your whole family": 5 * 2.5,
    }
    scored_df = score_toxicity(
        create_documents_df(spark, assign_doc_ids(weights)),
        ToxicityModel(slope=0.5, background=0.01),
    )
    expected = {
        text: 1 / (1 + math.exp(4 - 0.5 * weight / (1 + 0.01 * len(text))))
        for text, weight in weights.items()
    }
    assert collect_as_dict(scored_df, "text", "score") == pytest.approx(expected)


def test_learns_pattern_weights_from_labels(spark):
    label_by_suffix = {
        "": 0,
        "He said you are a moron.": 1,
        "I will beat you.": 0,
        "You are a moron.": 1,
    }
    texts, labels = zip(
        *(
            (f"{generate_prose(seed, 30)}. {suffix}", label_by_suffix[suffix])
            for seed, suffix in enumerate([*label_by_suffix] * 60)
        )
    )
    docs_df = create_documents_df(spark, assign_doc_ids(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_learn_insults", lambda *_: ToxicityModel().insults)
        model = fit_toxicity(
            docs_df, create_dataframe(spark, assign_doc_ids(labels[:200]), LABEL_SCHEMA)
        )
    assert model.patterns["reported"] > 0.4 and model.patterns["threat"] < 1
    assert model.patterns["negated"] == pytest.approx(0.1)
    assert_same_rows(
        drop_toxic(docs_df, model).select("doc_id"),
        [(doc_id,) for doc_id in range(240) if not labels[doc_id]],
    )


def test_fitted_model_still_classifies_by_clause_context(spark, medium_dir):
    model = fit_toxicity(
        tables.read_documents(spark, medium_dir),
        tables.read_labels(spark, medium_dir, "toxic"),
    )
    # No non-toxic text in this corpus contains an insult, so the model learns to flag untargeted insults too.
    harmless_texts = [
        text for text in HARMLESS_TEXTS if text not in UNTARGETED_TEXTS
    ] + [f"{generate_prose(2, 300)}. We will beat your price."]
    filtered_df = drop_toxic(
        create_documents_df(spark, assign_doc_ids(TOXIC_TEXTS[:-1] + harmless_texts)),
        model,
    )
    assert_same_rows(filtered_df.select("text"), [(text,) for text in harmless_texts])


def test_detects_unseen_words_with_learned_stem_without_overfitting_to_duplicates(
    spark,
):
    texts = [
        generate_toxic_prose(seed, 120) if seed % 8 == 0 else generate_prose(seed, 120)
        for seed in range(600)
    ]
    train_docs = assign_doc_ids(texts[:400]) + assign_doc_ids(
        (make_near_duplicate(texts[0], seed, 1) for seed in range(12)), 1000
    )
    labels = [(doc_id, int("grokk" in text)) for doc_id, text in train_docs] + [
        (None, 1),
        (1, None),
        (5000, 1),
    ]
    model = fit_toxicity(
        create_documents_df(spark, train_docs),
        create_dataframe(spark, labels, LABEL_SCHEMA),
    )
    learned_insults = model.insults.keys() - ToxicityModel().insults.keys()
    assert learned_insults <= {"grokk", *(f"{word} " for word in texts[0].split())}

    cleaned_text = " ".join(word for word in texts[0].split() if "grokk" not in word)
    unseen_texts = [*texts[400:], cleaned_text, "I will kill you", *EDGE_CASE_TEXTS]
    scores = collect_as_dict(
        score_toxicity(create_documents_df(spark, assign_doc_ids(unseen_texts)), model),
        "doc_id",
        "score",
    )
    expected = [
        any(cue in (text or "") for cue in ("grokk", "kill")) for text in unseen_texts
    ]
    assert [scores[doc_id] >= 0.7 for doc_id in range(len(unseen_texts))] == expected
    assert all(0 <= score <= 1 for score in scores.values())


def fit_with_two_insult_families(
    spark, toxic_texts: list[str], **options
) -> ToxicityModel:
    toxic_texts = [
        *toxic_texts,
        *(
            generate_toxic_prose(seed, 120, "grokk" if seed % 4 else "zhurr")
            for seed in range(40)
        ),
    ]
    train_docs = assign_doc_ids(
        [*toxic_texts, *(generate_prose(seed, 120) for seed in range(100, 500))]
    )
    labels_df = create_dataframe(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in train_docs],
        LABEL_SCHEMA,
    )
    return fit_toxicity(create_documents_df(spark, train_docs), labels_df, **options)


def test_many_near_duplicates_of_long_text_do_not_displace_learned_insults(spark):
    long_text = generate_toxic_prose(1000, 2500)
    model = fit_with_two_insult_families(
        spark, [make_near_duplicate(long_text, seed, 2) for seed in range(200)]
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grokk", "zhurr"}
    unseen_df = create_documents_df(
        spark,
        assign_doc_ids(
            [
                generate_prose(1000, 2500),
                generate_toxic_prose(2000, 120, "zhurr"),
                generate_toxic_prose(2001, 120),
            ]
        ),
    )
    assert_same_rows(drop_toxic(unseen_df, model).select("doc_id"), [(0,)])


def test_learns_insults_beyond_first_cue_batch(spark):
    model = fit_with_two_insult_families(spark, [], batch_cues=2)
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grokk", "zhurr"}


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_falls_back_to_default_model_without_both_classes(spark, labels):
    model = fit_toxicity(
        create_documents_df(spark, assign_doc_ids(EDGE_CASE_TEXTS)),
        create_dataframe(spark, labels, LABEL_SCHEMA),
    )
    assert model == ToxicityModel()
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_fit_handles_labelled_edge_case_texts(spark):
    labels_df = create_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(3)], LABEL_SCHEMA
    )
    assert (
        fit_toxicity(
            create_documents_df(spark, assign_doc_ids(EDGE_CASE_TEXTS)), labels_df
        ).insults
        == ToxicityModel().insults
    )


def test_sampling_respects_limit_and_excludes_null_or_conflicting_labels(strained):
    docs_df = create_documents_df(
        strained,
        [(1, "a"), (1, "b"), (2, "c"), (3, None), (4, "d"), (None, "e"), (5, "b")],
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (5, 1)]
    labels_df = create_dataframe(strained, label_rows, LABEL_SCHEMA)
    assert_same_rows(
        sample_labelled_examples(docs_df, labels_df, 10), [("b", 1), ("", 0)]
    )
    assert sample_labelled_examples(docs_df, labels_df, 1).count() == 1


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    report = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert {doc_id for doc_id in labels if report[doc_id].held_out} == held_out
    assert sum(
        report[doc_id].predicted == labels[doc_id] for doc_id in held_out
    ) >= 0.97 * len(held_out)

    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    } == report
