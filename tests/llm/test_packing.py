"""Tests for packing token ids into training sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm import queries, token_ids
from edgeloom.llm.best_fit import best_fit_decreasing
from edgeloom.llm.packing import (
    tokenize_and_chunk,
    pack_documents,
    assign_pieces_to_sequences,
)
from edgeloom.llm.token_ids import Encoder, load_vocabulary
from edgeloom.llm.vocabularies import resolve_vocabulary_path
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

SPACES = " \t\n\r\x0b\x1c\x85\xa0 ᠎   　"
FRAGMENTS = [*SPACES, " ", " ", *"aé1.'à梦😀", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def expected_pieces(
    docs: list[brute_force.Document], reference_encode, window: int
) -> list[tuple]:
    """Compute the expected ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)`` rows sequentially."""
    pieces = []
    for doc_id, text in docs:
        ids = np.array([*reference_encode(text), 0], "<u4")
        chunks = {
            start: ids[start : start + window] for start in range(0, len(ids), window)
        }
        pieces += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]
    pieces.sort(key=lambda piece: (piece[0] is not None, piece[0], piece[1]))
    placements = brute_force.best_fit_decreasing([piece[2] for piece in pieces], window)
    return [
        (*piece, *placement)
        for piece, placement in zip(pieces, placements, strict=True)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.integers(1, 33))
def test_run_placements_match_sequential_best_fit(data, window):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=20)) * data.draw(
        st.integers(1, 6)
    )
    lengths.sort(reverse=True)
    placements = [
        (
            run.first_window + index // run.per_window,
            run.offset + index % run.per_window * run.length,
        )
        for run in best_fit_decreasing(Counter(lengths), window)
        for index in range(run.pieces)
    ]
    assert placements == brute_force.best_fit_decreasing(lengths, window)


def test_run_count_does_not_grow_with_corpus_size():
    counts = {length: 10**12 // length + length % 7 for length in range(1, 1025)}
    runs = list(best_fit_decreasing(counts, 1024))
    assert (
        sum(run.pieces for run in runs) == sum(counts.values())
        and len(runs) < 10 * 1024
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encode_texts(encoder, texts) == list(map(library, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_library_with_custom_settings_and_small_cache(
    monkeypatch, name
):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 500)
    vocabulary = load_vocabulary(
        resolve_vocabulary_path(None, name), special_as_text=True
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoder = Encoder(vocabulary)
    tokenizer.encode_special_tokens = True
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        [generate_prose(1, 200), "A <|endoftext|> b"],
        [generate_prose(1, 300)],
    ):
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_vocabulary()


def test_placement_matches_reference_with_edge_cases_and_length_skew(
    strained, vocabulary, library
):
    texts = [
        *(generate_prose(seed, seed % 40) for seed in range(150)),
        *["the same"] * 100,
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
    ]
    docs = assign_doc_ids(texts, first_id=-3) + [
        (None, "no id"),
        (500, "twice"),
        (500, "twice"),
    ]
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(create_documents_df(strained, docs), "start", "ids"),
        vocabulary,
        window=64,
    )
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "row", "piece", "turn", "offset"), window=64
    )
    assert {(row.row, row.piece, row["odd.name"]) for row in assigned_df.collect()} == {
        ("extra",) * 3
    }
    assert_same_rows(
        assigned_df.select(*pieces_df.columns, "sequence_id", "offset"),
        expected_pieces(docs, library, 64),
    )


def test_packed_sequences_round_trip_document_tokens(spark, vocabulary, library):
    docs = assign_doc_ids(
        [
            generate_prose(0, 100_000),
            *(generate_prose(seed, 3 * seed) for seed in range(60)),
            *EDGE_CASE_TEXTS,
        ]
    )
    restored = defaultdict(dict)
    for row in pack_documents(
        create_documents_df(spark, docs), vocabulary, end_id=7, pad_id=50_256
    ).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) in (1024, row.n_tokens) and set(ids[row.n_tokens :]) <= {50_256}
        assert sum(piece.length for piece in row.pieces) == row.n_tokens
        for piece in row.pieces:
            restored[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in docs:
        assert [
            token_id for _, ids in sorted(restored[doc_id].items()) for token_id in ids
        ] == [*library(text), 7]


@pytest.mark.parametrize(
    ("text", "n_tokens", "stored"), [("a a a", 4, 4), ("a a", 3, 16), (None, 1, 1)]
)
def test_pads_sequence_unless_length_is_power_of_two(
    spark, vocabulary, text, n_tokens, stored
):
    (row,) = pack_documents(
        create_documents_df(spark, [(1, text)]), vocabulary, window=16
    ).collect()
    assert (row.n_tokens, len(row.ids)) == (n_tokens, 4 * stored)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_pieces_to_sequences(
            create_dataframe(
                spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"
            ),
            window=8,
        )


def test_report_matches_reference_with_low_padding_overhead(spark, medium_dir, library):
    pieces = expected_pieces(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), library, 1024
    )
    report_df = queries.packed_pieces(spark, medium_dir)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
    assert_same_rows(
        report_df,
        [(*piece[:3], zlib.crc32(piece[4]), piece[3], *piece[5:]) for piece in pieces],
    )
    assert sum(piece[2] for piece in pieces) > 0.995 * 1024 * len(
        {piece[5] for piece in pieces}
    )
