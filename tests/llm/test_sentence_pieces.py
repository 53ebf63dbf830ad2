"""Tests that encoding and decoding match the ``sentencepiece`` library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from edgeloom.llm import queries, sentence_pieces
from edgeloom.llm.arrays import lengths_to_offsets
from edgeloom.llm.piece_lattice import NO_PIECE, Segmenter
from edgeloom.llm.sentence_pieces import decode, encode, load_model
from edgeloom.sources.literals import create_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two leading, three   inside and one trailing ",
    " " * 70 + "x",
    "<s> <unk> <0x41> </s>",
    "if (x) {\r\n\treturn 12345;\r\n}",
    "漢字とかな 𒀀 ᚠᚢᚦ",
    "a" * 100_001,
    generate_prose(1, 100_000),
]


@pytest.fixture(scope="module")
def model():
    return load_model()


def build_small_model(scores: dict[str, float], model_type: int) -> bytes:
    """Build a minimal serialized model without byte fallback pieces."""
    proto = ModelProto(
        trainer_spec={"model_type": model_type}, normalizer_spec={"name": "identity"}
    )
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(-5, -1), max_size=14
    ),
    st.lists(st.text("aaabbc", min_size=1, max_size=20), min_size=1, max_size=5),
)
def test_lattice_relaxation_matches_bpe_merges_including_ties(multi_char_scores, words):
    scores = {"▁": -9, "a": -9, "b": -9, **multi_char_scores}
    processor = SentencePieceProcessor(
        model_proto=build_small_model(scores, TrainerSpec.BPE)
    )
    pieces = list(scores)
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    piece_indices, _ = Segmenter(scores, is_bpe=True).segment(
        code_points, lengths_to_offsets(list(map(len, words)))
    )
    expected = [
        piece
        for word in words
        for piece in processor.encode(word, out_type=str)[1:]
        if "c" not in piece
    ]
    assert [pieces[index] for index in piece_indices if index != NO_PIECE] == expected


def test_encoding_matches_library_and_round_trips(spark, model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_BYTES", 100)
    processor = SentencePieceProcessor(model_proto=model.serialized)
    docs = [*assign_doc_ids(TEXTS), (None, "x"), (None, "x")]
    encoded_df = encode(
        with_conflicting_columns(create_documents_df(spark, docs), "ids", "decoded"),
        model,
    )
    result_df = decode(encoded_df, model, into="decoded").select(
        "doc_id", "ids", "decoded", "`odd.name`"
    )
    expected = [
        (doc_id, None if text is None else processor.encode(text), text, "extra")
        for doc_id, text in docs
    ]
    assert_same_rows(result_df, expected)


def test_unigram_encoding_selects_highest_scoring_path(spark, tmp_path):
    rng = random.Random(2)
    pieces = {
        *"▁abc",
        *(
            prefix + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for prefix in ["", "▁"] * 40
        ),
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_small_model(
            {piece: -rng.uniform(2, 9) for piece in sorted(pieces)}, TrainerSpec.UNIGRAM
        )
    )
    processor = SentencePieceProcessor(model_file=str(path))
    docs = assign_doc_ids("".join(rng.choices("aaabbbcc  z", k=60)) for _ in range(100))
    for row in encode(create_documents_df(spark, docs), load_model(path)).collect():
        # Ignore order: paths made of the same pieces tie on score.
        assert sorted(row.ids) == sorted(processor.encode(row.text))
        assert processor.decode(row.ids) == processor.decode(processor.encode(row.text))


def test_decode_handles_special_invalid_and_null_ids(spark, model):
    word_ids = SentencePieceProcessor(model_proto=model.serialized).encode("word")
    rows = [
        (1, [1, *word_ids, 2]),
        (2, [*word_ids, -1, 10**6, None]),
        (3, [model.byte_ids[0xFF]]),
        (4, []),
        (5, None),
    ]
    decoded_df = decode(
        create_dataframe(spark, rows, "doc_id bigint, ids array<int>"), model
    ).drop("ids")
    assert_same_rows(
        decoded_df, [(1, "word"), (2, "word ⁇  ⁇  ⁇ "), (3, "�"), (4, ""), (5, None)]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(create_documents_df(spark, []), model), model).collect() == []


def test_report_ids_match_library(spark, model, medium_dir):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [(doc_id, processor.encode(text)) for doc_id, text in docs]
    assert_same_rows(
        queries.piece_ids(spark, medium_dir),
        [(doc_id, ids, len(ids), True) for doc_id, ids in expected],
    )
