"""Tests for the encoder's word cache, which avoids tokenizing the same word twice."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm.token_ids import Encoder, load_vocabulary


class CountingTokenizer:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.words = tokenizer, []

    def encode(self, words: list[str], **options: bool):
        self.words += words
        return self.tokenizer.encode(words, **options)


def test_word_is_encoded_once_regardless_of_trailing_punctuation():
    encoder = Encoder(load_vocabulary())
    tokenizer_spy = encoder._tokenizer = CountingTokenizer(encoder._tokenizer)
    for punctuation in ".,!?":
        encoder.encode(pa.array([f" river{punctuation} café{punctuation}"]))
    assert sorted(tokenizer_spy.words) == sorted([" river", " café", *".,!?"])


def test_splitting_at_punctuation_matches_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    tokenizer.add_tokens(["a!b"])
    tokenizer.save(str(tmp_path / "added.json"))
    encoder = Encoder(load_vocabulary(tmp_path / "added.json"))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.sampled_from([*"ab1é×÷ÿ梦….,;:!?)' \n", "'s", "a!b"]), max_size=14
        ).map("".join)
    )
    def assert_ids_match(text):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()
