"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word per task."""

from __future__ import annotations

import functools
import itertools
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from edgeloom.llm.arrays import lengths_to_offsets, concat_ranges
from edgeloom.llm.vocabularies import resolve_vocabulary_path
from edgeloom.llm.words import binary_array, byte_class, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Approximate per-task cache limit, measured in bytes of distinct words.
REMEMBERED_BYTES = 2**23

ASCII_SPACE = byte_class(rb"[\x20\x09-\x0D]")
ASCII_GRAPHIC = byte_class(rb"[\x21-\x7E]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Split these from the preceding word, so that the word is not re-encoded for each trailing punctuation mark.
PUNCTUATION = ".,;:!?)"
ASCII_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
# In UTF-8, the letters from U+00C0 to U+00FF are this lead byte followed by a byte in this class.
LATIN_LEAD = 0xC3
LATIN_LETTER = byte_class(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task. Its size is independent of the corpus."""

    definition: str
    special_as_text: bool
    encodes_words_apart: bool
    punctuation: bytes = b""


def load_vocabulary(
    path: str | os.PathLike | None = None, special_as_text: bool = False
) -> Vocabulary:
    """Load a ``tokenizers`` file, or the default tokenizer in ``TOKENIZER_DIR`` if no path is given.

    A special token that appears literally in a text gets its special id, unless ``special_as_text`` is set.
    """
    definition = resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    parsed = json.loads(definition)
    added_token_chars = "".join(token["content"] for token in parsed["added_tokens"])
    punctuation = "".join(
        char for char in PUNCTUATION if char not in added_token_chars
    ).encode()
    return Vocabulary(
        definition,
        special_as_text,
        _can_encode_words_independently(parsed),
        punctuation,
    )


class Encoder:
    """A caching encoder equivalent to tokenizing whole texts without BOS/EOS tokens, truncation or padding."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._vocabulary.encodes_words_apart:
            is_boundary[_word_ends(data)] = True
            is_boundary[
                _find_punctuation_after_words(data, self._vocabulary.punctuation)
            ] = True
        word_offsets = np.flatnonzero(is_boundary)
        indices = self._number(binary_array(data, word_offsets))
        lengths = np.diff(self._bounds)[indices]
        return (
            self._ids[concat_ranges(self._bounds[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.encode_special_tokens = self._vocabulary.special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._remembered, self._ids, self._bounds = (
            0,
            np.zeros(0, ID_TYPE),
            lengths_to_offsets([]),
        )

    def _number(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        if self._remembered > REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, distinct, itertools.repeat(-1)),
            np.int64,
            len(distinct),
        )
        if new_words := distinct[cache_indices < 0].tolist():
            cache_indices[cache_indices < 0] = len(self._places) + np.arange(
                len(new_words)
            )
            self._places.update(zip(new_words, itertools.count(len(self._places))))
            self._remembered += sum(map(len, new_words))
            texts = [word.decode(errors="replace") for word in new_words]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(new_words)
            )
            self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
            self._ids = np.append(self._ids, np.array(encoding.ids, ID_TYPE))
        return cache_indices[dict_encoded.indices.to_numpy()]


def _can_encode_words_independently(definition: dict) -> bool:
    """Return True if no token can span a word and its trailing whitespace, as in plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    depends_on_context = definition["normalizer"] or pre_tokenizer.get(
        "add_prefix_space"
    )
    spans_spaces = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in definition["added_tokens"]
    )
    return splits_words and not depends_on_context and not spans_spaces


def _word_ends(data: bytes) -> np.ndarray:
    """Return the byte offsets of ASCII whitespace that follows a known non-whitespace character."""
    byte_values = np.frombuffer(data, np.uint8)
    offsets = np.flatnonzero(np.frombuffer(data.translate(ASCII_SPACE), bool)[2:]) + 2
    prev_bytes = byte_values[offsets - 1]
    is_multibyte_non_space = (prev_bytes >= 0x80) & ~np.isin(
        byte_values[offsets - 2], WIDE_SPACE_BYTES
    )
    return offsets[
        np.frombuffer(ASCII_GRAPHIC, bool)[prev_bytes] | is_multibyte_non_space
    ]


def _find_punctuation_after_words(data: bytes, marks: bytes) -> np.ndarray:
    """Return the byte offsets of ``marks`` that follow a known letter or digit. No token spans these boundaries."""
    byte_values = np.frombuffer(data, np.uint8)
    offsets = (
        np.flatnonzero(
            np.frombuffer(
                data.translate(bytes(byte in marks for byte in range(256))), bool
            )[2:]
        )
        + 2
    )
    prev_bytes = byte_values[offsets - 1]
    is_latin = (byte_values[offsets - 2] == LATIN_LEAD) & np.frombuffer(
        LATIN_LETTER, bool
    )[prev_bytes]
    return offsets[np.frombuffer(ASCII_ALPHANUMERIC, bool)[prev_bytes] | is_latin]
