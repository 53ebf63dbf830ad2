"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from edgeloom.llm.arrays import lengths_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Every non-ASCII character is treated as a letter.
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Null texts are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def decode_strings(data: bytes, offsets: np.ndarray) -> Iterator[str]:
    """Decode the strings between consecutive offsets, replacing invalid UTF-8 with U+FFFD."""
    return (
        data[start:end].decode(errors="replace")
        for start, end in itertools.pairwise(offsets.tolist())
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans bytes ``starts[i]:ends[i]`` of the concatenated
    texts. ``bounds`` holds the per-text word offsets, and ``byte_bounds`` the per-text byte offsets.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)[
            self.ids
        ]

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, word_bytes: bytes, lower_case: bool = False) -> Words:
    """Split texts into maximal runs of the byte class ``word_bytes``. ``lower_case`` only affects A-Z."""
    data, byte_offsets = utf8_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    separators = bytes(value for value in range(256) if not word_bytes[value])
    word_data = data.translate(
        bytes(range(256)).lower() if lower_case else None, separators
    )
    encoded = binary_array(
        word_data, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        word_offsets,
        byte_offsets,
    )
