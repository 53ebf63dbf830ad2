"""Per-document text statistics used by the quality operators."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import (
    merge_spans,
    parent_indices,
    pair_ids,
    concat_ranges,
    sums,
    window_ids,
    window_starts,
)
from edgeloom.llm.words import (
    NOT_WHITE_SPACE,
    Words,
    byte_class,
    split_words,
    decode_strings,
    utf8_bytes,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
    "other",
)
# These ASCII characters have an explicit class; all others are classified by Unicode general category.
CLASS_MEMBERS = {"space": " \t\n\v\f\r", "exclamation": "!?", "symbol": "#*$%&|<>"}
CATEGORY_CLASSES = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}

REPEAT_WINDOW_WORDS = 5
NOT_LINE_FEED = byte_class(rb"[^\n]")


def _char_class_index(character: str) -> int:
    category = unicodedata.category(character)
    explicit_class = next(
        (name for name, members in CLASS_MEMBERS.items() if character in members), None
    )
    return CHARACTER_CLASSES.index(
        explicit_class
        or CATEGORY_CLASSES.get(category)
        or CATEGORY_CLASSES.get(category[0], "other")
    )


# Code points beyond the Basic Multilingual Plane are clipped to the last entry, whose class is "other".
CLASS_OF_CODE_POINT = np.array(
    [_char_class_index(chr(code)) for code in range(2**16)], np.uint8
)


@dataclass(frozen=True)
class WordCounts:
    """Word and line counts per text. Words are split on ASCII whitespace, and lines on line feeds.

    ``lines`` counts lines with at least one word, and ``duplicate_lines`` those identical to an earlier line.
    ``repeated_words`` counts words covered by a 5-gram that occurs at least twice in the text, and
    ``stutters`` counts words identical to the preceding word.
    """

    words: np.ndarray
    distinct_words: np.ndarray
    repeated_words: np.ndarray
    stutters: np.ndarray
    lines: np.ndarray
    duplicate_lines: np.ndarray


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, returning one row per text."""
    histograms = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for row, text in enumerate(decode_strings(*utf8_bytes(texts))):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        histograms[row] = np.bincount(
            CLASS_OF_CODE_POINT.take(code_points, mode="clip"),
            minlength=histograms.shape[1],
        )
    return histograms


def count_word_characters(histograms: np.ndarray) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    return histograms.sum(axis=1) - histograms[:, CHARACTER_CLASSES.index("space")]


def word_counts(texts: pa.Array) -> WordCounts:
    words = split_words(texts, NOT_WHITE_SPACE)
    row_indices = parent_indices(words.bounds)
    word_ids = pair_ids(row_indices, words.ids)

    starts = window_starts(words.bounds, REPEAT_WINDOW_WORDS)
    ngram_ids = window_ids(word_ids, REPEAT_WINDOW_WORDS)[starts]
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    span_starts, span_ends = merge_spans(starts, starts + REPEAT_WINDOW_WORDS)
    repeated_counts = np.bincount(
        row_indices[concat_ranges(span_starts, span_ends - span_starts)],
        minlength=len(texts),
    )

    consecutive_duplicates = np.bincount(
        row_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=len(texts)
    )
    distinct_counts = sums(_first_occurrence_mask(word_ids), words.bounds)
    return WordCounts(
        words.counts,
        distinct_counts,
        repeated_counts,
        consecutive_duplicates,
        *_line_counts(texts, words),
    )


def _line_counts(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = split_words(texts, NOT_LINE_FEED)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_first = _first_occurrence_mask(pair_ids(parent_indices(lines.bounds), lines.ids))
    return sums(has_word, lines.bounds), sums(has_word & ~is_first, lines.bounds)


def _first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of each id's first occurrence. Assumes ids were assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
