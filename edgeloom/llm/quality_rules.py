"""Reject documents whose character or common-word distributions do not match a reference language.

A document's character-class and common-word histograms are compared with its language's row from
``build_language_references`` using Jensen-Shannon distance, which ranges from 0 to 1. If ``lang`` is
missing, null or has no reference, the nearest of the corpus's major languages is used instead.

The result depends only on the text and language tag, so duplicate rows and null ids need no special
handling. Null text is treated as empty, text is never truncated, and empty input produces no rows.
"""

from __future__ import annotations

import base64
import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    to_json,
    xxhash64,
)

from edgeloom.llm.arrays import parent_indices
from edgeloom.llm.batches import OutputColumns, add_columns
from edgeloom.llm.steps import pack, unpack_columns
from edgeloom.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_histograms,
    count_word_characters,
    word_counts,
)
from edgeloom.llm.words import LETTERS_AND_DIGITS, Words, split_words
from edgeloom.plans.skew import broadcast_if_small, lookup
from edgeloom.session import max_broadcast_rows

# A major language has at least this share of all reference documents, so there are at most fifty.
MAJOR_CLASS_SHARE = 0.02

QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    A document fails outright if it has fewer than ``min_words`` words, or if over ``max_repeat_percent``
    of them are in repeated five-word windows. Otherwise each distance must be within its threshold,
    widened to allow for sampling noise at that histogram size. A distance check is skipped for text
    shorter than its minimum sample size (``guard_characters`` or ``guard_words``).
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    character_distance: float = 0.18
    word_distance: float = 0.33
    guard_characters: int = 200
    guard_words: int = 50


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``QUALITY_RESULT_SCHEMA`` columns. A distance is null if the text is too short or has no reference."""
    reference_struct = struct("class_shares", "words", "word_shares")
    reference_count, total_documents = references.select(
        count("*"), F.sum("documents")
    ).first()
    major_languages = references.where(
        col("documents") >= MAJOR_CLASS_SHARE * (total_documents or 0)
    )
    references_by_lang = references.select(
        xxhash64("lang").alias("tag"),
        to_json(array(reference_struct)).alias("references"),
    )

    join_key = (
        xxhash64("document.lang") if "lang" in docs.columns else lit(0).cast("bigint")
    )
    keyed_docs = pack(docs).withColumn("tag", join_key)
    # A broadcast join is unaffected by skew, so the dominant language needs no salting.
    max_rows_hint = (
        0 if reference_count <= max_broadcast_rows(docs.sparkSession) else math.inf
    )
    keyed_docs = lookup(
        keyed_docs,
        broadcast_if_small(references_by_lang, reference_count),
        "tag",
        "left",
        max_rows_hint,
    )
    fallback = major_languages.select(to_json(collect_list(reference_struct))).scalar()
    keyed_docs = keyed_docs.withColumn("references", coalesce("references", fallback))
    evaluated = add_columns(
        keyed_docs,
        partial(_evaluate_quality_batch, limits=limits),
        QUALITY_RESULT_SCHEMA,
        drop=["tag", "references"],
    )
    return unpack_columns(evaluated, *evaluated.drop("text", "document").columns)


def jensen_shannon_distances(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and a reference distribution."""

    def entropy(probabilities: np.ndarray) -> np.ndarray:
        return -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=-1)

    probabilities = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.maximum(
            entropy((probabilities + reference) / 2)
            - (entropy(probabilities) + entropy(reference)) / 2,
            0,
        )
    )


def _word_histograms(words: Words, common_words: list[bytes]) -> np.ndarray:
    n_bins = len(common_words) + 1
    bin_indices = (
        pc.index_in(words.vocabulary, pa.array(common_words, pa.large_binary()))
        .fill_null(n_bins - 1)
        .to_numpy()
    )
    flat_indices = parent_indices(words.bounds) * n_bins + bin_indices[words.ids]
    return np.bincount(flat_indices, minlength=len(words.counts) * n_bins).reshape(
        -1, n_bins
    )


def _compare_to_reference(
    histograms: np.ndarray,
    reference: list[float],
    max_distance: float,
    min_sample_size: int,
) -> np.ndarray:
    """Return two rows: the distances from ``reference``, and their squares minus the allowed divergence.

    Both are NaN for histograms with fewer than ``min_sample_size`` items.
    """
    distances = jensen_shannon_distances(histograms, np.array(reference))
    sample_sizes = histograms.sum(axis=1)
    # The expected divergence of n samples from their source distribution is bins / (8 n ln 2); allow twice that.
    max_divergence = max_distance**2 + len(reference) / (
        4 * math.log(2) * np.maximum(sample_sizes, 1)
    )
    return np.where(
        sample_sizes >= min_sample_size,
        [distances, distances**2 - max_divergence],
        np.nan,
    )


def _evaluate_quality_batch(
    batch: pa.RecordBatch, limits: QualityThresholds
) -> OutputColumns:
    counts = word_counts(batch["text"])
    char_histograms = character_histograms(batch["text"])
    is_repetitive = (
        100 * counts.repeated_words > limits.max_repeat_percent * counts.words
    )
    base_failed = (counts.words < limits.min_words) | is_repetitive

    min_scores = np.full((2, 2, len(batch)), np.nan)
    encoded_references = batch["references"].dictionary_encode()
    for dictionary_index, references_json in enumerate(
        encoded_references.dictionary.to_pylist()
    ):
        row_indices = np.flatnonzero(
            encoded_references.indices.to_numpy() == dictionary_index
        )
        words = split_words(
            batch["text"].take(row_indices), LETTERS_AND_DIGITS, lower_case=True
        )
        for reference in json.loads(references_json):
            word_histograms = _word_histograms(
                words, list(map(base64.b64decode, reference["words"]))
            )
            char_scores = _compare_to_reference(
                char_histograms[row_indices],
                reference["class_shares"],
                limits.character_distance,
                limits.guard_characters,
            )
            word_scores = _compare_to_reference(
                word_histograms,
                reference["word_shares"],
                limits.word_distance,
                limits.guard_words,
            )
            min_scores[..., row_indices] = np.fmin(
                min_scores[..., row_indices], [char_scores, word_scores]
            )

    symbol_counts = char_histograms[:, CHARACTER_CLASSES.index("symbol")]
    base_metrics = (
        counts.words,
        count_word_characters(char_histograms),
        symbol_counts,
        counts.duplicate_lines,
        counts.repeated_words,
    )
    distances = (pa.array(values, from_pandas=True) for values in min_scores[:, 0])
    return (
        *base_metrics,
        base_failed,
        ~(base_failed | (min_scores[:, 1] > 0).any(axis=0)),
        *distances,
    )
