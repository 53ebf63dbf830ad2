"""Build per-language reference distributions of characters and words from the corpus itself."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lit,
    log2,
    median,
    percentile,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from edgeloom.llm.batches import SLICE_BYTES, OutputColumns, map_slices
from edgeloom.llm.steps import CorpusWorkspace
from edgeloom.llm.text_statistics import CHARACTER_CLASSES, character_histograms
from edgeloom.llm.words import LETTERS_AND_DIGITS, split_words
from edgeloom.plans.ordering import top_rows_per_key

# Maximum Jensen-Shannon distance between a language's character class distribution and the corpus baseline.
MAX_CLASS_DISTANCE = 0.25
# Minimum ratio of a language's common-word share to that of the corpus baseline.
MIN_COMMON_WORD_RATIO = 1 / 3
# Below this share of spaces, a script is treated as not space-delimited.
MIN_SPACE_SHARE = 0.05


def build_language_references(
    docs: DataFrame,
    num_common_words: int = 20,
    min_documents: int = 10,
    trusted: Collection[str] = (),
) -> DataFrame:
    """Return ``(lang, documents, class_shares, words, word_shares)`` for each valid language tag in ``lang``.

    Each character class share is the median over the tag's documents, which makes it robust to junk.
    ``words`` holds the ``num_common_words`` most frequent words, with ties broken by sort order. The
    last element of ``word_shares`` is the combined share of all other words.

    Null tags and tags with fewer than ``min_documents`` non-empty texts are excluded. A reference built
    from junk would accept that junk, so a tag that is not ``trusted`` must also resemble the corpus
    baseline in its character distribution (counting spaces as letters) and its share of common words.
    Empty input returns no rows.
    """
    texts = docs.select("lang", "text").filter("lang IS NOT NULL AND text <> ''")
    with CorpusWorkspace(docs.sparkSession, "languages") as workspace:
        profiles = _char_class_distributions(texts).filter(
            col("documents") >= min_documents
        )
        profiles = workspace.store(
            profiles.join(_word_distributions(texts, num_common_words), "lang")
        )
        return workspace.keep(workspace.store(_drop_outliers(profiles, trusted)))


def _char_class_distributions(texts: DataFrame) -> DataFrame:
    schema = ", ".join(["lang string", *(f"{name} int" for name in CHARACTER_CLASSES)])
    # Quantising shares to thousandths bounds the aggregation state of the exact median.
    medians = array(*(median(name) + 1 for name in CHARACTER_CLASSES)).alias("medians")
    profiles = (
        map_slices(texts, _char_class_permille, schema)
        .groupBy("lang")
        .agg(count("*").alias("documents"), medians)
    )
    return profiles.select(
        "lang", "documents", _normalise(col("medians")).alias("class_shares")
    )


def _word_distributions(texts: DataFrame, num_common_words: int) -> DataFrame:
    counts = map_slices(
        texts,
        _count_words,
        "lang string, word binary, uses bigint",
        slice_bytes=4 * SLICE_BYTES,
    )
    counts = (
        counts.groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 0")
    )
    ranked = top_rows_per_key(
        counts, "lang", num_common_words + 1, desc("uses"), "word"
    )
    common_words = sort_array(
        collect_list(when(col("position") > 1, struct("position", "word", "uses")))
    )
    word_stats = ranked.groupBy("lang").agg(
        common_words.alias("common"),
        (2 * F.max("uses") - F.sum("uses")).alias("others"),
    )
    shares = _normalise(array_append("common.uses", col("others")))
    return word_stats.select(
        "lang", col("common.word").alias("words"), shares.alias("word_shares")
    )


def _drop_outliers(profiles: DataFrame, trusted: Collection[str]) -> DataFrame:
    """Drop untrusted tags that deviate from the baseline: the median of each share, weighted by document count."""

    def weighted_median(share: Column) -> Column:
        return percentile(F.round(share, 4), 0.5, col("documents"))

    shares = {
        name: col("class_shares")[index] for index, name in enumerate(CHARACTER_CLASSES)
    }
    space_share = shares.pop("space")
    common_share = 1 - element_at("word_shares", -1)
    shares["letter"] += space_share
    baseline = struct(
        array(*map(weighted_median, shares.values())).alias("shares"),
        weighted_median(common_share).alias("common"),
    )
    divergence = _jensen_shannon_divergence(
        array(*shares.values()), _normalise(col("typical.shares"))
    )
    has_common_words = (space_share < MIN_SPACE_SHARE) | (
        common_share >= MIN_COMMON_WORD_RATIO * col("typical.common")
    )
    is_language = (
        col("lang").isin(list(trusted))
        | (divergence <= MAX_CLASS_DISTANCE**2) & has_common_words
    )
    return (
        profiles.withColumn("typical", profiles.select(baseline).scalar())
        .filter(is_language)
        .drop("typical")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalise(values: Column) -> Column:
    return zip_with(
        values,
        array_repeat(_array_sum(values), size(values)),
        lambda value, total: value / total,
    )


def _jensen_shannon_divergence(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon divergence, in bits, between two arrays of positive probabilities."""
    return _array_sum(
        zip_with(
            left,
            right,
            lambda p, q: (p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))) / 2,
        )
    )


def _char_class_permille(batch: pa.RecordBatch) -> OutputColumns:
    histograms = character_histograms(batch["text"])
    return batch["lang"], *np.rint(1000 * histograms.T / histograms.sum(axis=1)).astype(
        np.int32
    )


def _count_words(batch: pa.RecordBatch) -> OutputColumns:
    """Count word occurrences per language. Each language's total is emitted as a row with a null word."""
    words = split_words(batch["text"], LETTERS_AND_DIGITS, lower_case=True)
    languages = batch["lang"].dictionary_encode()
    language_ids = languages.indices.to_numpy().astype(np.int64)
    pairs, counts = np.unique(
        np.repeat(language_ids, words.counts) << 32 | words.ids, return_counts=True
    )
    totals = np.bincount(language_ids, words.counts).astype(np.int64)
    return (
        languages.dictionary.take(np.append(pairs >> 32, np.arange(len(totals)))),
        pa.concat_arrays(
            [
                words.vocabulary.take(pairs.astype(np.int32)),
                pa.nulls(len(totals), pa.large_binary()),
            ]
        ),
        np.append(counts, totals),
    )
