"""Labelled training examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from edgeloom.plans.skew import broadcast_if_small

MAX_EXAMPLES = 20_000


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct ``(text, label)`` rows by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; invalid rows and ids with conflicting labels are
    dropped. Duplicate ids keep the lexicographically greatest text, and null text is treated as empty.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    sample = (
        doc_labels.filter("label = highest")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = texts.join(broadcast_if_small(sample, max_examples), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
