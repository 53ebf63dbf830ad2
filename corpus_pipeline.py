"""Corpus pipeline: toxicity filtering, near and exact-substring deduplication, decontamination and tokenization.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, where ``DATA_DIR`` holds the Parquet
tables ``documents``, ``labels`` and ``benchmark``.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``.
Null and empty texts pass through every stage. Rows are deduplicated on id and text. A row with a
null id is filtered and encoded, but not compared with other documents. Every stage processes
texts of any length without truncation, and returns no rows for an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, size, when

from edgeloom.llm import sentence_pieces, tables
from edgeloom.llm.batches import configure_arrow_batch_size
from edgeloom.llm.decontamination import drop_contaminated
from edgeloom.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from edgeloom.llm.repeats import remove_repeats
from edgeloom.llm.steps import CorpusWorkspace, pack, unpack_columns
from edgeloom.llm.toxicity import drop_toxic, fit_toxicity
from edgeloom.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the moderators' labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, tables.read_labels(spark, sf_dir, "toxic"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80% or more."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs, NearDuplicateConfig(shingle_words=5, min_percent=80)
    )


def without_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 100 or more bytes, update ``n_chars``, and drop documents left blank."""
    configure_arrow_batch_size(spark)
    deduped = remove_repeats(
        pack(docs).withColumn("doc_id", col("document.doc_id")), min_length=100
    )
    had_repeats = size("repeated_spans") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(had_repeats, length).otherwise(col("document.n_chars"))
        deduped = deduped.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return unpack_columns(deduped.filter(~had_repeats | col("text").rlike(r"\S")))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(
        docs, tables.read_benchmark(spark, sf_dir), window_words=10
    )


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and their count, ``n_tokens``, overwriting both if present."""
    configure_arrow_batch_size(spark)
    encoded = sentence_pieces.encode(docs, sentence_pieces.load_model())
    return encoded.drop("text").withColumn(
        "n_tokens", coalesce(array_size("ids"), lit(0)).cast("bigint")
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_strings),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back as the next input."""
    docs = tables.read_documents(spark, sf_dir)
    with CorpusWorkspace(spark, "corpus") as workspace:
        for _, stage in STAGES:
            previous, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous)
        return workspace.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as SentencePiece ids."
    )
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
