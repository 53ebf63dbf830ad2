"""Readers for the corpus tables in a data directory. Each also configures the session's Arrow batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm.batches import configure_arrow_batch_size


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents as ``(doc_id, text, lang, source, n_chars)``."""
    return _read(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages as ``(page_id, url, html)``."""
    return _read(spark, data_dir, "pages")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings as ``(vec_id, embedding, label)``."""
    return _read(spark, data_dir, "embeddings")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data, as ``(item_id, text)``."""
    return _read(spark, data_dir, "benchmark")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``(doc_id, label)``, taking the label from ``label_column``: ``quality`` or ``toxic``."""
    return (
        _read(spark, data_dir, "labels")
        .select("doc_id", label_column)
        .toDF("doc_id", "label")
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure_arrow_batch_size(spark).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
