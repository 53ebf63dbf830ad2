"""Shared helpers for multi-job Spark operators: intermediate storage, document keys and column packing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from edgeloom.plans.workspace import ShuffleCleanupWorkspace

# Composite document key for intermediate tables. The hash distinguishes different texts with the same id.
DOCUMENT_KEY = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash int"


class CorpusWorkspace(ShuffleCleanupWorkspace):
    """Workspace for corpus jobs, whose shuffle output is as large as the corpus and is never reused."""


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent broadcasting a table that scales with the corpus, so sample runs use the same plan as full runs."""
    return df.hint("merge")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_hash, text)`` from the documents."""
    return docs.select(
        col("doc_id").cast("bigint"), F.hash("text").alias("text_hash"), "text"
    )


def pack(docs: DataFrame) -> DataFrame:
    """Keep ``text`` and nest the other columns in a struct, so columns added by an operator cannot overwrite them."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("document"))


def unpack_columns(packed: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the packed columns in their original order, with the current ``text`` and the ``added_columns``."""
    document = col("document")
    for name in ("text", *added_columns):
        document = document.withField(name, col(name))
    return packed.select(document.alias("document")).select("document.*")
