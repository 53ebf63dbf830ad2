"""Report queries that run each corpus operator over its full input table."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    lit,
    map_from_entries,
    struct,
    try_sum,
    xxhash64,
)

from edgeloom.llm import packing, sentence_pieces, sharding, tables
from edgeloom.llm.clustering import cluster_vectors
from edgeloom.llm.decontamination import mark_contamination
from edgeloom.llm.examples import in_fold
from edgeloom.llm.html_extraction import extract_main_text
from edgeloom.llm.language_references import build_language_references
from edgeloom.llm.licenses import scan_licenses
from edgeloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicate_groups
from edgeloom.llm.quality_classifier import fit_quality_model, score_quality
from edgeloom.llm.quality_rules import apply_quality_rules
from edgeloom.llm.repeats import mark_repeats
from edgeloom.llm.token_ids import load_vocabulary
from edgeloom.llm.toxicity import fit_toxicity, score_toxicity
from edgeloom.llm.vector_codes import encode_vectors, fit_codebooks
from edgeloom.plans.skew import skew_aware_lookup
from edgeloom.plans.workspace import materialize, scratch_folder

DECISION_THRESHOLD = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), NearDuplicateConfig(shingle_words=2, min_percent=80)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template and other boilerplate."""
    return extract_main_text(tables.pages(spark, data_dir))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    marked = mark_contamination(
        _texts(spark, data_dir), tables.read_benchmark(spark, data_dir), window_words=10
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = sentence_pieces.encode_verified(
        _texts(spark, data_dir), sentence_pieces.load_model()
    )
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
        "round_trips",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, distances from its language reference, and pass/fail result."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, build_language_references(docs)).drop(
        "text", "lang"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. ``slot`` is its position in the shard.

    ``grown_shard`` is null because a ninth shard is populated by updating the slot map, not by a function of the id.
    """
    manifest = materialize(sharding.build_manifest(_texts(spark, data_dir)), "manifest")
    store = sharding.SlotMapStore(spark, scratch_folder(spark, "slot-maps").path)
    assignments = sharding.place(
        manifest, sharding.rebalance(manifest, store, shard_count=8)
    )
    columns = (
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )
    return assignments.selectExpr("doc_id", "size", "text_crc32", *columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of three label folds held out."""
    docs = _texts(spark, data_dir)
    held_out = in_fold(folds=3, fold=1)
    model = fit_toxicity(
        docs, tables.read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, "n_clauses")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained with one of four label folds held out."""
    docs = _texts(spark, data_dir)
    held_out = in_fold(folds=4, fold=2)
    model = fit_quality_model(
        docs, tables.read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 or more bytes and return per-document counts and a digest of the remaining text."""
    marked = mark_repeats(_texts(spark, data_dir), min_length=100)
    removed_bytes_sql = (
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return marked.selectExpr(
        "doc_id",
        f"length(kept_bytes) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 1,024-token training sequences, and a checksum of its ids."""
    pieces = packing.tokenize_and_chunk(
        _texts(spark, data_dir), load_vocabulary(), window=1024, end_id=0
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(piece_metadata, window=1024)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantise each embedding and return its eight-entry code, error, per-label error and codebook digest."""
    vectors = tables.read_embeddings(spark, data_dir).select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    # A null label hashes to a non-null join key, so those rows also match their total.
    encoded = materialize(
        encode_vectors(vectors, codebooks).withColumn("key", xxhash64("label")), "codes"
    )
    label_errors = encoded.groupBy("key", col("label").alias("summed")).agg(
        try_sum("error").alias("label_error")
    )
    return (
        skew_aware_lookup(encoded, label_errors, "key")
        .filter("label <=> summed")
        .select(
            "vec_id",
            expr(
                "lower(array_join(transform(code, entry -> lpad(hex(entry), 2, '0')), '')) AS code"
            ),
            "error",
            "label_error",
            lit(_sha256_digest(codebooks.entries)).alias("codebooks_sha256"),
        )
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8), squared distance, per-cluster and total inertia, and centroid digest."""
    clustering = cluster_vectors(
        tables.read_embeddings(spark, data_dir),
        dimension=64,
        k=8,
        rounds=10,
        scale=1024,
        seed=3,
    )
    cluster_inertia = clustering.assignments.groupBy("cluster").agg(
        try_sum("distance").alias("inertia")
    )
    inertia_by_cluster = cluster_inertia.select(
        map_from_entries(collect_list(struct("cluster", "inertia")))
    ).scalar()
    digests = lit([_sha256_digest(centroid) for centroid in clustering.centroids]).cast(
        "array<string>"
    )
    return clustering.assignments.select(
        "*",
        inertia_by_cluster[col("cluster")].alias("cluster_inertia"),
        clustering.assignments.select(try_sum("distance")).scalar().alias("inertia"),
        digests[col("cluster")].alias("centroid_sha256"),
    )


def _sha256_digest(integers: np.ndarray) -> str:
    return hashlib.sha256(
        ",".join(map(str, integers.ravel().tolist())).encode()
    ).hexdigest()


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_documents(spark, data_dir).select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )
