"""Partition a corpus's suffixes by content, so that all copies of a string land in the same small suffix array.

1. Assign each window of ``min_length`` bytes an *anchor* (minimizer): the minimum hash of its short
   n-grams. Equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*.
2. Count the anchors and drop passages whose anchor is unique, without shuffling any text.
3. If an anchor has more distinct passages than one task should sort, re-bucket them using longer
   n-grams, as a radix sort splits a bucket by its next digit. The longest n-gram is the whole window.

Hashes are used only for partitioning. Equality is decided by comparing bytes.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    size,
    struct,
    when,
    xxhash64,
)

from edgeloom.llm.arrays import reduce_windows, concat_ranges, window_hashes
from edgeloom.llm.batches import OutputColumns, map_slices
from edgeloom.llm.steps import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    CorpusWorkspace,
    disable_broadcast,
    select_keyed_texts,
)
from edgeloom.llm.words import utf8_bytes
from edgeloom.plans.skew import broadcast_if_small, skew_aware_lookup, find_uneven_keys
from edgeloom.plans.workspace import save_with_metrics

BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([value])) for value in range(256)], np.uint64
)
# Keep slices small enough for their working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

PASSAGE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, anchor bigint, passage binary"


def find_shared_passages(
    docs: DataFrame, min_length: int, bucket_rows: int, workspace: CorpusWorkspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return each document's passage spans with repeated anchors, and the passages with frequent anchors.

    The first result is a stored table with two arrays of ``(anchor, start, length)``: ``frequent`` for
    anchors with more than ``bucket_rows`` passages, and ``ordinary`` for the rest. The second result is
    ``None`` if no anchor is frequent.
    """
    if min_length < 1 or bucket_rows < 1:
        raise ValueError("min_length and bucket_rows must be positive")
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, anchor bigint, start int, length int, periodic boolean"
    )
    compute_anchors = partial(_compute_anchors_batch, min_length=min_length)
    spans, span_count = workspace.store_counted(
        map_slices(texts, compute_anchors, schema, "text", SLICE_BYTES)
    )
    # Count a periodic passage twice, since it may repeat a window within itself.
    anchor_counts = spans.groupBy("anchor").agg(
        F.sum(col("periodic").cast("int") + 1).alias("count")
    )
    repeated_anchors = workspace.store(
        anchor_counts.filter("count > 1").selectExpr(
            "anchor", f"count > {bucket_rows} AS is_frequent"
        )
    )
    span = struct("anchor", "start", "length")
    doc_spans = skew_aware_lookup(
        spans.drop("periodic"),
        disable_broadcast(repeated_anchors),
        "anchor",
        count=span_count,
    )
    doc_spans = doc_spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(when(~col("is_frequent"), span)).alias("ordinary"),
        collect_set(when(col("is_frequent"), span)).alias("frequent"),
    )
    shared_spans, metrics = save_with_metrics(
        doc_spans, workspace.store, affected=count_if(size("frequent") > 0)
    )
    workspace.release(spans, repeated_anchors)
    if not metrics["affected"]:
        return shared_spans, None
    frequent_spans = shared_spans.filter("size(frequent) > 0").drop("ordinary")
    texts = texts.join(
        broadcast_if_small(frequent_spans.select("doc_id"), metrics["affected"]),
        "doc_id",
        "left_semi",
    )
    return shared_spans, extract_passages(
        texts.join(frequent_spans, list(DOCUMENT_KEY)), "frequent"
    )


def extract_passages(texts: DataFrame, cuts: str) -> DataFrame:
    """Return one ``PASSAGE_SCHEMA`` row per span in the nullable array column named by ``cuts``."""
    return map_slices(
        texts,
        partial(_extract_passages_batch, cuts=cuts),
        PASSAGE_SCHEMA,
        "text",
        SLICE_BYTES,
    )


def split_large_buckets(
    passages: DataFrame, min_length: int, bucket_rows: int, workspace: CorpusWorkspace
) -> DataFrame:
    """Split passages until no anchor has more than ``bucket_rows`` distinct passages, preserving every window."""
    small_buckets = []
    passages = workspace.store(passages)
    for gram in _ngram_sizes(min_length)[1:]:
        bucket_sizes = (
            passages.select("anchor", xxhash64("passage"))
            .distinct()
            .groupBy("anchor")
            .count()
        )
        large_buckets, large_count = workspace.store_counted(
            bucket_sizes.filter(f"count > {bucket_rows}").select("anchor")
        )
        if not large_count:
            break
        hot_keys = find_uneven_keys(passages, "anchor")
        large_buckets = broadcast_if_small(large_buckets, large_count)
        small_buckets.append(
            hot_keys.lookup(passages, large_buckets, "anchor", "left_anti")
        )
        split_batch = partial(_split_passages_batch, min_length=min_length, gram=gram)
        passages_to_split = hot_keys.lookup(passages, large_buckets, "anchor")
        passages = workspace.store(
            map_slices(
                passages_to_split, split_batch, PASSAGE_SCHEMA, "passage", SLICE_BYTES
            )
        )
    return reduce(DataFrame.unionByName, small_buckets, passages)


def _ngram_sizes(min_length: int) -> list[int]:
    return sorted({max(1, min_length * thirds // 3) for thirds in (1, 2, 3)})


def _find_anchored_passages(
    data: bytes, offsets: np.ndarray, min_length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, anchor, start and length of each passage.

    A run of equal anchors is split if it has more windows than can contain a single n-gram occurrence.
    """
    ngrams_per_window = min_length - gram + 1
    ngram_hashes = window_hashes(BYTE_HASHES[np.frombuffer(data, np.uint8)], gram)
    anchors = reduce_windows(
        ngram_hashes, ngrams_per_window, lambda left, right, _: np.minimum(left, right)
    )

    starts = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[offsets < len(anchors)]
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[row_indices + 1] - min_length + 1
    )
    passage_counts = (
        np.maximum(ends - starts + ngrams_per_window - 1, 0) // ngrams_per_window
    )
    row_indices = np.repeat(row_indices, passage_counts)
    ends = np.repeat(ends, passage_counts)
    starts = np.repeat(starts, passage_counts) + ngrams_per_window * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    return (
        row_indices,
        anchors[starts].view(np.int64),
        starts,
        np.minimum(ends - starts, ngrams_per_window) + min_length - 1,
    )


def _compute_anchors_batch(batch: pa.RecordBatch, min_length: int) -> OutputColumns:
    (data, offsets), gram = utf8_bytes(batch["text"]), _ngram_sizes(min_length)[0]
    row_indices, anchors, starts, lengths = _find_anchored_passages(
        data, offsets, min_length, gram
    )
    # If a passage has two equal windows, both contain the last n-gram of its first window, at different offsets.
    is_periodic = [
        data.find(data[ngram_start : ngram_start + gram], ngram_start + 1, end) >= 0
        for ngram_start, end in zip(
            (starts + min_length - gram).tolist(),
            (starts + lengths).tolist(),
            strict=True,
        )
    ]
    return (
        *(batch[name].take(row_indices) for name in DOCUMENT_KEY),
        anchors,
        starts - offsets[row_indices],
        lengths,
        is_periodic,
    )


def _extract_passages_batch(batch: pa.RecordBatch, cuts: str) -> OutputColumns:
    data, offsets = utf8_bytes(batch["text"])
    row_indices = pc.list_parent_indices(batch[cuts]).to_numpy()
    anchors, starts, lengths = (
        field.to_numpy() for field in batch[cuts].flatten().flatten()
    )
    passages = _substrings(data, offsets[row_indices] + starts, lengths)
    return (
        *(batch[name].take(row_indices) for name in DOCUMENT_KEY),
        starts,
        anchors,
        passages,
    )


def _split_passages_batch(
    batch: pa.RecordBatch, min_length: int, gram: int
) -> OutputColumns:
    data, offsets = utf8_bytes(batch["passage"])
    row_indices, anchors, starts, lengths = _find_anchored_passages(
        data, offsets, min_length, gram
    )
    starts_in_doc = (
        batch["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    return (
        *(batch[name].take(row_indices) for name in DOCUMENT_KEY),
        starts_in_doc,
        anchors,
        _substrings(data, starts, lengths),
    )


def _substrings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]
