"""Find and remove long repeated byte strings in a corpus using a partitioned suffix array.

The ``passages`` module assigns all occurrences of a window to the same size-bounded bucket. Identical
passages are deduplicated to their first occurrence: by Spark before the shuffle if they are frequent,
otherwise within the task. Each bucket's suffixes are then sorted, and its interval tree is scanned for
maximal repeats and all their occurrences. The ``stitching`` module merges these across buckets.
``bucket_rows`` never affects the result.

Rows with the same id and text count as one document, and each row receives its result. Different texts
with the same id are distinct documents, ordered deterministically. Rows with a null id are excluded
from matching and have nothing removed. Null text is treated as empty, texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct, xxhash64

from edgeloom.llm.arrays import (
    list_array,
    merge_spans,
    concat_ranges,
    run_offsets,
    subtract_spans,
    window_starts,
)
from edgeloom.llm.batches import OutputColumns, add_columns, map_groups
from edgeloom.llm.maximal_repeats import find_maximal_repeats
from edgeloom.llm.passages import (
    extract_passages,
    find_shared_passages,
    split_large_buckets,
)
from edgeloom.llm.spans import (
    SPANS_SCHEMA,
    remove_spans_as_bytes,
    build_span_lists,
    remove_spans_as_text,
)
from edgeloom.llm.steps import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    CorpusWorkspace,
    disable_broadcast,
    select_keyed_texts,
    pack,
    unpack_columns,
)
from edgeloom.llm.stitching import merge_repeat_fragments
from edgeloom.llm.words import utf8_bytes
from edgeloom.plans.skew import skew_aware_lookup

MIN_LENGTH = 100
# Maximum number of passages a task sorts per anchor; uses up to 250 MB at the default length.
BUCKET_ROWS = 8192
SORT_SLICE_BYTES = 2**17
PASSAGE_COLUMNS = ("ordinary", "frequent")


def mark_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Replace ``text`` with ``repeated_spans`` and ``kept_bytes``, the bytes outside those spans.

    Each span is a maximal byte range covered by substrings of ``min_length`` bytes that also occur
    earlier, either in a document with a smaller id or at a lower offset in the same document.
    """

    def mark_batch(batch: pa.RecordBatch) -> OutputColumns:
        spans = _repeated_spans(batch, min_length)
        return [""] * len(batch), spans, remove_spans_as_bytes(batch["text"], spans)

    schema = f"text string, repeated_spans {SPANS_SCHEMA}, kept_bytes binary"
    marked = add_columns(
        _with_first_occurrence_windows(docs, min_length, bucket_rows),
        mark_batch,
        schema,
        drop=[*PASSAGE_COLUMNS, "new"],
    )
    return unpack_columns(marked, "repeated_spans", "kept_bytes").drop("text")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove the spans defined by ``mark_repeats`` from ``text`` and add them as ``repeated_spans``.

    Characters partially covered by a span are also removed, so the text remains valid UTF-8. Nulls are preserved.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> OutputColumns:
        spans = _repeated_spans(batch, min_length)
        return remove_spans_as_text(batch["text"], spans), spans

    schema = f"text string, repeated_spans {SPANS_SCHEMA}"
    marked = add_columns(
        _with_first_occurrence_windows(docs, min_length, bucket_rows),
        deduplicate_batch,
        schema,
        drop=[*PASSAGE_COLUMNS, "new"],
    )
    return unpack_columns(marked, "repeated_spans")


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(group_id, doc_id, start, end, is_first)`` for all occurrences of maximal repeats, however long.

    Each repeated window of ``min_length`` bytes belongs to one group: the longest substring that contains
    it at every occurrence. A maximal repeat whose windows are all more frequent than the repeat itself is
    only an overlap of such groups. These are omitted: their number can be quadratic and they add no coverage.
    """
    with CorpusWorkspace(docs.sparkSession, "repeat-groups") as workspace:
        texts, (shared, frequent) = select_keyed_texts(docs), find_shared_passages(
            docs, min_length, bucket_rows, workspace
        )
        passages = extract_passages(texts.join(shared, list(DOCUMENT_KEY)), "ordinary")
        if frequent is not None:
            passages = passages.unionByName(
                split_large_buckets(frequent, min_length, bucket_rows, workspace)
            )
        passages, passage_count = workspace.store_counted(
            passages.distinct().withColumn("key", xxhash64("passage"))
        )

        distinct_passages = passages.groupBy("anchor", "key", "passage").count()
        scan = partial(_extract_repeat_fragments, min_length=min_length)
        schema = "key bigint, scanned binary, fragments array<struct<fragment: bigint, offset: int, length: int>>"
        passage_fragments = map_groups(
            distinct_passages, "anchor", scan, schema, "passage", SORT_SLICE_BYTES
        )
        occurrences = skew_aware_lookup(
            passages, passage_fragments, "key", count=passage_count
        ).filter("passage = scanned")
        occurrences = occurrences.select(*DOCUMENT_KEY, "start", inline("fragments"))
        fragments = workspace.store(
            occurrences.selectExpr(
                "fragment", *DOCUMENT_KEY, "start + offset AS start", "length"
            )
        )
        workspace.release(passages)
        return workspace.keep(
            workspace.store(merge_repeat_fragments(fragments, texts, workspace))
        )


def _with_first_occurrence_windows(
    docs: DataFrame, min_length: int, bucket_rows: int
) -> DataFrame:
    """Return packed documents with their shared passage ranges and first-occurrence window ranges (``new``).

    Only first occurrences are joined back, so a frequent string is never used as a join key.
    """
    with CorpusWorkspace(docs.sparkSession, "repeats") as workspace:
        shared, frequent = find_shared_passages(
            docs, min_length, bucket_rows, workspace
        )
        join_keys = {
            "doc_id": col("document.doc_id").cast("bigint"),
            "text_hash": F.hash("text"),
        }
        # Both consumers read every column of this DataFrame, so Spark reuses a single shuffle of the texts.
        texts = (
            pack(docs)
            .withColumns(join_keys)
            .join(disable_broadcast(workspace.keep(shared)), list(DOCUMENT_KEY), "left")
        )
        passages = extract_passages(texts, "ordinary")
        if frequent is not None:
            frequent = _deduplicate_passages(
                split_large_buckets(
                    _deduplicate_passages(frequent), min_length, bucket_rows, workspace
                )
            )
            passages = passages.unionByName(workspace.keep(workspace.store(frequent)))
    scan = partial(_find_first_occurrence_windows, min_length=min_length)
    schema = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
    first_occurrences = map_groups(
        passages, "anchor", scan, schema, "passage", SORT_SLICE_BYTES
    ).groupBy(*DOCUMENT_KEY)
    return texts.join(
        first_occurrences.agg(collect_list(struct("start", "end")).alias("new")),
        list(DOCUMENT_KEY),
        "left",
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return the first occurrence of each passage per anchor."""
    first_occurrences = passages.groupBy("anchor", "passage").agg(
        F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
    )
    return first_occurrences.select("first.*", "anchor", "passage")


def _find_first_occurrence_windows(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[OutputColumns]:
    """Yield the start-offset ranges of windows that have no earlier occurrence."""
    batch = batch.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    batch = batch.take(
        np.unique(batch["passage"].dictionary_encode().indices, return_index=True)[1]
    )
    data, bounds = utf8_bytes(batch["passage"])
    is_first = np.zeros(len(data), bool)
    is_first[window_starts(bounds, min_length)] = True
    for groups in find_maximal_repeats(
        np.frombuffer(data, np.uint8), bounds, min_length
    ):
        positions = bounds[groups.sequences] + groups.offsets
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, groups.bounds[:-1]), np.diff(groups.bounds)
        )
        starts, ends = merge_spans(
            positions[is_duplicate],
            (positions + groups.lengths - min_length + 1)[is_duplicate],
        )
        is_first[concat_ranges(starts, ends - starts)] = False
    run_bounds = np.union1d(run_offsets(is_first), bounds)
    starts = run_bounds[:-1][is_first[run_bounds[:-1]]]
    ends = run_bounds[1:][is_first[run_bounds[:-1]]]
    row_indices = np.searchsorted(bounds, starts, side="right") - 1
    shift = batch["start"].to_numpy()[row_indices] - bounds[row_indices]
    yield *(
        batch[name].take(row_indices) for name in DOCUMENT_KEY
    ), starts + shift, ends + shift


def _repeated_spans(batch: pa.RecordBatch, min_length: int) -> pa.ListArray:
    """Return the byte spans covered by shared windows that are not first occurrences."""

    def pack_positions(column: str, field: str) -> np.ndarray:
        row_indices = pc.list_parent_indices(batch[column]).to_numpy()
        return (row_indices << 32) + batch[column].flatten().field(field).to_numpy()

    starts = np.concatenate(
        [pack_positions(column, "start") for column in PASSAGE_COLUMNS]
    )
    window_counts = (
        np.concatenate(
            [batch[column].flatten().field("length") for column in PASSAGE_COLUMNS]
        )
        - min_length
        + 1
    )
    starts, ends = subtract_spans(
        starts,
        starts + window_counts,
        pack_positions("new", "start"),
        pack_positions("new", "end"),
    )
    return build_span_lists(
        starts >> 32,
        starts.astype(np.int32),
        ends.astype(np.int32) + min_length - 1,
        len(batch),
    )


def _extract_repeat_fragments(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[OutputColumns]:
    """Split each passage's repeated windows into fragments: runs of windows that belong to the same repeat.

    A fragment is identified by the hash of its first window. Among the repeats covering a window,
    the most frequent one has exactly the same occurrences as the window.
    """
    # Include duplicated passages twice so that the entire passage is detected as a repeat.
    scan_indices = np.append(
        np.arange(len(batch)), np.flatnonzero(batch["count"].to_numpy() > 1)
    )
    data, bounds = utf8_bytes(batch["passage"].take(scan_indices))
    covering_repeats = np.zeros(len(data), np.int64)
    for groups in find_maximal_repeats(
        np.frombuffer(data, np.uint8), bounds, min_length
    ):
        positions = bounds[groups.sequences] + groups.offsets
        window_counts = groups.lengths - min_length + 1
        group_sizes = np.diff(groups.bounds)
        np.maximum.at(
            covering_repeats,
            concat_ranges(positions, window_counts),
            np.repeat(
                np.repeat(group_sizes, group_sizes) << 32 | positions, window_counts
            ),
        )
    run_bounds = run_offsets(covering_repeats[: bounds[len(batch)]])
    is_repeated = covering_repeats[run_bounds[:-1]] > 0
    starts = run_bounds[:-1][is_repeated]
    lengths = np.diff(run_bounds)[is_repeated] + min_length - 1
    fragment_ids = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(data[start : start + min_length])
            for start in starts
        ),
        np.uint64,
    )
    offsets = starts - bounds[np.searchsorted(bounds, starts, side="right") - 1]
    fragments = pa.StructArray.from_arrays(
        [fragment_ids.view(np.int64), offsets, lengths],
        ["fragment", "offset", "length"],
    )
    yield batch["key"], batch["passage"], list_array(
        fragments, np.searchsorted(starts, bounds[: len(batch) + 1])
    )
