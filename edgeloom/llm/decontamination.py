"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's word n-grams are broadcast as a hash set. Each task slides a window over its
documents, looks up the hash and verifies each hit word by word, so the corpus is never shuffled.

Texts are lower-cased (A to Z), and words are runs of ASCII letters, digits and non-ASCII
characters. An item with at least one word but fewer than the window is a single n-gram. A null text has
no words. Rows are processed independently, so duplicates and null ids need no special handling; an item
with a null id still matches but is not listed. Texts are scanned in full regardless of length. An
empty corpus produces no rows, and an empty benchmark produces no hits.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, pmod, xxhash64

from edgeloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_starts,
)
from edgeloom.llm.batches import ROW_BYTES, OutputColumns, add_columns
from edgeloom.llm.spans import SPANS_SCHEMA, build_span_lists, remove_spans_as_text
from edgeloom.llm.steps import CorpusWorkspace, pack, unpack_columns
from edgeloom.llm.words import LETTERS_AND_DIGITS, Words, split_words

WINDOW_WORDS = 10
# Bytes of benchmark text to index and broadcast at a time. The index is about six times this size.
PART_BYTES = 16 * 2**20

HIT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {SPANS_SCHEMA}"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark n-gram), ``item_ids`` and ``hit_spans`` (byte offsets).

    ``benchmark`` has ``item_id`` and ``text``; matching ids are returned as sorted strings. A benchmark larger
    than ``part_bytes`` is hash-partitioned into parts of about that size, with one corpus scan per part.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    marked_df = docs.withColumns(
        {
            "item_ids": array().cast("array<string>"),
            "hit_spans": array().cast(SPANS_SCHEMA),
        }
    )
    with CorpusWorkspace(docs.sparkSession, "contamination") as workspace:
        for part in range(num_parts):
            part_items = items.filter(
                pmod(xxhash64("item_id", "text"), num_parts) == part
            ).toArrow()
            index = docs.sparkSession.sparkContext.broadcast(
                _build_benchmark_index(part_items, window_words)
            )
            scanned_df = add_columns(marked_df, partial(_scan, index=index), HIT_SCHEMA)
            if num_parts == 1:
                return scanned_df
            previous_df, marked_df = marked_df, workspace.store(scanned_df)
            workspace.release(previous_df)
            index.destroy()
        return workspace.keep(marked_df)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match the benchmark and return the rest unchanged."""
    marked_df = mark_contamination(pack(docs), benchmark, window_words)
    return unpack_columns(marked_df.filter("n_hit = 0"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with their ``hit_spans`` removed from ``text``. A null text stays null."""
    marked_df = mark_contamination(pack(docs), benchmark, window_words)
    return unpack_columns(
        add_columns(
            marked_df,
            lambda batch: [remove_spans_as_text(batch["text"], batch["hit_spans"])],
            "text string",
        )
    )


def _build_benchmark_index(items: pa.Table, window_words: int) -> dict:
    """Index the benchmark's vocabulary and its distinct n-grams of each length, sorted by hash."""
    words = split_words(
        items["text"].combine_chunks(), LETTERS_AND_DIGITS, lower_case=True
    )
    hashes = words.hashes()
    word_to_item = parent_indices(words.bounds)
    widths = np.minimum(words.counts, window_words)
    windows = {}
    for width in np.unique(widths[widths > 0]).tolist():
        starts = window_starts(words.bounds, width)
        starts = starts[widths[word_to_item[starts]] == width]
        keys = np.vstack([words.ids[starts + i] for i in range(width)])
        order = np.lexsort([*keys, window_hashes(hashes, width)[starts]])
        starts, keys = starts[order], keys[:, order]
        offsets = run_offsets(
            lengths_to_offsets((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        ngram_starts = starts[offsets[:-1]]
        windows[width] = (
            window_hashes(hashes, width)[ngram_starts],
            ngram_starts,
            offsets,
            word_to_item[starts],
        )
    vocabulary = {word: word_id for word_id, word in enumerate(words.distinct())}
    return {
        "vocabulary": vocabulary,
        "ids": words.ids,
        "windows": windows,
        "names": items["item_id"].to_pylist(),
    }


def _scan(batch: pa.RecordBatch, index: Broadcast) -> OutputColumns:
    """Match a batch against one benchmark part and merge the results with its existing hits."""
    words = split_words(batch["text"], LETTERS_AND_DIGITS, lower_case=True)
    word_to_row = parent_indices(words.bounds)
    vocabulary = index.value["vocabulary"]
    item_ids = index.value["names"]
    ids = np.array([vocabulary.get(word, -1) for word in words.distinct()], np.int32)[
        words.ids
    ]
    hashes = words.hashes()

    matched_items = [set(row_items) for row_items in batch["item_ids"].to_pylist()]
    existing_spans = (
        pc.list_parent_indices(batch["hit_spans"]),
        *batch["hit_spans"].flatten().flatten(),
    )
    spans = [tuple(column.to_numpy() for column in existing_spans)]
    for width, (benchmark_hashes, ngram_starts, offsets, items) in index.value[
        "windows"
    ].items():
        starts, windows = _find_hash_matches(
            words, ids, hashes, width, benchmark_hashes
        )
        for i in range(width):
            is_match = ids[starts + i] == index.value["ids"][ngram_starts[windows] + i]
            starts = starts[is_match]
            windows = windows[is_match]
        rows = word_to_row[starts]
        row_offsets = words.byte_bounds[rows]
        spans.append(
            (
                rows,
                words.starts[starts] - row_offsets,
                words.ends[starts + width - 1] - row_offsets,
            )
        )
        for row, window in set(zip(rows.tolist(), windows.tolist(), strict=True)):
            matched_items[row].update(
                item_ids[item] for item in items[offsets[window] : offsets[window + 1]]
            )

    merged_spans = build_span_lists(
        *map(np.concatenate, zip(*spans, strict=True)), len(batch)
    )
    return (
        words.counts,
        _count_words_in_spans(words, merged_spans),
        [sorted(row_items - {None}) for row_items in matched_items],
        merged_spans,
    )


def _find_hash_matches(
    words: Words,
    ids: np.ndarray,
    hashes: np.ndarray,
    width: int,
    benchmark_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs of document word position and benchmark n-gram index whose n-gram hashes match."""
    starts = window_starts(words.bounds, width)
    oov_prefix_sums = lengths_to_offsets(ids < 0)
    starts = starts[oov_prefix_sums[starts + width] == oov_prefix_sums[starts]]
    query_hashes = window_hashes(hashes, width)[starts]
    first_matches = np.searchsorted(benchmark_hashes, query_hashes)
    match_counts = (
        np.searchsorted(benchmark_hashes, query_hashes, side="right") - first_matches
    )
    return np.repeat(starts, match_counts), concat_ranges(first_matches, match_counts)


def _count_words_in_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        words.byte_bounds[rows] + offsets.to_numpy()
        for offsets in spans.flatten().flatten()
    )
    words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    return np.bincount(rows, words_per_span, len(spans)).astype(np.int64)
