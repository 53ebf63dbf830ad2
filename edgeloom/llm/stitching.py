"""Merge fragments found by separate suffix arrays into complete maximal repeats.

Fragments of the same repeat share an occurrence *pattern*: the same documents, at the same offsets from
their first occurrence. Overlapping or adjacent fragments of a pattern are merged, then extended in both
directions with increasing step sizes while all occurrences still match. The common prefix of all contexts
equals that of the lexicographic minimum and maximum, so any number of occurrences can be partially
aggregated before the shuffle.
"""

from __future__ import annotations

import os
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
)

from edgeloom.llm.batches import OutputColumns, add_columns, map_slices
from edgeloom.llm.steps import DOCUMENT_KEY, CorpusWorkspace
from edgeloom.llm.words import utf8_bytes
from edgeloom.plans.skew import skew_aware_lookup, fan_out_join

FIRST_STEP = 64
STEP_GROWTH = 8

RANGE_COLUMNS = ("pattern", "start", "end")


def merge_repeat_fragments(
    fragments: DataFrame, texts: DataFrame, workspace: CorpusWorkspace
) -> DataFrame:
    """Return ``(group_id, doc_id, start, end, is_first)`` for every occurrence of each fragment's maximal repeat.

    ``fragments`` is a materialized table with all occurrences ``(*DOCUMENT_KEY, start, length)`` of each ``fragment``.
    """
    position = struct(*DOCUMENT_KEY, "start")
    first_occurrences = workspace.store(
        fragments.groupBy("fragment").agg(F.min(position).alias("first"))
    )
    with_offsets = skew_aware_lookup(
        fragments, first_occurrences, "fragment"
    ).withColumn("is_first", position == col("first"))
    columns = (
        "fragment",
        *DOCUMENT_KEY,
        "is_first",
        "start - first.start AS shift",
        "first.start AS start",
    )
    with_offsets = workspace.store(
        with_offsets.selectExpr(*columns, "first.start + length AS end")
    )
    pattern_hash = bit_xor(xxhash64(*DOCUMENT_KEY, "shift")).alias("pattern")
    patterns = workspace.store(
        with_offsets.groupBy("fragment", "start", "end").agg(pattern_hash)
    )
    representatives = patterns.groupBy("pattern").agg(
        F.min("fragment").alias("fragment")
    )
    occurrences = workspace.store(
        skew_aware_lookup(with_offsets, representatives, "fragment").select(
            "pattern", *DOCUMENT_KEY, "shift", "is_first"
        )
    )

    repeats = workspace.store(
        _merge_adjacent_ranges(
            patterns.select(*RANGE_COLUMNS, lit(True).alias("may_grow"))
        )
    )
    step = FIRST_STEP
    while not (extendable := repeats.filter("may_grow")).isEmpty():
        extended = _extend_ranges(
            fan_out_join(extendable, occurrences, "pattern"), texts, step
        )
        repeats = workspace.store(
            _merge_adjacent_ranges(extended.union(repeats.filter("NOT may_grow")))
        )
        step = step * STEP_GROWTH
    return fan_out_join(repeats, occurrences, "pattern").selectExpr(
        "xxhash64(pattern, start) AS group_id",
        "doc_id",
        "start + shift AS start",
        "end + shift AS end",
        "is_first",
    )


def _merge_adjacent_ranges(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each pattern.

    A pattern's ranges all lie in its first document, so that document's byte length bounds the window partition size.
    """
    window_spec = Window.partitionBy("pattern").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = repeats.withColumn("after_gap", col("start") > prev_max_end)
    runs = with_gap_flags.withColumn(
        "run", count_if("after_gap").over(window_spec)
    ).groupBy("pattern", "run")
    return (
        runs.agg(F.min("start"), F.max("end"), bool_or("may_grow"))
        .drop("run")
        .toDF(*RANGE_COLUMNS, "may_grow")
    )


def _extend_ranges(occurrences: DataFrame, texts: DataFrame, step: int) -> DataFrame:
    """Extend each range by up to ``step`` bytes in each direction, as far as all its occurrences match."""
    ranges_by_doc = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*RANGE_COLUMNS, "shift")).alias("ranges")
    )
    schema = "pattern bigint, start int, end int, is_left boolean, bytes binary"
    contexts = map_slices(
        texts.join(ranges_by_doc, list(DOCUMENT_KEY)),
        partial(_read_context_bytes, step=step),
        schema,
    )
    min_max_contexts = contexts.groupBy(*RANGE_COLUMNS, "is_left").agg(
        F.min("bytes").alias("least"), F.max("bytes").alias("greatest")
    )
    match_lengths = add_columns(
        min_max_contexts,
        _common_prefix_lengths,
        "agreed int",
        "least",
        drop=["least", "greatest"],
    ).groupBy(*RANGE_COLUMNS)
    extensions = match_lengths.agg(
        expr("max(if(is_left, agreed, 0)) AS before"),
        expr("max(if(is_left, 0, agreed)) AS after"),
    )
    return extensions.selectExpr(
        "pattern",
        "start - before AS start",
        "end + after AS end",
        f"greatest(before, after) = {step} AS may_grow",
    )


def _read_context_bytes(batch: pa.RecordBatch, step: int) -> OutputColumns:
    (data, bounds), rows = utf8_bytes(batch["text"]), []
    for text_start, text_end, ranges in zip(
        bounds[:-1].tolist(),
        bounds[1:].tolist(),
        batch["ranges"].to_pylist(),
        strict=True,
    ):
        for pattern, start, end, shift in map(dict.values, ranges):
            left = text_start + start + shift
            right = text_start + end + shift
            rows.append(
                (
                    pattern,
                    start,
                    end,
                    True,
                    data[max(left - step, text_start) : left][::-1],
                )
            )
            rows.append(
                (pattern, start, end, False, data[right : min(right + step, text_end)])
            )
    return list(map(list, zip(*rows, strict=True)))


def _common_prefix_lengths(batch: pa.RecordBatch) -> OutputColumns:
    pairs = zip(batch["least"].to_pylist(), batch["greatest"].to_pylist(), strict=True)
    return [[len(os.path.commonprefix(pair)) for pair in pairs]]
