"""Extract the main text of web pages by detecting the template repeated across each host's pages.

1. Reduce each page to an outline: its layout and its sequence of token hashes.
2. Flag near-duplicate pages, so that an article served twice is not mistaken for a template.
3. Count the pages containing each token run (n-gram) with a suffix array over the host's tokens. Blocks
   covered by repeated runs form the template, and ``html_layout`` uses unique runs to locate the main text.
4. Join the block labels to the pages. This is the only shuffle of the HTML, which is compressed first.

Small hosts are batched into tasks and processed in one pass. A large host is partitioned into shards, whose
run counts and then slot totals are aggregated exactly and joined back to the shards they came from. The
result is therefore independent of the sharding.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from edgeloom.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
    sums,
)
from edgeloom.llm.batches import (
    ROW_BYTES,
    OutputColumns,
    add_columns,
    map_cogroups,
    map_groups,
    map_slices,
)
from edgeloom.llm.html_blocks import PageParser
from edgeloom.llm.html_outlines import Outline, build_page_outlines
from edgeloom.llm.html_templates import (
    ASIDE,
    KEPT,
    TEMPLATE,
    RunCounts,
    Shard,
    SlotTotals,
    TemplateRules,
)
from edgeloom.llm.minhash import COORDINATES, bit_planes
from edgeloom.llm.steps import CorpusWorkspace, disable_broadcast
from edgeloom.llm.words import decode_strings, utf8_bytes
from edgeloom.plans.skew import broadcast_if_small, skew_aware_lookup, find_uneven_keys

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# MinHash LSH settings: number of bands, coordinates per band, and bits per coordinate used to compare candidates.
BANDS, BAND_WIDTH, PLANES = 10, 3, 4

PAGE, SHARD = ["host", "row"], ["host", "part"]
OUTLINE_SCHEMA = (
    "host bigint, row bigint, outline binary, bands array<bigint>, planes array<bigint>"
)
# ``pages`` holds the page counts of the leading ``hashes``; the rest have an implicit count of 1.
RUN_SCHEMA = (
    "host bigint, part bigint, bucket bigint, hashes array<bigint>, pages array<bigint>"
)
BLOCK_LABEL_SCHEMA = "host bigint, row bigint, verdicts binary"
TEXT_COLUMNS = {
    "text": "string",
    "n_chars": "bigint",
    "n_template_blocks": "int",
    "n_markup_blocks": "int",
}


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 2**20
) -> DataFrame:
    """Replace the ``html`` column with ``TEXT_COLUMNS``. The input must also have ``page_id`` and ``url``.

    Retained blocks are joined with newlines. The block counts report those removed as template and, of
    the rest, those removed for their markup or position. Null HTML yields empty text, and long pages are
    never truncated. A page whose URL is null or has no host is classified on its own. Duplicate rows and
    near-duplicates each get a result but count as one page. Empty input returns no rows.
    ``shard_bytes`` affects only the execution plan, not the result.
    """
    row_hash = xxhash64("page_id", "url", "html")
    host = lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1))
    keys = when(host == "", row_hash).otherwise(xxhash64(host)).alias(
        "host"
    ), row_hash.alias("row")
    keyed = pages.select(*keys, "html", struct("*").dropFields("html").alias("page"))
    with CorpusWorkspace(pages.sparkSession, "main-texts") as workspace:
        build_outlines = partial(_build_outlines, rules=rules, reader=PageParser())
        outlines, count = workspace.store_counted(
            map_slices(keyed.drop("page"), build_outlines, OUTLINE_SCHEMA, "html")
        )
        distinct_outlines = _mark_near_duplicates(outlines, count, rules, workspace)
        workspace.release(outlines)
        labels = workspace.keep(
            workspace.store(
                _classify_blocks(distinct_outlines, rules, shard_bytes, workspace)
            )
        )

    labelled = add_columns(
        keyed, _compress_html, "html binary, bytes bigint", "html"
    ).join(disable_broadcast(labels), PAGE)
    schema = ", ".join(map(" ".join, TEXT_COLUMNS.items()))
    extracted = add_columns(
        labelled,
        partial(_extract_text_batch, reader=PageParser()),
        schema,
        "bytes",
        drop=["html", "verdicts"],
    )
    page = col("page")
    for name in TEXT_COLUMNS:
        page = page.withField(name, col(name))
    return extracted.select(page.alias("page")).select("page.*")


def _mark_near_duplicates(
    outlines: DataFrame, count: int, rules: TemplateRules, workspace: CorpusWorkspace
) -> DataFrame:
    """Return ``(host, row, outline, counted)`` for each distinct row.

    ``counted`` is false for a page that is similar to the first page in any of its LSH buckets.
    """
    banded = outlines.select(*PAGE, "planes", explode("bands").alias("band"))
    representatives = banded.groupBy("band").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    representatives = workspace.store(
        representatives.filter("first <> last").drop("last")
    )
    candidates = skew_aware_lookup(
        banded.drop("planes"), representatives, "band", count=BANDS * count
    ).filter("row <> first")
    planes = outlines.select(*PAGE, "planes").distinct()
    candidates = workspace.store(candidates.drop("band").distinct().join(planes, PAGE))
    signature_pairs = skew_aware_lookup(
        candidates, planes.selectExpr("row AS first", "planes AS theirs"), "first"
    )
    mismatch_expr = " | ".join(
        f"(planes[{plane}] ^ theirs[{plane}])" for plane in range(PLANES)
    )
    duplicates = signature_pairs.filter(
        f"100 * bit_count({mismatch_expr}) <= {(100 - rules.copy_percent) * COORDINATES}"
    )
    duplicates = workspace.store(
        duplicates.selectExpr(*PAGE, "false AS counted").distinct()
    )
    return workspace.store(
        outlines.select(*PAGE, "outline")
        .dropDuplicates(PAGE)
        .join(duplicates, PAGE, "left")
        .fillna(True)
    )


def _classify_blocks(
    outlines: DataFrame,
    rules: TemplateRules,
    shard_bytes: int,
    workspace: CorpusWorkspace,
) -> DataFrame:
    """Label the blocks of every page, returning rows of ``BLOCK_LABEL_SCHEMA``."""
    num_shards = ceil(F.sum(length("outline") + ROW_BYTES) / shard_bytes).alias("parts")
    hosts = outlines.groupBy("host").agg(
        count_if("counted").alias("host_pages"), num_shards
    )
    large_hosts, num_large_hosts = workspace.store_counted(hosts.filter("parts > 1"))

    def classify_unsharded(rows: DataFrame) -> DataFrame:
        return map_groups(
            rows,
            "host",
            partial(_classify_host_batch, rules=rules),
            BLOCK_LABEL_SCHEMA,
            "outline",
        )

    if not num_large_hosts:
        return classify_unsharded(outlines)
    hot_keys = find_uneven_keys(outlines, "host")
    host_sizes = broadcast_if_small(large_hosts, num_large_hosts)
    sharded = hot_keys.lookup(outlines, host_sizes, "host").selectExpr(
        *outlines.columns, "pmod(row, parts) AS part"
    )
    shards = large_hosts.withColumn("part", expr("explode(sequence(0L, parts - 1))"))
    unsharded = hot_keys.lookup(outlines, host_sizes, "host", "left_anti")
    return classify_unsharded(unsharded).union(
        _classify_sharded_hosts(sharded, shards, rules, workspace)
    )


def _classify_sharded_hosts(
    outlines: DataFrame,
    shards: DataFrame,
    rules: TemplateRules,
    workspace: CorpusWorkspace,
) -> DataFrame:
    """Label large hosts in three passes. Outlines are shuffled once; only counts are shuffled between passes."""
    outlines = workspace.cache(outlines.repartition(*SHARD))

    def map_shards(
        func: Callable[..., OutputColumns], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        shard_stats = shards
        for side_input in side_inputs:
            shard_stats = shard_stats.join(side_input, SHARD, "left")
        return map_cogroups(
            outlines, shard_stats, SHARD, partial(func, rules=rules), schema
        )

    repeats = (
        map_shards(_count_runs, RUN_SCHEMA)
        .groupBy("host", "bucket")
        .applyInArrow(_filter_repeated_runs, RUN_SCHEMA)
    )
    repeats_agg = flatten(collect_list(arrays_zip(*RunCounts._fields))).alias("repeats")
    repeats = workspace.store(repeats.groupBy(*SHARD).agg(repeats_agg))

    partial_totals = map_shards(
        _aggregate_slot_totals,
        ", ".join(f"{name} bigint" for name in (*SHARD, *SlotTotals._fields)),
        repeats,
    )
    partial_totals, count = workspace.store_counted(
        partial_totals.withColumn("key", xxhash64("host", "slots"))
    )
    totals_agg = struct(
        "slots", *(F.sum(name).alias(name) for name in SlotTotals._fields[1:])
    ).alias("totals")
    totals = partial_totals.groupBy("key", "host", "slots").agg(totals_agg)
    article_slots = totals.groupBy("host").agg(
        F.min(struct(-col("totals.novelty"), "totals"))["totals"].alias("totals")
    )
    shard_slots = skew_aware_lookup(
        partial_totals.select("key", *SHARD),
        totals.select("key", "totals"),
        "key",
        count=count,
    ).drop("key")
    required_slots = shard_slots.unionByName(
        skew_aware_lookup(shards.select(SHARD), article_slots, "host")
    )
    slots = required_slots.groupBy(*SHARD).agg(
        sort_array(collect_set("totals")).alias("slots")
    )
    return map_shards(_classify_shard, BLOCK_LABEL_SCHEMA, repeats, slots)


def _build_outlines(
    batch: pa.RecordBatch, rules: TemplateRules, reader: PageParser
) -> OutputColumns:
    pages = list(map(reader.read, decode_strings(*utf8_bytes(batch["html"]))))
    outlines, signatures, heading_hashes = build_page_outlines(pages, rules.min_tokens)
    bands = (
        signatures[:, : BANDS * BAND_WIDTH]
        .reshape(-1, BANDS, BAND_WIDTH)
        .sum(axis=2)
        .view(np.int64)
    )
    bands += (heading_hashes ^ batch["host"].to_numpy())[:, None]
    planes = np.column_stack(bit_planes(signatures, PLANES))
    list_columns = (
        list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(batch) + 1))
        for matrix in (bands, planes)
    )
    return (
        batch["host"],
        batch["row"],
        [outline.to_bytes() for outline in outlines],
        *list_columns,
    )


def _build_shard(rows: pa.RecordBatch, rules: TemplateRules) -> Shard:
    return Shard(
        list(map(Outline.from_bytes, rows["outline"].to_pylist())),
        np.asarray(rows["counted"]),
        rules,
    )


def _classify_host_batch(
    batch: pa.RecordBatch, rules: TemplateRules
) -> Iterator[OutputColumns]:
    labels = []
    for start, end in itertools.pairwise(run_offsets(batch["host"].to_numpy())):
        shard = _build_shard(batch[start:end], rules)
        support = shard.support(shard.frequent_runs(min_pages=2))
        labels += shard.verdicts(
            support, shard.slot_totals(support), batch["counted"][start:end].true_count
        )
    yield batch["host"], batch["row"], labels


def _count_runs(
    rows: pa.RecordBatch, facts: pa.RecordBatch, rules: TemplateRules
) -> OutputColumns:
    """Count the pages containing each token run in a shard, returning one row per hash bucket."""
    hashes, page_counts = _build_shard(rows, rules).frequent_runs(min_pages=1)
    buckets = hashes % facts["parts"][0].as_py()
    order = np.lexsort([page_counts == 1, buckets])
    offsets = run_offsets(buckets[order])
    page_counts = page_counts[order]
    repeat_counts = list_array(
        page_counts[page_counts > 1], lengths_to_offsets(sums(page_counts > 1, offsets))
    )
    return _prepend_shard_keys(
        facts,
        [
            buckets[order[offsets[:-1]]],
            list_array(hashes[order], offsets),
            repeat_counts,
        ],
    )


def _filter_repeated_runs(bucket: pa.Table) -> pa.Table:
    """Replace each row's page counts with totals across shards, dropping runs that occur on only one page."""
    hashes, partial_counts = (
        bucket[name].combine_chunks() for name in RunCounts._fields
    )
    offsets = lengths_to_offsets(hashes.value_lengths().to_numpy())
    page_counts = np.ones(offsets[-1])
    page_counts[
        concat_ranges(offsets[:-1], partial_counts.value_lengths().to_numpy())
    ] = partial_counts.flatten().to_numpy()
    run_ids = hashes.flatten().dictionary_encode().indices.to_numpy()
    page_counts = np.bincount(run_ids, page_counts).astype(np.int64)[run_ids]
    repeat_offsets = lengths_to_offsets(sums(page_counts > 1, offsets))
    list_columns = [
        list_array(column[page_counts > 1], repeat_offsets).cast(hashes.type)
        for column in (hashes.flatten().to_numpy(), page_counts)
    ]
    return pa.table(
        [*bucket.drop_columns(list(RunCounts._fields)).columns, *list_columns],
        names=bucket.column_names,
    )


def _aggregate_slot_totals(
    rows: pa.RecordBatch, facts: pa.RecordBatch, rules: TemplateRules
) -> OutputColumns:
    shard = _build_shard(rows, rules)
    return _prepend_shard_keys(
        facts,
        shard.slot_totals(
            shard.support(RunCounts(*_struct_list_to_arrays(facts["repeats"])))
        ),
    )


def _classify_shard(
    rows: pa.RecordBatch, facts: pa.RecordBatch, rules: TemplateRules
) -> OutputColumns:
    shard = _build_shard(rows, rules)
    support = shard.support(RunCounts(*_struct_list_to_arrays(facts["repeats"])))
    totals = SlotTotals(*_struct_list_to_arrays(facts["slots"]))
    return (
        rows["host"],
        rows["row"],
        list(shard.verdicts(support, totals, facts["host_pages"][0].as_py())),
    )


def _compress_html(batch: pa.RecordBatch) -> OutputColumns:
    (data, offsets), codec = utf8_bytes(batch["html"]), pa.Codec("zstd")
    compressed = [
        codec.compress(data[start:end], asbytes=True)
        for start, end in itertools.pairwise(offsets)
    ]
    return compressed, np.diff(offsets)


def _extract_text_batch(batch: pa.RecordBatch, reader: PageParser) -> OutputColumns:
    codec, results = pa.Codec("zstd"), []
    for compressed, size, labels in zip(
        *batch.select(["html", "bytes", "verdicts"]).to_pydict().values(), strict=True
    ):
        page = reader.read(
            codec.decompress(compressed, size, asbytes=True).decode(errors="replace")
        )
        text = "\n".join(
            text for text, label in zip(page.texts, labels) if label == KEPT
        )
        results.append((text, len(text), labels.count(TEMPLATE), labels.count(ASIDE)))
    return list(map(list, zip(*results, strict=True)))


def _struct_list_to_arrays(struct_list: pa.ListArray) -> list[np.ndarray]:
    """Convert a single list of structs to one array per field. A null list is treated as empty."""
    return [field.to_numpy() for field in struct_list.flatten().flatten()]


def _prepend_shard_keys(facts: pa.RecordBatch, columns: OutputColumns) -> OutputColumns:
    return (
        *(np.repeat(facts[name].to_numpy(), len(columns[0])) for name in SHARD),
        *columns,
    )
