"""Block-partitioned edges for iterative algorithms that aggregate values along edges.

Accounts are range-partitioned by id into blocks with roughly equal numbers of edge endpoints. A *vector*
has one ``(block, values)`` row per block, with the values aligned to the block's ``ids``. Ids are exchanged
once, when the edges are shuffled to their blocks as compressed lists. After that, a message between blocks
is just an array of sums, one per destination account, and intra-block edges need no messages.

To mitigate skew, the edges of a block with a very high-degree account are split across several *parts*.
"""

from __future__ import annotations

import itertools
import math
import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from edgeloom.plans.workspace import Workspace
from edgeloom.session import shuffle_partitions, max_rows_per_task

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are hash-partitioned, so several per partition are needed to balance partition sizes.
BLOCKS_PER_PARTITION = 4
# Below this size, a block's scheduling overhead exceeds its processing cost.
MIN_BLOCK_EDGES = 25_000
SAMPLED_EDGES_PER_BLOCK = 500
SUMMARIES_PER_BATCH = 10_000
# Header of a compressed summary list: summary count and uncompressed size.
HEADER = "<qq"

BLOCK_SCHEMA = (
    "block int, ids array<bigint>, out_degree array<double>, lost array<double>"
)
PART_SCHEMA = "part int, block int, inside binary, outside binary, mail array<struct<block: int, ids: array<bigint>>>"
Batches = Iterable[pa.RecordBatch]


class IdRanges:
    """Numbered id ranges with roughly equal numbers of edge endpoints.

    An id that spans several ranges is assigned to the first; the others become additional parts of that block.
    """

    def __init__(self, bounds: list[float]) -> None:
        self._bounds = np.array(bounds, float)
        self.count = len(bounds) + 1
        self.widths = np.append(
            np.searchsorted(self._bounds, self._bounds, "right")
            - np.arange(len(bounds)),
            1,
        )

    def block(self, ids: np.ndarray | pa.Array) -> np.ndarray:
        return np.searchsorted(self._bounds, np.asarray(ids).astype(float)).astype(
            np.int32
        )

    def part(self, src_ids: np.ndarray, dst_ids: np.ndarray) -> np.ndarray:
        """Return the part number of each edge from ``src_ids`` to ``dst_ids``."""
        block = self.block(src_ids)
        return (block + self.block(dst_ids) % self.widths[block]).astype(np.int32)


def compute_id_ranges(edges: DataFrame) -> IdRanges:
    """Compute ranges holding up to about one task's rows of the materialized ``edges``. They never affect results."""
    spark = edges.sparkSession
    edge_count = edges.count()
    min_blocks = min(
        BLOCKS_PER_PARTITION * spark.sparkContext.defaultParallelism,
        edge_count // MIN_BLOCK_EDGES,
    )
    num_blocks = max(min_blocks, math.ceil(edge_count / max_rows_per_task(spark)))
    if num_blocks <= 1:
        return IdRanges([])
    sample = edges.sample(
        min(1.0, SAMPLED_EDGES_PER_BLOCK * num_blocks / edge_count), seed=0
    )
    quantiles = ", ".join(f"{i / num_blocks}D" for i in range(1, num_blocks))
    endpoints = sample.selectExpr("explode(array(double(src), double(dst))) AS id")
    return IdRanges(
        endpoints.selectExpr(
            f"percentile_approx(id, array({quantiles}), {20 * num_blocks})"
        ).first()[0]
        or []
    )


class LinkBlocks:
    """Cached block layout of materialized ``(src, dst)`` edges. ``blocks`` follows ``BLOCK_SCHEMA``.

    The ``sink`` is not an account: edges to it count towards ``out_degree`` and ``lost`` but propagate no values.
    Layouts with the same accounts and ``ranges``, such as those of a graph and its reverse, can share vectors.
    """

    def __init__(
        self,
        edges: DataFrame,
        ranges: IdRanges,
        workspace: Workspace,
        sink: int | None = None,
        repeats: bool = True,
    ) -> None:
        self._ranges = ranges
        target_partitions = max(
            workspace.spark.sparkContext.defaultParallelism,
            ranges.count // BLOCKS_PER_PARTITION,
        )
        # Use at least two partitions: Spark reshuffles a single one if it estimates the other join side to be large.
        self._partitions = max(
            2, min(ranges.count, target_partitions, shuffle_partitions(workspace.spark))
        )
        partition_fn = partial(
            _partition_edges, ranges, max_rows_per_task(workspace.spark)
        )
        edge_chunks = edges.mapInArrow(
            partition_fn, "part int, count bigint, edges binary"
        )
        grouped = edge_chunks.repartition(
            max(self._partitions, ranges.count // 2), "part"
        ).groupBy("part")
        parts = grouped.applyInArrow(
            lambda table: _build_part_layout(table, ranges, sink, repeats), PART_SCHEMA
        )
        parts = workspace.checkpoint(parts)
        local_parts = parts.select("block", "part", "inside")
        message_ids = parts.selectExpr("part", "inline(mail)")
        grouped = self._placed(
            local_parts.unionByName(message_ids, allowMissingColumns=True)
        ).groupBy("block")
        blocks = workspace.checkpoint(
            grouped.applyInArrow(
                lambda table: _build_block_layout(table),
                f"{BLOCK_SCHEMA}, layout binary, parts array<struct<block: int, senders: binary>>",
            )
        )
        self.blocks = blocks.drop("layout", "parts")
        self._layouts, self._senders, self._outside = (
            workspace.cache(self._placed(df).sortWithinPartitions("block"))
            for df in (
                blocks.select("block", "layout"),
                blocks.selectExpr("inline(parts)"),
                parts.selectExpr("part AS block", "outside"),
            )
        )

    def pack(self, values: DataFrame) -> DataFrame:
        """Build a vector from a two-column DataFrame with exactly one numeric value per account."""
        df = values.toDF("id", "value").selectExpr(
            "bigint(id) AS id", "double(value) AS value"
        )
        df = df.mapInArrow(
            partial(_assign_blocks, self._ranges), "id bigint, value double, block int"
        )
        ordered_values = expr(
            "sort_array(collect_list(struct(id, value))).value AS values"
        )
        return self._placed(df).groupBy("block").agg(ordered_values)

    def spread(self, vector: DataFrame, divide: bool = False) -> DataFrame:
        """Return ``blocks`` with the vector's ``values`` and their sums over incoming edges as ``received``.

        With ``divide``, each account's value is split evenly across its outgoing edges.
        """
        values = self._for_parts(vector)
        blocks = self._layouts.join(values, "block")
        if self._ranges.count > 1:
            senders = self._outside.join(self._senders.hint("merge"), "block").join(
                values, "block"
            )
            messages = senders.mapInArrow(
                partial(_send_messages, divide),
                "block int, part int, sums array<double>",
            )
            inbox = expr(
                "flatten(sort_array(collect_list(struct(part, sums))).sums) AS inbox"
            )
            blocks = blocks.join(
                self._placed(messages).groupBy("block").agg(inbox).hint("merge"),
                "block",
                "left",
            )
        schema = f"{BLOCK_SCHEMA}, values array<double>, received array<double>"
        return blocks.mapInArrow(partial(_receive_messages, divide), schema)

    def pack_summaries(self, summary: Column) -> DataFrame:
        """Build a vector from a binary aggregate of each account's ``id``, with ``values`` as one compressed blob."""
        accounts = self._placed(self.blocks.select("block", "ids")).selectExpr(
            "block", "explode(ids) AS id"
        )
        summaries = (
            accounts.groupBy("block", "id")
            .agg(summary.alias("value"))
            .sortWithinPartitions("block", "id")
        )
        return _compress_summaries(
            summaries.selectExpr("block", "block AS part", "value")
        )

    def merge_summaries(
        self, vector: DataFrame, merge_fn: str, measure_fn: str
    ) -> DataFrame:
        """Return a vector in which each account's summary is merged with those of its in-neighbours.

        ``merge_fn`` names the SQL function that merges two summaries. The ``measures`` column holds the
        bigint that the SQL function ``measure_fn`` returns for each merged summary.
        """
        merged = expr(
            f"aggregate(slice(list, 2, size(list)), list[0], (so_far, one) -> {merge_fn}(so_far, one))"
        )

        def merge_by_target(
            df: DataFrame, group_fn: Callable[[Batches], Batches]
        ) -> DataFrame:
            grouped = df.mapInArrow(group_fn, "block int, part int, list array<binary>")
            return grouped.select("block", "part", merged.alias("value"))

        values = self._for_parts(vector)
        senders = self._outside.join(self._senders.hint("merge"), "block").join(
            values, "block"
        )
        messages = self._placed(
            _compress_summaries(merge_by_target(senders, _list_outgoing))
        )
        inbox = messages.groupBy("block").agg(
            expr("sort_array(collect_list(struct(part, values))).values AS inbox")
        )
        summaries = merge_by_target(
            self._layouts.join(values, "block").join(
                inbox.hint("merge"), "block", "left"
            ),
            _list_incoming,
        )
        return _compress_summaries(
            summaries.withColumn("measure", expr(f"{measure_fn}(value)"))
        )

    def _for_parts(self, vector: DataFrame) -> DataFrame:
        """Replicate each vector row to every part of its block. Senders and receivers reuse this single shuffle."""
        width_cases = (
            f"WHEN {block} THEN {width}"
            for block, width in enumerate(self._ranges.widths)
            if width > 1
        )
        parts = f"sequence(block, block - 1 + CASE block WHEN -1 THEN 1 {' '.join(width_cases)} ELSE 1 END)"
        return self._placed(
            vector.selectExpr(f"explode({parts}) AS block", "values")
        ).hint("merge")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, "block")


def explode_blocks(blocks: DataFrame, **arrays: str) -> DataFrame:
    """Return one row per account, with its ``id`` and its element of each ``name=array`` SQL expression."""
    return blocks.selectExpr(
        f"inline(arrays_zip(ids, {', '.join(arrays.values())})) AS (id, {', '.join(arrays)})"
    )


def total(array: str) -> str:
    """Return a SQL expression that sums the elements of ``array`` across all blocks."""
    return f"coalesce(sum(aggregate({array}, 0D, (so_far, one) -> so_far + one)), 0D)"


def serialize_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize named arrays of arbitrary lengths into one compressed Arrow IPC stream."""
    batch = pa.record_batch(
        {name: _to_single_list_array(array) for name, array in arrays.items()}
    )
    out = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def deserialize_arrays(value: pa.BinaryScalar) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: np.asarray(batch[name].values) for name in batch.column_names}


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    return (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )


def _iter_chunks(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Buffer batches and yield a table each time they reach ``min_rows``, then yield any remainder."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def _partition_edges(ranges: IdRanges, chunk_rows: int, batches: Batches) -> Batches:
    """Split edges by part, pre-aggregating each chunk so a heavily duplicated edge does not overload a task."""
    for chunk in _iter_chunks(batches, chunk_rows):
        src, dst = (
            np.asarray(chunk[endpoint].cast(pa.int64())) for endpoint in ("src", "dst")
        )
        part = ranges.part(src, dst)
        order = np.lexsort([dst, src, part])
        part = part[order]
        src = src[order]
        dst = dst[order]
        distinct_indices = np.flatnonzero(
            np.append(True, (src[1:] != src[:-1]) | (dst[1:] != dst[:-1]))
        )
        columns = (
            src[distinct_indices],
            dst[distinct_indices],
            np.diff(distinct_indices, append=len(src)),
        )
        parts, starts, counts = np.unique(
            part[distinct_indices], return_index=True, return_counts=True
        )
        compressed = map(
            _compress_edges, *(np.split(column, starts[1:]) for column in columns)
        )
        yield pa.record_batch(
            {"part": parts, "count": counts, "edges": list(compressed)}
        )


def _compress_edges(src: np.ndarray, dst: np.ndarray, copies: np.ndarray) -> bytes:
    """Delta-encode sorted sources and byte-shuffle all values before compressing, as high-order bytes rarely differ."""
    values = np.concatenate([np.diff(src, prepend=0), dst, copies], dtype="<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _edges(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
    uncompressed = pa.decompress(
        row["edges"].as_buffer(), 3 * 8 * row["count"].as_py(), "zstd"
    )
    src_deltas, dst, copies = (
        np.frombuffer(uncompressed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(3, -1)
    )
    return pa.record_batch({"src": np.cumsum(src_deltas), "dst": dst, "copies": copies})


def _assign_blocks(ranges: IdRanges, batches: Batches) -> Batches:
    return (
        batch.append_column("block", pa.array(ranges.block(batch["id"])))
        for batch in batches
    )


def _build_part_layout(
    table: pa.Table, ranges: IdRanges, sink: int | None, repeats: bool
) -> pa.Table:
    """Split a part's edges into those ``inside`` and ``outside`` its block, and list target ids per remote block."""
    edges = pa.Table.from_batches(map(_edges, _iter_rows(table.to_batches())))
    edges = edges.group_by(["src", "dst"], use_threads=False).aggregate(
        [("copies", "sum")]
    )
    order = np.lexsort([np.asarray(edges["dst"]), np.asarray(edges["src"])])
    src, dst, copies = (
        np.asarray(edges[name])[order] for name in ("src", "dst", "copies_sum")
    )
    weights = copies.astype(float) if repeats else np.ones(len(src))
    senders, sender_indices = np.unique(src, return_inverse=True)
    block = ranges.block(src[:1])
    is_sink = dst == sink
    is_local = (ranges.block(dst) == block) & ~is_sink
    is_remote = (ranges.block(dst) != block) & ~is_sink

    def select_edges(mask: np.ndarray) -> dict[str, np.ndarray]:
        fan_out = np.bincount(sender_indices[mask], minlength=len(senders)).astype(
            np.int32
        )
        return {"fan_out": fan_out, "weights": weights[mask]}

    targets, target_indices = np.unique(dst[is_remote], return_inverse=True)
    dst_blocks, starts = np.unique(ranges.block(targets), return_index=True)
    offsets = np.append(starts, len(targets)).astype(np.int32)
    out_degree = np.bincount(sender_indices, weights)
    sink_weights = np.bincount(sender_indices, weights * is_sink)
    local = serialize_arrays(
        senders=senders,
        out_degree=out_degree,
        lost=sink_weights,
        dst=dst[is_local],
        **select_edges(is_local),
    )
    remote = serialize_arrays(
        target=target_indices.astype(np.int32),
        to_blocks=dst_blocks,
        cuts=offsets,
        **select_edges(is_remote),
    )
    routes = pa.StructArray.from_arrays(
        [pa.array(dst_blocks), pa.ListArray.from_arrays(offsets, targets)],
        ["block", "ids"],
    )
    return pa.table(
        {
            "part": table["part"][:1],
            "block": block,
            "inside": [local],
            "outside": [remote],
            "mail": _to_single_list_array(routes),
        }
    )


def _build_block_layout(table: pa.Table) -> pa.Table:
    """Collect the block's account ids referenced by local and remote parts, and map them to block-local indices."""
    table = table.sort_by("part")
    local_parts = table.filter(table["inside"].is_valid())
    parts = [deserialize_arrays(value) for value in local_parts["inside"]]
    names = "senders", "out_degree", "lost", "fan_out", "weights", "dst"
    local = {
        name: np.concatenate([part[name] for part in parts] or [np.zeros(0, np.int64)])
        for name in names
    }
    message_ids = np.asarray(table["ids"].combine_chunks().flatten())
    ids = np.unique(np.concatenate([local["senders"], local["dst"], message_ids]))

    def to_indices(account_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(ids, account_ids).astype(np.int32)

    senders = to_indices(local["senders"])
    attrs = {"ids": ids} | {
        name: _sum_by_index(senders, local[name], len(ids))
        for name in ("out_degree", "lost")
    }
    edges = {name: local[name] for name in ("fan_out", "weights")}
    layout = serialize_arrays(
        senders=senders,
        target=to_indices(local["dst"]),
        slots=to_indices(message_ids),
        **edges,
        **attrs,
    )
    # A part holds only some of its senders' edges, so give it their total out-degrees across all parts.
    sender_indices = (to_indices(part["senders"]) for part in parts)
    serialized = pa.array(
        [
            serialize_arrays(places=idx, out_degree=attrs["out_degree"][idx])
            for idx in sender_indices
        ],
        pa.binary(),
    )
    part_senders = pa.StructArray.from_arrays(
        [local_parts["part"].combine_chunks(), serialized], ["block", "senders"]
    )
    attr_cols = {name: _to_single_list_array(values) for name, values in attrs.items()}
    return pa.table(
        {
            "block": table["block"][:1],
            **attr_cols,
            "layout": [layout],
            "parts": _to_single_list_array(part_senders),
        }
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(indices, values, length).astype(float, copy=False)


def _sum_by_target(
    sender_values: np.ndarray, edges: dict[str, np.ndarray], length: int
) -> np.ndarray:
    """Return the weighted sum of sender values over each target's incoming ``edges``."""
    return _sum_by_index(
        edges["target"],
        np.repeat(sender_values, edges["fan_out"]) * edges["weights"],
        length,
    )


def _send_messages(divide: bool, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        edges = deserialize_arrays(row["outside"])
        senders = deserialize_arrays(row["senders"])
        sender_values = np.asarray(row["values"].values)[senders["places"]]
        sums = _sum_by_target(
            sender_values / senders["out_degree"] if divide else sender_values,
            edges,
            edges["cuts"][-1],
        )
        part = np.full(len(edges["to_blocks"]), row["block"].as_py(), np.int32)
        yield pa.record_batch(
            {
                "block": edges["to_blocks"],
                "part": part,
                "sums": pa.ListArray.from_arrays(edges["cuts"], sums),
            }
        )


def _receive_messages(divide: bool, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        layout, values = deserialize_arrays(row["layout"]), np.asarray(
            row["values"].values
        )
        contributions = (
            values / np.maximum(layout["out_degree"], 1) if divide else values
        )
        received = _sum_by_target(contributions[layout["senders"]], layout, len(values))
        if len(layout["slots"]):
            received += _sum_by_index(
                layout["slots"], np.asarray(row["inbox"].values), len(values)
            )
        arrays = {name: layout[name] for name in ("ids", "out_degree", "lost")}
        arrays |= {"values": values, "received": received}
        yield pa.record_batch(
            {"block": pa.array([row["block"]])}
            | {name: _to_single_list_array(a) for name, a in arrays.items()}
        )


def _compress_summaries(df: DataFrame) -> DataFrame:
    """Compress consecutive rows with the same ``block`` and ``part`` into a single row."""
    measures_field = ", measures array<bigint>" if "measure" in df.columns else ""
    return df.mapInArrow(
        _compress_runs, f"block int, part int, values binary{measures_field}"
    )


def _compress_runs(batches: Batches) -> Batches:
    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            block, part = np.asarray(batch["block"]), np.asarray(batch["part"])
            bounds = [
                0,
                *(np.flatnonzero(np.diff(block) | np.diff(part)) + 1).tolist(),
                len(batch),
            ]
            yield from (
                ((block[start], part[start]), batch[start:end])
                for start, end in itertools.pairwise(bounds)
            )

    for (block, part), run in itertools.groupby(iter_slices(), lambda item: item[0]):
        combined = pa.concat_batches([batch for _, batch in run])
        _, offset_buffer, data = (
            pa.concat_arrays([combined["value"]]).cast(pa.binary()).buffers()
        )
        offsets = np.frombuffer(offset_buffer, np.int32, len(combined) + 1)
        uncompressed = (
            np.diff(offsets).tobytes() + data[offsets[0] : offsets[-1]].to_pybytes()
        )
        values = struct.pack(HEADER, len(combined), len(uncompressed)) + pa.compress(
            uncompressed, "zstd", asbytes=True
        )
        measures = (
            {"measures": _to_single_list_array(combined["measure"])}
            if "measure" in combined.column_names
            else {}
        )
        yield pa.record_batch(
            {
                "block": np.array([block]),
                "part": np.array([part]),
                "values": [values],
                **measures,
            }
        )


def _decompress_summaries(value: pa.BinaryScalar) -> pa.Array:
    count, size = struct.unpack_from(HEADER, value.as_buffer())
    uncompressed = pa.decompress(
        value.as_buffer()[struct.calcsize(HEADER) :], size, "zstd"
    )
    lengths = np.frombuffer(uncompressed, np.int32, count)
    offsets = pa.py_buffer(np.append(0, np.cumsum(lengths, dtype=np.int64)))
    return pa.Array.from_buffers(
        pa.large_binary(), count, [None, offsets, uncompressed[lengths.nbytes :]]
    )


def _listed(
    summaries: pa.Array,
    indices: np.ndarray,
    targets: np.ndarray,
    blocks: np.ndarray,
    part: int,
) -> Batches:
    """Group the summaries at ``indices`` by ``targets``, one row per target. ``blocks`` gives each target's block."""
    indices = indices[np.argsort(targets, kind="stable")]
    offsets = np.append(0, np.cumsum(np.bincount(targets)))
    bounds = np.unique(
        np.append(
            np.searchsorted(offsets, np.arange(0, len(indices), SUMMARIES_PER_BATCH)),
            len(blocks),
        )
    )
    for start, end in itertools.pairwise(bounds):
        selected = summaries.take(indices[offsets[start] : offsets[end]]).cast(
            pa.binary()
        )
        lists = pa.ListArray.from_arrays(
            (offsets[start : end + 1] - offsets[start]).astype(np.int32), selected
        )
        yield pa.record_batch(
            {
                "block": blocks[start:end],
                "part": np.full(end - start, part, np.int32),
                "list": lists,
            }
        )


def _list_outgoing(batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        edges = deserialize_arrays(row["outside"])
        indices = np.repeat(
            deserialize_arrays(row["senders"])["places"], edges["fan_out"]
        )
        blocks = np.repeat(edges["to_blocks"], np.diff(edges["cuts"]))
        yield from _listed(
            _decompress_summaries(row["values"]),
            indices,
            edges["target"],
            blocks,
            row["block"].as_py(),
        )


def _list_incoming(batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        layout = deserialize_arrays(row["layout"])
        block = row["block"].as_py()
        summaries = pa.concat_arrays(
            [
                _decompress_summaries(value)
                for value in (row["values"], *(row["inbox"].values or ()))
            ]
        )
        indices = np.append(
            np.arange(len(summaries)), np.repeat(layout["senders"], layout["fan_out"])
        )
        targets = np.concatenate(
            [np.arange(len(layout["ids"])), layout["slots"], layout["target"]]
        )
        yield from _listed(
            summaries,
            indices,
            targets,
            np.full(len(layout["ids"]), block, np.int32),
            block,
        )
