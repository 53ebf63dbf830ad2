"""k-means over all embeddings, where each iteration rescans only the vectors that may change cluster.

Vectors are split into blocks in read order, regardless of value, so large clusters and duplicate
vectors do not cause task skew. The blocks are persisted and shuffled once. Their ``gap_heaps``, at
eight bytes per vector, are the iteration state: each iteration joins them to their blocks and checkpoints
the updated heaps, so losing an executor costs at most its share of one iteration. The result exactly
matches Lloyd's algorithm in integer arithmetic, regardless of partitioning.

Rows are dropped if ``embedding`` is null, has a null or non-finite component, or has the wrong
dimension. Duplicate rows each count, rows with a null ``vec_id`` are chosen last as initial
centroids, other columns are ignored, and empty input produces no centroids and no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    sha2,
)

from edgeloom.llm.arrays import list_array
from edgeloom.llm.batches import OutputColumns, map_slices
from edgeloom.llm.gap_heaps import MAX_BLOCK_ROWS, Centroids, GapHeaps
from edgeloom.llm.vectors import as_matrix, update_centroids, with_quantized_components
from edgeloom.plans.partitioning import partitions_for
from edgeloom.plans.workspace import Workspace

HEAP_SCHEMA = "heaps array<array<bigint>>, totals array<bigint>"


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """``assignments`` has ``(vec_id, cluster, distance)``, with squared distances in the quantized space of ``centroids``.

    ``rescanned`` holds the number of vectors with an expired gap in each assignment step except the first and last.
    """

    centroids: np.ndarray
    assignments: DataFrame
    rescanned: list[int]


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    block_rows: int = 1024,
) -> ClusteringResult:
    """Cluster ``(vec_id, embedding)`` rows after quantizing each component to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors
    if there are fewer. Each iteration sets a centroid to the floored mean of its assigned vectors; ties go to
    the lower cluster id, and empty clusters keep their centroid. A final pass then assigns the vectors.
    ``block_rows`` affects only the execution plan, not the result.
    """
    if (
        min(dimension, k, scale) < 1
        or rounds < 0
        or not 0 < block_rows <= MAX_BLOCK_ROWS
    ):
        raise ValueError(
            f"Sizes must be positive, rounds not negative, and block_rows at most {MAX_BLOCK_ROWS}"
        )
    quantized_df = with_quantized_components(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), scale, dimension
    )
    sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        quantized_df.withColumn("draw", sample_hash)
        .orderBy(asc_nulls_last("draw"), "embedding")
        .take(k)
    )
    points = np.array([row.components for row in initial_rows], np.int64).reshape(
        -1, dimension
    )
    centroids = Centroids(points, np.zeros(len(points), np.int64))
    rescan_counts = []

    with Workspace(vectors.sparkSession, "clustering") as workspace:
        build_blocks = partial(
            _build_blocks, centroids=centroids, block_rows=block_rows
        )
        schema = f"vec_ids array<bigint>, vectors binary, {HEAP_SCHEMA}"
        scanned_df = map_slices(
            quantized_df.drop("embedding"), build_blocks, schema, "components"
        )
        scanned_df = workspace.checkpoint(
            scanned_df.withColumn("block", monotonically_increasing_id())
        )
        blocks = scanned_df.select("block", "vec_ids", "vectors").repartition(
            partitions_for(vectors), "block"
        )
        blocks, state = workspace.cache(
            blocks.sortWithinPartitions("block")
        ), scanned_df.select("block", "heaps", "totals")

        def map_blocks(func: partial, output_schema: str) -> DataFrame:
            return map_slices(
                blocks.join(state.hint("merge"), "block"),
                func,
                output_schema,
                "vectors",
            )

        for remaining_rounds in reversed(range(rounds)):
            previous_centroids, centroids = centroids, centroids.moved_to(
                update_centroids(centroids.points, state)
            )
            if not remaining_rounds or np.array_equal(
                previous_centroids.points, centroids.points
            ):
                break
            next_state = map_blocks(
                partial(_update_blocks, centroids=centroids),
                f"block bigint, {HEAP_SCHEMA}, popped bigint",
            )
            state, metrics = workspace.advance(
                state, next_state, popped=F.sum("popped")
            )
            rescan_counts.append(metrics["popped"])

        assignments = map_blocks(
            partial(_assign_clusters, centroids=centroids),
            "vec_id bigint, cluster int, distance bigint",
        )
        return ClusteringResult(
            centroids.points,
            workspace.keep(workspace.store(assignments)),
            rescan_counts,
        )


def _build_blocks(
    batch: pa.RecordBatch, centroids: Centroids, block_rows: int
) -> OutputColumns:
    """Split a batch into blocks with initial heaps. Each block uses the smallest integer type that fits its values."""
    vectors = as_matrix(batch["components"])
    offsets = np.append(np.arange(0, len(batch), block_rows), len(batch))
    blocks = [vectors[start:end] for start, end in itertools.pairwise(offsets)]
    packed = [
        block.astype(np.min_scalar_type(-1 - np.abs(block).max())).tobytes()
        for block in blocks
    ]
    return (
        list_array(batch["vec_id"], offsets),
        packed,
        *_serialize_heaps([GapHeaps.scan(block, centroids) for block in blocks]),
    )


def _update_blocks(batch: pa.RecordBatch, centroids: Centroids) -> OutputColumns:
    _, block_states, rescan_counts = zip(
        *_iter_updated_blocks(batch, centroids), strict=True
    )
    return batch["block"], *_serialize_heaps(block_states), list(rescan_counts)


def _assign_clusters(batch: pa.RecordBatch, centroids: Centroids) -> OutputColumns:
    vectors, block_states, _ = zip(*_iter_updated_blocks(batch, centroids), strict=True)
    clusters = np.concatenate([state.clusters() for state in block_states])
    distances = np.square(np.concatenate(vectors) - centroids.points[clusters]).sum(
        axis=1
    )
    return batch["vec_ids"].flatten(), clusters, distances


def _iter_updated_blocks(
    batch: pa.RecordBatch, centroids: Centroids
) -> Iterator[tuple[np.ndarray, GapHeaps, int]]:
    """Yield each block's vectors, its heaps updated for ``centroids``, and the number of vectors rescanned."""
    num_clusters, dimension = centroids.points.shape
    for packed, heaps, totals in zip(
        batch["vectors"].to_pylist(), batch["heaps"], batch["totals"], strict=True
    ):
        entries = [heap.values.to_numpy().tolist() for heap in heaps.values]
        item_bytes = len(packed) // (sum(map(len, entries)) * dimension)
        vectors = np.frombuffer(packed, f"i{item_bytes}").reshape(-1, dimension)
        state = GapHeaps(entries, totals.values.to_numpy().reshape(num_clusters, -1))
        yield vectors, state, state.rescan(vectors, centroids)


def _serialize_heaps(block_states: list[GapHeaps]) -> OutputColumns:
    return [state.heaps for state in block_states], [
        state.totals.ravel() for state in block_states
    ]
