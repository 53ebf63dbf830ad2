"""Compress embeddings into short codes with product quantization (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the
nearest centroid in its position's codebook. Subvectors are deduplicated, weighted by count and sorted once,
so every partition holds a range of one trie. Each iteration traverses that trie and shuffles only sums.
The codebooks are fitted to all vectors in integer arithmetic, so they do not depend on partitioning.

Rows are dropped if ``embedding`` is null, has a null or non-finite component, or does not match the
codebooks' dimension. Duplicate rows count once per occurrence, and rows with a null ``vec_id`` sort
last. Empty input produces empty codebooks and no codes.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    lit,
    mode,
    posexplode,
    size,
    struct,
)

from edgeloom.llm.arrays import list_array, run_offsets
from edgeloom.llm.batches import OutputColumns, add_columns, map_slices
from edgeloom.llm.part_trie import SubvectorTrie
from edgeloom.llm.steps import CorpusWorkspace
from edgeloom.llm.vectors import (
    as_matrix,
    sum_by_group,
    is_valid_embedding,
    update_centroids,
    with_quantized_components,
)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantization codebooks. ``entries[position, index]`` is a centroid quantized as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        num_parts, _, width = self.entries.shape
        return num_parts * width


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit ``parts`` codebooks to rows of ``(vec_id, embedding)``.

    Centroids are initialized from the ``entries`` vectors with the smallest ids, or from all vectors if
    there are fewer. Each iteration sets a centroid to the floored mean of its assigned subvectors; ties go
    to the lower index, and unused centroids are unchanged. If vector lengths differ, the most common
    length divisible by ``parts`` is used, with ties going to the shortest.
    """
    if min(parts, entries, scale) < 1 or rounds < 0:
        raise ValueError(
            "parts, entries and scale must be positive, and rounds must not be negative"
        )
    dimension = _infer_dimension(vectors, parts)
    width = dimension // parts
    quantized = with_quantized_components(
        vectors.select("vec_id", "embedding"), scale, dimension
    )
    seeds = (
        quantized.orderBy(asc_nulls_last("vec_id"), "embedding")
        .select("components")
        .take(entries)
    )
    centroids = (
        np.array([row.components for row in seeds], np.int64)
        .reshape(len(seeds), parts, width)
        .swapaxes(0, 1)
    )
    with CorpusWorkspace(vectors.sparkSession, "codebooks") as workspace:
        subvectors = workspace.store(
            _count_distinct_subvectors(quantized, parts, width)
        )
        for _ in range(rounds):
            totals = map_slices(
                subvectors,
                partial(_sum_by_entry, codebooks=centroids),
                "totals array<bigint>",
                "part",
            )
            previous, centroids = centroids, update_centroids(centroids, totals)
            if np.array_equal(previous, centroids):
                break
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``embedding`` with ``code`` (one centroid index per subvector) and ``error`` (total squared distance)."""
    packed = vectors.select(
        struct("*").withField("embedding", lit(0)).alias("row"), "embedding"
    )
    quantized = with_quantized_components(
        packed, codebooks.scale, codebooks.dimension
    ).drop("embedding")
    encode = partial(_encode, codebooks=codebooks.entries)
    quantized = quantized.filter(lit(codebooks.entries.size > 0))
    encoded = add_columns(
        quantized,
        encode,
        "code array<int>, error bigint",
        "components",
        drop=["components"],
    )
    row = (
        col("row")
        .withField("code", col("code"))
        .withField("error", col("error"))
        .dropFields("embedding")
    )
    return encoded.select(row.alias("row")).select("row.*")


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add an ``embedding`` reconstructed from ``code`` using quantization bin midpoints. Null codes decode to null."""
    return add_columns(
        encoded, partial(_decode, codebooks=codebooks), "embedding array<float>", "code"
    )


def _infer_dimension(vectors: DataFrame, parts: int) -> int:
    sizes = vectors.filter(is_valid_embedding(col("embedding"))).select(
        size("embedding").alias("size")
    )
    most_common_size = sizes.filter(f"size > 0 AND size % {parts} = 0").agg(
        mode("size", deterministic=True)
    )
    return most_common_size.first()[0] or parts


def _count_distinct_subvectors(
    quantized: DataFrame, parts: int, width: int
) -> DataFrame:
    """Return ``(position, part, count)`` for each distinct subvector, sorted in trie leaf order."""
    subvectors = array(
        *(
            F.slice("components", position * width + 1, width)
            for position in range(parts)
        )
    )
    counts = (
        quantized.select(posexplode(subvectors).alias("position", "part"))
        .groupBy("position", "part")
        .count()
    )
    return counts.orderBy("position", "part")


def _sum_by_entry(batch: pa.RecordBatch, codebooks: np.ndarray) -> OutputColumns:
    positions = batch["position"].to_numpy()
    subvectors = as_matrix(batch["part"])
    weights = batch["count"].to_numpy()
    num_parts, num_entries, width = codebooks.shape
    totals = np.zeros((num_parts, num_entries, width + 1), np.int64)
    for run in itertools.starmap(slice, itertools.pairwise(run_offsets(positions))):
        position = positions[run.start]
        assignments, _ = SubvectorTrie(subvectors[run]).nearest(codebooks[position])
        totals[position] += sum_by_group(
            subvectors[run], assignments, num_entries, weights[run]
        )
    return [[totals.ravel()]]


def _encode(batch: pa.RecordBatch, codebooks: np.ndarray) -> OutputColumns:
    codes, errors = np.empty((2, len(batch), len(codebooks)), np.int64)
    for position, subvectors in enumerate(
        np.hsplit(as_matrix(batch["components"]), len(codebooks))
    ):
        order = np.lexsort(subvectors.T[::-1])
        codes[order, position], errors[order, position] = SubvectorTrie(
            subvectors[order]
        ).nearest(codebooks[position])
    return list_array(
        codes.ravel(), len(codebooks) * np.arange(len(batch) + 1)
    ), errors.sum(axis=1)


def _decode(batch: pa.RecordBatch, codebooks: Codebooks) -> OutputColumns:
    num_parts = len(codebooks.entries)
    is_null = batch["code"].is_null()
    codes = batch["code"].flatten().to_numpy().reshape(-1, num_parts)
    components = (
        codebooks.entries[np.arange(num_parts), codes] + 0.5
    ) / codebooks.scale
    offsets = codebooks.dimension * np.append(0, np.cumsum(~np.asarray(is_null)))
    return [
        pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            components.astype(np.float32).ravel(),
            mask=is_null,
        )
    ]
