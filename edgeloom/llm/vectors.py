"""Integer-quantized embeddings, whose sums and distances are exact and therefore independent of partitioning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    size,
    transform,
)

from edgeloom.llm.arrays import run_offsets


def is_valid_embedding(embedding: Column) -> Column:
    """Check that a vector is non-null and all its components are finite. Spark orders NaN above infinity."""
    return coalesce(
        forall(embedding, lambda value: F.abs(value) < math.inf), lit(False)
    )


def quantize(embedding: Column, scale: int, dimension: int) -> Column:
    """Quantize each component as ``floor(scale * x)``.

    Values are clamped so that squared distances fit in 64 bits. The limit is about 190 million for 64 components.
    """
    limit = float(math.isqrt(2**61 // max(dimension, 1)) - 1)

    def quantize_component(value: Column) -> Column:
        return floor(
            greatest(lit(-limit), least(lit(limit), value.cast("double") * scale))
        ).cast("int")

    return transform(embedding, quantize_component)


def with_quantized_components(df: DataFrame, scale: int, dimension: int) -> DataFrame:
    """Keep rows with a valid ``embedding`` of the given dimension and add its quantized values as ``components``."""
    embedding = col("embedding")
    valid_df = df.filter((size(embedding) == dimension) & is_valid_embedding(embedding))
    return valid_df.drop("components").withColumn(
        "components", quantize(embedding, scale, dimension)
    )


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to an int64 matrix with one row per list."""
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def sum_by_group(
    vectors: np.ndarray, groups: np.ndarray, count: int, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return a row for each of ``count`` groups: the weighted sum of its vectors, followed by its total weight."""
    weighted = np.column_stack([vectors, np.ones(len(vectors), np.int64)]) * np.reshape(
        weights, (-1, 1)
    )
    order = np.argsort(groups, kind="stable")
    group_starts = run_offsets(groups[order])[:-1]
    totals = np.zeros((count, weighted.shape[1]), np.int64)
    totals[groups[order[group_starts]]] = np.add.reduceat(weighted[order], group_starts)
    return totals


def update_centroids(centroids: np.ndarray, partial_totals: DataFrame) -> np.ndarray:
    """Recompute each centroid as the floored mean of its vectors. Centroids with no vectors are unchanged.

    ``partial_totals`` holds flattened ``sum_by_group`` results in its ``totals`` column. They are aggregated
    in Spark, so the data collected to the driver is bounded by the model size.
    """
    cells = partial_totals.select(posexplode("totals").alias("cell", "total")).filter(
        "total <> 0"
    )
    totals = np.zeros((*centroids.shape[:-1], centroids.shape[-1] + 1), np.int64)
    for cell, total in cells.groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
