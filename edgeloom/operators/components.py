"""Weakly connected components and helpers for labelling groups of accounts."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, min_by, when

from edgeloom.functions.hashing import hash_columns
from edgeloom.operators.edges import to_bidirectional_edges
from edgeloom.plans.skew import HotKeys, find_hot_keys, lookup
from edgeloom.plans.workspace import Workspace, materialize

HotKeyFinder = Callable[..., HotKeys]


def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for weakly connected components, labelled by minimum id."""
    with Workspace(edges.sparkSession, "weak-components") as work:
        pairs = edges.selectExpr("src AS low", "dst AS high")
        return relabel_by_min_id(label_connected_components(pairs, work), "component")


def label_connected_components(
    pairs: DataFrame, work: Workspace, hot_key_finder: HotKeyFinder = find_hot_keys
) -> DataFrame:
    """Return ``(id, label)`` for the ids in ``(low, high)`` pairs, labelling each component with a member's id.

    The graph is contracted until no edges remain. Each vertex picks the neighbour with the lowest
    hash as its parent, then merges into its parent or grandparent, whichever hashes lower. Each
    iteration removes a constant fraction of the vertices, so even long chains take O(log n)
    iterations, on progressively smaller tables (based on Bögeholz, Brand and Todor, 2020).
    """
    label_mappings = []
    pairs = work.store(_distinct_pairs(pairs, "low", "high"))
    for seed in itertools.count():
        hot_keys = hot_key_finder(pairs, "low", "high")
        parents = (
            to_bidirectional_edges(pairs)
            .groupBy("src")
            .agg(min_by("dst", hash_columns("dst", seed=seed)).alias("choice"))
        )
        with_grandparents = hot_keys.lookup(
            parents, parents.toDF("choice", "onward"), "choice"
        )
        parent_if_lower = when(
            hash_columns("choice", seed=seed) < hash_columns("onward", seed=seed),
            col("choice"),
        )
        mapping = work.store(
            with_grandparents.select(
                col("src").alias("id"),
                parent_if_lower.otherwise(col("onward")).alias("label"),
            )
        )
        label_mappings.append(mapping)
        relabelled = hot_keys.attach(pairs, mapping, "low", "high").filter(
            "low_label <> high_label"
        )
        pairs, num_remaining = work.store_counted(
            _distinct_pairs(relabelled, "low_label", "high_label")
        )
        if not num_remaining:
            return compose_labels(label_mappings, hot_key_finder)


def compose_labels(
    label_mappings: list[DataFrame], hot_key_finder: HotKeyFinder = find_hot_keys
) -> DataFrame:
    """Resolve final labels by composing stored ``(id, label)`` mappings, each keyed by the previous one's labels."""
    *earlier_mappings, labels = label_mappings
    for mapping in reversed(earlier_mappings):
        joined = hot_key_finder(mapping, "label").lookup(
            mapping, labels.toDF("label", "final"), "label", "left"
        )
        labels = joined.selectExpr("id", "coalesce(final, label) AS label")
    return labels


def relabel_by_min_id(labels: DataFrame, output_col: str) -> DataFrame:
    """Convert ``(id, label)`` to ``(id, <output_col>, <output_col>_size)``, labelling groups by minimum id."""
    labels = materialize(labels, output_col)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(output_col), count("*").alias(f"{output_col}_size")
    )
    return lookup(labels, groups, "label").drop("label")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ).distinct()
