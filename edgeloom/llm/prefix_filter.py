"""Exact prefix filtering for set similarity joins, based on each set's rarest shingles.

Sort every set's shingles in the same global order, rarest first. The overlap of two sets is then
bounded by the number of shingles remaining in either one, starting at their first common shingle.
Similar sets must therefore share a shingle in their prefixes, while sets that share only boilerplate,
whose shingles sort last, never become candidates (Xiao, Wang, Lin and Yu, "Efficient similarity
joins for near duplicate detection", 2008).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from edgeloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sums,
)
from edgeloom.llm.minhash import ShingleSets
from edgeloom.llm.steps import DOCUMENT_KEY, CorpusWorkspace, disable_broadcast
from edgeloom.plans.skew import skew_aware_lookup


class PrefixIndex:
    """An inverted index over the prefix shingles of the sets in a single task. Sets are numbered from 0."""

    def __init__(self, shingle_sets: ShingleSets, min_percent: int) -> None:
        _, shingles, frequencies = np.unique(
            shingle_sets.hashes, return_inverse=True, return_counts=True
        )
        set_ids = parent_indices(shingle_sets.bounds)
        shingles = shingles[
            np.argsort(set_ids << 32 | frequencies[shingles], kind="stable")
        ]
        sizes = shingle_sets.sizes[set_ids]
        remaining = shingle_sets.bounds[set_ids + 1] - np.arange(len(set_ids))
        size_limits = (100 + min_percent) * remaining // min_percent - sizes

        postings = np.flatnonzero(
            (100 * remaining >= min_percent * sizes) & (frequencies[shingles] > 1)
        )
        postings = postings[np.argsort(shingles[postings], kind="stable")]
        list_offsets = run_offsets(shingles[postings])
        min_sizes = np.repeat(
            np.minimum.reduceat(sizes[postings], list_offsets[:-1]),
            np.diff(list_offsets),
        )
        max_size_limits = np.repeat(
            np.maximum.reduceat(size_limits[postings], list_offsets[:-1]),
            np.diff(list_offsets),
        )
        postings = postings[
            (min_sizes <= size_limits[postings]) & (sizes[postings] <= max_size_limits)
        ]

        self._members = set_ids[postings]
        self._sizes = sizes[postings]
        self._room = size_limits[postings]
        self._lists = run_offsets(shingles[postings])
        self._list_of = parent_indices(self._lists)
        self._is_open = np.diff(self._lists) > 1
        self._by_member = np.argsort(self._members, kind="stable")
        self._member_bounds = lengths_to_offsets(
            np.bincount(self._members, minlength=len(shingle_sets.sizes))
        )

    def partners(self, set_id: int, labels: np.ndarray) -> np.ndarray:
        """Return the candidate matches for ``set_id`` that have a different component label.

        Labels only ever merge, so a posting list whose sets all share a label is skipped in later calls.
        """
        set_postings = self._by_member[
            self._member_bounds[set_id] : self._member_bounds[set_id + 1]
        ]
        set_postings = set_postings[self._is_open[self._list_of[set_postings]]]
        if not len(set_postings):
            return set_postings
        list_ids = self._list_of[set_postings]
        lengths = self._lists[list_ids + 1] - self._lists[list_ids]
        probes = np.repeat(set_postings, lengths)
        candidates = concat_ranges(self._lists[list_ids], lengths)
        label_differs = labels[self._members[candidates]] != labels[set_id]
        self._is_open[list_ids] = sums(label_differs, lengths_to_offsets(lengths)) > 0
        within_size_limits = (self._sizes[candidates] <= self._room[probes]) & (
            self._sizes[probes] <= self._room[candidates]
        )
        return np.unique(self._members[candidates[label_differs & within_size_limits]])


def build_prefix_postings(
    shingle_sets: DataFrame, min_percent: int, workspace: CorpusWorkspace
) -> DataFrame:
    """Apply the prefix filter in Spark and return ``(list, doc_id)`` postings.

    Similar sets in different components are guaranteed to share a posting list. ``shingle_sets`` is a
    stored table of ``(*DOCUMENT_KEY, component_id, shingles)``. A posting's ``room`` is the maximum size
    of a set that could be similar to the posting's set if this were their first common shingle.
    """
    doc_columns = *DOCUMENT_KEY, "component_id", "n_shingles"
    shingles = shingle_sets.withColumn("n_shingles", size("shingles")).select(
        *doc_columns, explode("shingles").alias("list")
    )
    frequencies = workspace.store(shingles.groupBy("list").count().filter("count > 1"))
    most_frequent_first = sort_array(collect_list(struct("count", "list")), asc=False)[
        "list"
    ].alias("lists")
    shared_shingles = (
        skew_aware_lookup(shingles, disable_broadcast(frequencies), "list")
        .groupBy(*doc_columns)
        .agg(most_frequent_first)
    )
    postings = shared_shingles.select(
        *doc_columns, posexplode("lists").alias("later", "list")
    )
    postings = postings.filter(f"100L * (later + 1) >= {min_percent}L * n_shingles")
    size_limit = expr(
        f"{100 + min_percent}L * (later + 1) div {min_percent} - n_shingles"
    )
    postings, posting_count = workspace.store_counted(
        postings.withColumn("room", size_limit)
    )
    workspace.release(frequencies)

    has_multiple_components = (F.min("component_id") != F.max("component_id")).alias(
        "is_mixed"
    )
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("room").alias("roomiest")
    list_stats = postings.groupBy("list").agg(*size_bounds, has_multiple_components)
    candidates = skew_aware_lookup(
        postings, list_stats.filter("is_mixed"), "list", count=posting_count
    )
    return candidates.filter("smallest <= room AND n_shingles <= roomiest").select(
        "list", "doc_id"
    )
