"""Compute shingle sets and MinHash signatures for a batch of texts."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from edgeloom.llm.arrays import lengths_to_offsets, concat_ranges, sums, window_hashes
from edgeloom.llm.words import NOT_WHITE_SPACE, split_words

# One signature coordinate per bit of a bigint, so Spark can count collisions with ``bit_count``.
COORDINATES = 64
# Each coordinate permutes the 64-bit shingle hashes with its own odd multiplier.
PERMUTATIONS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([seed])) | 1 for seed in range(COORDINATES)],
    np.uint64,
)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, deduplicated 64-bit shingle hashes for each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def between(self, start: int, end: int) -> ShingleSets:
        bounds = self.bounds[start : end + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in itertools.pairwise(self.bounds)
        ]

    def signatures(self) -> np.ndarray:
        """Return one row per set with its minimum hash under each permutation. Empty sets get all zeros."""
        signatures = np.zeros((len(self.sizes), COORDINATES), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        permuted = np.empty_like(self.hashes)
        for coordinate, multiplier in enumerate(PERMUTATIONS):
            np.multiply(self.hashes, multiplier, out=permuted)
            signatures[non_empty, coordinate] = np.minimum.reduceat(
                permuted, self.bounds[non_empty]
            )
        return signatures

    def overlaps(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the query set with each candidate set. The query set must be non-empty."""
        query_hashes = self.hashes[
            self.bounds[query_index] : self.bounds[query_index + 1]
        ]
        sizes = self.bounds[candidate_indices + 1] - self.bounds[candidate_indices]
        candidate_hashes = self.hashes[
            concat_ranges(self.bounds[candidate_indices], sizes)
        ]
        return sums(
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes,
            lengths_to_offsets(sizes),
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct shingles of ``shingle_words`` lower-cased words.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words = split_words(texts, NOT_WHITE_SPACE, lower_case=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(window_hashes(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return ShingleSets(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
    )


def bit_planes(signatures: np.ndarray, n_planes: int) -> list[np.ndarray]:
    """Pack the signatures' low bits into bit planes: bit ``i`` of plane ``j`` is bit ``j`` of coordinate ``i``'s value.

    Values are XOR-shifted first, because multiplying by an odd number leaves the lowest bit unchanged.
    """
    mixed = signatures ^ (signatures >> np.uint64(24))
    bits = ((mixed >> np.uint64(plane)) & np.uint64(1) for plane in range(n_planes))
    return [
        np.packbits(plane.astype(np.uint8), axis=1).view(np.int64).ravel()
        for plane in bits
    ]


def match_threshold(similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold (minimum 1) with a false negative rate within ``miss_rate`` at ``similarity``."""
    cumulative_probability = 0.0
    for collisions in range(COORDINATES):
        combinations = math.comb(COORDINATES, collisions)
        cumulative_probability += (
            combinations
            * similarity**collisions
            * (1 - similarity) ** (COORDINATES - collisions)
        )
        if cumulative_probability > miss_rate:
            return max(collisions, 1)
    return COORDINATES
