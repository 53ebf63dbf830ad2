"""Segment words into SentencePiece pieces using a lattice built from a suffix array.

The words are concatenated and indexed. A binary search for each piece gives the range of its
occurrences, which form the lattice's edges. The edges are sorted by position and relaxed left to right.

For a unigram model, each node keeps the last edge of its best-scoring path (Viterbi). A BPE model's
scores are merge ranks, so maximising their sum does not reproduce the merges. However, BPE produces a
segmentation if and only if it would produce each adjacent pair of its pieces in isolation. Each node
therefore keeps the one edge that can follow the piece selected at that edge's start node.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Mapping

import numpy as np

from edgeloom.llm.arrays import concat_ranges
from edgeloom.llm.suffix_array import build_suffix_array

# Sentinel piece id for the start of a word and for out-of-vocabulary characters.
NO_PIECE = -1
# In a unigram model, an unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 2**19

Edges = Iterable[tuple[int, int, int]]


class Segmenter:
    """Segments words into the pieces in ``scores``. Piece ids follow the order of that mapping."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self._scores = scores
        self._pieces = list(scores)
        # The last element is the length of NO_PIECE (index -1).
        self._lengths = np.array([*map(len, scores), 1])
        # Search for pieces in sorted order to improve memory locality between successive searches.
        self._searched = np.argsort(self._pieces)
        self._patterns = (
            np.array(self._pieces)[self._searched]
            .view(np.uint32)
            .reshape(len(scores), -1)
        )
        self._relax = self._relax_by_merges if is_bpe else self._relax_by_scores
        self._merges = functools.cache(self._replay_merges)
        self._can_follow: list[dict[int, bool]] = [{} for _ in self._lengths]

    def segment(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and their start positions for non-empty words given as concatenated code points."""
        # Word i spans nodes offsets[i] + i to offsets[i + 1] + i, so no two words share a node.
        word_indices = np.arange(len(offsets) - 1)
        positions = offsets[1:]
        best_pieces = np.array(
            self._relax(
                self._edges(code_points, offsets), len(code_points) + len(word_indices)
            )
        )
        pieces = np.empty(len(code_points), np.int64)
        is_start = np.zeros(len(code_points), bool)
        while len(word_indices):
            last_pieces = best_pieces[positions + word_indices]
            positions = positions - self._lengths[last_pieces]
            pieces[positions], is_start[positions] = last_pieces, True
            unfinished = positions > offsets[word_indices]
            word_indices = word_indices[unfinished]
            positions = positions[unfinished]
        return pieces[is_start], np.flatnonzero(is_start)

    def _edges(self, code_points: np.ndarray, offsets: np.ndarray) -> Edges:
        """Return ``(start node, end node, piece)`` for every piece occurrence, sorted by end and then start."""
        index = build_suffix_array(code_points, offsets, self._patterns.shape[1])
        lower_bounds, upper_bounds = index.find(
            self._patterns, self._lengths[self._searched]
        )
        nodes = index.starts + index.sequences
        pieces = np.repeat(self._searched, upper_bounds - lower_bounds)
        starts = nodes[concat_ranges(lower_bounds, upper_bounds - lower_bounds)]

        unknown_starts = np.setdiff1d(
            nodes, starts[self._lengths[pieces] == 1], assume_unique=True
        )
        pieces = np.append(pieces, np.full(len(unknown_starts), NO_PIECE))
        starts = np.append(starts, unknown_starts)
        ends = starts + self._lengths[pieces]
        order = np.argsort(ends << 32 | starts)
        return zip(
            starts[order].data, ends[order].data, pieces[order].data, strict=True
        )

    def _relax_by_scores(self, edges: Edges, node_count: int) -> list[int]:
        piece_scores = [
            *self._scores.values(),
            min(self._scores.values()) - UNKNOWN_PENALTY,
        ]
        best_pieces = [NO_PIECE] * node_count
        best_scores = [0.0] * node_count
        last_reached = -1
        for start, end, piece in edges:
            path_score = best_scores[start] + piece_scores[piece]
            if end > last_reached or path_score > best_scores[end]:
                best_pieces[end], best_scores[end], last_reached = (
                    piece,
                    path_score,
                    end,
                )
        return best_pieces

    def _relax_by_merges(self, edges: Edges, node_count: int) -> list[int]:
        if sum(map(len, self._can_follow)) > PAIR_CACHE_SIZE:
            self._can_follow = [{} for _ in self._lengths]
        can_follow = self._can_follow
        best_pieces = [NO_PIECE] * node_count
        last_reached = -1
        for start, end, piece in edges:
            if end > last_reached:
                prev_piece = best_pieces[start]
                if (is_valid_pair := can_follow[prev_piece].get(piece)) is None:
                    is_valid_pair = can_follow[prev_piece][piece] = self._stay_apart(
                        prev_piece, piece
                    )
                if is_valid_pair:
                    best_pieces[end], last_reached = piece, end
        return best_pieces

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE on two concatenated pieces reproduces both, with no merge across their boundary."""
        if right == NO_PIECE:
            return True
        if left == NO_PIECE or not self._merges(right):
            return bool(self._merges(right))
        left_merges = iter(self._merges(left))
        right_merges = iter(self._merges(right))
        (left_score, _, tail), (right_score, head, _) = next(left_merges), next(
            right_merges
        )
        while True:
            # On equal scores, the leftmost merge is applied first.
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_merges)
            else:
                right_score, head, _ = next(right_merges)

    def _replay_merges(self, piece: int) -> list[tuple[float, str, str]]:
        """Return ``(next merge score, first symbol, last symbol)`` per step, or ``[]`` if BPE cannot form the piece."""
        symbols, steps = list(self._pieces[piece]), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in itertools.pairwise(symbols)
            ]
            if max(scores) == -math.inf:
                return []
            steps.append((max(scores), symbols[0], symbols[-1]))
            merge_index = scores.index(max(scores))
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return [*steps, (-math.inf, symbols[0], symbols[0])]
