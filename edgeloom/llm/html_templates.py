"""Template detection on one shard of a host's pages. All counts are integers and are additive across shards."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from edgeloom.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    reduce_windows,
    parent_indices,
    sums,
    window_hashes,
    window_starts,
)
from edgeloom.llm.html_blocks import TEXT, Block, Container
from edgeloom.llm.html_layout import FULL_NOVELTY, Layout
from edgeloom.llm.html_outlines import Outline
from edgeloom.llm.suffix_array import build_suffix_array

# Block labels: kept as main text, removed as template, or removed for markup or position.
KEPT, TEMPLATE, ASIDE = range(3)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting a host's template.

    Pages count as one if they have the same headings and their prose has a MinHash similarity of at least
    ``copy_percent`` per cent. A repeat is a run of ``min_tokens`` tokens found on two or more of a host's
    pages, regardless of host size. A block is template if it is covered by repeats found on at least
    ``page_share`` of the pages. So is every block in a slot where repeats cover at least ``slot_share`` of
    the words, which catches rotating adverts and dated footers. The slot with the most unique text is
    exempt from the slot rule, with ties broken by lowest hash.

    Because articles quote each other, a block in an article's container needs evidence from
    ``article_min_pages`` pages to be template, unless it is a header or footer on every page of the host.
    A block that the markup declares as content is template only if its repeats occur on at least that many
    pages and on ``article_page_share`` of all pages, and never if the host's articles are mostly duplicated text.
    """

    min_tokens: int = 6
    page_share: float = 0.5
    slot_share: float = 0.6
    article_page_share: float = 0.9
    article_min_pages: int = 5
    copy_percent: int = 60

    def __post_init__(self) -> None:
        if self.min_tokens < 1 or min(self.page_share, self.article_page_share) <= 0:
            raise ValueError("min_tokens and the page shares must be positive")


class RunCounts(NamedTuple):
    """The 64-bit hashes of token runs (n-grams) and the number of pages containing each."""

    hashes: np.ndarray
    pages: np.ndarray


class SlotTotals(NamedTuple):
    """Totals per block slot and container shape, sorted by ``slots`` in ascending order.

    ``boxed`` sums each page's maximum container novelty for the shape, so that user comments are
    scored individually rather than combined.
    """

    slots: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    novelty: np.ndarray
    pages: np.ndarray
    boxed: np.ndarray


class Shard:
    """Page outlines with their tokens concatenated. All are classified, but near-duplicates are not ``counted``."""

    def __init__(
        self, outlines: Sequence[Outline], counted: np.ndarray, rules: TemplateRules
    ) -> None:
        self._outlines = outlines
        self._counted = counted
        self._rules = rules
        columns = Outline(*zip(*outlines, strict=True))
        self._page_blocks, self._page_boxes, self._page_tokens, _ = (
            lengths_to_offsets(list(map(len, column))) for column in columns
        )
        blocks, containers, self._tokens, word_counts = map(np.concatenate, columns)
        self._blocks = Block(*blocks.T.astype(np.int64))
        self._boxes = Container(*containers.T.astype(np.int64))
        self._words = word_counts.astype(np.int64)
        self._block_tokens = np.append(
            np.flatnonzero(word_counts == 0), len(word_counts)
        )
        mixed = (self._tokens + np.uint64(1)) * np.uint64(HASH_MULTIPLIER)
        self._runs = window_hashes(
            mixed ^ mixed >> np.uint64(32), rules.min_tokens
        ).view(np.int64)

    def frequent_runs(self, min_pages: int) -> RunCounts:
        """Find the token runs that occur on at least ``min_pages`` of the shard's pages, using a suffix array."""
        width = self._rules.min_tokens
        index = build_suffix_array(
            self._tokens, self._page_tokens, depth=width, min_length=width
        )
        group_offsets = np.append(
            0, np.flatnonzero(index.common_prefixes() < width) + 1
        )
        # The suffix sort is stable, so counting page changes gives each run's distinct page count.
        is_new_page = np.diff(index.sequences, prepend=-1) != 0
        is_new_page[group_offsets[:-1]] = True
        page_counts = sums(is_new_page & self._counted[index.sequences], group_offsets)
        frequent = np.flatnonzero(page_counts >= min_pages)
        return RunCounts(
            self._runs[index.starts[group_offsets[frequent]]], page_counts[frequent]
        )

    def support(self, repeats: RunCounts) -> np.ndarray:
        """Return the highest page count among the ``repeats`` covering each token, or 1 if none covers it."""
        width = self._rules.min_tokens
        padded_counts = np.ones(len(self._tokens) + width - 1, np.int64)
        if len(repeats.hashes):
            starts = window_starts(self._page_tokens, width)
            order = np.argsort(repeats.hashes)
            candidates = order.take(
                np.searchsorted(repeats.hashes[order], self._runs[starts]), mode="clip"
            )
            is_match = repeats.hashes[candidates] == self._runs[starts]
            padded_counts[starts[is_match] + width - 1] = repeats.pages[
                candidates[is_match]
            ]
        return reduce_windows(
            padded_counts, width, lambda left, right, _: np.maximum(left, right)
        )

    def slot_totals(self, support: np.ndarray) -> SlotTotals:
        """Aggregate total words, repeated words and novelty by slot, and page counts and novelty by shape."""
        novelty = self._novelty(support)
        block_pages = parent_indices(self._page_blocks)
        container_pages = parent_indices(self._page_boxes)
        container_novelty = np.bincount(
            self._page_boxes[block_pages] + self._blocks.box,
            novelty,
            len(container_pages),
        )
        block_mask = self._counted[block_pages]
        container_mask = self._counted[container_pages]
        page_shapes, group_ids = np.unique(
            (container_pages << 32 | self._boxes.shape)[container_mask],
            return_inverse=True,
        )
        max_novelty = np.zeros(len(page_shapes))
        np.maximum.at(max_novelty, group_ids, container_novelty[container_mask])

        slots, inverse = np.unique(
            np.append(self._blocks.slot[block_mask], page_shapes % 2**32),
            return_inverse=True,
        )
        slot_indices, shape_indices = np.split(inverse, [np.count_nonzero(block_mask)])
        metrics = (
            self._per_block(self._words),
            self._per_block(self._words * (support > 1)),
            novelty,
        )
        totals = [
            np.bincount(slot_indices, metric[block_mask], len(slots))
            for metric in metrics
        ]
        totals += [
            np.bincount(shape_indices, metric, len(slots))
            for metric in (None, max_novelty)
        ]
        return SlotTotals(slots, *(total.astype(np.int64) for total in totals))

    def verdicts(
        self, support: np.ndarray, totals: SlotTotals, host_pages: int
    ) -> Iterator[bytes]:
        """Yield the block labels of each page, encoded as one byte per block."""
        is_template = self._template_blocks(support, totals, host_pages)
        metrics = [
            metric.tolist()
            for metric in (
                self._per_block(self._words),
                self._novelty(support),
                is_template,
            )
        ]
        novelty_by_shape = dict(
            zip(
                totals.slots.tolist(),
                (totals.boxed // np.maximum(totals.pages, 1)).tolist(),
                strict=True,
            )
        )
        labels = np.where(is_template, TEMPLATE, ASIDE).astype(np.uint8)
        for outline, (start, end) in zip(
            self._outlines, itertools.pairwise(self._page_blocks.tolist()), strict=True
        ):
            containers = list(map(Container._make, outline.boxes.tolist()))
            blocks = list(map(Block._make, outline.blocks.tolist()))
            labels[start:end][
                Layout(
                    containers, blocks, *(metric[start:end] for metric in metrics)
                ).main_blocks(novelty_by_shape)
            ] = KEPT
            yield labels[start:end].tobytes()

    def _per_block(self, values: np.ndarray) -> np.ndarray:
        return sums(values, self._block_tokens)

    def _novelty(self, support: np.ndarray) -> np.ndarray:
        return self._per_block(FULL_NOVELTY // support * self._words) * (
            self._blocks.role == TEXT
        )

    def _template_blocks(
        self, support: np.ndarray, totals: SlotTotals, host_pages: int
    ) -> np.ndarray:
        rules, slots = self._rules, self._blocks.slot
        block_support = np.minimum.reduceat(support, self._block_tokens[:-1])
        repetitive_slots = totals.slots[
            totals.repeated >= np.maximum(1, rules.slot_share * totals.words)
        ]
        article_slot = (
            totals.slots[totals.novelty.argmax()] if len(totals.slots) else -1
        )

        in_template_slot = np.isin(slots, repetitive_slots) & (slots != article_slot)
        is_template = in_template_slot | (
            block_support >= max(2, rules.page_share * host_pages)
        )
        effective_support = np.where(in_template_slot, host_pages, block_support)
        container_ids = (
            self._page_boxes[parent_indices(self._page_blocks)] + self._blocks.box
        )
        is_header_or_footer = (block_support >= host_pages) & ~self._amid(
            ~is_template & (self._blocks.role == TEXT)
        )
        is_template &= (
            (effective_support >= rules.article_min_pages)
            | is_header_or_footer
            | ~np.isin(container_ids, container_ids[slots == article_slot])
        )
        is_sitewide = block_support >= max(
            rules.article_min_pages, rules.article_page_share * host_pages
        )
        return np.where(
            self._blocks.is_declared,
            is_sitewide & (article_slot not in repetitive_slots),
            is_template,
        )

    def _amid(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each block has flagged blocks both before and after it on the same page."""
        page_ids = parent_indices(self._page_blocks)
        prefix_sums = lengths_to_offsets(flags)
        page_prefix_sums = prefix_sums[self._page_blocks]
        return (page_prefix_sums[page_ids] < prefix_sums[:-1]) & (
            prefix_sums[1:] < page_prefix_sums[page_ids + 1]
        )
