"""Select a page's main text from the blocks that remain after template removal.

The *body* is the container with the most unique text. Markup hints only scale a container's score, so
a class name cannot remove a page's main content. The main text is the declared article enclosing the
body or, if there is none, the body together with its title and the containers that continue it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from edgeloom.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    NO_HEADING,
    PARAGRAPH,
    SURE_HINT,
    TEXT,
    Block,
    Container,
)

# Novelty score of a word unique to one page. For a repeated run, it is divided by the run's page count.
FULL_NOVELTY = 2**16
# How many times a container's score doubles for each signal: being declared as content, and having a top heading.
EVIDENCE_DOUBLINGS = 2
# A container with at least this many words is treated as prose, regardless of its markup.
PROSE_WORDS = 25


@dataclass
class _ContainerContent:
    """Statistics for a container's own blocks, plus markup signals inherited from its ancestors.

    ``doubt`` is the sum of the boilerplate hints on the container and its ancestors.
    """

    doubt: int
    is_declared: bool
    novelty: int = 0
    words: int = 0
    has_title: bool = False
    tags: set[int] = field(default_factory=set)


class Layout:
    """A page's containers and blocks, with each block's word count, novelty score and template flag."""

    def __init__(
        self,
        containers: list[Container],
        blocks: list[Block],
        word_counts: list[int],
        novelty: list[int],
        is_template: list[bool],
    ) -> None:
        self._boxes = containers
        self._words_before, self._novelty_before = (
            [0, *itertools.accumulate(values)] for values in (word_counts, novelty)
        )
        self._blocks = {
            index: block
            for index, block in enumerate(blocks)
            if block.role != FURNITURE and not is_template[index]
        }
        self._contents = [_ContainerContent(0, False)]
        for container in containers[1:]:
            parent = self._contents[container.parent]
            self._contents.append(
                _ContainerContent(
                    parent.doubt + container.hint,
                    parent.is_declared or container.declares > 0,
                )
            )
        for index, block in self._blocks.items():
            content = self._contents[block.box]
            if block.role == TEXT or content.is_declared:
                content.novelty += novelty[index]
                content.words += word_counts[index]
                content.has_title |= block.heading == 1
                if block.heading == NO_HEADING:
                    content.tags.add(block.tag)

    def main_blocks(self, novelty_by_shape: Mapping[int, int]) -> list[int]:
        """Return the indices of the blocks to keep, given the host's mean novelty for each container shape."""
        body = self._body(novelty_by_shape)
        if body is None:
            return []
        ancestors = list(self._outwards(body))
        scope = self._boxes[
            next(
                index for index in ancestors if self._boxes[index].declares or not index
            )
        ]
        excluded = self._barred(
            set(ancestors), scope if scope.declares == ARTICLE else self._boxes[body]
        )
        blocks = {
            index: block
            for index, block in self._blocks.items()
            if scope.start <= index < scope.end
            and not excluded[block.box]
            and (block.role == TEXT or scope.declares)
        }
        if scope.declares == ARTICLE:
            return list(blocks)
        selected = self._story(body, blocks).union(ancestors)
        return [index for index, block in blocks.items() if block.box in selected]

    def _body(self, novelty_by_shape: Mapping[int, int]) -> int | None:
        """Return the index of the top-scoring candidate. Break ties by novelty on this page, then document order."""

        def is_candidate(index: int) -> bool:
            content = self._contents[index]
            has_content_signal = (
                content.has_title
                or self._boxes[index].declares
                or content.words >= PROSE_WORDS
            )
            return content.words > 0 and (
                content.doubt < SURE_HINT or has_content_signal
            )

        def score(index: int) -> tuple[bool, float, int]:
            content = self._contents[index]
            exponent = (
                EVIDENCE_DOUBLINGS * (content.is_declared + content.has_title)
                - content.doubt
            )
            novelty = novelty_by_shape.get(self._boxes[index].shape, content.novelty)
            return (
                bool(content.tags) or content.is_declared,
                novelty * 2.0**exponent,
                content.novelty,
            )

        return max(
            filter(is_candidate, range(len(self._boxes))), key=score, default=None
        )

    def _outwards(self, index: int) -> Iterator[int]:
        while index:
            yield index
            index = self._boxes[index].parent
        yield 0

    def _barred(self, ancestors: set[int], content_root: Container) -> list[bool]:
        """Flag other articles, containers with boilerplate hints, and their descendants for exclusion.

        The body and its ancestors are exempt. A weak hint does not exclude mostly unique text inside ``content_root``.
        """
        excluded = [False]
        for index, container in enumerate(self._boxes[1:], 1):
            word_count, novelty = (
                cumsum[container.end] - cumsum[container.start]
                for cumsum in (self._words_before, self._novelty_before)
            )
            is_unique_content = (
                content_root.start <= container.start
                and container.end <= content_root.end
                and 2 * novelty > FULL_NOVELTY * word_count
            )
            is_boilerplate = (
                container.declares == ARTICLE
                or container.hint >= SURE_HINT
                or (container.hint > 0 and not is_unique_content)
            )
            excluded.append(
                excluded[container.parent]
                or (is_boilerplate and index not in ancestors)
            )
        return excluded

    def _story(self, body: int, blocks: Mapping[int, Block]) -> set[int]:
        """Select the body, the containers from its title to the first prose, its continuations, and their descendants.

        The title is the last highest-level heading up to the start of the body. A continuation is a sibling,
        or a container in the same slot, with paragraphs, the body's block tags, or at least ``PROSE_WORDS`` words.
        """
        body_container = self._boxes[body]
        tags = self._contents[body].tags | {PARAGRAPH}
        first_block = next(
            index for index, block in blocks.items() if block.box == body
        )
        heading_rank, title_index = max(
            (-block.heading, index)
            for index, block in blocks.items()
            if index <= first_block
        )
        has_title = -heading_rank != NO_HEADING
        seen_prose = False
        selected = {body}
        for index, (container, content) in enumerate(
            zip(self._boxes, self._contents, strict=True)
        ):
            if container.parent not in selected and (
                container.start <= body_container.start < container.end
                or (has_title and container.end <= title_index)
            ):
                continue
            is_peer = (
                container.parent == body_container.parent
                or container.slot == body_container.slot
            )
            is_continuation = is_peer and (
                content.words >= PROSE_WORDS or not tags.isdisjoint(content.tags)
            )
            if (
                is_continuation
                or container.parent in selected
                or (
                    has_title
                    and not seen_prose
                    and container.end <= body_container.start
                )
            ):
                selected.add(index)
                seen_prose |= content.words >= PROSE_WORDS
        return selected
