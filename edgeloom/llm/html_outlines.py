"""Page outlines: the layout and token hashes needed to classify a page's blocks, without the text.

Each block is tokenised as its slot followed by its words. Templates vary at block edges, so each word
there is a token, while interior words are grouped into one token per phrase. Phrase boundaries depend on
word hashes (content-defined chunking), so identical texts produce identical tokens and an outline is a
fraction of the size of its page.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    string_hashes,
    sums,
    window_hashes,
)
from edgeloom.llm.html_blocks import FURNITURE, NO_HEADING, TEXT, Block, Container, Page
from edgeloom.llm.minhash import ShingleSets
from edgeloom.llm.words import utf8_bytes

PHRASE_WORDS = 16
SHINGLE_WORDS = 3
# The largest 16-bit value is reserved as the end-of-page sentinel in the suffix array.
TOKEN_VALUES = 2**16 - 1


class Outline(NamedTuple):
    """One row per ``Block`` and per ``Container``, plus each token's hash and word count."""

    blocks: np.ndarray
    boxes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def to_bytes(self) -> bytes:
        layout = np.concatenate(
            [
                [len(self.blocks), len(self.boxes)],
                self.blocks.T.ravel(),
                self.boxes.T.ravel(),
            ]
        )
        return (
            layout.astype(np.uint32).tobytes()
            + self.tokens.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Outline:
        values = np.frombuffer(data, np.uint32)
        blocks_end = 2 + int(values[0]) * len(Block._fields)
        containers_end = blocks_end + int(values[1]) * len(Container._fields)
        blocks = values[2:blocks_end].reshape(len(Block._fields), -1)
        containers = values[blocks_end:containers_end].reshape(
            len(Container._fields), -1
        )
        return cls(
            blocks.T,
            containers.T,
            *values[containers_end:].view(np.uint16).reshape(2, -1),
        )


def build_page_outlines(
    pages: Sequence[Page], edge_words: int
) -> tuple[list[Outline], np.ndarray, np.ndarray]:
    """Return each page's outline, the MinHash signature of its prose, and a hash of its headings."""
    blocks = np.array(
        [block for page in pages for block in page.blocks], np.int64
    ).reshape(-1, len(Block._fields))
    # Whitespace is already normalised, so each word is followed by exactly one space.
    block_texts = [
        f"<{block.slot}> {text} "
        for page in pages
        for block, text in zip(page.blocks, page.texts, strict=True)
    ]
    data, block_byte_offsets = utf8_bytes(pa.array(block_texts, pa.large_string()))
    data = np.frombuffer(data, np.uint8)
    word_byte_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    hashes = string_hashes(data, word_byte_offsets)
    block_word_offsets = np.searchsorted(word_byte_offsets, block_byte_offsets)
    page_block_offsets = lengths_to_offsets([len(page.blocks) for page in pages])
    page_word_offsets = block_word_offsets[page_block_offsets]
    block_ids = parent_indices(block_word_offsets)

    positions = np.arange(len(hashes)) - block_word_offsets[block_ids]
    remaining = block_word_offsets[block_ids + 1] - np.arange(len(hashes))
    token_starts = np.flatnonzero(
        (positions <= edge_words)
        | (remaining <= edge_words)
        | (hashes % PHRASE_WORDS == 0)
    )
    tokens = (np.add.reduceat(hashes, token_starts) % TOKEN_VALUES).astype(np.uint16)
    word_counts = (
        np.minimum(np.diff(token_starts, append=len(hashes)), TOKEN_VALUES)
        * (positions[token_starts] > 0)
    ).astype(np.uint16)
    page_token_offsets = np.searchsorted(token_starts, page_word_offsets)
    page_ranges = zip(
        pages,
        itertools.pairwise(page_block_offsets),
        itertools.pairwise(page_token_offsets),
        strict=True,
    )
    outlines = [
        Outline(
            blocks[block_start:block_end],
            np.array(page.boxes),
            tokens[start:end],
            word_counts[start:end],
        )
        for page, (block_start, block_end), (start, end) in page_ranges
    ]

    columns = Block(*blocks.T)
    is_shingle_start = (columns.role == TEXT)[block_ids] & (remaining >= SHINGLE_WORDS)
    shingles = window_hashes(hashes, SHINGLE_WORDS)[np.flatnonzero(is_shingle_start)]
    is_heading = ((columns.role != FURNITURE) & (columns.heading != NO_HEADING))[
        block_ids
    ]
    heading_hashes = sums(hashes.view(np.int64) * is_heading, page_word_offsets)
    return (
        outlines,
        ShingleSets(
            shingles, lengths_to_offsets(sums(is_shingle_start, page_word_offsets))
        ).signatures(),
        heading_hashes,
    )
