"""Remove byte spans from texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.arrays import list_array, merge_spans
from edgeloom.llm.words import utf8_bytes

# Half-open ranges of a text's UTF-8 bytes.
SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a ``SPANS_SCHEMA`` column of sorted spans per row, merging overlapping and adjacent ones."""
    row_offsets = row_indices.astype(np.int64) << 32
    starts, ends = merge_spans(row_offsets + starts, row_offsets + ends)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(starts >> 32, np.arange(row_count + 1)))


def remove_spans_as_bytes(texts: pa.Array, spans: pa.ListArray) -> list[bytes]:
    """Return the exact bytes of each text outside its merged ``spans``."""
    return [b"".join(segments) for segments in _iter_remaining_segments(texts, spans)]


def remove_spans_as_text(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the merged ``spans`` from each text, including partially covered characters. Nulls are preserved."""
    cleaned_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_remaining_segments(texts, spans)
    ]
    return pc.if_else(
        pc.equal(pc.list_value_length(spans), 0),
        texts,
        pa.array(cleaned_texts, texts.type),
    )


def _iter_remaining_segments(
    texts: pa.Array, spans: pa.ListArray
) -> Iterator[list[bytes]]:
    data, bounds = utf8_bytes(texts)
    for (text_start, text_end), row_spans in zip(
        itertools.pairwise(bounds.tolist()), spans.to_pylist(), strict=True
    ):
        segment_bounds = [
            text_start,
            *(
                text_start + offset
                for span in row_spans
                for offset in (span["start"], span["end"])
            ),
            text_end,
        ]
        yield [data[start:end] for start, end in itertools.batched(segment_bounds, 2)]
