"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

1. Tokenise the documents. A document longer than the context window is split into full-window chunks
   plus a remainder; shorter documents are never split.
2. Count the chunks (pieces) by length, which yields at most ``window`` rows. ``best_fit_decreasing``
   turns these counts into placement runs.
3. Number the pieces by descending length with a distributed sort, and match each piece to its
   placement run by row number.

The result equals a single best-fit pass over the whole corpus, regardless of partitioning. Token ids
are stored as little-endian unsigned 32-bit integers, the format that trainers memory-map.

Null text is treated as empty, and empty text encodes to just the end id. Text is never truncated.
Duplicate rows and rows with a null id are packed like any others, extra columns are ignored, and
empty input produces no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from edgeloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from edgeloom.llm.batches import OutputColumns, map_slices
from edgeloom.llm.best_fit import PlacementRun, best_fit_decreasing
from edgeloom.llm.steps import CorpusWorkspace
from edgeloom.llm.token_ids import ID_TYPE, Encoder, Vocabulary
from edgeloom.llm.words import binary_array
from edgeloom.plans.ordering import with_row_number
from edgeloom.plans.skew import broadcast_if_small
from edgeloom.sources.literals import create_dataframe

WINDOW = 1024
ENCODE_SLICE_BYTES = 2**22

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
RUN_SCHEMA = ", ".join(f"{name} bigint" for name in PlacementRun._fields)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = WINDOW,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack a corpus into training sequences. See ``assemble_sequences`` for the output schema."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_and_chunk(docs, vocabulary, window, end_id), window
        ),
        window,
        pad_id,
    )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the ids into pieces of at most ``window`` tokens.

    Returns ``PIECE_SCHEMA`` rows. ``start`` is the piece's token offset within its document, and
    ``doc_tokens`` is the document's total token count.
    """
    if window < 1:
        raise ValueError("window must be positive")
    chunk_batch = partial(
        _tokenize_and_chunk_batch,
        encoder=Encoder(vocabulary),
        window=window,
        end_id=end_id,
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_slices(texts, chunk_batch, PIECE_SCHEMA, slice_bytes=ENCODE_SLICE_BYTES)


def assign_pieces_to_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and without gaps, to each piece.

    Requires ``doc_id``, ``start`` and ``length``, the only input columns that go through the sort.
    Ties on length are broken by ``doc_id`` and ``start``.
    """
    piece_columns = struct("*").alias("piece"), monotonically_increasing_id().alias(
        "row"
    )
    with CorpusWorkspace(pieces.sparkSession, "packing") as workspace:
        stored = workspace.store(
            pieces.drop("sequence_id", "offset").select(*piece_columns)
        )
        sizes = stored.select("row", "piece.length", "piece.doc_id", "piece.start")
        # There are at most `window` valid lengths, so collecting one more is enough to detect an invalid one.
        runs = list(
            best_fit_decreasing(
                dict(sizes.groupBy("length").count().take(window + 1)), window
            )
        )
        placement_plan = broadcast_if_small(
            create_dataframe(workspace.spark, runs, RUN_SCHEMA), len(runs)
        )

        ranked = with_row_number(
            sizes, "turn", desc("length"), "doc_id", "start", "row"
        )
        candidates = ranked.join(placement_plan, "length").withColumn(
            "place", expr("turn - 1 - first_piece")
        )
        assignments = candidates.filter("place >= 0 AND place < pieces").selectExpr(
            "row",
            "first_window + place div per_window AS sequence_id",
            "offset + place % per_window * length AS offset",
        )
        assigned_pieces = workspace.keep(workspace.store(assignments)).join(
            workspace.keep(stored), "row"
        )
    return assigned_pieces.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into ``(sequence_id, n_tokens, ids, pieces)`` rows.

    ``pieces`` records each document's position in the sequence. ``ids`` is padded to the window size
    unless ``n_tokens`` is a power of two, since trainers batch those lengths separately. Pieces that
    fill a whole window skip the shuffle.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    is_full = col("length") == window
    grouped = (
        assigned_pieces.filter(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece_struct)).alias("pieces"))
    )
    sequences = grouped.union(
        assigned_pieces.filter(is_full).select("sequence_id", array(piece_struct))
    )

    last_piece = element_at("pieces", -1)
    n_tokens = last_piece["offset"] + last_piece["length"]
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_ids = rpad(
        ids, window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        when(bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_chunk_batch(
    batch: pa.RecordBatch, encoder: Encoder, window: int, end_id: int
) -> OutputColumns:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = (token_counts + window - 1) // window
    row_indices = parent_indices(lengths_to_offsets(piece_counts))
    starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row_indices] - starts, window)
    packed_ids = binary_array(
        ids.tobytes(), lengths_to_offsets(lengths) * ID_TYPE.itemsize
    )
    return (
        batch["doc_id"].take(row_indices),
        starts,
        lengths,
        token_counts[row_indices],
        packed_ids,
    )
