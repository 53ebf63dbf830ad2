"""Encode documents as SentencePiece token ids and decode them back to text.

The ids match those of the ``sentencepiece`` library, which is only used to load the model and normalize
text; segmentation is implemented in ``piece_lattice``. Both directions are row-wise and need no
shuffle, so document ids and duplicate rows have no effect. Nulls are preserved, and empty text yields
no pieces. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import functools
import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from edgeloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from edgeloom.llm.batches import OutputColumns, add_columns
from edgeloom.llm.piece_lattice import NO_PIECE, Segmenter
from edgeloom.llm.vocabularies import resolve_vocabulary_path
from edgeloom.llm.words import decode_strings, utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

# Approximate limits, in bytes of words, for the per-task token id cache and for each lattice.
REMEMBERED_BYTES = 2**22
LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE or unigram model. It is serialized with each task, and its size is determined by the vocabulary."""

    serialized: bytes
    is_bpe: bool
    scores: dict[str, float]
    piece_ids: list[int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    adds_space: bool


def load_model(path: str | os.PathLike | None = None) -> SentencePieceModel:
    """Load a model file, defaulting to the one in ``TOKENIZER_DIR``."""
    serialized = resolve_vocabulary_path(path, DEFAULT_MODEL).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    if proto.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("Only BPE and unigram models are supported")
    scores = {}
    piece_ids = []
    byte_ids = {}
    surfaces = []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            scores[entry.piece] = entry.score
            piece_ids.append(piece_id)
            surfaces.append(entry.piece.replace(SPACE, " ").encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes([int(entry.piece.strip("<>"), 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                proto.trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"User-defined and unused pieces are not supported: {entry.piece!r}"
            )
    is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
    adds_space = proto.normalizer_spec.add_dummy_prefix
    unknown_id = proto.trainer_spec.unk_id
    return SentencePieceModel(
        serialized,
        is_bpe,
        scores,
        piece_ids,
        byte_ids,
        unknown_id,
        surfaces,
        adds_space,
    )


def encode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize ``text`` into a new ``ids`` column, without BOS or EOS tokens."""
    return add_columns(docs, _Encoder(model), "ids array<int>")


def encode_verified(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Replace ``text`` with ``ids`` and add ``round_trips``, which is true if decoding reproduces the text."""
    encoder = _Encoder(model)

    def encode_and_verify(batch: pa.RecordBatch) -> OutputColumns:
        [ids] = encoder(batch)
        [decoded] = _decode(pa.record_batch({"ids": ids}), model)
        return ids, pc.equal(decoded, batch["text"]).fill_null(True)

    return add_columns(
        docs, encode_and_verify, "ids array<int>, round_trips boolean", drop=["text"]
    )


def decode(rows: DataFrame, model: SentencePieceModel, into: str = "text") -> DataFrame:
    """Decode ``ids`` to text in the column named by ``into``.

    Control tokens produce no text, out-of-vocabulary ids are treated as unknown, and invalid UTF-8
    becomes U+FFFD. Decoding an encoded text returns its normalized form, with U+2581 as a space.
    """
    return add_columns(
        rows, functools.partial(_decode, model=model), f"`{into}` string", payload="ids"
    )


class _Encoder:
    """Encodes the batch slices of a single task.

    Texts are pre-tokenized into words at character boundaries whose adjacent bytes never appear together
    in a piece, which cannot change the result. Each distinct word is then segmented once and cached.
    """

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model
        self._joined = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self._joined[:, 0x80:0xC0] = True
        for pair in {
            pair
            for piece in model.scores
            for pair in itertools.pairwise(piece.encode())
        }:
            self._joined[pair] = True
        self._packed_ids: dict[bytes, bytes] = {}
        self._remembered = 0

    @functools.cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.serialized)

    @functools.cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model.scores, self._model.is_bpe)

    def __call__(self, batch: pa.RecordBatch) -> OutputColumns:
        normalized = [
            self._normalizer.normalize(text)
            for text in decode_strings(*utf8_bytes(batch["text"]))
        ]
        words, word_bounds = self._words(
            *utf8_bytes(pa.array(normalized, pa.large_string()))
        )
        packed, byte_bounds = utf8_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = np.frombuffer(packed, np.int32)
        bounds = byte_bounds[word_bounds] // ids.itemsize
        if not self._model.byte_ids:
            ids, bounds = _merge_unknowns(ids, bounds, self._model.unknown_id)
        return [
            pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), ids, mask=batch["text"].is_null()
            )
        ]

    def _words(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[values[:-1], values[1:]]
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, bounds)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids packed into bytes, segmenting only uncached words."""
        if self._remembered > REMEMBERED_BYTES:
            self._packed_ids, self._remembered = {}, 0
        words = vocabulary.to_numpy(zero_copy_only=False)
        uncached = [word for word in words if word not in self._packed_ids]
        bounds = lengths_to_offsets([len(word) for word in uncached])
        self._remembered += bounds[-1]
        for start, end in itertools.pairwise(run_offsets(bounds[:-1] // LATTICE_BYTES)):
            self._packed_ids.update(
                zip(
                    uncached[start:end], self._segment(uncached[start:end]), strict=True
                )
            )
        return pa.array([self._packed_ids[word] for word in words], pa.large_binary())

    def _segment(self, words: list[bytes]) -> list[bytes]:
        """Segment words into packed ids. Out-of-vocabulary characters use byte fallback, or else the unknown id."""
        model = self._model
        texts = [word.decode() for word in words]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        bounds = lengths_to_offsets([*map(len, texts)])
        pieces, starts = self._segmenter.segment(code_points, bounds)
        oov_code_points, oov_indices = np.unique(
            code_points[starts[pieces == NO_PIECE]], return_inverse=True
        )
        pieces[pieces == NO_PIECE] = len(model.piece_ids) + oov_indices
        fallbacks = [
            [model.byte_ids.get(byte, model.unknown_id) for byte in chr(code).encode()]
            for code in oov_code_points
        ]

        id_table = np.array(
            [*model.piece_ids, *itertools.chain.from_iterable(fallbacks)], np.int32
        )
        id_counts = np.array([1] * len(model.piece_ids) + [*map(len, fallbacks)])
        packed = id_table[
            concat_ranges(lengths_to_offsets(id_counts)[pieces], id_counts[pieces])
        ].tobytes()
        word_offsets = (
            id_table.itemsize
            * lengths_to_offsets(id_counts[pieces])[np.searchsorted(starts, bounds)]
        )
        return [
            packed[start:end]
            for start, end in itertools.pairwise(word_offsets.tolist())
        ]


def _merge_unknowns(
    ids: np.ndarray, bounds: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into one."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[bounds] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[bounds]


def _decode(batch: pa.RecordBatch, model: SentencePieceModel) -> OutputColumns:
    ids = batch["ids"].flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, byte_bounds = utf8_bytes(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    bounds = byte_bounds[
        lengths_to_offsets(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy())
    ]
    texts = [
        text.removeprefix(" ") if model.adds_space else text
        for text in decode_strings(data, bounds)
    ]
    return [pa.array(texts, pa.string(), mask=np.array(batch["ids"].is_null()))]
