"""Encode and decode text with a SentencePiece BPE model, matching the output of the SentencePiece library.

All three operators are row-wise and require no shuffle. They preserve all rows, including duplicates, and all columns,
except that output columns overwrite existing columns of the same name. Empty input produces an empty DataFrame.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from casesift.llm.backtracking import BacktrackingSplitter
from casesift.llm.batches import (
    WorkerSingleton,
    with_computed_columns,
    with_text_columns,
)
from casesift.llm.chunks import SEPARATORS, ChunkEncoder, append_end_id
from casesift.llm.words import list_array, lengths_to_offsets

_SPACE_MARK = "▁"
_CROSS_CHUNK_PATTERN = re.compile(rf"\S[{SEPARATORS}]")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# Detects unsupported models: normalisation, trimming, a missing leading space, no byte fallback or a non-BPE model
# type would each change the token ids of this text.
_PROBE_TEXT = "  The ﬁnest ＡＢＣ\tof 2,048 unbelievabilities \U000e0001\n e\u0301  "


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary. Pieces use plain spaces, and ``surfaces`` holds the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int


class _Codec:
    def __init__(self, *fields):
        model = self._model = PieceModel(*fields)
        self._splitter = BacktrackingSplitter(model.scores)
        self._encoder = ChunkEncoder(self._encode_chunks)
        initial_surfaces = list(model.surfaces)
        for piece, token_id in model.ids.items():
            initial_surfaces[token_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in model.surfaces]
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        flat_ids, offsets = [], [0]
        for chunk in chunks:
            for piece in self._splitter.split(chunk):
                if piece in ids:
                    flat_ids.append(ids[piece])
                else:
                    flat_ids.extend(byte_ids[byte] for byte in piece.encode())
            offsets.append(len(flat_ids))
        return list_array(np.array(offsets), np.array(flat_ids, np.int32))

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        prefixed_texts = [
            text and " " + text.replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        ids = self._encoder(pa.array(prefixed_texts, pa.large_string()))
        return append_end_id(ids, self._model.end_id) if add_end else ids

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._model.end_id).to_numpy()
        if np.any((ids < 0) | (ids >= len(self._is_visible))):
            raise ValueError("A token id lies outside the model's vocabulary")
        visible = self._is_visible[ids]
        offsets = lengths_to_offsets(visible)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        # A control token terminates a byte sequence, so a UTF-8 continuation byte after it is invalid.
        ids = np.where(
            self._continues[ids] & ~np.roll(visible, 1), self._model.byte_ids[0xFF], ids
        )[visible]
        # Look up each text's first token in the second half of _surfaces, which omits the space added by encoding.
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._is_visible)
        return [
            _decode_utf8(raw)
            for raw in pc.binary_join(
                list_array(offsets, self._surfaces.take(ids)), b""
            ).tolist()
        ]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("\ufffd", raw.decode(errors="surrogateescape"))


def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file. It must be a BPE model with byte fallback and no text normalisation."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel({}, {}, [processor.unk_id()] * 256, [], processor.eos_id())
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(token_id):
            byte = int(piece[1:-1], 16)
            model.byte_ids[byte] = token_id
            model.surfaces.append(bytes([byte]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            model.surfaces.append(processor.decode([token_id]).encode())
        else:
            model.ids[piece], model.scores[piece] = token_id, processor.get_score(
                token_id
            )
            model.surfaces.append(piece.encode())
    if any(
        _CROSS_CHUNK_PATTERN.search(piece) or processor.is_unused(token_id)
        for piece, token_id in model.ids.items()
    ):
        raise ValueError(f"{path} has unused pieces or pieces that span words")
    if _Codec(*model).encode(pa.array([_PROBE_TEXT]), add_end=False).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} isn't a merge-type model with byte fallback and without normalisation"
        )
    return model


def encode(
    docs: DataFrame, model: PieceModel, text_col: str = "text", add_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column of token ids, without truncation. A null or empty text yields only the EOS id."""
    codec = WorkerSingleton(docs.sparkSession, _Codec, *model)
    return with_text_columns(
        docs,
        text_col,
        lambda texts: [codec.get().encode(texts, add_end)],
        "ids array<int>",
    )


def decode(encoded: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each list of token ids.

    Control ids, null ids and null lists produce no text, and invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    codec = WorkerSingleton(encoded.sparkSession, _Codec, *model)
    return with_computed_columns(
        encoded, ids_col, lambda ids: [codec.get().decode(ids)], "decoded string"
    )


def round_trip(
    docs: DataFrame, model: PieceModel, text_col: str = "text", add_end: bool = True
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show where tokenisation is lossy."""
    codec = WorkerSingleton(docs.sparkSession, _Codec, *model)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.get().encode(texts, add_end)
        return [ids, codec.get().decode(ids)]

    return with_text_columns(
        docs, text_col, encode_and_decode, "ids array<int>, decoded string"
    )
