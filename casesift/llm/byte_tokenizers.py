"""A common interface for byte-level and SentencePiece tokenizers that also exposes the bytes of each token."""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession

from casesift.llm.batches import WorkerSingleton
from casesift.llm.chunks import SEPARATORS, ChunkEncoder
from casesift.llm.token_pieces import build_encoder
from casesift.llm.words import list_array, lengths_to_offsets

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CROSS_CHUNK_PATTERN = re.compile(rf"\S[{SEPARATORS}]".encode())

# Detects models that trim or collapse whitespace: they encode this text differently in chunks than as a whole.
_PROBE_TEXT = "   Two  words \n\n and\ta line  "

_ID_LIST_TYPE = pa.list_(pa.int32())


class ByteTokenizer(NamedTuple):
    """``encode`` maps space-prefixed texts to token ids, and ``surfaces`` holds the bytes of each token id."""

    encode: Callable[[pa.Array], pa.ListArray]
    surfaces: pa.BinaryArray

    def reproduces(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Return whether each text round-trips, i.e. its concatenated token bytes equal the original bytes."""
        tokens = list_array(
            lengths_to_offsets(ids.value_lengths()), self.surfaces.take(ids.flatten())
        )
        return pc.equal(pc.binary_join(tokens, b""), texts.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(pc.binary_length(self.surfaces).to_numpy()[ids])


def _build_byte_level_tokenizer(content: bytes) -> ByteTokenizer:
    config = json.loads(content)
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    bytes_by_id = {
        token_id: piece.translate(byte_decoder).encode("latin-1")
        for piece, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    surfaces = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    return ByteTokenizer(
        build_encoder(json.dumps(config)), pa.array(surfaces, pa.binary())
    )


def _build_sentencepiece_tokenizer(content: bytes) -> ByteTokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    surfaces = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.get_piece_size()))
        )
    ]

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            model.encode([text[1:] for text in texts.to_pylist()], num_threads=1),
            _ID_LIST_TYPE,
        )

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        """Encode each chunk after a dummy word that absorbs the model's prefix space, then drop that word's ids."""
        ids = pa.array(
            model.encode([f"a{chunk}" for chunk in chunks], num_threads=1),
            _ID_LIST_TYPE,
        )
        return pc.list_slice(ids, len(model.encode("a")))

    chunk_encoder = ChunkEncoder(encode_chunks)
    probe = pa.array([_PROBE_TEXT])
    supports_chunking = not any(
        map(_CROSS_CHUNK_PATTERN.search, surfaces)
    ) and chunk_encoder(probe) == encode_full_texts(probe)
    return ByteTokenizer(
        chunk_encoder if supports_chunking else encode_full_texts,
        pa.array(surfaces, pa.binary()),
    )


def load_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton[ByteTokenizer]:
    """Load a SentencePiece ``.model`` or byte-level ``tokenizers`` file. Special tokens are encoded as plain text."""
    content = Path(path).read_bytes()
    if path.endswith(".model"):
        return WorkerSingleton(spark, _build_sentencepiece_tokenizer, content)
    if (json.loads(content)["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{path} isn't a byte-level tokenizer, so its tokens have no place in a text's bytes"
        )
    return WorkerSingleton(spark, _build_byte_level_tokenizer, content)
