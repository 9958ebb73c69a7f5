"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from casesift.llm.batches import (
    WorkerSingleton,
    column,
    map_batches,
    slice_batches,
    sanitize_utf8,
)
from casesift.llm.chunks import ChunkEncoder, append_end_id
from casesift.llm.words import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    places_of,
)

ID_BYTES = 4
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"

# A byte-level tokenizer never merges a letter with one of these characters.
_SPLIT_PUNCTUATION = ".,"


def _splits_at_words(config: dict) -> bool:
    """Return whether encoding a text chunk by chunk yields the same ids as encoding it whole."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    matches_whitespace = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in added_tokens
    )
    matches_punctuation = any(
        set(token["content"]) & set(_SPLIT_PUNCTUATION) for token in added_tokens
    )
    return is_plain_byte_level and not (
        config["normalizer"] or matches_whitespace or matches_punctuation
    )


def build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids from a ``tokenizers`` JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(encoding.word_ids, minlength=len(chunks))
        return list_array(lengths_to_offsets(lengths), np.array(encoding.ids, np.int32))

    return (
        ChunkEncoder(encode_chunks, _SPLIT_PUNCTUATION)
        if _splits_at_words(json.loads(tokenizer.to_str()))
        else encode_texts
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int
) -> list[pa.Array]:
    doc_offsets = ids.offsets.to_numpy().astype(np.int64)
    n_tokens = np.diff(doc_offsets)
    n_pieces = -(-n_tokens // capacity)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
    piece_indices = places_of(lengths_to_offsets(n_pieces))
    stops = (
        n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(stops, capacity)
    buffers = [
        (ID_BYTES * lengths_to_offsets(lengths)).astype(np.int32),
        ids.values.to_numpy().astype("<u4"),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )
    return [
        doc_ids.take(doc_indices),
        pa.array(piece_indices, pa.int32()),
        pa.array(stops - lengths),
        pa.array(lengths),
        packed_ids,
    ]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split into ``capacity``-token pieces; the first may be shorter.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length``, and
    ``ids`` packed as little-endian uint32. A null or empty text yields one piece containing only ``end_id``. Each row
    is split independently, even if its id is null or duplicated. Other columns are ignored. Empty input produces an
    empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = WorkerSingleton(
        docs.sparkSession,
        build_encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )
    texts_df = docs.select(
        column(id_col).alias("doc_id"), sanitize_utf8(text_col).alias("text")
    )
    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = append_end_id(encoder.get()(batch["text"].fill_null("")), end_id)
            yield pa.record_batch(
                _split_into_pieces(batch["doc_id"], ids, capacity), schema.names
            )

    return map_batches(texts_df, tokenize_batches, schema)
