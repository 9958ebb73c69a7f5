"""Tokenise each distinct word once by splitting texts at boundaries no token can span and caching each chunk's ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casesift.llm.words import Words, list_array

# Each of these characters starts a new chunk unless it follows whitespace.
SEPARATORS = " \n"
MEMO_BYTES = 64 << 20

_CACHE_SEGMENTS = 500
_CHUNKS_PER_CALL = 512


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 text whose last character is whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def split_chunks(texts: pa.Array, punctuation: str = "") -> Words:
    """Split texts losslessly into chunks, each holding leading whitespace and one word.

    An ASCII character in ``punctuation`` also starts a chunk when it follows a letter from a to z, so that trailing
    punctuation doesn't create extra distinct chunks.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(byte_buffer, np.uint8, offsets[-1])

    sep_positions = 2 + np.flatnonzero(
        np.logical_or.reduce([data[2:] == byte for byte in SEPARATORS.encode()])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[sep_positions] = ~_build_whitespace_suffix_table()[
        data[sep_positions - 2], data[sep_positions - 1]
    ]
    for punct_byte in punctuation.encode():
        positions = np.flatnonzero(data[1:] == punct_byte)
        is_boundary[positions + 1] = (data[positions] >= ord("a")) & (
            data[positions] <= ord("z")
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), byte_buffer
    ).dictionary_encode()
    return Words(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the token ids in a FIFO cache of up to ``MEMO_BYTES``."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], pa.ListArray], punctuation: str = ""
    ):
        self._encode_chunks = encode_chunks
        self._marks = punctuation
        self._memo = pa.schema(
            {"chunk": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = split_chunks(texts, self._marks)
        ids = self._look_up(chunks.vocabulary.cast(pa.string())).take(chunks.codes)
        return list_array(ids.offsets.to_numpy()[chunks.offsets], ids.values)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._memo["chunk"], chunks)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(positions.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        uncached = chunks.take(miss_indices)
        batches = (
            uncached.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        encoded = [
            self._encode_chunks(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        encoded = pa.chunked_array(encoded, self._memo["ids"].type).combine_chunks()

        self._memo = pa.concat_tables(
            [self._memo, pa.table({"chunk": uncached, "ids": encoded})]
        )
        while (
            self._memo.nbytes > MEMO_BYTES
            or self._memo["ids"].num_chunks > _CACHE_SEGMENTS
        ):
            self._memo = pa.Table.from_batches(
                self._memo.to_batches()[1:], self._memo.schema
            )
        return pa.concat_arrays([*cached_ids, encoded]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    return list_array(
        offsets + np.arange(len(offsets)),
        np.insert(ids.values.to_numpy(), offsets[1:], end_id),
    )
