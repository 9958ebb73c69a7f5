"""Texts as flat arrays of words and of hashed n-grams, for the work that operators do inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def places_of(offsets: np.ndarray) -> np.ndarray:
    """For each element, its place within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which hashes and is several times slower on large integer arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words(NamedTuple):
    """The words of several texts: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """From a list of strings per text. Empty strings aren't words."""
        strings = lists.flatten()
        is_word = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a matrix that has a row per vocabulary entry."""
        owners = offsets_to_parent_indices(self.offsets)
        n_texts = len(self.offsets) - 1
        return np.column_stack(
            [np.bincount(owners, part.take(self.codes), n_texts) for part in values.T]
        )


def split_words(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space: U+0020 and U+0009 to U+000D."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def count_words(texts: pa.Array) -> int:
    """How many words ``split_words`` would find in all."""
    return int(
        np.count_nonzero(pc.binary_length(pc.ascii_split_whitespace(texts).flatten()))
    )


def rolling_hashes(symbols: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """For each element, a 64-bit hash of the ``n`` symbols that end there, or of fewer at the start of a run."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = symbols
    for _ in range(n - 1):
        context = np.roll(keys, 1) * _HASH_MULTIPLIER
        context ^= context >> np.uint64(29)
        context *= _HASH_MULTIPLIER
        context[starts] = 0
        keys = context + symbols
    return keys
