"""A bidirectional FM-index over word ids (Lam et al., 2009), with vectorized phrase extension.

The sorted rotations of a text that start with a phrase form a contiguous interval, as do the sorted rotations of the
reversed text that start with the reversed phrase. The Burrows-Wheeler transform (BWT) lists the words preceding the
phrase in the first interval, and the words following it in the second. Only the two BWTs are stored.
"""

from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

from casesift.llm.words import lengths_to_offsets, offsets_to_parent_indices, places_of

# Sentinel symbol that never appears in a phrase. Every text must start with it.
BOUNDARY_SYMBOL = 0


def _argsort_packed(
    keys: np.ndarray, rows: np.ndarray, row_bits: int = 32
) -> np.ndarray:
    """Return the row numbers sorted by ``(key, row)``. Sorting bit-packed pairs is faster than ``argsort``."""
    return np.sort(keys.astype(np.int64) << row_bits | rows) & (1 << row_bits) - 1


def burrows_wheeler(text: np.ndarray, max_words: int) -> np.ndarray:
    """Return the symbol preceding each sorted rotation, sorting only deep enough for phrases of ``max_words``.

    Uses a radix sort, where each digit packs as many symbols as fit in 64 bits alongside a row number.
    """
    positions = rotations = np.arange(len(text))
    row_bits = len(text).bit_length()
    symbol_bits = int(text.max() | 1).bit_length()
    for depths in reversed(
        list(batched(range(max_words - 1), (63 - row_bits) // symbol_bits))
    ):
        digits = np.zeros(len(text), np.int64)
        for depth in depths:
            digits = digits << symbol_bits | np.roll(text, -depth)
        rotations = rotations[_argsort_packed(digits[rotations], positions, row_bits)]
    return text[rotations - 1]


class Intervals(NamedTuple):
    """BWT intervals of equal-length phrases: the forward and reverse start rows, and the occurrence counts."""

    start: np.ndarray
    reverse_start: np.ndarray
    count: np.ndarray

    def mirrored(self) -> "Intervals":
        return Intervals(self.reverse_start, self.start, self.count)

    def take(self, indices: np.ndarray) -> "Intervals":
        return Intervals(*(values[indices] for values in self))


class Extensions(NamedTuple):
    """Extended phrases, each formed by adding ``symbol`` to the phrase at index ``parent``."""

    intervals: Intervals
    parent: np.ndarray
    symbol: np.ndarray

    def where(self, mask: np.ndarray) -> "Extensions":
        indices = np.flatnonzero(mask)
        return Extensions(
            self.intervals.take(indices), self.parent[indices], self.symbol[indices]
        )


class _BwtIndex:
    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols

    @cached_property
    def next_rows(self) -> np.ndarray:
        """For each sorted rotation, the row of the rotation that starts one symbol later."""
        return _argsort_packed(self.symbols, np.arange(len(self.symbols)))

    @cached_property
    def previous_rows(self) -> np.ndarray:
        """The last-to-first (LF) mapping, which is the inverse of ``next_rows``."""
        rows = np.empty(len(self.symbols), np.int32)
        rows[self.next_rows] = np.arange(len(rows), dtype=np.int32)
        return rows

    @cached_property
    def first_symbols(self) -> np.ndarray:
        return self.symbols[self.next_rows]

    def prepend(self, phrases: Intervals) -> Extensions:
        """Run one backward search step for every symbol that occurs in each interval."""
        offsets = lengths_to_offsets(phrases.count)
        phrase_indices = offsets_to_parent_indices(offsets)
        rows = _argsort_packed(
            phrase_indices,
            self.previous_rows[
                np.repeat(phrases.start, phrases.count) + places_of(offsets)
            ],
        )
        symbols = self.first_symbols[rows]
        run_starts = np.flatnonzero(
            np.diff(phrase_indices, prepend=-1) | np.diff(symbols, prepend=-1) != 0
        )
        parent = phrase_indices[run_starts]
        symbol = symbols[run_starts]
        # In the opposite direction, the extensions partition their parent's interval in symbol order.
        reverse_start = (phrases.reverse_start - offsets[:-1])[parent] + run_starts
        extended = Intervals(
            rows[run_starts], reverse_start, np.diff(run_starts, append=len(rows))
        )
        return Extensions(extended, parent, symbol).where(symbol != BOUNDARY_SYMBOL)


class BidirectionalIndex:
    """An FM-index built from the ``burrows_wheeler`` transforms of a text and its reverse."""

    def __init__(self, forward: np.ndarray, reverse: np.ndarray):
        self._forward = _BwtIndex(forward)
        self._reverse = _BwtIndex(reverse)

    def words(self) -> Extensions:
        """Return the unigrams as extensions of the empty phrase. Their forward and reverse intervals are equal."""
        counts = np.bincount(self._forward.symbols)
        starts = lengths_to_offsets(counts)[:-1]
        symbols = np.arange(len(counts))
        unigrams = Extensions(
            Intervals(starts, starts, counts), np.zeros_like(symbols), symbols
        )
        return unigrams.where((counts > 0) & (symbols != BOUNDARY_SYMBOL))

    def extend_left(self, phrases: Intervals) -> Extensions:
        return self._forward.prepend(phrases)

    def extend_right(self, phrases: Intervals) -> Extensions:
        extensions = self._reverse.prepend(phrases.mirrored())
        return extensions._replace(intervals=extensions.intervals.mirrored())

    def overlaps(self, phrases: Intervals) -> Extensions:
        """Return the left extensions of ``phrases`` that are also a right extension of one of them."""
        is_right_extension = np.zeros(len(self._forward.symbols), bool)
        is_right_extension[self.extend_right(phrases).intervals.start] = True
        left_extensions = self.extend_left(phrases)
        return left_extensions.where(
            is_right_extension[left_extensions.intervals.start]
        )

    def spell(self, starts: np.ndarray, length: int) -> list[np.ndarray]:
        """Decode the phrases whose intervals begin at ``starts`` into ``length`` symbol arrays, one per position."""
        symbols = []
        for _ in range(length):
            symbols.append(self._forward.first_symbols[starts])
            starts = self._forward.next_rows[starts]
        return symbols
