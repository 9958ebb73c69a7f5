"""A seeded permutation of any integer range, computed independently for each index (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Sequence

import numpy as np

ROUNDS = 8

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values


class Permutation:
    """A bijection on ``range(size)`` determined only by the size and the seed.

    A Feistel network permutes integers of the smallest even bit width that covers the range. Out-of-range results
    are permuted again until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        digests = (
            hashlib.sha256(f"{seed}:{round_index}".encode()).digest()
            for round_index in range(ROUNDS)
        )
        self._keys = [np.uint64(int.from_bytes(digest[:8])) for digest in digests]

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._keys)

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._keys[::-1])

    def _network(
        self, values: np.ndarray, round_keys: Sequence[np.uint64]
    ) -> np.ndarray:
        """Apply the Feistel rounds. The output halves are swapped, so reversing the keys gives the inverse."""
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ _mix(right + key) & mask
        return right << self._half_bits | left

    def _walk(
        self, indices: Sequence[int] | np.ndarray, round_keys: Sequence[np.uint64]
    ) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
