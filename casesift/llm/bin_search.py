"""Bin packing for one bounded group of lengths: best fit, then local search on the sum of squared bin loads."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np

Bin = list[int]


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each length, in order, into the bin where it leaves the least free space."""
    bins = []
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def _bundles_by_total(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two of a bin's items to a bundle of items with that sum."""
    counts = Counter(lengths)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return pairs | {length: (length,) for length in counts}


class _SwapIndex:
    """Index of the item bundles that can be moved out of underfull bins, by total length, least-loaded bin first."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._donors = [[] for _ in range(capacity + 1)]
        self._lowest_fill = np.full(capacity + 1, capacity)
        self.offers: dict[int, dict[int, tuple[int, ...]]] = {}
        for bin_idx in range(len(bins)):
            self._offer(bin_idx)

    def _offer(self, bin_idx: int) -> None:
        load = sum(self._bins[bin_idx])
        if 0 < load < self._capacity:
            self.offers[bin_idx] = _bundles_by_total(self._bins[bin_idx])
            for total in self.offers[bin_idx]:
                insort(self._donors[total], (load, bin_idx))
                self._lowest_fill[total] = self._donors[total][0][0]

    def _withdraw(self, bin_idx: int) -> dict[int, tuple[int, ...]]:
        load = sum(self._bins[bin_idx])
        bundles = self.offers.pop(bin_idx)
        for total in bundles:
            donors = self._donors[total]
            del donors[bisect_left(donors, (load, bin_idx))]
            self._lowest_fill[total] = donors[0][0] if donors else self._capacity
        return bundles

    def _move(self, bundle: tuple[int, ...], source_idx: int, target_idx: int) -> None:
        for length in bundle:
            self._bins[source_idx].remove(length)
            self._bins[target_idx].append(length)

    def top_up(self, bin_idx: int) -> bool:
        """Apply the move or swap into an underfull bin that most increases the sum of squared loads.

        Returns whether an improving move or swap was found.
        """
        load = sum(self._bins[bin_idx])
        bundles = {0: ()} | self._withdraw(bin_idx)
        outgoing_totals = np.fromiter(bundles, int)
        deltas = np.arange(1, self._capacity - load + 1)
        incoming_totals = outgoing_totals[:, None] + deltas
        # Moving d from a bin with load g to one with load f adds 2 * d * (f + d - g) to the sum of squares.
        gains = deltas * (load + deltas - self._lowest_fill[incoming_totals])
        best_idx = divmod(int(gains.argmax()), len(deltas))
        if gains[best_idx] > 0:
            _, donor_idx = self._donors[incoming_totals[best_idx]][0]
            self._move(
                self._withdraw(donor_idx)[incoming_totals[best_idx]], donor_idx, bin_idx
            )
            self._move(bundles[outgoing_totals[best_idx[0]]], bin_idx, donor_idx)
            self._offer(donor_idx)
        self._offer(bin_idx)
        return bool(gains[best_idx] > 0)


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move and swap one or two items at a time between underfull bins until the sum of squared loads stops increasing.

    The objective favours uneven loads, so items move from emptier bins to fuller ones. Empty bins are dropped.
    """
    bins = [list(lengths) for lengths in bins]
    swap_index = _SwapIndex(bins, capacity)
    improved = True
    while improved:
        improved = False
        for bin_idx in sorted(swap_index.offers, key=lambda i: -sum(bins[i])):
            while bin_idx in swap_index.offers and swap_index.top_up(bin_idx):
                improved = True
    return [lengths for lengths in bins if lengths]


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Run ``improve_packing`` from up to three initial packings and return the result with the fewest bins.

    The initial packings are best-fit decreasing, best fit in input order, and one bin per item. Full bins are never
    modified, so the initial packing matters, and none is best for every length distribution.
    """
    best_packing = improve_packing(
        best_fit(sorted(lengths, reverse=True), capacity), capacity
    )
    for initial_packing in (
        best_fit(lengths, capacity),
        [[length] for length in lengths],
    ):
        if (len(best_packing) - 1) * capacity >= sum(lengths):
            best_packing = min(
                best_packing, improve_packing(initial_packing, capacity), key=len
            )
    return best_packing
