"""Align two tokenisations of the same bytes by divide and conquer on their shared token boundaries.

Each tokenisation is given as byte offsets: token ``i`` spans ``offsets[i]`` up to ``offsets[i + 1]``.
"""

import numpy as np

from casesift.llm.words import offsets_to_parent_indices

_NOT_FOUND = -1


def _find_middle_shared_boundary(
    a_offsets: np.ndarray, b_offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each range of A tokens, return the interior boundary shared with B nearest its midpoint, or ``_NOT_FOUND``.

    Candidates are looked up in B by binary search, from the midpoint outwards, doubling in number on each iteration.
    """
    result = np.full(len(low), _NOT_FOUND)
    pending = np.arange(len(low))
    n_checked = 0
    while len(pending := pending[high[pending] - low[pending] - 1 > n_checked]):
        probes = np.arange(n_checked, 2 * n_checked + 1)[:, None]
        first, last = low[pending] + 1, high[pending] - 1
        candidates = np.clip(
            (first + last) // 2 + np.where(probes % 2, probes + 1, -probes) // 2,
            first,
            last,
        )
        offsets = a_offsets[candidates]
        is_shared = b_offsets[np.searchsorted(b_offsets, offsets)] == offsets
        has_match = is_shared.any(axis=0)
        nearest = (
            candidates[is_shared.argmax(axis=0), np.arange(len(pending))]
            if n_checked
            else candidates[0]
        )
        result[pending[has_match]] = nearest[has_match]
        pending = pending[~has_match]
        n_checked = 2 * n_checked + 1
    return result


def group_offsets(
    a_offsets: np.ndarray, b_offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimal groups of A and B tokens that span the same bytes, as offsets into each token sequence.

    ``text_offsets`` holds the index of each text's first A token. Each text is split recursively at a shared boundary
    near its midpoint; a range with no such boundary is a group. All ranges at the same depth are split together.
    """
    has_tokens = np.diff(text_offsets) > 0
    low = text_offsets[:-1][has_tokens]
    high = text_offsets[1:][has_tokens]
    leaf_ends = [[0]]
    while len(low):
        middle = _find_middle_shared_boundary(a_offsets, b_offsets, low, high)
        leaf_ends.append(high[middle == _NOT_FOUND])
        splittable = np.flatnonzero(middle != _NOT_FOUND)
        low = low[splittable]
        middle = middle[splittable]
        high = high[splittable]
        low = np.column_stack([low, middle]).ravel()
        high = np.column_stack([middle, high]).ravel()
    a_group_offsets = np.sort(np.concatenate(leaf_ends))
    return a_group_offsets, np.searchsorted(b_offsets, a_offsets[a_group_offsets])


def find_overlapping_tokens(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of every token pair that overlaps by at least one byte, in text order."""
    is_start = np.zeros(a_offsets[-1], bool)
    is_start[a_offsets[:-1]] = is_start[b_offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    return (
        offsets_to_parent_indices(a_offsets)[starts],
        offsets_to_parent_indices(b_offsets)[starts],
    )
