"""Count concordant, discordant and tied row pairs within a task, without materialising the pairs."""

import numpy as np


def count_tied_pairs(group_sizes: np.ndarray) -> float:
    """Count the pairs of rows that belong to the same group."""
    return float((group_sizes * (group_sizes - 1.0)).sum() / 2)


def pairs_across(group_sizes: np.ndarray) -> float:
    """Count the pairs of rows that belong to different groups."""
    return float(group_sizes[1:] @ np.cumsum(group_sizes[:-1], dtype=float))


def net_concordance_from_grid(counts: np.ndarray) -> float:
    """Return concordant minus discordant pairs for a contingency table."""
    above = np.cumsum(counts, axis=0) - counts
    cumulative_above = np.cumsum(above, axis=1)
    above_left = cumulative_above - above
    above_right = cumulative_above[:, -1:] - cumulative_above
    return float((counts * (above_left - above_right)).sum())


def _count_inversions(ranks: np.ndarray) -> int:
    """Count inversions by summing how far elements move in each pass of a binary radix sort."""
    positions = np.arange(len(ranks))
    sorted_ranks = np.sort(ranks, kind="stable")
    inversions = 0
    for bit in reversed(range(int(sorted_ranks[-1]).bit_length())):
        inversions += int(positions @ (sorted_ranks >> bit & 1)) - int(
            positions @ (ranks >> bit & 1)
        )
        ranks = ranks[np.argsort(ranks >> bit, kind="stable")]
    return inversions


def net_concordance_from_ranks(x: np.ndarray, y: np.ndarray) -> float:
    """Return concordant minus discordant pairs for two rank arrays.

    Uses a contingency table if it would be small, and otherwise sorts and counts inversions.
    """
    if not len(x):
        return 0.0
    x, y = sorted((x, y), key=np.max)
    n_cols = int(x.max()) + 1
    n_rows = int(y.max()) + 1
    if n_cols * n_rows <= 8 * len(x):
        return net_concordance_from_grid(
            np.bincount(y * n_cols + x, minlength=n_rows * n_cols).reshape(
                n_rows, n_cols
            )
        )
    joint_keys = np.sort(y * n_cols + x)
    joint_ties = np.diff(np.flatnonzero(np.diff(joint_keys, append=-1)), prepend=-1)
    untied_pairs = (
        pairs_across(np.bincount(x))
        - count_tied_pairs(np.bincount(y))
        + count_tied_pairs(joint_ties)
    )
    return untied_pairs - 2 * _count_inversions(
        (joint_keys % n_cols).astype(np.min_scalar_type(n_cols))
    )
