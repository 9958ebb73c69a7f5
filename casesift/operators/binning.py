"""Approximate equal-frequency binning for each position of the ``features`` vectors, using histograms, not a sort.

The first scan buckets values by their leading bits. Each later scan subdivides only the oversized buckets, so two or
three scans are usually enough. Only counts are shuffled, and the bins depend only on the values.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import rebatch, to_matrix

_CHUNK_ELEMENTS = 1_000_000

# Number of leading bits that the first scan buckets by: the sign, the exponent and two mantissa bits.
_FIRST_BITS = 14
# Later scans use at least two buckets per requested bin, and more if this bucket budget allows.
_NUM_BUCKETS = 4_096


class Bins(NamedTuple):
    """The bins for one position: each bin's minimum value, and whether it holds more than one distinct value."""

    lows: np.ndarray
    mixed: np.ndarray

    @classmethod
    def of_levels(cls, values: Sequence[float]) -> "Bins":
        lows = np.unique(np.array(values, float))
        return cls(lows, np.zeros(len(lows), bool))

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, or -1 for non-finite values."""
        return np.where(
            np.isfinite(values),
            np.searchsorted(self.lows, values, side="right") - 1,
            -1,
        )


class _Ranges(NamedTuple):
    """Sorted ranges of ordinals, each to be counted in buckets of width 2 ** ``shifts``."""

    lows: np.ndarray
    highs: np.ndarray
    shifts: np.ndarray


def _to_ordinals(values: np.ndarray) -> np.ndarray:
    """Map doubles to unsigned integers with the same sort order."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(1 << 63))


def _count_buckets(
    width: int, ranges: Mapping[int, _Ranges], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, _CHUNK_ELEMENTS // width):
        matrix = to_matrix(chunk["features"], width)
        for position, (lows, highs, shifts) in ranges.items():
            values = np.sort(matrix[np.isfinite(matrix[:, position]), position])
            ordinals = _to_ordinals(values)
            range_ids = np.searchsorted(lows, ordinals, side="right") - 1
            in_range = (range_ids >= 0) & (ordinals <= highs[range_ids])
            values = values[in_range]
            ordinals = ordinals[in_range]
            range_ids = range_ids[in_range]
            lower_bounds = lows[range_ids] + (
                (ordinals - lows[range_ids]) >> shifts[range_ids] << shifts[range_ids]
            )
            buckets, starts, counts = np.unique(
                lower_bounds, return_index=True, return_counts=True
            )
            histogram = {
                "position": np.full(len(buckets), position),
                "bucket": buckets.view(np.int64),
                "n": counts,
            }
            yield pa.record_batch(
                histogram | {"low": values[starts], "high": values[starts + counts - 1]}
            )


def _scan(
    vectors: DataFrame, width: int, ranges: Mapping[int, _Ranges]
) -> dict[int, np.ndarray]:
    """Compute a histogram for each position, with one (min, max, count) row per non-empty bucket."""
    schema = "position long, bucket long, n long, low double, high double"
    by_bucket = vectors.mapInArrow(
        partial(_count_buckets, width, ranges), schema
    ).groupBy("position", "bucket")
    table = (
        by_bucket.agg(F.min("low"), F.max("high"), F.sum("n")).drop("bucket").toArrow()
    )
    positions, *columns = (column.to_numpy() for column in table.columns)
    rows = np.column_stack(columns)
    return {position: rows[positions == position] for position in ranges}


def _subdivide_buckets(buckets: np.ndarray, target_size: float) -> _Ranges:
    """Return ranges that split the buckets into parts of about ``target_size`` values, assuming a uniform spread."""
    lows = _to_ordinals(buckets[:, 0])
    highs = _to_ordinals(buckets[:, 1])
    shifts = np.log2((highs - lows) / np.maximum(buckets[:, 2] / target_size, 2))
    return _Ranges(lows, highs, shifts.clip(0).astype(np.uint64))


def _merge_buckets(buckets: np.ndarray, bin_size: int) -> Bins:
    """Merge buckets that start in the same interval of ``bin_size`` ranks. A value that fills a bin gets its own."""
    lows, highs, counts = buckets.T
    group_ids = 2 * ((np.cumsum(counts) - counts) // bin_size) + (counts >= bin_size)
    _, starts, group_sizes = np.unique(group_ids, return_index=True, return_counts=True)
    return Bins(lows[starts], lows[starts] < highs[starts + group_sizes - 1])


def compute_quantile_bins(
    vectors: DataFrame,
    width: int,
    positions: Sequence[int],
    n_bins_fn: Callable[[int], float],
) -> dict[int, Bins]:
    """Compute about ``n_bins_fn(number of finite values)`` quantile bins per position.

    A bin with more than one distinct value holds less than twice the target bin size.
    """
    full_range = _Ranges(*np.array([[0], [2**64 - 1], [64 - _FIRST_BITS]], np.uint64))
    ranges = dict.fromkeys(positions, full_range)
    final_buckets = dict.fromkeys(positions, np.zeros((0, 3)))
    bins = {}
    while ranges:
        histograms = _scan(vectors, width, ranges)
        ranges = {}
        for position, new_buckets in histograms.items():
            buckets = np.concatenate([final_buckets[position], new_buckets])
            buckets = buckets[np.argsort(buckets[:, 0])]
            total = int(buckets[:, 2].sum())
            bin_size = max(math.ceil(total / n_bins_fn(total)), 1)
            is_oversized = (buckets[:, 0] < buckets[:, 1]) & (buckets[:, 2] > bin_size)
            final_buckets[position] = buckets[~is_oversized]
            if is_oversized.any():
                ranges[position] = _subdivide_buckets(
                    buckets[is_oversized], min(bin_size / 2, total / _NUM_BUCKETS)
                )
            else:
                bins[position] = _merge_buckets(buckets, bin_size)
    return bins
