"""Deterministic holdout and k-fold splits of exact size.

Each case gets a pseudo-random ``draw`` by hashing its key with the seed. A few histogram scans find the
hash values that separate the splits, after which assigning a case only takes a comparison. The cases are never
sorted or shuffled, and the result doesn't depend on row order, file layout or cluster size.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.operators.frames import collect_bounded

DEFAULT_SEED = 10
DEFAULT_TEST_FRACTION = Fraction(1, 5)
DEFAULT_FOLDS = 4
MAX_FOLDS = 1_000

# Each scan resolves this many more leading bits of the 64-bit hashes. Buckets with at most _FEW_DRAWS
# rows are resolved fully, so two scans handle 200 million cases and three handle 800 billion.
_BITS_PER_SCAN = 12
_FEW_DRAWS = 50_000
_MAX_BUCKETS = 5_000_000

StratumSizes = dict[Hashable, int]
StratumQuotas = dict[Hashable, list[int]]
Buckets = list[tuple[int, int]]


class _Cut(NamedTuple):
    """A partially resolved split boundary: offset ``rank`` in a bucket of ``among`` cases starting at hash ``low``."""

    stratum: Hashable
    low: int
    rank: int
    among: int

    def narrowed(self, buckets: Buckets) -> "_Cut":
        lower_bounds, counts = zip(
            *(bucket for bucket in buckets if bucket[0] >= self.low)
        )
        cumulative_counts = list(accumulate(counts))
        index = bisect_right(cumulative_counts, self.rank)
        return _Cut(
            self.stratum,
            lower_bounds[index],
            self.rank - (cumulative_counts[index] - counts[index]),
            counts[index],
        )


def _count_buckets(hashes: DataFrame, shift: int) -> dict[Hashable, Buckets]:
    """Return each stratum's hash histogram as sorted (lower bound, count) buckets of width 2 ** ``shift``."""
    counts = hashes.groupBy(
        "stratum", F.shiftright("draw", shift).alias("bucket")
    ).count()
    buckets = defaultdict(list)
    for stratum, bucket, count in collect_bounded(
        counts, _MAX_BUCKETS, "buckets of draws; use fewer strata"
    ):
        buckets[stratum].append((bucket << shift, count))
    return {stratum: sorted(histogram) for stratum, histogram in buckets.items()}


def _find_cut_points(
    hashes: DataFrame, quota_fn: Callable[[StratumSizes], StratumQuotas]
) -> dict[Hashable, list[int]]:
    """Return, per stratum, the lower hash bound of every split after the first, omitting trailing empty splits."""
    shift = 64 - _BITS_PER_SCAN
    buckets = _count_buckets(hashes, shift)
    sizes = {
        stratum: sum(count for _, count in histogram)
        for stratum, histogram in buckets.items()
    }
    cuts = [
        _Cut(stratum, -(2**63), rank, sizes[stratum]).narrowed(buckets[stratum])
        for stratum, split_sizes in quota_fn(sizes).items()
        for rank in accumulate(split_sizes[:-1])
        if rank < sizes[stratum]
    ]
    while any(cut.rank for cut in cuts):
        if shift == 0:
            raise ValueError("Cases must have distinct keys to be split exactly")
        candidates = hashes.where(
            F.shiftright("draw", shift).isin([cut.low >> shift for cut in cuts])
        )
        shift = (
            0
            if all(cut.among <= _FEW_DRAWS for cut in cuts)
            else max(shift - _BITS_PER_SCAN, 0)
        )
        buckets = _count_buckets(candidates, shift)
        cuts = [cut.narrowed(buckets[cut.stratum]) for cut in cuts]
    return {
        stratum: [cut.low for cut in cuts if cut.stratum == stratum]
        for stratum in sizes
    }


def _sort_strata(sizes: StratumSizes) -> list[Hashable]:
    return sorted(sizes, key=lambda stratum: (stratum is None, stratum))


def _assign_splits(
    cases: DataFrame,
    key_hash: Column,
    stratify: str | None,
    quota_fn: Callable[[StratumSizes], StratumQuotas],
) -> Column:
    """Return a column with each case's split index, such that every stratum meets its quotas exactly."""
    stratum = F.col(stratify) if stratify else F.lit(0)
    cut_points = _find_cut_points(
        cases.select(stratum.alias("stratum"), key_hash.alias("draw")), quota_fn
    )
    split_index = F.lit(0)
    for value, lower_bounds in cut_points.items():
        index_in_stratum = sum(
            ((key_hash >= bound).cast("int") for bound in lower_bounds), F.lit(0)
        )
        split_index = F.when(stratum.eqNullSafe(value), index_in_stratum).otherwise(
            split_index
        )
    return split_index


def _random_draw(key_col: str, seed: int, salt: str) -> Column:
    """Hash the key with the seed. The salt keeps splits that share a seed independent of each other."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key_col)


def assign_holdout(
    cases: DataFrame,
    key_col: str = "case_id",
    test_share: Fraction | float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    stratify: str | None = None,
) -> DataFrame:
    """Add a ``dataset`` column: 'test' for a random fraction of the cases, rounded up, and 'train' for the rest.

    With ``stratify``, test rows are allocated to classes proportionally by the largest remainder method, with
    ties going to the lower class. ``cases`` is scanned several times, so materialize it first.
    """
    test_fraction = Fraction(str(test_share))
    if not 0 < test_fraction < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")

    def compute_quotas(sizes: StratumSizes) -> StratumQuotas:
        total = sum(sizes.values())
        n_test = math.ceil(test_fraction * total)
        test_sizes = {
            stratum: n_test * size // total for stratum, size in sizes.items()
        }
        strata_by_remainder = sorted(
            _sort_strata(sizes), key=lambda stratum: -(n_test * sizes[stratum] % total)
        )
        for stratum in strata_by_remainder[: n_test - sum(test_sizes.values())]:
            test_sizes[stratum] += 1
        return {
            stratum: [test_sizes[stratum], size - test_sizes[stratum]]
            for stratum, size in sizes.items()
        }

    split_index = _assign_splits(
        cases, _random_draw(key_col, seed, "holdout"), stratify, compute_quotas
    )
    return cases.withColumn(
        "dataset", F.when(split_index == 0, "test").otherwise("train")
    )


def assign_stratified_folds(
    cases: DataFrame,
    stratify: str,
    key_col: str = "case_id",
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random zero-based ``fold`` column. Fold sizes differ by at most 1, both per class and overall."""
    if not 2 <= folds <= MAX_FOLDS:
        raise ValueError(
            f"The number of folds must be from 2 to {MAX_FOLDS}, not {folds}"
        )

    def compute_quotas(sizes: StratumSizes) -> StratumQuotas:
        fold_sizes, offset = {}, 0
        for stratum in _sort_strata(sizes):
            base_size, remainder = divmod(sizes[stratum], folds)
            fold_sizes[stratum] = [
                base_size + ((fold - offset) % folds < remainder)
                for fold in range(folds)
            ]
            offset += remainder
        return fold_sizes

    return cases.withColumn(
        "fold",
        _assign_splits(
            cases, _random_draw(key_col, seed, "folds"), stratify, compute_quotas
        ),
    )
