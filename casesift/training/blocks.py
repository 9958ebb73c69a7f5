"""Labelled feature vectors, cached in blocks for repeated scans.

Every statistic needed for training is a sum over cases: the loss, gradient, Hessian and confusion
matrix. One scan computes these sums for any number of models, each over its own *cohort* of cases, such as
the training split of a fold. Each case is stored once, regardless of how many cohorts it belongs to.
"""

import copy
import logging
import math
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import (
    from_bytes,
    rebatch,
    to_features_and_labels,
    find_runs,
)
from casesift.operators.frames import collect_bounded
from casesift.operators.scaling import STD_EPSILON, Scaler
from casesift.session import defaults, arrow_batch_settings
from casesift.training.lockstep import (
    AllReduce,
    BarrierStageError,
    run_barrier_stage,
    get_barrier_slots,
)
from casesift.training.network import Network, Shape
from casesift.training.partial_sums import (
    PARTIAL_SUMS_SCHEMA,
    SCAN_SETTINGS,
    cache_blocks,
    collect_sums,
    partial_sums,
)
from casesift.training.pools import PooledCases, Rescaling
from casesift.training.shelves import SpillableArrayStore

_log = logging.getLogger(__name__)

BLOCK_ROWS = 4_096
PARTITION_ELEMENTS = 16_000_000
MAX_COHORTS = 100_000

# Maximum elements a barrier task keeps unpacked in memory. The rest stay packed and spill to local disk.
UNPACKED_ELEMENTS = 24_000_000

# Maximum elements per barrier task. Larger tables fall back to one Spark job per step.
BARRIER_ELEMENTS = 500_000_000

# Soft time limit for a run of scans, which bounds the work lost to a failure.
RUN_SECONDS = 60

# Hash-partition up to this many cohorts over all partitions. Above that, co-locate each cohort to avoid tiny blocks.
_SCATTERED_COHORTS = 64
_MIN_PARTITION_ROWS = 1_000

# Below this many elements, task startup overhead exceeds the computation for one fit.
_MIN_TASK_ELEMENTS = 1_000_000

# Below this many multiplications per scan, a barrier task would spend most of its time in the all-reduce.
_MIN_TASK_PRODUCTS = 150_000

# Each pool adds a few calls per step, so pooling only pays off with enough elements per pool and few enough pools.
_MIN_POOL_ELEMENTS = 250_000
_MAX_POOLS = 64

_COHORT_STATS_SCHEMA = "n long, positives long, digest long"
_BLOCK_SCHEMA = f"{_COHORT_STATS_SCHEMA}, cohorts array<long>, labels binary, is_short binary, shorts binary, doubles binary"

Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]


def held_out(cohort: int | Column) -> int | Column:
    """Return the ID of the held-out cohort paired, by convention, with a non-negative training cohort."""
    return -1 - cohort


class CohortSize(NamedTuple):
    n: int
    positives: int


def _encode_block(
    cohorts: list[int], cases: np.ndarray, labels: np.ndarray, row_hashes: np.ndarray
) -> dict:
    """Encode cases as a block row. Small-integer features, such as indicators, use int16 for a quarter of the size."""
    features = np.ascontiguousarray(cases.T)
    shorts = features.clip(-(2**15), 2**15 - 1).astype(np.int16)
    is_short = (shorts == features).all(axis=1)
    arrays = {
        "labels": labels.astype(np.int8),
        "is_short": is_short,
        "shorts": shorts[is_short],
        "doubles": features[~is_short],
    }
    stats = {
        "n": len(labels),
        "positives": int(labels.sum()),
        "digest": int(np.bitwise_xor.reduce(row_hashes)),
    }
    return (
        stats
        | {"cohorts": cohorts}
        | {name: array.tobytes() for name, array in arrays.items()}
    )


def _read_packed_block(batch: pa.RecordBatch, row_idx: int) -> tuple[np.ndarray, ...]:
    dtypes = {
        "labels": np.int8,
        "is_short": bool,
        "shorts": np.int16,
        "doubles": np.float64,
    }
    return tuple(
        from_bytes(batch[name][row_idx], dtype) for name, dtype in dtypes.items()
    )


def _unpack_block(
    packed: tuple[np.ndarray, ...], scaler: Scaler | None = None
) -> tuple[np.ndarray, np.ndarray]:
    labels, is_short, shorts, doubles = packed
    features = np.empty((len(is_short), len(labels)))
    features[is_short], features[~is_short] = shorts.reshape(
        -1, len(labels)
    ), doubles.reshape(-1, len(labels))
    cases = features.T
    if scaler:
        cases -= scaler.mean
        cases /= scaler.std + STD_EPSILON
    return cases, labels.astype(float)


def _pack_blocks(
    width: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive cases with the same cohorts into one block row that stores them as a matrix."""
    for chunk in rebatch(batches, rows):
        cases, labels = to_features_and_labels(chunk, width)
        membership = (
            chunk["membership"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        cohorts, row_hashes = chunk["cohorts"], chunk["digest"].to_numpy()
        yield pa.RecordBatch.from_pylist(
            [
                _encode_block(
                    cohorts[run.start].as_py(), cases[run], labels[run], row_hashes[run]
                )
                for _, run in find_runs(membership)
            ]
        )


def _sum_blocks(
    work: Mapping[int, tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial sums. ``work`` maps each cohort to its scaler and (request ID, statistic) pairs."""
    sums, task_id = defaultdict(float), None
    for batch in batches:
        task_id = batch["task"][0].as_py()
        for row_idx, cohorts in enumerate(batch["cohorts"].to_pylist()):
            if block_work := [work[cohort] for cohort in cohorts if cohort in work]:
                cases, labels = _unpack_block(_read_packed_block(batch, row_idx))
                for scaler, statistics in block_work:
                    scaled = scaler.apply(cases) if scaler else cases
                    for request_id, statistic in statistics:
                        sums[request_id] += statistic(scaled, labels)
    if sums:
        yield partial_sums(task_id, sums)


def _deviation_sums(
    centre: np.ndarray | float, cases: np.ndarray, _: np.ndarray
) -> np.ndarray:
    deviations = cases - centre
    return np.array([deviations.sum(axis=0), (deviations**2).sum(axis=0)])


def _collect_cohort_stats(
    rows: DataFrame,
) -> tuple[dict[tuple, CohortSize], dict[int, CohortSize], int]:
    """Aggregate cases or blocks into sizes per cohort combination, sizes per cohort and an order-independent hash."""
    stats_df = rows.groupBy("cohorts").agg(
        F.sum("n"), F.sum("positives"), F.bit_xor("digest")
    )
    combinations, sizes, fingerprint = {}, {}, 0
    for cohorts, n, positives, digest in collect_bounded(
        stats_df, MAX_COHORTS, "combinations of cohorts"
    ):
        combinations[tuple(cohorts)], fingerprint = (
            CohortSize(n, positives),
            fingerprint ^ digest,
        )
        for cohort in cohorts:
            current = sizes.get(cohort, CohortSize(0, 0))
            sizes[cohort] = CohortSize(current.n + n, current.positives + positives)
    return dict(sorted(combinations.items())), dict(sorted(sizes.items())), fingerprint


def _choose_num_partitions(cases: int, width: int, num_cores: int) -> int:
    """Choose a count that bounds partition size. A step waits for its last task, so prefer a multiple of the cores."""
    tasks_per_core = math.ceil(cases * width / PARTITION_ELEMENTS / num_cores)
    return min(tasks_per_core * num_cores, math.ceil(cases / _MIN_PARTITION_ROWS))


def _repartition_by_cohort(
    rows: DataFrame, width: int, key: str, partition_rows: int | None
) -> DataFrame:
    """Repartition the cases into partitions of bounded size, each sorted by cohort membership."""
    # Only counts are needed. A constant digest lets the scan skip reading and building the feature vectors.
    counts_df = rows.select(
        "cohorts",
        F.lit(1).alias("n"),
        F.lit(0).alias("positives"),
        F.lit(0).alias("digest"),
    )
    combinations, sizes, _ = _collect_cohort_stats(counts_df)
    num_rows = sum(size.n for size in combinations.values())
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        math.ceil(num_rows / partition_rows)
        if partition_rows
        else _choose_num_partitions(num_rows, width, num_cores)
    )
    sort_cols = ["membership", F.xxhash64(key)]
    if len(sizes) <= _SCATTERED_COHORTS:
        return rows.repartition(max(2, num_partitions), key).sortWithinPartitions(
            *sort_cols
        )
    return rows.repartitionByRange(
        max(2, num_partitions), *sort_cols
    ).sortWithinPartitions(*sort_cols)


class Cases(ABC):
    """Interface for scanning cases, either from the driver or inside the tasks that hold them."""

    width: int
    sizes: Mapping[int, CohortSize]

    # Whether the current ``TrainingSet.run`` had passed its deadline as of the last scan.
    is_overdue: bool = False

    @abstractmethod
    def sums(
        self, requests: Sequence[tuple[int, Statistic]]
    ) -> list[np.ndarray | None]:
        """Sum each (cohort, statistic) request in one scan, returning a flat array, or None for an empty cohort."""

    def require_width(self, network: Network) -> None:
        if network.shape.width != self.width:
            raise ValueError(
                f"The network takes {network.shape.width} inputs, but the vectors have {self.width}"
            )

    def network_sums(
        self, statistic: Callable, networks: Sequence[tuple[int, Network]]
    ) -> list[np.ndarray | None]:
        """Sum a ``network`` module statistic per (cohort, network), batching those with the same cohort and shape."""
        indices_by_group: dict[tuple[int, Shape], list[int]] = defaultdict(list)
        for idx, (cohort, network) in enumerate(networks):
            self.require_width(network)
            indices_by_group[cohort, network.shape].append(idx)
        requests = []
        for (cohort, shape), indices in indices_by_group.items():
            stacked_weights = np.array([networks[idx][1].weights for idx in indices])
            requests.append((cohort, partial(statistic, shape, stacked_weights)))
        results = {}
        for indices, total in zip(
            indices_by_group.values(), self.sums(requests), strict=True
        ):
            if total is not None:
                results.update(
                    zip(indices, total.reshape(len(indices), -1), strict=True)
                )
        return [results.get(idx) for idx in range(len(networks))]


class _TaskShard(Cases):
    """One barrier task's shard of the cohorts, unpacked and scaled once where memory allows. Sums span all tasks."""

    def __init__(
        self,
        width: int,
        sizes: Mapping[int, CohortSize],
        scalers: Mapping[int, Scaler | None],
        time_limit_seconds: float,
        batches: Iterator[pa.RecordBatch],
        all_reduce: AllReduce,
    ):
        self.width = width
        self.sizes = sizes
        self._scalers = scalers
        self._add_up = all_reduce
        self._pieces = {
            cohort: [(np.empty((0, width)), np.empty(0))] for cohort in sizes
        }
        self._overflow = defaultdict(SpillableArrayStore)
        capacity = UNPACKED_ELEMENTS
        for batch in batches:
            for row_idx, cohorts in enumerate(batch["cohorts"].to_pylist()):
                packed = _read_packed_block(batch, row_idx)
                for cohort in self._pieces.keys() & cohorts:
                    if (capacity := capacity - len(packed[0]) * width) >= 0:
                        self._keep(cohort, *_unpack_block(packed, scalers[cohort]))
                    else:
                        self._overflow[cohort].add(packed)
        self._deadline = time.monotonic() + time_limit_seconds

    def _keep(self, cohort: int, cases: np.ndarray, labels: np.ndarray) -> None:
        """Store a block in memory. Only small blocks are merged, as merging all would briefly duplicate the cohort."""
        blocks = self._pieces[cohort]
        block = (cases, labels)
        if len(blocks[-1][1]) + len(labels) <= BLOCK_ROWS:
            block = tuple(map(np.concatenate, zip(blocks.pop(), block)))
        blocks.append(block)

    def sums(
        self, requests: Sequence[tuple[int, Statistic]]
    ) -> list[np.ndarray | None]:
        local_sums = [0] * len(requests)
        requests_by_cohort = defaultdict(list)
        for request_id, (cohort, statistic) in enumerate(requests):
            requests_by_cohort[cohort].append((request_id, statistic))
        for cohort, statistics in requests_by_cohort.items():
            spilled = (
                _unpack_block(packed, self._scalers[cohort])
                for packed in self._overflow.get(cohort, ())
            )
            for block in chain(self._pieces[cohort], spilled):
                for request_id, statistic in statistics:
                    local_sums[request_id] = local_sums[request_id] + np.ravel(
                        statistic(*block)
                    )
        # Include the deadline flag in the all-reduce so that all tasks stop after the same scan.
        reduced = self._add_up(
            np.concatenate(
                [*local_sums, [time.monotonic() > self._deadline]], dtype=float
            )
        )
        *totals, (self.is_overdue,) = np.split(
            reduced, np.cumsum([len(local_sum) for local_sum in local_sums])
        )
        return totals


class TrainingSet(Cases):
    """A table's ``features`` and ``label`` columns, packed into matrices and cached. Use as a context manager.

    ``cohorts`` is an array column of each case's cohort IDs; by default all cases are in cohort 0. If a cohort has a
    scaler, it is applied to the cohort's cases on read. After executor loss, blocks are recovered from a checkpoint.
    A single cohort is packed in one scan without a shuffle. With ``cohorts`` or ``partition_rows`` the cases are first
    repartitioned and sorted by ``key``, so a fixed ``partition_rows`` gives the same blocks on any cluster.
    """

    def __init__(
        self,
        cases: DataFrame,
        width: int,
        cohorts: Column | None = None,
        scalers: Mapping[int, Scaler] | None = None,
        key: str = "case_id",
        partition_rows: int | None = None,
    ):
        self.width = width
        self.scalers = dict(scalers or {})
        self._spark = cases.sparkSession
        cohorts_col = (F.array(F.lit(0)) if cohorts is None else cohorts).cast(
            "array<long>"
        )
        rows = cases.select(
            key, "features", F.col("label").cast("double"), cohorts_col.alias("cohorts")
        )
        rows = rows.withColumns(
            {"membership": F.xxhash64("cohorts"), "digest": F.xxhash64(*rows.columns)}
        )
        if cohorts is not None or partition_rows:
            rows = _repartition_by_cohort(rows, width, key, partition_rows)
        blocks_df = rows.drop(key).mapInArrow(
            partial(_pack_blocks, width, BLOCK_ROWS), _BLOCK_SCHEMA
        )
        with defaults(self._spark, arrow_batch_settings(width)):
            self._cached, self._partitions = cache_blocks(
                blocks_df.withColumn("block", F.monotonically_increasing_id())
            )
        self._combinations, self.sizes, self.fingerprint = _collect_cohort_stats(
            self._cached
        )
        self._blocks = self._cached.drop("n", "positives", "digest")
        self._deadline = math.inf
        if cohorts is None and not partition_rows:
            num_rows = sum(size.n for size in self._combinations.values())
            self._blocks = self._blocks.coalesce(
                max(2, num_rows * width // _MIN_TASK_ELEMENTS)
            )

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def sums(
        self, requests: Sequence[tuple[int, Statistic]]
    ) -> list[np.ndarray | None]:
        work = {}
        for request_id, (cohort, statistic) in enumerate(requests):
            work.setdefault(cohort, (self.scalers.get(cohort), []))[1].append(
                (request_id, statistic)
            )
        totals = collect_sums(
            self._blocks.mapInArrow(partial(_sum_blocks, work), PARTIAL_SUMS_SCHEMA),
            self._partitions,
        )
        self.is_overdue = time.monotonic() > self._deadline
        return [totals.get(request_id) for request_id in range(len(requests))]

    def run[T](
        self, work: Callable[[Cases], T], cohorts: Collection[int], ops_per_scan: int
    ) -> T:
        """Run ``work``, which repeatedly scans these non-empty cohorts at about ``ops_per_scan`` multiplications each.

        If the cohorts fit in the available task slots, this is a single barrier job: every task runs ``work`` on its
        shard and the sums are all-reduced at each scan. Otherwise, or if that job fails (e.g. on executor loss),
        ``work`` runs on the driver with one regular job per scan. It should return soon after its cases report
        ``is_overdue``, and must return plain values. Large overlapping cohorts are split into disjoint pools.
        """
        base_scaler = self.scalers.get(min(cohorts))
        rescalings = {
            cohort: Rescaling.between(base_scaler, self.scalers.get(cohort))
            for cohort in cohorts
        }
        if not (all(rescalings.values()) and (pools := self._pools(cohorts))):
            return self._run(work, cohorts, ops_per_scan)
        pool_ids = {
            cohort: [pool_id for pool_id, pool in enumerate(pools) if cohort in pool]
            for cohort in cohorts
        }
        make_pooled = partial(
            PooledCases,
            {cohort: self.sizes[cohort] for cohort in cohorts},
            pool_ids,
            rescalings,
        )
        return self._by_pool(pools, base_scaler)._run(
            lambda cases: work(make_pooled(cases)), range(len(pools)), ops_per_scan
        )

    def _pools(self, cohorts: Collection[int]) -> list[tuple]:
        """Return the cohort combinations covering these cohorts, or an empty list if pooling would not help."""
        pools = [
            pool
            for pool in self._combinations
            if any(cohort in cohorts for cohort in pool)
        ]
        n = sum(self._combinations[pool].n for pool in pools)
        has_overlap = n < sum(self.sizes[cohort].n for cohort in cohorts)
        return (
            pools
            if has_overlap
            and len(pools) <= min(_MAX_POOLS, n * self.width / _MIN_POOL_ELEMENTS)
            else []
        )

    def _by_pool(self, pools: Sequence[tuple], scaler: Scaler | None) -> "TrainingSet":
        """Return a view of the same cached blocks whose cohort IDs are indices into ``pools``."""
        conditions = [
            F.col("cohorts") == F.lit(list(pool)).cast("array<long>") for pool in pools
        ]
        pool_ids = F.array_compact(
            F.array(
                *[
                    F.when(condition, pool_id)
                    for pool_id, condition in enumerate(conditions)
                ]
            )
        )
        view = copy.copy(self)
        view._cached, view._blocks = (
            blocks_df.withColumn("cohorts", pool_ids.cast("array<long>"))
            for blocks_df in (self._cached, self._blocks)
        )
        view.sizes = {
            pool_id: self._combinations[pool] for pool_id, pool in enumerate(pools)
        }
        view.scalers = dict.fromkeys(view.sizes, scaler)
        return view

    def _run[T](
        self, work: Callable[[Cases], T], cohorts: Collection[int], ops_per_scan: int
    ) -> T:
        if num_tasks := self._lockstep_tasks(cohorts, ops_per_scan):
            sizes = {cohort: self.sizes[cohort] for cohort in cohorts}
            scalers = {cohort: self.scalers.get(cohort) for cohort in cohorts}
            make_shard = partial(_TaskShard, self.width, sizes, scalers, RUN_SECONDS)
            # The low bits of a block ID are its index within its task, so each task distributes its blocks round-robin.
            partition_id = F.pmod(
                F.col("task") + F.col("block") % (1 << 32), F.lit(num_tasks)
            ).cast("int")
            filtered_df = self._cached.where(
                F.arrays_overlap("cohorts", F.lit(np.array(list(sizes))))
            )
            sharded_df = filtered_df.repartitionById(
                num_tasks, partition_id
            ).sortWithinPartitions("block")
            try:
                with defaults(self._spark, SCAN_SETTINGS):
                    return run_barrier_stage(
                        sharded_df,
                        num_tasks,
                        lambda batches, all_reduce: work(
                            make_shard(batches, all_reduce)
                        ),
                    )
            except BarrierStageError as exc:
                _log.warning(
                    "Redoing a failed barrier job as ordinary jobs. %.500s", exc
                )
        self._deadline = time.monotonic() + RUN_SECONDS
        return work(self)

    def _lockstep_tasks(self, cohorts: Collection[int], ops_per_scan: int) -> int:
        """Return the number of barrier tasks to use for these cohorts, or 0 if too few are available."""
        min_tasks = max(
            2,
            math.ceil(
                sum(self.sizes[cohort].n for cohort in cohorts)
                * self.width
                / BARRIER_ELEMENTS
            ),
        )
        max_tasks = min(self._partitions, get_barrier_slots(self._spark))
        return (
            min(max(min_tasks, ops_per_scan // _MIN_TASK_PRODUCTS), max_tasks)
            if min_tasks <= max_tasks
            else 0
        )

    def standardize(self) -> dict[int, Scaler]:
        """Fit a scaler for each training cohort with at least two cases, and use it for its ``held_out`` cohort too.

        A second scan corrects the means from the first, so the mean of a constant feature is exact.
        """
        means = {
            cohort: 0.0
            for cohort, size in self.sizes.items()
            if cohort >= 0 and size.n > 1
        }
        self.scalers, train_scalers = {}, {}
        for _ in range(2):
            totals = self.sums(
                [
                    (cohort, partial(_deviation_sums, mean))
                    for cohort, mean in means.items()
                ]
            )
            for cohort, total in zip(means, totals, strict=True):
                n = self.sizes[cohort].n
                offset, mean_square = total.reshape(2, -1) / n
                means[cohort] = means[cohort] + offset
                train_scalers[cohort] = Scaler(
                    means[cohort],
                    np.sqrt((mean_square - offset**2).clip(0) * n / (n - 1)),
                )
        self.scalers = train_scalers | {
            held_out(cohort): scaler for cohort, scaler in train_scalers.items()
        }
        return train_scalers
