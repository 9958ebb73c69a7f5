"""Tests for peak memory usage per task, using synthetic input."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from casesift.functions.matrices import to_vectors
from casesift.operators import kendall
from casesift.operators.binning import Bins
from casesift.operators.scaling import Scaler
from casesift.training import blocks
from casesift.training.network import Shape, gradient_sums


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gradient_reuses_activation_buffers():
    rng = np.random.default_rng(0)
    shape = Shape(3, (50,))
    weights = rng.normal(size=(1, shape.penalised().size))
    features = rng.normal(size=(1_000, 3))
    labels = np.ones(1_000)
    assert measure_peak_bytes(
        lambda: gradient_sums(shape, weights, features, labels)
    ) < 2 * (1_000 * 50 * 8)


def test_task_shard_does_not_duplicate_features_in_memory():
    features = np.random.default_rng(0).normal(size=(4_000, 10))
    ones = np.ones(4_000, int)
    batches = [
        pa.RecordBatch.from_pylist([blocks._encode_block([0], features, ones, ones)])
    ] * 40
    actual = []

    def count_cases() -> None:
        shard = blocks._TaskShard(
            10,
            {0: blocks.CohortSize(160_000, 160_000)},
            {0: None},
            60,
            iter(batches),
            np.array,
        )
        actual.extend(shard.sums([(0, lambda _, labels: labels.sum())])[0])

    assert measure_peak_bytes(count_cases) < 1.3 * 40 * features.nbytes and actual == [
        160_000
    ]


def test_kendall_grid_memory_does_not_grow_with_row_count():
    batch = pa.record_batch(
        {"features": to_vectors(np.random.default_rng(0).random((10_000, 4)))}
    )
    bins = [Bins.of_levels(np.arange(10) / 10)] * 4

    def measure_grid_peak(n_batches: int) -> int:
        return measure_peak_bytes(
            lambda: list(
                kendall._count_grid_cells(
                    bins, 10, kendall.SizingConfig(), iter([batch] * n_batches)
                )
            )
        )

    assert measure_grid_peak(200) < 1.2 * measure_grid_peak(30)


def test_task_shard_spills_to_disk_above_memory_limit(monkeypatch):
    monkeypatch.setattr(
        "casesift.training.blocks.UNPACKED_ELEMENTS", 100_000, raising=False
    )
    rng = np.random.default_rng(0)
    ones = np.ones(4_000, int)
    features = np.hstack(
        [rng.normal(size=(4_000, 3)), rng.integers(2, size=(4_000, 7))]
    )
    batches = [
        pa.RecordBatch.from_pylist([blocks._encode_block([0, 1], features, ones, ones)])
    ] * 40
    cohort_sizes = dict.fromkeys([0, 1], blocks.CohortSize(160_000, 160_000))
    scalers = {0: Scaler.of(features), 1: None}
    actual = []

    def sum_squares() -> None:
        shard = blocks._TaskShard(
            10, cohort_sizes, scalers, 60, iter(batches), np.array
        )
        for _ in range(2):
            actual.extend(
                shard.sums(
                    [
                        (cohort, lambda x, _: (x**2).sum(axis=0))
                        for cohort in cohort_sizes
                    ]
                )
            )

    assert measure_peak_bytes(sum_squares) < 10 * features.nbytes
    assert np.allclose(
        actual, [np.full(10, 40 * 3_999), 40 * (features**2).sum(axis=0)] * 2
    )


def test_oversized_kendall_grids_buffer_chunks_as_compact_bin_codes():
    values = np.random.default_rng(0).integers(2, size=(2_000, 16)) * [
        1_999,
        1_999,
        *[1] * 14,
    ]
    batches = [pa.record_batch({"features": to_vectors(values * 1.0)})] * 40
    bins = [
        Bins.of_levels(np.arange(1 + max_value)) for max_value in values.max(axis=0)
    ]
    sizing = kendall.SizingConfig(task_elements=10**6)
    output_batches = []
    peak_bytes = measure_peak_bytes(
        lambda: output_batches.extend(
            kendall._count_grid_cells(bins, 2_000, sizing, iter(batches))
        )
    )
    counts = [
        np.frombuffer(buffer)
        for batch in output_batches
        for buffer in batch["counts"].to_pylist()
    ]
    assert (
        peak_bytes < 8 * sizing.task_elements
        and np.concatenate(counts).view(np.int64).sum() == 80_000 * 120
    )
