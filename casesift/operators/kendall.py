"""Kendall's tau-b between all positions of the ``features`` vectors, without materializing row pairs.

Each position is discretized into bins of bounded size, and a frequent value gets its own bin. For any two
positions, a row pair then falls into one of two cases:

* The bins alone determine whether it is concordant, discordant or tied. These pairs are counted from the *grid*,
  a bin-by-bin contingency table that tasks pre-aggregate before the shuffle.
* Its rows share a *mixed* bin, one that holds several distinct values. These pairs are counted in *stripes*: the
  rows of each mixed bin are shuffled to one task, which counts their inversions (Knight, 1966).

The grid also bounds the error from skipping the stripes. Given a tolerance, stripes are counted only for the
position pairs whose error bound exceeds it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.concordance import (
    net_concordance_from_grid,
    pairs_across,
    count_tied_pairs,
    net_concordance_from_ranks,
)
from casesift.functions.matrices import from_bytes, rebatch, find_runs, to_matrix
from casesift.operators.binning import Bins, compute_quantile_bins
from casesift.operators.correlation import fill_missing_pairs, require_width
from casesift.sources.scratch import materialize

# The width is capped because column pairs are enumerated on the driver.
MAX_WIDTH = 1_000

# A task reads the values for one chunk of grid cells in this many batches.
_READS_PER_CHUNK = 16


class SizingConfig(NamedTuple):
    """Partitioning settings. They affect memory use and load balance, but do not change an exact result.

    Each position targets ``bin_rows`` rows per bin, using between ``least_bins`` and ``most_bins`` bins. ``edges``
    caps the total bins across all positions, since every task receives them. ``task_elements`` caps the values
    that a task processes at once. A task merges the partial grids of at most ``fan_in`` upstream tasks.
    """

    bin_rows: int = 32_768
    least_bins: int = 16
    most_bins: int = 32_000
    edges: int = 1_000_000
    task_elements: int = 8_000_000
    fan_in: int = 256


# Counts that are additive across grid bands and stripes. ``balance`` is concordant minus discordant row pairs,
# ``apart_*`` counts pairs known to differ in one position, and ``mixed_*`` those that share one of its mixed bins.
# Subtracting ``twice`` from the sum of both ``mixed_*`` gives the number of pairs that the grid cannot resolve.
_COUNT_COLUMNS = ("n", "balance", "apart_a", "apart_b", "mixed_a", "mixed_b", "twice")
_CELLS_SCHEMA = "a long, b long, band long, cells binary, counts binary"
_COUNTS_SCHEMA = "a long, b long, " + ", ".join(
    f"{name} double" for name in _COUNT_COLUMNS
)


def _make_counts_row(a: int, b: int, **counts: float) -> dict:
    return {"a": a, "b": b} | {
        name: float(counts.get(name, 0)) for name in _COUNT_COLUMNS
    }


def _count_grid_cells(
    bins: Sequence[Bins],
    height: int,
    sizing: SizingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the non-empty cells of every grid, split into bands of ``height`` bins of position ``a``.

    If all grids fit in task memory, counts are accumulated over the partition and emitted once. Otherwise they are
    emitted per chunk. Only the latter case benefits from large chunks, which are assembled from small batches and
    stored as compact bin codes.
    """
    n_bins = [len(position_bins.lows) for position_bins in bins]
    grid_sizes = {
        (a, b): n_bins[a] * n_bins[b] for a, b in combinations(range(len(bins)), 2)
    }
    fits_in_memory = sum(grid_sizes.values()) <= 2 * sizing.task_elements
    partial_grids = defaultdict(int)
    code_type = np.min_scalar_type(-1 - max(n_bins))

    def to_bin_codes(chunk: pa.Table) -> np.ndarray:
        columns = to_matrix(chunk["features"], len(bins)).T
        return np.array(
            [position_bins.of(column) for position_bins, column in zip(bins, columns)],
            code_type,
        )

    def split_into_bands(
        a: int, b: int, cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        bands, offsets = np.divmod(cells, max(height * n_bins[b], 1))
        for band, run in find_runs(bands):
            serialized = {
                "cells": offsets[run].astype(np.int32).tobytes(),
                "counts": counts[run].tobytes(),
            }
            yield {"a": a, "b": b, "band": band} | serialized

    def generate_records() -> Iterator[dict]:
        chunks = rebatch(
            batches, max(1, sizing.task_elements // _READS_PER_CHUNK // len(bins))
        )
        for codes in map(
            np.hstack,
            batched(
                map(to_bin_codes, chunks), 1 if fits_in_memory else _READS_PER_CHUNK
            ),
        ):
            has_missing = codes.min(axis=1) < 0
            for (a, b), size in grid_sizes.items():
                cells = codes[a].astype(np.int64) * n_bins[b] + codes[b]
                if has_missing[a] or has_missing[b]:
                    cells = cells[(codes[a] >= 0) & (codes[b] >= 0)]
                if fits_in_memory:
                    partial_grids[a, b] += np.bincount(cells, minlength=size)
                else:
                    yield from split_into_bands(
                        a, b, *np.unique(cells, return_counts=True)
                    )
        for (a, b), counts in partial_grids.items():
            yield from split_into_bands(
                a, b, np.flatnonzero(counts), counts[counts > 0]
            )

    return (
        pa.RecordBatch.from_pylist(records)
        for records in batched(generate_records(), 32)
    )


def _sum_cells(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    """Merge sparse cell counts from several tasks into a dense, flattened band."""
    grid = np.zeros(size, np.int64)
    for batch in batches:
        for cells, counts in zip(batch["cells"], batch["counts"]):
            grid[from_bytes(cells, np.int32)] += from_bytes(counts, np.int64)
    return grid


def _tree_aggregate_cells(
    vectors: DataFrame, bins: Sequence[Bins], height: int, sizing: SizingConfig
) -> DataFrame:
    """Tree-aggregate the per-partition cell counts until each band has at most ``fan_in`` rows."""
    cells = vectors.mapInArrow(
        partial(_count_grid_cells, bins, height, sizing), _CELLS_SCHEMA
    )
    cells = cells.withColumn("team", F.spark_partition_id())
    n_partials = vectors.rdd.getNumPartitions()

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        a, b, band, group_id = (part.as_py() for part in key)
        grid = _sum_cells(batches, min(height, len(bins[a].lows)) * len(bins[b].lows))
        serialized = {
            "cells": np.flatnonzero(grid).astype(np.int32).tobytes(),
            "counts": grid[grid > 0].tobytes(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"a": a, "b": b, "band": band} | serialized | {"team": group_id}]
        )

    while n_partials > sizing.fan_in:
        grouped = cells.withColumn(
            "team", F.floor(F.col("team") / sizing.fan_in)
        ).groupBy("a", "b", "band", "team")
        cells = grouped.applyInArrow(merge_partials, f"{_CELLS_SCHEMA}, team long")
        n_partials = math.ceil(n_partials / sizing.fan_in)
    return cells


def _count_band_pairs(
    grid: np.ndarray, a: int, b: int, band: int, **counts: float
) -> pa.RecordBatch:
    """Count the row pairs that span different grid rows of a band, and emit its column totals for the next level."""
    row = _make_counts_row(
        a,
        b,
        balance=net_concordance_from_grid(grid),
        apart_a=pairs_across(grid.sum(axis=1)),
        **counts,
    )
    return pa.RecordBatch.from_pylist(
        [row | {"line": band, "totals": grid.sum(axis=0).tobytes()}]
    )


def _count_grid_pairs(
    vectors: DataFrame, bins: Sequence[Bins], sizing: SizingConfig
) -> DataFrame:
    """Compute pair counts from the grids. A grid too large for one task is aggregated hierarchically in bands."""
    mixed = [position_bins.mixed for position_bins in bins]
    max_bins = max(1, *map(len, mixed))
    height = max(2, sizing.task_elements // 4 // max_bins)

    def summarize_full_grid(b: int, grid: np.ndarray) -> dict:
        totals = grid.sum(axis=0)
        return {
            "n": totals.sum(),
            "apart_b": pairs_across(totals),
            "mixed_b": count_tied_pairs(totals[mixed[b]]),
        }

    def count_leaf_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        a, b, band = (part.as_py() for part in key)
        mixed_a = mixed[a][band * height : (band + 1) * height]
        grid = (
            _sum_cells(batches, len(mixed_a) * len(mixed[b]))
            .reshape(len(mixed_a), -1)
            .astype(float)
        )
        counts = summarize_full_grid(b, grid) if max_bins <= height else {}
        counts["mixed_a"] = count_tied_pairs(grid[mixed_a].sum(axis=1))
        counts["twice"] = count_tied_pairs(grid[mixed_a[:, None] | mixed[b]])
        yield _count_band_pairs(grid, a, b, band, **counts)

    def count_parent_band(
        key: tuple[pa.Scalar, ...], child_bands: pa.Table
    ) -> pa.Table:
        a, b, band, is_root = (part.as_py() for part in key)
        grid = np.array(
            [from_bytes(buffer) for buffer in child_bands.sort_by("line")["totals"]]
        )
        return pa.table(
            _count_band_pairs(
                grid, a, b, band, **(summarize_full_grid(b, grid) if is_root else {})
            )
        )

    schema = f"{_COUNTS_SCHEMA}, line long, totals binary"
    cells = _tree_aggregate_cells(vectors, bins, height, sizing)
    levels = [cells.groupBy("a", "b", "band").applyInArrow(count_leaf_band, schema)]
    bins_per_band = height
    while bins_per_band < max_bins:
        levels[-1], bins_per_band = materialize(levels[-1]), bins_per_band * height
        banded = levels[-1].withColumns(
            {
                "band": F.floor(F.col("line") / height),
                "is_top": F.lit(bins_per_band >= max_bins),
            }
        )
        levels.append(
            banded.groupBy("a", "b", "band", "is_top").applyInArrow(
                count_parent_band, schema
            )
        )
    return reduce(DataFrame.union, levels).drop("line", "totals")


def _stripe_counts(
    vectors: DataFrame,
    bins: Sequence[Bins],
    pairs: Sequence[tuple[int, int]],
    stripe_rows: int,
    sizing: SizingConfig,
) -> DataFrame:
    """Count the row pairs that the grids cannot resolve for the given position pairs.

    A lane is a position plus as many of its partners as fit in task memory for one stripe. Rows that share a bin in
    both positions are counted only in the lower position's stripe, so lower partners are shuffled as bin codes.
    """
    code_type = np.min_scalar_type(
        -1 - max(len(position_bins.lows) for position_bins in bins)
    )
    partners = [[] for _ in bins]
    for a, b in pairs:
        partners[a].append(b)
        partners[b].append(a)
    max_partners = max(1, sizing.task_elements // stripe_rows)
    mixed_positions = [
        position for position in range(len(bins)) if bins[position].mixed.any()
    ]
    lanes = [
        [position, *group]
        for position in mixed_positions
        for group in batched(partners[position], max_partners)
    ]

    def split_lane(lane: int) -> tuple[list[int], list[int]]:
        position, *others = lanes[lane]
        return [other for other in others if other < position], [
            position,
            *(other for other in others if other > position),
        ]

    def split_into_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, max(1, sizing.task_elements // 8 // len(bins))):
            values = to_matrix(chunk["features"], len(bins))
            binned = np.column_stack(
                [
                    position_bins.of(column)
                    for position_bins, column in zip(bins, values.T)
                ]
            ).astype(code_type)
            for lane, (position, *_) in enumerate(lanes):
                codes, (lower, higher) = binned[:, position], split_lane(lane)
                rows = np.flatnonzero((codes >= 0) & bins[position].mixed[codes])
                rows = rows[np.argsort(codes[rows])]
                payload = {
                    "codes": binned[np.ix_(rows, lower)],
                    "values": values[np.ix_(rows, higher)],
                }
                records = [
                    {"lane": lane, "bin": code}
                    | {name: matrix[run].tobytes() for name, matrix in payload.items()}
                    for code, run in find_runs(codes[rows])
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    def count_stripe_pairs(key: tuple[pa.Scalar, ...], stripe: pa.Table) -> pa.Table:
        lower, (position, *higher) = split_lane(key[0].as_py())
        values = np.concatenate(
            [from_bytes(buffer) for buffer in stripe["values"]]
        ).reshape(-1, 1 + len(higher))
        codes = np.concatenate(
            [from_bytes(buffer, code_type) for buffer in stripe["codes"]]
        ).reshape(len(values), -1)
        columns = [*np.where(codes < 0, np.nan, codes).T, *values[:, 1:].T]
        ranks = pd.factorize(values[:, 0], sort=True)[0]
        records = []
        for other, column in zip([*lower, *higher], columns, strict=True):
            is_valid = np.isfinite(column)
            x = ranks[is_valid]
            y = pd.factorize(column[is_valid], sort=True)[0]
            untied_counts = {
                "apart_a" if position < other else "apart_b": pairs_across(
                    np.bincount(x)
                )
            }
            records.append(
                _make_counts_row(
                    *sorted((position, other)),
                    balance=net_concordance_from_ranks(x, y),
                    **untied_counts,
                )
            )
        return pa.Table.from_pylist(records)

    stripes = vectors.mapInArrow(
        split_into_stripes, "lane long, bin long, codes binary, values binary"
    )
    return stripes.groupBy("lane", "bin").applyInArrow(
        count_stripe_pairs, _COUNTS_SCHEMA
    )


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _compute_tau() -> Column:
    return F.try_divide("balance", F.sqrt(F.col("apart_a") * F.col("apart_b")))


def _may_exceed_tolerance(tolerance: float) -> Column:
    """Check whether row pairs in mixed bins could change the grid's tau estimate by more than ``tolerance``."""
    min_denominator = F.sqrt(F.col("apart_a") * F.col("apart_b"))
    max_denominator = F.sqrt(
        (F.col("apart_a") + F.col("mixed_a")) * (F.col("apart_b") + F.col("mixed_b"))
    )
    n_unresolved = F.col("mixed_a") + F.col("mixed_b") - F.col("twice")
    error_bound = n_unresolved / min_denominator + F.abs(_compute_tau()) * (
        1 - min_denominator / max_denominator
    )
    return F.when(min_denominator > 0, error_bound > tolerance).otherwise(
        max_denominator > 0
    )


def kendall(
    vectors: DataFrame,
    width: int,
    tolerance: float = 0.0,
    sizing: SizingConfig = SizingConfig(),
    levels: Mapping[int, Sequence[float]] | None = None,
) -> DataFrame:
    """Compute tau-b for every position pair, exactly or within ``tolerance``, in the layout used by ``correlation``.

    ``vectors`` is scanned several times, so it should be materialized or cheap to recompute. ``levels`` may list all
    distinct values of low-cardinality positions. Each value then gets its own bin, and if every position is listed,
    a single scan is enough.
    """
    require_width(width, MAX_WIDTH)
    sizing = sizing._replace(most_bins=min(sizing.most_bins, sizing.edges // width))
    if tolerance > 0:
        # With k equal-frequency bins per position, the error bound is at most about 3 / k.
        target_bins = min(math.ceil(3 / tolerance), sizing.most_bins)
        sizing = sizing._replace(least_bins=target_bins, most_bins=target_bins)
    vectors = vectors.select("features")

    def choose_bin_count(n_values: int) -> float:
        return min(max(n_values / sizing.bin_rows, sizing.least_bins), sizing.most_bins)

    bins_by_position = {
        position: Bins.of_levels(values) for position, values in (levels or {}).items()
    }
    bins_by_position |= compute_quantile_bins(
        vectors,
        width,
        [position for position in range(width) if position not in bins_by_position],
        choose_bin_count,
    )
    bins = [bins_by_position[position] for position in range(width)]
    counts = materialize(_add_up(_count_grid_pairs(vectors, bins, sizing)))
    # Safe to collect: at most one row per position pair.
    pairs_to_refine = sorted(
        counts.where(_may_exceed_tolerance(tolerance)).select("a", "b").collect()
    )
    if pairs_to_refine:
        stripe_rows = 2 * math.ceil(
            max(sizing.bin_rows, vectors.count() / sizing.most_bins)
        )
        counts = _add_up(
            counts.unionByName(
                _stripe_counts(vectors, bins, pairs_to_refine, stripe_rows, sizing)
            )
        )
    return fill_missing_pairs(
        counts.select("a", "b", F.col("n").cast("long"), _compute_tau().alias("corr")),
        width,
    )
