"""Compute second moments for all pairs of vector positions, one Gram matrix tile at a time.

Narrow vectors fit in one tile and are aggregated per partition without a shuffle. Wider vectors are split into column
blocks, and each pair of blocks is shuffled to its tile's partitions, so task memory is independent of vector width.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import rebatch, find_runs, to_matrix

TILE_COLUMNS = 500

# Number of vector elements a task aggregates per chunk.
CHUNK_ELEMENTS = 4_000_000

_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, aa double, bb double, ab double"


class _Moments(NamedTuple):
    """Count, means and centred sums of products for every pair of columns from two blocks."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    aa: np.ndarray
    bb: np.ndarray
    ab: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, a: slice, b: slice) -> "_Moments":
        """Compute the moments with six matrix products. Each pair uses only the rows where both values are finite."""
        is_finite = np.isfinite(values)
        origin = np.where(
            is_finite.any(axis=0),
            values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
            0,
        )
        shifted = np.subtract(
            values, origin, out=np.zeros(values.shape), where=is_finite
        )
        (x, has_x), (y, has_y) = (
            (shifted[:, block], is_finite[:, block].astype(float)) for block in (a, b)
        )
        n = has_x.T @ has_y
        sum_x = x.T @ has_y
        sum_y = has_x.T @ y
        xx = (x**2).T @ has_y
        yy = has_x.T @ y**2
        xy = x.T @ y
        mean_x = sum_x / n.clip(1)
        mean_y = sum_y / n.clip(1)
        centred = xx - sum_x * mean_x, yy - sum_y * mean_y, xy - sum_x * mean_y
        moments = cls(
            n.astype(np.int64), origin[a, None] + mean_x, origin[b] + mean_y, *centred
        )

        # Recompute from the raw rows after catastrophic cancellation, e.g. if a column is constant only within this pair.
        for pair in zip(
            *np.nonzero((moments.aa < 1e-5 * xx) | (moments.bb < 1e-5 * yy))
        ):
            columns = [a.start + pair[0], b.start + pair[1]]
            rows = values[:, columns][is_finite[:, columns].all(axis=1)]
            moments.mean_a[pair], moments.mean_b[pair] = means = rows[0] + (
                rows - rows[0]
            ).mean(axis=0)
            (moments.aa[pair], moments.ab[pair]), (_, moments.bb[pair]) = (
                rows - means
            ).T @ (rows - means)
        return moments

    def merged(self, other: "_Moments") -> "_Moments":
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        other_weight = other.n / n.clip(1)
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        cross_weight = self.n * other_weight
        return _Moments(
            n,
            np.where(self.n, self.mean_a + other_weight * delta_a, other.mean_a),
            np.where(self.n, self.mean_b + other_weight * delta_b, other.mean_b),
            self.aa + other.aa + cross_weight * delta_a * delta_a,
            self.bb + other.bb + cross_weight * delta_b * delta_b,
            self.ab + other.ab + cross_weight * delta_a * delta_b,
        )


def _summarise_tiles(
    width: int, side: int, elements: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield moments for each run of rows with the same ``tile``. ``features`` holds the tile's one or two blocks."""
    tile_batches = (
        (tile, batch[run])
        for batch in batches
        for tile, run in find_runs(batch["tile"].to_numpy())
    )
    for tile, group in groupby(tile_batches, key=lambda item: item[0]):
        start_a, start_b = (
            side * block for block in divmod(tile, math.ceil(width / side))
        )
        a, offset_b = slice(0, min(side, width - start_a)), side * (start_a != start_b)
        b = slice(offset_b, offset_b + min(side, width - start_b))
        chunks = rebatch((batch for _, batch in group), max(elements // b.stop, 1))
        moments = reduce(
            _Moments.merged,
            (
                _Moments.of(to_matrix(chunk["features"], b.stop), a, b)
                for chunk in chunks
            ),
        )
        pairs = np.nonzero(np.triu(moments.n, start_a - start_b + 1))
        columns = [
            start_a + pairs[0],
            start_b + pairs[1],
            *(values[pairs] for values in moments),
        ]
        yield pa.record_batch(columns, ["a", "b", *moments._fields])


def _partition_by_tile(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Explode each vector to one row per tile and repartition, salting to spread each tile across its partitions."""
    a = F.col("a")
    b = F.col("b")
    last_block = F.lit(n_blocks - 1)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    n_salts = math.ceil(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_tiles
    )
    # Include the source partition ID in the salt so that duplicate vectors are spread out too.
    salted = vectors.select(
        "features",
        F.pmod(F.hash("features", F.spark_partition_id()), F.lit(n_salts)).alias(
            "salt"
        ),
    )
    exploded = salted.withColumn("a", F.explode(F.sequence(F.lit(0), last_block)))
    block_a, block_b = (
        F.slice("features", block * TILE_COLUMNS + 1, TILE_COLUMNS) for block in (a, b)
    )
    tiled = exploded.withColumn("b", F.explode(F.sequence(a, last_block))).select(
        (a * n_blocks + b).alias("tile"),
        (F.shiftright(b * (b + 1), 1) + a + n_tiles * F.col("salt")).alias("partition"),
        F.when(a == b, block_a).otherwise(F.concat(block_a, block_b)).alias("features"),
    )
    return tiled.repartitionById(n_tiles * n_salts, "partition")


def compute_pair_moments(vectors: DataFrame, width: int) -> DataFrame:
    """Compute partial moments of ``features``: a few rows for each pair of positions ``a`` < ``b`` that has values."""
    n_blocks = math.ceil(width / TILE_COLUMNS)
    tiled = (
        _partition_by_tile(vectors, n_blocks)
        if n_blocks > 1
        else vectors.withColumn("tile", F.lit(0))
    )
    summarise = partial(_summarise_tiles, width, TILE_COLUMNS, CHUNK_ELEMENTS)
    return tiled.select("tile", "features").mapInArrow(summarise, _SCHEMA)
