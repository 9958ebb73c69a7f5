"""Column expressions for the lower convex hull of (rank, p-value) points and its tangent slopes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from casesift.functions.matrices import from_bytes


def _hull_vertices(first_rank: int, values: list[float]) -> np.ndarray:
    """Return one (rank, value) row per vertex of the lower hull, using Andrew's monotone chain algorithm."""
    chain = []
    for rank, value in enumerate(values, start=first_rank):
        while len(chain) > 1:
            (rank0, value0), (rank1, value1) = chain[-2:]
            if (value1 - value0) * (rank - rank1) < (value - value1) * (rank1 - rank0):
                break
            chain.pop()
        chain.append((rank, value))
    return np.array(chain, float)


def _tangent_slopes(vertices: np.ndarray, feet: np.ndarray) -> np.ndarray:
    """Return the slope of the tangent to the hull from each x-intercept in ``feet``.

    The tangent point advances to the next vertex once the intercept passes that of the edge joining the two vertices.
    """
    ranks, values = vertices.T
    rises = np.diff(values)
    runs = np.divide(
        values[:-1], rises, out=np.full(len(rises), np.inf), where=rises > 0
    ) * np.diff(ranks)
    tangent_idx = np.searchsorted(
        np.maximum.accumulate(ranks[:-1] - runs), feet, side="right"
    )
    distances = ranks[tangent_idx] - feet
    return np.divide(
        values[tangent_idx],
        distances,
        out=np.full(len(feet), np.inf),
        where=distances > 0,
    )


@F.arrow_udf(BinaryType())
def lower_hull(first_ranks: pa.Array, ascending: pa.Array) -> pa.Array:
    """Return the serialised lower hull of each ascending array, with ranks starting at the row's first rank."""
    hulls = map(
        _hull_vertices,
        first_ranks.to_pylist(),
        (row.values.to_numpy().tolist() for row in ascending),
    )
    return pa.array([hull.tobytes() for hull in hulls], pa.binary())


@F.arrow_udf(ArrayType(DoubleType()))
def least_slopes(hulls: pa.Array, feet: pa.Array) -> pa.Array:
    """For each x-intercept in ``feet``, return the minimum value / (rank - intercept) over the points to its right.

    The result is infinity if there are no such points.
    """
    vertex_arrays = (from_bytes(hull).reshape(-1, 2) for hull in hulls)
    slopes = [
        _tangent_slopes(hull, intercepts.values.to_numpy())
        for hull, intercepts in zip(vertex_arrays, feet)
    ]
    return pa.array(slopes, pa.list_(pa.float64()))
