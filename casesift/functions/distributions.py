"""Tail probabilities of test statistics.

Spark SQL has neither the error function nor the gamma function, so these use a vectorised UDF.
The UDF processes one row per test, not one per case.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Smaller probabilities are close to double underflow and are reported as 0.
MIN_P_VALUE = 1e-300

# Maximum number of series terms held in memory at once.
_MAX_TERMS_PER_CHUNK = 1_000_000


def _apply_elementwise(
    func: Callable[[float], float], values: np.ndarray
) -> np.ndarray:
    return np.fromiter(map(func, values.tolist()), float, len(values))


def _chi_square_sf_for_dof(half_stats: np.ndarray, dof: int) -> np.ndarray:
    """Evaluate the chi-square survival function for integer ``dof``, given the statistics divided by two.

    Uses the finite series in Abramowitz and Stegun 26.4.4 and 26.4.5. Every term is positive, so tiny probabilities
    keep their relative precision. The terms peak where their power equals ``half_stats`` and are negligible more than
    ``radius`` from the peak, so a long series either needs only its last terms or sums to 1.
    """
    n_terms = dof // 2
    radius = 40 * math.isqrt(n_terms)
    powers = np.arange(max(n_terms - 2 * radius, 0), n_terms) + dof % 2 / 2
    log_factorials = _apply_elementwise(math.lgamma, powers + 1)
    chunks = np.array_split(
        half_stats[:, None], len(half_stats) * len(powers) // _MAX_TERMS_PER_CHUNK + 1
    )
    p_values = np.concatenate(
        [
            np.exp(powers * np.log(chunk) - chunk - log_factorials).sum(axis=1)
            for chunk in chunks
        ]
    )
    if dof % 2:
        p_values += _apply_elementwise(math.erfc, np.sqrt(half_stats))
    return np.where(half_stats < n_terms - radius, 1.0, p_values)


def _chi_square_sf_batch(statistic: pa.Array, dof: pa.Array) -> pa.Array:
    half_stats = statistic.to_numpy(zero_copy_only=False) / 2
    dofs = dof.fill_null(0).to_numpy()
    p_values = np.ones(len(half_stats))
    for dof_value in np.unique(dofs[dofs > 0]).tolist():
        indices = np.flatnonzero((dofs == dof_value) & (half_stats > 0))
        p_values[indices] = _chi_square_sf_for_dof(half_stats[indices], dof_value)
    return pa.array(
        np.where(p_values < MIN_P_VALUE, 0.0, np.minimum(p_values, 1.0)),
        mask=np.isnan(half_stats),
    )


def chi_square_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    return F.arrow_udf(_chi_square_sf_batch, DoubleType())(statistic, dof)


def two_sided_normal_p_value(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z`` in absolute value."""
    return chi_square_p_value(z * z, F.lit(1))
