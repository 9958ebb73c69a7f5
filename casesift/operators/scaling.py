"""Feature standardization using means and standard deviations fitted on training data."""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.frames import collect_bounded, create_local_df
from casesift.operators.tally import explode_finite_elements

# Added to every standard deviation so that a constant input scales to 0. If a held-out value differs
# from that constant, it scales to the difference times 1e9.
STD_EPSILON = 1e-9

MAX_MOMENTS = 2_000_000


class Scaler(NamedTuple):
    """Per-position mean and sample standard deviation of a feature vector."""

    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Scaler":
        """Fit a scaler on an in-memory matrix. Subtracting the first row keeps constant columns exact."""
        offsets = matrix - matrix[0]
        return cls(matrix[0] + offsets.mean(axis=0), offsets.std(axis=0, ddof=1))

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) / (self.std + STD_EPSILON)


def compute_vector_moments(
    vectors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``std`` of the finite values at each position of ``features``.

    Constant positions are special-cased so that their mean has no floating-point summation error.
    """
    is_constant = F.min("value") == F.max("value")
    return (
        explode_finite_elements(vectors, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.count("*").alias("n"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant & (F.count("*") > 1), 0.0)
            .otherwise(F.stddev_samp("value"))
            .alias("std"),
        )
    )


def fit_scalers(vectors: DataFrame, group_col: str, width: int) -> dict[int, Scaler]:
    """Fit one scaler per value of ``group_col`` (e.g. per fold), skipping groups with fewer than two vectors."""
    rows = collect_bounded(
        compute_vector_moments(vectors, [group_col]).where("n > 1"),
        MAX_MOMENTS,
        "scaling moments",
    )
    scalers = {}
    for group, moments in groupby(sorted(rows), key=lambda row: row[group_col]):
        mean, std = np.array([(row.mean, row.std) for row in moments]).T
        if len(mean) != width:
            raise ValueError(
                f"Only {len(mean)} of the {width} inputs have values to learn a scale from"
            )
        scalers[group] = Scaler(mean, std)
    return scalers


def fit_scaler(vectors: DataFrame, width: int) -> Scaler | None:
    """Fit a single scaler on all vectors, or return None if there are fewer than two."""
    return fit_scalers(vectors.withColumn("_all", F.lit(0)), "_all", width).get(0)


def _standardize_features(mean: Column, std: Column) -> Column:
    return F.transform(
        "features", lambda value, i: (value - mean[i]) / (std[i] + STD_EPSILON)
    )


def standardize(vectors: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardize ``features`` with a fitted scaler, which may have been fitted on other data."""
    return vectors.withColumn(
        "features", _standardize_features(F.lit(scaler.mean), F.lit(scaler.std))
    )


def standardize_by(
    vectors: DataFrame, group_col: str, scalers: Mapping[int, Scaler]
) -> DataFrame:
    """Standardize ``features`` with each group's scaler. Rows whose group has no scaler are dropped."""
    rows = [(group, *scaler) for group, scaler in scalers.items()]
    moments = create_local_df(
        vectors.sparkSession,
        rows,
        f"{group_col} long, _mean array<double>, _std array<double>",
    )
    # Safe to broadcast: ``fit_scalers`` caps the number of moments at MAX_MOMENTS.
    joined = vectors.join(F.broadcast(moments), group_col)
    return joined.withColumn(
        "features", _standardize_features(F.col("_mean"), F.col("_std"))
    ).drop("_mean", "_std")


def create_scalers_df(
    spark: SparkSession, scalers: Mapping[int, Scaler], group_col: str
) -> DataFrame:
    rows = [
        (group, position, mean, std)
        for group, scaler in scalers.items()
        for position, (mean, std) in enumerate(zip(*scaler, strict=True))
    ]
    return create_local_df(
        spark, rows, f"{group_col} long, position int, mean double, std double"
    )
