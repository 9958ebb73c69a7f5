"""Full-batch gradients as DataFrames. Each needs only one scan, so the cases are neither shuffled nor cached."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import to_features_and_labels
from casesift.operators.frames import create_local_df
from casesift.training.blocks import Statistic
from casesift.training.network import (
    Network,
    get_common_input_width,
    gradient_sums,
    loss_sums,
)

# Perturbing every weight needs 2 * num_weights**2 values in each task.
MAX_GRADIENT_CHECK_WEIGHTS = 2_000


def _means_by_weight(
    cases_df: DataFrame, networks: Mapping[str, Network], **statistics: Statistic
) -> DataFrame:
    """Return one row per network weight, with the case count ``m`` and the mean of each statistic.

    Each statistic must return one sum per weight, concatenated in network order.
    """
    width = get_common_input_width(networks.values())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, dict.fromkeys(statistics, 0.0)
        for batch in batches:
            features, labels = to_features_and_labels(batch, width)
            count += len(labels)
            sums = {
                name: sums[name] + statistic(features, labels)
                for name, statistic in statistics.items()
            }
        if count:
            indices = np.arange(
                sum(len(network.weights) for network in networks.values())
            )
            yield pa.record_batch(
                {"slot": indices, "m": np.full(len(indices), count), **sums}
            )

    schema = "slot long, m long, " + ", ".join(f"{name} double" for name in statistics)
    means_df = (
        cases_df.select("features", "label")
        .mapInArrow(sum_partition, schema)
        .groupBy("slot")
        .agg(
            F.sum("m").alias("m"),
            *[(F.sum(name) / F.sum("m")).alias(name) for name in statistics],
        )
    )
    weight_rows = [
        (name, *row) for name, network in networks.items() for row in network.rows()
    ]
    weights_df = create_local_df(
        cases_df.sparkSession,
        [(idx, *row) for idx, row in enumerate(weight_rows)],
        "slot long, model string, layer int, unit int, input int, value double",
    )
    return weights_df.join(means_df, "slot")


def _add_l2_gradient(col_name: str, reg: float) -> Column:
    return (
        F.col(col_name)
        + F.when(F.col("input") >= 0, reg / F.col("m") * F.col("value")).otherwise(0)
    ).alias(col_name)


def _loss_gradient(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return gradient_sums(network.shape, network.weights[None], features, labels)[0, 1:]


def compute_gradients(
    cases_df: DataFrame, networks: Mapping[str, Network], reg: float
) -> DataFrame:
    """Compute the ``gradient`` of each named network's regularised cost, with one row per weight and bias."""

    def analytic_gradient(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [_loss_gradient(network, features, labels) for network in networks.values()]
        )

    means_df = _means_by_weight(cases_df, networks, gradient=analytic_gradient)
    return means_df.select(
        "model", "layer", "unit", "input", _add_l2_gradient("gradient", reg)
    )


def check_gradient(
    cases_df: DataFrame, network: Network, reg: float, epsilon: float = 1e-5
) -> DataFrame:
    """Return a network's analytic ``gradient`` alongside its central finite-difference estimate, ``measured``."""
    num_weights = len(network.weights)
    if num_weights > MAX_GRADIENT_CHECK_WEIGHTS:
        raise ValueError(
            f"Slopes can be measured for up to {MAX_GRADIENT_CHECK_WEIGHTS} weights, not {num_weights}"
        )

    def analytic_gradient(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _loss_gradient(network, features, labels)

    def numerical_gradient(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        loss_plus = loss_sums(
            network.shape,
            network.weights + epsilon * np.eye(num_weights),
            features,
            labels,
        )
        loss_minus = loss_sums(
            network.shape,
            network.weights - epsilon * np.eye(num_weights),
            features,
            labels,
        )
        return (loss_plus - loss_minus) / (2 * epsilon)

    means_df = _means_by_weight(
        cases_df,
        {network.shape.arch: network},
        gradient=analytic_gradient,
        measured=numerical_gradient,
    )
    return means_df.select(
        "layer",
        "unit",
        "input",
        _add_l2_gradient("gradient", reg),
        _add_l2_gradient("measured", reg),
    )
