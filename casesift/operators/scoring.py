"""Applying trained networks to tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from casesift.functions.activations import ACTIVATIONS, DECISION_THRESHOLD, predicted
from casesift.functions.columns import sql_double
from casesift.functions.matrices import to_matrix, to_vectors
from casesift.operators.encoding import Input, build_input_vector
from casesift.operators.imputation import Modes, impute_missing
from casesift.operators.scaling import Scaler
from casesift.training.network import Network, get_common_input_width


class Model(NamedTuple):
    """A network with all that it takes to score and classify a case that has been parsed and nothing more."""

    network: Network
    inputs: Sequence[Input]
    modes: Modes
    scaler: Scaler
    threshold: float = DECISION_THRESHOLD

    def without(self, feature: str) -> Network:
        """The network as it behaves when a feature is missing, so that all its inputs take their saved fill."""
        fill = self.modes.get(feature)
        own = {
            position: source
            for position, source in enumerate(self.inputs)
            if source.feature == feature
        }
        filled = np.zeros(len(self.inputs))
        filled[list(own)] = [
            fill if source.level is None else fill == source.level
            for source in own.values()
        ]
        scaled = self.scaler.apply(filled)
        return self.network.with_fixed_inputs(
            {position: scaled[position] for position in own}
        )


def compute_scores(
    networks: Sequence[Network],
    scaler: Scaler | None = None,
    vector: Column | str = "features",
) -> Column:
    """An array with each network's score of a vector. The vectors cross to Python once for all networks."""
    width = get_common_input_width(networks)

    @F.arrow_udf(ArrayType(DoubleType()))
    def network_scores(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, width)
        matrix = scaler.apply(matrix) if scaler else matrix
        return to_vectors(
            np.column_stack([network.scores(matrix) for network in networks])
        )

    return network_scores(vector)


def with_prediction(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    return scored.withColumn("predicted", predicted(F.col("score"), threshold))


def score_vectors(
    vectors: DataFrame, network: Network, scaler: Scaler | None = None
) -> DataFrame:
    """Add the network's ``score`` of ``features``, after scaling them if a scaler is given."""
    return vectors.withColumn("score", compute_scores([network], scaler)[0])


def score_with_networks(
    vectors: DataFrame,
    networks: Mapping[str, Network],
    keep: Sequence[str],
    scaler: Scaler | None = None,
) -> DataFrame:
    """One row per vector and named network: the ``keep`` columns, ``model`` and ``score``."""
    by_name = F.map_from_arrays(
        F.lit(list(networks)), compute_scores(list(networks.values()), scaler)
    )
    return vectors.select(*keep, F.explode(by_name).alias("model", "score"))


def score_cases(cases: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, ``score`` and ``predicted`` of parsed cases. Learns nothing, so it works on streams."""
    score = compute_scores(
        [model.network], model.scaler, build_input_vector(model.inputs)
    )[0]
    return with_prediction(
        impute_missing(cases, model.modes).select(*keep, score.alias("score")),
        model.threshold,
    )


def compute_unit_states(
    vectors: DataFrame, network: Network, keep: Sequence[str]
) -> DataFrame:
    """One row per vector, ``layer`` and ``unit``: its signal ``z``, ``activation`` and ``derivative``.

    Each layer is one projection of native expressions, which suits networks small enough to inspect.
    """
    sources, states = [f"features[{at}]" for at in range(network.shape.width)], []
    layers = network.shape.layers(network.weights)
    for layer, units in enumerate(layers, start=1):
        activate, slope = ACTIVATIONS[
            network.shape.activation if layer < len(layers) else "sigmoid"
        ]
        signals = {}
        for unit, (bias, *weights) in enumerate(units):
            terms = [
                f"{sql_double(weight)} * {source}"
                for weight, source in zip(weights, sources, strict=True)
            ]
            signals[f"_z_{layer}_{unit}"] = F.expr(
                " + ".join([sql_double(bias), *terms])
            )
        sources = [f"_a_{layer}_{unit}" for unit in range(len(units))]
        vectors = vectors.withColumns(signals).withColumns(
            {a: activate(F.col(z)) for a, z in zip(sources, signals)}
        )
        states += [
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(unit).alias("unit"),
                F.col(z).alias("z"),
                F.col(a).alias("activation"),
                slope(F.col(a)).alias("derivative"),
            )
            for unit, (z, a) in enumerate(zip(signals, sources))
        ]
    return vectors.select(*keep, F.inline(F.array(*states)))
