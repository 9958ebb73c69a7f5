"""Serialization of networks and their input preprocessing to and from tables.

A weights table has a row per ``layer``, ``unit`` and ``input``, where input -1 is the bias. An inputs table
has a row per input: its source ``feature``, the ``level`` it encodes, its ``fill`` value, ``mean`` and ``std``.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.encoding import MAX_LEVELS, Input
from casesift.operators.frames import collect_bounded, create_local_df
from casesift.operators.scaling import Scaler
from casesift.operators.scoring import Model
from casesift.sources.tables import read_table, write_table
from casesift.training.network import Network, Shape

MAX_WEIGHTS = 2_000_000

_INPUTS_SCHEMA = "input_name string, input int, feature string, level double, fill double, mean double, std double"


def _build_network(name: str, weights: Mapping[tuple[int, int, int], float]) -> Network:
    layer_sizes = defaultdict(int)
    for layer, unit, input_index in weights:
        layer_sizes[layer] = max(layer_sizes[layer], unit + 1)
        layer_sizes[layer - 1] = max(layer_sizes[layer - 1], input_index + 1)
    shape = Shape(
        layer_sizes[0],
        tuple(layer_sizes[layer] for layer in range(1, max(layer_sizes))),
    )
    if weights.keys() != set(shape.coordinates()):
        raise ValueError(
            f"Network {name} is not fully connected, or doesn't end in one unit"
        )
    return Network(shape, np.array([weights[coords] for coords in shape.coordinates()]))


def read_networks(weights_df: DataFrame) -> dict[str, Network]:
    """Return the networks in a weights table, keyed by ``model`` name."""
    rows = collect_bounded(
        weights_df.select("model", "layer", "unit", "input", "value"),
        MAX_WEIGHTS,
        "weights",
    )
    weights_by_model = defaultdict(dict)
    for model, *coords, value in rows:
        weights_by_model[model][tuple(coords)] = value
    return {
        name: _build_network(name, weights_by_model[name])
        for name in sorted(weights_by_model)
    }


def read_network(weights_df: DataFrame, name: str) -> Network:
    networks = read_networks(weights_df.where(F.col("model") == name))
    if not networks:
        raise ValueError(f"There is no network named {name}")
    return networks[name]


def networks_to_dataframe(
    spark: SparkSession, networks: Mapping[str, Network]
) -> DataFrame:
    rows = [
        (name, *row) for name, network in networks.items() for row in network.rows()
    ]
    return create_local_df(
        spark, rows, "model string, layer int, unit int, input int, value double"
    )


def read_model(network: Network, inputs_df: DataFrame) -> Model:
    """Build a model from a network and its inputs table, which must match the first layer's inputs exactly."""
    rows = sorted(
        collect_bounded(inputs_df, 2 * MAX_LEVELS, "model inputs"),
        key=lambda row: row.input,
    )
    if [row.input for row in rows] != list(range(network.shape.width)):
        raise ValueError(
            f"The network takes inputs 0 to {network.shape.width - 1}, unlike the {len(rows)} saved ones"
        )
    return Model(
        network,
        inputs=[Input(row.feature, row.level) for row in rows],
        modes={row.feature: row.fill for row in rows},
        scaler=Scaler(
            np.array([row.mean for row in rows]), np.array([row.std for row in rows])
        ),
    )


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Write the ``weights`` and ``inputs`` tables, from which ``load_model`` restores the model to score new cases.

    Every row of ``weights`` also stores the hidden units' ``activation`` and the decision ``threshold``.
    """
    rows = [
        (
            model_input.name,
            index,
            *model_input,
            model.modes[model_input.feature],
            mean,
            std,
        )
        for index, (model_input, mean, std) in enumerate(
            zip(model.inputs, *model.scaler, strict=True)
        )
    ]
    write_table(create_local_df(spark, rows, _INPUTS_SCHEMA), f"{model_dir}/inputs")
    shape = model.network.shape
    metadata_cols = {
        "activation": F.lit(shape.activation),
        "threshold": F.lit(float(model.threshold)),
    }
    write_table(
        networks_to_dataframe(spark, {shape.arch: model.network}).withColumns(
            metadata_cols
        ),
        f"{model_dir}/weights",
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    weights_df = read_table(spark, f"{model_dir}/weights")
    ((shape, weights),), metadata = (
        read_networks(weights_df).values(),
        weights_df.first(),
    )
    network = Network(shape.with_activation(metadata.activation), weights)
    return read_model(network, read_table(spark, f"{model_dir}/inputs"))._replace(
        threshold=metadata.threshold
    )
