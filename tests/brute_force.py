"""Single-machine reference implementations of the distributed computations, written for clarity."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from casesift.plans.inputs_sql import PANELS
from casesift.plans.preparation_sql import CLEANED_CASES, ENCODED_CASES
from tests.comparing import run_sql

Layers = list[np.ndarray]


def make_vector_df(
    spark: SparkSession, vectors, labels=None, partitions: int = 3
) -> DataFrame:
    labels = np.zeros(len(vectors)) if labels is None else labels
    rows = [
        (case_id, int(label), [float(x) for x in vector])
        for case_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    return spark.createDataFrame(
        rows, "case_id long, label int, features array<double>"
    ).repartition(partitions)


def make_noisy_classification(
    n_rows: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n_rows, n_features))
    return vectors, (
        vectors[:, 0] - vectors[:, 1] + rng.logistic(size=n_rows) > 0
    ).astype(int)


def kendall_rows(vectors: np.ndarray) -> list[tuple]:
    """Return (a, b, n, Kendall's tau-b) for each pair of columns by comparing all pairs of rows."""
    is_finite = np.isfinite(vectors)
    values = np.where(is_finite, vectors, np.nan)
    n_features = values.shape[1]
    net_concordant, untied_pairs = np.zeros((n_features, n_features)), np.zeros(
        (n_features, n_features)
    )
    for i in range(len(values)):
        signs = np.sign(values[i + 1 :] - values[i])
        is_valid = ~np.isnan(signs)
        signs = np.nan_to_num(signs)
        net_concordant += signs.T @ signs
        untied_pairs += np.abs(signs).T @ is_valid
    return [
        (
            a,
            b,
            int((is_finite[:, a] & is_finite[:, b]).sum()),
            net_concordant[a, b] / denominator if denominator else None,
        )
        for a, b in combinations(range(n_features), 2)
        for denominator in [math.sqrt(untied_pairs[a, b] * untied_pairs[b, a])]
    ]


def standardize(x_train: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    is_constant = (x_train == x_train[0]).all(axis=0)
    mean = np.where(is_constant, x_train[0], x_train.mean(axis=0))
    std = np.where(is_constant, 0, x_train.std(axis=0, ddof=1))
    return (vectors - mean) / (std + 1e-9)


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def layer_inputs(
    layers: Layers, vectors: np.ndarray, activation: str
) -> list[np.ndarray]:
    inputs = [_add_bias_column(vectors)]
    for layer in layers[:-1]:
        z = inputs[-1] @ layer.T
        inputs.append(
            _add_bias_column(np.tanh(z) if activation == "tanh" else z.clip(0))
        )
    return inputs


def scores(layers: Layers, vectors: np.ndarray, activation: str = "tanh") -> np.ndarray:
    z = layer_inputs(layers, vectors, activation)[-1] @ layers[-1][0]
    return 1 / (1 + np.exp(-z.clip(-700)))


def mean_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities) + 1e-20).mean()
    )


def cost(
    layers: Layers, vectors, labels, reg: float = 0, activation: str = "tanh"
) -> float:
    l2_penalty = sum((layer[:, 1:] ** 2).sum() for layer in layers)
    return mean_loss(
        scores(layers, vectors, activation), labels
    ) + reg * l2_penalty / 2 / len(labels)


def gradient(
    layers: Layers, vectors, labels, reg: float = 0, activation: str = "tanh"
) -> Layers:
    delta = (scores(layers, vectors, activation) - labels)[:, None]
    grads = []
    for layer, inputs in zip(
        reversed(layers), reversed(layer_inputs(layers, vectors, activation))
    ):
        grads.insert(
            0,
            (delta.T @ inputs + reg * layer * (np.arange(layer.shape[1]) > 0))
            / len(labels),
        )
        delta = (
            delta @ layer * (1 - inputs**2 if activation == "tanh" else inputs > 0)
        )[:, 1:]
    return grads


def train(
    layers: Layers,
    vectors,
    labels,
    alpha: float,
    steps: int,
    reg: float = 0,
    activation: str = "tanh",
):
    """Run gradient descent and return the trained layers and the cost history, starting with the initial cost."""
    costs = [cost(layers, vectors, labels, reg, activation)]
    for _ in range(steps):
        layers = [
            layer - alpha * grad
            for layer, grad in zip(
                layers, gradient(layers, vectors, labels, reg, activation)
            )
        ]
        costs.append(cost(layers, vectors, labels, reg, activation))
    return layers, costs


def fit_logistic_irls(vectors: np.ndarray, labels: np.ndarray) -> Layers:
    """Fit a logistic regression by iteratively reweighted least squares."""
    design = _add_bias_column(vectors)
    coefficients = np.zeros(vectors.shape[1] + 1)
    for _ in range(20):
        fitted = scores([coefficients[None]], vectors)
        sqrt_weights = np.sqrt(fitted * (1 - fitted) + 1e-12)
        coefficients += np.linalg.lstsq(
            design * sqrt_weights[:, None], (labels - fitted) / sqrt_weights, rcond=1e-7
        )[0]
    return [coefficients[None]]


def metrics(probabilities: np.ndarray, labels: np.ndarray) -> tuple:
    """Return (roc_auc, sens, spec, acc, tn, fp, fn, tp) for predictions thresholded at 0.5."""
    tn, fp, fn, tp = (
        int(((labels == y) & ((probabilities > 0.5) == y_pred)).sum())
        for y in (0, 1)
        for y_pred in (0, 1)
    )
    if not (tp + fn and tn + fp):
        return None, None, None, None, tn, fp, fn, tp
    sens, spec = tp / (tp + fn), tn / (tn + fp)
    return (sens + spec) / 2, sens, spec, (tn + tp) / len(labels), tn, fp, fn, tp


def weight_rows(layers: Layers) -> list[tuple]:
    """Return a (layer, unit, input, value) row for every weight and bias."""
    return [
        (layer_number, unit, input_index - 1, float(value))
        for layer_number, layer in enumerate(layers, start=1)
        for (unit, input_index), value in np.ndenumerate(layer)
    ]


def weights_to_layers(weights: pd.DataFrame) -> Layers:
    by_layer = weights.groupby("layer")
    return [
        rows.pivot(index="unit", columns="input", values="value").to_numpy()
        for _, rows in by_layer
    ]


def load_layers(data_dir: str, kind: str) -> dict[str, Layers]:
    weights = run_sql(
        f"SELECT * FROM net_weights WHERE kind = '{kind}'", data_dir
    ).to_pandas()
    return {model: weights_to_layers(rows) for model, rows in weights.groupby("model")}


class Cases:
    """Labelled feature vectors from the test tables, with each case's fold list membership."""

    def __init__(self, rows: pd.DataFrame, data_dir: str):
        self.rows = rows
        self.ids = rows.case_id.to_numpy()
        self.vectors = np.stack(rows.features)
        self.labels = rows.label.to_numpy()
        self._lists = run_sql(
            "SELECT * FROM fold_lists WHERE fold IS NOT NULL", data_dir
        ).to_pandas()
        self.folds = sorted(set(self._lists.fold))

    def listed(self, fold: int) -> np.ndarray:
        return np.isin(self.ids, self._lists.case_id[self._lists.fold == fold])

    @classmethod
    def panels(cls, data_dir: str) -> "Cases":
        return cls(
            run_sql(f"WITH {PANELS} SELECT * FROM usable", data_dir).to_pandas(),
            data_dir,
        )

    @classmethod
    def exams(cls, data_dir: str) -> "Cases":
        sql = f"SELECT *, disease AS label FROM ({ENCODED_CASES}) JOIN ({CLEANED_CASES}) USING (case_id, disease)"
        return cls(run_sql(sql, data_dir).to_pandas(), data_dir)
