"""Fully connected networks with one sigmoid output, and their per-block loss, gradient and confusion counts.

Weights are flat vectors. Networks of the same shape are stacked into a matrix with one row per network, so
a task can process all candidates of a search with a few matrix multiplications.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from casesift.functions.activations import DECISION_THRESHOLD, LOG_LOSS_EPSILON

HIDDEN_ACTIVATIONS = ("tanh", "relu")

# Number of activations a task processes at a time, chosen to fit in the CPU cache.
_TILE_VALUES = 60_000


class Shape(NamedTuple):
    """Network architecture: input width, hidden layer sizes and hidden activation function."""

    width: int
    hidden: tuple[int, ...] = ()
    activation: str = "tanh"

    @property
    def sizes(self) -> tuple[int, ...]:
        return (self.width, *self.hidden, 1)

    @property
    def arch(self) -> str:
        return "_".join(map(str, self.sizes[1:]))

    def with_activation(self, activation: str) -> "Shape":
        if activation not in HIDDEN_ACTIVATIONS:
            raise ValueError(
                f"Hidden units can be {' or '.join(HIDDEN_ACTIVATIONS)}, not {activation}"
            )
        return self._replace(activation=activation)

    def coordinates(self) -> list[tuple[int, int, int]]:
        """Return (layer, unit, input) for each weight, in order. Layers are 1-based, and input -1 is the bias."""
        return [
            (layer, unit, input_index)
            for layer, (fan_in, n_units) in enumerate(pairwise(self.sizes), start=1)
            for unit in range(n_units)
            for input_index in range(-1, fan_in)
        ]

    def penalised(self) -> np.ndarray:
        """Return the regularisation mask: True for weights, False for biases."""
        return np.concatenate(
            [
                np.tile(np.arange(fan_in + 1) > 0, n_units)
                for fan_in, n_units in pairwise(self.sizes)
            ]
        )

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the last axis into one matrix view per layer, with a row per unit and the bias in column 0."""
        views, start = [], 0
        for fan_in, n_units in pairwise(self.sizes):
            end = start + n_units * (fan_in + 1)
            views.append(
                weights[..., start:end].reshape(
                    *weights.shape[:-1], n_units, fan_in + 1
                )
            )
            start = end
        return views


class Network(NamedTuple):
    shape: Shape
    weights: np.ndarray

    @classmethod
    def random(cls, shape: Shape, scale: float, seed: int) -> "Network":
        """Create a network with zero biases and normally distributed weights of standard deviation ``scale``."""
        is_weight = shape.penalised()
        return cls(
            shape,
            np.where(
                is_weight,
                np.random.default_rng(seed).normal(0, scale, is_weight.size),
                0.0,
            ),
        )

    @classmethod
    def logistic(cls, coefficients: Sequence[float]) -> "Network":
        """Create a network with no hidden layers from logistic regression coefficients, intercept first."""
        return cls(Shape(len(coefficients) - 1), np.array(coefficients, dtype=float))

    @classmethod
    def blank(cls, width: int) -> "Network":
        """Create a logistic regression model with all-zero coefficients."""
        return cls.logistic(np.zeros(1 + width))

    def with_width(self, width: int) -> "Network":
        """Return a copy that takes ``width`` inputs, truncating or zero-padding the first layer's weights."""
        first_layer, *other_layers = self.shape.layers(self.weights)
        first_layer = np.pad(first_layer, ((0, 0), (0, width)))[:, : 1 + width]
        return Network(
            self.shape._replace(width=width),
            np.concatenate([first_layer, *other_layers], axis=None),
        )

    def with_fixed_inputs(self, values: Mapping[int, float]) -> "Network":
        """Return a copy with the inputs at the given indices fixed to constants, which are folded into the biases."""
        weights = self.weights.copy()
        columns = [1 + position for position in values]
        first_layer = self.shape.layers(weights)[0]
        first_layer[:, 0] += first_layer[:, columns] @ list(values.values())
        first_layer[:, columns] = 0
        return Network(self.shape, weights)

    def rows(self) -> list[tuple[int, int, int, float]]:
        """Return (layer, unit, input, value) for each weight, in order."""
        return [
            (*coords, value)
            for coords, value in zip(
                self.shape.coordinates(), self.weights, strict=True
            )
        ]

    def scores(self, cases: np.ndarray) -> np.ndarray:
        return _outputs(self.shape, self.shape.layers(self.weights[None]), cases)[-1][
            0, 0
        ]


def get_common_input_width(networks: Iterable[Network]) -> int:
    widths = {network.shape.width for network in networks}
    if len(widths) != 1:
        raise ValueError(
            "Give one or more networks that all take the same number of inputs"
        )
    return widths.pop()


def sigmoid_inplace(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to ``logits`` in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(logits, out=logits), out=logits)
    logits += 1
    return np.divide(1, logits, out=logits)


def _outputs(
    shape: Shape, layers: list[np.ndarray], cases: np.ndarray
) -> list[np.ndarray]:
    """Run the forward pass and return each layer's activations, indexed by network, unit and case."""
    outputs = []
    for layer in layers:
        if outputs:
            preactivation = layer[..., 1:] @ outputs[-1]
        else:
            preactivation = (layer[..., 1:].reshape(-1, shape.width) @ cases.T).reshape(
                *layer.shape[:2], len(cases)
            )
        preactivation += layer[..., :1]
        if layer is layers[-1]:
            outputs.append(sigmoid_inplace(preactivation))
        elif shape.activation == "tanh":
            outputs.append(np.tanh(preactivation, out=preactivation))
        else:
            # ``clip`` with both bounds is faster than ``np.maximum``.
            outputs.append(preactivation.clip(0, np.inf, out=preactivation))
    return outputs


def _iter_tiles(
    shape: Shape, stack: np.ndarray, cases: np.ndarray, labels: np.ndarray
) -> Iterator[tuple]:
    """Yield the cases and labels in cache-sized tiles."""
    tile_rows = max(128, _TILE_VALUES // (len(stack) * sum(shape.sizes[1:])))
    for start in range(0, len(cases), tile_rows):
        yield cases[start : start + tile_rows], labels[start : start + tile_rows]


def _likelihood(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the predicted probability of each case's true class."""
    signed_likelihood = 1 - labels - scores
    return np.abs(signed_likelihood, out=signed_likelihood)


def compute_output_errors_inplace(
    scores: np.ndarray, labels: np.ndarray, floored: bool
) -> np.ndarray:
    """Overwrite ``scores`` with the loss gradient with respect to the logits, and return the log-likelihoods."""
    likelihood = _likelihood(scores, labels)
    smoothed = likelihood + LOG_LOSS_EPSILON
    scores -= labels
    if floored:
        scores *= np.divide(likelihood, smoothed, out=likelihood)
    return np.log(smoothed, out=smoothed)


def _backpropagate_error(
    shape: Shape, layer: np.ndarray, error: np.ndarray, activations: np.ndarray
) -> np.ndarray:
    """Backpropagate ``error`` to the previous layer, overwriting its ``activations`` to stay within the CPU cache."""
    if shape.activation == "tanh":
        np.subtract(1, np.square(activations, out=activations), out=activations)
    else:
        np.greater(activations, 0, out=activations)
    if error.shape[1] == 1:
        activations *= error
        activations *= layer[..., 1:].mT
    else:
        activations *= layer[..., 1:].mT @ error
    return activations


def loss_sums(
    shape: Shape, stack: np.ndarray, cases: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each network's summed cross-entropy loss."""
    layers = shape.layers(stack)
    sums = np.zeros(len(stack))
    for tile, targets in _iter_tiles(shape, stack, cases, labels):
        sums -= np.log(
            _likelihood(_outputs(shape, layers, tile)[-1], targets) + LOG_LOSS_EPSILON
        ).sum(axis=(1, 2))
    return sums


def gradient_sums(
    shape: Shape,
    stack: np.ndarray,
    cases: np.ndarray,
    labels: np.ndarray,
    floored: bool = True,
) -> np.ndarray:
    """Return one row per network: its summed cross-entropy loss, followed by the gradient of that sum.

    The epsilon floor in the loss also flattens the gradient for confidently wrong predictions. With
    ``floored=False`` the output error is simply score minus label, as in standard logistic regression.
    """
    layers = shape.layers(stack)
    sums = np.zeros((len(stack), 1 + stack.shape[1]))
    grads = shape.layers(sums[:, 1:])
    for tile, targets in _iter_tiles(shape, stack, cases, labels):
        *hidden, error = _outputs(shape, layers, tile)
        sums[:, 0] -= compute_output_errors_inplace(error, targets, floored).sum(
            axis=(1, 2)
        )
        for layer, grad, activations in zip(layers[:0:-1], grads[:0:-1], hidden[::-1]):
            grad[..., 0] += error.sum(axis=2)
            grad[..., 1:] += error @ activations.mT
            error = _backpropagate_error(shape, layer, error, activations)
        grads[0][..., 0] += error.sum(axis=2)
        grads[0][..., 1:] += (error.reshape(-1, len(tile)) @ tile).reshape(
            len(stack), -1, shape.width
        )
    return sums


def confusion_sums(
    shape: Shape, stack: np.ndarray, cases: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return one row of counts per network: true negatives, false positives, false negatives and true positives."""
    layers = shape.layers(stack)
    sums = np.zeros((len(stack), 4))
    for tile, targets in _iter_tiles(shape, stack, cases, labels):
        cell_index = 2 * targets + (
            _outputs(shape, layers, tile)[-1] > DECISION_THRESHOLD
        )
        sums += (cell_index == np.arange(4)[:, None]).sum(axis=2)
    return sums
