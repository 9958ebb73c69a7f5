"""Batched gradients for many networks of the same shape on a block of cases, which dominate the cost of a search.

Results match ``network.gradient_sums``, at the same precision. Small networks spend their time on elementwise passes
over activations rather than on matrix multiplications, so the biases, the inputs that are constant within a tile and
the output weights are fused into the multiplications. All passes reuse one buffer that stays in the CPU cache.
"""

import math
from itertools import accumulate, pairwise

import numpy as np

from casesift.training.network import (
    Shape,
    gradient_sums,
    compute_output_errors_inplace,
    sigmoid_inplace,
)

# With fewer networks, or fewer total scores (networks x cases), setting up the buffer costs more than it saves.
_MIN_NETWORKS = 4
_MIN_SCORES = 8_000

# Cases per tile, and the maximum number of buffered values per tile for a group of networks.
_TILE_ROWS = 2_048
_BUFFER_VALUES = 150_000

# Number of values per CPU cache line.
_CACHE_LINE_VALUES = 8

# For logits up to this magnitude, the loss's epsilon floor changes a likelihood by at most one part in 10 ** 13.
_SAFE_LOGIT_LIMIT = 16

# Larger weights amplify rounding error enough for the summation order to affect the gradient.
_LARGE_WEIGHT_THRESHOLD = 64


def _empty_aligned(length: int) -> np.ndarray:
    """Allocate an uninitialised array aligned to a cache line, so SIMD instructions don't straddle two lines."""
    padded = np.empty(length + _CACHE_LINE_VALUES)
    return padded[-padded.ctypes.data // padded.itemsize % _CACHE_LINE_VALUES :][
        :length
    ]


def _get_buffer_sizes(shape: Shape) -> list[int]:
    """Return buffer sizes per network and case: each hidden layer plus bias, the output, and backpropagated errors."""
    return [
        *(1 + n_units for n_units in shape.hidden),
        1,
        max(shape.hidden[:-1], default=0),
    ]


def _group_networks(stack: np.ndarray, max_group_size: int) -> np.ndarray:
    """Return a copy of the weights indexed by group, network and weight, padding the last group with repeats.

    The group size minimises total cost, assuming each group's call overhead is about that of one extra network.
    """
    sizes = range(1, max(1, min(len(stack), max_group_size)) + 1)
    size = min(sizes, key=lambda size: math.ceil(len(stack) / size) * (size + 1))
    return np.resize(
        stack.astype(float), (math.ceil(len(stack) / size), size, stack.shape[1])
    )


class _TileBuffer:
    """Reusable buffer for a tile's inputs and a network group's activations, indexed by unit, network and case."""

    def __init__(self, shape: Shape, n_networks: int, n_rows: int):
        offsets = [0, *accumulate(_get_buffer_sizes(shape))]
        # The allocator reuses a single array for the next block, whereas several would be paged in again each time.
        buffer = _empty_aligned(
            (offsets[-1] * n_networks + 1 + shape.width) * n_rows
        ).reshape(-1, n_rows)
        self.rows = n_rows
        self._inputs = buffer[: 1 + shape.width]
        values = buffer[1 + shape.width :].reshape(-1, n_networks, n_rows)
        *layers, output, self._carried = (
            values[start:end] for start, end in pairwise(offsets)
        )
        for layer in (self._inputs, *layers):
            layer[0] = 1
        self._is_tanh = shape.activation == "tanh"
        self._units = [*(layer[1:] for layer in layers), output]
        self._first = self._units[0].reshape(-1, n_rows)
        self._output = output[0]
        # Per-network matrix views of the inputs and pre-activations of each layer after the first.
        self._sources = [layer.swapaxes(0, 1) for layer in layers]
        self._signals = [units.swapaxes(0, 1) for units in self._units[1:]]

    def take_in(self, cases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Load a tile and return the weight indices of the bias and non-constant inputs, and a row of values each."""
        varying_columns = np.flatnonzero((cases.T != cases.T[:, :1]).any(axis=1))
        for row, column in enumerate(varying_columns.tolist(), start=1):
            self._inputs[row] = cases[:, column]
        return (
            np.append(0, 1 + varying_columns),
            self._inputs[: 1 + len(varying_columns)],
        )

    def forward(
        self,
        first_layer: np.ndarray,
        other_layers: list[np.ndarray],
        inputs: np.ndarray,
    ) -> np.ndarray:
        """Run the forward pass and return the output logits, indexed by network and case."""
        np.matmul(first_layer, inputs, out=self._first)
        for units, layer, layer_inputs, preactivations in zip(
            self._units, other_layers, self._sources, self._signals
        ):
            if self._is_tanh:
                np.tanh(units, out=units)
            else:
                units.clip(0, np.inf, out=units)
            np.matmul(layer, layer_inputs, out=preactivations)
        return self._output

    def backward(
        self, back_weights: list[np.ndarray], grads: list[np.ndarray]
    ) -> np.ndarray:
        """Run the backward pass, filling ``grads`` for the layers after the first and returning the first's errors.

        The output logits must already be overwritten with their errors. The last hidden layer's errors and gradients
        omit the output weights, so its entry in ``back_weights`` must include them.
        """
        for depth in reversed(range(len(grads))):
            units = self._units[depth]
            errors = self._signals[depth]
            if depth == len(back_weights):
                np.vecdot(self._sources[depth], errors, out=grads[depth][:, 0])
                upstream_errors = self._output
            else:
                np.matmul(errors, self._sources[depth].mT, out=grads[depth])
                upstream_errors = self._carried[: len(units)]
                np.matmul(
                    back_weights[depth], errors, out=upstream_errors.swapaxes(0, 1)
                )
            if self._is_tanh:
                np.subtract(1.0, np.square(units, out=units), out=units)
            else:
                np.greater(units, 0, out=units)
            units *= upstream_errors
        return self._first


def _compute_errors_and_loss(
    half_logits: np.ndarray,
    signs: np.ndarray,
    is_safe: bool,
    floored: bool,
    with_loss: bool,
) -> np.ndarray:
    """Overwrite ``half_logits`` with twice the output errors, and return each network's summed loss.

    Uses the identity ``2 * sigmoid(z) - 1 == tanh(z / 2)``; ``signs`` are the labels mapped to -1 and 1.
    """
    if not (
        is_safe or max(half_logits.max(), -half_logits.min()) <= _SAFE_LOGIT_LIMIT / 2
    ):
        half_logits *= 2
        losses = -compute_output_errors_inplace(
            sigmoid_inplace(half_logits), (signs + 1) / 2, floored
        ).sum(axis=1)
        half_logits *= 2
        return losses
    np.tanh(half_logits, out=half_logits)
    if not with_loss:
        half_logits -= signs
        return np.full(len(half_logits), np.nan)
    scaled_likelihood = half_logits + signs
    half_logits -= signs
    likelihood = np.multiply(scaled_likelihood, signs / 2, out=scaled_likelihood)
    return -np.log(likelihood, out=likelihood).sum(axis=1)


def stack_gradient_sums(
    shape: Shape,
    stack: np.ndarray,
    cases: np.ndarray,
    labels: np.ndarray,
    floored: bool = True,
    with_loss: bool = True,
) -> np.ndarray:
    """Compute ``gradient_sums``, optimised for many networks. With ``with_loss=False``, the losses may be NaN."""
    signs = 2.0 * labels - 1
    if (
        len(stack) < _MIN_NETWORKS
        or len(stack) * len(cases) < _MIN_SCORES
        or (abs(signs) != 1).any()
    ):
        return gradient_sums(shape, stack, cases, labels, floored)
    if (is_large := (abs(stack) > _LARGE_WEIGHT_THRESHOLD).any(axis=1)).any():
        sums = np.empty((len(stack), 1 + stack.shape[1]))
        sums[is_large] = [
            gradient_sums(shape, weights[None], cases, labels, floored)[0]
            for weights in stack[is_large]
        ]
        if not is_large.all():
            sums[~is_large] = stack_gradient_sums(
                shape, stack[~is_large], cases, labels, floored, with_loss
            )
        return sums
    groups = _group_networks(
        stack,
        _BUFFER_VALUES // (min(len(cases), _TILE_ROWS) * sum(_get_buffer_sizes(shape))),
    )
    first_layer, *other_layers = layers = shape.layers(groups)
    is_bounded = bool(other_layers) and shape.activation == "tanh"
    is_safe = is_bounded & (abs(layers[-1]).sum(axis=(2, 3)) <= _SAFE_LOGIT_LIMIT).all(
        axis=1
    )
    back_weights = [layer[..., 1:].mT.copy() for layer in other_layers[:-1]]
    output_weights = layers[-1][..., 1:].mT.copy()
    if back_weights:
        back_weights[-1] *= output_weights.mT
    layers[-1] /= 2

    sums, tile_sums = np.zeros((2, *groups.shape[:2], 1 + stack.shape[1]))
    first_grads, *other_grads = shape.layers(tile_sums[..., 1:])
    by_group = [
        [[x[i] for x in xs] for xs in (other_layers, back_weights, other_grads)]
        for i in range(len(groups))
    ]
    first_layer = first_layer.swapaxes(1, 2).copy()
    first_grads = first_grads.swapaxes(1, 2)
    buffer = None
    for tile in (
        slice(start, start + _TILE_ROWS) for start in range(0, len(cases), _TILE_ROWS)
    ):
        if not buffer or buffer.rows != len(signs[tile]):
            buffer = _TileBuffer(shape, groups.shape[1], len(signs[tile]))
        active_indices, inputs = buffer.take_in(cases[tile])
        constants = np.append(1, cases[tile.start])
        constants[active_indices[1:]] = 0
        compact_layer = first_layer.take(active_indices, axis=-1)
        compact_layer[..., 0] = first_layer @ constants
        for i, group_first_layer in enumerate(
            compact_layer.reshape(len(groups), -1, len(active_indices))
        ):
            group_other_layers, group_back_weights, group_grads = by_group[i]
            half_logits = buffer.forward(group_first_layer, group_other_layers, inputs)
            tile_sums[i, :, 0] = _compute_errors_and_loss(
                half_logits, signs[tile], is_safe[i], floored, with_loss
            )
            # The group's first-layer weights are no longer needed, so overwrite them with their gradients.
            np.matmul(
                buffer.backward(group_back_weights, group_grads),
                inputs.T,
                out=group_first_layer,
            )
        np.multiply(compact_layer[..., :1], constants, out=first_grads)
        first_grads[..., active_indices] = compact_layer
        sums += tile_sums

    if other_layers:
        shape.layers(sums[..., 1:])[-2] *= output_weights
    sums[..., 1:] /= 2
    return sums.reshape(-1, sums.shape[-1])[: len(stack)]
