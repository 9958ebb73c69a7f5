"""Random restarts and learning rate decay for networks that stall on their initial loss plateau."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np

from casesift.training.blocks import CohortSize, TrainingSet
from casesift.training.descent import Fit, run_gradient_descent
from casesift.training.network import Network, Shape

# Standard deviation of the initial weights on the first attempt.
INITIAL_WEIGHT_SCALE = 0.01

# The learning rate after t steps, counted across all attempts, is 1 / (1 + t / DECAY_STEPS).
DECAY_STEPS = 500

# Number of steps over which an attempt's rate of improvement is measured.
PATIENCE = 100


def _initialize_network(shape: Shape, attempt: int, seed: int) -> Network:
    """Initialise a network. Tiny weights cause vanishing gradients, so restarts preserve variance across layers."""
    if attempt == 0:
        return Network.random(shape, INITIAL_WEIGHT_SCALE, seed)
    weights = (
        np.random.default_rng([seed, attempt]).normal(size=shape.penalised().size)
        * shape.penalised()
    )
    for layer in shape.layers(weights):
        layer /= math.sqrt(layer.shape[1] - 1)
    return Network(shape, weights)


def is_over(target: float, fit: Fit, _: CohortSize) -> bool:
    """Return whether an attempt has reached the target loss or stalled.

    It has stalled if, at its current rate of improvement, half of its remaining steps would not reach the target.
    The rate is based on the best loss so far, so oscillation from a high learning rate doesn't affect it.
    """
    if fit.history[fit.step] <= target:
        return True
    if fit.step % PATIENCE:
        return False
    best_loss = min(fit.history.values())
    improvement = (
        min(loss for step, loss in fit.history.items() if step <= fit.step - PATIENCE)
        - best_loss
    )
    return (
        not improvement / PATIENCE * (fit.n_iter - fit.step) / 2 >= best_loss - target
    )


def train_with_restarts(
    data: TrainingSet, shapes: Sequence[Shape], target: float, max_steps: int, seed: int
) -> dict[Shape, list[Fit]]:
    """Train each shape with restarts until it reaches the target loss or uses ``max_steps`` in total.

    Returns the attempts for each shape. All shapes that are still training share each scan.
    """
    attempts = {shape: [] for shape in shapes}
    while True:
        new_fits = []
        for shape, fits in attempts.items():
            steps_used = sum(fit.step for fit in fits)
            if steps_used < max_steps and not any(
                fit.history[fit.step] <= target for fit in fits
            ):
                network = _initialize_network(shape, len(fits), seed)
                decay_steps = DECAY_STEPS + steps_used
                fits.append(
                    Fit(
                        network,
                        DECAY_STEPS / decay_steps,
                        max_steps - steps_used,
                        decay_steps=decay_steps,
                    )
                )
                new_fits.append(fits[-1])
        if not new_fits:
            return attempts
        run_gradient_descent(data, new_fits, partial(is_over, target))
