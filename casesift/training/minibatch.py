"""Mini-batch training by parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch, every block of cases trains its own copy of the network on shuffled mini-batches, and the
copies are averaged. An epoch therefore makes many updates in a single scan.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from casesift.operators.splits import DEFAULT_SEED
from casesift.training.blocks import TrainingSet
from casesift.training.network import Network, gradient_sums, loss_sums

MAX_EPOCHS = 20
BATCH_SIZE = 64
MOMENTUM = 0.9

# Partitioning depends only on the row count, so results are reproducible on any cluster.
_PARTITION_ROWS = 131_072

# Minimum number of batches per block, unless the block has fewer rows than this.
_MIN_BATCHES = 16


def _train_block_epoch(
    network: Network, rate: float, seed: tuple, cases: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Train on a block for one epoch and return the weights multiplied by its row count."""
    shuffled_indices = np.random.default_rng(seed).permutation(len(cases))
    n_batches = min(len(cases), max(_MIN_BATCHES, math.ceil(len(cases) / BATCH_SIZE)))
    weights = network.weights[None].copy()
    velocity = 0.0
    for batch in np.array_split(shuffled_indices, n_batches):
        gradient = gradient_sums(network.shape, weights, cases[batch], labels[batch])[
            :, 1:
        ] / len(batch)
        velocity = MOMENTUM * velocity + (1 - MOMENTUM) * gradient
        weights -= rate * velocity
    return weights[0] * len(cases)


def fit_minibatches(
    cases: DataFrame,
    network: Network,
    rate: float = 0.5,
    seed: int = DEFAULT_SEED,
    max_epochs: int = MAX_EPOCHS,
    min_improvement: float = 2e-4,
) -> tuple[Network, list[float]]:
    """Return the trained network and its mean loss before training and after each epoch (no losses for empty input).

    An epoch that increases the loss is rolled back and the learning rate is halved. Training stops early when
    the last three epochs together reduce the loss by less than ``min_improvement``.
    """
    with TrainingSet(
        cases, network.shape.width, partition_rows=_PARTITION_ROWS
    ) as data:
        if not data.sizes:
            return network, []
        n = data.sizes[0].n

        def compute_mean_loss(candidate: Network) -> float:
            return float(data.network_sums(loss_sums, [(0, candidate)])[0][0]) / n

        losses = [compute_mean_loss(network)]
        for epoch in range(max_epochs):
            (total,) = data.sums(
                [(0, partial(_train_block_epoch, network, rate, (seed, epoch)))]
            )
            averaged = network._replace(weights=total / n)
            loss = compute_mean_loss(averaged)
            if loss < losses[-1]:
                network = averaged
            else:
                loss, rate = losses[-1], rate / 2
            losses.append(loss)
            if len(losses) > 3 and 0 < losses[-4] - loss < min_improvement:
                break
    return network, losses
