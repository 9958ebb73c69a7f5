"""Unregularised logistic regression using Newton's method.

With a few dozen features the Hessian costs little more than the gradient, and training converges in about seven
scans, where L-BFGS needs several times as many. Any number of models can share each scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from casesift.training.blocks import Cases
from casesift.training.network import Network

# A fit has converged when a full Newton step is predicted to reduce the mean loss by less than this.
TOLERANCE = 1e-7
MAX_SCANS = 200

# Each task sends one Hessian per model, so their total size is capped. Use ``training.lbfgs`` for wider models.
MAX_HESSIAN_CELLS = 2_000_000


@dataclass(eq=False)
class LogisticFit:
    """A model over a cohort's features at the indices in ``positions``. ``coefficients`` start with the intercept."""

    positions: list[int]
    cohort: int = 0
    coefficients: np.ndarray | None = None
    hessian: np.ndarray | None = None

    def __post_init__(self):
        if self.coefficients is None:
            self.coefficients = np.zeros(1 + len(self.positions))

    def network(self, width: int) -> Network:
        """Convert the model to a network over the full feature vector, with zero weights for unused features."""
        weights = np.zeros(1 + width)
        weights[[0, *(1 + position for position in self.positions)]] = self.coefficients
        return Network.logistic(weights)

    def without(self, position: int) -> "LogisticFit":
        """Return a warm start for refitting without a feature, using the Hessian to adjust the other coefficients."""
        drop = 1 + self.positions.index(position)
        keep = np.delete(np.arange(len(self.coefficients)), drop)
        shift = _solve_newton_step(
            self.hessian[np.ix_(keep, keep)],
            self.hessian[keep, drop] * self.coefficients[drop],
        )
        remaining_positions = [pos for pos in self.positions if pos != position]
        return LogisticFit(
            remaining_positions, self.cohort, self.coefficients[keep] + shift
        )


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Return the minimum-norm Newton step, so collinear features share a coefficient and all-zero ones stay at 0."""
    return (
        np.linalg.pinv(hessian, 1e-12, hermitian=True)
        @ gradient
        * (np.diag(hessian) > 0)
    )


def _newton_sums(
    positions: list[int],
    coefficients: np.ndarray,
    cases: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return a block's summed loss, gradient and Hessian, concatenated into a flat array."""
    design = np.empty((1 + len(positions), len(cases)))
    design[0] = 1
    np.take(cases.T, positions, axis=0, out=design[1:], mode="clip")
    logits = coefficients @ design
    # A single overflow-safe exponential yields the loss, the probabilities and the square roots of their variances.
    sqrt_odds = np.exp(np.abs(logits) / -2)
    odds = np.square(sqrt_odds)
    max_prob = 1 / (1 + odds)
    loss = (np.maximum(logits, 0) - labels * logits).sum() - np.log(max_prob).sum()
    gradient = design @ (0.5 + np.copysign(max_prob - 0.5, logits) - labels)
    design *= sqrt_odds * max_prob
    return np.concatenate([[loss], gradient, (design @ design.T).ravel()])


def fit_logistic(data: Cases, fits: Sequence[LogisticFit]) -> None:
    """Train the models to convergence in place. With separable classes, training stops near the minimum loss."""
    if (n_cells := sum(len(fit.coefficients) ** 2 for fit in fits)) > MAX_HESSIAN_CELLS:
        raise ValueError(
            f"Hessians of {n_cells:,} cells are too large for Newton's method; use fit_sparse_logistic"
        )
    if any(
        not 0 <= position < data.width for fit in fits for position in fit.positions
    ):
        raise ValueError(f"The vectors have only {data.width} positions")
    # Best (loss, coefficients) so far for each unconverged fit; all-zero coefficients have a loss of ln 2.
    best = {fit: (math.log(2), np.zeros_like(fit.coefficients)) for fit in fits}
    for _ in range(MAX_SCANS):
        active_fits = list(best)
        if not active_fits:
            return
        sums = data.sums(
            [
                (fit.cohort, partial(_newton_sums, fit.positions, fit.coefficients))
                for fit in active_fits
            ]
        )
        for fit, total in zip(active_fits, sums, strict=True):
            if total is None:
                raise ValueError(f"Cohort {fit.cohort} has no cases to train on")
            size = len(fit.coefficients)
            (loss,), gradient, hessian = np.split(
                total / data.sizes[fit.cohort].n, [1, 1 + size]
            )
            best_loss, best_coefficients = best[fit]
            if loss > best_loss + TOLERANCE / 100:
                fit.coefficients = (fit.coefficients + best_coefficients) / 2
                continue
            fit.hessian = hessian.reshape(size, size)
            step = _solve_newton_step(fit.hessian, gradient)
            best[fit], fit.coefficients = (
                loss,
                fit.coefficients,
            ), fit.coefficients - step
            if gradient @ step / 2 < TOLERANCE:
                del best[fit]
    if best:
        raise RuntimeError(f"Logistic regression did not converge in {MAX_SCANS} scans")
