"""Gradient descent on overlapping cohorts, such as cross-validation training sets, reading each case once per step.

A *pool* holds the cases that belong to exactly the same cohorts. All pools share one scaler. The difference from a
cohort's own scaler is folded into its networks' first layer before a scan, and their gradients are converted back after.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from casesift.operators.scaling import STD_EPSILON, Scaler
from casesift.training.network import Network

if TYPE_CHECKING:
    from casesift.training.blocks import Cases, CohortSize, Statistic

# Folding in a larger factor or shift would lose precision, e.g. for a feature that is constant in only one cohort.
_MAX_CHANGE = 16


class Rescaling(NamedTuple):
    """Affine transform from pool features to cohort features: ``x * factors + shifts``."""

    factors: np.ndarray | float = 1.0
    shifts: np.ndarray | float = 0.0

    @classmethod
    def between(
        cls, source: Scaler | None, target: Scaler | None
    ) -> "Rescaling | None":
        """Return the transform from ``source`` scaling to ``target`` scaling, or None if they differ too much."""
        if not (source and target):
            return None if source or target else cls()
        factors = (source.std + STD_EPSILON) / (target.std + STD_EPSILON)
        shifts = target.apply(source.mean)
        within_limits = (
            (factors <= _MAX_CHANGE)
            & (factors * _MAX_CHANGE >= 1)
            & (abs(shifts) <= _MAX_CHANGE)
        )
        return cls(factors, shifts) if within_limits.all() else None

    def folded_into(self, network: Network) -> Network:
        weights = network.weights.copy()
        first_layer = network.shape.layers(weights)[0]
        first_layer[:, 0] += (first_layer[:, 1:] * self.shifts).sum(axis=1)
        first_layer[:, 1:] *= self.factors
        return Network(network.shape, weights)

    def measured(
        self, statistic: "Statistic", cases: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute a statistic on a pool's cases after rescaling them for the cohort."""
        is_identity = np.all(self.factors == 1) and not np.any(self.shifts)
        return statistic(
            cases if is_identity else cases * self.factors + self.shifts, labels
        )


class PooledCases:
    """Training cohorts backed by shared ``pools``. ``members`` maps each cohort to its pool IDs."""

    def __init__(
        self,
        sizes: Mapping[int, "CohortSize"],
        members: Mapping[int, Sequence[int]],
        rescalings: Mapping[int, Rescaling],
        pools: "Cases",
    ):
        self.sizes = sizes
        self._members = members
        self._rescalings = rescalings
        self._pools = pools
        self.width = pools.width

    @property
    def is_overdue(self) -> bool:
        return self._pools.is_overdue

    def sums(self, requests: Sequence[tuple[int, "Statistic"]]) -> list[np.ndarray]:
        """Sum each (cohort, statistic) request over the cohort's pools in a single scan."""
        rescaled = [
            (cohort, partial(self._rescalings[cohort].measured, statistic))
            for cohort, statistic in requests
        ]
        pool_sums = iter(
            self._pools.sums(
                [
                    (pool, fn)
                    for cohort, fn in rescaled
                    for pool in self._members[cohort]
                ]
            )
        )
        return [
            sum(next(pool_sums) for _ in self._members[cohort])
            for cohort, _ in requests
        ]

    def network_sums(
        self, gradient_sums: Callable, networks: Sequence[tuple[int, Network]]
    ) -> list[np.ndarray]:
        """Compute the summed loss and gradient for each (cohort, network) pair in a single scan."""
        folded = [
            (cohort, self._rescalings[cohort].folded_into(network))
            for cohort, network in networks
        ]
        requests = [
            (pool, network)
            for cohort, network in folded
            for pool in self._members[cohort]
        ]
        pool_sums = iter(self._pools.network_sums(gradient_sums, requests))
        totals = []
        for cohort, network in networks:
            totals.append(sum(next(pool_sums) for _ in self._members[cohort]))
            first_grads, (factors, shifts) = (
                network.shape.layers(totals[-1][1:])[0],
                self._rescalings[cohort],
            )
            first_grads[:, 1:] = (
                first_grads[:, 1:] * factors + first_grads[:, :1] * shifts
            )
        return totals
