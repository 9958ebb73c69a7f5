"""Compare batched gradients of stacked networks with per-network gradients on synthetic vectors."""

import numpy as np
import pytest

from casesift.training import descent, network
from casesift.training.blocks import Cases, CohortSize
from casesift.training.descent import Fit
from casesift.training.network import Network, Shape, gradient_sums
from casesift.training.stacks import stack_gradient_sums
from tests import brute_force
from tests.brute_force import make_noisy_classification

VECTORS, LABELS = make_noisy_classification(1_501, 5)
VECTORS[:, 1], VECTORS[:, 4] = -1.5, 0


class SingleBlockTrainingSet(Cases):
    width, sizes = 5, {0: CohortSize(len(LABELS), int(LABELS.sum()))}

    def sums(self, requests):
        return [statistic(VECTORS, LABELS * 1.0).ravel() for _, statistic in requests]


def make_random_stack(shape: Shape, scales: list[float]) -> np.ndarray:
    return (
        np.random.default_rng(1).normal(size=(len(scales), shape.penalised().size))
        * np.array(scales)[:, None]
    )


def assert_matches_unbatched(
    shape: Shape,
    stack: np.ndarray,
    vectors: np.ndarray,
    labels: np.ndarray,
    floored=True,
) -> None:
    expected = np.vstack(
        [
            gradient_sums(shape, weights[None], vectors, labels, floored)
            for weights in stack
        ]
    )
    stack_copy = stack.copy()
    np.testing.assert_allclose(
        stack_gradient_sums(shape, stack_copy, vectors, labels, floored),
        expected,
        1e-11,
        1e-10,
    )
    np.testing.assert_array_equal(stack_copy, stack)


@pytest.mark.parametrize("activation", ["tanh", "relu"])
@pytest.mark.parametrize(
    "hidden", [(), (1,), (2,), (2, 2), (3, 1), (16, 16), (8, 4, 2)]
)
@pytest.mark.parametrize("floored", [True, False])
def test_batched_gradients_match_for_small_typical_saturated_and_nan_weights(
    hidden, activation, floored
):
    shape = Shape(5, hidden, activation)
    for scales in ([0.01, 0.4] * 11 + [0.1], [0.01, 0.4] * 10 + [40, 500, np.nan]):
        assert_matches_unbatched(
            shape, make_random_stack(shape, scales), VECTORS, LABELS * 1.0, floored
        )


@pytest.mark.parametrize(
    ("cases", "labels"),
    [
        (np.asfortranarray(VECTORS), np.zeros(len(LABELS))),
        (np.tile(VECTORS[0], (len(LABELS), 1)), LABELS * 1.0),
        (VECTORS, 0.1 + 0.8 * LABELS),
        (VECTORS[:0], np.empty(0)),
    ],
    ids=["one class", "equal cases", "soft labels", "no cases"],
)
def test_batched_gradients_match_for_edge_case_blocks(cases, labels):
    assert_matches_unbatched(
        Shape(5, (2, 2)), make_random_stack(Shape(5, (2, 2)), [0.5] * 8), cases, labels
    )


def test_batched_descent_does_not_allocate_new_activation_arrays(monkeypatch):
    monkeypatch.setattr(
        network, "_outputs", lambda *_: pytest.fail("Unit values outside the room")
    )
    initial_network = Network.random(Shape(5, (3, 2)), 0.5, seed=2)
    fits = [
        Fit(initial_network, alpha, 12, reg)
        for alpha in (0.1, 0.5, 1)
        for reg in (0, 2)
    ]
    descent._take_steps(fits, None, True, 1_000, SingleBlockTrainingSet())
    for fit in fits:
        layers, costs = brute_force.train(
            initial_network.shape.layers(initial_network.weights),
            VECTORS,
            LABELS,
            fit.alpha,
            12,
            fit.reg,
        )
        assert fit.network.weights == pytest.approx(
            np.concatenate(layers, axis=None), abs=1e-12
        )
        assert fit.history == pytest.approx(
            {step: costs[step] for step in (0, 10, 12)}, abs=1e-12
        )


class TimeoutTrainingSet(SingleBlockTrainingSet):
    """Training set that times out after a given number of scans and records whether each scan computed losses."""

    def __init__(self, max_scans: int):
        self.scans, self.gave_losses = max_scans, []

    def sums(self, requests):
        totals = super().sums(requests)
        self.gave_losses.append(not np.isnan(totals[0][0]))
        self.is_overdue = len(self.gave_losses) >= self.scans
        return totals


def make_fits(**options) -> list[Fit]:
    initial_network = Network.random(Shape(5, (3, 2)), 0.5, seed=2)
    return [
        Fit(initial_network, alpha, 25, reg, **options)
        for alpha in (0.1, 0.5, 1)
        for reg in (0, 2)
    ]


def test_losses_are_computed_only_at_steps_that_may_record_cost():
    descent._take_steps(make_fits(), None, True, 1_000, data := TimeoutTrainingSet(100))
    assert np.flatnonzero(data.gave_losses).tolist() == [0, 9, 10, 19, 20, 24, 25]


@pytest.mark.parametrize("scans", [1, 4, 10, 13, 100])
@pytest.mark.parametrize(
    ("record_every", "run_steps"), [(10, 1_000), (7, 1_000), (10, 6)]
)
def test_skipping_costs_does_not_change_progress_at_any_stopping_point(
    monkeypatch, scans, record_every, run_steps
):
    actual = descent._take_steps(
        make_fits(record_every=record_every),
        None,
        True,
        run_steps,
        data := TimeoutTrainingSet(scans),
    )
    assert len(data.gave_losses) <= scans + 1
    monkeypatch.setattr(descent, "_needs_cost", lambda *_: True)
    reference_data = TimeoutTrainingSet(len(data.gave_losses))
    expected = descent._take_steps(
        make_fits(record_every=record_every), None, True, run_steps, reference_data
    )
    np.testing.assert_equal(actual, expected)
