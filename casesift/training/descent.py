"""Full-batch gradient descent. Each step is one scan shared by all fits, and many steps can run in one Spark job."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np

from casesift.training.blocks import Cases, CohortSize, TrainingSet
from casesift.training.network import Network, confusion_sums
from casesift.training.stacks import stack_gradient_sums

_log = logging.getLogger(__name__)

# Number of steps between early-stopping checks.
CHECK_INTERVAL = 10

# Training state is returned to the driver at every multiple of this many steps, if not sooner.
STEPS_PER_RUN = 1_000


@dataclass(eq=False)
class Fit:
    """Hyperparameters and training state for one network on one cohort.

    ``history`` holds the cost after 0, 10, 20 ... updates, after each multiple of ``record_every``, and after the last.
    If ``snapshot_every`` is set, ``snapshots`` holds the weights after each multiple of it and after the last update.
    The learning rate uses inverse-time decay: ``alpha / (1 + step / decay_steps)``.
    """

    network: Network
    alpha: float
    n_iter: int
    reg: float = 0.0
    cohort: int = 0
    record_every: int = CHECK_INTERVAL
    snapshot_every: int | None = None
    decay_steps: float = math.inf
    step: int = 0
    history: dict[int, float] = field(default_factory=dict)
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)
    cost_before_update: float | None = None
    finished: bool = False

    def __post_init__(self):
        if self.n_iter < 1 or self.n_iter != int(self.n_iter):
            raise ValueError(
                f"The number of steps must be a positive whole number, not {self.n_iter}"
            )
        if not (self.alpha > 0 and self.reg >= 0):
            raise ValueError(
                "The learning rate must be positive, and the penalty not negative"
            )
        if self.record_every < 1:
            raise ValueError(
                f"The cost can't be recorded every {self.record_every} steps"
            )

    def recorded_costs(self) -> list[tuple[int, float]]:
        """Return (step, cost) pairs for each multiple of ``record_every`` and for the last step."""
        steps = sorted(
            step
            for step in self.history
            if step % self.record_every == 0 or step == self.step
        )
        return [(step, self.history[step]) for step in steps]

    @property
    def rate(self) -> float:
        """The learning rate for the next step."""
        return self.alpha / (1 + self.step / self.decay_steps)

    def progress(self) -> tuple:
        """Return the mutable training state as plain values for ``restore``."""
        return (
            self.step,
            self.network.weights,
            self.history,
            self.snapshots,
            self.cost_before_update,
            self.finished,
        )

    def restore(self, state: Sequence) -> None:
        (
            self.step,
            weights,
            self.history,
            snapshots,
            self.cost_before_update,
            self.finished,
        ) = state
        self.network = self.network._replace(weights=np.array(weights))
        self.snapshots = {
            step: np.array(weights) for step, weights in snapshots.items()
        }

    def update(self, cost: float, gradient: np.ndarray) -> None:
        """Apply one gradient descent step, given the cost and gradient at the current weights."""
        self.network = Network(
            self.network.shape, self.network.weights - self.rate * gradient
        )
        self.cost_before_update = cost
        self.step += 1
        if self.snapshot_every and (
            self.step % self.snapshot_every == 0 or self.step == self.n_iter
        ):
            self.snapshots[self.step] = self.network.weights


StopRule = Callable[[Fit, CohortSize], bool]


def _cost_improvement(fit: Fit, lag: int = 0) -> float:
    end_step = fit.step - lag * CHECK_INTERVAL
    return fit.history[end_step - CHECK_INTERVAL] - fit.history[end_step]


def stalled(fit: Fit, _: CohortSize, least_gain: float = 1e-3) -> bool:
    """Stop as soon as the cost improves by less than ``least_gain`` between checks, even on the initial plateau."""
    return not _cost_improvement(fit) >= least_gain


def settled(
    fit: Fit,
    size: CohortSize,
    tolerance: float = 1e-3,
    spans: int = 3,
    least_lead: float = 0.01,
) -> bool:
    """Stop once the cost is past its initial plateau and changed less than ``tolerance`` in each of the last ``spans``.

    A span is one check interval. With small initial weights a network first learns only the class priors, and a deep
    one can plateau there for hundreds of steps, so the cost must be ``least_lead`` below that of the best constant
    predictor. A learning rate below 1 scales the tolerance down proportionally. With a single class there is nothing
    more to learn, so the baseline check is skipped.
    """
    priors = (size.positives / size.n, 1 - size.positives / size.n)
    beats_baseline = (
        0 in priors
        or -sum(prior * math.log(prior) for prior in priors) - fit.history[fit.step]
        >= least_lead
    )
    within_tolerance = (
        abs(_cost_improvement(fit, lag)) < tolerance * min(fit.alpha, 1)
        for lag in range(spans)
    )
    return (
        beats_baseline and fit.step >= spans * CHECK_INTERVAL and all(within_tolerance)
    )


def compute_l2_penalty(
    network: Network, reg: float, n: int
) -> tuple[float, np.ndarray]:
    """Return the L2 penalty and its gradient for a network trained on ``n`` cases. Biases are not regularised."""
    weights = network.weights * network.shape.penalised()
    return reg / (2 * n) * float(weights @ weights), reg / n * weights


def compute_costs_and_gradients(
    data: Cases,
    networks: Sequence[tuple[int, Network, float]],
    floored: bool = True,
    with_costs: bool = True,
) -> list[tuple[float, np.ndarray]]:
    """Compute the regularised mean cross-entropy and its gradient for each (cohort, network, reg) in one scan.

    If ``with_costs`` is false, the costs may be NaN, which saves one logarithm per case and network.
    """
    statistic = partial(stack_gradient_sums, floored=floored, with_loss=with_costs)
    sums = data.network_sums(statistic, [entry[:2] for entry in networks])
    results = []
    for (cohort, network, reg), total in zip(networks, sums, strict=True):
        if total is None:
            raise ValueError(f"Cohort {cohort} has no cases to train on")
        n = data.sizes[cohort].n
        penalty, penalty_gradient = (
            compute_l2_penalty(network, reg, n) if reg else (0.0, 0.0)
        )
        results.append(
            (float(total[0]) / n + penalty, total[1:] / n + penalty_gradient)
        )
    return results


def _needs_cost(fit: Fit, run_steps: int) -> bool:
    """Return whether this step's cost is recorded or may precede the last update of the fit or the run."""
    may_finish = any(
        step % CHECK_INTERVAL == 0 or step == fit.n_iter
        for step in (fit.step, fit.step + 1)
    )
    return (
        may_finish
        or fit.step % fit.record_every == 0
        or (fit.step + 1) % run_steps == 0
    )


def _take_steps(
    fits: Sequence[Fit],
    stop: StopRule | None,
    floored: bool,
    run_steps: int,
    data: Cases,
) -> list[tuple]:
    """Take steps until all fits are finished, one reaches a multiple of ``run_steps``, or the deadline passes.

    Most scans skip the costs. The last scan always computes them, so a run past its deadline may take one more step.
    """
    is_first_step = True
    while active_fits := [fit for fit in fits if not fit.finished]:
        with_costs = bool(is_first_step or data.is_overdue) or any(
            _needs_cost(fit, run_steps) for fit in active_fits
        )
        networks = [(fit.cohort, fit.network, fit.reg) for fit in active_fits]
        is_first_step = False
        results = compute_costs_and_gradients(data, networks, floored, with_costs)
        for fit, (cost, gradient) in zip(active_fits, results, strict=True):
            if fit.step % fit.record_every == 0:
                fit.history[fit.step] = cost
            if fit.step % CHECK_INTERVAL == 0 or fit.step == fit.n_iter:
                fit.history[fit.step] = cost
                fit.finished = fit.step == fit.n_iter or bool(
                    stop and fit.step and stop(fit, data.sizes[fit.cohort])
                )
            if not fit.finished:
                fit.update(cost, gradient)
        active_steps = [
            fit.step
            for fit in active_fits
            if not fit.finished and fit.step < fit.n_iter
        ]
        if (with_costs and data.is_overdue) or any(
            step % run_steps == 0 for step in active_steps
        ):
            break
    return [fit.progress() for fit in fits]


def run_gradient_descent(
    data: TrainingSet,
    fits: Sequence[Fit],
    stop: StopRule | None = None,
    after_run: Callable[[], None] | None = None,
    floored: bool = True,
    run_steps: int = STEPS_PER_RUN,
) -> None:
    """Train the fits in place until each has taken ``n_iter`` steps or meets the stopping rule.

    Steps are grouped into runs, each a call to ``TrainingSet.run``, so the stopping rule may be evaluated on executors.
    """
    while active_fits := [fit for fit in fits if not fit.finished]:
        for fit in active_fits:
            data.require_width(fit.network)
            if fit.cohort not in data.sizes:
                raise ValueError(f"Cohort {fit.cohort} has no cases to train on")
        ops_per_scan = sum(
            data.sizes[fit.cohort].n * len(fit.network.weights) for fit in active_fits
        )
        train_fn = partial(_take_steps, active_fits, stop, floored, run_steps)
        for fit, state in zip(
            active_fits,
            data.run(train_fn, {fit.cohort for fit in active_fits}, ops_per_scan),
            strict=True,
        ):
            fit.restore(state)
        min_cost = min(fit.cost_before_update for fit in active_fits)
        _log.info(
            "Step %d of %d fit(s): lowest cost %.6f",
            max(fit.step for fit in active_fits),
            len(active_fits),
            min_cost,
        )
        if after_run:
            after_run()


def compute_confusion_counts(
    data: TrainingSet, networks: Sequence[tuple[int, Network]]
) -> list[tuple[int, int, int, int]]:
    """Compute (tn, fp, fn, tp) for each (cohort, network) in one scan."""
    sums = data.network_sums(confusion_sums, networks)
    return [(0, 0, 0, 0) if total is None else tuple(map(int, total)) for total in sums]
