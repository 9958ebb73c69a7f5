"""Distributed training on small made-up vectors."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from casesift.operators.scoring import score_vectors, compute_unit_states
from casesift.training.blocks import CohortSize, TrainingSet
from casesift.training.descent import (
    Fit,
    compute_costs_and_gradients,
    run_gradient_descent,
    settled,
)
from casesift.training.grouped import fit_per_group
from casesift.training.logistic import LogisticFit, fit_logistic
from casesift.training.network import Network, Shape
from tests import brute_force
from tests.brute_force import make_noisy_classification, make_vector_df
from tests.comparing import assert_rows_equal


def test_a_forward_pass_worked_by_hand(spark):
    # Each weight is 1 over a prime; unit by unit, the bias first.
    primes = [23, 11, 13, 29, 17, 19, 47, 31, 37, 53, 41, 43, 67, 59, 61]
    network = Network(Shape(2, (2, 2)), 1 / np.array(primes))
    cases = make_vector_df(spark, [[1 / 2, 1 / 3], [1 / 5, 1 / 7]], [1, 0])
    expected = [(0, 0.50394274), (1, 0.50392714)]
    assert_rows_equal(
        score_vectors(cases, network).select("case_id", "score"),
        expected,
        absolute=1e-8,
    )
    outputs = compute_unit_states(cases, network, ["case_id"]).where("layer = 3")
    assert_rows_equal(outputs.select("case_id", "activation"), expected, absolute=1e-8)
    with TrainingSet(cases, 2) as data:
        assert compute_costs_and_gradients(data, [(0, network, 10)])[0][
            0
        ] == pytest.approx(0.7528493, abs=1e-6)


@pytest.mark.parametrize("scale", [0.01, 1])
@pytest.mark.parametrize(
    "shape",
    [Shape(30, (2, 2)), Shape(5), Shape(5, (1, 3)), Shape(5, (4,), "relu")],
    ids=str,
)
def test_gradients_match_central_differences(spark, shape, scale):
    network = Network.random(shape, scale, seed=4)
    steps = 1e-6 * np.eye(len(network.weights))
    nudged = [
        Network(shape, network.weights + sign * step)
        for step in steps
        for sign in (1, -1)
    ]
    with TrainingSet(
        make_vector_df(spark, *make_noisy_classification(100, shape.width)), shape.width
    ) as data:
        (_, gradient), *others = compute_costs_and_gradients(
            data, [(0, each, 2.0) for each in (network, *nudged)]
        )
    costs = np.array([cost for cost, _ in others])
    assert gradient == pytest.approx((costs[::2] - costs[1::2]) / 2e-6, abs=1e-7)


def test_a_certain_but_wrong_score_has_a_finite_cost_and_no_slope(spark):
    with TrainingSet(make_vector_df(spark, [[1e6], [-1e6]], [0, 1]), 1) as data:
        ((cost, gradient),) = compute_costs_and_gradients(
            data, [(0, Network.logistic([0, 1]), 0)]
        )
    assert (cost, list(gradient)) == (pytest.approx(46.0517, abs=1e-4), [0, 0])


def test_sums_dont_depend_on_how_cases_are_divided(spark, monkeypatch):
    vectors, labels = make_noisy_classification(300, 4)
    network = Network.random(Shape(4, (3,)), 1, seed=5)
    expected = np.concatenate(
        brute_force.gradient(network.shape.layers(network.weights), vectors, labels),
        axis=None,
    )
    monkeypatch.setattr("casesift.training.partial_sums.FAN_IN", 3)
    monkeypatch.setattr("casesift.training.blocks.BLOCK_ROWS", 7)
    for partition_rows in (300, 20):
        with TrainingSet(
            make_vector_df(spark, vectors, labels), 4, partition_rows=partition_rows
        ) as data:
            assert compute_costs_and_gradients(data, [(0, network, 0)])[0][
                1
            ] == pytest.approx(expected, abs=1e-13)


@pytest.mark.parametrize(
    "settings", [{"n_iter": 0}, {"n_iter": 2.5}, {"alpha": 0}, {"reg": -1}]
)
def test_senseless_settings_are_refused(settings):
    with pytest.raises(ValueError, match="must be"):
        Fit(Network.logistic([0, 0]), **{"alpha": 1, "n_iter": 1, **settings})


def test_the_network_must_fit_the_vectors(spark):
    cases = make_vector_df(spark, *make_noisy_classification(10, 3))
    with TrainingSet(cases, 3) as data, pytest.raises(
        ValueError, match="takes 2 inputs"
    ):
        run_gradient_descent(
            data, [Fit(Network.logistic([0, 0, 0]), alpha=1, n_iter=1)]
        )


def test_inputs_far_from_zero_train_like_those_near_it(spark):
    vectors, labels = make_noisy_classification(3000, 3)
    fits = {
        offset: Fit(Network.random(Shape(3, (2, 2)), 0.3, seed=6), 1, 20)
        for offset in (0, 1e7)
    }
    for offset, fit in fits.items():
        with TrainingSet(make_vector_df(spark, vectors + offset, labels), 3) as data:
            assert data.standardize()[0].std == pytest.approx(
                vectors.std(axis=0, ddof=1)
            )
            run_gradient_descent(data, [fit])
    assert fits[1e7].network.weights == pytest.approx(fits[0].network.weights, abs=1e-7)


def test_a_confident_mistake_keeps_its_loss_and_slope(spark):
    with TrainingSet(make_vector_df(spark, [[1.0]], [0]), 1) as data:
        ((cost, gradient),) = compute_costs_and_gradients(
            data, [(0, Network.logistic([0, 18]), 0)]
        )
    assert [cost, *gradient] == pytest.approx([18, 1, 1], abs=1e-6)


@pytest.mark.parametrize(
    ("costs", "alpha", "stops"),
    [
        pytest.param([0.6931, 0.6931, 0.6931, 0.6931], 1, False, id="flat start"),
        pytest.param(
            [0.6850, 0.6850, 0.6850, 0.6850],
            1,
            False,
            id="barely ahead of a constant score",
        ),
        pytest.param([0.4156, 0.4144, 0.4132, 0.4120], 2, False, id="slow decline"),
        pytest.param([0.4000, 0.4020, 0.4000, 0.4020], 1, False, id="oscillating"),
        pytest.param(
            [0.4100, 0.4010, 0.4005, 0.4000], 1, False, id="still for two spans only"
        ),
        pytest.param([0.4000, 0.4000, 0.4000], 1, False, id="too early to tell"),
        pytest.param(
            [0.4015, 0.4010, 0.4005, 0.4000],
            0.1,
            False,
            id="a low rate asks for less movement",
        ),
        pytest.param([0.6931, 0.4015, 0.4010, 0.4005, 0.4000], 1, True, id="settled"),
    ],
)
def test_when_a_cost_counts_as_settled(costs, alpha, stops):
    history = {10 * span: cost for span, cost in enumerate(costs)}
    fit = Fit(Network.blank(1), alpha, 1000, step=max(history), history=history)
    assert settled(fit, CohortSize(n=100, positives=50)) == stops


def test_losing_the_cache_midway_changes_nothing(spark):
    start = Network.random(Shape(3, (2,)), 0.5, seed=6)
    undisturbed = Fit(start, 1, 4)
    disturbed = Fit(start, 1, 4)
    with TrainingSet(
        make_vector_df(spark, *make_noisy_classification(500, 3)), 3
    ) as data:
        run_gradient_descent(data, [undisturbed])
        run_gradient_descent(
            data, [disturbed], after_run=spark.catalog.clearCache, run_steps=1
        )
    assert np.array_equal(disturbed.network.weights, undisturbed.network.weights)


def test_newton_agrees_with_mllib(spark):
    cases = make_vector_df(spark, *make_noisy_classification(600, 4))
    expected = LogisticRegression(tol=1e-12).fit(
        cases.withColumn("features", array_to_vector("features"))
    )
    fit = LogisticFit([0, 1, 2, 3])
    with TrainingSet(cases, 4) as data:
        fit_logistic(data, [fit])
    assert fit.coefficients == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-5
    )


def test_newton_copes_with_separable_collinear_and_empty_inputs(spark):
    x = np.linspace(-1, 1, 50)
    vectors = np.column_stack([x, 2 * x, 0 * x])
    labels = x > 0.2
    fit = LogisticFit([0, 1, 2])
    with TrainingSet(make_vector_df(spark, vectors, labels), 3) as data:
        fit_logistic(data, [fit])
        blind = fit.without(0)
        fit_logistic(data, [blind])
        blind = blind.without(1)
        fit_logistic(data, [blind])
    assert (
        brute_force.mean_loss(fit.network(3).scores(vectors), labels) < 1e-6
        and fit.coefficients[3] == 0
    )
    assert blind.network(3).scores(vectors) == pytest.approx(
        np.full(50, labels.mean()), abs=1e-6
    )


@pytest.mark.parametrize("limit", ["grouped.WAVE_GROUPS", "blocks._SCATTERED_COHORTS"])
def test_large_groups_get_the_same_models_as_small_ones(spark, monkeypatch, limit):
    monkeypatch.setattr(f"casesift.training.{limit}", 1)
    vectors, labels = make_noisy_classification(400, 3)
    vectors[:, 2] = 0.1
    case = F.col("case_id")
    site = F.when(case < 200, 1).when(F.col("label") == 0, 2).when(case < 390, 3)
    site = F.when(case % 8 == 1, 4).otherwise(site)
    dataset = F.when(case % 5 == 0, "val").otherwise("train")
    cases = make_vector_df(spark, vectors, labels).withColumns(
        {"site": site, "dataset": dataset}
    )
    within, across = (
        fit_per_group(cases, "site", 3, 1.0, 12, task_elements=room).collect()
        for room in (10**6, 180)
    )
    assert {row.site for row in within} == {1, 4} and all(
        row.coefficients[3] == 0 for row in within + across
    )
    assert_rows_equal(across, within)
