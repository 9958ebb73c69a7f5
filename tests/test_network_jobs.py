"""Compare the training jobs with single-machine reference implementations."""

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from casesift.plans import baselines, networks
from casesift.plans.inputs_sql import PANELS, assign_dataset
from casesift.plans.screening_sql import build_rank_tests_query
from casesift.sources.catalog import load
from casesift.sources.tables import read_table
from tests.brute_force import (
    Cases,
    weights_to_layers,
    fit_logistic_irls,
    cost,
    gradient,
    metrics,
    standardize,
    scores,
    load_layers,
    train,
    weight_rows,
)
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def panels(awkward_tables):
    return Cases.panels(awkward_tables)


@pytest.fixture(scope="module")
def exams(awkward_tables):
    return Cases.exams(awkward_tables)


@pytest.fixture(scope="module")
def start(awkward_tables):
    return load_layers(awkward_tables, "start")["start_2_1"]


def split(cases: Cases, fold: int = 0, among=True):
    """Return the standardized vectors and labels of the training set, then those of the holdout set."""
    masks = among & ~cases.listed(fold), among & cases.listed(fold)
    return [
        (standardize(cases.vectors[masks[0]], cases.vectors[mask]), cases.labels[mask])
        for mask in masks
    ]


def test_stored_network_gradients_match_reference(spark, awkward_tables, panels):
    expected = [
        (name, *row)
        for name, layers in load_layers(awkward_tables, "panel").items()
        for row in weight_rows(gradient(layers, panels.vectors, panels.labels, reg=2))
    ]
    assert_rows_equal(networks.net_gradient(spark, awkward_tables), expected)


def test_net_fit_matches_reference_and_is_idempotent(
    spark, awkward_tables, panels, start, tmp_path
):
    layers, costs = train(
        start, panels.vectors, panels.labels, alpha=1, steps=100, reg=0.1
    )
    for _ in ("first run", "run again"):
        assert_rows_equal(
            networks.net_fit(spark, awkward_tables, str(tmp_path)), weight_rows(layers)
        )
        assert_rows_equal(
            read_table(spark, str(tmp_path / "costs")), list(enumerate(costs))[::10]
        )


def test_compare_activations_matches_reference(spark, medium_tables):
    panels = Cases.panels(medium_tables)
    expected = [
        (name, activation, *point)
        for name, layers in load_layers(medium_tables, "start").items()
        for activation in ("tanh", "relu")
        for point in list(
            enumerate(
                train(layers, panels.vectors, panels.labels, 1, 100, 0, activation)[1]
            )
        )[::10]
    ]
    assert_rows_equal(networks.compare_activations(spark, medium_tables), expected)


def test_early_stopping_matches_reference(spark, awkward_tables, panels, start):
    expected = []
    for alpha in (0.01, 0.05, 0.1, 0.5, 1.0):
        _, costs = train(start, panels.vectors, panels.labels, alpha, 1500)
        stop_step = next(
            step
            for step in range(10, 1501, 10)
            if costs[step - 10] - costs[step] < 0.001
        )
        expected.append((alpha, stop_step, costs[0], costs[stop_step]))
    assert_rows_equal(networks.net_fit_early_stop(spark, awkward_tables), expected)


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_minibatch_cost_is_close_to_logistic_regression(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    panels = Cases.panels(data_dir)
    weights = networks.net_fit_minibatch(spark, data_dir, str(tmp_path)).toPandas()
    layers = weights_to_layers(weights)
    final_cost = cost(layers, panels.vectors, panels.labels)
    assert (
        final_cost
        <= cost(
            fit_logistic_irls(panels.vectors, panels.labels),
            panels.vectors,
            panels.labels,
        )
        + 0.01
    )
    epochs, last_cost = max(read_table(spark, str(tmp_path / "costs")).collect())
    assert epochs <= 20 and last_cost == pytest.approx(final_cost)
    assert networks.net_fit_minibatch(spark, data_dir).toPandas().equals(weights)


def test_run_experiment_matches_reference(spark, awkward_tables, panels, start):
    train_set, val_set = split(panels)
    layers, costs = train(start, *train_set, alpha=1, steps=100)
    expected = [
        (
            name,
            "2_1",
            0.01,
            1.0,
            100,
            0.0,
            *metrics(scores(layers, vectors), labels),
            last_cost,
        )
        for name, (vectors, labels), last_cost in (
            ("train", train_set, costs[99]),
            ("val", val_set, None),
        )
    ]
    assert_rows_equal(networks.run_experiment(spark, awkward_tables), expected)


def test_out_of_fold_scores_match_reference(spark, awkward_tables, panels, start):
    expected = []
    for fold in panels.folds:
        train_set, (vectors, labels) = split(panels, fold)
        fold_scores = scores(train(start, *train_set, alpha=1.1, steps=100)[0], vectors)
        expected += [
            (fold, *row, int(row[2] > 0.5))
            for row in zip(panels.ids[panels.listed(fold)], labels, fold_scores)
        ]
    assert_rows_equal(networks.out_of_fold_scores(spark, awkward_tables), expected)


def test_logistic_regression_converges_to_minimum_loss(
    spark, awkward_tables, exams, tmp_path
):
    train_set, test_set = split(exams)
    optimum = fit_logistic_irls(*train_set)
    report = {
        row.dataset: row
        for row in baselines.logreg_report(
            spark, awkward_tables, str(tmp_path)
        ).collect()
    }
    assert report["train"].log_loss == pytest.approx(
        cost(optimum, *train_set), abs=1e-6
    )
    for name, (vectors, labels) in (("train", train_set), ("test", test_set)):
        assert (report[name].n, report[name].tp + report[name].fn) == (
            len(labels),
            labels.sum(),
        )
        assert report[name].acc == pytest.approx(
            metrics(scores(optimum, vectors), labels)[3], abs=2 / len(labels)
        )
    assert (
        read_table(spark, str(tmp_path / "coefficients")).count()
        == 1 + exams.vectors.shape[1]
    )


def test_gradient_descent_logistic_regression_matches_reference(
    spark, awkward_tables, exams
):
    train_set, test_set = split(exams)
    layers, costs = train(
        [np.zeros((1, 1 + exams.vectors.shape[1]))], *train_set, alpha=1, steps=100
    )
    expected = [
        (name, len(labels), *metrics(scores(layers, vectors), labels), last_cost)
        for name, (vectors, labels), last_cost in (
            ("train", train_set, costs[99]),
            ("test", test_set, None),
        )
    ]
    assert_rows_equal(baselines.logreg_descent_report(spark, awkward_tables), expected)


def test_site_models_match_reference(spark, awkward_tables, exams, tmp_path):
    expected, coefficients = [], []
    for site in exams.rows.site_id.dropna().unique():
        site_mask = (exams.rows.site_id == site).to_numpy()
        if len(set(exams.labels[site_mask & ~exams.listed(0)])) == 2:
            train_set, (vectors, labels) = split(exams, among=site_mask)
            layers, costs = train(
                [np.zeros((1, 1 + exams.vectors.shape[1]))],
                *train_set,
                alpha=1,
                steps=100,
            )
            counts = metrics(scores(layers, vectors), labels)[4:]
            expected.append(
                (int(site), len(train_set[1]), len(labels), costs[99], *counts)
            )
            coefficients.append((int(site), layers[0][0].tolist()))
    assert_rows_equal(
        baselines.site_models(spark, awkward_tables, str(tmp_path)), expected
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "models")).select("site_id", "coefficients"),
        coefficients,
        1e-9,
    )


@pytest.mark.parametrize(
    ("n_exams", "cell"),
    [(0, "0"), (5, "junk"), (1, "?")],
    ids=["none", "junk only", "one gap"],
)
@pytest.mark.parametrize(
    "job",
    [
        baselines.logreg_report,
        baselines.logreg_descent_report,
        baselines.compare_baselines,
        baselines.site_models,
    ],
)
def test_too_few_exams_return_empty_result(
    spark, small_tables, tmp_path, job, n_exams, cell
):
    shutil.copy(f"{small_tables}/fold_lists.parquet", tmp_path)
    exams_df = (
        load(spark, small_tables, "exams").limit(n_exams).withColumn("ca", F.lit(cell))
    )
    exams_df.write.parquet(str(tmp_path / "exams.parquet"))
    result_df = job(spark, str(tmp_path))
    assert result_df.collect() == [] and ("tp", "bigint") in result_df.dtypes


def test_screened_logreg_fits_only_significant_markers(spark, medium_tables):
    is_train = f"{assign_dataset('val')} = 'train'"
    source = f"(SELECT *, label AS disease FROM readings SEMI JOIN usable USING (case_id) WHERE {is_train})"
    sql = f"WITH {PANELS} SELECT * FROM ({build_rank_tests_query(source, 'marker')}) WHERE p * 30 < 0.05 ORDER BY marker"
    selected = run_sql(sql, medium_tables)
    actual = baselines.screened_logreg(spark, medium_tables).orderBy("marker").collect()
    assert [row[:2] for row in actual] == [
        (-1, None),
        *zip(selected["marker"].to_pylist(), selected["statistic"].to_pylist()),
    ]
    (vectors, labels), _ = split(Cases.panels(medium_tables))
    optimum = fit_logistic_irls(vectors[:, selected["marker"].to_pylist()], labels)
    assert [row.coefficient for row in actual] == pytest.approx(optimum[0][0], abs=1e-5)


def test_feature_elimination_ranks_and_selects_markers(spark, medium_tables, tmp_path):
    (vectors, labels), _ = split(Cases.panels(medium_tables))
    ranking = (
        baselines.feature_elimination(spark, medium_tables, str(tmp_path))
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranking] == list(range(1, 31)) and {
        row.marker for row in ranking
    } == set(range(30))
    for n_features in range(2, 31):
        magnitudes = np.abs(
            fit_logistic_irls(
                vectors[:, [row.marker for row in ranking[:n_features]]], labels
            )[0][0, 1:]
        )
        assert magnitudes[-1] <= magnitudes.min() + 1e-5
    best = max(ranking, key=lambda row: (row.cv_acc, -row.rank))
    assert [row.selected for row in ranking] == [
        row.rank <= best.rank for row in ranking
    ]
    full_accuracy = metrics(
        scores(fit_logistic_irls(vectors, labels), vectors), labels
    )[3]
    assert best.cv_acc >= full_accuracy - 0.02 - 2 / math.sqrt(len(labels))
    assert {
        row.dataset for row in read_table(spark, str(tmp_path / "metrics")).collect()
    } == {"train", "val"}


def test_analytic_gradient_matches_numerical_gradient(spark, awkward_tables):
    checks = networks.gradient_check(spark, awkward_tables).collect()
    assert (
        len(checks) == 71
        and all(row.agrees for row in checks)
        and any(abs(row.measured) > 0.01 for row in checks)
    )


def test_baselines_are_evaluated_on_same_split(spark, awkward_tables, exams):
    train_set, (_, test_labels) = split(exams)
    report = (
        baselines.compare_baselines(spark, awkward_tables, n_iter=20)
        .toPandas()
        .set_index(["dataset", "model"])
    )
    assert (
        list(report.n["test"]) == [len(test_labels)] * 3
        and report.acc["test"].min() > report.acc["test"].max() - 0.03
    )
    losses, (_, costs) = report.log_loss["train"], train(
        [np.zeros((1, 1 + exams.vectors.shape[1]))], *train_set, 1, 20
    )
    assert losses["converged"] == pytest.approx(
        cost(fit_logistic_irls(*train_set), *train_set), abs=1e-6
    )
    assert losses["descent"] == pytest.approx(costs[20])
    assert losses["reduced"] > losses["converged"] - 1e-6
    assert report.n_inputs["train", "reduced"] < exams.vectors.shape[1]
