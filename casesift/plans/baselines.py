"""Logistic regression jobs, used as a baseline for the networks and for feature selection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.corrections import SIGNIFICANCE_LEVEL, bonferroni
from casesift.operators.encoding import create_inputs_df
from casesift.operators.frames import create_local_df
from casesift.operators.metrics import METRICS_SCHEMA, evaluate_with_loss
from casesift.operators.scaling import Scaler
from casesift.operators.scoring import Model, score_with_networks, score_vectors
from casesift.operators.significance import mann_whitney
from casesift.operators.tally import count_values
from casesift.plans.inputs import (
    HELD_OUT_FOLD,
    Design,
    build_exam_design,
    filter_train_split,
)
from casesift.plans.markers import explode_marker_values
from casesift.plans.splitting import split_panels, write_moments
from casesift.roles import PANEL_NUM_FEATURES
from casesift.session import defaults, arrow_batch_settings
from casesift.sources.models import save_model, networks_to_dataframe
from casesift.sources.scratch import materialize
from casesift.sources.tables import resolve_output_dir, write_table
from casesift.training.blocks import TrainingSet
from casesift.training.descent import Fit, run_gradient_descent
from casesift.training.elimination import eliminate_features
from casesift.training.grouped import fit_per_group
from casesift.training.logistic import LogisticFit, fit_logistic
from casesift.training.network import Network

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = f"dataset string, n long, {METRICS_SCHEMA}, log_loss double"


def _split_exams(
    spark: SparkSession, data_dir: str, *keep: str
) -> tuple[Design, DataFrame]:
    """Return the exam design and its train/test vectors. The vectors are empty if any input is entirely null."""
    design = build_exam_design(spark, data_dir, ["case_id", *keep], held_out="test")
    if design.valueless:
        _log.warning(
            "No exam has a value for %s, so there is nothing to train on",
            ", ".join(design.valueless),
        )
        design = design._replace(
            cleaned=design.cleaned.limit(0), modes=dict.fromkeys(design.modes, 0.0)
        )
    return design, design.vectors("case_id", "dataset", *keep)


def _evaluate_network(cases: DataFrame, network: Network, scaler: Scaler) -> DataFrame:
    return evaluate_with_loss(score_vectors(cases, network, scaler), ["dataset"])


def _save_exam_model(
    spark: SparkSession, design: Design, network: Network, scaler: Scaler, output: str
) -> None:
    coefficient_rows = zip(
        ["intercept", *(spec.name for spec in design.inputs)],
        network.weights,
        strict=True,
    )
    write_table(
        create_local_df(
            spark, coefficient_rows, "input_name string, coefficient double"
        ),
        f"{output}/coefficients",
    )
    save_model(
        spark, Model(network, design.inputs, design.modes, scaler), f"{output}/model"
    )


def logreg_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit unregularized logistic regression on the exams to convergence. Writes ``coefficients`` and ``model``."""
    design, cases = _split_exams(spark, data_dir)
    fit = LogisticFit(list(range(design.width)))
    with TrainingSet(filter_train_split(cases), design.width) as training_set:
        if not (scaler := training_set.standardize().get(0)):
            return create_local_df(spark, [], _REPORT_SCHEMA)
        fit_logistic(training_set, [fit])
    network = fit.network(design.width)
    _save_exam_model(
        spark,
        design,
        network,
        scaler,
        resolve_output_dir(spark, output, "logreg_report"),
    )
    return _evaluate_network(cases, network, scaler)


def logreg_descent_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alpha: float = 1.0,
    n_iter: int = 100,
) -> DataFrame:
    """Fit logistic regression on the exams with ``n_iter`` gradient steps. Writes ``coefficients`` and ``model``."""
    design, cases = _split_exams(spark, data_dir)
    fit = Fit(Network.blank(design.width), alpha, n_iter)
    with TrainingSet(filter_train_split(cases), design.width) as training_set:
        if not (scaler := training_set.standardize().get(0)):
            return create_local_df(
                spark, [], f"dataset string, n long, {METRICS_SCHEMA}, cost double"
            )
        run_gradient_descent(training_set, [fit], floored=False)
    _save_exam_model(
        spark,
        design,
        fit.network,
        scaler,
        resolve_output_dir(spark, output, "logreg_descent_report"),
    )
    cost = F.when(F.col("dataset") == "train", fit.cost_before_update)
    return (
        _evaluate_network(cases, fit.network, scaler)
        .drop("log_loss")
        .withColumn("cost", cost)
    )


def compare_baselines(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, n_iter: int = 100
) -> DataFrame:
    """Compare the three logistic regression baselines on the same exams, reporting how many inputs each uses.

    ``model`` is 'converged', 'descent' (a fixed number of gradient steps) or 'reduced' (after feature elimination).
    """
    design, cases = _split_exams(spark, data_dir)
    converged_fit = LogisticFit(list(range(design.width)))
    descent_fit = Fit(Network.blank(design.width), alpha, n_iter)
    with TrainingSet(filter_train_split(cases), design.width) as training_set:
        if not (scaler := training_set.standardize().get(0)):
            return create_local_df(
                spark, [], f"model string, n_inputs int, {_REPORT_SCHEMA}"
            )
        fit_logistic(training_set, [converged_fit])
        run_gradient_descent(training_set, [descent_fit], floored=False)
    rfe_result = eliminate_features(filter_train_split(cases), scaler)
    models = {
        "converged": converged_fit.network(design.width),
        "descent": descent_fit.network,
        "reduced": rfe_result.model,
    }
    n_inputs = F.when(F.col("model") == "reduced", rfe_result.n_selected).otherwise(
        design.width
    )
    scored = score_with_networks(
        cases, models, ["dataset", "label"], scaler
    ).withColumn("n_inputs", n_inputs)
    with defaults(spark, arrow_batch_settings(design.width)):
        return materialize(evaluate_with_loss(scored, ["model", "n_inputs", "dataset"]))


def site_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alpha: float = 1.0,
    n_iter: int = 100,
) -> DataFrame:
    """Fit one logistic regression model per site and evaluate it on that site's held-out exams.

    Writes ``models``, with each site's coefficients and scaling moments, and ``inputs``, which maps positions to names.
    """
    output = resolve_output_dir(spark, output, "site_models")
    design, cases = _split_exams(spark, data_dir, "site_id")
    write_table(create_inputs_df(spark, design.inputs), f"{output}/inputs")
    models = write_table(
        fit_per_group(cases, "site_id", design.width, alpha, n_iter), f"{output}/models"
    )
    return models.drop("coefficients", "mean", "std")


def screened_logreg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit logistic regression on the markers selected by a Mann-Whitney U test on the training panels. Writes ``metrics``.

    Marker -1 is the intercept.
    """
    schema = "marker int, u double, coefficient double"
    cases, scaler = split_panels(spark, data_dir)
    if not scaler:
        return create_local_df(spark, [], schema)
    # Standardization preserves the order of a marker's values, so they can be ranked unscaled.
    test_results = mann_whitney(
        count_values(explode_marker_values(filter_train_split(cases)), ["marker"]),
        ["marker"],
    )
    significant = test_results.where(
        bonferroni(F.col("p"), PANEL_NUM_FEATURES) < SIGNIFICANCE_LEVEL
    )
    # Safe to collect: at most one row per marker.
    selected = sorted(significant.select("marker", "u").collect())
    fit = LogisticFit([row.marker for row in selected])
    with TrainingSet(
        filter_train_split(cases), PANEL_NUM_FEATURES, scalers={0: scaler}
    ) as training_set:
        fit_logistic(training_set, [fit])
    metrics = _evaluate_network(cases, fit.network(PANEL_NUM_FEATURES), scaler)
    write_table(
        metrics, f"{resolve_output_dir(spark, output, 'screened_logreg')}/metrics"
    )
    return create_local_df(
        spark,
        [
            (*term, coef)
            for term, coef in zip([(-1, None), *selected], fit.coefficients)
        ],
        schema,
    )


def feature_elimination(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the markers by recursive feature elimination and choose how many to keep by cross-validation.

    ``cv_acc`` is the accuracy using the top ``rank`` markers. Writes the reduced model's ``weights`` and ``metrics``.
    """
    output = resolve_output_dir(spark, output, "feature_elimination")
    schema = "marker int, rank int, cv_acc double, selected boolean"
    cases, scaler = split_panels(spark, data_dir)
    if not scaler:
        return create_local_df(spark, [], schema)
    result = eliminate_features(filter_train_split(cases), scaler)
    write_table(
        networks_to_dataframe(spark, {"reduced": result.model}), f"{output}/weights"
    )
    write_moments(spark, {HELD_OUT_FOLD: scaler}, output)
    write_table(_evaluate_network(cases, result.model, scaler), f"{output}/metrics")
    ranked = enumerate(zip(result.ranking, result.cv_accuracies, strict=True), start=1)
    rows = [
        (marker, rank, accuracy, rank <= result.n_selected)
        for rank, (marker, accuracy) in ranked
    ]
    return create_local_df(spark, rows, schema)


JOBS = (
    logreg_report,
    logreg_descent_report,
    compare_baselines,
    site_models,
    screened_logreg,
    feature_elimination,
)
