"""Jobs that train a model for serving, run batch inference with it, and measure feature importance by ablation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casesift.functions.activations import log_loss, predicted
from casesift.functions.cells import binary_label
from casesift.operators.cleaning import parse_lines
from casesift.operators.encoding import build_input_vector
from casesift.operators.frames import create_local_df, repartition_if_small
from casesift.operators.imputation import impute_missing
from casesift.operators.metrics import (
    METRICS_SCHEMA,
    find_best_thresholds,
    evaluate_with_auc,
)
from casesift.operators.scoring import Model, score_cases, score_vectors, compute_scores
from casesift.plans.inputs import (
    load_accepted_exams,
    build_exam_design,
    filter_train_split,
)
from casesift.plans.networks import load_exam_model, write_costs
from casesift.plans.preparation import quarantine_lines
from casesift.roles import EXAM_LAYOUT, CaseLayout
from casesift.session import defaults, arrow_batch_settings
from casesift.sources.case_files import read_numbered_case_files
from casesift.sources.catalog import load
from casesift.sources.models import load_model, read_network, save_model
from casesift.sources.scratch import Workspace, materialize
from casesift.sources.tables import resolve_output_dir, write_table
from casesift.training.blocks import TrainingSet
from casesift.training.descent import Fit, run_gradient_descent
from casesift.training.network import Network

# Changes in mean loss below this tolerance are floating-point noise and are reported as 0.
_MIN_CHANGE = 1e-12


def train_exam_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "start_8_1",
    activation: str = "relu",
    n_iter: int = 100,
    alpha: float = 1.0,
    drop_first: bool = True,
) -> DataFrame:
    """Train a network on the exams from stored initial weights, and tune its threshold on the validation split.

    Writes ``model``, with everything needed for inference, and ``costs``. Returns the threshold and its validation
    metrics. If either split is missing a class or an input has no values, no model is saved and the result is empty.
    """
    output = resolve_output_dir(spark, output, "train_exam_model")
    design = build_exam_design(spark, data_dir, held_out="val", drop_first=drop_first)
    if (
        design.valueless
        or design.cleaned.select("dataset", design.label).distinct().count() < 4
    ):
        return create_local_df(
            spark, [], f"dataset string, threshold double, {METRICS_SCHEMA}"
        )

    vectors_df = design.vectors("case_id", "dataset")
    shape, weights = read_network(
        load(spark, data_dir, "net_weights"), start
    ).with_width(design.width)
    fit = Fit(Network(shape.with_activation(activation), weights), alpha, n_iter)
    with TrainingSet(filter_train_split(vectors_df), design.width) as training_set:
        scaler = training_set.standardize()[0]
        run_gradient_descent(training_set, [fit])
    write_costs(spark, fit, output)

    val_scores_df = score_vectors(
        vectors_df.where("dataset = 'val'"), fit.network, scaler
    )
    with defaults(spark, arrow_batch_settings(design.width)):
        threshold_df = materialize(find_best_thresholds(val_scores_df, ["dataset"]))
    model = Model(
        fit.network, design.inputs, design.modes, scaler, threshold_df.first().threshold
    )
    save_model(spark, model, f"{output}/model")
    return threshold_df


def _classify(
    parsed_df: DataFrame,
    model: Model,
    output: str,
    keep: Sequence[str],
    layout: CaseLayout,
) -> DataFrame:
    with Workspace() as workspace:
        scored_df = score_cases(
            quarantine_lines(parsed_df, output, [*keep, *layout.features], workspace),
            model,
            keep,
        )
        predictions_df = scored_df.select(
            *keep, "score", F.lit(model.threshold).alias("threshold"), "predicted"
        )
        return write_table(predictions_df, f"{output}/predictions")


def classify_lines(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every accepted line of ``exam_lines`` with a saved model. Writes ``predictions`` and ``quarantine``."""
    model = load_model(spark, model_dir)
    parsed_df = parse_lines(
        repartition_if_small(load(spark, data_dir, "exam_lines")), EXAM_LAYOUT
    )
    return _classify(
        parsed_df,
        model,
        resolve_output_dir(spark, output, "classify_lines"),
        ["line_id"],
        EXAM_LAYOUT,
    )


def classify_case_files(
    spark: SparkSession,
    path: str,
    model_dir: str,
    output: str | None = None,
    layout: CaseLayout = EXAM_LAYOUT,
) -> DataFrame:
    """Classify every accepted line of headerless CSV files with a saved model, without fitting anything on them.

    Rows in both ``predictions`` and ``quarantine`` are identified by ``file_name`` and ``line_number``.
    """
    model = load_model(spark, model_dir)
    output = resolve_output_dir(spark, output, "classify_case_files")
    with Workspace() as workspace:
        parsed_df = read_numbered_case_files(spark, path, layout, workspace)
        return _classify(
            parsed_df, model, output, ["file_name", "line_number"], layout
        ).drop("threshold")


def train_save_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``train_exam_model``, then ``classify_lines`` with the saved model. Returns no rows if none was trained."""
    output = resolve_output_dir(spark, output, "train_save_score")
    if train_exam_model(spark, data_dir, output).isEmpty():
        empty_df = create_local_df(
            spark, [], "line_id long, score double, threshold double, predicted int"
        )
        return write_table(empty_df, f"{output}/predictions")
    return classify_lines(spark, data_dir, f"{output}/model", output)


def feature_ablation(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Evaluate a saved model on the labelled exams with each ``feature`` in turn treated as missing in every row.

    The row with a null feature is the baseline, and ``n_flipped`` counts the predictions that differ from it.
    All variants are scored in one scan, without retraining.
    """
    model = model or load_exam_model(spark, data_dir)
    scores = compute_scores(
        [model.network, *map(model.without, EXAM_LAYOUT.features)],
        model.scaler,
        build_input_vector(model.inputs),
    )
    exams_df = impute_missing(
        load_accepted_exams(spark, data_dir, keep=()).dropna(
            subset=[EXAM_LAYOUT.outcome]
        ),
        model.modes,
    )
    with defaults(spark, arrow_batch_settings(len(model.inputs))):
        wide_df = materialize(
            exams_df.select(
                binary_label(EXAM_LAYOUT.outcome).alias("label"), scores.alias("scores")
            )
        )
    variant_scores = F.posexplode("scores").alias("variant", "score")
    scored_df = wide_df.select(
        "label", F.col("scores")[0].alias("baseline"), variant_scores
    )

    variant_pred, baseline_pred = (
        predicted(F.col(name), model.threshold) for name in ("score", "baseline")
    )
    losses_df = scored_df.groupBy("variant").agg(
        F.count("*").alias("n"),
        F.avg(log_loss(F.col("score"), F.col("label"))).alias("log_loss"),
        F.count_if(variant_pred != baseline_pred).alias("n_flipped"),
    )
    # The window partition is small: one row per feature, plus the baseline.
    loss_delta = F.col("log_loss") - F.first("log_loss").over(
        Window.partitionBy("n").orderBy("variant")
    )
    return losses_df.join(
        evaluate_with_auc(scored_df, ["variant"], model.threshold), "variant"
    ).select(
        F.get(F.lit(EXAM_LAYOUT.features), F.col("variant") - 1).alias("feature"),
        "n",
        "log_loss",
        F.when(F.abs(loss_delta) < _MIN_CHANGE, 0.0)
        .otherwise(loss_delta)
        .alias("loss_increase"),
        "acc",
        "score_auc",
        "n_flipped",
    )


JOBS = (
    train_exam_model,
    classify_lines,
    classify_case_files,
    train_save_score,
    feature_ablation,
)
