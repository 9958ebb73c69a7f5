"""Jobs that score with, inspect and train saved neural networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.functions.activations import log_loss
from casesift.operators.experiments import HYPERPARAMS, HYPERPARAMS_SCHEMA
from casesift.operators.fold_lists import get_training_folds
from casesift.operators.frames import create_local_df
from casesift.operators.metrics import METRICS, METRICS_SCHEMA, evaluate
from casesift.operators.scaling import standardize_by
from casesift.operators.scoring import (
    Model,
    score_with_networks,
    score_cases,
    score_vectors,
    compute_scores,
    compute_unit_states,
    with_prediction,
)
from casesift.plans.inputs import (
    HELD_OUT_FOLD,
    panels,
    quarantine_invalid_exams,
    filter_train_split,
    load_valid_panels,
)
from casesift.plans.splitting import listed_panels, split_panels, write_moments
from casesift.roles import PANEL_NUM_FEATURES
from casesift.sources.catalog import load
from casesift.sources.models import (
    read_model,
    read_network,
    read_networks,
    networks_to_dataframe,
)
from casesift.sources.scratch import Workspace
from casesift.sources.tables import resolve_output_dir, write_table
from casesift.training.blocks import TrainingSet
from casesift.training.descent import (
    Fit,
    StopRule,
    run_gradient_descent,
    compute_l2_penalty,
    stalled,
)
from casesift.training.gradients import check_gradient, compute_gradients
from casesift.training.minibatch import fit_minibatches
from casesift.training.network import HIDDEN_ACTIVATIONS, Network
from casesift.training.resumable import descend_resumably
from casesift.training.search import Config

EXAM_NETWORK = "exam_4_2_1"

# The untrained network used to initialize training, and the standard deviation of its random weights.
INITIAL_NETWORK = "start_2_1"
INIT_SCALE = 0.01


def _load_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    return read_network(load(spark, data_dir, "net_weights"), name)


def _load_networks_by_kind(
    spark: SparkSession, data_dir: str, kind: str
) -> dict[str, Network]:
    return read_networks(
        load(spark, data_dir, "net_weights").where(F.col("kind") == kind)
    )


def load_exam_model(
    spark: SparkSession, data_dir: str, name: str = EXAM_NETWORK
) -> Model:
    """Load a saved exam network with the imputation values, category levels and moments of its training cohort."""
    return read_model(
        _load_network(spark, data_dir, name), load(spark, data_dir, "net_inputs")
    )


def write_costs(spark: SparkSession, fit: Fit, output: str) -> None:
    """Write a fit's cost history to ``costs``. The last entry gives the total number of steps."""
    write_table(
        create_local_df(spark, fit.recorded_costs(), "step int, cost double"),
        f"{output}/costs",
    )


def with_fit_metadata(metrics_df: DataFrame, config: Config, fit: Fit) -> DataFrame:
    """Add hyperparameter columns to the metrics, and set the training row's ``cost`` to its value before the last update."""
    hyperparams = F.struct(*map(F.lit, config)).cast(f"struct<{HYPERPARAMS_SCHEMA}>")
    cost = F.when(F.col("dataset") == "train", fit.cost_before_update)
    return metrics_df.withColumns(
        {name: hyperparams[name] for name in HYPERPARAMS}
    ).withColumn("cost", cost)


def score_exams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Score raw exams with ``model``, which defaults to the saved exam network. Writes ``scores`` and ``quarantine``."""
    output = resolve_output_dir(spark, output, "score_exams")
    model = model or load_exam_model(spark, data_dir)
    with Workspace() as workspace:
        accepted_df = quarantine_invalid_exams(spark, data_dir, output, workspace)
        return write_table(
            score_cases(accepted_df, model, ["case_id"]), f"{output}/scores"
        )


def net_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and predicted class of every complete panel under each saved panel network."""
    networks = _load_networks_by_kind(spark, data_dir, "panel")
    scored_df = score_with_networks(
        panels(spark, data_dir, finite=True), networks, ["case_id"]
    )
    return with_prediction(scored_df.select("model", "case_id", "score"))


def net_activations(
    spark: SparkSession, data_dir: str, model: str = "panel_2_2_1"
) -> DataFrame:
    """Compute every unit's pre-activation, activation and derivative for each panel, to diagnose saturation."""
    return compute_unit_states(
        panels(spark, data_dir, finite=True),
        _load_network(spark, data_dir, model),
        ["case_id"],
    )


def net_cost(
    spark: SparkSession, data_dir: str, regs: Sequence[float] = (0.0, 0.5, 1.0, 1.5)
) -> DataFrame:
    """Compute each saved panel network's mean cross-entropy, and its L2-regularized cost for each value in ``regs``."""
    networks = _load_networks_by_kind(spark, data_dir, "panel")
    losses_df = (
        score_with_networks(load_valid_panels(spark, data_dir), networks, ["label"])
        .groupBy("model")
        .agg(
            F.count("*").alias("m"),
            F.avg(log_loss(F.col("score"), F.col("label"))).alias("loss"),
        )
    )
    total_penalties = [
        (name, reg, compute_l2_penalty(network, reg, n=1)[0])
        for name, network in networks.items()
        for reg in regs
    ]
    joined_df = losses_df.join(
        create_local_df(
            spark, total_penalties, "model string, reg double, whole double"
        ),
        "model",
    )
    return joined_df.selectExpr(
        "model", "reg", "m", "loss", "whole / m AS penalty", "loss + whole / m AS cost"
    )


def net_gradient(spark: SparkSession, data_dir: str, reg: float = 2.0) -> DataFrame:
    """Compute the gradient of each saved panel network's regularized cost with respect to every weight and bias."""
    return compute_gradients(
        load_valid_panels(spark, data_dir),
        _load_networks_by_kind(spark, data_dir, "panel"),
        reg,
    )


def gradient_check(
    spark: SparkSession,
    data_dir: str,
    model: str = "panel_2_2_1",
    reg: float = 2.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare a saved network's analytic gradient with a finite-difference estimate, over all valid panels."""
    comparison_df = check_gradient(
        load_valid_panels(spark, data_dir), _load_network(spark, data_dir, model), reg
    )
    return comparison_df.withColumn(
        "agrees", F.abs(F.col("gradient") - F.col("measured")) <= tolerance
    )


def net_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = INITIAL_NETWORK,
    alpha: float = 1.0,
    reg: float = 0.1,
    n_iter: int = 100,
) -> DataFrame:
    """Train a saved network on the unscaled panels with full-batch gradient descent, and return its weights.

    Writes ``weights``, ``costs`` and ``progress``. Rerunning with the same ``output`` resumes from the last checkpoint.
    """
    output = resolve_output_dir(spark, output, "net_fit")
    fit = Fit(_load_network(spark, data_dir, start), alpha, n_iter, reg)
    with TrainingSet(
        load_valid_panels(spark, data_dir), PANEL_NUM_FEATURES
    ) as training_set:
        if training_set.sizes:
            descend_resumably(spark, training_set, [fit], f"{output}/progress")
    write_costs(spark, fit, output)
    weights_df = networks_to_dataframe(
        spark, {start: fit.network} if fit.finished else {}
    )
    return write_table(weights_df, f"{output}/weights").drop("model")


def _train_on_panels(
    spark: SparkSession,
    data_dir: str,
    fits: Sequence[Fit],
    stop: StopRule | None = None,
) -> None:
    with TrainingSet(
        load_valid_panels(spark, data_dir), PANEL_NUM_FEATURES
    ) as training_set:
        if training_set.sizes:
            run_gradient_descent(training_set, fits, stop)


def compare_activations(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, n_iter: int = 100
) -> DataFrame:
    """Train every initial network with tanh and with ReLU hidden units, and return the cost curves."""
    fits = {
        (name, activation): Fit(
            Network(network.shape.with_activation(activation), network.weights),
            alpha,
            n_iter,
        )
        for name, network in _load_networks_by_kind(spark, data_dir, "start").items()
        for activation in HIDDEN_ACTIVATIONS
    }
    _train_on_panels(spark, data_dir, list(fits.values()))
    cost_rows = [
        (*variant, *step_and_cost)
        for variant, fit in fits.items()
        for step_and_cost in fit.history.items()
    ]
    return create_local_df(
        spark, cost_rows, "model string, activation string, step int, cost double"
    )


def net_fit_early_stop(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.01, 0.05, 0.1, 0.5, 1.0),
    n_iter: int = 10_000,
) -> DataFrame:
    """Train with each learning rate, stopping early when the cost improves by less than 0.001 over ten steps."""
    initial_network = _load_network(spark, data_dir, INITIAL_NETWORK)
    fits = [Fit(initial_network, alpha, n_iter) for alpha in alphas]
    _train_on_panels(spark, data_dir, fits, stalled)
    summary_rows = [
        (fit.alpha, fit.step, fit.history[0], fit.history[fit.step])
        for fit in fits
        if fit.finished
    ]
    return create_local_df(
        spark, summary_rows, "alpha double, n_steps int, first_cost double, cost double"
    )


def net_fit_minibatch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "start_8_1",
) -> DataFrame:
    """Train a saved network on shuffled mini-batches for a few epochs. Writes ``weights`` and ``costs``."""
    output = resolve_output_dir(spark, output, "net_fit_minibatch")
    network, costs = fit_minibatches(
        load_valid_panels(spark, data_dir), _load_network(spark, data_dir, start)
    )
    write_table(
        create_local_df(spark, enumerate(costs), "passes int, cost double"),
        f"{output}/costs",
    )
    return write_table(
        networks_to_dataframe(spark, {start: network} if costs else {}),
        f"{output}/weights",
    ).drop("model")


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alpha: float = 1.0,
    reg: float = 0.0,
    n_iter: int = 100,
) -> DataFrame:
    """Train the initial network on the scaled training panels, and evaluate it on the training and holdout splits.

    Writes ``weights``, ``moments`` and ``costs``.
    """
    output = resolve_output_dir(spark, output, "run_experiment")
    cases_df, scaler = split_panels(spark, data_dir)
    if not scaler:
        return create_local_df(
            spark,
            [],
            f"dataset string, {HYPERPARAMS_SCHEMA}, {METRICS_SCHEMA}, cost double",
        )
    fit = Fit(_load_network(spark, data_dir, INITIAL_NETWORK), alpha, n_iter, reg)
    with TrainingSet(
        filter_train_split(cases_df), PANEL_NUM_FEATURES, scalers={0: scaler}
    ) as training_set:
        run_gradient_descent(training_set, [fit])
    write_table(
        networks_to_dataframe(spark, {INITIAL_NETWORK: fit.network}),
        f"{output}/weights",
    )
    write_moments(spark, {HELD_OUT_FOLD: scaler}, output)
    write_costs(spark, fit, output)
    config = Config(fit.network.shape.arch, INIT_SCALE, alpha, n_iter, reg)
    metrics_df = evaluate(score_vectors(cases_df, fit.network, scaler), ["dataset"])
    return with_fit_metadata(metrics_df, config, fit).select(
        "dataset", *HYPERPARAMS, *METRICS, "cost"
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, alpha: float = 1.1, n_iter: int = 100
) -> DataFrame:
    """Score each panel in ``fold_lists`` with a scaler and network that were fitted without its fold."""
    cases_df, scalers = listed_panels(spark, data_dir)
    if not scalers:
        return create_local_df(
            spark, [], "fold int, case_id long, label int, score double, predicted int"
        )
    initial_network = _load_network(spark, data_dir, INITIAL_NETWORK)
    fits = [Fit(initial_network, alpha, n_iter, cohort=fold) for fold in scalers]
    with TrainingSet(
        cases_df, PANEL_NUM_FEATURES, get_training_folds(list(scalers)), scalers
    ) as training_set:
        run_gradient_descent(training_set, fits)
    holdout_df = standardize_by(
        cases_df.withColumn("fold", F.explode("listed_in")), "fold", scalers
    )
    scores_by_fold = F.map_from_arrays(
        F.lit(list(scalers)), compute_scores([fit.network for fit in fits])
    )
    return with_prediction(
        holdout_df.select(
            "fold", "case_id", "label", scores_by_fold[F.col("fold")].alias("score")
        )
    )


JOBS = (
    score_exams,
    net_score,
    net_activations,
    net_cost,
    net_gradient,
    gradient_check,
    net_fit,
    compare_activations,
    net_fit_early_stop,
    net_fit_minibatch,
    run_experiment,
    out_of_fold_scores,
)
