"""Jobs that evaluate predicted probabilities from external models against follow-up outcomes."""

from pyspark.sql import DataFrame, SparkSession

from casesift.functions.cells import binary_label
from casesift.functions.columns import nan_to_null
from casesift.operators.metrics import (
    align,
    find_best_thresholds,
    evaluate,
    evaluate_with_auc,
    get_highest_losses,
    summarise_loss,
    compute_roc_points,
)
from casesift.operators.paired_areas import compare_aucs
from casesift.operators.sketches import approx_roc
from casesift.plans.inputs import SCORE_KEYS, load_accepted_exams, filter_valid_scores
from casesift.roles import EXAM_LAYOUT
from casesift.sources.catalog import load
from casesift.sources.scratch import materialize


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(load(spark, data_dir, "case_scores")).dropDuplicates(
        SCORE_KEYS
    )


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join scores to cases, keeping unscored cases and scores with no matching case."""
    outcomes_df = load_accepted_exams(spark, data_dir, cells=[EXAM_LAYOUT.outcome])
    cases_df = outcomes_df.select(
        "case_id", binary_label(EXAM_LAYOUT.outcome).alias(EXAM_LAYOUT.roles.label)
    )
    scores_df = load(spark, data_dir, "case_scores").select(
        "case_id", "model", nan_to_null("score").alias("score")
    )
    aligned_df = align(cases_df, scores_df.dropDuplicates(SCORE_KEYS))
    return aligned_df.select(
        "case_id", "model", "status", EXAM_LAYOUT.roles.label, "score"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics, treating scores above 0.5 as positive."""
    return evaluate(_scores(spark, data_dir), ["model"])


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model."""
    scores_df = materialize(_scores(spark, data_dir).select("model", "label", "score"))
    return evaluate_with_auc(scores_df, ["model"]).select(
        "model", "n_pos", "n_neg", "score_auc"
    )


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for an AUC difference on the cases both scored, with Bonferroni correction."""
    return compare_aucs(_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return compute_roc_points(_scores(spark, data_dir), ["model"])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve (101 points) and AUC to within 0.001, regardless of the number of scores."""
    return approx_roc(_scores(spark, data_dir), ["model"])


def score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per model and class, which reveals overconfidence that threshold-based metrics miss."""
    return summarise_loss(_scores(spark, data_dir), ["model", "label"])


def costliest_scores(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each model's highest-loss predictions, with their loss and its gradient, to prioritize for review."""
    return get_highest_losses(_scores(spark, data_dir), ["model"], count)


def threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes the sum of sensitivity and specificity for each model."""
    return find_best_thresholds(_scores(spark, data_dir), ["model"])


def metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per site to show where it fails to generalize. Unknown sites form one group."""
    sites_df = (
        load(spark, data_dir, "exams")
        .select("case_id", "site_id")
        .dropDuplicates(["case_id"])
    )
    site_scores_df = (
        _scores(spark, data_dir)
        .join(sites_df, "case_id", "left")
        .select("model", "site_id", "label", "score")
    )
    return evaluate_with_auc(materialize(site_scores_df), ["model", "site_id"]).drop(
        "n_pos", "n_neg"
    )


JOBS = (
    align_scores,
    classification_metrics,
    score_auc,
    paired_auc_test,
    roc_curve,
    approx_roc_curve,
    score_log_loss,
    costliest_scores,
    threshold_choice,
    metrics_by_site,
)
