"""Binary classification metrics. Inputs have a ``score`` and a 0/1 ``label``; class 1 is positive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casesift.functions.activations import (
    DECISION_THRESHOLD,
    log_loss,
    log_loss_derivative,
    predicted,
)
from casesift.operators.ordered import (
    group_sum,
    materialize_sorted,
    next_value,
    row_number,
    cumulative_sum,
    with_window_columns,
)
from casesift.operators.score_ranges import range_counts
from casesift.operators.significance import merge_runs
from casesift.operators.tally import count_values

RATE_COLUMNS = ("roc_auc", "sens", "spec", "acc")
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRICS = (*RATE_COLUMNS, *CONFUSION_COLUMNS)
CONFUSION_SCHEMA = "tn long, fp long, fn long, tp long"
RATES_SCHEMA = "roc_auc double, sens double, spec double, acc double"
METRICS_SCHEMA = f"{RATES_SCHEMA}, {CONFUSION_SCHEMA}"


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return the aggregate expressions for ``CONFUSION_COLUMNS``."""
    cell_index = 2 * F.col("label") + predicted(F.col("score"), threshold)
    return [
        F.count_if(cell_index == index).alias(name)
        for index, name in enumerate(CONFUSION_COLUMNS)
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``RATE_COLUMNS`` to confusion counts. A rate is null when its denominator is 0.

    ``roc_auc`` is the area under the ROC curve of the 0/1 predictions, which equals the balanced accuracy.
    The AUC of the raw scores is called ``score_auc``.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    acc = F.try_divide(tn + tp, tn + fp + fn + tp)
    return counts.withColumns(
        {"roc_auc": (sens + spec) / 2, "sens": sens, "spec": spec, "acc": acc}
    )


def evaluate(
    scored: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``METRICS`` for each group. Also supports streaming DataFrames."""
    return with_rates(scored.groupBy(*keys).agg(*confusion_counts(threshold))).select(
        *keys, *METRICS
    )


def evaluate_with_loss(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count ``n``, ``METRICS`` and mean ``log_loss`` for each group."""
    mean_loss = F.avg(log_loss(F.col("score"), F.col("label"))).alias("log_loss")
    counts = scored.groupBy(*keys).agg(
        F.count("*").alias("n"), *confusion_counts(), mean_loss
    )
    return with_rates(counts).select(*keys, "n", *METRICS, "log_loss")


def evaluate_with_auc(
    scored: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute ``METRICS``, ``n_pos``, ``n_neg`` and the exact ``score_auc`` for each group.

    ``scored`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    runs = range_counts(scored, keys, threshold).withColumn("spread", F.lit(0.0))
    negatives, positives = F.col("n0"), F.col("n1")
    n_pairs = negatives.cast("double") * positives
    totals = merge_runs(runs, keys, "_range", ["fp", "tp"]).withColumns(
        {
            "tn": negatives - F.col("fp"),
            "fn": positives - F.col("tp"),
            "score_auc": F.try_divide(n_pairs - F.col("u"), n_pairs),
        }
    )
    return with_rates(totals).select(
        *keys, *METRICS, positives.alias("n_pos"), negatives.alias("n_neg"), "score_auc"
    )


def summarise_loss(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's row count, mean and maximum log loss, and number of fully confident wrong predictions."""
    score, label = F.col("score"), F.col("label")
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(log_loss(score, label)).alias("log_loss"),
        F.max(log_loss(score, label)).alias("max_loss"),
        F.count_if(score == 1 - label).alias("n_certain_wrong"),
    )


def get_highest_losses(
    scored: DataFrame, keys: Sequence[str], count: int, key: str = "case_id"
) -> DataFrame:
    """Return each group's top ``count`` cases by ``loss``, with its derivative with respect to the score as ``slope``.

    Spark also applies the ``row_number`` limit before the shuffle, so large groups do not cause skew.
    """
    score, label = F.col("score"), F.col("label")
    losses = scored.withColumns(
        {"loss": log_loss(score, label), "slope": log_loss_derivative(score, label)}
    )
    ranked = losses.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("loss"), key)),
    )
    return ranked.where(F.col("rank") <= count).select(
        *keys, "rank", key, "label", "score", "loss", "slope"
    )


def _count_by_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct score ``value``, descending, with ``fp`` and ``tp`` counting scores at or above it."""
    return with_window_columns(
        materialize_sorted(
            count_values(scored, keys, "score"), keys, [F.desc("value")]
        ),
        keys,
        fp=cumulative_sum("n0"),
        tp=cumulative_sum("n1"),
        negatives=group_sum("n0"),
        positives=group_sum("n1"),
        next0=next_value("n0"),
        next1=next_value("n1"),
    )


def compute_roc_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve of each group, with ``point`` numbering the points from the origin.

    A point with equal incoming and outgoing steps is dropped, since it does not change the curve.
    The origin's threshold is the highest score plus 1.
    """
    is_first = F.col("fp") + F.col("tp") == F.col("n0") + F.col("n1")
    is_redundant = F.col("n0").eqNullSafe(F.col("next0")) & F.col("n1").eqNullSafe(
        F.col("next1")
    )
    vertices = with_window_columns(
        _count_by_threshold(scored, keys).where(is_first | ~is_redundant),
        keys,
        point=row_number(),
    )

    vertex = F.struct("point", F.col("value").alias("threshold"), "fp", "tp")
    zero = F.lit(0).cast("long")
    origin = F.struct(
        zero.alias("point"),
        (F.col("value") + 1).alias("threshold"),
        zero.alias("fp"),
        zero.alias("tp"),
    )
    points = F.inline(
        F.when(is_first, F.array(origin, vertex)).otherwise(F.array(vertex))
    )
    return (
        vertices.select(*keys, points, "negatives", "positives")
        .withColumns(
            {
                "fpr": F.try_divide("fp", "negatives"),
                "tpr": F.try_divide("tp", "positives"),
            }
        )
        .drop("negatives", "positives")
    )


def find_best_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the optimal decision threshold and its ``METRICS`` for each group that has both classes.

    Scores strictly above the threshold predict 1. It maximizes sensitivity plus specificity (Youden's J),
    compared in exact arithmetic; ties go to the lowest threshold.
    """
    candidates = (
        _count_by_threshold(scored, keys)
        .where("negatives > 0 AND positives > 0")
        .withColumns({"fp": F.col("fp") - F.col("n0"), "tp": F.col("tp") - F.col("n1")})
        .withColumns(
            {
                "tn": F.col("negatives") - F.col("fp"),
                "fn": F.col("positives") - F.col("tp"),
            }
        )
    )
    tp, tn, negatives, positives = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("tp", "tn", "negatives", "positives")
    )
    sort_key = F.struct(tp * negatives + tn * positives, -F.col("value"))
    best_candidate = F.max_by(
        F.struct(F.col("value").alias("threshold"), *CONFUSION_COLUMNS), sort_key
    )
    best_thresholds = (
        candidates.groupBy(*keys)
        .agg(best_candidate.alias("choice"))
        .select(*keys, "choice.*")
    )
    return with_rates(best_thresholds).select(*keys, "threshold", *METRICS)


def align(cases: DataFrame, scores: DataFrame, key: str = "case_id") -> DataFrame:
    """Full outer join cases and scores on ``key``, adding a ``status`` of 'matched', 'no_case' or 'unscored'."""
    joined = cases.withColumn("_is_case", F.lit(True)).join(
        scores.withColumn("_is_score", F.lit(True)), key, "full"
    )
    status = (
        F.when(F.isnull("_is_case"), "no_case")
        .when(F.isnull("_is_score"), "unscored")
        .otherwise("matched")
    )
    return joined.withColumn("status", status).drop("_is_case", "_is_score")
