"""Jobs that store a study's cases, validation lists and scores as bucketed tables for reports that join them often."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.functions.columns import nan_to_null
from casesift.operators.fold_lists import (
    expand_fold_splits,
    list_folds,
    with_listed_folds,
)
from casesift.operators.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    align,
    confusion_counts,
    with_rates,
)
from casesift.plans.inputs import SCORE_KEYS
from casesift.plans.preparation import prepare_cases
from casesift.roles import EXAM_LAYOUT
from casesift.sources.buckets import append_bucketed, read_bucketed, write_bucketed
from casesift.sources.catalog import load
from casesift.sources.scratch import Workspace
from casesift.sources.tables import resolve_output_dir, read_table, write_table


def store_tables(
    cases: DataFrame, lists: DataFrame, scores: DataFrame, store: str, buckets: int = 0
) -> None:
    """Like ``store_study``, but for DataFrames from any source. ``cases`` must already be cleaned."""
    tables = {
        "cases": cases,
        "lists": lists.distinct(),
        "scores": scores.dropDuplicates(SCORE_KEYS),
    }
    buckets = buckets or int(
        cases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    write_bucketed(tables, store, "case_id", buckets)


def store_study(
    spark: SparkSession, data_dir: str, store: str, buckets: int = 0
) -> DataFrame:
    """Store the cleaned ``cases``, their ``lists`` and their ``scores``, co-bucketed by ``case_id``.

    Rows are deduplicated. The bucket count defaults to the number of shuffle partitions. Returns the manifest.
    """
    cases = prepare_cases(spark, data_dir, f"{store}/prepared")
    store_tables(
        cases,
        load(spark, data_dir, "fold_lists"),
        load(spark, data_dir, "case_scores"),
        store,
        buckets,
    )
    return read_table(spark, f"{store}/layout")


def find_new_scores(incoming_df: DataFrame, store: str) -> DataFrame:
    """Return the deduplicated incoming scores whose case and model aren't stored. Only incoming rows are shuffled."""
    scores = read_bucketed(incoming_df.sparkSession, store)["scores"]
    # With the model included, the join key would no longer match the bucket key.
    stored_models_df = (
        scores.groupBy("case_id")
        .agg(F.collect_set("model").alias("known_models"))
        .hint("merge")
    )
    joined_df = incoming_df.select(scores.columns).join(
        stored_models_df, "case_id", "left"
    )
    is_stored = F.array_contains("known_models", F.col("model")).eqNullSafe(True)
    return joined_df.where(~is_stored).select(scores.columns).dropDuplicates(SCORE_KEYS)


def append_scores(incoming_df: DataFrame, store: str) -> None:
    """Append a batch of scores to the store. This is idempotent, and an interrupted run leaves the store unchanged."""
    with Workspace() as workspace:
        if not (
            new_scores_df := workspace.materialize(find_new_scores(incoming_df, store))
        ).isEmpty():
            append_bucketed(new_scores_df, store, "scores")


def store_delivery(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Append ``case_scores`` from ``data_dir`` to a store, never overwriting existing scores. Returns the manifest."""
    append_scores(load(spark, data_dir, "case_scores"), store)
    return read_table(spark, f"{store}/layout")


def _read_store(
    spark: SparkSession, store: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the labelled case ids, lists and scores. The hint forces a sort-merge join, whatever the size estimates."""
    tables = read_bucketed(spark, store)
    return (
        tables["cases"].select("case_id", EXAM_LAYOUT.roles.label).hint("merge"),
        tables["lists"],
        tables["scores"],
    )


def stored_fold_rows(spark: SparkSession, store: str) -> DataFrame:
    """Assign every case to the train or validation split of each stored fold, without a shuffle."""
    cases, lists, _ = _read_store(spark, store)
    splits_df = expand_fold_splits(with_listed_folds(cases, lists), list_folds(lists))
    return splits_df.select("fold", "case_id", "dataset", EXAM_LAYOUT.roles.label)


def stored_alignment(spark: SparkSession, store: str) -> DataFrame:
    """Join the stored scores to the stored cases without a shuffle, keeping unmatched rows from both sides."""
    cases, _, scores = _read_store(spark, store)
    aligned_df = align(cases, scores).withColumn("score", nan_to_null("score"))
    return aligned_df.select(
        "case_id", "model", "status", EXAM_LAYOUT.roles.label, "score"
    )


def fold_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Compute each model's metrics and unscored case count on both splits of every stored fold.

    Labels come from the cases table. Cases are pre-aggregated by validation list membership, so only the counts are
    shuffled and expanded per fold.
    """
    cases, lists, scores = _read_store(spark, store)
    membership_df = with_listed_folds(cases, lists).withColumnRenamed(
        EXAM_LAYOUT.roles.label, "label"
    )
    folds = list_folds(lists)
    scored_df = membership_df.join(
        scores.where(F.col("score").between(0, 1)).hint("merge"), "case_id"
    )
    counts_df = expand_fold_splits(
        scored_df.groupBy("model", "listed_in").agg(*confusion_counts()), folds
    )
    confusion_df = counts_df.groupBy("model", "fold", "dataset").agg(
        *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS]
    )
    sizes_df = (
        expand_fold_splits(membership_df.groupBy("listed_in").count(), folds)
        .groupBy("fold", "dataset")
        .sum("count")
    )
    n_unscored = (F.col("sum(count)") - sum(map(F.col, CONFUSION_COLUMNS))).alias(
        "n_unscored"
    )
    return with_rates(confusion_df.join(sizes_df, ["fold", "dataset"])).select(
        "model", "fold", "dataset", n_unscored, *METRICS
    )


def stored_fold_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``store_study``, then ``fold_metrics`` on the stored tables only. Writes ``store`` and ``report``."""
    output = resolve_output_dir(spark, output, "stored_fold_metrics")
    store_study(spark, data_dir, f"{output}/store")
    return write_table(fold_metrics(spark, f"{output}/store"), f"{output}/report")


JOBS = (
    store_study,
    store_delivery,
    stored_fold_rows,
    stored_alignment,
    fold_metrics,
    stored_fold_metrics,
)
