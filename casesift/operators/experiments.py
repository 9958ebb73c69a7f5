"""Aggregate, rank, pivot and deduplicate the experiment log of fitted configurations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casesift.functions.columns import nan_to_null
from casesift.operators.frames import broadcast_if_small, collect_bounded
from casesift.operators.metrics import METRICS, METRICS_SCHEMA, RATE_COLUMNS
from casesift.operators.ordered import (
    materialize_sorted,
    row_number,
    with_window_columns,
)

# Columns that identify a configuration: layer sizes, initial weight scale, learning rate, iterations, regularisation.
HYPERPARAMS = ("arch", "init", "alpha", "n_iter", "reg")
HYPERPARAMS_SCHEMA = "arch string, init double, alpha double, n_iter long, reg double"

# One logged result: a configuration's metrics on one dataset of one fold.
RESULT_COLUMNS = (
    "search_id",
    "grid",
    "fold",
    "dataset",
    *HYPERPARAMS,
    *METRICS,
    "cost",
)
RESULT_TAGS_SCHEMA = "search_id long, grid string, fold int, dataset string"
RESULT_SCHEMA = (
    f"{RESULT_TAGS_SCHEMA}, {HYPERPARAMS_SCHEMA}, {METRICS_SCHEMA}, cost double"
)

# Configurations are compared within the same search and dataset.
SEARCH_DATASET_KEYS = ("search_id", "dataset")

FIT_KEYS = ("search_id", "dataset", "fold", *HYPERPARAMS)
LATEST_RESULTS_SCHEMA = (
    f"search_id long, dataset string, fold int, {HYPERPARAMS_SCHEMA}, "
    f"logged_at timestamp_ntz, {METRICS_SCHEMA}, cost double"
)

# Zero to two hidden layers of 2, 4, 8 or 16 units each, ordered by complexity.
STANDARD_HIDDEN_LAYERS = [
    list(hidden)
    for depth in range(3)
    for hidden in product((2, 4, 8, 16), repeat=depth)
]
STANDARD_ARCHITECTURES = tuple(
    "_".join(map(str, (*hidden, 1))) for hidden in STANDARD_HIDDEN_LAYERS
)

REPORT_DECIMALS = 4
MAX_PIVOT_COLUMNS = 1_000

# Round means to this precision before comparing them, so floating-point summation order can't break a tie.
COMPARISON_DECIMALS = 10


def normalize_floats(results: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0, so equal results have the same binary representation."""
    return results.withColumns(
        {
            name: nan_to_null(name) + 0.0
            for name, dtype in results.dtypes
            if dtype == "double"
        }
    )


def has_hyperparams() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in HYPERPARAMS))


def deduplicate_results(log: DataFrame) -> DataFrame:
    """Deduplicate logged results, ignoring their timestamps."""
    return normalize_floats(log.select(*RESULT_COLUMNS)).distinct()


def filter_valid_rows(
    log: DataFrame, datasets: Sequence[str] = ("train", "val")
) -> DataFrame:
    """Keep rows in ``datasets`` with a complete configuration and drop the timestamp. Supports streaming input."""
    results = normalize_floats(log.select(*RESULT_COLUMNS))
    return results.where(
        F.col("dataset").isin(*datasets) & has_hyperparams() & (F.col("n_iter") > 0)
    )


def get_valid_results(
    log: DataFrame, datasets: Sequence[str] = ("train", "val")
) -> DataFrame:
    """Deduplicate the output of ``filter_valid_rows``. Reruns with different metrics are all kept."""
    return filter_valid_rows(log, datasets).distinct()


def compute_config_means(
    results: DataFrame, group_cols: Sequence[str] = SEARCH_DATASET_KEYS
) -> DataFrame:
    """Compute each configuration's unweighted mean metrics and cost across folds."""
    mean_cols = [F.avg(name).alias(name) for name in (*METRICS, "cost")]
    return results.groupBy(*group_cols, *HYPERPARAMS).agg(
        F.count("*").alias("n_rows"), *mean_cols
    )


def get_ranking_order() -> list[Column]:
    """Return sort keys for descending mean AUC, nulls last, with ties broken by hyperparameters."""
    auc = F.bround("roc_auc", COMPARISON_DECIMALS)
    return [auc.isNull(), -auc, *map(F.col, HYPERPARAMS)]


def rank_configs(
    means: DataFrame, group_cols: Sequence[str] = SEARCH_DATASET_KEYS
) -> DataFrame:
    """Add a 1-based ``rank`` without gaps or ties, and ``log10_n_iter``, to the output of ``compute_config_means``."""
    ranked = with_window_columns(
        materialize_sorted(means.drop("cost"), group_cols, get_ranking_order()),
        group_cols,
        rank=row_number(),
    )
    log10_n_iter = F.log10("n_iter").alias("log10_n_iter")
    return ranked.select(
        *group_cols,
        *HYPERPARAMS,
        log10_n_iter,
        "n_rows",
        *METRICS,
        F.col("rank").cast("int"),
    )


def get_top_configs(
    means: DataFrame, group_col: str = "search_id", top_n: int = 5
) -> DataFrame:
    """Return each search's top configurations from the means of one dataset, with rates rounded for reporting.

    Spark also applies the ``row_number`` limit before the shuffle, so a large search doesn't cause skew.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*get_ranking_order())
    )
    top_configs = means.withColumn("rank", rank).where(F.col("rank") <= top_n)
    rates = [
        F.bround(F.bround(name, COMPARISON_DECIMALS), REPORT_DECIMALS).alias(name)
        for name in RATE_COLUMNS
    ]
    return top_configs.select(group_col, "rank", "arch", "alpha", "reg", *rates)


def get_best_configs(means: DataFrame) -> DataFrame:
    """Return each search's configuration count and its best configuration's hyperparameters, row count and AUC."""
    best = F.min_by(
        F.struct(*HYPERPARAMS, "n_rows", "roc_auc"), F.struct(*get_ranking_order())
    )
    searches = means.groupBy("search_id").agg(
        F.count("*").alias("n_configs"), best.alias("best")
    )
    return searches.select("search_id", "n_configs", "best.*")


def list_architectures(means: DataFrame) -> list[str]:
    """Return the distinct architectures, sorted by depth and then by layer sizes."""
    rows = collect_bounded(
        means.select("arch").distinct(),
        MAX_PIVOT_COLUMNS,
        "architectures to give a column each",
    )
    # Zero-pad the layer sizes so that lexicographic order matches numeric order.
    return sorted(
        (row.arch for row in rows),
        key=lambda arch: (arch.count("_"), [n.zfill(9) for n in arch.split("_")]),
    )


def pivot_auc(
    means: DataFrame,
    architectures: Sequence[str] = STANDARD_ARCHITECTURES,
    group_cols: Sequence[str] = SEARCH_DATASET_KEYS,
) -> DataFrame:
    """Pivot mean AUC to one column per architecture and one row per combination of the other hyperparameters."""
    auc_cols = [
        F.max(F.when(F.col("arch") == arch, F.col("roc_auc"))).alias(f"auc_{arch}")
        for arch in architectures
    ]
    return means.groupBy(*group_cols, "init", "n_iter", "alpha", "reg").agg(*auc_cols)


def compute_generalisation_gaps(results: DataFrame) -> DataFrame:
    """Compare training and validation AUC for configurations with both. ``learned`` flags a training AUC above 0.5."""

    def compute_dataset_mean(dataset: str, metric: str) -> Column:
        return F.avg(F.when(F.col("dataset") == dataset, F.col(metric)))

    means = results.groupBy("search_id", *HYPERPARAMS).agg(
        compute_dataset_mean("train", "roc_auc").alias("train_auc"),
        compute_dataset_mean("val", "roc_auc").alias("val_auc"),
        compute_dataset_mean("train", "cost").alias("train_cost"),
        (
            F.bool_or(F.col("dataset") == "train")
            & F.bool_or(F.col("dataset") == "val")
        ).alias("has_both"),
    )
    difference = F.col("train_auc") - F.col("val_auc")
    gap = F.when(F.abs(difference) < 1e-12, 0.0).otherwise(difference).alias("gap")
    learned = (F.bround("train_auc", COMPARISON_DECIMALS) > 0.5).alias("learned")
    return means.where("has_both").select(
        "search_id", *HYPERPARAMS, "train_auc", "val_auc", gap, "train_cost", learned
    )


def compute_fold_stats(results: DataFrame) -> DataFrame:
    """Compute each configuration's AUC mean, sample standard deviation and range across the folds of one dataset."""
    return (
        results.where(F.col("roc_auc").isNotNull())
        .groupBy("search_id", *HYPERPARAMS)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("roc_auc").alias("roc_auc"),
            F.stddev_samp("roc_auc").alias("auc_std"),
            F.min("roc_auc").alias("auc_lo"),
            F.max("roc_auc").alias("auc_hi"),
        )
    )


def flag_within_one_std_error(fold_stats: DataFrame) -> DataFrame:
    """Add ``contends``: whether the mean AUC is within one standard error of the best in its search.

    Scans ``fold_stats``, the output of ``compute_fold_stats``, twice.
    """
    std_error = F.zeroifnull(F.col("auc_std") / F.sqrt("n_rows"))
    thresholds = fold_stats.groupBy("search_id").agg(
        F.min_by(F.col("roc_auc") - std_error, F.struct(*get_ranking_order())).alias(
            "bar"
        )
    )
    meets_threshold = F.bround("roc_auc", COMPARISON_DECIMALS) >= F.bround(
        "bar", COMPARISON_DECIMALS
    )
    return (
        fold_stats.join(broadcast_if_small(thresholds), "search_id")
        .withColumn("contends", meets_threshold)
        .drop("bar")
    )


def compute_hyperparam_effects(
    means: DataFrame, hyperparams: Sequence[str] = ("arch", "alpha", "reg")
) -> DataFrame:
    """Aggregate AUC and win counts for each hyperparameter value across all searches. Scans ``means`` twice."""
    scored = means.where(F.col("roc_auc").isNotNull())
    keys = ["search_id", *hyperparams]
    # Union in each search's best configuration as a row with a null AUC, to count wins without a join on search_id.
    combined = scored.select(*keys, "roc_auc").unionByName(
        get_best_configs(scored).select(*keys), allowMissingColumns=True
    )
    hyperparam_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in hyperparams]
    )
    by_search = combined.groupingSets(
        [["search_id", name] for name in hyperparams], *keys
    ).agg(
        hyperparam_name.alias("setting"),
        F.count("roc_auc").alias("n_configs"),
        F.sum("roc_auc").alias("total_auc"),
        F.max("roc_auc").alias("best_auc"),
        F.count_if(F.isnull("roc_auc")).alias("n_wins"),
    )
    return by_search.groupBy("setting", *hyperparams).agg(
        F.sum("n_configs").alias("n_configs"),
        F.count("*").alias("n_searches"),
        (F.sum("total_auc") / F.sum("n_configs")).alias("mean_auc"),
        F.max("best_auc").alias("best_auc"),
        F.sum("n_wins").alias("n_wins"),
    )


def latest_results(log: DataFrame) -> DataFrame:
    """Return the latest result for each fit. Ties are broken by the higher metrics, so arrival order has no effect."""
    latest = F.max(F.struct("logged_at", *METRICS, "cost")).alias("latest")
    return log.groupBy(*FIT_KEYS).agg(latest).select(*FIT_KEYS, "latest.*")
