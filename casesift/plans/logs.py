"""Jobs that analyse the experiment log, where hyperparameter searches record results per configuration and fold."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.experiments import (
    FIT_KEYS,
    LATEST_RESULTS_SCHEMA,
    RESULT_COLUMNS,
    HYPERPARAMS,
    STANDARD_ARCHITECTURES,
    compute_config_means,
    deduplicate_results,
    flag_within_one_std_error,
    compute_fold_stats,
    compute_generalisation_gaps,
    has_hyperparams,
    latest_results,
    get_top_configs,
    list_architectures,
    pivot_auc,
    rank_configs,
    compute_hyperparam_effects,
    get_valid_results,
    normalize_floats,
)
from casesift.operators.grids import pending_fits
from casesift.sources.catalog import STREAM_SCHEMAS, load
from casesift.sources.csv_records import ACCEPTED, RECORD_STATUSES
from casesift.sources.keyed import KeyedTable
from casesift.sources.result_logs import read_results, scan_log, scan_result_files
from casesift.sources.scratch import Workspace, materialize
from casesift.sources.tables import resolve_output_dir, write_table

_log = logging.getLogger(__name__)


def write_search_report(
    log: DataFrame, output: str, architectures: Sequence[str] = ()
) -> DataFrame:
    """Write ``ranking``, ``top_configs`` and ``auc_pivot`` from the log rows, and return the ranking.

    The pivot has one column per entry in ``architectures``, which defaults to the architectures found in the log.
    """
    ranking = write_table(
        rank_configs(compute_config_means(get_valid_results(log))), f"{output}/ranking"
    )
    write_table(
        get_top_configs(ranking.where("dataset = 'val'")), f"{output}/top_configs"
    )
    pivot_values = (
        architectures or list_architectures(ranking) or STANDARD_ARCHITECTURES
    )
    write_table(pivot_auc(ranking, pivot_values), f"{output}/auc_pivot")
    return ranking


def logged_results(spark: SparkSession, log: str) -> DataFrame:
    """Read a CSV log and deduplicate results that were appended more than once."""
    return deduplicate_results(read_results(spark, log))


def _filter_accepted(records_df: DataFrame) -> DataFrame:
    return records_df.where(F.col("status") == ACCEPTED).drop(
        "file", "raw_line", "status"
    )


def _quarantine_malformed(records_df: DataFrame, output: str) -> None:
    """Write malformed records to ``quarantine`` with their file name and rejection reason."""
    status = F.col("status")
    malformed_df = records_df.where(status != ACCEPTED).select(
        "file_name", status.alias("reason"), "raw_line"
    )
    if not write_table(malformed_df, f"{output}/quarantine").isEmpty():
        _log.warning("Damaged lines were left out; see %s/quarantine", output)


def search_report(
    spark: SparkSession, log: str, output: str | None = None
) -> DataFrame:
    """Average a CSV log over folds, and rank every configuration of each search by its mean AUC.

    Writes ``ranking``, ``top_configs`` and ``auc_pivot``. Malformed lines are excluded from the means and written to
    ``quarantine``.
    """
    output = resolve_output_dir(spark, output, "search_report")
    with Workspace() as workspace:
        records_df = scan_log(spark, log, workspace)
        _quarantine_malformed(records_df, output)
        return write_search_report(
            _filter_accepted(records_df), output, STANDARD_ARCHITECTURES
        )


def rank_configs_by_file(records_df: DataFrame) -> DataFrame:
    """Rank the configurations within each ``file_name``, using its deduplicated accepted records."""
    results_df = normalize_floats(_filter_accepted(records_df)).where(
        has_hyperparams() & (F.col("n_iter") > 0)
    )
    return rank_configs(
        compute_config_means(results_df.distinct(), ["file_name"]), ["file_name"]
    ).drop("log10_n_iter")


def summarise_files(records_df: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` with its record counts by status and its best configuration, if any."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in RECORD_STATUSES
    ]
    best_configs_df = ranking.where("rank = 1").select(
        "file_name", *HYPERPARAMS, "n_rows", "roc_auc"
    )
    return (
        records_df.groupBy("file_name")
        .agg(*status_counts)
        .join(best_configs_df, "file_name", "left")
    )


def _write_file_rankings(records_df: DataFrame, output: str) -> DataFrame:
    _quarantine_malformed(records_df, output)
    return write_table(rank_configs_by_file(records_df), f"{output}/ranking")


def single_search_report(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Rank the configurations in each standalone result file, which holds one search's training or validation log.

    ``path`` is a file or a directory of files. Lines are deduplicated per file, and those with missing hyperparameters
    are dropped. Writes each file's ``ranking``, ``top_configs`` and ``auc_pivot``; malformed lines go to ``quarantine``.
    """
    output = resolve_output_dir(spark, output, "single_search_report")
    with Workspace() as workspace:
        ranking = _write_file_rankings(
            scan_result_files(spark, path, workspace), output
        )
    write_table(get_top_configs(ranking, "file_name"), f"{output}/top_configs")
    pivot_values = list_architectures(ranking) or STANDARD_ARCHITECTURES
    write_table(pivot_auc(ranking, pivot_values, ["file_name"]), f"{output}/auc_pivot")
    return ranking


def salvage_result_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Summarise corruption from interrupted runs in each standalone result file, and recover its best configuration.

    Counts each file's short, long, unreadable and accepted lines, including duplicates. The best configuration's columns
    are null if no line can be ranked. Writes ``quarantine``, each file's full ``ranking``, and the returned ``summary``.
    """
    output = resolve_output_dir(spark, output, "salvage_result_files")
    with Workspace() as workspace:
        records_df = scan_result_files(spark, path, workspace)
        return write_table(
            summarise_files(records_df, _write_file_rankings(records_df, output)),
            f"{output}/summary",
        )


def _load_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_results(load(spark, data_dir, "fold_results"), ["val"])


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five configurations of each search by mean validation AUC."""
    return get_top_configs(
        compute_config_means(_load_validation_results(spark, data_dir))
    )


def auc_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean AUC for a heat map: one row per learning rate and L2 penalty, and one column per architecture."""
    return pivot_auc(
        compute_config_means(get_valid_results(load(spark, data_dir, "fold_results")))
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and validation AUC to find networks that overfit or failed to learn."""
    return compute_generalisation_gaps(
        get_valid_results(load(spark, data_dir, "fold_results"))
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validation AUC for each architecture, learning rate and L2 penalty across all searches."""
    return compute_hyperparam_effects(
        materialize(compute_config_means(_load_validation_results(spark, data_dir)))
    )


def fold_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure validation AUC variation across folds, and flag configurations within one standard error of the best."""
    return flag_within_one_std_error(
        materialize(compute_fold_stats(_load_validation_results(spark, data_dir)))
    )


def search_pending_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fits that interrupted searches have not completed."""
    return pending_fits(
        load(spark, data_dir, "fold_results"), load(spark, data_dir, "search_grids")
    )


def current_results(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of the latest result per fit, maintained by ``merge_results``."""
    return KeyedTable(
        spark,
        f"{output}/current_results",
        LATEST_RESULTS_SCHEMA,
        FIT_KEYS,
        latest_results,
    )


def quarantined_results(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of distinct rows that ``merge_results`` rejected for missing hyperparameters."""
    keys = [*RESULT_COLUMNS, "logged_at"]
    return KeyedTable(
        spark, f"{output}/quarantine", STREAM_SCHEMAS["fold_results"], keys
    )


def merge_results(batch_df: DataFrame, output: str) -> None:
    """Upsert log rows into ``current_results``, so that a rerun of a fit replaces its earlier result.

    The merge is idempotent and independent of batch order. An interrupted merge leaves the table unchanged.
    """
    spark = batch_df.sparkSession
    normalized_df = normalize_floats(batch_df)
    quarantined_results(spark, output).merge(normalized_df.where(~has_hyperparams()))
    current_results(spark, output).merge(normalized_df.where(has_hyperparams()))


JOBS = (
    logged_results,
    search_report,
    single_search_report,
    salvage_result_files,
    top_configs,
    auc_pivot,
    overfit_gap,
    fold_variability,
    hyperparameter_effects,
    search_pending_fits,
)
