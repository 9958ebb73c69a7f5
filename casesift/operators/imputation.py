"""Impute missing values with each column's mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casesift.functions.cells import binary_label
from casesift.functions.columns import quoted
from casesift.operators.frames import create_local_df
from casesift.operators.tally import is_observed, sum_counts_by
from casesift.roles import CaseLayout

Modes = Mapping[str, float | None]


def compute_modes(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mode of each group and feature from value counts, breaking ties by the smallest value.

    Returns the mode as ``value`` and ``text``, its count ``n``, and ``n_tied``, the number of values with
    that count. If there are no observed values, the mode is null and both counts are 0.
    """
    keys = [*group_cols, "feature"]
    level = F.when(is_observed(), F.struct("value", "text"))
    by_count = (
        sum_counts_by(counts, [*keys, "value", "text"])
        .groupBy(*keys, F.when(is_observed(), F.col("n")).otherwise(0).alias("n"))
        .agg(F.min(level).alias("level"), F.count(level).alias("n_tied"))
    )
    modes = by_count.groupBy(*keys).agg(
        F.max(F.struct("n", "n_tied", "level")).alias("best")
    )
    return modes.select(
        *keys, "best.level.value", "best.level.text", "best.n", "best.n_tied"
    )


def _collect_mode_rows(counts: DataFrame) -> list[Row]:
    """Collect the mode of each feature that has observed values, given ungrouped value counts."""
    most_frequent = F.min(F.struct(-F.col("n"), "value", "text")).alias("best")
    modes = counts.where(is_observed()).groupBy("feature").agg(most_frequent)
    return modes.select("feature", "best.value", "best.text").collect()


def fit_modes(counts: DataFrame, columns: Sequence[str]) -> Modes:
    """Return each column's numeric mode from ungrouped value counts, or None if it has no numeric values."""
    modes = {row.feature: row.value for row in _collect_mode_rows(counts)}
    return {name: modes.get(name) for name in columns}


def create_modes_df(spark: SparkSession, modes: Modes) -> DataFrame:
    return create_local_df(spark, modes.items(), "column_name string, mode double")


def impute_missing(cases: DataFrame, modes: Modes) -> DataFrame:
    fill_values = {
        quoted(name): mode for name, mode in modes.items() if mode is not None
    }
    return cases.fillna(fill_values) if fill_values else cases


def list_missing_cells(
    cases: DataFrame, modes: Modes, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per missing cell, with ``keep_cols``, ``column_name`` and the imputed ``value``."""
    missing_cells = cases.unpivot(
        list(keep_cols), list(modes), "column_name", "value"
    ).where(F.col("value").isNull())
    fill_values = F.map_from_arrays(
        F.lit(list(modes)), F.lit(list(modes.values())).cast("array<double>")
    )
    return missing_cells.withColumn("value", fill_values[F.col("column_name")])


def impute_and_label(cases: DataFrame, layout: CaseLayout, modes: Modes) -> DataFrame:
    """Impute missing features and outcomes, then replace the outcome with a binary label placed before the features."""
    label = F.coalesce(binary_label(layout.outcome), F.lit(1)).alias(layout.roles.label)
    passthrough_cols = [name for name in cases.columns if name not in layout.cells]
    feature_cols = [name for name in cases.columns if name in layout.features]
    return impute_missing(cases, modes).select(*passthrough_cols, label, *feature_cols)


def impute_value_counts(
    counts: DataFrame, group_cols: Sequence[str] = (), outcome: str | None = None
) -> DataFrame:
    """Compute the value counts after mode imputation without rescanning the cases.

    Missing-value counts are added to the feature's global mode. If the counts include the ``outcome``
    column, unlabelled cases are assigned to the class of its mode, and the outcome's own rows are dropped.
    """
    level_cols = ["feature", "value", "text"]
    modes = _collect_mode_rows(
        sum_counts_by(counts, level_cols) if group_cols else counts
    )
    feature_names = F.lit([mode.feature for mode in modes]).cast("array<string>")
    updates = {}
    for column, dtype in (("value", "double"), ("text", "string")):
        fill_values = F.map_from_arrays(
            feature_names,
            F.lit([mode[column] for mode in modes]).cast(f"array<{dtype}>"),
        )
        updates[column] = F.coalesce(
            column, F.try_element_at(fill_values, F.col("feature"))
        )
    if outcome:
        is_mode_negative = any(
            mode.feature == outcome and mode.value == 0 for mode in modes
        )
        imputed_class_col, other_class_col = (
            ("n0", "n1") if is_mode_negative else ("n1", "n0")
        )
        updates[imputed_class_col] = F.col("n") - F.col(other_class_col)
        counts = counts.where(F.col("feature") != outcome)
    return sum_counts_by(counts.withColumns(updates), [*group_cols, *level_cols])
