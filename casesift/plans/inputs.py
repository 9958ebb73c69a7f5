"""Shared input DataFrames that the jobs build from a study's tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.functions.cells import binary_label
from casesift.functions.columns import all_finite
from casesift.operators.cleaning import (
    deduplicate_and_validate,
    filter_accepted_cases,
    parse_cases,
    deduplicate_and_parse,
    filter_rejected_cases,
)
from casesift.operators.encoding import Input, build_input_vector, fit_inputs
from casesift.operators.fold_lists import assign_holdout_from_lists
from casesift.operators.frames import materialize_keyed, repartition_if_small
from casesift.operators.imputation import (
    Modes,
    impute_value_counts,
    impute_and_label,
    fit_modes,
)
from casesift.operators.tally import count_column_values
from casesift.roles import EXAM_LAYOUT, PANEL_NUM_FEATURES, CaseLayout
from casesift.sources.catalog import load
from casesift.sources.scratch import Workspace, materialize
from casesift.sources.tables import write_table

# Jobs that need a single holdout set use this fold of ``fold_lists``.
HELD_OUT_FOLD = 0

SCORE_KEYS = ["case_id", "model"]


def _load_raw_exams(
    spark: SparkSession, data_dir: str, keep: Sequence[str]
) -> DataFrame:
    columns = dict.fromkeys(["case_id", *keep, *EXAM_LAYOUT.cells])
    return repartition_if_small(load(spark, data_dir, "exams").select(*columns))


def load_parsed_exams(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Load deduplicated exams, including invalid ones, with the ``keep`` columns and the parsed cells."""
    return deduplicate_and_parse(
        _load_raw_exams(spark, data_dir, keep), EXAM_LAYOUT, "case_id"
    ).select(*keep, *EXAM_LAYOUT.cells)


def load_accepted_exams(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("case_id",),
    cells: Sequence[str] = EXAM_LAYOUT.cells,
) -> DataFrame:
    """Load deduplicated valid exams with the ``keep`` columns and numeric ``cells``. Missing values are null."""
    return deduplicate_and_validate(
        _load_raw_exams(spark, data_dir, keep), EXAM_LAYOUT, "case_id", cells
    ).select(*keep, *cells)


def quarantine_invalid_exams(
    spark: SparkSession, data_dir: str, output: str, workspace: Workspace
) -> DataFrame:
    """Write invalid exams to ``quarantine`` and return the materialized valid exams, including ``site_id``."""
    parsed_df = parse_cases(_load_raw_exams(spark, data_dir, ["site_id"]), EXAM_LAYOUT)
    # Including the raw text in the deduplication key lets Spark use hash aggregation instead of sorting.
    exams_df = workspace.materialize(parsed_df.dropDuplicates(["case_id", "raw_cells"]))
    write_table(filter_rejected_cases(exams_df, EXAM_LAYOUT), f"{output}/quarantine")
    return filter_accepted_cases(exams_df, EXAM_LAYOUT)


def count_cell_values(
    accepted_df: DataFrame, by: Sequence[str] = (), layout: CaseLayout = EXAM_LAYOUT
) -> DataFrame:
    """Return materialized per-class value counts for every cell column, before imputation."""
    return materialize(
        count_column_values(accepted_df, layout.cells, binary_label(layout.outcome), by)
    )


def count_cleaned_values(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the feature value counts of the cleaned exams, using a single scan of the raw table."""
    return impute_value_counts(
        count_cell_values(load_accepted_exams(spark, data_dir, by), by),
        by,
        EXAM_LAYOUT.outcome,
    )


def load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID and label of every cleaned exam, backed by a materialized DataFrame."""
    outcomes_df = materialize_keyed(
        load_accepted_exams(spark, data_dir, cells=[EXAM_LAYOUT.outcome])
    )
    modes = fit_modes(
        count_column_values(outcomes_df, [EXAM_LAYOUT.outcome]), [EXAM_LAYOUT.outcome]
    )
    return impute_and_label(outcomes_df, EXAM_LAYOUT, modes)


class Design(NamedTuple):
    """Cleaned cases with their imputation modes, input encodings, and the value counts used to fit both."""

    cleaned: DataFrame
    label: str
    modes: Modes
    inputs: list[Input]
    counts: DataFrame

    @classmethod
    def learn(
        cls,
        accepted_df: DataFrame,
        counts_df: DataFrame,
        layout: CaseLayout = EXAM_LAYOUT,
        drop_first: bool = False,
    ) -> "Design":
        """Fit a design from materialized cases and their ``count_cell_values`` output.

        ``drop_first`` omits the lowest level of each categorical feature.
        """
        modes = fit_modes(counts_df, layout.cells)
        inputs = fit_inputs(counts_df, layout.roles, drop_first)
        return cls(
            impute_and_label(accepted_df, layout, modes),
            layout.roles.label,
            modes,
            inputs,
            counts_df,
        )

    @property
    def valueless(self) -> list[str]:
        """The input features that remain null after imputation because no case has a value for them."""
        return [
            input_spec.feature
            for input_spec in self.inputs
            if self.modes[input_spec.feature] is None
        ]

    @property
    def width(self) -> int:
        return len(self.inputs)

    def vectors(self, *keep: str) -> DataFrame:
        """Return training data with the ``keep`` columns, ``label`` and the unscaled ``features`` vector."""
        if self.valueless:
            raise ValueError(
                f"Cannot train on features that have no values: {', '.join(self.valueless)}"
            )
        return self.cleaned.select(
            *keep,
            F.col(self.label).alias("label"),
            build_input_vector(self.inputs).alias("features"),
        )


def build_exam_design(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("case_id",),
    held_out: str | None = None,
    drop_first: bool = False,
) -> Design:
    """Fit a design on all accepted exams. If ``held_out`` names a holdout split, also add a ``dataset`` column."""
    exams_df = load_accepted_exams(spark, data_dir, keep)
    accepted_df = (
        with_holdout_split(spark, data_dir, exams_df, held_out)
        if held_out
        else materialize_keyed(exams_df)
    )
    return Design.learn(
        accepted_df, count_cell_values(accepted_df), drop_first=drop_first
    )


def panels(
    spark: SparkSession, data_dir: str, finite: bool = False, labelled: bool = False
) -> DataFrame:
    """Load panels with the expected feature count, optionally requiring finite markers and/or a label of 0 or 1."""
    panels_df = load(spark, data_dir, "panels").where(
        F.size("features") == PANEL_NUM_FEATURES
    )
    if finite:
        panels_df = panels_df.where(all_finite("features"))
    if labelled:
        panels_df = panels_df.where(F.col("label").isin(0, 1))
    return repartition_if_small(panels_df)


def load_valid_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panels that are valid for training: all markers finite and a label of 0 or 1."""
    return panels(spark, data_dir, finite=True, labelled=True)


def with_holdout_split(
    spark: SparkSession, data_dir: str, cases_df: DataFrame, holdout_name: str = "val"
) -> DataFrame:
    """Add a ``dataset`` column set to ``holdout_name`` or 'train', and materialize the result."""
    return materialize_keyed(
        assign_holdout_from_lists(
            cases_df, load(spark, data_dir, "fold_lists"), HELD_OUT_FOLD, holdout_name
        )
    )


def filter_train_split(cases_df: DataFrame) -> DataFrame:
    return cases_df.where(F.col("dataset") == "train")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep scores in [0, 1] that have a known outcome, and replace ``outcome`` with a binary ``label``.

    Duplicates are not removed; they share the same ``SCORE_KEYS``.
    """
    valid_df = scores_df.where(
        F.col("score").between(0, 1) & F.col("outcome").isNotNull()
    )
    return valid_df.withColumn("label", binary_label("outcome")).drop("outcome")
