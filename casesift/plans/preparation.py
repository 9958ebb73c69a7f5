"""Jobs that validate raw exams and case files and convert them to numeric tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.cleaning import (
    ACCEPTED,
    JUNK,
    WRONG_WIDTH,
    audit_cells,
    collapse_duplicates,
    validate_lines,
)
from casesift.operators.encoding import (
    encode,
    build_input_vector,
    create_inputs_df,
    fit_indicators,
)
from casesift.operators.frames import repartition_if_small
from casesift.operators.imputation import (
    impute_missing,
    impute_and_label,
    fit_modes,
    list_missing_cells,
    create_modes_df,
    compute_modes,
)
from casesift.operators.profiles import compute_value_shares
from casesift.operators.tally import count_column_values, pad_features
from casesift.plans.inputs import (
    Design,
    load_accepted_exams,
    count_cell_values,
    load_parsed_exams,
    quarantine_invalid_exams,
    filter_train_split,
    with_holdout_split,
)
from casesift.roles import EXAM_LAYOUT, CaseLayout
from casesift.sources.case_files import read_case_files
from casesift.sources.catalog import load
from casesift.sources.scratch import Workspace, materialize
from casesift.sources.tables import resolve_output_dir, write_table


def quarantine_lines(
    parsed_df: DataFrame, output: str, keep: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Write invalid parsed lines to ``quarantine`` and return the ``keep`` columns of the accepted lines."""
    status = F.col("status")
    is_invalid = status.isin(WRONG_WIDTH, JUNK)
    location_cols = [
        name for name in ("file_name", "line_number") if name in parsed_df.columns
    ]
    provenance_cols = [
        F.when(is_invalid, F.col(name)).alias(name)
        for name in (*location_cols, "raw_line")
        if name not in keep
    ]
    lines_df = workspace.materialize(parsed_df.select(*provenance_cols, status, *keep))
    write_table(
        lines_df.where(is_invalid).select(
            *location_cols, status.alias("reason"), "raw_line"
        ),
        f"{output}/quarantine",
    )
    return lines_df.where(status == ACCEPTED).select(*keep)


def ingest_case_files(
    spark: SparkSession, path: str, output: str, layout: CaseLayout = EXAM_LAYOUT
) -> DataFrame:
    """Deduplicate and materialize the accepted lines of the files under ``path``. Invalid lines go to ``quarantine``."""
    with Workspace() as workspace:
        accepted_df = quarantine_lines(
            read_case_files(spark, path, layout), output, layout.cells, workspace
        )
        return materialize(accepted_df.distinct())


def _write_cleaned(
    accepted_df: DataFrame, layout: CaseLayout, output: str
) -> DataFrame:
    modes = fit_modes(count_column_values(accepted_df, layout.cells), layout.cells)
    write_table(create_modes_df(accepted_df.sparkSession, modes), f"{output}/modes")
    return write_table(impute_and_label(accepted_df, layout, modes), f"{output}/cases")


def prepare_case_files(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    layout: CaseLayout = EXAM_LAYOUT,
) -> DataFrame:
    """Clean headerless CSV files: deduplicate, impute missing values with modes and put a binary label column first.

    Writes ``cases``, ``modes`` and ``quarantine``.
    """
    output = resolve_output_dir(spark, output, "prepare_case_files")
    return _write_cleaned(
        ingest_case_files(spark, path, output, layout), layout, output
    )


def prepare_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw exams: deduplicate, reject invalid rows, impute missing values with modes and binarize the label.

    Writes ``cases``, ``modes`` and ``quarantine``.
    """
    output = resolve_output_dir(spark, output, "prepare_cases")
    with Workspace() as workspace:
        return _write_cleaned(
            quarantine_invalid_exams(spark, data_dir, output, workspace),
            EXAM_LAYOUT,
            output,
        )


def prepare_encoded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the cleaned exams as unscaled feature vectors, one-hot encoding every categorical level.

    Writes ``encoded``, with a named column per input, and ``inputs``, which describes each vector position.
    """
    output = resolve_output_dir(spark, output, "prepare_encoded")
    with Workspace() as workspace:
        accepted_df = workspace.materialize(load_accepted_exams(spark, data_dir))
        design = Design.learn(accepted_df, count_cell_values(accepted_df))
        write_table(create_inputs_df(spark, design.inputs), f"{output}/inputs")
        passthrough_cols = ["case_id", design.label]
        encoded_df = write_table(
            encode(design.cleaned, design.inputs, passthrough_cols), f"{output}/encoded"
        )
    return encoded_df.select(
        *passthrough_cols,
        build_input_vector(
            [input_spec.encoded() for input_spec in design.inputs]
        ).alias("features"),
    )


def validate_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, wrong-width, unparseable and accepted lines in each input file."""
    return validate_lines(
        repartition_if_small(load(spark, data_dir, "exam_lines")), EXAM_LAYOUT
    )


def cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, missing and unparseable values per site and raw column, and report the numeric range."""
    return audit_cells(
        load_parsed_exams(spark, data_dir, ["site_id"]), EXAM_LAYOUT, by=["site_id"]
    )


def distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exams that have identical values but different IDs, as happens when a record is entered twice."""
    return collapse_duplicates(
        load_accepted_exams(spark, data_dir), "case_id", EXAM_LAYOUT.cells
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each raw column, per site and across all sites."""
    counts_df = count_cell_values(
        load_accepted_exams(spark, data_dir, ["site_id"]), by=["site_id"]
    )
    site_modes_df = compute_modes(counts_df, ["site_id"]).withColumn(
        "all_sites", F.lit(False)
    )
    overall_modes_df = compute_modes(
        pad_features(counts_df, EXAM_LAYOUT.cells)
    ).withColumn("all_sites", F.lit(True))
    return site_modes_df.unionByName(
        overall_modes_df, allowMissingColumns=True
    ).selectExpr(
        "all_sites", "site_id", "feature AS column_name", "value AS mode", "n", "n_tied"
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each raw diagnosis code, including nulls."""
    counts_df = materialize(
        count_column_values(
            load_accepted_exams(spark, data_dir, cells=[EXAM_LAYOUT.outcome]),
            [EXAM_LAYOUT.outcome],
        )
    )
    return compute_value_shares(counts_df).select(
        F.col("value").alias(EXAM_LAYOUT.outcome), "n", "share"
    )


def impute_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing values and list the imputed cells, fitting modes on the training split only to avoid leakage.

    Writes ``modes`` and ``filled``.
    """
    output = resolve_output_dir(spark, output, "impute_holdout")
    exams_df = with_holdout_split(spark, data_dir, load_accepted_exams(spark, data_dir))
    modes = fit_modes(
        count_column_values(filter_train_split(exams_df), EXAM_LAYOUT.cells),
        EXAM_LAYOUT.cells,
    )
    write_table(create_modes_df(spark, modes), f"{output}/modes")
    write_table(impute_missing(exams_df, modes), f"{output}/filled")
    return list_missing_cells(exams_df, modes, ["case_id", "dataset"]).select(
        "case_id", "column_name", "dataset", "value"
    )


def one_hot_drop_first(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode with the training split's levels, dropping the lowest. Unseen or missing levels encode as zeros.

    Writes ``levels``.
    """
    output = resolve_output_dir(spark, output, "one_hot_drop_first")
    categorical = EXAM_LAYOUT.roles.categorical
    exams_df = with_holdout_split(
        spark, data_dir, load_accepted_exams(spark, data_dir, cells=categorical)
    )
    indicators = fit_indicators(
        count_column_values(filter_train_split(exams_df), categorical),
        categorical,
        drop_first=True,
    )
    write_table(create_inputs_df(spark, indicators), f"{output}/levels")
    return exams_df.select(
        "case_id", "dataset", build_input_vector(indicators, "int").alias("indicators")
    )


JOBS = (
    prepare_case_files,
    prepare_cases,
    prepare_encoded,
    validate_case_files,
    cell_audit,
    distinct_cases,
    column_modes,
    outcome_counts,
    impute_holdout,
    one_hot_drop_first,
)
