"""Tests for column roles, case file ingestion, imputation, encoding and scaling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casesift.operators.encoding import encode, fit_indicators
from casesift.operators.imputation import (
    impute_value_counts,
    impute_and_label,
    fit_modes,
    compute_modes,
)
from casesift.operators.scaling import fit_scaler, standardize, compute_vector_moments
from casesift.operators.tally import count_column_values
from casesift.plans import preparation, screening
from casesift.plans.inputs import (
    load_accepted_exams,
    count_cell_values,
    with_holdout_split,
)
from casesift.plans.inputs_sql import ACCEPTED_EXAMS, HAS_INVALID_CELL, assign_dataset
from casesift.roles import EXAM_LAYOUT, CaseLayout, ColumnRoles
from casesift.sources.tables import read_table
from tests.brute_force import make_vector_df
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

LAYOUT = CaseLayout(
    ["size", "kind", "grade"],
    "grade",
    ColumnRoles("ill", ["size"], ["kind"]),
    {"size": "How large"},
)


def test_rejects_column_with_multiple_roles():
    with pytest.raises(ValueError, match="more than one role: age"):
        ColumnRoles("label", ["age"], ["age"])


def test_roles_must_cover_all_features():
    with pytest.raises(ValueError, match="differ in: kind"):
        CaseLayout(["size", "kind", "grade"], "grade", ColumnRoles("ill", ["size"]))


def test_cleans_case_files_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic input lines, some deliberately malformed.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'size,kind,grade\n5,1,0\n\n5.0, 1 ,0\n?,1,0\n7,2,3\n"7",2,3\n'
    )
    (tmp_path / "in" / "b.csv").write_text(
        "7,2,3.0\r\n7,2,4\r\n5,2,\r\n1,2\r\n1,2,3,\r\n"
    )
    cases_df = preparation.prepare_case_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), LAYOUT
    )

    assert cases_df.columns == ["ill", "size", "kind"]
    assert_rows_equal(
        cases_df,
        [(0, 5.0, 1.0), (0, 5.0, 1.0), (1, 7.0, 2.0), (1, 7.0, 2.0), (0, 5.0, 2.0)],
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "out" / "quarantine")),
        [
            ("a.csv", "junk", "size,kind,grade"),
            ("a.csv", "junk", '"7",2,3'),
            ("b.csv", "wrong_width", "1,2"),
            ("b.csv", "wrong_width", "1,2,3,"),
        ],
    )


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv", "week/_b.csv", "_week/b.csv"])
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    for file_name in ("a.csv", name):
        (tmp_path / file_name).write_text("5,1,0")
    with pytest.raises(ValueError, match="Rename these 1"):
        preparation.prepare_case_files(spark, str(tmp_path), layout=LAYOUT)


def test_ignores_marker_files_and_keeps_original_file_names_in_quarantine(
    spark, tmp_path
):
    (tmp_path / "in" / "file_name=large 1%2F2.csv").mkdir(parents=True)
    for name in (
        "_SUCCESS",
        ".other.crc",
        "é 5%+1.csv",
        "file_name=large 1%2F2.csv/part-0",
    ):
        (tmp_path / "in" / name).write_text("too,short")
    preparation.prepare_case_files(spark, str(tmp_path / "in"), str(tmp_path), LAYOUT)
    quarantine_df = read_table(spark, str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df.select("file_name"), [("é 5%+1.csv",), ("large 1/2.csv",)]
    )


def test_imputed_values_and_levels_are_fitted_on_training_set(
    spark, small_tables, tmp_path
):
    sql = f"WITH {ACCEPTED_EXAMS} SELECT *, {assign_dataset('val')} AS dataset FROM accepted"
    exams_pdf = run_sql(sql, small_tables).to_pandas()
    train_pdf = exams_pdf[exams_pdf.dataset == "train"]
    columns = list(EXAM_LAYOUT.cells)
    preparation.impute_holdout(spark, small_tables, str(tmp_path))
    imputed_pdf = exams_pdf[["case_id", *columns]].fillna(
        train_pdf[columns].mode().iloc[0]
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "filled")).select(*imputed_pdf),
        imputed_pdf.itertuples(index=False),
    )

    preparation.one_hot_drop_first(spark, small_tables, str(tmp_path))
    levels = [
        (name, level)
        for name in EXAM_LAYOUT.roles.categorical
        for level in sorted(set(train_pdf[name].dropna()))[1:]
    ]
    assert (
        read_table(spark, str(tmp_path / "levels"))
        .orderBy("input")
        .select("feature", "level")
        .collect()
        == levels
    )


def test_rerun_overwrites_cleaned_table(spark, tmp_path):
    for line in ("1,1,1", "2,2,0"):
        (tmp_path / "cases.csv").write_text(line)
        preparation.prepare_case_files(
            spark, str(tmp_path / "cases.csv"), str(tmp_path / "out"), LAYOUT
        )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "out" / "cases")), [(0, 2.0, 2.0)]
    )


def test_explore_case_files_writes_all_reports(spark, tmp_path):
    (tmp_path / "cases.csv").write_text("1,1,0\n2,1,0\n3,1,2\n4,2,1\n")
    screening.explore_case_files(
        spark, str(tmp_path / "cases.csv"), str(tmp_path), layout=LAYOUT
    )

    def read_report(name: str, *columns: str):
        return read_table(spark, str(tmp_path / name)).select(*columns)

    assert_rows_equal(
        read_report("screen_features", "description", "test"),
        [("How large", "MW-U"), (None, "chi2")],
    )
    assert_rows_equal(
        read_report("one_sided_levels", "feature", "level", "only_in"),
        [("kind", 2.0, 1)],
    )
    assert_rows_equal(
        read_report("class_frequencies", "ill", "share"),
        [(0, 1.0), (0, 0.0), (1, 0.5), (1, 0.5)],
    )
    assert_rows_equal(
        read_report("histogram_by_class", "bin", "n").where("n > 0"),
        [(0, 1), (19, 1)] * 2,
    )
    tau_df = read_report("kendall_matrix", "row_name", "tau").where(
        "row_name = 'size' AND tau <> 0"
    )
    assert_rows_equal(tau_df, [("size", 4 / 24**0.5)])


def test_missing_case_files_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Cannot find the case files"):
        preparation.prepare_case_files(spark, str(tmp_path / "nothing"))


def test_invalid_exams_are_quarantined_with_raw_values(spark, awkward_tables, tmp_path):
    preparation.prepare_cases(spark, awkward_tables, str(tmp_path))
    quarantine_df = read_table(spark, str(tmp_path / "quarantine"))
    sql = f"SELECT DISTINCT case_id, site_id, {', '.join(EXAM_LAYOUT.cells)} FROM exams WHERE {HAS_INVALID_CELL}"
    assert_matches_sql(quarantine_df.drop("junk_columns"), sql, awkward_tables)
    assert all(
        row.junk_columns and all(row[name] for name in row.junk_columns)
        for row in quarantine_df.collect()
    )
    assert read_table(spark, str(tmp_path / "modes")).count() == len(EXAM_LAYOUT.cells)


def test_encoded_columns_are_named_by_feature_and_level(spark, small_tables, tmp_path):
    preparation.prepare_encoded(spark, small_tables, str(tmp_path))
    inputs = read_table(spark, str(tmp_path / "inputs")).orderBy("input").collect()
    names = [row.input_name for row in inputs]
    assert read_table(spark, str(tmp_path / "encoded")).columns == [
        "case_id",
        "disease",
        *names,
    ]
    assert inputs[5:8] == [
        ("ca", 5, "ca", None),
        ("sex_0", 6, "sex", 0),
        ("sex_1", 7, "sex", 1),
    ]


def test_mode_is_smallest_value_on_ties_and_none_for_all_null_column(spark):
    cases_df = spark.createDataFrame(
        [(9.0, None), (2.0, None), (None, None), (None, None)],
        "tied double, empty double",
    )
    counts_df = count_column_values(cases_df, cases_df.columns)
    assert fit_modes(counts_df, cases_df.columns) == {"tied": 2.0, "empty": None}
    assert_rows_equal(
        compute_modes(counts_df).drop("text"),
        [("tied", 2.0, 1, 2), ("empty", None, 0, 0)],
    )


@pytest.mark.parametrize(
    "grades",
    [(0.0, 0.0, 1.0, 2.0, 3.0, None), (0.0, 2.0, 2.0, None, None, None), (None,) * 6],
)
def test_imputing_value_counts_matches_counting_imputed_cases(spark, grades):
    rows = zip([1.0, 1.0, None, 2.0, None, 3.0], [None] * 6, grades)
    cases_df = spark.createDataFrame(rows, "size double, kind double, grade double")
    counts_df = count_cell_values(cases_df, layout=LAYOUT)
    imputed_df = impute_and_label(cases_df, LAYOUT, fit_modes(counts_df, LAYOUT.cells))
    assert_rows_equal(
        impute_value_counts(counts_df, outcome="grade"),
        count_column_values(imputed_df, LAYOUT.features, F.col("ill")).collect(),
    )


def test_unseen_and_null_levels_encode_as_zeros(spark):
    train_df = spark.createDataFrame(
        [("b", 10.0), ("a", 2.5), ("c", 2.0)], "`a word` string, code double"
    )
    indicators = fit_indicators(
        count_column_values(train_df, train_df.columns),
        train_df.columns,
        drop_first=True,
    )
    encoded_df = encode(
        spark.createDataFrame([("a", 10.0), ("c", None), ("z", 2.5)], train_df.schema),
        indicators,
        [],
    )
    assert encoded_df.columns == ["a word_b", "a word_c", "code_2.5", "code_10"]
    assert_rows_equal(encoded_df, [(0, 0, 0, 1), (0, 1, 0, 0), (0, 0, 1, 0)])


def test_constant_feature_scales_to_zero_and_deviations_are_amplified(spark):
    scaler = fit_scaler(
        make_vector_df(spark, [[0.1, value] for value in (1, 2, 3)]), width=2
    )
    scaled = (
        standardize(make_vector_df(spark, [[0.1, 3], [1.1, 0]]), scaler)
        .orderBy("case_id")
        .collect()
    )
    assert scaled[0].features == [0, pytest.approx(1)]
    assert scaled[1].features == pytest.approx([1e9, -2])


def test_fit_scaler_returns_none_for_single_vector(spark):
    assert fit_scaler(make_vector_df(spark, [[1, 2]]), width=2) is None


def test_fit_scaler_rejects_all_nan_feature(spark):
    with pytest.raises(ValueError, match="Only 1 of the 2 inputs"):
        fit_scaler(make_vector_df(spark, [[1, np.nan], [2, np.nan]]), width=2)


def test_std_is_numerically_stable_with_large_offset(spark):
    values = np.random.default_rng(0).normal(size=500)
    moments = compute_vector_moments(
        make_vector_df(spark, np.column_stack([values, values + 1e6]))
    ).collect()
    assert [row.std for row in moments] == pytest.approx(
        [values.std(ddof=1)] * 2, rel=1e-9
    )


def test_larger_exam_files_are_joined_in_more_partitions(
    spark, small_tables, monkeypatch
):
    baseline_df = with_holdout_split(
        spark, small_tables, load_accepted_exams(spark, small_tables)
    )
    monkeypatch.setattr(
        "casesift.operators.frames.KEYED_TASK_BYTES", 4_000, raising=False
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    try:
        repartitioned_df = with_holdout_split(
            spark, small_tables, load_accepted_exams(spark, small_tables)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert sorted(map(repr, repartitioned_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )
    assert len(repartitioned_df.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
