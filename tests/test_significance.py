"""Tests for rank and contingency statistics, multiple-testing corrections and data profiling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casesift.operators.contingency import run_independence_tests
from casesift.operators.corrections import adjust_p_values
from casesift.operators.profiles import compute_histogram
from casesift.operators.significance import chi_square, mann_whitney, screen_table
from casesift.plans import (
    markers,
    markers_sql,
    scores,
    scores_sql,
    screening,
    screening_sql,
)
from casesift.roles import ColumnRoles
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

# Class counts by level for 303 cases, with their known statistics and p-values.
KNOWN_CONTINGENCY = {
    "sex": ([(72, 25), (92, 114)], 22.0426, 0.0),
    "cp": ([(16, 7), (41, 9), (68, 18), (39, 105)], 81.8158, 0.0),
    "fbs": ([(141, 117), (23, 22)], 0.0771, 0.78127),
    "restecg": ([(95, 56), (1, 3), (68, 80)], 10.0515, 0.00657),
    "exang": ([(141, 63), (23, 76)], 54.6864, 0.0),
    "slope": ([(106, 36), (49, 91), (9, 12)], 45.7846, 0.0),
    "thal": ([(130, 38), (6, 12), (28, 89)], 82.6846, 0.0),
}
KNOWN_VESSELS = [(133, 47), (21, 44), (7, 31), (3, 17)]
KNOWN_U = 5711.5


def make_counts_df(spark, **features):
    rows = [
        (name, float(level), *counts)
        for name, table in features.items()
        for level, counts in enumerate(table)
    ]
    return spark.createDataFrame(rows, "feature string, value double, n0 long, n1 long")


def test_chi_square_matches_known_values(spark):
    counts_df = make_counts_df(
        spark, **{name: table for name, (table, _, _) in KNOWN_CONTINGENCY.items()}
    )
    actual = {row.feature: row for row in chi_square(counts_df, ["feature"]).collect()}
    for name, (_, statistic, p) in KNOWN_CONTINGENCY.items():
        assert (actual[name].statistic, round(actual[name].p, 5)) == (
            pytest.approx(statistic, abs=1e-4),
            p,
        )


def test_mann_whitney_reports_u_for_class_zero(spark):
    counts_df = make_counts_df(
        spark, ca=KNOWN_VESSELS, swapped=[pair[::-1] for pair in KNOWN_VESSELS]
    )
    actual_df = mann_whitney(counts_df, ["feature"]).select("feature", "u")
    assert_rows_equal(actual_df, [("ca", KNOWN_U), ("swapped", 164 * 139 - KNOWN_U)])


def test_continuity_correction_is_not_clamped(spark):
    assert chi_square(
        make_counts_df(spark, even=[(5, 5), (5, 5)]), ["feature"]
    ).first().statistic == pytest.approx(0.2)


def test_constant_feature_or_single_class_is_not_significant(spark):
    counts_df = make_counts_df(spark, constant=[(4, 6)], one_class=[(3, 0), (2, 0)])
    assert_rows_equal(
        mann_whitney(counts_df, ["feature"]).select("u", "p"),
        [(12.0, None), (0.0, None)],
    )
    assert_rows_equal(
        chi_square(counts_df, ["feature"]).select("dof", "statistic", "p"),
        [(0, 0.0, 1.0)] * 2,
    )


def test_large_counts_do_not_overflow(spark):
    n = 10**12
    counts_df = make_counts_df(spark, huge=[(n + 10**6, n), (n, n + 10**6)])
    assert mann_whitney(counts_df, ["feature"]).first().p == pytest.approx(
        0.31731, abs=1e-5
    )
    assert chi_square(counts_df, ["feature"]).first().p == pytest.approx(
        0.31731, abs=1e-5
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (markers.mann_whitney_markers, markers_sql.MARKER_RANK_TESTS),
        (markers.spearman_matrix, markers_sql.RANK_CORRELATIONS),
        (screening.screen_by_site, screening_sql.SITE_SCREENING),
        (screening.adjust_p_familywise, screening_sql.FAMILYWISE_CORRECTIONS),
        (screening.adjust_p_fdr, screening_sql.FALSE_DISCOVERY_CORRECTIONS),
        (scores.roc_curve, scores_sql.ROC_CURVES),
        (scores.threshold_choice, scores_sql.BEST_THRESHOLDS),
        (scores.metrics_by_site, scores_sql.SITE_METRICS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_across_slice_boundaries(
    spark, awkward_tables, tiny_slices, job, sql
):
    assert_matches_sql(job(spark, awkward_tables), sql, awkward_tables)


def test_screen_table_validates_roles_against_schema(spark):
    df = spark.createDataFrame([(1, "a")], "label int, word string")
    with pytest.raises(ValueError, match="lacks the columns: size"):
        screen_table(df, ColumnRoles("label", ["size"], ["word"]))
    with pytest.raises(ValueError, match="must hold numbers: word"):
        screen_table(df, ColumnRoles("label", ["word"]))


def test_empty_table_reports_every_feature(spark):
    report_df = screen_table(
        spark.createDataFrame([], "label int, `x.y` long, z string"),
        ColumnRoles("label", ["x.y"], ["z"]),
    )
    assert_rows_equal(
        report_df, [("x.y", "MW-U", 0, None, None, "No"), ("z", "chi2", 0, 1, 1, "No")]
    )


def test_screening_report_lists_rank_tests_first(spark, small_tables):
    assert [
        row.test for row in screening.screen_features(spark, small_tables).collect()
    ] == ["MW-U"] * 6 + ["chi2"] * 7


def test_rejects_unknown_correction_method(spark):
    with pytest.raises(ValueError, match="guesswork"):
        adjust_p_values(
            spark.range(1).withColumn("p", F.lit(0.5)), [], "id", ["guesswork"]
        )


def test_no_grouping_keys_adjusts_table_as_one_family(spark):
    p_values_df = spark.createDataFrame(
        [("a", 0.01), ("b", 0.04), ("c", 0.03)], "name string, p double"
    )
    adjusted_df = adjust_p_values(p_values_df, [], "name", ["holm", "bh"]).select(
        "name", "p_holm", "p_bh"
    )
    assert_rows_equal(
        adjusted_df, [("a", 0.03, 0.03), ("b", 0.06, 0.04), ("c", 0.06, 0.04)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_histogram_puts_max_in_last_bin_and_pads_constant_range(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("casesift.operators.frames.BROADCAST_ROWS", broadcast_rows)
    values_df = spark.createDataFrame(
        [(None, 0.0), (None, 4.0), ("flat", 7.0)], "name string, value double"
    )
    expected = [(None, bin, 0.0, 4.0, n, n / 2) for bin, n in enumerate([1, 0, 0, 1])]
    expected += [
        ("flat", bin, 6.5, 7.5, n, n * 4.0) for bin, n in enumerate([0, 0, 1, 0])
    ]
    assert_rows_equal(compute_histogram(values_df, ["name"], bins=4), expected)


def test_adjusted_p_values_match_hand_computed_values(spark):
    p_values_df = spark.createDataFrame(
        zip([0] * 4, "abcd", [0.01, 0.03, 0.04, 0.5]),
        "study int, test string, p double",
    )
    expected = {
        "sidak": [0.03940399, 0.11470719, 0.15065344, 0.9375],
        "holm_sidak": [0.03940399, 0.087327, 0.087327, 0.5],
        "hochberg": [0.04, 0.08, 0.08, 0.5],
        "by": [1 / 12, 1 / 9, 1 / 9, 1],
    }
    adjusted_pdf = (
        adjust_p_values(p_values_df, ["study"], "test", list(expected))
        .orderBy("test")
        .toPandas()
    )
    for method, values in expected.items():
        assert list(adjusted_pdf[f"p_{method}"]) == pytest.approx(values)


def test_screening_string_label_matches_boolean_label(spark):
    rows = [
        ("no", 1, "x"),
        ("no", 2, "x"),
        ("no", 4, "y"),
        ("yes", 3, "y"),
        ("yes", 5, "z"),
        (None, 9, "z"),
    ]
    cases_df = spark.createDataFrame(rows, "answer string, size int, kind string")
    roles = ColumnRoles("answer", ["size"], ["kind"])
    for positive_label, positive_arg in (("yes", None), ("no", "no")):
        expected = screen_table(
            cases_df.withColumn("answer", F.col("answer") == positive_label), roles
        ).collect()
        assert_rows_equal(screen_table(cases_df, roles, positive_arg), expected)
    with pytest.raises(ValueError, match="name the positive one"):
        screen_table(cases_df, ColumnRoles("kind", ["size"]))


def reference_independence_test(
    cases_pdf: pd.DataFrame, label: str, feature: str
) -> tuple:
    observed = pd.crosstab(cases_pdf[feature], cases_pdf[label]).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    statistic = ((np.abs(observed - expected) - 0.5 * (dof == 1)) ** 2 / expected).sum()
    return feature, observed.sum(), *observed.shape, dof, statistic


def test_multiclass_screening_matches_dense_contingency_tables(spark, medium_tables):
    lineitem_pdf = run_sql("SELECT DISTINCT * FROM lineitem", medium_tables).to_pandas()
    features = "l_linestatus", "l_linenumber", "l_suppkey"
    expected = [
        reference_independence_test(lineitem_pdf, "l_returnflag", name)
        for name in features
    ]
    assert_rows_equal(
        screening.screen_text_label(spark, medium_tables).drop(
            "p", "p_bon", "significant"
        ),
        expected,
    )


def test_independence_tests_handle_empty_cells_constant_features_and_nulls(spark):
    rows = [("a", "x", 0.0, None)] * 9 + [
        ("a", "y", -0.0, None),
        ("A", "y", 0.0, None),
        (None, "z", 1.0, None),
    ] * 6
    rows.append(("a ", None, math.nan, None))
    cases_df = spark.createDataFrame(
        rows, "label string, sparse string, same double, none int"
    )
    actual_df = run_independence_tests(
        cases_df, ColumnRoles("label", categorical=["sparse", "same", "none"])
    )
    *sparse_fields, statistic = reference_independence_test(
        cases_df.dropna(subset=["label", "sparse"]).toPandas(), "label", "sparse"
    )
    p = math.erfc(math.sqrt(statistic / 2))
    assert_rows_equal(
        actual_df,
        [
            (*sparse_fields, statistic, p, 3 * p, "No"),
            ("same", 21, 1, 2, 0, 0.0, 1.0, 1.0, "No"),
        ],
    )
