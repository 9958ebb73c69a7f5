"""Tests for ROC curves, thresholds, rounding and paired AUC tests, using hand-computed and brute-force expected values."""

import math
from itertools import combinations

import numpy as np
import pytest

from casesift.operators.experiments import HYPERPARAMS_SCHEMA, get_top_configs
from casesift.operators.frames import create_local_df
from casesift.operators.metrics import (
    RATES_SCHEMA,
    find_best_thresholds,
    compute_roc_points,
)
from casesift.operators.paired_areas import compare_aucs
from casesift.plans import scores
from tests.comparing import assert_rows_equal, run_sql


def make_scores_df(spark, labels: list[int], **scores_by_model: list[float]):
    rows = [
        (model, *case)
        for model, values in scores_by_model.items()
        for case in zip(range(len(labels)), labels, values)
    ]
    return create_local_df(
        spark, rows, "model string, case_id long, label int, score double"
    )


def test_roc_curve_drops_collinear_points(spark):
    roc_df = compute_roc_points(
        make_scores_df(spark, [1, 1, 1, 0, 0, 1], only=[0.9, 0.8, 0.7, 0.6, 0.5, 0.4]),
        ["model"],
    )
    expected = [
        (0, 1.9, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.5, 2, 3),
        (4, 0.4, 2, 4),
    ]
    assert_rows_equal(roc_df.select("point", "threshold", "fp", "tp"), expected)


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    thresholds_df = find_best_thresholds(
        make_scores_df(spark, [0, 1, 0, 1], only=[0.1, 0.2, 0.3, 0.4]), ["model"]
    )
    assert_rows_equal(
        thresholds_df.select("threshold", "sens", "spec"), [(0.1, 1.0, 0.5)]
    )


def test_reported_rates_are_rounded_half_to_even(spark):
    row = (1, "2_1", 0.01, 1.0, 10, 0.0, 0.86125, 0.86135, 0.86125 + 1e-13, 0.861251)
    top_configs_df = get_top_configs(
        create_local_df(
            spark, [row], f"search_id long, {HYPERPARAMS_SCHEMA}, {RATES_SCHEMA}"
        )
    )
    assert top_configs_df.first()[-4:] == (0.8612, 0.8614, 0.8612, 0.8613)


def test_paired_aucs_match_hand_computed_values(spark):
    scores_by_model = {
        "a": [0.1, 0.2, 0.3, 0.4],
        "b": [0.1, 0.3, 0.2, 0.4],
        "c": [0.0, 0.0, 1.0, 1.0],
        "few": [0.5] * 3,
    }
    se, p = math.sqrt(0.125), math.erfc(0.5)
    unequal_auc_rows = [
        ("a", "b", 2, 2, 1, 0.75, se, p, 1),
        ("b", "c", 2, 2, 0.75, 1, se, p, 1),
    ]
    equal_auc_row = "a", "c", 2, 2, 1, 1, 0, None, None
    assert_rows_equal(
        compare_aucs(make_scores_df(spark, [0, 0, 1, 1], **scores_by_model)),
        [*unequal_auc_rows, equal_auc_row],
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_paired_aucs_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    comparisons = []
    valid_scores_sql = "SELECT DISTINCT *, outcome <> 0 AS ill FROM case_scores WHERE score BETWEEN 0 AND 1 AND ill IS NOT NULL"
    pivoted_scores = (
        run_sql(valid_scores_sql, data_dir)
        .to_pandas()
        .pivot(index=["case_id", "ill"], columns="model", values="score")
    )
    for pair in combinations(sorted(pivoted_scores), 2):
        paired_scores = pivoted_scores[list(pair)].dropna()
        positives = paired_scores.query("ill").to_numpy()
        negatives = paired_scores.query("not ill").to_numpy()
        if min(len(positives), len(negatives)) > 1:
            concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
            diffs = concordance[..., 0] - concordance[..., 1]
            se = math.sqrt(
                diffs.mean(axis=1).var(ddof=1) / len(positives)
                + diffs.mean(axis=0).var(ddof=1) / len(negatives)
            )
            p = math.erfc(abs(diffs.mean()) / se / math.sqrt(2)) if se > 1e-12 else None
            comparisons.append(
                (
                    *pair,
                    len(positives),
                    len(negatives),
                    *concordance.mean(axis=(0, 1)),
                    se,
                    p,
                )
            )
    assert comparisons
    bonferroni_corrected = [
        (*row, p, p and min(1, p * len(comparisons))) for *row, p in comparisons
    ]
    assert_rows_equal(scores.paired_auc_test(spark, data_dir), bonferroni_corrected)
