"""Check that sketch-based statistics stay within their error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest

from casesift.operators.sketches import approx_roc
from casesift.plans import markers, markers_sql, scores
from casesift.plans.inputs_sql import PANELS, VALID_SCORES
from tests.comparing import run_sql


def test_approx_quantiles_are_observed_values_within_rank_error(spark, medium_tables):
    readings_pdf = run_sql(
        f"WITH {PANELS} SELECT * FROM readings WHERE label IN (0, 1)", medium_tables
    ).to_pandas()
    groups = {
        key: rows.value.to_numpy()
        for key, rows in readings_pdf.groupby(["marker", "label"])
    }
    actual = markers.approx_class_quantiles(spark, medium_tables).collect()
    assert len(actual) == 5 * len(groups)
    for marker, label, q, n, value in actual:
        values = groups[marker, label]
        assert n == len(values) and value in values
        assert (values < value).sum() <= (q + 0.001) * n + 1 and (
            values <= value
        ).sum() >= (q - 0.001) * n - 1


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_effect_sizes_are_within_tolerance_and_ranked_by_magnitude(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row["marker"]: row
        for row in run_sql(markers_sql.MARKER_RANK_TESTS, data_dir).to_pylist()
    }
    actual = markers.approx_mann_whitney(spark, data_dir).orderBy("rank").collect()
    assert [row.rank for row in actual] == list(range(1, len(exact) + 1))
    assert actual == sorted(
        actual, key=lambda row: (-abs(row.effect - 0.5), row.marker)
    )
    for marker, n0, n1, effect, _ in actual:
        assert (n0, n1) == (exact[marker]["n0"], exact[marker]["n1"])
        assert effect == (
            0.5
            if exact[marker]["p"] is None
            else pytest.approx(exact[marker]["u"] / n0 / n1, abs=0.001)
        )


def assert_curves_are_close(curves, scores_pdf: pd.DataFrame):
    curves = curves.toPandas().sort_values("point")
    two_class_groups = [
        (model, rows)
        for model, rows in scores_pdf.groupby("model")
        if rows.label.nunique() == 2
    ]
    assert set(curves.model) == {model for model, _ in two_class_groups}
    for model, rows in two_class_groups:
        cumulative_counts = (
            pd.crosstab(rows.score + 0.0, rows.label)
            .sort_index(ascending=False)
            .cumsum()
        )
        fpr, tpr = (
            np.append(0, cumulative_counts[label] / cumulative_counts[label].iloc[-1])
            for label in (0, 1)
        )
        curve = curves[curves.model == model]
        assert (
            list(curve.point) == list(range(101))
            and curve.tpr.is_monotonic_increasing
            and curve.tpr.iloc[-1] == 1
        )
        assert list(curve.auc) == pytest.approx(
            [np.trapezoid(tpr, fpr)] * 101, abs=0.001
        )
        for point in curve.itertuples():
            low, high = (
                tpr[fpr <= point.fpr + tolerance].max(initial=0) + tolerance
                for tolerance in (-0.001, 0.001)
            )
            assert low <= point.tpr <= high


def test_approx_roc_curve_job_is_within_tolerance(spark, awkward_tables):
    scores_pdf = run_sql(
        f"WITH {VALID_SCORES} SELECT * FROM scores", awkward_tables
    ).to_pandas()
    assert_curves_are_close(scores.approx_roc_curve(spark, awkward_tables), scores_pdf)


@pytest.mark.parametrize("team_partitions", [2, 64])
def test_approx_roc_is_within_tolerance_for_many_clustered_or_tied_scores(
    spark, monkeypatch, team_partitions
):
    monkeypatch.setattr("casesift.operators.sketches.TEAM_PARTITIONS", team_partitions)
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 120_000)
    signal = rng.normal(size=len(labels)) + labels
    variants = {
        "crowded": 0.5 + 1e-9 * signal,
        "tied": np.clip(np.round(signal), 0, 2) / 2,
    }
    scores_pdf = pd.DataFrame({"label": labels, **variants}).melt(
        "label", var_name="model", value_name="score"
    )
    assert_curves_are_close(
        approx_roc(spark.createDataFrame(scores_pdf).repartition(5), ["model"]),
        scores_pdf,
    )
