"""Tests that compare correlation matrices with brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from casesift.operators.binning import compute_quantile_bins
from casesift.operators.correlation import pearson, spearman
from casesift.operators.kendall import SizingConfig, kendall
from casesift.plans import markers, screening
from casesift.roles import EXAM_LAYOUT
from tests.brute_force import Cases, kendall_rows, make_vector_df
from tests.comparing import assert_rows_equal, run_sql


def make_edge_case_vectors(n_rows: int) -> np.ndarray:
    """Generate unique, tied, binary, sparse, constant and all-NaN columns, with missingness that depends on other columns."""
    rng = np.random.default_rng(1)
    base, noise = rng.normal(size=(2, n_rows))
    in_narrow_range = np.abs(base - 0.3) < 0.03
    columns = [
        base,
        1e6 - base + 0.1 * noise,
        np.round(base + noise, 1),
        base + noise > 1,
        np.where(rng.random(n_rows) < 0.9, 0, np.exp(base)),
        np.full(n_rows, 0.1),
        np.full(n_rows, np.nan),
        np.where(in_narrow_range, noise + 30 * base, np.inf),
        np.where(in_narrow_range, 0.7, noise),
        np.arange(n_rows) == 5,
    ]
    vectors = np.column_stack(columns).astype(float)
    vectors[rng.random(vectors.shape) < 0.03] = np.nan
    return vectors


@pytest.mark.parametrize(
    "sizing",
    [
        SizingConfig(),
        SizingConfig(least_bins=1),
        SizingConfig(bin_rows=16, task_elements=400),
        SizingConfig(fan_in=2),
    ],
    ids=["usual", "one bin", "bands of bands", "a tree of tasks"],
)
def test_kendall_is_exact_for_any_sizing_config(spark, sizing):
    vectors = make_edge_case_vectors(500)
    assert_rows_equal(
        kendall(make_vector_df(spark, vectors), vectors.shape[1], sizing=sizing),
        kendall_rows(vectors),
    )


def test_quantile_bin_count_and_size_are_bounded_for_any_distribution(spark):
    rng = np.random.default_rng(2)
    extreme_columns = [
        10.0 ** rng.uniform(-300, 300, 2000) * rng.choice([-1, 1], 2000),
        1 + rng.integers(0, 90, 2000) * 2.0**-52,
    ]
    vectors = np.column_stack(
        [make_edge_case_vectors(2000), *extreme_columns, rng.choice([-0.0, 0.0], 2000)]
    )
    positions = range(vectors.shape[1])
    for position, bins in compute_quantile_bins(
        make_vector_df(spark, vectors), len(positions), positions, lambda _: 20
    ).items():
        values = vectors[np.isfinite(vectors[:, position]), position]
        values_by_bin = [
            values[bins.of(values) == bin_index] for bin_index in range(len(bins.lows))
        ]
        assert (
            sum(map(len, values_by_bin)) == len(values) and len(values_by_bin) <= 2 * 20
        )
        assert [
            len(set(bin_values)) > 1 for bin_values in values_by_bin
        ] == bins.mixed.tolist()
        assert all(
            len(bin_values) < 2 * -(-len(values) // 20)
            for bin_values, is_mixed in zip(values_by_bin, bins.mixed)
            if is_mixed
        )


def test_exam_matrix_derives_bins_from_precomputed_counts(
    spark, small_tables, monkeypatch
):
    monkeypatch.delattr("casesift.operators.binning._scan")
    monkeypatch.delattr("casesift.operators.kendall._stripe_counts")
    assert screening.kendall_matrix(spark, small_tables).where("tau != 0").count() > 0


@pytest.mark.parametrize("tolerance", [0.02, 0.2])
def test_approximate_kendall_is_within_tolerance(spark, tolerance):
    vectors = make_edge_case_vectors(3000)
    actual, repartitioned = (
        sorted(
            kendall(
                make_vector_df(spark, vectors, partitions=partitions),
                vectors.shape[1],
                tolerance,
            ).collect()
        )
        for partitions in (2, 7)
    )
    assert actual == repartitioned
    assert_rows_equal(actual, kendall_rows(vectors), absolute=tolerance)


@pytest.mark.parametrize("method", [kendall, pearson, spearman])
@pytest.mark.parametrize("rows", [0, 1])
def test_correlation_is_null_with_fewer_than_two_rows(spark, method, rows):
    expected = [(a, b, rows, None) for a, b in combinations(range(3), 2)]
    assert_rows_equal(method(make_vector_df(spark, np.ones((rows, 3))), 3), expected)


@pytest.mark.parametrize("tile_columns", [500, 4, 1])
def test_pearson_uses_pairwise_complete_rows(spark, monkeypatch, tile_columns):
    monkeypatch.setattr("casesift.operators.gram.CHUNK_ELEMENTS", 900)
    monkeypatch.setattr("casesift.operators.gram.TILE_COLUMNS", tile_columns)
    vectors = make_edge_case_vectors(800)
    expected = []
    for a, b in combinations(range(vectors.shape[1]), 2):
        complete_rows = vectors[:, [a, b]][np.isfinite(vectors[:, [a, b]]).all(axis=1)]
        has_variance = len(complete_rows) > 1 and np.ptp(complete_rows, axis=0).all()
        expected.append(
            (
                a,
                b,
                len(complete_rows),
                np.corrcoef(complete_rows.T)[0, 1] if has_variance else None,
            )
        )
    assert_rows_equal(
        pearson(make_vector_df(spark, vectors), vectors.shape[1]),
        expected,
        absolute=1e-9,
    )


def test_pearson_supports_more_than_1000_columns(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 1_100)).cumsum(axis=1)
    actual = (
        pearson(make_vector_df(spark, vectors), 1_100)
        .toArrow()
        .sort_by([("a", "ascending"), ("b", "ascending")])
    )
    a, b = np.triu_indices(1_100, 1)
    assert np.array_equal(
        [actual["a"], actual["b"], actual["n"]], [a, b, np.full(len(a), 60)]
    )
    assert np.allclose(actual["corr"], np.corrcoef(vectors.T)[a, b], rtol=0, atol=1e-12)


@pytest.mark.parametrize("lookup_values", [0, 200, 1_000_000])
def test_spearman_assigns_average_rank_to_ties(spark, monkeypatch, lookup_values):
    monkeypatch.setattr("casesift.operators.correlation.LOOKUP_VALUES", lookup_values)
    vectors = np.nan_to_num(make_edge_case_vectors(2500)[:, :5])
    matrix = pd.DataFrame(vectors).rank().corr()
    expected = [
        (a, b, len(vectors), matrix[a][b]) for a, b in combinations(range(5), 2)
    ]
    assert_rows_equal(spearman(make_vector_df(spark, vectors), 5), expected)


def test_marker_correlations_match_brute_force(spark, medium_tables):
    panels = run_sql(
        "SELECT features FROM panels WHERE len(features) = 30", medium_tables
    )
    expected = kendall_rows(np.array(panels["features"].to_pylist(), dtype=float))
    assert_rows_equal(markers.kendall_markers(spark, medium_tables), expected)
    assert_rows_equal(
        markers.approx_kendall(spark, medium_tables), expected, absolute=0.02
    )


def test_exam_matrix_masks_upper_triangle_and_same_feature_pairs(spark, awkward_tables):
    cases = Cases.exams(awkward_tables)
    columns = [(name, name) for name in ("disease", *EXAM_LAYOUT.roles.quantitative)]
    for name in EXAM_LAYOUT.roles.categorical:
        columns += [
            (name, f"{name}_{level:g}") for level in sorted(set(cases.rows[name]))
        ]
    taus = {
        (a, b): tau
        for a, b, _, tau in kendall_rows(np.column_stack([cases.labels, cases.vectors]))
    }
    expected = [
        (
            row_name,
            col_name,
            *(
                (True, 0.0)
                if row <= col or row_feature == col_feature
                else (False, taus[col, row])
            ),
        )
        for row, (row_feature, row_name) in enumerate(columns)
        for col, (col_feature, col_name) in enumerate(columns)
    ]
    assert_rows_equal(screening.kendall_matrix(spark, awkward_tables), expected)


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_exam_matrix_matches_pandas_for_pearson_and_spearman(
    spark, awkward_tables, method
):
    cases = Cases.exams(awkward_tables).rows[["disease", *EXAM_LAYOUT.features]]
    formatted_cases = cases.assign(
        **{
            name: cases[name].map("{:g}".format)
            for name in EXAM_LAYOUT.roles.categorical
        }
    )
    expected = pd.get_dummies(formatted_cases).corr(method)
    actual = screening.exam_correlations(spark, awkward_tables, method).collect()
    assert len(actual) == expected.size
    for row in actual:
        assert row.corr == (
            0
            if row.masked
            else pytest.approx(expected[row.row_name][row.col_name], abs=1e-10)
        )
