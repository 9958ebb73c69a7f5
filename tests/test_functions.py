"""Tests for column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casesift.functions.activations import (
    ACTIVATIONS,
    log_loss,
    log_loss_derivative,
    predicted,
    sigmoid,
)
from casesift.functions.cells import any_invalid, binary_label, parse_cell
from casesift.functions.columns import architecture_label, round_half_even
from casesift.functions.distributions import (
    chi_square_p_value,
    two_sided_normal_p_value,
)


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_cell_accepts_common_numeric_formats(spark):
    cells = ["63", " 63.0 ", "6.3e+01", "+63.", "630E-1"]
    assert (
        evaluate_expression(spark, "`a.b` string", cells, parse_cell("a.b"))
        == [63.0] * 5
    )
    seven_tenths, zero = evaluate_expression(
        spark, "cell string", [".7", "-0"], parse_cell("cell")
    )
    assert (seven_tenths, math.copysign(1, zero)) == (0.7, 1)


def test_parse_cell_returns_null_for_missing_values(spark):
    assert (
        evaluate_expression(
            spark, "cell string", [None, "", "  ", " ? ", "NaN"], parse_cell("cell")
        )
        == [None] * 5
    )


def test_parse_cell_flags_malformed_values_as_invalid(spark):
    # Synthetic examples of corrupted cells.
    cells = "2d 1f 1_0 Infinity nan 1e999 １２０ >200 0x1A . - 1e".split() + [
        "1 2",
        "1\n",
        "\t1",
        "3\xa0",
    ]
    parsed_df = spark.createDataFrame(
        [(cell,) for cell in cells], "cell string"
    ).withColumn("number", parse_cell("cell"))
    assert parsed_df.where(~any_invalid(["number"])).collect() == []


def test_binary_label_maps_nonzero_values_to_positive(spark):
    assert evaluate_expression(
        spark, "num double", [0.0, 1.0, 4.0, -0.5, None], binary_label("num")
    ) == [0, 1, 1, 1, None]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 1.015, 2.675, -0.375, 1e300]
    assert (
        evaluate_expression(spark, "x double", values, round_half_even(F.col("x"), 2))
        == np.round(values, 2).tolist()
    )


def test_architecture_label_appends_output_unit(spark):
    assert evaluate_expression(
        spark, "h array<int>", [[], [2, 16]], architecture_label("h")
    ) == ["1", "2_16_1"]


@pytest.mark.parametrize("name", ACTIVATIONS)
def test_activation_derivatives_match_finite_differences(spark, name):
    activation, derivative = ACTIVATIONS[name]
    z = F.col("z")
    error = (
        derivative(activation(z)) - (activation(z + 1e-6) - activation(z - 1e-6)) / 2e-6
    )
    assert evaluate_expression(
        spark, "z double", [-3.0, -0.2, 0.4, 2.0], error
    ) == pytest.approx([0] * 4, abs=1e-8)


def test_sigmoid_saturates_for_extreme_inputs(spark):
    assert evaluate_expression(
        spark, "z double", [-1e6, 0.0, 1e6], sigmoid(F.col("z"))
    ) == [0, 0.5, 1]


def test_log_loss_is_finite_for_scores_of_zero_and_one(spark):
    rows = [(0.0, 1), (1.0, 0), (1.0, 1), (0.5, 0)]
    losses = evaluate_expression(
        spark, "score double, label int", rows, log_loss(F.col("score"), F.col("label"))
    )
    assert losses == pytest.approx(
        [20 * math.log(10), 20 * math.log(10), 0, math.log(2)]
    )


def test_log_loss_derivative(spark):
    derivative = log_loss_derivative(F.col("score"), F.col("label"))
    actual = evaluate_expression(
        spark, "score double, label int", [(0.2, 1), (0.2, 0)], derivative
    )
    assert actual == pytest.approx([-5, 1.25])


def test_score_equal_to_threshold_is_predicted_negative(spark):
    assert evaluate_expression(
        spark, "s double", [0.5, 0.5000001], predicted(F.col("s"))
    ) == [0, 1]
    assert evaluate_expression(
        spark, "s double", [0.3, 0.31], predicted(F.col("s"), threshold=0.3)
    ) == [0, 1]


def test_chi_square_p_value_at_tabulated_critical_values(spark):
    # Chi-square critical values at the 5% significance level, with their degrees of freedom.
    rows = [
        (3.841459, 1),
        (5.991465, 2),
        (7.814728, 3),
        (18.307038, 10),
        (124.342113, 100),
    ]
    p_values = evaluate_expression(
        spark, "x double, dof int", rows, chi_square_p_value("x", "dof")
    )
    assert p_values == pytest.approx([0.05] * 5, abs=1e-7)


def test_chi_square_p_value_with_large_degrees_of_freedom(spark):
    dof = 10**8
    rows = [
        (dof * (1 - 2 / (9 * dof) + z * (2 / (9 * dof)) ** 0.5) ** 3, dof)
        for z in (-100.0, 0.0, 1.959964, 100.0)
    ]
    p_values = evaluate_expression(
        spark, "x double, dof long", rows, chi_square_p_value("x", "dof")
    )
    assert p_values == pytest.approx([1, 0.5, 0.025, 0], abs=1e-6)


def test_normal_p_value_preserves_precision_in_extreme_tails(spark):
    tiny_p, underflow_p, null_p = evaluate_expression(
        spark, "z double", [-10.0, 40.0, None], two_sided_normal_p_value(F.col("z"))
    )
    assert (tiny_p, underflow_p, null_p) == (
        pytest.approx(1.5239706048321e-23, rel=1e-10, abs=0),
        0,
        None,
    )
