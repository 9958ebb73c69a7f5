"""Multiple-testing corrections of p-values, for test families of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.operators.hommel import with_hommel
from casesift.operators.ordered import (
    group_sum,
    materialize_sorted,
    cumulative_max,
    reverse_cumulative_min,
    row_number,
    with_window_columns,
)

SIGNIFICANCE_LEVEL = 0.05

FWER_METHODS = ("bonferroni", "sidak", "holm", "holm_sidak", "hochberg")
FDR_METHODS = ("bh", "by")

# Maps the method names used in reports to the names accepted by ``adjust_p_values``.
REPORTED_METHODS = {
    "bonferroni": "bonferroni",
    "sidak": "sidak",
    "holm": "holm",
    "holm-sidak": "holm_sidak",
    "simes-hochberg": "hochberg",
    "hommel": "hommel",
    "fdr_bh": "bh",
    "fdr_by": "by",
}


def bonferroni(p: Column, n_tests: Column | int) -> Column:
    return F.when(p.isNotNull(), F.least(p * n_tests, F.lit(1.0)))


def sidak(p: Column, n_tests: Column | int) -> Column:
    """Compute 1 - (1 - p) ** n_tests without losing relative precision for very small p."""
    return F.when(p == 1, 1.0).otherwise(0.0 - F.expm1(F.log1p(-p) * n_tests))


def significance_flag(p: Column, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """Return 'Yes' if p is strictly below ``alpha`` and 'No' otherwise, including when p is null."""
    return F.when(p < alpha, "Yes").otherwise("No")


def adjust_p_values(
    tests: DataFrame, family_cols: Sequence[str], key: str, methods: Sequence[str]
) -> DataFrame:
    """Add the family size ``m`` and an adjusted p-value column ``p_<method>`` for each method.

    ``key`` identifies a test within its family. A p-value outside [0, 1] is set to null, as are its
    adjusted values, but the test still counts towards ``m``.
    """
    unknown_methods = sorted(set(methods) - set(REPORTED_METHODS.values()))
    if unknown_methods:
        raise ValueError(f"Unknown correction methods: {', '.join(unknown_methods)}")
    p = F.col("p")
    m = F.col("m")
    rank = F.col("_rank")
    validated = tests.withColumn("p", F.when(p.between(0, 1), p))
    sorted_tests = materialize_sorted(validated, family_cols, [p.asc_nulls_last(), key])
    ranked = with_window_columns(
        sorted_tests, family_cols, _rank=row_number(), m=group_sum(F.lit(1))
    )

    n_remaining = m - rank + 1
    with_stepwise = with_window_columns(
        ranked,
        family_cols,
        _holm=cumulative_max(p * n_remaining),
        _holm_sidak=cumulative_max(sidak(p, n_remaining)),
        _hochberg=reverse_cumulative_min(p * n_remaining),
        _bh=reverse_cumulative_min(p * m / rank),
        _harmonic=group_sum(1 / rank),
    )
    if "hommel" in methods:
        with_stepwise = with_hommel(with_stepwise, family_cols, rank, "_hommel")
    adjusted = {
        "bonferroni": p * m,
        "sidak": sidak(p, m),
        "holm": F.col("_holm"),
        "holm_sidak": F.col("_holm_sidak"),
        "hochberg": F.col("_hochberg"),
        "hommel": F.least("_hommel", "_hochberg"),
        "bh": F.col("_bh"),
        "by": F.col("_bh") * F.col("_harmonic"),
    }
    # An adjusted value is never below p, and Hommel never exceeds Hochberg. Those bounds only correct rounding errors.
    clamped = [
        F.when(p.isNotNull(), F.least(F.greatest(adjusted[method], p), F.lit(1.0)))
        for method in methods
    ]
    return with_stepwise.select(
        *tests.columns,
        m,
        *[value.alias(f"p_{method}") for method, value in zip(methods, clamped)],
    )
