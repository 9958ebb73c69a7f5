"""Significance tests for differences in a feature between two classes, computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casesift.functions.columns import round_half_even, nan_to_null, quoted, zero_below
from casesift.functions.distributions import (
    chi_square_p_value,
    two_sided_normal_p_value,
)
from casesift.operators.corrections import bonferroni, significance_flag
from casesift.operators.frames import collect_bounded, join_null_safe
from casesift.operators.imputation import impute_value_counts
from casesift.operators.ordered import POSITION_COLUMN, SLICE_COLUMN, sort_into_slices
from casesift.operators.tally import is_observed, count_column_values, pad_features
from casesift.roles import ColumnRoles
from casesift.sources.scratch import materialize

# Test names as they appear in reports.
RANK_TEST, CONTINGENCY_TEST = "MW-U", "chi2"

REPORT_DECIMALS = 5

# Chi-square statistics below this threshold are floating-point noise and are treated as 0.
MIN_STATISTIC = 1e-12


def merge_runs(
    runs: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge the partial rank statistics of consecutive sorted runs, including pairs that span two runs.

    Products are computed as doubles because the cube of a count overflows a long at about two million.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    size = F.col("n0") + F.col("n1")
    cumulative = runs.withColumns(
        {
            "_below": F.coalesce(
                F.sum(size).over(preceding_window).cast("double"), F.lit(0.0)
            ),
            "_ones_below": F.coalesce(
                F.sum("n1").over(preceding_window).cast("double"), F.lit(0.0)
            ),
        }
    )
    n_below = F.col("_below")
    return cumulative.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n0", "n1", *sum_cols)],
        F.sum(F.col("u") + F.col("n0") * F.col("_ones_below")).alias("u"),
        F.sum(F.col("spread") + 3 * n_below * size * (n_below + size)).alias("spread"),
    )


def compute_rank_sums(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact rank statistics per group from value counts, without shuffling a whole group to one task.

    ``u`` counts the (class 0, class 1) pairs where the class 0 value is greater, with ties counted as half.
    ``spread`` is n^3 minus the sum of the cubed tie counts, accumulated from positive terms so that it is
    exactly 0 for a constant feature. ``sum_cols`` are also summed per group.
    """
    values = counts.select(*keys, "value", "n0", "n1", *sum_cols)
    runs = sort_into_slices(values, keys, ["value"]).withColumns(
        {"u": F.col("n0") / 2 * F.col("n1"), "spread": F.lit(0.0)}
    )
    return merge_runs(
        merge_runs(runs, [*keys, SLICE_COLUMN], POSITION_COLUMN, sum_cols),
        keys,
        SLICE_COLUMN,
        sum_cols,
    )


def mann_whitney(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test per group, returning ``n0``, ``n1``, ``u`` (for class 0) and ``p``.

    ``p`` uses the normal approximation with tie and continuity corrections. It is null if a class is empty
    or all values are equal. ``sum_cols`` are also summed per group.
    """
    n = (F.col("n0") + F.col("n1")).cast("double")
    n_pairs = F.col("n0").cast("double") * F.col("n1")
    variance = F.try_divide(n_pairs * F.col("spread"), 12 * n * (n - 1))
    z = F.try_divide(F.abs(F.col("u") - n_pairs / 2) - 0.5, F.sqrt(variance))
    return compute_rank_sums(counts, keys, sum_cols).select(
        *keys, *sum_cols, "n0", "n1", "u", two_sided_normal_p_value(z).alias("p")
    )


def chi_square(
    counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test of independence per group, treating each row of ``counts`` as one level.

    Returns ``n0``, ``n1``, ``dof``, ``statistic`` and ``p``. With one degree of freedom, Yates' correction
    subtracts 0.5 from every deviation, even those below 0.5. With zero, the statistic is 0 and p is 1.
    ``sum_cols`` are also summed per group. Reads ``counts`` twice.
    """
    size = F.col("n0") + F.col("n1")
    has_both_classes = (F.sum("n0") > 0) & (F.sum("n1") > 0)
    marginals = counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        F.sum("n0").alias("_all0"),
        F.sum("n1").alias("_all1"),
        F.when(has_both_classes, F.count_if(size > 0) - 1)
        .otherwise(0)
        .cast("int")
        .alias("dof"),
    )
    total0 = F.col("_all0").cast("double")
    total1 = F.col("_all1").cast("double")
    total = total0 + total1
    # Both cells of a level have the same absolute deviation from their expected counts.
    deviation = F.abs(F.col("n0") * total1 - F.col("n1") * total0) / total - F.when(
        F.col("dof") == 1, 0.5
    ).otherwise(0)
    term = F.when(
        (F.col("dof") > 0) & (size > 0),
        (deviation * total) ** 2 / (size * total0 * total1),
    ).otherwise(0.0)
    results = (
        join_null_safe(counts.drop(*sum_cols), marginals, keys)
        .groupBy(*keys, *sum_cols, "_all0", "_all1", "dof")
        .agg(zero_below(F.sum(term), MIN_STATISTIC).alias("statistic"))
    )
    return results.withColumnsRenamed({"_all0": "n0", "_all1": "n1"}).withColumn(
        "p", chi_square_p_value("statistic", "dof")
    )


def screen(
    counts: DataFrame, roles: ColumnRoles, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Test every feature in ``counts``, applying the Bonferroni correction within each ``group_cols`` group.

    Quantitative features use the Mann-Whitney U test and categorical features the chi-square test. Missing values
    are excluded from the tests but included in the class sizes ``n0`` and ``n1``.
    """
    keys = [*group_cols, "feature"]
    size_cols = {"size0": "n0", "size1": "n1"}
    observed_counts = {
        name: F.when(is_observed(), F.col(name)).otherwise(0)
        for name in size_cols.values()
    }
    counts = counts if group_cols else pad_features(counts, roles.features)
    counts = counts.withColumns(
        {size_col: F.col(name) for size_col, name in size_cols.items()}
        | observed_counts
    )
    rank_results = mann_whitney(
        counts.where(F.col("feature").isin(*roles.quantitative)), keys, list(size_cols)
    )
    chi2_results = chi_square(
        counts.where(F.col("feature").isin(*roles.categorical)), keys, list(size_cols)
    )
    results = rank_results.select(
        *keys,
        *size_cols,
        F.lit(RANK_TEST).alias("test"),
        F.col("u").alias("statistic"),
        "p",
    ).union(
        chi2_results.select(
            *keys, *size_cols, F.lit(CONTINGENCY_TEST), "statistic", "p"
        )
    )
    corrected = results.withColumnsRenamed(size_cols).withColumn(
        "p_bon", bonferroni(F.col("p"), len(roles.features))
    )
    return corrected.withColumn("significant", significance_flag(F.col("p_bon")))


def build_screening_report(
    counts: DataFrame, roles: ColumnRoles, descriptions: DataFrame | None = None
) -> DataFrame:
    """Format the ``screen`` results of a whole table for display: one row per feature, rounded, rank tests first.

    ``descriptions`` is inner-joined on ``feature`` to add ``description``, so unlisted features are dropped.
    """
    results = screen(counts, roles).drop("n0", "n1")
    if descriptions is not None:
        results = descriptions.select("feature", "description").join(results, "feature")
    rounded = results.withColumns(
        {
            name: round_half_even(F.col(name), REPORT_DECIMALS)
            for name in ("statistic", "p", "p_bon")
        }
    )
    return rounded.repartition(1).sortWithinPartitions("test", "feature")


def is_positive(cases: DataFrame, label_col: str, positive_label: object) -> Column:
    """Return whether ``label_col`` is class 1 as defined by ``screen_table``, or null if the label is missing."""
    label = F.col(quoted(label_col))
    if positive_label is not None:
        return label == positive_label
    if not isinstance(cases.schema[label_col].dataType, StringType):
        return nan_to_null(label.cast("double")) != 0
    classes = collect_bounded(
        cases.select(label).dropna().distinct(),
        2,
        f"classes in {label_col}; name the positive one",
    )
    return label == max((class_name for (class_name,) in classes), default="")


def screen_table(
    cases: DataFrame, roles: ColumnRoles, positive_label: object = None
) -> DataFrame:
    """Build the screening report for an arbitrary table in a single scan.

    Rows labeled ``positive_label`` are class 1. By default, class 1 is the greater of two string labels, or any
    non-string label other than 0 or false. Unlabeled rows are dropped, and missing values are imputed with the mode.
    """
    roles.require_in(cases.schema)
    label = is_positive(cases, roles.label, positive_label)
    counts = materialize(
        count_column_values(cases.where(label.isNotNull()), roles.features, label)
    )
    return build_screening_report(impute_value_counts(counts), roles)
