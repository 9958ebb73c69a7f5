"""Chi-square tests of independence between categorical features and a label with any number of classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from casesift.functions.columns import nan_to_null, quoted, zero_below
from casesift.functions.distributions import chi_square_p_value
from casesift.operators.corrections import bonferroni, significance_flag
from casesift.operators.frames import broadcast_if_small
from casesift.operators.significance import MIN_STATISTIC
from casesift.roles import ColumnRoles
from casesift.sources.scratch import materialize


def _to_canonical_string(cases: DataFrame, col_name: str) -> Column:
    """Cast a column to strings that are equal if and only if the values are equal. NaN becomes null."""
    is_floating = isinstance(cases.schema[col_name].dataType, (DoubleType, FloatType))
    return (
        nan_to_null(quoted(col_name)) + 0.0 if is_floating else F.col(quoted(col_name))
    ).cast("string")


def run_independence_tests(cases: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Run Pearson's chi-square test of each feature against the label, Bonferroni-corrected over ``roles.features``.

    Every distinct value is treated as a level or class. Rows with a missing feature value or label are excluded from
    that feature's test. With one degree of freedom, Yates' continuity correction subtracts 0.5 from every deviation.
    The contingency tables are sparse, so both features and the label may have high cardinality.
    """
    roles.require_in(cases.schema)
    feature_map = F.create_map(
        *[
            expr
            for name in roles.features
            for expr in (F.lit(name), _to_canonical_string(cases, name))
        ]
    )
    unpivoted = cases.select(
        _to_canonical_string(cases, roles.label).alias("class"),
        F.explode(feature_map).alias("feature", "level"),
    )
    cell_counts = materialize(
        unpivoted.dropna()
        .groupBy("feature", "level", "class")
        .agg(F.count("*").alias("observed"))
    )

    level_totals = cell_counts.groupBy("feature", "level").agg(
        F.sum("observed").alias("in_level")
    )
    class_totals = cell_counts.groupBy("feature", "class").agg(
        F.sum("observed").alias("in_class")
    )
    table_sizes = level_totals.groupBy("feature").agg(
        F.sum("in_level").alias("n"), F.count("*").alias("n_levels")
    )
    table_sizes = table_sizes.join(
        class_totals.groupBy("feature").agg(F.count("*").alias("n_classes")), "feature"
    )
    table_sizes = table_sizes.withColumn(
        "dof", (F.col("n_levels") - 1) * (F.col("n_classes") - 1)
    )

    def chi_square_term(observed: Column | int, class_total: Column) -> Column:
        expected = F.col("in_level") / F.col("n") * class_total
        deviation = F.abs(observed - expected) - F.when(
            F.col("dof") == 1, 0.5
        ).otherwise(0)
        return F.zeroifnull(F.try_divide(deviation**2, expected))

    # Each empty cell contributes its expected count, so a level's empty cells can be pooled into a single term.
    level_contribution = F.sum(
        chi_square_term(F.col("observed"), F.col("in_class"))
    ) + chi_square_term(0, F.col("n") - F.sum("in_class"))
    # ``table_sizes`` has one row per feature, so it is safe to broadcast.
    tests = (
        cell_counts.join(broadcast_if_small(class_totals), ["feature", "class"])
        .join(level_totals, ["feature", "level"])
        .join(F.broadcast(table_sizes), "feature")
        .groupBy(*table_sizes.columns, "level", "in_level")
        .agg(level_contribution.alias("part"))
        .groupBy(*table_sizes.columns)
        .agg(zero_below(F.sum("part"), MIN_STATISTIC).alias("statistic"))
        .withColumn("p", chi_square_p_value("statistic", "dof"))
    )
    corrected = tests.withColumn("p_bon", bonferroni(F.col("p"), len(roles.features)))
    return corrected.withColumn("significant", significance_flag(F.col("p_bon")))
