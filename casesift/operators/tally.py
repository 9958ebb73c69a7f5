"""Value counts: the frequency of each value, overall and per class.

Modes, levels, rank tests, contingency tests, histograms and ROC curves are all derived from value counts, so the
cases are scanned once for all features, and equal values are aggregated before the shuffle.
A value counts DataFrame has its grouping columns, ``value``, ``n0`` and ``n1`` (per label) and ``n`` (all rows).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, NumericType

from casesift.functions.columns import is_finite, quoted
from casesift.operators.frames import create_local_df

COUNT_COLUMNS = ("n0", "n1", "n")


def _build_count_aggs(label_col: str) -> list[Column]:
    class_counts = [
        F.count_if(F.col(label_col) == label).alias(f"n{label}") for label in (0, 1)
    ]
    return [*class_counts, F.count("*").alias("n")]


def count_values(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    label_col: str = "label",
) -> DataFrame:
    """Compute the value counts of one column per group."""
    return values.groupBy(*keys, F.col(value_col).alias("value")).agg(
        *_build_count_aggs(label_col)
    )


def count_column_values(
    cases: DataFrame,
    columns: Sequence[str],
    label: Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the value counts of multiple columns in one scan, with each column's name in ``feature``.

    Numbers are stored in ``value``. Types that a double can't represent exactly, such as strings, are cast to
    string in ``text``. Missing values, including NaN, are counted in a row where both are null.
    """
    value_exprs, text_exprs = [], []
    for name in columns:
        data_type = cases.schema[name].dataType
        is_numeric = isinstance(data_type, NumericType)
        fits_in_double = is_numeric and not isinstance(
            data_type, (LongType, DecimalType)
        )
        value_exprs.append(
            f"nanvl(double({quoted(name)}), NULL)" if is_numeric else "double(NULL)"
        )
        text_exprs.append(
            "string(NULL)" if fits_in_double else f"string({quoted(name)})"
        )
    unpivoted = cases.select(
        *group_cols,
        (F.lit(None) if label is None else label).cast("int").alias("_label"),
        F.expr(f"array({', '.join(text_exprs)})").alias("_texts"),
        F.posexplode(F.expr(f"array({', '.join(value_exprs)})")).alias(
            "_column", "value"
        ),
    )
    text = F.get("_texts", "_column").alias("text")
    counts = unpivoted.groupBy(*group_cols, "_column", "value", text).agg(
        *_build_count_aggs("_label")
    )
    return counts.select(
        *group_cols,
        F.get(F.lit(list(columns)), "_column").alias("feature"),
        "value",
        "text",
        *COUNT_COLUMNS,
    )


def is_observed() -> Column:
    """Return a predicate matching the ``count_column_values`` rows that count a non-missing value."""
    return F.col("value").isNotNull() | F.col("text").isNotNull()


def pad_features(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append a zero-count row per feature, so that every feature is reported even if there are no cases."""
    zero_rows = [(feature, 0, 0, 0) for feature in features]
    zero_counts = create_local_df(
        counts.sparkSession, zero_rows, "feature string, n0 long, n1 long, n long"
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def sum_counts_by(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the count columns, grouped by ``keys``."""
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def explode_finite_elements(
    vectors: DataFrame, keep_cols: Sequence[str] = (), vector_col: str = "features"
) -> DataFrame:
    """Return one row per finite vector element, with ``keep_cols``, ``position`` and ``value``."""
    # A non-outer explode adds a filter for empty arrays, which would evaluate a computed vector twice.
    elements = vectors.select(
        *keep_cols, F.posexplode_outer(vector_col).alias("position", "value")
    )
    return elements.where(is_finite("value"))
