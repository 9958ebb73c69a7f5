"""Test individual levels of high-cardinality categorical features for association with a binary label.

A feature-level test can't identify which of thousands of levels matter, and the rest dilute the few informative ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.functions.columns import zero_below
from casesift.functions.distributions import chi_square_p_value
from casesift.operators.corrections import adjust_p_values
from casesift.operators.significance import MIN_STATISTIC
from casesift.operators.sparse import SparseEncoding
from casesift.sources.scratch import Workspace, materialize

# The chi-square approximation is unreliable if any cell of the 2x2 table has a lower expected count (Cochran, 1954).
MIN_EXPECTED_COUNT = 5.0

# Sentinel index appended to every case so that class totals are counted in the same scan.
_ALL_CASES = -1


def run_indicator_tests(
    vectors: DataFrame,
    encoding: SparseEncoding,
    methods: Sequence[str],
    min_expected: float = MIN_EXPECTED_COUNT,
) -> DataFrame:
    """Run a chi-square test with Yates' correction for each indicator in the sparse vectors against ``label``.

    Returns ``input``, ``feature``, ``level``, the class counts ``n0`` and ``n1``, ``lift`` (the level's positive rate
    divided by the overall rate), ``statistic``, ``p``, and a ``p_<method>`` column for each correction method.

    Levels with an expected cell count of zero or below ``min_expected`` are returned with null test results and
    excluded from the family size. This filter depends only on the marginal totals, so the corrections remain valid.
    """
    exploded = vectors.select(
        F.explode(F.array_append("indices", _ALL_CASES)).alias("input"), "label"
    )
    class_counts = [
        F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
    ]
    with Workspace() as workspace:
        counts = materialize(exploded.groupBy("input").agg(*class_counts))
        _, total0, total1 = map(
            float, counts.where(F.col("input") == _ALL_CASES).first() or (0, 0, 0)
        )
        levels = (
            encoding.inputs.where("level IS NOT NULL")
            .select("input", "feature", "level")
            .join(counts, "input")
        )

        n0 = F.col("n0")
        n1 = F.col("n1")
        total = total0 + total1
        n_present, n_absent = n0 + n1, total - n0 - n1
        min_margin_product = F.least(n_present, n_absent) * min(total0, total1)
        deviation = F.abs(n0 * total1 - n1 * total0) - total / 2
        statistic = zero_below(
            F.try_divide(total * deviation**2, n_present * n_absent * total0 * total1),
            MIN_STATISTIC,
        )
        testable = levels.where(
            (min_margin_product > 0) & (min_margin_product >= min_expected * total)
        )
        tests = testable.select(
            "input",
            statistic.alias("statistic"),
            chi_square_p_value(statistic, F.lit(1)).alias("p"),
        )
        adjusted = adjust_p_values(
            workspace.materialize(tests), [], "input", methods
        ).drop("m")
    return levels.withColumn("lift", F.try_divide(n1 * total, n_present * total1)).join(
        adjusted, "input", "left"
    )
