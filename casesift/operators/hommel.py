"""Exact, distributed Hommel closed-testing correction that avoids shuffling a whole family of tests to one task.

Let t(k) be the Simes value of a family's k largest p-values, divided by k. It decreases with k, and a test's adjusted
p-value is the maximum of k * min(p, t(k)). With the sorted p-values plotted against their ranks, t(k) is the slope of
the tangent from the x-intercept (m - k, 0), the ``foot``, to their lower convex hull (Meijer, Krebs and Goeman, 2019).

The full hull can have a vertex per test, so it is never built. Each slice computes its own hull, and the minimum slope
across those hulls equals the slope for the full hull. The tangent point moves right with the x-intercept, so tangents
from the slice boundaries determine which hulls each slice of x-intercepts needs: fewer than two on average.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casesift.functions.hulls import least_slopes, lower_hull
from casesift.operators.ordered import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    materialize_sorted,
    cumulative_max,
    with_window_columns,
)
from casesift.sources.scratch import Workspace


def _compute_tangents(hulls: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per hull and x-intercept in ``feet``, with the intercept (``foot``) and tangent ``slope``."""
    slopes = hulls.select(
        *keep_cols,
        F.col("feet").alias("foot"),
        least_slopes("hull", "feet").alias("slope")
    )
    return slopes.select(*keep_cols, F.inline(F.arrays_zip("foot", "slope")))


def _compute_min_slopes(tests: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute the tangent ``slope`` for each ``family`` and each x-intercept (``foot``) from 0 to ``m`` - 1."""
    slices = tests.groupBy("family", "m", SLICE_COLUMN).agg(
        (F.min("rank") - 1).alias("first_foot"),
        (F.max("rank") - 1).alias("last_foot"),
        lower_hull(F.min("rank"), F.sort_array(F.collect_list("value"))).alias("hull"),
    )
    # The windows and collected lists below hold only one row per slice.
    slice_window = Window.partitionBy("family").orderBy("first_foot")
    slices = workspace.materialize(slices)
    slice_numbers = slices.select(
        "family", "first_foot", F.row_number().over(slice_window).alias("number")
    )
    hulls = slices.join(slice_numbers, ["family", "first_foot"]).select(
        "family", "number", "hull"
    )
    boundaries = slices.groupBy("family").agg(
        F.collect_list("first_foot").alias("feet"), F.count("*").alias("n_slices")
    )

    boundary_tangents = _compute_tangents(
        hulls.join(boundaries, "family"), "family", "n_slices", "number"
    )
    tangent_hulls = boundary_tangents.groupBy(
        "family", "n_slices", F.col("foot").alias("first_foot")
    )
    tangent_hulls = tangent_hulls.agg(F.min_by("number", "slope").alias("number"))
    next_hull = F.coalesce(
        F.lead("number").over(slice_window), F.col("n_slices").cast("int")
    )
    hull_ranges = tangent_hulls.select(
        "family", "first_foot", F.sequence("number", next_hull).alias("numbers")
    )
    pairs = (
        slices.drop("hull")
        .join(hull_ranges, ["family", "first_foot"])
        .withColumn("number", F.explode("numbers"))
    )
    # Each row explodes to a full slice below, so fix the partition count to stop AQE coalescing small partitions.
    n_partitions = int(tests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = pairs.join(hulls, ["family", "number"]).repartition(
        n_partitions, "family", "first_foot", "number"
    )
    tangents = _compute_tangents(
        joined.withColumn("feet", F.sequence("first_foot", "last_foot")), "family", "m"
    )
    return tangents.groupBy("family", "m", "foot").agg(F.min("slope").alias("slope"))


def with_hommel(
    ranked: DataFrame, family_cols: Sequence[str], rank: Column, output_col: str
) -> DataFrame:
    """Add Hommel-adjusted p-values to tests sorted by ``p``, nulls last, with ``materialize_sorted``.

    Column ``m`` must hold the family size. A null p-value is treated as 1.
    """
    tests = ranked.select(
        (F.struct(*family_cols) if family_cols else F.lit(0)).alias("family"),
        "m",
        SLICE_COLUMN,
        rank.alias("rank"),
        F.coalesce("p", F.lit(1.0)).alias("value"),
        F.struct(*ranked.drop(POSITION_COLUMN, SLICE_COLUMN).columns).alias("test"),
    )
    m, value = F.col("m"), F.col("value")
    with Workspace() as workspace:
        tests = workspace.materialize(tests)
        slopes = workspace.materialize(
            _compute_min_slopes(tests, workspace).withColumnRenamed("slope", "value")
        )
        # After sorting both together, the slopes preceding a test are the t(k) below its p: all k above some threshold.
        combined = tests.drop(SLICE_COLUMN).unionByName(
            slopes, allowMissingColumns=True
        )
        ordered = materialize_sorted(
            combined, ["family"], ["value", F.asc_nulls_first("foot"), "rank"]
        )
    windowed = with_window_columns(
        ordered,
        ["family"],
        last=cumulative_max("foot"),
        simes=cumulative_max((m - F.col("foot")) * value),
    )
    adjusted_p = F.greatest((m - 1 - F.coalesce("last", F.lit(-1))) * value, "simes")
    return windowed.where(F.isnull("foot")).select(
        "test.*", adjusted_p.alias(output_col)
    )
