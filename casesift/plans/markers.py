"""Univariate and pairwise statistics for the panels' lab markers. Each marker is a zero-based index into ``features``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.correlation import pearson, spearman
from casesift.operators.kendall import kendall
from casesift.operators.profiles import compute_histogram
from casesift.operators.scaling import compute_vector_moments
from casesift.operators.significance import mann_whitney
from casesift.operators.sketches import approx_effect_sizes, approx_quantiles
from casesift.operators.tally import explode_finite_elements, count_values
from casesift.plans.inputs import panels
from casesift.roles import PANEL_NUM_FEATURES

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def explode_marker_values(cases: DataFrame) -> DataFrame:
    """Explode panels into one row per finite marker value, keeping the panel's ``label``."""
    return explode_finite_elements(cases, ["label"]).withColumnRenamed(
        "position", "marker"
    )


def _rename_marker_pairs(pairs: DataFrame, corr_col: str) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"a": "marker_a", "b": "marker_b", "corr": corr_col}
    )


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of every marker."""
    return compute_vector_moments(panels(spark, data_dir)).withColumnRenamed(
        "position", "marker"
    )


def marker_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram for every marker, pooling both classes."""
    return compute_histogram(explode_marker_values(panels(spark, data_dir)), ["marker"])


def mann_whitney_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test between the classes for every marker, using exact ranks."""
    return mann_whitney(
        count_values(
            explode_marker_values(panels(spark, data_dir, labelled=True)), ["marker"]
        ),
        ["marker"],
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every marker pair, over the panels that have both markers."""
    return _rename_marker_pairs(
        pearson(panels(spark, data_dir), PANEL_NUM_FEATURES), "corr"
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of every marker pair, over the panels that have all markers."""
    return _rename_marker_pairs(
        spearman(panels(spark, data_dir, finite=True), PANEL_NUM_FEATURES), "corr"
    )


def kendall_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall tau-b of every marker pair, over the panels that have both markers."""
    return _rename_marker_pairs(
        kendall(panels(spark, data_dir), PANEL_NUM_FEATURES), "tau"
    )


def approx_kendall(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Approximate Kendall's tau-b within a guaranteed tolerance, to find redundant markers at much lower cost."""
    return _rename_marker_pairs(
        kendall(panels(spark, data_dir), PANEL_NUM_FEATURES, tolerance), "tau"
    )


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th percentiles of every marker per class, using quantile sketches."""
    return approx_quantiles(
        explode_marker_values(panels(spark, data_dir, labelled=True)),
        ["marker", "label"],
        QUANTILES,
    )


def approx_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markers by how far their approximate Mann-Whitney effect size is from 0.5, to shortlist for exact tests."""
    effects_df = approx_effect_sizes(
        explode_marker_values(panels(spark, data_dir, labelled=True)), ["marker"]
    )
    # The collected array stays small: it has one entry per marker.
    entry = F.struct(
        (-F.abs(F.col("effect") - 0.5)).alias("closeness"), *effects_df.columns
    )
    ranked_df = effects_df.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    ).select(F.posexplode("entries"))
    return ranked_df.select("col.*", (F.col("pos") + 1).alias("rank")).drop("closeness")


JOBS = (
    column_moments,
    marker_histogram,
    mann_whitney_markers,
    pearson_matrix,
    spearman_matrix,
    kendall_markers,
    approx_kendall,
    approx_class_quantiles,
    approx_mann_whitney,
)
