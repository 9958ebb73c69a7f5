"""Approximate rank statistics with bounded error, computed in one scan by shuffling quantile sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch has a relative rank error of at most 1 / ACCURACY and is queried at SKETCH_POINTS evenly spaced quantiles.
# A CDF is therefore accurate to 0.0005, and an AUC between two classes to twice that.
ACCURACY = 10_000
SKETCH_POINTS = 2_500

# Consecutive partitions are bucketed and each bucket merges its own sketch, so that no single task merges the
# sketches of a whole table. The number of sketches per group bounds the size of the approximate value counts.
TEAM_PARTITIONS = 64
MAX_SKETCHES_PER_GROUP = 256


def approx_value_counts(
    values: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Approximate each group's value counts in at most MAX_SKETCHES_PER_GROUP * SKETCH_POINTS rows.

    Values may repeat, but each one occurs in the group, and the counts ``n`` sum to the exact group size.
    """
    sketch_id = F.pmod(
        F.floor(F.spark_partition_id() / TEAM_PARTITIONS), F.lit(MAX_SKETCHES_PER_GROUP)
    )
    probabilities = F.split(
        F.lit(
            " ".join(
                str((point + 0.5) / SKETCH_POINTS) for point in range(SKETCH_POINTS)
            )
        ),
        " ",
    )
    quantiles = F.percentile_approx(
        value_col, probabilities.cast("array<double>"), ACCURACY
    )
    points = (
        values.withColumn("_team", sketch_id)
        .groupBy(*keys, "_team")
        .agg(F.count(value_col).alias("size"), quantiles.alias("quantiles"))
        .select(*keys, "size", F.posexplode("quantiles").alias("point", "value"))
    )
    start, end = (
        F.rint((F.col("point") + offset) * F.col("size") / SKETCH_POINTS)
        for offset in (0, 1)
    )
    return points.select(*keys, "value", (end - start).cast("long").alias("n")).where(
        "n > 0"
    )


def approx_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact size ``n`` and an observed value near the quantile, for each group and probability ``q``."""
    window = Window.partitionBy(*keys)
    cumulative = approx_value_counts(values, keys).select(
        *keys,
        "value",
        F.sum("n").over(window.orderBy("value")).alias("through"),
        F.sum("n").over(window).alias("n"),
    )
    candidates = cumulative.withColumn(
        "q", F.explode(F.lit(list(probabilities)))
    ).where("through >= q * n")
    return candidates.groupBy(*keys, "q", "n").agg(F.min("value").alias("value"))


def _approx_cumulative_counts(
    values: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return approximate per-class value counts and class sizes ``n0`` and ``n1`` for groups with both classes.

    ``at0`` and ``at1`` count the rows equal to a value, and ``from0`` and ``from1`` those at or above it.
    ``auc`` is the fraction of (class 0, class 1) pairs where the class 1 value is greater, with ties counted as half.
    """
    window = Window.partitionBy(*keys)

    def count_class(label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(
            f"at{label}"
        )

    counts = (
        approx_value_counts(values, [*keys, "label"], value_col)
        .repartition(*keys)
        .groupBy(*keys, "value")
        .agg(count_class(0), count_class(1))
        .withColumns(
            {f"n{label}": F.sum(f"at{label}").over(window) for label in (0, 1)}
        )
        .withColumns(
            {
                f"from{label}": F.sum(f"at{label}").over(
                    window.orderBy(F.desc("value"))
                )
                for label in (0, 1)
            }
        )
    )
    concordant_pairs = F.sum(F.col("at0") * (F.col("from1") - F.col("at1") / 2)).over(
        window
    )
    return counts.where("n0 > 0 AND n1 > 0").withColumn(
        "auc", concordant_pairs / (F.col("n0").cast("double") * F.col("n1"))
    )


def approx_effect_sizes(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's class sizes and the fraction of cross-class pairs where class 0 is greater, within 0.001."""
    return (
        _approx_cumulative_counts(values, keys, "value")
        .select(*keys, "n0", "n1", (1 - F.col("auc")).alias("effect"))
        .distinct()
    )


def approx_roc(scored: DataFrame, keys: Sequence[str], steps: int = 100) -> DataFrame:
    """Return each group's ``auc`` and maximum true positive rate at ``steps`` + 1 evenly spaced false positive rates."""
    roc_points = (
        _approx_cumulative_counts(scored, keys, "score")
        .groupBy(
            *keys, "auc", F.ceil(F.col("from0") * steps / F.col("n0")).alias("point")
        )
        .agg(F.max(F.col("from1") / F.col("n1")).alias("tpr"))
        .groupBy(*keys, "auc")
        .agg(F.collect_list(F.struct("point", "tpr")).alias("reached"))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    )
    tprs = F.transform(
        "reached",
        lambda vertex: F.when(vertex.point <= F.col("point"), vertex.tpr).otherwise(
            0.0
        ),
    )
    return roc_points.select(
        *keys,
        "point",
        (F.col("point") / steps).alias("fpr"),
        F.array_max(tprs).alias("tpr"),
        "auc",
    )
