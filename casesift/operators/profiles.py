"""Aggregations for distribution charts: histograms, level shares and contingency tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.operators.frames import broadcast_if_small, join_null_safe
from casesift.operators.tally import is_observed

DEFAULT_BINS = 20


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    bins: int = DEFAULT_BINS,
    weight: str | None = None,
) -> DataFrame:
    """Compute an equal-width density histogram of ``value`` over each group's own range, including empty bins.

    The maximum falls in the last bin, and the range of a constant group is padded by 0.5 on either side.
    Scans ``df`` twice and shuffles only counts.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    df = df.where(F.col("value").isNotNull())
    count = F.sum(weight) if weight else F.count("*")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = df.groupBy(*keys).agg(
        (F.min("value") - padding).alias("lo"), (F.max("value") + padding).alias("hi")
    )

    width = F.col("hi") - F.col("lo")
    bin_index = F.least(
        F.floor(F.try_divide((F.col("value") - F.col("lo")) * bins, width)),
        F.lit(bins - 1),
    ).cast("int")
    bin_counts = (
        join_null_safe(df, broadcast_if_small(ranges), keys)
        .groupBy(*keys, "lo", "hi", bin_index.alias("bin"))
        .agg(count.alias("n"))
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_filled"),
            F.sum("n").alias("_size"),
        )
    )
    n = F.coalesce(F.try_element_at("_filled", F.col("bin")), F.lit(0))
    density = F.try_divide(n, F.col("_size") * width / bins)
    all_bins = bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.select(
        *keys, "bin", "lo", "hi", n.alias("n"), density.alias("density")
    )


def _unpivot_class_counts(counts: DataFrame, label: str) -> DataFrame:
    """Unpivot the value counts of observed values into one row per class, with that class's count as ``n``."""
    class_counts = F.posexplode(F.array("n0", "n1")).alias(label, "n")
    return counts.where(is_observed()).drop("n").select("*", class_counts)


def compute_class_histograms(
    counts: DataFrame, features: Sequence[str], label: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram for each feature and class from per-column value counts."""
    class_counts = _unpivot_class_counts(
        counts.where(F.col("feature").isin(*features)), label
    ).where("n > 0")
    return compute_histogram(class_counts, ["feature", label], bins, weight="n")


def compute_class_shares(
    counts: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each level's count and ``share`` per non-empty class. ``in_both`` flags levels seen in both classes."""
    levels = _unpivot_class_counts(
        counts.where(F.col("feature").isin(*features)), label
    )
    class_totals = (
        levels.groupBy("feature", label)
        .agg(F.sum("n").alias("_size"))
        .where("_size > 0")
    )
    in_both = (F.col("n0") > 0) & (F.col("n1") > 0)
    # Safe to broadcast: ``class_totals`` has at most two rows per feature.
    return levels.join(F.broadcast(class_totals), ["feature", label]).select(
        "feature",
        "value",
        "text",
        label,
        "n",
        (F.col("n") / F.col("_size")).alias("share"),
        in_both.alias("in_both"),
    )


def compute_value_shares(counts: DataFrame) -> DataFrame:
    """Add each value's ``share`` of its feature's total count, including missing values."""
    # Safe to broadcast: one row per feature.
    feature_totals = F.broadcast(
        counts.groupBy("feature").agg(F.sum("n").alias("_size"))
    )
    return (
        counts.join(feature_totals, "feature")
        .withColumn("share", F.col("n") / F.col("_size"))
        .drop("_size")
    )


def one_sided_levels(
    counts: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Find the levels that occur in just one class, reported as ``only_in``, within groups that have both classes."""
    keys = [*by, "feature"]
    levels = counts.where(F.col("feature").isin(*features) & is_observed())
    two_class_groups = (
        levels.groupBy(*keys)
        .agg(F.least(F.sum("n0"), F.sum("n1")).alias("_fewest"))
        .where("_fewest > 0")
    )
    single_class_levels = join_null_safe(
        levels.where((F.col("n0") > 0) != (F.col("n1") > 0)),
        two_class_groups,
        keys,
        "left_semi",
    )
    only_in = (F.col("n1") > 0).cast("int").alias("only_in")
    return single_class_levels.select(
        *keys, "value", "text", only_in, (F.col("n0") + F.col("n1")).alias("n")
    )


def crosstab(counts: DataFrame, margins: bool = False) -> DataFrame:
    """Build a level-by-class contingency table for each feature, excluding cases with a missing level or label.

    With ``margins``, each feature also gets a totals row whose level is null.
    """
    cells = counts.where(is_observed() & (F.col("n0") + F.col("n1") > 0))
    level_columns = ["feature", "value", "text"]
    grouped = cells.groupingSets(
        [level_columns, ["feature"]] if margins else [level_columns], *level_columns
    )
    table = grouped.agg(F.sum("n0").alias("n_0"), F.sum("n1").alias("n_1"))
    return table.withColumn("n_all", F.col("n_0") + F.col("n_1"))
