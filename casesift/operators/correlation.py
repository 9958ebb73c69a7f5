"""Pairwise correlation between all positions of the ``features`` vectors.

Results have one row per pair of positions ``a`` < ``b``, with ``n``, the number of vectors in which both are
finite, and ``corr``, which is null if ``n`` is below 2 or either position is constant over those vectors.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from casesift.functions.matrices import to_matrix, to_vectors
from casesift.operators.encoding import Input
from casesift.operators.frames import BROADCAST_ROWS, create_local_df
from casesift.operators.gram import compute_pair_moments
from casesift.operators.ordered import (
    group_sum,
    materialize_sorted,
    cumulative_sum,
    with_window_columns,
)
from casesift.operators.tally import explode_finite_elements
from casesift.sources.scratch import materialize

# The result has one row per pair, so it grows quadratically with the width.
MAX_WIDTH = 50_000

# Maximum number of entries in the rank lookup table that is sent to every task.
LOOKUP_VALUES = 1_000_000


def fill_missing_pairs(correlations: DataFrame, width: int) -> DataFrame:
    """Add rows for the pairs that have no observations, and clamp ``corr`` to [-1, 1]."""
    left_positions = correlations.sparkSession.range(
        width - 1, numPartitions=width * width // BROADCAST_ROWS + 1
    )
    all_pairs = left_positions.selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {width - 1})) AS b"
    )
    corr = F.when(F.abs("corr") > 1, F.signum("corr")).otherwise(F.col("corr"))
    return all_pairs.join(correlations, ["a", "b"], "left").select(
        "a", "b", F.zeroifnull("n").alias("n"), corr.alias("corr")
    )


def require_width(width: int, max_width: int = MAX_WIDTH) -> None:
    if not 2 <= width <= max_width:
        raise ValueError(
            f"A correlation matrix needs from 2 to {max_width} columns, not {width}"
        )


def pearson(vectors: DataFrame, width: int) -> DataFrame:
    """Compute Pearson correlations in one scan by merging the partial moments from ``compute_pair_moments``."""
    require_width(width)
    moments = materialize(compute_pair_moments(vectors, width))

    def pooled_mean(mean_col: str):
        return F.when(F.min(mean_col) == F.max(mean_col), F.min(mean_col)).otherwise(
            F.sum(F.col(mean_col) * F.col("n")) / F.sum("n")
        )

    means = moments.groupBy("a", "b").agg(
        pooled_mean("mean_a").alias("centre_a"), pooled_mean("mean_b").alias("centre_b")
    )
    delta = {side: F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"}
    aa, bb, ab = (
        F.sum(F.col(x + y) + F.col("n") * delta[x] * delta[y])
        for x, y in ("aa", "bb", "ab")
    )
    correlations = (
        moments.join(
            F.broadcast(means) if width * (width - 1) // 2 <= BROADCAST_ROWS else means,
            ["a", "b"],
        )
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n"),
            F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb)).alias("corr"),
        )
    )
    return fill_missing_pairs(correlations, width)


def compute_value_ranks(vectors: DataFrame) -> DataFrame:
    """Return each position's distinct finite values, with their count ``n`` and the count of values ``below`` them.

    ``total`` and ``distinct`` are the position's value counts with and without duplicates.
    """
    counts = (
        explode_finite_elements(vectors)
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    window_cols = {
        "through": cumulative_sum("n"),
        "total": group_sum("n"),
        "distinct": group_sum(F.lit(1)),
    }
    ranked = with_window_columns(
        materialize_sorted(counts, ["position"], ["value"]), ["position"], **window_cols
    )
    return ranked.select(
        "position",
        "value",
        "n",
        (F.col("through") - F.col("n")).alias("below"),
        "total",
        "distinct",
    )


def _lookup_ranks(ranks: DataFrame, width: int) -> Column:
    """Look up the rank of each element of ``features`` in a small rank table, returning NaN if it is not found."""
    table = ranks.select("position", "value", "rank").toArrow().sort_by("value")
    position, value, rank = (column.to_numpy() for column in table.columns)
    lookup_tables = [
        (
            np.append(value[position == i], np.nan),
            np.append(rank[position == i], np.nan),
        )
        for i in range(width)
    ]

    @F.arrow_udf(ArrayType(DoubleType()))
    def lookup_ranks_udf(vectors: pa.Array) -> pa.Array:
        rank_columns = []
        for column, (values, value_ranks) in zip(
            to_matrix(vectors, width).T, lookup_tables
        ):
            indices = np.searchsorted(values, column)
            rank_columns.append(
                np.where(values[indices] == column, value_ranks[indices], np.nan)
            )
        return to_vectors(np.column_stack(rank_columns))

    return lookup_ranks_udf("features")


def rank_vectors(vectors: DataFrame, width: int, key: str) -> DataFrame:
    """Replace finite elements with their rank within their position, and others with NaN. Ties get the average rank.

    Frequent values, and all values of low-cardinality positions, are ranked by a map-side lookup. The rest go
    through a shuffle join, where no value is frequent enough to be a hot key.
    """
    # Each condition holds for at most ``max_per_position`` values of a position.
    max_per_position = LOOKUP_VALUES // width
    is_in_lookup = (F.col("distinct") <= max_per_position) | (
        F.col("n") * max_per_position >= F.col("total")
    )
    mid_rank = (F.col("below") + (F.col("n") + 1) / 2).alias("rank")
    ranks = materialize(
        compute_value_ranks(vectors).select(
            "position", "value", mid_rank, is_in_lookup.alias("listed")
        )
    )
    ranked = vectors.withColumn("ranks", _lookup_ranks(ranks.where("listed"), width))
    rare_value_ranks = ranks.where("NOT listed")
    if rare_value_ranks.isEmpty():
        return ranked.select(F.col("ranks").alias("features"))
    joined_ranks = (
        explode_finite_elements(ranked, [key, "ranks"])
        .where(F.isnan(F.get("ranks", "position")))
        .join(rare_value_ranks, ["position", "value"])
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "rank"))).alias(
                "joined"
            )
        )
    )
    merged_ranks = F.transform(
        "ranks", lambda rank, i: F.coalesce(F.try_element_at("joined", i), rank)
    )
    return ranked.join(joined_ranks, key, "left").select(merged_ranks.alias("features"))


def spearman(vectors: DataFrame, width: int, key: str = "case_id") -> DataFrame:
    """Compute Spearman correlations from exact ranks. A position is ranked once over all its values, not per pair."""
    require_width(width)
    return pearson(rank_vectors(vectors, width, key), width)


def build_masked_matrix(correlations: DataFrame, inputs: Sequence[Input]) -> DataFrame:
    """Expand pairwise correlations into a full matrix for a heatmap, with redundant cells ``masked`` and set to 0.

    The mask covers the diagonal, the upper triangle, and pairs of indicators of the same feature.
    """
    cells = [
        (row.name, col.name, b <= a or row.feature == col.feature, a, b)
        for b, row in enumerate(inputs)
        for a, col in enumerate(inputs)
    ]
    grid = create_local_df(
        correlations.sparkSession,
        cells,
        "row_name string, col_name string, masked boolean, a int, b int",
    )
    masked_corr = F.when(F.col("masked"), 0.0).otherwise(F.col("corr"))
    return grid.join(correlations, ["a", "b"], "left").select(
        "row_name", "col_name", "masked", masked_corr.alias("corr")
    )
