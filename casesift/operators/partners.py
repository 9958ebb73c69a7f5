"""Find each encoded input's most strongly correlated partner, for any number of inputs, without a cross join.

Products are summed only for inputs that co-occur, meaning both are non-zero in the same case. Two disjoint inputs,
which never co-occur, have correlation -r1 * r2, where r is an input's mean divided by its standard deviation. With each
feature's inputs sorted by descending r, the best disjoint partner is therefore either first in its feature or directly
after a co-occurring input. Features whose maximum r cannot match the best co-occurring partner are pruned.
"""

from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.columns import round_half_even
from casesift.operators.frames import broadcast_if_small, use_small_partitions
from casesift.operators.ordered import (
    materialize_sorted,
    row_number,
    with_window_columns,
)
from casesift.operators.sparse import SparseEncoding, encode_sparse
from casesift.sources.scratch import Workspace, materialize

# Absolute correlations below this are floating-point noise and are treated as 0.
MIN_CORRELATION = 1e-12

# Correlations are rounded to this many decimals for comparison, so that summation order cannot break a tie.
COMPARISON_DECIMALS = 10

# A sum takes 8 bytes as a column but over 64 as a separate group, so features with up to 8 inputs are aggregated as
# columns. The second limit caps the row width, since Spark skips code generation for much wider rows.
MAX_INPUTS_PER_NARROW_FEATURE = 8
MAX_NARROW_INPUTS = 64

_INPUT_COLUMNS = ("input", "feature", "place")
_PARTNER_COLUMNS = tuple(f"partner_{name}" for name in _INPUT_COLUMNS)
_MOMENT_COLUMNS = (*_INPUT_COLUMNS, "total", "deviation")


def _compute_correlation(
    n: int,
    products: Column,
    other_total: Column | float,
    other_deviation: Column | float,
) -> Column:
    """Compute an input's Pearson correlation with another variable from sums over ``n`` cases.

    A ``deviation`` is ``n`` times the standard deviation.
    """
    corr = F.try_divide(
        n * products - F.col("total") * other_total,
        F.col("deviation") * other_deviation,
    )
    return (
        F.when(F.abs(corr) < MIN_CORRELATION, 0.0)
        .when(F.abs(corr) > 1, F.signum(corr))
        .otherwise(corr)
    )


def _select_narrow_inputs(encoding: SparseEncoding) -> list[int]:
    """Return the input indices of features with few inputs, such as quantitative features."""
    sizes = [feature.n_inputs for feature in encoding.features]
    spans = [
        range(end - size, end)
        for size, end in zip(sizes, accumulate(sizes))
        if size <= MAX_INPUTS_PER_NARROW_FEATURE
    ]
    return [index for span in spans for index in span][:MAX_NARROW_INPUTS]


def _compute_moments(
    vectors: DataFrame, inputs: DataFrame, narrow_inputs: list[int], n: int, n_pos: int
) -> DataFrame:
    """Return the ``feature``, ``total``, ``deviation`` and ``label_corr`` of every input.

    ``with_narrow`` holds the input's sum of products with each of ``narrow_inputs``, or null if they never co-occur.
    """
    value = F.col("value")
    terms = {
        "total": value,
        "squares": value * value,
        "of_positives": value * F.col("label"),
    }
    narrow_values = {
        f"narrow_{index}": F.get("values", F.array_position("indices", index) - 1)
        for index in narrow_inputs
    }
    exploded = vectors.withColumns(narrow_values).select(
        "*", F.posexplode("indices").alias("at", "input")
    )
    entries = exploded.withColumn("value", F.get("values", "at"))
    narrow_products = (
        F.array(*[F.sum(value * F.col(name)) for name in narrow_values])
        .cast("array<double>")
        .alias("with_narrow")
    )
    sums = entries.groupBy("input").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()], narrow_products
    )
    deviation = F.sqrt(
        F.greatest(n * F.col("squares") - F.col("total") ** 2, F.lit(0.0))
    )
    label_corr = _compute_correlation(
        n, F.col("of_positives"), n_pos, (n_pos * (n - n_pos)) ** 0.5
    )
    moments = (
        inputs.select("input", "feature")
        .join(sums, "input", "left")
        .fillna(0.0)
        .withColumn("deviation", deviation)
    )
    return moments.select(
        "input",
        "feature",
        "total",
        "deviation",
        label_corr.alias("label_corr"),
        "with_narrow",
    )


def _sum_wide_products(vectors: DataFrame, narrow_inputs: list[int]) -> DataFrame:
    """Sum the products of co-occurring pairs in which neither input is narrow. Only these need a group per pair."""
    wide_entries = vectors.select(
        "*", F.posexplode("indices").alias("at", "input")
    ).where(~F.col("input").isin(narrow_inputs))
    pairs = wide_entries.select(
        "*", F.posexplode("indices").alias("partner_at", "partner_input")
    ).where("at < partner_at")
    products = F.sum(F.get("values", "at") * F.get("values", "partner_at")).alias(
        "products"
    )
    return (
        pairs.where(~F.col("partner_input").isin(narrow_inputs))
        .groupBy("input", "partner_input")
        .agg(products)
    )


def _sum_products(
    vectors: DataFrame, moments: DataFrame, narrow_inputs: list[int]
) -> DataFrame:
    """Return the summed ``products`` of co-occurring inputs, one row per pair, with any narrow input first."""
    input_col = F.col("input")
    partner_col = F.col("partner_input")
    exploded = moments.select(
        input_col.alias("partner_input"),
        F.posexplode("with_narrow").alias("at", "products"),
    )
    pairs = exploded.select(
        F.lit(narrow_inputs).cast("array<int>")[F.col("at")].alias("input"),
        partner_col,
        "products",
    )
    unique_pairs = pairs.where(
        F.col("products").isNotNull()
        & (~partner_col.isin(narrow_inputs) | (input_col < partner_col))
    )
    return unique_pairs.union(_sum_wide_products(vectors, narrow_inputs))


def _estimate_max_pairs(encoding: SparseEncoding, n: int) -> int:
    """Return an upper bound on the row count of ``_sum_products``.

    In each of the ``n`` cases, two features contribute at most one pair of inputs.
    """
    return sum(
        min(n, left.n_inputs * right.n_inputs)
        for left, right in combinations(encoding.features, 2)
    )


def _with_sort_key(pairs: DataFrame) -> DataFrame:
    """Add a ``choice`` struct that sorts by descending absolute correlation, then by ascending partner index."""
    distance = 1 - round_half_even(F.abs("corr"), COMPARISON_DECIMALS)
    sort_key = F.struct(
        distance.alias("weakness"), F.col("partner_input").alias("partner"), "corr"
    ).alias("choice")
    return pairs.select("input", "partner_feature", "partner_place", sort_key)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = pairs.select(*_PARTNER_COLUMNS, *_INPUT_COLUMNS, "corr")
    return pairs.union(swapped)


class _PairScorer:
    """Generates and scores candidate pairs of non-constant inputs."""

    def __init__(self, moments: DataFrame, n: int):
        self._n = n
        ratio = F.abs("total") / F.col("deviation")
        non_constant = (
            moments.drop("with_narrow")
            .where("deviation > 0")
            .withColumn("ratio", ratio)
        )
        sorted_inputs = materialize_sorted(
            non_constant, [], ["feature", F.desc("ratio"), "input"]
        )
        self._placed = broadcast_if_small(
            with_window_columns(sorted_inputs, [], place=row_number()).select(
                *_MOMENT_COLUMNS, "ratio"
            )
        )
        self._inputs = self._placed.select(*_MOMENT_COLUMNS)
        self._partners = self._inputs.toDF(
            *[f"partner_{name}" for name in _MOMENT_COLUMNS]
        )

    def correlated(self, pairs: DataFrame, partner_key: str) -> DataFrame:
        """Return the input columns, partner columns and ``corr`` of each cross-feature pair."""
        joined = (
            pairs.join(self._inputs, "input")
            .join(self._partners, partner_key)
            .where("feature != partner_feature")
        )
        corr = _compute_correlation(
            self._n,
            F.col("products"),
            F.col("partner_total"),
            F.col("partner_deviation"),
        )
        return joined.select(*_INPUT_COLUMNS, *_PARTNER_COLUMNS, corr.alias("corr"))

    def within_reach(self, best: DataFrame) -> DataFrame:
        """For each input, return the first position of each feature where a disjoint partner could match ``best``."""
        # Safe to collect: one row per feature.
        feature_stats = (
            self._placed.groupBy("feature")
            .agg(F.min("place"), F.max("ratio"))
            .collect()
        )
        names, first_positions, max_ratios = (
            [row[field] for row in feature_stats] for field in range(3)
        )
        features = F.arrays_zip(F.lit(names), F.lit(first_positions), F.lit(max_ratios))
        features = features.cast(
            "array<struct<partner_feature: string, partner_place: long, other: double>>"
        )
        pairs = self._placed.join(best, "input", "left").select("*", F.inline(features))
        threshold = (
            F.coalesce(1 - F.col("choice.weakness"), F.lit(0.0))
            - 2 * 10.0**-COMPARISON_DECIMALS
        )
        is_candidate = (F.col("feature") != F.col("partner_feature")) & (
            F.col("ratio") * F.col("other") >= threshold
        )
        return pairs.where(is_candidate).select(
            "input", "partner_feature", "partner_place"
        )

    def apart(self, candidates: DataFrame, cooccurring: DataFrame) -> DataFrame:
        """Score the candidate pairs that never co-occur."""
        join_keys = ["input", "partner_place"]
        disjoint = candidates.select(join_keys).join(
            cooccurring, join_keys, "left_anti"
        )
        return _with_sort_key(
            self.correlated(
                disjoint.withColumn("products", F.lit(0.0)), "partner_place"
            )
        )

    def rounded_alike(self, top_candidates: DataFrame) -> DataFrame:
        """Return the first position of each r that may tie with a top candidate within that candidate's feature.

        This is needed because a lower r can round to the same absolute correlation.
        """
        ratio_starts = (
            self._placed.groupBy("feature", "ratio")
            .min("place")
            .toDF("partner_feature", "other", "partner_place")
        )
        candidates = top_candidates.join(
            self._placed.select("input", "ratio"), "input"
        ).join(ratio_starts, "partner_feature")
        corr_diff = 1 - F.col("choice.weakness") - F.col("ratio") * F.col("other")
        return candidates.where(F.abs(corr_diff) < 10.0**-COMPARISON_DECIMALS)


def _find_disjoint_run_starts(
    feature_starts: DataFrame, cooccurring: DataFrame
) -> DataFrame:
    """For each input, return every position at which a run of disjoint partners may start."""
    return feature_starts.select("input", "partner_place").union(
        cooccurring.select("input", F.col("partner_place") + 1)
    )


def _select_best_partner(
    scored_pairs: DataFrame, n_inputs: int, *keys: str
) -> DataFrame:
    """Select the minimum ``choice`` for each input and ``keys``.

    Packing the sort key into a single number lets Spark use hash aggregation instead of sort aggregation.
    """
    sort_key = F.rint(F.col("choice.weakness") * 10.0**COMPARISON_DECIMALS).cast(
        "long"
    ) * n_inputs + F.col("choice.partner")
    fields = [
        F.min_by(f"choice.{name}", sort_key).alias(name)
        for name in ("weakness", "partner", "corr")
    ]
    return scored_pairs.groupBy("input", *keys).agg(F.struct(*fields).alias("choice"))


def find_strongest_partners(cases: DataFrame, encoding: SparseEncoding) -> DataFrame:
    """Return each ``input``'s Pearson correlation with the 0/1 ``label``, its ``partner`` and their ``corr``.

    The partner is the non-constant input of another feature with the highest absolute correlation; ties go to the
    lowest index. All results are null for a constant input. ``label_corr`` is also null if there is only one class,
    and ``partner`` and ``corr`` are null if there is no candidate.
    """
    n_inputs = encoding.size
    narrow_inputs = _select_narrow_inputs(encoding)
    join_keys = ["input", "partner_feature"]
    n, n_pos = cases.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    with use_small_partitions(
        cases, _estimate_max_pairs(encoding, n)
    ), Workspace() as workspace:
        # Centering on the mode makes a constant input exactly 0 and avoids catastrophic cancellation at large offsets.
        encoded = encode_sparse(cases, encoding, from_modes=True)
        vectors = workspace.materialize(encoded.select("label", "indices", "values"))
        moments = workspace.materialize(
            _compute_moments(
                vectors, encoding.inputs.where(F.lit(n > 0)), narrow_inputs, n, n_pos
            )
        )

        scorer = _PairScorer(moments, n)
        products = _sum_products(vectors, moments, narrow_inputs)
        cooccurring = _with_sort_key(
            _symmetrize_pairs(
                workspace.materialize(scorer.correlated(products, "partner_input"))
            )
        )
        best_cooccurring = workspace.materialize(
            _select_best_partner(cooccurring, n_inputs)
        )
        feature_starts = broadcast_if_small(scorer.within_reach(best_cooccurring))
        cooccurring = workspace.materialize(
            cooccurring.join(feature_starts, join_keys, "left_semi").select(
                "input", "partner_place"
            )
        )
        disjoint = scorer.apart(
            _find_disjoint_run_starts(feature_starts, cooccurring), cooccurring
        )
        disjoint = workspace.materialize(
            _select_best_partner(disjoint, n_inputs, "partner_feature")
        )
        best = workspace.materialize(
            _select_best_partner(
                best_cooccurring.union(disjoint.select(best_cooccurring.columns)),
                n_inputs,
            )
        )

        min_distances = best.select("input", F.col("choice.weakness").alias("bar"))
        tied = scorer.apart(
            scorer.rounded_alike(
                disjoint.join(min_distances, "input").where("choice.weakness = bar")
            ),
            cooccurring,
        )
        result = moments.join(
            _select_best_partner(best.union(tied.select(best.columns)), n_inputs),
            "input",
            "left",
        )
        return materialize(
            result.select("input", "label_corr", "choice.partner", "choice.corr")
        )
