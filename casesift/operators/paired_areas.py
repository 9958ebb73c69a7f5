"""DeLong's test for a difference between two models' ROC AUCs on the same cases (DeLong et al., 1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.columns import zero_below
from casesift.functions.distributions import two_sided_normal_p_value
from casesift.operators.corrections import bonferroni
from casesift.operators.ordered import (
    group_sum,
    materialize_sorted,
    cumulative_sum,
    with_window_columns,
)
from casesift.operators.tally import count_values
from casesift.sources.scratch import Workspace, materialize

_PAIR_KEYS = ["model_a", "model_b"]

# Standard errors below this are floating-point noise and are treated as 0.
_MIN_STD_ERROR = 1e-12


def _compute_placements(paired_scores: DataFrame) -> DataFrame:
    """Compute unnormalized placement values for each model pair, ``side`` and score ``value``.

    ``lower`` counts the negatives below the score and ``higher`` the positives above it. Ties count as half.
    """
    keys = [*_PAIR_KEYS, "side"]
    counts = count_values(
        paired_scores.unpivot([*_PAIR_KEYS, "label"], ["a", "b"], "side", "score"),
        keys,
        "score",
    )
    window_columns = {
        "zeros": cumulative_sum("n0"),
        "ones": cumulative_sum("n1"),
        "positives": group_sum("n1"),
    }
    cumulative_counts = with_window_columns(
        materialize_sorted(counts, keys, ["value"]), keys, **window_columns
    )
    return cumulative_counts.selectExpr(
        *keys, "value", "zeros - n0 / 2 AS lower", "positives - ones + n1 / 2 AS higher"
    )


def compare_aucs(scored: DataFrame, key: str = "case_id") -> DataFrame:
    """Run DeLong's test for each pair of models, using the cases that both scored with the same ``label``.

    A pair needs at least two such cases per class. Returns the class sizes, both AUCs, the standard error ``se`` of
    their difference, and ``p`` and ``p_bon``, which are null if ``se`` is 0. Ranks are computed with sliced
    cumulative sums, so a pair of models may share any number of cases.
    """
    scores = scored.select(key, "label", "model", "score")
    paired_scores = scores.toDF(key, "label", "model_a", "a").join(
        scores.toDF(key, "label", "model_b", "b"), [key, "label"]
    )

    def when_label(label: int, value: Column) -> Column:
        return F.when(F.col("label") == label, value)

    with Workspace() as workspace:
        cases = workspace.materialize(
            paired_scores.where("model_a < model_b").drop(key)
        )
        placements = workspace.materialize(_compute_placements(cases))
        for side in "ab":
            side_placements = placements.where(F.col("side") == side).select(
                *_PAIR_KEYS, F.col("value").alias(side), "lower", "higher"
            )
            placement = F.coalesce(when_label(1, F.col("lower")), F.col("higher"))
            cases = (
                cases.join(side_placements, [*_PAIR_KEYS, side])
                .withColumn(side, placement)
                .drop("lower", "higher")
            )

        n_pos = F.count_if(F.col("label") == 1)
        n_neg = F.count_if(F.col("label") == 0)
        diff = F.col("a") - F.col("b")
        n_pairs = n_pos.cast("double") * n_neg
        unnormalized_se = F.sqrt(
            F.var_samp(when_label(1, diff)) * n_pos
            + F.var_samp(when_label(0, diff)) * n_neg
        )
        aucs = cases.groupBy(*_PAIR_KEYS).agg(
            n_pos.alias("n_pos"),
            n_neg.alias("n_neg"),
            *[
                F.try_divide(F.sum(when_label(1, F.col(side))), n_pairs).alias(
                    f"auc_{side}"
                )
                for side in "ab"
            ],
            zero_below(F.try_divide(unnormalized_se, n_pairs), _MIN_STD_ERROR).alias(
                "se"
            ),
        )
        comparisons = materialize(aucs.where("n_pos > 1 AND n_neg > 1"))
    results = comparisons.withColumn(
        "p",
        two_sided_normal_p_value(F.try_divide(F.col("auc_a") - F.col("auc_b"), "se")),
    )
    return results.withColumn("p_bon", bonferroni(F.col("p"), comparisons.count()))
