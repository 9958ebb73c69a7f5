"""A Bradley-Terry quality classifier, trained on pairwise document preferences and thresholded at a score quantile.

A document's raw score is a weighted sum of its text features. The probability that one document is preferred to another
is the sigmoid of their raw score difference, so training minimises logistic loss on feature differences.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.llm.batches import column, with_text_columns
from casesift.llm.text_features import FEATURE_NAMES, measure
from casesift.llm.words import list_array
from casesift.operators.frames import collect_bounded
from casesift.operators.ordered import row_number, sort_into_slices, with_window_columns
from casesift.sources.scratch import Workspace, materialize

PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 1e-4

_MAX_SCANS = 200
# Bin width of the raw score histogram used for quantiles. The L2 penalty bounds the scores, and so the number of bins.
_BIN_WIDTH = 0.01
_MAX_BINS = 200_000
_CANDIDATE_QUANTILES = np.linspace(0, 1, 2001)


class Ranker(NamedTuple):
    """Feature weights and a raw score threshold, ``cut``, rejecting at most ``rejected_share`` of the fitted corpus."""

    weights: tuple[float, ...]
    rejected_share: float
    cut: float


def _with_features(docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                np.arange(len(texts) + 1) * len(FEATURE_NAMES), measure(texts).ravel()
            )
        ]

    return with_text_columns(
        docs, text_col, extract_features, f"{output_col} array<double>"
    )


def _materialize_features(
    docs: DataFrame, id_col: str, text_col: str, workspace: Workspace
) -> DataFrame:
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    return workspace.materialize(_with_features(texts, "text", "features").drop("text"))


def _raw_score(features: Column, weights: tuple[float, ...]) -> Column:
    return sum(features[i] * weight for i, weight in enumerate(weights))


def _loss_and_newton_step(
    differences: DataFrame, n_pairs: int, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularized mean logistic loss and the Newton step in one scan of the feature differences."""
    n_features = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_features + n_features * n_features)
        for batch in batches:
            diffs = batch.column(0).flatten().to_numpy().reshape(-1, n_features)
            margins = diffs @ weights
            error_probs = np.exp(-np.logaddexp(0, margins))
            terms = (
                np.logaddexp(0, -margins).sum(),
                -error_probs @ diffs,
                (diffs.T * (error_probs * (1 - error_probs))) @ diffs,
            )
            sums += np.concatenate(terms, axis=None)
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums})

    totals = (
        differences.mapInArrow(aggregate_partition, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value"))
        .collect()
    )
    (loss,), gradient, hessian = np.split(
        np.array([value for _, value in sorted(totals)]) / n_pairs, [1, 1 + n_features]
    )
    step = -np.linalg.solve(
        hessian.reshape(n_features, n_features) + L2_PENALTY * np.eye(n_features),
        gradient + L2_PENALTY * weights,
    )
    return loss + L2_PENALTY / 2 * weights @ weights, step


def fit_weights(differences: DataFrame) -> tuple[float, ...]:
    """Fit weights by Newton's method on a single-column DataFrame of winner-minus-loser feature differences.

    When duplicates make one pair far more frequent than the rest, full Newton steps overshoot and fail to converge,
    so any step that increases the loss is halved.
    """
    n_pairs, best_loss = differences.count(), math.inf
    best_weights = step = np.zeros(len(FEATURE_NAMES))
    if not n_pairs:
        return tuple(best_weights.tolist())
    for _ in range(_MAX_SCANS):
        loss, next_step = _loss_and_newton_step(
            differences, n_pairs, best_weights + step
        )
        if loss <= best_loss:
            best_weights = best_weights + step
            best_loss = loss
            step = next_step
        else:
            step = step / 2
        if np.abs(step).max() < 1e-3:
            # Round away floating-point noise from the nondeterministic order in which partial sums are added.
            return tuple((best_weights + step).round(6).tolist())
    raise RuntimeError(f"The ranker's weights did not converge in {_MAX_SCANS} scans")


class _RawScoreDistribution:
    """Cumulative raw score histograms for the whole corpus and for the documents labelled good and bad."""

    def __init__(self, labelled: DataFrame, weights: tuple[float, ...]):
        bin_index = F.floor(_raw_score(F.col("features"), weights) / _BIN_WIDTH)
        bins = labelled.groupBy(bin_index).agg(
            F.count("*"), F.count_if("good"), F.count_if(~F.col("good"))
        )
        rows = np.array(
            sorted(collect_bounded(bins, _MAX_BINS, "strength bins")), np.int64
        ).reshape(-1, 4)
        centres = (rows[:, 0] + 0.5) * _BIN_WIDTH if len(rows) else np.zeros(1)
        # Candidate thresholds lie midway between consecutive non-empty bins, plus one beyond each end.
        self._cuts = np.concatenate(
            [centres[:1] - 1, (centres[1:] + centres[:-1]) / 2, centres[-1:] + 1]
        )
        self._all, self._good, self._bad = np.vstack(
            [np.zeros(3), rows[:, 1:].cumsum(axis=0)]
        ).T

    def _bins_within(self, fraction):
        return (
            np.searchsorted(self._all, fraction * self._all[-1] + 1e-6, side="right")
            - 1
        )

    def quantile(self, fraction: float) -> float:
        return float(self._cuts[self._bins_within(fraction)])

    def least_wrong_share(self) -> float:
        """Return the rejection rate that misclassifies the fewest labelled documents, taking the median on ties."""
        if not self._good[-1] or not self._bad[-1]:
            return 0.0
        threshold_indices = self._bins_within(_CANDIDATE_QUANTILES)
        errors = self._good[threshold_indices] - self._bad[threshold_indices]
        best_indices = np.flatnonzero(errors == errors.min())
        return float(_CANDIDATE_QUANTILES[best_indices[(len(best_indices) - 1) // 2]])


def _feature_difference(winner_col: str, loser_col: str) -> Column:
    return F.zip_with(winner_col, loser_col, lambda x, y: x - y)


def fit_on_pairs(
    docs: DataFrame,
    pairs: DataFrame,
    rejected_share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on all ``(winner, loser)`` id pairs, thresholded at the ``rejected_share`` quantile of all ``docs``.

    Pairs with an unknown or null id are ignored. Documents tied at the quantile are all kept, so every document is
    kept if there are no pairs.
    """
    if not 0 <= rejected_share < 1:
        raise ValueError("The rejected share must lie in [0, 1)")
    with Workspace() as workspace:
        features_df = _materialize_features(docs, id_col, text_col, workspace)
        features_by_id = features_df.groupBy("doc_id").agg(F.max("features"))
        pair_features = pairs.select("winner", "loser").join(
            features_by_id.toDF("winner", "better"), "winner"
        )
        pair_features = pair_features.join(
            features_by_id.toDF("loser", "worse"), "loser"
        )
        weights = fit_weights(
            workspace.materialize(
                pair_features.select(
                    _feature_difference("better", "worse").alias("difference")
                )
            )
        )
        distribution = _RawScoreDistribution(
            features_df.withColumn("good", F.lit(None).cast("boolean")), weights
        )
    return Ranker(weights, rejected_share, distribution.quantile(rejected_share))


def _sample_pair_differences(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each example with a few hash-sampled ones of the other class; return good-minus-bad feature differences."""
    ordered = workspace.materialize(
        sort_into_slices(examples, ["good"], ["doc_id", "features"])
    )
    numbered = workspace.materialize(
        with_window_columns(ordered, ["good"], number=row_number())
    )
    n_good, n_bad = numbered.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()

    is_good = F.col("good")
    n_other_class = F.when(is_good, max(n_bad, 1)).otherwise(max(n_good, 1))
    sampled_row_numbers = [
        F.pmod(F.xxhash64("number", F.lit(seed)), n_other_class) + 1
        for seed in range(PAIRS_PER_DOCUMENT)
    ]
    anchors = numbered.select(
        F.col("features").alias("rival"),
        (~is_good).alias("good"),
        F.explode(F.array(sampled_row_numbers)),
    )
    pairs = numbered.join(
        anchors.withColumnRenamed("col", "number"), ["good", "number"]
    )
    difference = F.when(is_good, _feature_difference("features", "rival")).otherwise(
        _feature_difference("rival", "features")
    )
    return workspace.materialize(pairs.select(difference.alias("difference")))


def _fit_on_features(
    features_df: DataFrame, labels: DataFrame, label_col: str, id_col: str
) -> Ranker:
    label = column(label_col).cast("double")
    binary_labels = labels.where(label.isin(0, 1)).select(
        column(id_col).alias("doc_id"), (label == 1).alias("good")
    )
    with Workspace() as workspace:
        binary_labels = workspace.materialize(
            binary_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
        )
        labelled = workspace.materialize(
            features_df.join(binary_labels, "doc_id", "left")
        )
        weights = fit_weights(
            _sample_pair_differences(
                labelled.where(F.col("good").isNotNull()), workspace
            )
        )
        distribution = _RawScoreDistribution(labelled, weights)
    rejected_share = distribution.least_wrong_share()
    return Ranker(weights, rejected_share, distribution.quantile(rejected_share))


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker that prefers documents labelled 1 to those labelled 0, sampling a few pairs per labelled document.

    The threshold is the quantile of all ``docs`` that misclassifies the fewest labelled documents. Other label values,
    null ids and labels with no matching document are ignored, and an id with conflicting labels is treated as 0.
    Unless both classes are present, the weights stay zero and every document is kept.
    """
    with Workspace() as workspace:
        return _fit_on_features(
            _materialize_features(docs, id_col, text_col, workspace),
            labels,
            label_col,
            id_col,
        )


def _score_features(
    features_df: DataFrame, ranker: Ranker, passing_score: float
) -> DataFrame:
    """Replace the feature vector in the ``score`` column with the final score, and add ``predicted``."""
    logit = (
        _raw_score(F.col("score"), ranker.weights)
        - ranker.cut
        + math.log(passing_score / (1 - passing_score))
    )
    scored = features_df.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("predicted", (F.col("score") >= passing_score).cast("int"))


def rank_quality(
    docs: DataFrame, ranker: Ranker, text_col: str = "text", passing_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the full text's raw score mapped monotonically to 0-1, and ``predicted`` (1 if it passes, else 0).

    A text at the ranker's threshold scores ``passing_score`` and passes. Scores depend only on the text, and null is
    treated as empty. No shuffle is needed. All rows (including duplicates) and columns are preserved, except that
    existing columns named like an output column are replaced. Empty input returns an empty DataFrame.
    """
    return _score_features(
        _with_features(docs, text_col, "score"), ranker, passing_score
    )


def fit_and_score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    passing_score: float = 0.5,
) -> DataFrame:
    """Run ``fit_on_labels`` and ``rank_quality`` in one scan of the texts. The only input column kept is ``doc_id``."""
    with Workspace() as workspace:
        features_df = _materialize_features(docs, id_col, text_col, workspace)
        ranker = _fit_on_features(features_df, labels, label_col, id_col)
        return materialize(
            _score_features(
                features_df.withColumnRenamed("features", "score"),
                ranker,
                passing_score,
            )
        )
