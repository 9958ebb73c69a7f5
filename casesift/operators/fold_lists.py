"""Splits defined by explicit fold lists: a table of (key, ``fold``) rows. Folds may overlap or omit cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.operators.frames import collect_bounded
from casesift.operators.splits import MAX_FOLDS


def list_folds(fold_lists: DataFrame) -> list[int]:
    """Return the distinct non-null fold IDs in ascending order."""
    folds = fold_lists.select("fold").dropna().distinct()
    return sorted(row.fold for row in collect_bounded(folds, MAX_FOLDS, "folds"))


def assign_holdout_from_lists(
    cases: DataFrame,
    fold_lists: DataFrame,
    fold: int,
    holdout_name: str = "val",
    key: str = "case_id",
) -> DataFrame:
    """Add ``dataset``: ``holdout_name`` for cases listed under ``fold`` (ignoring duplicates), otherwise 'train'."""
    holdout = (
        fold_lists.where(F.col("fold") == fold)
        .select(key)
        .distinct()
        .withColumn("dataset", F.lit(holdout_name))
    )
    return cases.join(holdout, key, "left").fillna({"dataset": "train"})


def with_listed_folds(
    cases: DataFrame, fold_lists: DataFrame, key: str = "case_id"
) -> DataFrame:
    """Add ``listed_in``, an array of the zero or more folds that list the case."""
    folds_by_case = fold_lists.groupBy(key).agg(
        F.collect_set("fold").alias("listed_in")
    )
    joined = cases.join(folds_by_case, key, "left")
    return joined.withColumn(
        "listed_in", F.coalesce("listed_in", F.array().cast("array<int>"))
    )


def get_training_folds(folds: Sequence[int]) -> Column:
    """Return the folds in which a case is in the training set. Requires ``listed_in`` from ``with_listed_folds``."""
    return F.array_except(F.lit(list(folds)).cast("array<int>"), "listed_in")


def expand_fold_splits(cases: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Explode the output of ``with_listed_folds`` to one row per case and fold, with ``dataset`` 'val' or 'train'."""
    exploded = cases.withColumn(
        "fold", F.explode(F.lit(list(folds)).cast("array<int>"))
    )
    dataset = F.when(F.array_contains("listed_in", F.col("fold")), "val").otherwise(
        "train"
    )
    return exploded.withColumn("dataset", dataset).drop("listed_in")
