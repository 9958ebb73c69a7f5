"""Check that random splits have exact sizes and are deterministic for a given seed."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casesift.operators.splits import assign_stratified_folds, assign_holdout
from casesift.plans.preparation_sql import CLEANED_CASES


def make_labelled_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).selectExpr(
        "id AS case_id", f"int(id >= {negatives}) AS label"
    )


@pytest.mark.parametrize(
    ("cases", "tested"), [(0, 0), (1, 1), (5, 1), (15, 3), (303, 61), (100_001, 20_001)]
)
def test_holdout_size_is_rounded_up(spark, cases, tested):
    assert (
        assign_holdout(make_labelled_df(spark, cases, 0), test_share=0.2)
        .where("dataset = 'test'")
        .count()
        == tested
    )


@pytest.mark.parametrize(
    ("sizes", "tested"), [((164, 139), [33, 28]), ((2, 2), [1, 0]), ((1, 9), [0, 2])]
)
def test_stratified_holdout_allocates_by_largest_remainder(spark, sizes, tested):
    test_rows = (
        assign_holdout(make_labelled_df(spark, *sizes), stratify="label")
        .where("dataset = 'test'")
        .collect()
    )
    assert [sum(row.label == label for row in test_rows) for label in (0, 1)] == tested


@pytest.mark.parametrize(
    ("sizes", "folds"), [((131, 111), 4), ((2, 1), 4), ((30_002, 20_003), 5)]
)
def test_folds_are_balanced_per_class_and_overall(spark, sizes, folds):
    folds_pdf = assign_stratified_folds(
        make_labelled_df(spark, *sizes), "label", folds=folds
    ).toPandas()
    for rows in (
        folds_pdf,
        folds_pdf[folds_pdf.label == 0],
        folds_pdf[folds_pdf.label == 1],
    ):
        counts = [(rows.fold == fold).sum() for fold in range(folds)]
        assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_split_depends_only_on_seed(spark, monkeypatch):
    cases_df = make_labelled_df(spark, 3000, 2000)
    baseline = set(assign_stratified_folds(cases_df, "label").collect())
    assert baseline != set(
        assign_stratified_folds(cases_df, "label", seed=11).collect()
    )
    monkeypatch.setattr("casesift.operators.splits._BITS_PER_SCAN", 3)
    monkeypatch.setattr("casesift.operators.splits._FEW_DRAWS", 10)
    assert baseline == set(
        assign_stratified_folds(cases_df.repartition(13), "label").collect()
    )


def test_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="distinct keys"):
        assign_holdout(spark.range(10).withColumn("case_id", F.lit(1)))
