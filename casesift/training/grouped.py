"""Train a separate logistic regression model for each group of cases, even when group sizes are heavily skewed.

A group whose row count fits in one task is trained entirely within that task. Larger groups use distributed
training, with many groups sharing each scan. Both paths perform the same computation.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.functions.matrices import to_features_and_labels
from casesift.operators.frames import broadcast_if_small, create_local_df
from casesift.operators.metrics import CONFUSION_COLUMNS, CONFUSION_SCHEMA
from casesift.operators.scaling import Scaler
from casesift.sources.scratch import materialize
from casesift.training.blocks import TrainingSet, held_out
from casesift.training.descent import (
    Fit,
    compute_confusion_counts,
    run_gradient_descent,
)
from casesift.training.network import Network, confusion_sums, gradient_sums

# Maximum feature elements (rows * width) in a group that is trained within a single task.
MAX_TASK_ELEMENTS = 4_000_000

# Maximum number of large groups trained together, which bounds the weights sent to executors with each scan.
WAVE_GROUPS = 8_192

_MODEL_SCHEMA = (
    f"group long, n_train long, n_val long, cost double, {CONFUSION_SCHEMA}, "
    "coefficients array<double>, mean array<double>, std array<double>"
)


def _build_model_row(
    group: int, n_train: int, fit: Fit, scaler: Scaler, counts: Sequence[int]
) -> dict:
    return {
        "group": group,
        "n_train": n_train,
        "n_val": sum(counts),
        "cost": fit.cost_before_update,
        **dict(zip(CONFUSION_COLUMNS, counts, strict=True)),
        "coefficients": fit.network.weights,
        "mean": scaler.mean,
        "std": scaler.std,
    }


def _fit_within_tasks(
    cases_df: DataFrame, width: int, alpha: float, n_iter: int
) -> DataFrame:
    def fit_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        features, labels = to_features_and_labels(table, width)
        is_train = table["trains"].to_numpy()
        if len(np.unique(labels[is_train])) < 2:
            return
        scaler = Scaler.of(features[is_train])
        train, val = (
            (scaler.apply(features[mask]), labels[mask])
            for mask in (is_train, ~is_train)
        )
        fit = Fit(Network.blank(width), alpha, n_iter)
        n_train = int(is_train.sum())
        shape = fit.network.shape
        for _ in range(n_iter):
            means = (
                gradient_sums(shape, fit.network.weights[None], *train, floored=False)[
                    0
                ]
                / n_train
            )
            fit.update(cost=means[0], gradient=means[1:])
        counts = (
            confusion_sums(shape, fit.network.weights[None], *val)[0]
            .astype(int)
            .tolist()
        )
        yield pa.RecordBatch.from_pylist(
            [_build_model_row(key[0].as_py(), n_train, fit, scaler, counts)]
        )

    return (
        cases_df.drop("case_id").groupBy("group").applyInArrow(fit_group, _MODEL_SCHEMA)
    )


def _fit_across_tasks(
    cases_df: DataFrame, groups: Sequence[int], width: int, alpha: float, n_iter: int
) -> DataFrame:
    """Fit models for a batch of at most WAVE_GROUPS groups using distributed training."""
    spark = cases_df.sparkSession
    cohort_lookup_df = create_local_df(
        spark, enumerate(groups), "cohort long, group long"
    )
    batch_df = cases_df.join(F.broadcast(cohort_lookup_df), "group")
    cohort_col = F.when(F.col("trains"), F.col("cohort")).otherwise(
        held_out(F.col("cohort"))
    )
    with TrainingSet(batch_df, width, F.array(cohort_col)) as data:
        scalers = data.standardize()
        two_class_cohorts = [
            cohort
            for cohort in scalers
            if 0 < data.sizes[cohort].positives < data.sizes[cohort].n
        ]
        fits = [
            Fit(Network.blank(width), alpha, n_iter, cohort=cohort)
            for cohort in two_class_cohorts
        ]
        run_gradient_descent(data, fits, floored=False)
        confusion_counts = compute_confusion_counts(
            data, [(held_out(fit.cohort), fit.network) for fit in fits]
        )
    model_rows = [
        _build_model_row(
            groups[fit.cohort],
            data.sizes[fit.cohort].n,
            fit,
            scalers[fit.cohort],
            counts,
        ).values()
        for fit, counts in zip(fits, confusion_counts, strict=True)
    ]
    return create_local_df(spark, model_rows, _MODEL_SCHEMA)


def fit_per_group(
    cases_df: DataFrame,
    group_col: str,
    width: int,
    alpha: float,
    n_iter: int,
    task_elements: int = MAX_TASK_ELEMENTS,
) -> DataFrame:
    """Fit a zero-initialised model on each group's 'train' cases by gradient descent, and evaluate it on the rest.

    ``group_col`` is an integer column. Null groups and groups without both classes in training are skipped. Each row
    has the split sizes, the final ``cost``, the held-out confusion counts, the ``coefficients`` (intercept first) and
    the group's ``mean`` and ``std``. The input is scanned several times.
    """
    keyed_df = cases_df.where(F.col(group_col).isNotNull()).select(
        F.col(group_col).cast("long").alias("group"),
        "case_id",
        "features",
        "label",
        F.expr("dataset = 'train' AS trains"),
    )
    sizes_df = keyed_df.groupBy("group").count()
    large_groups_df = broadcast_if_small(
        sizes_df.where(F.col("count") * width > task_elements).select("group")
    )
    model_dfs = [
        _fit_within_tasks(
            keyed_df.join(large_groups_df, "group", "left_anti"), width, alpha, n_iter
        )
    ]
    for group_batch in batched(
        (row.group for row in large_groups_df.toLocalIterator()), WAVE_GROUPS
    ):
        model_dfs.append(
            materialize(_fit_across_tasks(keyed_df, group_batch, width, alpha, n_iter))
        )
    return reduce(DataFrame.union, model_dfs).withColumnRenamed("group", group_col)
