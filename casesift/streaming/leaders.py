"""Stateful streaming aggregation that tracks each search's best configuration (its leader).

A leader can drop below a configuration that didn't change, so the state holds running sums for every configuration.
It is keyed by search and hyperparameter shard, which spreads a large search across tasks. A second, small state per
search holds the leaders of its shards. A micro-batch reads and writes state only for the keys it contains.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casesift.operators.experiments import (
    COMPARISON_DECIMALS,
    HYPERPARAMS,
    HYPERPARAMS_SCHEMA,
)

# Determines the state key: a stream can't resume from a checkpoint created with a different shard count.
NUM_SHARDS = 8

LEADER_SCHEMA = f"n_configs long, {HYPERPARAMS_SCHEMA}, n_rows long, roc_auc double"

_PARTIAL_SUMS_SCHEMA = (
    f"search_id long, {HYPERPARAMS_SCHEMA}, n_rows long, total double"
)
_SHARD_LEADER_SCHEMA = (
    f"search_id long, shard int, version long, weakness double, {LEADER_SCHEMA}"
)


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each configuration's rows before the shuffle, to avoid skew from heavily rerun configurations."""
    for batch in batches:
        sums = pa.table(batch).group_by(["search_id", *HYPERPARAMS], use_threads=False)
        sums = sums.aggregate([("roc_auc", "count"), ("roc_auc", "sum")])
        yield from sums.rename_columns(
            {"roc_auc_count": "n_rows", "roc_auc_sum": "total"}
        ).to_batches()


def _update_shard_state(
    key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the shard's running sums and yield its leader. ``version``, the number of rows seen, orders updates."""
    sums = {
        tuple(config): (n_rows, total)
        for *config, n_rows, total in (state.get[0] if state.exists else ())
    }
    for pdf in arrived:
        for *config, n_rows, total in zip(
            *(pdf[name].tolist() for name in (*HYPERPARAMS, "n_rows", "total"))
        ):
            prev_rows, prev_total = sums.get(tuple(config), (0, 0.0))
            sums[tuple(config)] = prev_rows + n_rows, prev_total + total
    state.update(([(*config, *config_sums) for config, config_sums in sums.items()],))

    counts, totals = map(np.array, zip(*sums.values()))
    neg_mean_auc, config = min(
        zip(-np.round(totals / counts, COMPARISON_DECIMALS), sums)
    )
    n_rows, total = sums[config]
    leader_row = (
        *key,
        counts.sum(),
        neg_mean_auc,
        len(sums),
        *config,
        n_rows,
        total / n_rows,
    )
    yield pd.DataFrame(
        [leader_row],
        columns=[field.split()[0] for field in _SHARD_LEADER_SCHEMA.split(",")],
    )


def stream_leader_updates(results_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated results into an update-mode stream of ``search_id`` plus the ``LEADER_SCHEMA`` columns.

    The leader has the highest mean ``roc_auc``. Ties are broken by the lowest hyperparameter values.
    """
    sums_df = results_df.select("search_id", *HYPERPARAMS, "roc_auc").mapInArrow(
        _preaggregate_batches, _PARTIAL_SUMS_SCHEMA
    )
    by_shard = sums_df.withColumn(
        "shard", F.pmod(F.hash(*HYPERPARAMS), F.lit(NUM_SHARDS))
    ).groupBy("search_id", "shard")
    state_schema = (
        f"configs array<struct<{HYPERPARAMS_SCHEMA}, n_rows long, total double>>"
    )
    updates_df = by_shard.applyInPandasWithState(
        _update_shard_state,
        _SHARD_LEADER_SCHEMA,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    leader = F.struct("weakness", *HYPERPARAMS, "n_rows", "roc_auc").alias("leader")
    # Spark can sort the output of a stateful Python operator only after a projection has copied its rows.
    updates_df = updates_df.select(
        "search_id", "shard", F.struct("version", "n_configs", leader).alias("report")
    )
    latest_updates = [
        F.max(F.when(F.col("shard") == shard, F.col("report")))
        for shard in range(NUM_SHARDS)
    ]
    n_configs = sum(F.zeroifnull(update.n_configs) for update in latest_updates).alias(
        "n_configs"
    )
    leaders_df = updates_df.groupBy("search_id").agg(
        n_configs,
        F.least(*[update.leader for update in latest_updates]).alias("leader"),
    )
    return leaders_df.select("search_id", "n_configs", "leader.*").drop("weakness")
