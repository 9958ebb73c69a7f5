"""Assign sharded rows to training batches using only index arithmetic.

A batch is a contiguous range of the shuffled order, so its rows do not depend on the number of shards or workers.
Training can therefore resume with a different worker count, and the texts behind a loss spike can be looked up later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.sharding import ShardedDataset


def assign_training_batches(
    sharded: ShardedDataset,
    batch_size: int,
    n_workers: int = 1,
    first_step: int = 0,
    n_steps: int | None = None,
) -> DataFrame:
    """Return the rows for ``n_steps`` steps (default: all remaining) with their ``step``, ``worker`` and ``position``.

    All three are zero-based. Each batch is distributed round-robin across workers, and ``position`` is a row's index
    in its worker's local batch. The last batch may be partial; later steps and empty shards yield no rows. No shuffle
    is required, and row groups outside the requested steps are skipped. All columns are preserved, except that output
    columns overwrite existing columns of the same name.
    """
    if not 1 <= n_workers <= batch_size or min(first_step, n_steps or 0) < 0:
        raise ValueError(
            "A batch needs a row for each of one or more workers, and steps can't be negative"
        )
    df, (n_rows, n_shards, _) = sharded
    start = min(first_step * batch_size, n_rows)
    stop = n_rows if n_steps is None else min(start + n_steps * batch_size, n_rows)
    global_position_sql = f"(slot * {n_shards} + shard)"
    pruned_df = df.where(
        F.col("slot").between(start // n_shards, (stop - 1) // n_shards)
    )
    output_exprs = {
        "step": f"{global_position_sql} div {batch_size}",
        "worker": f"int({global_position_sql} % {batch_size} % {n_workers})",
        "position": f"int({global_position_sql} % {batch_size} div {n_workers})",
    }
    selected_df = pruned_df.where(F.expr(global_position_sql).between(start, stop - 1))
    return selected_df.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    )
