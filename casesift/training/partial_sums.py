"""Cache blocks of cases and aggregate per-task partial sums in a deterministic order."""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from casesift.functions.matrices import from_bytes
from casesift.session import defaults
from casesift.sources.scratch import checkpoint_dataframe

# Partial sums from up to this many tasks are collected directly. Beyond that they are first tree-aggregated with
# a shuffle, in groups of this size, so the amount collected to the driver doesn't grow with the data.
FAN_IN = 32

PARTIAL_SUMS_SCHEMA = (
    StructType()
    .add("request", LongType())
    .add("task", LongType())
    .add("sums", BinaryType())
)

# Each cached row holds a whole block, so Spark's default batch sizes would give batches of hundreds of megabytes.
SCAN_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1MB",
}


def cache_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and cache the blocks with their partition ID as ``task``, and return them with the partition count."""
    checkpointed_df = checkpoint_dataframe(
        blocks.withColumn("task", F.spark_partition_id())
    )
    with defaults(blocks.sparkSession, SCAN_SETTINGS):
        return checkpointed_df.persist(), checkpointed_df.rdd.getNumPartitions()


def partial_sums(task_id: int, sums: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Serialise one task's sums, keyed by request ID, into a record batch matching ``PARTIAL_SUMS_SCHEMA``."""
    rows = [
        {"request": request_id, "task": task_id, "sums": total.tobytes()}
        for request_id, total in sums.items()
    ]
    return pa.RecordBatch.from_pylist(rows)


def _merge_partial_sums(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
    request_id, group_id = (scalar.as_py() for scalar in key)
    return pa.table(
        partial_sums(
            group_id,
            {request_id: sum(map(from_bytes, partials.sort_by("task")["sums"]))},
        )
    )


def collect_sums(
    partials: DataFrame, n_tasks: int, max_collect_tasks: int | None = None
) -> dict[int, np.ndarray]:
    """Return each request's total as a flat array.

    Partial sums from at most ``max_collect_tasks`` tasks (default ``FAN_IN``) are collected to the driver.
    """
    while n_tasks > (max_collect_tasks or FAN_IN):
        grouped = partials.withColumn("team", F.floor(F.col("task") / FAN_IN)).groupBy(
            "request", "team"
        )
        partials = grouped.applyInArrow(_merge_partial_sums, PARTIAL_SUMS_SCHEMA)
        n_tasks = math.ceil(n_tasks / FAN_IN)
    with defaults(partials.sparkSession, SCAN_SETTINGS):
        rows = sorted(partials.collect())
    totals = defaultdict(float)
    for request_id, _, sum_bytes in rows:
        totals[request_id] += np.frombuffer(sum_bytes)
    return dict(totals)
