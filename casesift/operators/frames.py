"""DataFrame helpers for collecting, broadcasting, partitioning and joining safely."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casesift.session import defaults
from casesift.sources.paths import get_file_size
from casesift.sources.scratch import materialize

BROADCAST_ROWS = 500_000

# Grouping by a nearly unique key needs ten times as much memory as the Parquet or shuffle bytes a task reads.
KEYED_TASK_BYTES = 16 << 20

# This many keys of a few numeric fields each need about the same amount of memory.
KEYS_PER_TASK = 1_000_000

# Typical Parquet row group size, and the maximum number of input splits Spark divides one into.
_ROW_GROUP_BYTES = 128 << 20
_MAX_SPLITS_PER_ROW_GROUP = 32


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted state, such as weights or moments. Uses Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raises ``ValueError`` instead of truncating if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def materialize_keyed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that groups or joins its input files on a nearly unique key.

    Input splits and shuffle partitions stay small so each task's keys fit in memory; their count scales with input size.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(
        sum(get_file_size(spark, file) for file in df.inputFiles()) / KEYED_TASK_BYTES
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": KEYED_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": KEYED_TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            2 * n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    }
    with defaults(
        spark,
        {key: str(value) for key, value in settings.items()} if n_tasks > 1 else {},
    ):
        return materialize(df)


def use_small_partitions(
    source: DataFrame, n_keys: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that keeps input splits and shuffle partitions small, as in ``materialize_keyed``.

    The partition count scales with the file size of ``source``, or with ``n_keys`` when each row produces many keys.
    """
    spark = source.sparkSession
    n_bytes = sum(get_file_size(spark, file) for file in source.inputFiles())
    n_tasks = math.ceil(max(n_bytes / KEYED_TASK_BYTES, n_keys / KEYS_PER_TASK))
    n_partitions = max(2 * n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.maxPartitionBytes": str(KEYED_TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(KEYED_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
    }
    return defaults(spark, settings if n_tasks > 1 else {})


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one row per key, where ``count_col`` holds the key's frequency.

    Hot keys, with a share of at least 1 / ``BROADCAST_ROWS``, are broadcast; there are at most ``BROADCAST_ROWS`` of
    them. Only rows with the remaining keys are shuffled, which avoids skew. Scans both inputs multiple times.
    """
    total = lookup.agg(F.sum(count_col)).first()[0] or 0
    is_hot_key = F.col(count_col) >= max(total / BROADCAST_ROWS, 1)
    hot_lookup = F.broadcast(lookup.where(is_hot_key))
    cold_lookup = lookup.where(~is_hot_key)
    keys = list(keys)
    if total <= BROADCAST_ROWS:
        return df.join(hot_lookup, keys)
    return df.join(hot_lookup, keys).union(
        df.join(hot_lookup, keys, "left_anti").join(cold_lookup, keys)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a source that is too small to use every core. Large sources are returned unchanged.

    The split count can overstate parallelism, since a whole row group goes to one split, so file sizes are checked too.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if (
        n_cores <= n_partitions < n_cores * _MAX_SPLITS_PER_ROW_GROUP
        and 0 < len(files := df.inputFiles()) < n_cores
    ):
        n_partitions = sum(
            math.ceil(get_file_size(spark, file) / _ROW_GROUP_BYTES) for file in files
        )
    return df.repartition(n_cores) if n_partitions < n_cores else df
