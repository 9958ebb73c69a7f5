"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from casesift.session import CODEGEN_SETTINGS, defaults
from casesift.sources.paths import create_temp_dir

_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    # A table's shuffle files are no longer needed once it has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With wide rows, default-sized Arrow batches use hundreds of megabytes per executor, off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    shared_dir = f"{tempfile.gettempdir()}/casesift-{uuid.uuid4().hex}"
    create_temp_dir(spark, shared_dir)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_temp_table(
    df: DataFrame, options: Mapping[str, object]
) -> tuple[DataFrame, Callable[[], None]]:
    spark = df.sparkSession
    temp_dir = new_scratch_path(spark, "scratch")
    cleanup = create_temp_dir(spark, temp_dir)
    with defaults(spark, _WRITE_SETTINGS):
        df.write.mode("append").options(**options).parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir), cleanup


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table that lasts until the application exits, and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and allows column pruning.
    """
    return _write_temp_table(df, {})[0]


class Workspace(ExitStack):
    """Context manager that holds a job's temporary tables and deletes them on exit."""

    def materialize(
        self, df: DataFrame, parquet_options: Mapping[str, object] | None = None
    ) -> DataFrame:
        materialized_df, cleanup = _write_temp_table(df, parquet_options or {})
        self.callback(cleanup)
        return materialized_df


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves its partitions and the row order within them."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    with defaults(spark, CODEGEN_SETTINGS):
        return df.checkpoint()
