"""Job outputs as versioned Parquet tables that a rerun replaces atomically.

Each write goes to a new version directory under the table's path, and is committed once Spark writes its
``_SUCCESS`` marker. Readers use the latest committed version, so an interrupted write leaves the previous
one readable. Old versions are never deleted: retention is up to the table's owner.
Concurrent writers are not supported.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from casesift.sources.paths import matching
from casesift.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 8


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, if any. Any Parquet reader can open it."""
    markers = matching(spark, f"{path}/{_VERSION_GLOB}/_SUCCESS")
    return posixpath.dirname(markers[-1]) if markers else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return get_latest_version_path(spark, path) is not None


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``, and read it back."""
    spark = df.sparkSession
    existing_dirs = matching(spark, f"{path}/{_VERSION_GLOB}")
    version = int(posixpath.basename(existing_dirs[-1])[1:]) + 1 if existing_dirs else 1
    version_dir = f"{path}/v{version:08d}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        version_dir
    )
    _log.info("Wrote %s", version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table written by ``write_table``."""
    if not (version_dir := get_latest_version_path(spark, path)):
        raise FileNotFoundError(f"Cannot find a finished table in {path}")
    return spark.read.parquet(version_dir)


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new path in the shared directory."""
    return output.rstrip("/") if output else new_scratch_path(spark, job_name)
