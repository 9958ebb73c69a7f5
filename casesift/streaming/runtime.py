"""Shared helpers for reading and deduplicating streams and running streaming queries.

Duplicates may arrive any time after the original and late rows must not be dropped, so these jobs use no
watermark and keep every key in state. The state is stored in RocksDB, on disk and outside the JVM heap.
"""

import posixpath
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casesift.session import CODEGEN_SETTINGS, defaults
from casesift.sources.catalog import STREAM_SCHEMAS, resolve_table_path
from casesift.sources.paths import is_file

_SOURCE_OPTIONS = {
    # Limits the micro-batch size when a job starts on a backlog.
    "maxFilesPerTrigger": 10_000,
    # By default, Spark skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
}

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects some chained stateful operators because a watermark could drop rows between them. We use none.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = resolve_table_path(spark, data_dir, table)
    if is_file(spark, path):
        # A file source accepts a directory or a glob but not a single file, so wrap the name in a glob.
        path = f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table])
        .options(**_SOURCE_OPTIONS)
        .parquet(path)
    )


def deduplicate_within_batches(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with duplicate keys within each Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload a single task.
    """
    keys = list(keys)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key."""
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(list(keys))


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    With a trigger interval such as '1 minute', the query is left running. Otherwise this blocks until the query
    has processed all available files and stopped.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with defaults(spark, _STATE_SETTINGS | CODEGEN_SETTINGS):
        query = triggered_writer.option("checkpointLocation", checkpoint_dir).start()
    if not trigger_interval:
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query
