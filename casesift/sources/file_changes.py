"""Change detection for input files, using only the directory listing.

Spark's file streams read each file once, so they miss the lines that a running search appends to it later.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.operators.frames import create_local_df
from casesift.sources.deliveries import source_file_name
from casesift.sources.scratch import Workspace

# Limits the work lost if a job stops while processing a backlog.
NAMES_PER_BATCH = 10_000

FINGERPRINT_SCHEMA = "file_name string, stamp long"


class FileChanges(NamedTuple):
    """Each changed ``file_name`` with its new fingerprint (``stamp``, null if deleted), and the ``files`` to read."""

    stamps: DataFrame
    files: list[str]


def detect_file_changes(
    known_df: DataFrame, path: str, workspace: Workspace
) -> Iterator[FileChanges]:
    """Yield batches of the files under ``path`` whose fingerprints differ from ``known_df``, without opening them.

    A fingerprint hashes the paths, sizes and modification times of all parts of a file. Empty files count as deleted.
    """
    spark = known_df.sparkSession
    file_path = F.col("_metadata.file_path")
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    fingerprint = F.xxhash64(file_path, "length", "modificationTime")
    parts_df = listing_df.select(
        source_file_name(), file_path.alias("file"), fingerprint.alias("stamp")
    )
    current_df = parts_df.groupBy("file_name").agg(
        F.bit_xor("stamp").alias("stamp"), F.collect_list("file").alias("files")
    )
    joined_df = current_df.join(
        known_df.select("file_name", F.col("stamp").alias("known")), "file_name", "full"
    )
    changed_df = workspace.materialize(joined_df.where("stamp IS DISTINCT FROM known"))
    for batch in batched(changed_df.toLocalIterator(), NAMES_PER_BATCH):
        fingerprints_df = create_local_df(
            spark, [(row.file_name, row.stamp) for row in batch], FINGERPRINT_SCHEMA
        )
        yield FileChanges(
            fingerprints_df,
            [file_path for row in batch for file_path in row.files or ()],
        )
