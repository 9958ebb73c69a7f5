"""Input file directories. A large file may arrive as part files in a directory named ``file_name=<its name>``."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casesift.operators.frames import broadcast_if_small
from casesift.sources.paths import has_glob_match, is_file, matching, require_path
from casesift.sources.scratch import Workspace


def _is_ignored_by_spark(path: str) -> bool:
    """Return whether Spark's readers silently skip this path, excluding ``_SUCCESS`` markers and checksum files."""
    name = posixpath.basename(path)
    is_hidden = name.startswith(".") or name.startswith("_") and "=" not in name
    return is_hidden and name != "_SUCCESS" and not name.endswith(".crc")


def validate_input_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise an error unless ``path`` exists and Spark will read every file under it."""
    require_path(spark, path, description)
    skipped = [
        match
        for match in filter(_is_ignored_by_spark, matching(spark, path))
        if is_file(spark, match)
    ]
    dir_glob = path
    while has_glob_match(spark, f"{dir_glob}/*"):
        skipped += filter(_is_ignored_by_spark, matching(spark, f"{dir_glob}/[_.]*"))
        dir_glob += "/*"
    if skipped:
        raise ValueError(
            f"Spark skips {description} whose names start with '_' or '.'. Rename these {len(skipped)}: {skipped[:10]}"
        )


def source_file_name() -> Column:
    """Return a ``file_name`` column with the name of each row's source file, without its directory."""

    def url_decode(text: Column) -> Column:
        plus_escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
        return F.when(
            text.contains("%"), F.coalesce(F.try_url_decode(plus_escaped), text)
        ).otherwise(text)

    path = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    name = F.substring_index(path, "/", -1)
    multipart_name = url_decode(
        url_decode(F.substr(parent_dir, F.lit(len("file_name=") + 1)))
    )
    return (
        F.when(parent_dir.startswith("file_name="), multipart_name)
        .otherwise(url_decode(name))
        .alias("file_name")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, workspace: Workspace
) -> DataFrame:
    """Read every ``raw_line`` under ``path`` with its ``file``, ``file_name`` and 1-based ``line_number``.

    Blank lines are included. To avoid sorting lines or reading a whole file in one task, lines are counted per input
    split and a cumulative sum over the splits gives each one's offset. A file's parts are ordered by name.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    split_key = F.struct(
        F.length("_metadata.file_path"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    source_cols = (
        source_file_name(),
        split_key.alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    lines_df = workspace.materialize(
        text_df.select(*source_cols, F.col("value").alias("raw_line"))
    )

    file_path = F.regexp_replace("split.file_path", "(/file_name=[^/]*)/[^/]*$", "$1")
    n_preceding = F.sum("n").over(
        Window.partitionBy(file_path).orderBy("split")
    ) - F.col("n")
    splits_df = lines_df.groupBy("split").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    offset = (n_preceding + 1 - F.col("first")).alias("shift")
    offsets_df = broadcast_if_small(
        splits_df.select("split", file_path.alias("file"), offset)
    )
    line_number = (F.col("serial") + F.col("shift")).alias("line_number")
    return lines_df.join(offsets_df, "split").select(
        "file", "file_name", line_number, "raw_line"
    )
