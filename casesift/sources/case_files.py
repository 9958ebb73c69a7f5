"""Readers for incoming case files: headerless CSV, one case per line, without quoting or ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.operators.cleaning import parse_lines
from casesift.roles import CaseLayout
from casesift.sources.deliveries import (
    source_file_name,
    read_numbered_lines,
    validate_input_path,
)
from casesift.sources.scratch import Workspace


def read_case_files(spark: SparkSession, path: str, layout: CaseLayout) -> DataFrame:
    """Read each line under ``path`` into ``file_name``, ``raw_line``, ``status`` and the layout's fields as numbers.

    Lines are read as text and split here, because Spark's CSV reader would interpret quotes, drop blank lines, and
    not distinguish a wrong field count from an invalid value.
    """
    validate_input_path(spark, path, "case files")
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = text_df.select(source_file_name(), F.col("value").alias("raw_line"))
    return parse_lines(lines_df, layout)


def read_numbered_case_files(
    spark: SparkSession, path: str, layout: CaseLayout, workspace: Workspace
) -> DataFrame:
    """Like ``read_case_files``, but add ``line_number`` to identify cases that have no id."""
    validate_input_path(spark, path, "case files")
    return parse_lines(read_numbered_lines(spark, path, workspace).drop("file"), layout)
