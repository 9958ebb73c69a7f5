"""A reader for CSV files with headers that takes column names from each file's header and infers types from the data.

Spark's CSV reader applies one file's header to all files. Here files may order their columns differently or omit
some. Lines are scanned as text and joined to their file's header, so large files are split across tasks. The
trade-off is that cells cannot contain line breaks.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from casesift.operators.frames import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from casesift.sources.csv_records import (
    ACCEPTED,
    LONG,
    SHORT,
    UNREADABLE,
    split_cells,
    unquoted,
)
from casesift.sources.csv_types import infer_types, is_present, cast_cell
from casesift.sources.deliveries import read_numbered_lines, validate_input_path
from casesift.sources.scratch import Workspace

MAX_INVALID_FRACTION = 0.05
MAX_HEADERS = 1_000
MAX_COLUMNS = 1_000

_QUOTED_CELL_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
_LINEAGE_COLUMNS = ("file_name", "line_number")


class CsvTable(NamedTuple):
    """The typed ``rows``, and the malformed lines (``damaged``) with file name, line number, ``reason`` and raw text.

    For lines with the right cell count, ``unreadable`` lists the columns that failed to parse.
    """

    rows: DataFrame
    damaged: DataFrame


def _parse_header(cells: list[str | None], file: str) -> list[str]:
    names = [(cell or "").strip() or f"_c{index}" for index, cell in enumerate(cells)]
    if duplicates := [
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    ]:
        raise ValueError(
            f"The header of {file} repeats the names {', '.join(duplicates)}"
        )
    return names


def _resolve_headers(
    lines_df: DataFrame, workspace: Workspace
) -> tuple[list[str], DataFrame]:
    """Return all column names, and the data lines with their header's ``width`` and column positions (``places``).

    Header-only files contribute no names, since the header itself may be truncated.
    """
    line = F.col("raw_line")
    file_stats_df = lines_df.groupBy("file").agg(
        F.min("line_number").alias("line_number"), F.count("*").alias("n")
    )
    first_lines_df = lines_df.join(
        broadcast_if_small(file_stats_df.where("n > 1")), ["file", "line_number"]
    )
    headers_df = workspace.materialize(
        first_lines_df.select("file", line.alias("header"))
    )

    cells = F.transform(
        F.slice(split_cells(F.col("header")), 1, MAX_COLUMNS + 1), unquoted
    )
    distinct_headers_df = (
        headers_df.groupBy("header")
        .agg(F.min("file").alias("file"))
        .select("file", F.md5("header"), cells)
    )
    names, positions_by_digest = {}, {}
    for file, digest, header_cells in sorted(
        collect_bounded(distinct_headers_df, MAX_HEADERS, "different headers")
    ):
        header_names = _parse_header(header_cells, file)
        names |= {
            name.lower(): name for name in header_names if name.lower() not in names
        }
        positions_by_digest[digest] = {
            name.lower(): index for index, name in enumerate(header_names)
        }
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS:,} columns")

    rows = [
        (digest, len(positions), [positions.get(name) for name in names])
        for digest, positions in positions_by_digest.items()
    ]
    positions_df = F.broadcast(
        create_local_df(
            lines_df.sparkSession, rows, "digest string, width int, places array<int>"
        )
    )
    # Comparing the cheap hash first skips the MD5 computation for nearly all lines.
    hash_cols = F.md5("header").alias("digest"), F.hash("header").alias("hash")
    digests_df = broadcast_if_small(headers_df.select("file", *hash_cols))
    is_header = (F.hash(line) == F.col("hash")) & (F.md5(line) == F.col("digest"))
    records_df = (
        lines_df.join(digests_df, "file").where(~is_header).join(positions_df, "digest")
    )
    return list(names.values()), records_df


def _has_unclosed_quote(raw_cell: Column) -> Column:
    return raw_cell.startswith('"') & ~raw_cell.rlike(_QUOTED_CELL_PATTERN)


def _resolve_declared_types(types: str, names: list[str]) -> dict[str, DataType]:
    canonical_names = {name.lower(): name for name in names}
    fields = StructType.fromDDL(types) if types else []
    if unknown := [
        field.name for field in fields if field.name.lower() not in canonical_names
    ]:
        raise ValueError(f"No file has the columns {', '.join(unknown)}")
    return {canonical_names[field.name.lower()]: field.dataType for field in fields}


def read_csv_table(
    spark: SparkSession,
    path: str,
    workspace: Workspace,
    types: str = "",
    max_invalid_fraction: float = MAX_INVALID_FRACTION,
) -> CsvTable:
    """Read the CSV files under ``path`` as one table. The result is valid until ``workspace`` is closed.

    Each file's first line is its header; blank lines and repeated headers are skipped. Column names match
    case-insensitively and are ordered by first appearance in the sorted files. Columns missing from a file are null.

    ``types`` is a partial DDL schema, such as ``"arch string, n_iter long"``; ``infer_types`` handles the other columns.
    A line is malformed if its cell count differs from its header's, it has an unclosed quote, or a non-missing cell
    can't be cast to its column's type. Duplicate lines are kept. Without records, only declared columns are returned.
    """
    validate_input_path(spark, path, "CSV files")
    lines_df = read_numbered_lines(spark, path, workspace).where(
        F.trim("raw_line") != ""
    )
    names, records_df = _resolve_headers(lines_df, workspace)
    names = names or (StructType.fromDDL(types).names if types else [])

    # Use positional aliases until the end, since header names could collide with internal column names.
    aliases = {name: f"_{index}" for index, name in enumerate(names)}
    raw_cells = {
        alias: F.get("cells", F.get("places", index))
        for index, alias in enumerate(aliases.values())
    }
    cell_count = F.size("cells")
    header_width = F.col("width")
    split_df = records_df.withColumn(
        "cells", split_cells(F.col("raw_line"))
    ).withColumns(
        {
            "reason": F.when(cell_count < header_width, SHORT).when(
                cell_count > header_width, LONG
            )
        }
        | {alias: unquoted(raw_cell) for alias, raw_cell in raw_cells.items()}
    )

    column_types = _resolve_declared_types(types, names)
    undeclared = [name for name in names if name not in column_types]
    # Null out lines with the wrong cell count, since filtering on the reason would split every line again.
    inference_df = split_df.select(
        [
            F.when(F.isnull("reason"), F.col(aliases[name])).alias(aliases[name])
            for name in undeclared
        ]
    )
    column_types |= zip(
        undeclared,
        infer_types(inference_df, inference_df.columns, max_invalid_fraction),
    )

    value_cols = {name: f"value{alias}" for name, alias in aliases.items()}
    parse_errors = [
        F.when(
            _has_unclosed_quote(raw_cells[alias])
            | F.isnull(value_cols[name]) & is_present(alias),
            name,
        ).otherwise("")
        for name, alias in aliases.items()
    ]
    # Unlike ``array_compact``, ``array_remove`` supports codegen.
    unreadable = F.array_remove(F.array(*parse_errors).cast("array<string>"), "")
    validated_df = (
        split_df.withColumns(
            {
                value_cols[name]: cast_cell(alias, column_types[name])
                for name, alias in aliases.items()
            }
        )
        .withColumn("unreadable", F.when(F.isnull("reason"), unreadable))
        .withColumn(
            "reason",
            F.coalesce(
                "reason",
                F.when(F.size("unreadable") > 0, UNREADABLE).otherwise(ACCEPTED),
            ),
        )
        .withColumn("raw_line", F.when(F.col("reason") != ACCEPTED, F.col("raw_line")))
    )
    error_cols = (*_LINEAGE_COLUMNS, "reason", "unreadable", "raw_line")
    materialized_df = workspace.materialize(
        validated_df.select(*error_cols, *value_cols.values())
    )
    is_accepted = F.col("reason") == ACCEPTED
    valid_df = (
        materialized_df.where(is_accepted).select(*value_cols.values()).toDF(*names)
    )
    return CsvTable(valid_df, materialized_df.where(~is_accepted).select(*error_cols))
