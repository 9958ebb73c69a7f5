"""A CSV scan that preserves malformed records for quarantine and splits large files across tasks.

Spark's CSV reader pads short lines, drops extra cells, and reads each file in a single task in multiline mode.
This module scans lines as text and validates each one independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from casesift.operators.frames import collect_bounded
from casesift.sources.deliveries import source_file_name
from casesift.sources.scratch import Workspace

SHORT, LONG, UNREADABLE, ACCEPTED = RECORD_STATUSES = (
    "short",
    "long",
    "unreadable",
    "accepted",
)

MAX_REREAD_FILES = 100_000

# Lowercase tokens for missing and infinite numbers, such as the cost of a diverged fit.
_NULL_TOKENS = ("", "nan")
_INFINITY_TOKENS = ("inf", "-inf", "infinity", "-infinity")

# Only cells matching these patterns are cast, since a failed cast costs as much as dozens of successful ones.
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

_CELL_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a CSV line into raw cells, preserving any quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the inner ones. An empty cell becomes null unless it is quoted."""
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.like('"%"'), unescaped).when(
        cell != "", cell
    )


def parse_number(field: StructField) -> Column:
    """Parse a cell as the field's numeric type, or null if invalid. Integers keep full precision in any notation."""
    cell = F.col(field.name)
    trimmed = F.trim(field.name)
    as_double = F.when(cell.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double") + 0.0)
    if field.dataType == DoubleType():
        return F.coalesce(
            as_double,
            F.when(
                F.lower(trimmed).isin(*_INFINITY_TOKENS), trimmed.try_cast("double")
            ),
        )
    as_decimal = trimmed.try_cast("decimal(38, 18)")
    fallback = F.when(
        (as_double % 1 == 0) & (as_decimal % 1 == 0),
        as_decimal.try_cast(field.dataType),
    )
    return F.when(
        cell.rlike(_INTEGER_PATTERN), trimmed.try_cast(field.dataType)
    ).otherwise(fallback)


def parse_records(
    df: DataFrame, schema: StructType, min_cells: Column | int, max_cells: Column | int
) -> DataFrame:
    """Parse ``raw_line`` into the ``schema`` columns, and set ``status`` to the first match in ``RECORD_STATUSES``.

    A record must have between ``min_cells`` and ``max_cells`` cells. It is unreadable if a numeric cell isn't empty,
    NaN or a number, or if an integer cell is fractional or out of range.
    """
    numeric_fields = {
        f"_{field.name}": field
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    parse_failures = [
        F.isnull(temp_col) & ~F.lower(F.trim(field.name)).isin(*_NULL_TOKENS)
        for temp_col, field in numeric_fields.items()
    ]
    status = (
        F.when(F.size("_cells") < min_cells, SHORT)
        .when(F.size("_cells") > max_cells, LONG)
        .when(F.greatest(F.lit(False), *parse_failures), UNREADABLE)
        .otherwise(ACCEPTED)
    )
    return (
        df.withColumn("_cells", split_cells(F.col("raw_line")))
        .withColumns(
            {
                name: unquoted(F.get("_cells", index))
                for index, name in enumerate(schema.names)
            }
        )
        .withColumns(
            {
                temp_col: parse_number(field)
                for temp_col, field in numeric_fields.items()
            }
        )
        .withColumns(
            {"status": status}
            | {
                field.name: F.col(temp_col)
                for temp_col, field in numeric_fields.items()
            }
        )
        .drop("_cells", *numeric_fields)
    )


def scan_records(
    reader: DataFrameReader,
    path: str,
    parse: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    text_df: DataFrame | None = None,
) -> DataFrame:
    """Scan the records under ``path``, ``parse`` their ``file``, ``file_name`` and ``raw_line``, and materialize them.

    Blank lines are skipped, and only malformed records keep their raw text. An unclosed quote means either truncation
    or a line break within a cell. Only files with one are reread in multiline mode, and for each the read that accepts
    more records is used. Pass the result of ``reader.text(path)`` as ``text_df`` to avoid listing the files again.
    """
    file = F.col("file")
    line = F.col("raw_line")
    is_accepted = F.col("status") == ACCEPTED

    def parse_and_materialize(scan_df: DataFrame, *text_cols: str) -> DataFrame:
        lineage_cols = F.col("_metadata.file_path").alias("file"), source_file_name()
        raw_df = scan_df.select(
            *lineage_cols,
            F.coalesce(*text_cols).alias("raw_line"),
            *scan_df.drop(*text_cols).columns,
        )
        parsed_df = parse(raw_df.where(F.trim(line) != ""))
        return workspace.materialize(
            parsed_df.withColumn("raw_line", F.when(~is_accepted, line))
        )

    lines_df = parse_and_materialize(
        reader.text(path) if text_df is None else text_df, "value"
    )
    unclosed_df = (
        lines_df.where(F.regexp_count(line, F.lit('"')) % 2 == 1)
        .select(file)
        .distinct()
    )
    if not (
        reread_files := [
            row.file
            for row in collect_bounded(
                unclosed_df, MAX_REREAD_FILES, "files with open quotes"
            )
        ]
    ):
        return lines_df

    # With a single-column schema, every longer record is corrupt, so its raw text lands in the corrupt record column.
    csv_df = reader.csv(
        path,
        "cell string, text string",
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="text",
    )
    multiline_df = parse_and_materialize(
        csv_df.where(F.col("_metadata.file_path").isin(reread_files)), "text", "cell"
    )
    votes_df = multiline_df.withColumn("vote", F.lit(1)).union(
        lines_df.where(file.isin(reread_files)).withColumn("vote", F.lit(-1))
    )
    multiline_files = [
        name
        for name, net_votes in votes_df.where(is_accepted)
        .groupBy(file)
        .sum("vote")
        .collect()
        if net_votes > 0
    ]
    return lines_df.where(~file.isin(multiline_files)).union(
        multiline_df.where(file.isin(multiline_files))
    )
