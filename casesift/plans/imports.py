"""Ingestion of CSV files with arbitrary schemas into Parquet, for use by the generic table jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casesift.functions.columns import quoted
from casesift.operators.frames import create_local_df
from casesift.sources.csv_tables import MAX_INVALID_FRACTION, read_csv_table
from casesift.sources.scratch import Workspace
from casesift.sources.tables import resolve_output_dir, write_table

_log = logging.getLogger(__name__)

_COLUMNS_SCHEMA = "place int, name string, type string, n_values long, n_missing long, n_unreadable long"


def _describe_columns(table: DataFrame, malformed: DataFrame) -> DataFrame:
    n_rows, *non_null_counts = table.agg(
        F.count("*"), *[F.count(quoted(name)) for name in table.columns]
    ).first()
    # Safe to collect: at most one row per column.
    parse_error_counts = dict(
        malformed.select(F.explode("unreadable").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    )
    rows = [
        (
            position,
            name,
            dtype,
            n_values,
            n_rows - n_values,
            parse_error_counts.get(name, 0),
        )
        for position, ((name, dtype), n_values) in enumerate(
            zip(table.dtypes, non_null_counts, strict=True)
        )
    ]
    return create_local_df(table.sparkSession, rows, _COLUMNS_SCHEMA)


def import_csv_table(
    spark: SparkSession,
    path: str,
    types: str = "",
    junk_share: float = MAX_INVALID_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Load CSV files with headers into one typed table, regardless of each file's column order.

    ``types`` is a partial schema, e.g. ``"arch string, n_iter long"``. Every other column is inferred as the narrowest
    type that fails to parse at most a ``junk_share`` fraction of its values. Writes the data to ``table``, malformed
    lines to ``quarantine`` with their file, line number and reason, and each column's type and counts of missing and
    unparseable values to ``columns``.
    """
    output = resolve_output_dir(spark, output, "import_csv_table")
    with Workspace() as workspace:
        parsed, malformed = read_csv_table(spark, path, workspace, types, junk_share)
        if not parsed.columns:
            raise ValueError(
                f"No file under {path} has a header and a record; declare the columns in types"
            )
        table, malformed = write_table(parsed, f"{output}/table"), write_table(
            malformed, f"{output}/quarantine"
        )
    if not malformed.isEmpty():
        _log.warning("Damaged lines were left out; see %s/quarantine", output)
    write_table(_describe_columns(table, malformed), f"{output}/columns")
    return table


JOBS = (import_csv_table,)
