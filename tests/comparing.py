"""Helpers for order-insensitive table comparison and for running SQL on DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Disable automatic broadcast joins and AQE partition coalescing so that Spark treats small tables like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.8g}") if isinstance(value, float) else value)


def _is_close(actual, expected, absolute: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=absolute)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    absolute: float = 1e-11,
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _is_close(a, b, absolute)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0, "the comparison would be empty"
    assert_rows_equal(actual, zip(*(column.to_pylist() for column in expected.columns)))
