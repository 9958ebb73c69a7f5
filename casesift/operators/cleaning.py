"""Numeric parsing, validation, deduplication and auditing of raw text cases."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casesift.functions.cells import (
    any_invalid,
    any_raw_invalid,
    count_missing,
    junk_columns,
    parse_cell,
)
from casesift.functions.columns import is_finite, quoted
from casesift.roles import CaseLayout

BLANK, WRONG_WIDTH, JUNK, ACCEPTED = LINE_STATUSES = (
    "blank",
    "wrong_width",
    "junk",
    "accepted",
)


def _deduplicate_by_key(
    raw_cases: DataFrame,
    layout: CaseLayout,
    key: str,
    computed_cols: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key, with the non-cell columns followed by ``computed_cols``.

    Rows that share a key must be exact duplicates. Evaluating the expressions inside the aggregate skips duplicates,
    combines them map-side, and keeps raw text out of the shuffle.
    """
    passthrough_cols = {
        name: quoted(name)
        for name in raw_cases.columns
        if name != key and name not in layout.cells
    }
    return raw_cases.groupBy(key).agg(
        *[
            F.first(column).alias(name)
            for name, column in {**passthrough_cols, **computed_cols}.items()
        ]
    )


def deduplicate_and_parse(
    raw_cases: DataFrame, layout: CaseLayout, key: str
) -> DataFrame:
    """Deduplicate by key and parse every cell with ``parse_cell``."""
    return _deduplicate_by_key(
        raw_cases, layout, key, {cell: parse_cell(cell) for cell in layout.cells}
    )


def deduplicate_and_validate(
    raw_cases: DataFrame, layout: CaseLayout, key: str, cells: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and drop rows with any invalid cell. Only the given ``cells`` are kept, parsed as numbers."""
    dropped_cells = [cell for cell in layout.cells if cell not in cells]
    parsed = _deduplicate_by_key(
        raw_cases,
        layout,
        key,
        {cell: parse_cell(cell) for cell in cells}
        | {"_junk": any_raw_invalid(dropped_cells)},
    )
    return parsed.where(~(F.col("_junk") | any_invalid(cells))).drop("_junk")


def parse_cases(raw_cases: DataFrame, layout: CaseLayout) -> DataFrame:
    """Parse the cells of every row, keeping the original text of invalid rows in ``raw_cells``. Supports streaming."""
    text_cols = {cell: f"_text_{index}" for index, cell in enumerate(layout.cells)}
    parsed = raw_cases.withColumnsRenamed(text_cols).withColumns(
        {cell: parse_cell(text_col) for cell, text_col in text_cols.items()}
    )
    raw_cells = F.when(any_invalid(layout.cells), F.array(*text_cols.values()))
    return parsed.withColumn("raw_cells", raw_cells).drop(*text_cols.values())


def filter_accepted_cases(parsed: DataFrame, layout: CaseLayout) -> DataFrame:
    """Return the parsed cases with no invalid cells. Cells are numeric, with nulls for missing values."""
    return parsed.where(~any_invalid(layout.cells)).drop("raw_cells")


def filter_rejected_cases(parsed: DataFrame, layout: CaseLayout) -> DataFrame:
    """Return the invalid cases from ``parse_cases`` with their original text and the names of the invalid cells."""
    rejected = parsed.where(F.col("raw_cells").isNotNull()).withColumn(
        "junk_columns", junk_columns(layout.cells)
    )
    restored = rejected.withColumns(
        {cell: F.get("raw_cells", index) for index, cell in enumerate(layout.cells)}
    )
    return restored.drop("raw_cells")


def parse_lines(lines: DataFrame, layout: CaseLayout) -> DataFrame:
    """Split ``raw_line`` on every comma, parse the cells, and assign the first matching status in ``LINE_STATUSES``."""
    width = len(layout.cells)
    with_fields = lines.withColumn("_fields", F.split("raw_line", ",", width + 1))
    with_cells = with_fields.withColumns(
        {cell: F.get("_fields", index) for index, cell in enumerate(layout.cells)}
    )
    parsed = with_cells.withColumns({cell: parse_cell(cell) for cell in layout.cells})
    status = (
        F.when(F.trim("raw_line") == "", BLANK)
        .when(F.size("_fields") != width, WRONG_WIDTH)
        .when(any_invalid(layout.cells), JUNK)
        .otherwise(ACCEPTED)
    )
    return parsed.withColumn("status", status).drop("_fields")


def validate_lines(lines: DataFrame, layout: CaseLayout) -> DataFrame:
    """Summarize each ``file_name``: line counts by status, missing cell count, and the first invalid ``line_id``."""
    status = F.col("status")
    return (
        parse_lines(lines, layout)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[F.count_if(status == name).alias(f"n_{name}") for name in LINE_STATUSES],
            F.sum(
                F.when(status == ACCEPTED, count_missing(layout.cells)).otherwise(0)
            ).alias("n_missing_cells"),
            F.min(F.when(status.isin(WRONG_WIDTH, JUNK), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )


def audit_cells(
    parsed: DataFrame, layout: CaseLayout, by: Sequence[str] = ()
) -> DataFrame:
    """Count numeric, missing and invalid values and compute the numeric min and max, per group and column."""
    cells = parsed.unpivot(list(by), list(layout.cells), "column_name", "value")
    finite_value = F.when(is_finite("value"), F.col("value"))
    return cells.groupBy(*by, "column_name").agg(
        F.count(finite_value).alias("n_number"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.count_if(~is_finite("value")).alias("n_junk"),
        F.min(finite_value).alias("lo"),
        F.max(finite_value).alias("hi"),
    )


def collapse_duplicates(
    cases: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the smallest key and the number of cases in each group."""
    deduplicated = cases.groupBy(*columns).agg(
        F.min(key).alias(key), F.count("*").alias("n_cases")
    )
    return deduplicated.select(key, "n_cases", *columns)
