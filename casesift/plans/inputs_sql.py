"""DuckDB CTEs equivalent to the DataFrames in ``inputs``, shared by the other ``*_sql`` modules."""

from casesift.roles import EXAM_LAYOUT, PANEL_NUM_FEATURES

CELLS = ", ".join(EXAM_LAYOUT.cells)
FEATURES = ", ".join(EXAM_LAYOUT.features)
QUANTITATIVE = str(list(EXAM_LAYOUT.roles.quantitative))
CATEGORICAL = str(list(EXAM_LAYOUT.roles.categorical))


def is_missing(cell: str) -> str:
    return f"(coalesce(trim({cell}, ' '), '') IN ('', '?', 'NaN'))"


def parse_number(cell: str) -> str:
    value = f"TRY_CAST(trim({cell}, ' ') AS DOUBLE)"
    is_decimal = f"regexp_full_match({cell}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} + 0 END)"


def is_junk(cell: str) -> str:
    return f"({parse_number(cell)} IS NULL AND NOT {is_missing(cell)})"


def nan_to_null(column: str) -> str:
    """Return a SQL expression that converts NaN to null.

    Uses a string comparison because DuckDB may evaluate ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def assign_dataset(holdout_name: str) -> str:
    return f"CASE WHEN case_id IN (SELECT case_id FROM fold_lists WHERE fold = 0) THEN '{holdout_name}' ELSE 'train' END"


PARSED_CELLS = ", ".join(
    f"{parse_number(cell)} AS {cell}" for cell in EXAM_LAYOUT.cells
)
HAS_INVALID_CELL = "(" + " OR ".join(map(is_junk, EXAM_LAYOUT.cells)) + ")"

ACCEPTED_EXAMS = f"""
accepted AS MATERIALIZED (
    SELECT case_id, site_id, {PARSED_CELLS} FROM (SELECT DISTINCT * FROM exams WHERE NOT {HAS_INVALID_CELL})
)"""

_IMPUTED_CELLS = ", ".join(f"""coalesce({cell}, (
        SELECT {cell} FROM accepted WHERE {cell} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS {cell}""" for cell in EXAM_LAYOUT.cells)

# Requires ``accepted``. Defines the imputed, labelled cases and their unpivoted form (one row per case and feature).
CLEANING = f"""
cleaned AS MATERIALIZED (
    SELECT case_id, site_id, CASE WHEN num = 0 THEN 0 ELSE 1 END AS disease, {FEATURES}
    FROM (SELECT case_id, site_id, {_IMPUTED_CELLS} FROM accepted)
),
observations AS (SELECT * FROM cleaned UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURES})))"""

CLEANED_EXAMS = f"{ACCEPTED_EXAMS}, {CLEANING}"

PANELS = f"""
whole AS (SELECT * FROM panels WHERE len(features) = {PANEL_NUM_FEATURES}),
complete AS (SELECT * FROM whole WHERE len(list_filter(features, lambda x: isfinite(x))) = {PANEL_NUM_FEATURES}),
usable AS (SELECT * FROM complete WHERE label IN (0, 1)),
readings AS (
    SELECT * FROM (
        SELECT case_id, label, unnest(range({PANEL_NUM_FEATURES}))::INT AS marker, unnest(features) AS value FROM whole
    ) WHERE isfinite(value)
)"""

VALID_SCORES = f"""
scores AS (
    SELECT DISTINCT case_id, model, score, scored_at, (outcome <> 0)::INT AS label
    FROM case_scores WHERE {nan_to_null("score")} BETWEEN 0 AND 1 AND outcome IS NOT NULL
)"""
