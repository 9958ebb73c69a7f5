"""DuckDB SQL reference queries for the ``preparation`` jobs."""

from casesift.plans.inputs_sql import (
    ACCEPTED_EXAMS,
    CELLS,
    CLEANED_EXAMS,
    parse_number,
    assign_dataset,
    is_junk,
    is_missing,
)
from casesift.roles import EXAM_LAYOUT


def _encode_indicators(source: str, start_index: int) -> str:
    """Build SQL to one-hot encode the categorical features of ``source``, using sorted levels from ``start_index`` (1-based)."""
    return " || ".join(
        f"""list_transform(levels.{name}[{start_index}:], lambda level: ({source}.{name} IS NOT DISTINCT FROM level)::INT)"""
        for name in EXAM_LAYOUT.roles.categorical
    )


def _levels(source: str) -> str:
    struct_fields = (
        f"{name} := list_sort(list_distinct(list({name})))"
        for name in EXAM_LAYOUT.roles.categorical
    )
    return f"(SELECT struct_pack({', '.join(struct_fields)}) FROM {source}) AS levels"


CLEANED_CASES = f"WITH {CLEANED_EXAMS} SELECT * FROM cleaned"

ENCODED_CASES = f"""
WITH {CLEANED_EXAMS}
SELECT case_id, disease, [{", ".join(EXAM_LAYOUT.roles.quantitative)}] || {_encode_indicators("exam", 1)} AS features
FROM (SELECT *, {_levels("cleaned")} FROM cleaned) AS exam
"""

FILE_VALIDATION = f"""
WITH lines AS (
    SELECT file_name, line_id, string_split(raw_line, ',') AS cells,
        CASE
            WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN len(cells) <> {len(EXAM_LAYOUT.cells)} THEN 'wrong_width'
            WHEN len(list_filter(cells, lambda cell: {is_junk("cell")})) > 0 THEN 'junk'
            ELSE 'accepted'
        END AS status
    FROM exam_lines
)
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (status = 'junk') AS n_junk,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    sum(
        if(status = 'accepted', len(list_filter(cells, lambda cell: {is_missing("cell")})), 0)
    )::BIGINT AS n_missing_cells,
    min(line_id) FILTER (status IN ('wrong_width', 'junk')) AS first_bad_line_id
FROM lines GROUP BY file_name
"""

CELL_AUDIT = f"""
SELECT site_id, column_name, count({parse_number("cell")}) AS n_number,
    count(*) FILTER ({is_missing("cell")}) AS n_missing, count(*) FILTER ({is_junk("cell")}) AS n_junk,
    min({parse_number("cell")}) AS lo, max({parse_number("cell")}) AS hi
FROM (SELECT DISTINCT * FROM exams) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({CELLS}))
GROUP BY site_id, column_name
"""

DISTINCT_CASES = f"""
WITH {ACCEPTED_EXAMS}
SELECT min(case_id) AS case_id, count(*) AS n_cases, {CELLS} FROM accepted GROUP BY {CELLS}
"""

COLUMN_MODES = f"""
WITH {ACCEPTED_EXAMS},
counts AS (
    SELECT grouping(site_id) = 1 AS all_sites, site_id, column_name, value, count(value) AS n
    FROM accepted UNPIVOT INCLUDE NULLS (value FOR column_name IN ({CELLS}))
    GROUP BY GROUPING SETS ((site_id, column_name, value), (column_name, value))
)
SELECT all_sites, site_id, column_name, min(value) AS mode, n, count(value) AS n_tied
FROM (SELECT * FROM counts QUALIFY n = max(n) OVER (PARTITION BY all_sites, site_id, column_name))
GROUP BY all_sites, site_id, column_name, n
"""

OUTCOME_COUNTS = f"""
WITH {ACCEPTED_EXAMS}
SELECT num, count(*) AS n, count(*) / (SELECT count(*) FROM accepted) AS share FROM accepted GROUP BY num
"""

IMPUTED_CELLS = f"""
WITH {ACCEPTED_EXAMS},
cells AS (
    SELECT *, {assign_dataset("val")} AS dataset FROM accepted UNPIVOT INCLUDE NULLS (value FOR column_name IN ({CELLS}))
),
modes AS (
    SELECT column_name, value FROM cells WHERE dataset = 'train' AND value IS NOT NULL GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT case_id, column_name, dataset, modes.value
FROM cells LEFT JOIN modes USING (column_name) WHERE cells.value IS NULL
"""

INDICATORS_DROP_FIRST = f"""
WITH {ACCEPTED_EXAMS}, sides AS (SELECT *, {assign_dataset("val")} AS dataset FROM accepted)
SELECT case_id, dataset, {_encode_indicators("exam", 2)} AS indicators
FROM (SELECT *, {_levels("sides WHERE dataset = 'train'")} FROM sides) AS exam
"""
