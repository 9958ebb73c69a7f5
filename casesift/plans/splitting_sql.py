"""DuckDB SQL equivalents of the ``splitting`` jobs that don't depend on a random seed."""

from casesift.plans.inputs_sql import CLEANED_EXAMS, PANELS


def _build_splits_cte(cases_table: str, folds_expr: str) -> str:
    return f"""
    sides AS (
        SELECT each.*, if(listed.case_id IS NULL, 'train', 'val') AS dataset
        FROM (SELECT *, unnest({folds_expr}) AS fold FROM {cases_table}) AS each
        LEFT JOIN (SELECT DISTINCT * FROM fold_lists) AS listed
            ON listed.case_id = each.case_id AND listed.fold = each.fold
    )"""


_LISTED_FOLDS = "(SELECT list_distinct(list(fold)) FROM fold_lists)"

_SCALING_CTES = """
moments AS (
    SELECT fold, marker, if(min(value) = max(value), min(value), avg(value)) AS mean, stddev_samp(value) AS std
    FROM sides JOIN readings USING (case_id) WHERE dataset = 'train' GROUP BY fold, marker HAVING count(*) > 1
),
scaled AS (
    SELECT fold, case_id, dataset, sides.label, list((value - mean) / (std + 1e-9) ORDER BY marker) AS features
    FROM sides JOIN readings USING (case_id) JOIN moments USING (fold, marker) GROUP BY ALL
)"""

FOLD_ROWS = f"""
WITH {CLEANED_EXAMS}, {_build_splits_cte("cleaned", _LISTED_FOLDS)} SELECT fold, case_id, dataset, disease FROM sides
"""

SCALED_HOLDOUT = f"WITH {PANELS}, {_build_splits_cte('usable', '[0]')}, {_SCALING_CTES} SELECT * EXCLUDE (fold) FROM scaled"

SCALED_FOLDS = f"WITH {PANELS}, {_build_splits_cte('usable', _LISTED_FOLDS)}, {_SCALING_CTES} SELECT * EXCLUDE (label) FROM scaled"
