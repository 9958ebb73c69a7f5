"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from casesift.plans.inputs_sql import (
    ACCEPTED_EXAMS,
    HAS_INVALID_CELL,
    VALID_SCORES,
    is_missing,
)
from casesift.plans.logs_sql import LOGGED_RESULTS, HYPERPARAMS
from casesift.plans.networks_sql import SCORED_EXAMS
from casesift.plans.scores_sql import CONFUSION, METRICS
from casesift.plans.screening_sql import (
    UNIMPUTED_CATEGORIES,
    build_contingency_tests_query,
)
from casesift.roles import EXAM_LAYOUT

DAILY_INTAKE = f"""
SELECT examined_at::DATE AS day, count(*) FILTER (NOT rejected) AS n_accepted, count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected AND ({" OR ".join(map(is_missing, EXAM_LAYOUT.cells))})) AS n_with_gaps,
    count(*) FILTER (received_at > examined_at + INTERVAL 24 HOUR) AS n_late
FROM (SELECT DISTINCT *, {HAS_INVALID_CELL} AS rejected FROM exams) GROUP BY day
"""

SITE_EXAM_SCORES = f"""
WITH RECURSIVE {SCORED_EXAMS} SELECT case_id, site_id, score, predicted FROM scored JOIN accepted USING (case_id)
"""

CATEGORY_TESTS = f"""
WITH {ACCEPTED_EXAMS}
SELECT feature, n0 + n1 AS n, dof, statistic, p FROM ({build_contingency_tests_query(UNIMPUTED_CATEGORIES, "feature")})
"""

LEADERBOARD = f"""
WITH {LOGGED_RESULTS}
SELECT search_id, count(*) OVER (PARTITION BY search_id) AS n_configs, {HYPERPARAMS}, n_rows, roc_auc
FROM (
    SELECT search_id, {HYPERPARAMS}, count(*) AS n_rows, avg(roc_auc) AS roc_auc
    FROM results WHERE dataset = 'val' AND roc_auc IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(roc_auc, 10) DESC, {HYPERPARAMS}) = 1
"""

DAILY_METRICS = f"""
WITH {VALID_SCORES}
SELECT model, day, {METRICS} FROM (SELECT model, scored_at::DATE AS day, {CONFUSION} FROM scores GROUP BY ALL)
"""
