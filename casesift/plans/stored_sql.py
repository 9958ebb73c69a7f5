"""DuckDB SQL equivalent of the ``stored`` report, computed from the raw tables."""

from casesift.plans.inputs_sql import nan_to_null
from casesift.plans.scores_sql import CONFUSION, METRICS
from casesift.plans.splitting_sql import FOLD_ROWS

FOLD_SPLIT_METRICS = f"""
SELECT model, fold, dataset, size - tn - fp - fn - tp AS n_unscored, {METRICS}
FROM (
    SELECT model, fold, dataset, size, {CONFUSION}
    FROM (SELECT *, disease AS label, count(*) OVER (PARTITION BY fold, dataset) AS size FROM ({FOLD_ROWS}))
    JOIN (SELECT DISTINCT * FROM case_scores WHERE {nan_to_null("score")} BETWEEN 0 AND 1) USING (case_id)
    GROUP BY model, fold, dataset, size
)
"""
