"""DuckDB SQL reference queries for the ``scores`` jobs that have exact results."""

from casesift.plans.inputs_sql import ACCEPTED_EXAMS, VALID_SCORES, nan_to_null

CONFUSION = """
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 1 AND score > 0.5) AS tp"""

METRICS = """
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc, tp / nullif(tp + fn, 0) AS sens,
    tn / nullif(tn + fp, 0) AS spec, (tn + tp) / (tn + fp + fn + tp) AS acc, tn, fp, fn, tp"""


def _build_evaluation_query(source: str, keys: str) -> str:
    """Build a subquery for the confusion matrix and the ROC AUC, using the rank-sum formula."""
    return f"""(
    SELECT {keys}, {CONFUSION}, fn + tp AS n_pos, tn + fp AS n_neg,
        (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS score_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM {source} WINDOW rising AS (PARTITION BY {keys} ORDER BY score)
    ) GROUP BY {keys})"""


ALIGNED_SCORES = f"""
WITH {ACCEPTED_EXAMS}
SELECT case_id, model,
    CASE WHEN accepted.case_id IS NULL THEN 'no_case' WHEN model IS NULL THEN 'unscored' ELSE 'matched' END AS status,
    (num <> 0)::INT AS disease, {nan_to_null("score")} AS score
FROM accepted FULL JOIN (SELECT DISTINCT * FROM case_scores) USING (case_id)
"""

MODEL_METRICS = f"WITH {VALID_SCORES} SELECT model, {METRICS} FROM {_build_evaluation_query('scores', 'model')}"

SCORE_AUCS = f"WITH {VALID_SCORES} SELECT model, n_pos, n_neg, score_auc FROM {_build_evaluation_query('scores', 'model')}"

SITE_METRICS = f"""
WITH {VALID_SCORES},
located AS (SELECT * FROM scores LEFT JOIN (SELECT DISTINCT case_id, site_id FROM exams) USING (case_id))
SELECT model, site_id, {METRICS}, score_auc FROM {_build_evaluation_query("located", "model, site_id")}
"""

CLASS_LOSSES = f"""
WITH {VALID_SCORES}
SELECT model, label, count(*) AS n, avg(-ln(chance + 1e-20)) AS log_loss, max(0 - ln(chance + 1e-20)) AS max_loss,
    count(*) FILTER (chance = 0) AS n_certain_wrong
FROM (SELECT *, if(label = 1, score, 1 - score) AS chance FROM scores) GROUP BY model, label
"""

HIGHEST_LOSSES = f"""
WITH {VALID_SCORES}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY ln(chance), case_id)::INT AS rank, case_id, label, score,
    0 - ln(chance) AS loss, if(label = 1, -1, 1) / chance AS slope
FROM (SELECT *, if(label = 1, score, 1 - score) + 1e-20 AS chance FROM scores) QUALIFY rank <= 20
"""

_THRESHOLDS = f"""
{VALID_SCORES},
thresholds AS (
    SELECT DISTINCT model, score, (sum(1 - label) OVER falling)::BIGINT AS fp, (sum(label) OVER falling)::BIGINT AS tp,
        (sum(1 - label) OVER whole)::BIGINT AS negatives, (sum(label) OVER whole)::BIGINT AS positives
    FROM scores WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY score DESC)
)"""

ROC_CURVES = f"""
WITH {_THRESHOLDS},
points AS (
    (
        SELECT * FROM thresholds WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
        QUALIFY coalesce(
            lag(fp) OVER falling + lead(fp) OVER falling <> 2 * fp
            OR lag(tp) OVER falling + lead(tp) OVER falling <> 2 * tp,
            true)
    )
    UNION ALL
    SELECT model, max(score) + 1, 0, 0, negatives, positives FROM thresholds GROUP BY model, negatives, positives
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) - 1 AS point, score AS threshold, fp, tp,
    fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM points
"""

BEST_THRESHOLDS = f"""
WITH {_THRESHOLDS},
candidates AS (
    SELECT model, score AS threshold, negatives, positives,
        lag(fp, 1, 0) OVER falling AS fp, lag(tp, 1, 0) OVER falling AS tp
    FROM thresholds WHERE negatives > 0 AND positives > 0 WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, threshold, {METRICS} FROM (SELECT *, negatives - fp AS tn, positives - tp AS fn FROM candidates)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY tp * negatives + tn * positives DESC, threshold) = 1
"""
