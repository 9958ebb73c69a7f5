"""DuckDB SQL equivalents of the jobs in ``logs``."""

from casesift.operators.experiments import STANDARD_ARCHITECTURES
from casesift.operators.metrics import METRICS, RATE_COLUMNS
from casesift.plans.inputs_sql import nan_to_null

HYPERPARAMS = "arch, init, alpha, n_iter, reg"

_DOUBLE_COLUMNS = ("init", "alpha", "reg", *RATE_COLUMNS, "cost")

LOGGED_RESULTS = f"""
logged AS (SELECT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in _DOUBLE_COLUMNS)}) FROM fold_results),
results AS (
    SELECT DISTINCT * EXCLUDE (logged_at) FROM logged
    WHERE dataset IN ('train', 'val') AND n_iter > 0 AND arch IS NOT NULL AND init + alpha + reg IS NOT NULL
)"""

RANKING = f"""
{LOGGED_RESULTS},
ranking AS (
    SELECT *, row_number() OVER (
        PARTITION BY search_id, dataset ORDER BY round(roc_auc, 10) DESC NULLS LAST, {HYPERPARAMS})::INT AS rank
    FROM (
        SELECT search_id, dataset, {HYPERPARAMS}, log10(n_iter) AS log10_n_iter, count(*) AS n_rows,
            {", ".join(f"avg({name}) AS {name}" for name in METRICS)}
        FROM results GROUP BY search_id, dataset, {HYPERPARAMS}
    )
)"""


def _round_to_four_decimals(name: str) -> str:
    """Return SQL that rounds a column to ten decimals, then half-to-even to four using integer arithmetic."""
    scaled = f"round({name} * 1e10)::BIGINT"
    return f"(({scaled} + 499999 + {scaled} // 1000000 % 2) // 1000000) / 1e4 AS {name}"


TOP_CONFIGS = f"""
WITH {RANKING}
SELECT search_id, rank, arch, alpha, reg, {", ".join(map(_round_to_four_decimals, RATE_COLUMNS))}
FROM ranking WHERE dataset = 'val' AND rank <= 5
"""

AUC_BY_ARCHITECTURE = f"""
WITH {RANKING}
SELECT search_id, dataset, init, n_iter, alpha, reg,
    {", ".join(f"any_value(roc_auc) FILTER (arch = '{arch}') AS auc_{arch}" for arch in STANDARD_ARCHITECTURES)}
FROM ranking GROUP BY ALL
"""

GENERALISATION_GAPS = f"""
WITH {LOGGED_RESULTS},
means AS (SELECT search_id, {HYPERPARAMS}, dataset, avg(roc_auc) AS auc, avg(cost) AS cost FROM results GROUP BY ALL)
SELECT search_id, {HYPERPARAMS}, train.auc AS train_auc, val.auc AS val_auc,
    if(abs(train.auc - val.auc) < 1e-12, 0, train.auc - val.auc) AS gap, train.cost AS train_cost,
    round(train.auc, 10) > 0.5 AS learned
FROM means AS train JOIN means AS val USING (search_id, {HYPERPARAMS})
WHERE train.dataset = 'train' AND val.dataset = 'val'
"""

FOLD_STATS = f"""
WITH {LOGGED_RESULTS}
SELECT *, round(roc_auc, 10) >= first(round(roc_auc - coalesce(auc_std / sqrt(n_rows), 0), 10)) OVER (
    PARTITION BY search_id ORDER BY round(roc_auc, 10) DESC, {HYPERPARAMS}) AS contends
FROM (
    SELECT search_id, {HYPERPARAMS}, count(*) AS n_rows, avg(auc) AS roc_auc, stddev_samp(auc) AS auc_std,
        min(auc) AS auc_lo, max(auc) AS auc_hi
    FROM (SELECT * RENAME (roc_auc AS auc) FROM results) WHERE dataset = 'val' AND auc IS NOT NULL GROUP BY ALL
)
"""

HYPERPARAM_EFFECTS = f"""
WITH {RANKING}
SELECT CASE WHEN arch IS NOT NULL THEN 'arch' WHEN alpha IS NOT NULL THEN 'alpha' ELSE 'reg' END AS setting,
    arch, alpha, reg, count(*) AS n_configs, count(DISTINCT search_id) AS n_searches,
    avg(roc_auc) AS mean_auc, max(roc_auc) AS best_auc, count(*) FILTER (rank = 1) AS n_wins
FROM ranking WHERE dataset = 'val' AND roc_auc IS NOT NULL GROUP BY GROUPING SETS (arch, alpha, reg)
"""

PENDING_FITS = f"""
WITH planned AS (
    SELECT DISTINCT
        search_id, grid, array_to_string(list_append(hidden, 1), '_') AS arch, init, alpha, n_iter, reg, fold
    FROM (SELECT DISTINCT search_id, grid FROM fold_results) JOIN search_grids USING (grid),
        unnest(hidden_layers) AS h(hidden), unnest(inits) AS i(init), unnest(alphas) AS a(alpha),
        unnest(n_iters) AS n(n_iter), unnest(regs) AS r(reg), unnest([0, 1, 2, 3]) AS f(fold)
)
SELECT search_id, grid, {HYPERPARAMS}, fold,
    count(*) FILTER (dataset = 'train') > 0 AS has_train, count(*) FILTER (dataset = 'val') > 0 AS has_val
FROM planned
LEFT JOIN (SELECT * FROM fold_results WHERE {nan_to_null("acc")} IS NOT NULL) USING (search_id, grid, {HYPERPARAMS}, fold)
GROUP BY ALL HAVING NOT (has_train AND has_val)
"""
