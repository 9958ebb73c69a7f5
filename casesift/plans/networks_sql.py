"""DuckDB SQL equivalents of the jobs in ``networks`` that require no training."""

from casesift.plans.inputs_sql import ACCEPTED_EXAMS, FEATURES, PANELS


def _forward(vectors_table: str, model_filter: str) -> str:
    """Build the CTEs for a forward pass.

    ``forward`` holds every layer's pre-activations and activations for each vector and each model matching the filter.
    """
    return f"""
    layers AS (
        SELECT model, layer, list(weights ORDER BY unit) AS units,
            layer = max(layer) OVER (PARTITION BY model) AS is_last
        FROM (
            SELECT model, layer, unit, list(value ORDER BY input) AS weights
            FROM net_weights WHERE {model_filter} GROUP BY ALL
        )
        GROUP BY model, layer
    ),
    forward AS (
        SELECT unnest((SELECT list(DISTINCT model) FROM layers)) AS model, case_id, 0 AS layer, false AS is_last,
            features AS signals, features AS outputs
        FROM {vectors_table}
        UNION ALL
        SELECT model, case_id, layer, is_last, signals,
            list_transform(signals, lambda z: if(is_last, 1 / (1 + exp(least(-z, 700))), tanh(z)))
        FROM (
            SELECT layers.model, case_id, layers.layer, layers.is_last,
                list_transform(units, lambda w: w[1] + list_dot_product(w[2:], outputs)) AS signals
            FROM forward JOIN layers ON layers.model = forward.model AND layers.layer = forward.layer + 1
        )
    ),
    scored AS (
        SELECT model, case_id, outputs[1] AS score, (score > 0.5)::INT AS predicted FROM forward WHERE is_last
    )"""


SCORED_EXAMS = f"""
{ACCEPTED_EXAMS},
encoded AS (
    SELECT case_id,
        list((if(level IS NULL, filled, (filled = level)::INT) - mean) / (std + 1e-9) ORDER BY input) AS features
    FROM (
        SELECT *, coalesce(value, fill) AS filled
        FROM (SELECT * FROM accepted UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURES})))
        JOIN net_inputs USING (feature)
    ) GROUP BY case_id
),
{_forward("encoded", "model = 'exam_4_2_1'")}"""

EXAM_SCORES = (
    f"WITH RECURSIVE {SCORED_EXAMS} SELECT case_id, score, predicted FROM scored"
)

_PANEL_NETWORKS = _forward("complete", "kind = 'panel'")

PANEL_SCORES = f"WITH RECURSIVE {PANELS}, {_PANEL_NETWORKS} SELECT * FROM scored"

UNIT_STATES = f"""
WITH RECURSIVE {PANELS}, {_forward("complete", "model = 'panel_2_2_1'")}
SELECT case_id, layer, unit::INT AS unit, z, activation,
    if(is_last, activation * (1 - activation), 1 - activation * activation) AS derivative
FROM (
    SELECT *, unnest(range(len(signals))) AS unit, unnest(signals) AS z, unnest(outputs) AS activation
    FROM forward WHERE layer > 0
)
"""

PENALISED_COSTS = f"""
WITH RECURSIVE {PANELS}, {_PANEL_NETWORKS}
SELECT model, reg, m, loss, reg / (2 * m) * squares AS penalty, loss + penalty AS cost
FROM (
    SELECT model, unnest([0, 0.5, 1, 1.5]::DOUBLE[]) AS reg, count(*) AS m,
        avg(-(label * ln(score + 1e-20) + (1 - label) * ln((1 - score) + 1e-20))) AS loss
    FROM scored JOIN usable USING (case_id) GROUP BY model
) JOIN (SELECT model, sum(value * value) AS squares FROM net_weights WHERE input >= 0 GROUP BY model) USING (model)
"""
