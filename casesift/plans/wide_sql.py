"""DuckDB SQL equivalents of the ``wide`` jobs that need no training. Correlations are computed for all input pairs."""

from casesift.plans.inputs_sql import nan_to_null
from casesift.plans.screening_sql import (
    CLOSED_TESTING_CORRECTIONS,
    FALSE_DISCOVERY_CORRECTIONS,
    upper_gamma,
)
from casesift.plans.wide import ORDER_LINES

_, _MEASURED, _CODED, _ = ORDER_LINES

_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({nan_to_null(name)}), {name} + 0, NULL) AS {name}"
    for name in _MEASURED
)


def _impute_with_mode(name: str) -> str:
    mode_query = f"SELECT {name} FROM lines WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode_query}))"


def _cells(index: int, name: str) -> str:
    if name in _MEASURED:
        return f"SELECT line, {index} AS feature, 0 AS level, coalesce({_impute_with_mode(name)}, 0) AS value FROM lines"
    levels_query = f"SELECT line, {_impute_with_mode(name)} AS level FROM lines"
    return f"SELECT line, {index}, dense_rank() OVER (ORDER BY level), 1 FROM ({levels_query}) WHERE level IS NOT NULL"


_ENTRIES = f"""
lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, (l_returnflag = 'R')::INT AS label, * REPLACE ({_FINITE_COLUMNS})
    FROM (SELECT DISTINCT * FROM lineitem WHERE l_returnflag IS NOT NULL)
),
entries AS MATERIALIZED (
    SELECT line, feature, (dense_rank() OVER (ORDER BY feature, level) - 1)::INT AS input, value::DOUBLE AS value
    FROM ({" UNION ALL ".join(_cells(index, name) for index, name in enumerate((*_MEASURED, *_CODED)))})
)"""

SPARSE_ORDER_LINES = f"""
WITH {_ENTRIES}
SELECT l_orderkey, l_linenumber, label, (SELECT max(input) + 1 FROM entries) AS size,
    coalesce(list(input ORDER BY input) FILTER (value <> 0), []) AS indices,
    coalesce(list(value ORDER BY input) FILTER (value <> 0), []) AS "values"
FROM lines JOIN entries USING (line) GROUP BY line, l_orderkey, l_linenumber, label
"""

STRONGEST_PARTNERS = f"""
WITH {_ENTRIES},
labels AS (SELECT count(*) AS n, avg(label) AS share, stddev_pop(label) AS label_sd FROM lines),
means AS (SELECT input, feature, sum(value) / n AS mean FROM entries, labels GROUP BY input, feature, n),
inputs AS MATERIALIZED (
    SELECT input, feature, mean, n,
        if(count(*) = n AND min(value) = max(value), NULL,
            sqrt((sum((value - mean) ** 2) + (n - count(*)) * mean ** 2) / n)) AS sd,
        sum(value * (label - share)) / n / sd / nullif(label_sd, 0) AS with_label
    FROM entries JOIN lines USING (line) JOIN means USING (input, feature), labels
    GROUP BY input, feature, mean, n, label_sd
),
products AS (
    SELECT x.input AS a, y.input AS b, sum(x.value * y.value) AS total
    FROM entries AS x JOIN entries AS y USING (line) GROUP BY ALL
),
partners AS (
    SELECT x.input, y.input AS partner, (coalesce(total, 0) / x.n - x.mean * y.mean) / x.sd / y.sd AS with_partner
    FROM inputs AS x JOIN inputs AS y ON x.feature <> y.feature AND x.sd + y.sd IS NOT NULL
    LEFT JOIN products ON a = x.input AND b = y.input
    QUALIFY row_number() OVER (PARTITION BY x.input ORDER BY round(abs(with_partner), 10) DESC, y.input) = 1
)
SELECT input, if(abs(with_label) < 1e-12, 0, with_label) AS label_corr, partner,
    if(abs(with_partner) < 1e-12, 0, with_partner) AS corr
FROM inputs LEFT JOIN partners USING (input)
"""


def _build_level_counts_query(index: int, name: str) -> str:
    return f"""
    SELECT {index} AS place, row_number() OVER (ORDER BY value) AS rank, '{name}' AS feature, value::VARCHAR AS level,
        count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1
    FROM (SELECT {_impute_with_mode(name)} AS value, label FROM lines) WHERE value IS NOT NULL GROUP BY value"""


LEVEL_TESTS = f"""
WITH {_ENTRIES},
levels AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY place, rank) + {len(_MEASURED) - 1})::INT AS input, *
    FROM ({" UNION ALL ".join(_build_level_counts_query(index, name) for index, name in enumerate(_CODED))}),
        (SELECT count(*) FILTER (label = 0) AS all0, count(*) FILTER (label = 1) AS all1, count(*) AS n FROM lines)
),
cells AS (
    SELECT input, unnest([n0, n1, all0 - n0, all1 - n1]) AS observed,
        unnest([(n0 + n1) * all0, (n0 + n1) * all1, (n - n0 - n1) * all0, (n - n0 - n1) * all1]) / n AS expected
    FROM levels
),
tests AS MATERIALIZED (
    SELECT *, {upper_gamma("0.5::DOUBLE", "(statistic / 2)")} AS p
    FROM (
        SELECT input, sum((abs(observed - expected) - 0.5) ** 2 / expected) AS raw, if(raw < 1e-12, 0, raw) AS statistic
        FROM cells GROUP BY input HAVING min(expected) >= 5
    )
),
marker_tests AS (SELECT 0 AS study_id, input AS feature, p FROM tests)
SELECT input, feature, level, n0, n1, n1 / (n0 + n1) / nullif(all1 / n, 0) AS lift, statistic, p, p_hommel, p_bh
FROM levels LEFT JOIN tests USING (input)
LEFT JOIN (SELECT feature AS input, p_hommel FROM ({CLOSED_TESTING_CORRECTIONS})) USING (input)
LEFT JOIN (SELECT feature AS input, p_bh FROM ({FALSE_DISCOVERY_CORRECTIONS})) USING (input)
"""
