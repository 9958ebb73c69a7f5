"""DuckDB SQL reference queries for the ``screening`` jobs.

The SQL fragments read from ``observations (site_id, feature, value, disease)``.
"""

from casesift.plans.inputs_sql import (
    ACCEPTED_EXAMS,
    CATEGORICAL,
    CLEANED_EXAMS,
    QUANTITATIVE,
    nan_to_null,
)
from casesift.roles import EXAM_LAYOUT


def upper_gamma(a: str, x: str) -> str:
    """Build SQL for the regularized upper incomplete gamma function: a series near 0, a continued fraction otherwise."""
    series = f"1 - list_sum(list_transform(range(200), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))"
    continued_fraction = f"""list_reduce(
        range(200, 0, -1)::DOUBLE[], lambda rest, k: {x} + 2 * k - 1 - {a} - k * (k - {a}) / rest, {x} + 401 - {a})"""
    tail = f"exp({a} * ln({x}) - {x} - lgamma({a})) / {continued_fraction}"
    return f"CASE WHEN {x} = 0 THEN 1 WHEN {x} < {a} + 5 THEN {series} WHEN {tail} < 1e-300 THEN 0 ELSE {tail} END"


def build_rank_tests_query(source: str, keys: str) -> str:
    """Build a query for Mann-Whitney U tests, using the rank-sum formula."""
    return f"""
    SELECT {keys}, n0, n1, statistic, {upper_gamma("0.5::DOUBLE", "x")} AS p
    FROM (
        SELECT {keys}, count(*) FILTER (disease = 0) AS n0, count(*) FILTER (disease = 1) AS n1, count(*) AS n,
            coalesce(sum(mid_rank) FILTER (disease = 0), 0) - n0 * (n0 + 1) / 2 AS statistic,
            n0 * n1 / 12 * (n + 1 - sum(ties * ties - 1) / nullif(n * (n - 1), 0)) AS variance,
            CASE WHEN variance > 0 THEN pow(abs(statistic - n0 * n1 / 2) - 0.5, 2) / variance / 2 END AS x
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {keys}, value) AS ties,
                rank() OVER (PARTITION BY {keys} ORDER BY value) + (ties - 1) / 2 AS mid_rank
            FROM {source}
        ) GROUP BY {keys}
    )"""


def build_contingency_tests_query(source: str, keys: str) -> str:
    return f"""
    SELECT {keys}, n0, n1, dof, statistic, {upper_gamma("(dof / 2)", "(statistic / 2)")} AS p
    FROM (
        SELECT {keys}, n0, n1, dof,
            if(dof = 0, 0, sum(pow(abs(o0 - e0) - yates, 2) / e0 + pow(abs(o1 - e1) - yates, 2) / e1)) AS raw,
            if(raw < 1e-12, 0, raw) AS statistic
        FROM (
            SELECT *, (sum(o0) OVER test)::BIGINT AS n0, (sum(o1) OVER test)::BIGINT AS n1,
                if(n0 * n1 = 0, 0, count(*) OVER test - 1)::INT AS dof, if(dof = 1, 0.5, 0) AS yates,
                (o0 + o1) * n0 / (n0 + n1) AS e0, (o0 + o1) * n1 / (n0 + n1) AS e1
            FROM (
                SELECT {keys}, count(*) FILTER (disease = 0) AS o0, count(*) FILTER (disease = 1) AS o1
                FROM {source} GROUP BY {keys}, value
            ) WINDOW test AS (PARTITION BY {keys})
        ) GROUP BY {keys}, n0, n1, dof
    )"""


def _build_screening_query(
    quantitative_source: str, categorical_source: str, keys: str, n_tests: int
) -> str:
    return f"""
    SELECT {keys}, n0, n1, test, statistic, p, CASE WHEN p IS NOT NULL THEN least(1, {n_tests} * p) END AS p_bon,
        if(p_bon < 0.05, 'Yes', 'No') AS significant
    FROM (
        SELECT *, 'MW-U' AS test FROM ({build_rank_tests_query(quantitative_source, keys)})
        UNION ALL BY NAME
        SELECT *, 'chi2' AS test FROM ({build_contingency_tests_query(categorical_source, keys)})
    )"""


_QUANTITATIVE_OBSERVATIONS = f"(SELECT * FROM observations WHERE feature IN {QUANTITATIVE} AND value IS NOT NULL)"
_CATEGORICAL_OBSERVATIONS = (
    f"(SELECT * FROM observations WHERE feature IN {CATEGORICAL} AND value IS NOT NULL)"
)
_ROUNDED_COLUMNS = ", ".join(
    f"round_even({name} * 1e5, 0) / 1e5 AS {name}"
    for name in ("statistic", "p", "p_bon")
)

OBSERVATION_TESTS = _build_screening_query(
    _QUANTITATIVE_OBSERVATIONS,
    _CATEGORICAL_OBSERVATIONS,
    "feature",
    len(EXAM_LAYOUT.features),
)

OBSERVATION_REPORT = f"""
SELECT feature, description, test, {_ROUNDED_COLUMNS}, significant
FROM ({OBSERVATION_TESTS}) JOIN feature_notes USING (feature)
"""


def build_histograms_query(source: str, keys: str) -> str:
    return f"""
    WITH ranges AS (
        SELECT {keys}, count(*) AS size, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS lo, max(value) + margin AS hi
        FROM {source} GROUP BY {keys}
    ),
    filled AS (
        SELECT {keys}, least(19, floor((value - lo) * 20 / (hi - lo)))::INT AS bin, count(*) AS cases
        FROM {source} JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin, lo, hi, coalesce(cases, 0) AS n, n / (size * (hi - lo) / 20) AS density
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN filled USING ({keys}, bin)"""


OBSERVATION_HISTOGRAMS = f"SELECT * FROM ({build_histograms_query(_QUANTITATIVE_OBSERVATIONS, 'feature, disease')})"

OBSERVATION_SHARES = f"""
SELECT feature, level, disease, n, n / size AS share, in_both
FROM (
    SELECT feature, value AS level, min(disease) < max(disease) AS in_both, unnest([0, 1]) AS class,
        unnest([count(*) FILTER (disease = 0), count(*) FILTER (disease = 1)]) AS n
    FROM {_CATEGORICAL_OBSERVATIONS} GROUP BY feature, value
) JOIN (SELECT disease, count(*) AS size FROM cleaned GROUP BY disease) ON class = disease
"""

SCREENING_REPORT = f"WITH {CLEANED_EXAMS} {OBSERVATION_REPORT}"
FEATURE_HISTOGRAMS = f"WITH {CLEANED_EXAMS} SELECT * FROM ({build_histograms_query(_QUANTITATIVE_OBSERVATIONS, 'feature')})"
CLASS_HISTOGRAMS = f"WITH {CLEANED_EXAMS} {OBSERVATION_HISTOGRAMS}"
CLASS_SHARES = f"WITH {CLEANED_EXAMS} {OBSERVATION_SHARES}"
SITE_SCREENING = f"WITH {CLEANED_EXAMS} {_build_screening_query(_QUANTITATIVE_OBSERVATIONS, _CATEGORICAL_OBSERVATIONS, 'site_id, feature', len(EXAM_LAYOUT.features))}"


def _unpivot_order_lines(*columns: str) -> str:
    selects = (f"""SELECT '{name}' AS feature, disease, coalesce({name}, (
            SELECT {name} FROM lines WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS value FROM lines""" for name in columns)
    return f"({' UNION ALL '.join(selects)})"


_AMOUNT_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")

ORDER_LINE_SCREENING = f"""
WITH lines AS MATERIALIZED (
    SELECT (l_returnflag = 'R')::INT AS disease, l_linestatus, l_linenumber,
        {", ".join(f"{nan_to_null(name)} AS {name}" for name in _AMOUNT_COLUMNS)}
    FROM (SELECT DISTINCT * FROM lineitem) WHERE l_returnflag IS NOT NULL
)
SELECT feature, test, {_ROUNDED_COLUMNS}, significant
FROM ({_build_screening_query(_unpivot_order_lines(*_AMOUNT_COLUMNS), _unpivot_order_lines("l_linestatus", "l_linenumber"), "feature", 6)})
"""

# Categorical values from ``accepted`` for exams with a known outcome. Missing values are dropped, not imputed.
UNIMPUTED_CATEGORIES = f"""(
    SELECT feature, value, (num <> 0)::INT AS disease
    FROM accepted UNPIVOT (value FOR feature IN ({", ".join(EXAM_LAYOUT.roles.categorical)})) WHERE num IS NOT NULL
)"""

CROSSTABS_WITH_MARGINS = f"""
WITH {ACCEPTED_EXAMS}
SELECT feature, value AS level,
    count(*) FILTER (disease = 0) AS n_0, count(*) FILTER (disease = 1) AS n_1, count(*) AS n_all
FROM {UNIMPUTED_CATEGORIES} GROUP BY feature, ROLLUP (value)
"""

SINGLE_CLASS_LEVELS = f"""
WITH {CLEANED_EXAMS}
SELECT site_id, feature, value AS level, min(disease) AS only_in, count(*) AS n
FROM (SELECT * FROM {_CATEGORICAL_OBSERVATIONS} QUALIFY count(DISTINCT disease) OVER (PARTITION BY site_id) = 2)
GROUP BY site_id, feature, value HAVING min(disease) = max(disease)
"""

_RANKED_TESTS = f"""
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY study_id) AS m, row_number() OVER (PARTITION BY study_id ORDER BY p) AS i
    FROM (SELECT DISTINCT study_id, feature, CASE WHEN {nan_to_null("p")} BETWEEN 0 AND 1 THEN p END AS p FROM marker_tests)
)"""
_STEPWISE_WINDOWS = "WINDOW up AS (PARTITION BY study_id ORDER BY i), down AS (PARTITION BY study_id ORDER BY i DESC)"


def _cap_p_value(p_expr: str) -> str:
    return f"CASE WHEN p IS NOT NULL THEN least(1, {p_expr}) END"


def _sidak(k: str) -> str:
    """Build SQL for the Sidak correction. DuckDB has no log1p, so very small p-values use a truncated binomial series."""
    return f"if({k} * p < 1e-4, {k} * p * (1 - ({k} - 1) * p / 2 * (1 - ({k} - 2) * p / 3)), 1 - pow(1 - p, {k}))"


FAMILYWISE_CORRECTIONS = f"""
WITH {_RANKED_TESTS}
SELECT study_id, feature, m, p, {_cap_p_value("m * p")} AS p_bonferroni, {_sidak("m")} AS p_sidak,
    {_cap_p_value("max((m - i + 1) * p) OVER up")} AS p_holm,
    {_cap_p_value(f"max({_sidak('(m - i + 1)')}) OVER up")} AS p_holm_sidak,
    {_cap_p_value("min((m - i + 1) * p) OVER down")} AS p_hochberg
FROM ranked {_STEPWISE_WINDOWS}
"""

FALSE_DISCOVERY_CORRECTIONS = f"""
WITH {_RANKED_TESTS}
SELECT study_id, feature, m, p, {_cap_p_value("min(m * p / i) OVER down")} AS p_bh,
    {_cap_p_value("min(m * p / i) OVER down * sum(1 / i) OVER (PARTITION BY study_id)")} AS p_by,
    if(round(p_bh, 12) < 0.05, 'Yes', 'No') AS significant
FROM ranked {_STEPWISE_WINDOWS}
"""

CLOSED_TESTING_CORRECTIONS = f"""
WITH {_RANKED_TESTS},
largest AS (
    SELECT study_id, lowest.m - lowest.i + 1 AS k, k * min(coalesce(each.p, 1) / (each.i - lowest.i + 1)) AS simes
    FROM ranked AS lowest JOIN ranked AS each USING (study_id) WHERE each.i >= lowest.i GROUP BY study_id, k
)
SELECT study_id, feature, m, p, {_cap_p_value("max(least(k * p, simes))")} AS p_hommel,
    if(round(p_hommel, 12) < 0.05, 'Yes', 'No') AS significant
FROM ranked JOIN largest USING (study_id) GROUP BY study_id, feature, m, p
"""
