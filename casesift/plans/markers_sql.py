"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``markers``."""

from casesift.plans.inputs_sql import PANELS
from casesift.plans.screening_sql import build_histograms_query, build_rank_tests_query

MARKER_MOMENTS = f"""
WITH {PANELS} SELECT marker, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std FROM readings GROUP BY marker
"""

MARKER_HISTOGRAMS = (
    f"WITH {PANELS} SELECT * FROM ({build_histograms_query('readings', 'marker')})"
)

MARKER_RANK_TESTS = f"""
WITH {PANELS}
SELECT marker, n0, n1, statistic AS u, p
FROM ({build_rank_tests_query("(SELECT *, label AS disease FROM readings WHERE label IN (0, 1))", "marker")})
"""


def _build_correlations_query(source: str) -> str:
    return f"""
    SELECT a.marker AS marker_a, b.marker AS marker_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS corr
    FROM {source} AS a JOIN {source} AS b ON a.case_id = b.case_id AND a.marker < b.marker GROUP BY ALL"""


LINEAR_CORRELATIONS = f"WITH {PANELS} {_build_correlations_query('readings')}"

RANK_CORRELATIONS = f"""
WITH {PANELS},
ranks AS (
    SELECT case_id, marker, (rank() OVER rising + count(*) OVER rising) / 2 AS value
    FROM readings SEMI JOIN complete USING (case_id) WINDOW rising AS (PARTITION BY marker ORDER BY readings.value)
)
{_build_correlations_query("ranks")}
"""
