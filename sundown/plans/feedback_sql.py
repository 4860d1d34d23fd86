"""DuckDB SQL for the error analysis queries."""

from sundown.plans.inputs_sql import (
    CIRCUITS_CTE,
    FEEDBACK_CTE,
    PREDICTION_LOG_CTE,
    correlation,
    each,
    union,
)
from sundown.sources.schemas import FEEDBACK_ROWS, LOGGED_MODELS

_FEATURES = [
    "prod_yr_mth",
    *(name for name in FEEDBACK_ROWS.columns_of("double") if name != "prediction"),
]
_FEATURE_ERROR_TEMPLATE = "SELECT row_id, '@' AS feature, @::DOUBLE AS x, abs(prediction - disco_duration) AS miss FROM feedback"

_ANALYSIS_STEPS_CTE = f"""
cells AS ({union(_FEATURE_ERROR_TEMPLATE, _FEATURES)}),
cases AS (SELECT * FROM cells WHERE x IS NOT NULL AND miss IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature)::INT AS place
    FROM (
        SELECT feature, count(*) AS n, {correlation("x", "miss")} AS r,
               quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS edges
        FROM cases GROUP BY ALL
    )
    WHERE r IS NOT NULL
    QUALIFY place <= 10
),
quartiles AS (
    SELECT feature, 'Q' || k AS quartile, edges[k] AS lower_edge, edges[k + 1] AS upper_edge
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM ranked WHERE place <= 3 AND list_unique(edges) = 5)
),
ranges AS (
    SELECT q.*, count(miss) AS n, avg(miss) AS mean_abs_error
    FROM quartiles q LEFT JOIN cases c ON q.feature = c.feature
                                      AND x <= upper_edge AND (x > lower_edge OR quartile = 'Q1')
    GROUP BY ALL
)"""
_ANALYSIS_CTE = f"{FEEDBACK_CTE}, {_ANALYSIS_STEPS_CTE}"

ERROR_FEATURE_CORRELATION = (
    f"WITH {_ANALYSIS_CTE} SELECT feature, place, n, r FROM ranked"
)

ERROR_BY_QUARTILE = f"WITH {_ANALYSIS_CTE} SELECT * FROM ranges"

TARGETED_FEATURES = f"""
WITH {_ANALYSIS_CTE},
targeted AS (SELECT row_id, feature, x, edges[1] AS lowest FROM cells JOIN ranked USING (feature) WHERE abs(r) > 0.1)
SELECT row_id, feature || '_squared' AS feature, pow(x, 2) AS value FROM targeted
UNION ALL SELECT row_id, feature || '_cubed', pow(x, 3) FROM targeted
UNION ALL SELECT row_id, 'log_' || feature, CASE WHEN x > -1 THEN ln(1 + x) END FROM targeted WHERE lowest > 0
UNION ALL
SELECT row_id, a.feature || '_x_' || b.feature, a.x * b.x
FROM targeted a JOIN targeted b USING (row_id) WHERE a.feature <> b.feature
UNION ALL
SELECT row_id, 'bias_correction_model', bias / 2
FROM (SELECT row_id, avg(prediction - disco_duration) OVER () AS bias FROM feedback) WHERE abs(bias) > 5
"""

_FINDINGS = """
SELECT 'summary' AS section, 'model' AS item, unnest(['n', 'bias', 'over', 'under', 'high_errors']) AS metric,
       unnest([
           count(miss), avg(miss), count(*) FILTER (miss > 0), count(*) FILTER (miss < 0),
           count(*) FILTER (abs(miss) / if(disco_duration = 0, 1, disco_duration) > 0.3)
       ]) AS value
FROM (SELECT *, prediction - disco_duration AS miss FROM feedback)
UNION ALL SELECT 'correlation', feature, 'r', r FROM ranked
UNION ALL SELECT 'range', feature, quartile, mean_abs_error FROM ranges
"""

FEEDBACK_REPORT = f"WITH {_ANALYSIS_CTE} {_FINDINGS}"

_MODEL_ERRORS_TEMPLATE = f"""
SELECT '@' AS model, * FROM (
    WITH feedback AS (
        SELECT row_id, prediction_@ AS prediction, actual AS disco_duration, {each("@", _FEATURES)}
        FROM logged LEFT JOIN circuits USING (cir_id, prod_yr_mth)
    ), {_ANALYSIS_STEPS_CTE}
    {_FINDINGS}
    UNION ALL SELECT 'summary', 'model', 'bias_correction', CASE WHEN abs(bias) > 5 THEN bias / 2 END
    FROM (SELECT avg(prediction - disco_duration) AS bias FROM feedback)
)"""

PER_MODEL_ERROR_ANALYSIS_JOB = f"WITH {PREDICTION_LOG_CTE}, {CIRCUITS_CTE} {union(_MODEL_ERRORS_TEMPLATE, LOGGED_MODELS)}"
