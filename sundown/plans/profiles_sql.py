"""The profiling queries in DuckDB SQL."""

from sundown.plans.inputs_sql import (
    CIRCUITS_CTE,
    COMPLETED_ORDER_FILTER,
    FEEDBACK_CTE,
    TRAINING_FILTER,
    correlation,
    union,
)
from sundown.plans.profiles import CIRCUIT_NUMERIC_COLUMNS
from sundown.sources.schemas import CIRCUIT_MASTER

_TEXT_COLUMNS = [
    name for name in CIRCUIT_MASTER.columns_of("string") if name != "cir_id"
]

MONTHLY_LABEL_PROFILE = f"""
WITH {FEEDBACK_CTE},
months AS (
    SELECT prod_yr_mth, count(*) AS n, count(*) - count(disco_duration) AS null_durations,
           min(disco_duration) AS min_duration, max(disco_duration) AS max_duration,
           avg(disco_duration) AS mean_duration, count(*) FILTER ({COMPLETED_ORDER_FILTER}) AS valid_rows,
           count(*) FILTER ({COMPLETED_ORDER_FILTER} AND disco_ord_num <> '') AS with_order
    FROM feedback GROUP BY ALL
)
SELECT *, valid_rows - with_order AS without_order,
       (SELECT min(valid_rows) FROM months WHERE {TRAINING_FILTER}) AS fewest_valid
FROM months
"""

CATEGORY_PROFILE = f"""
WITH {CIRCUITS_CTE},
counts AS ({union("SELECT '@' AS column_name, @ AS category, count(*) AS n FROM circuits GROUP BY @", _TEXT_COLUMNS)})
SELECT column_name, coalesce(max(n) FILTER (category IS NULL), 0) AS null_rows, count(category) AS distinct_values,
       coalesce(first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL), 'Unknown') AS top_value,
       coalesce(max(n) FILTER (category IS NOT NULL), 0) AS top_rows,
       if(count(category) > 10, 'target', 'one_hot') AS encoding
FROM (SELECT unnest({_TEXT_COLUMNS}) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""


def _correlations_cte(condition: str) -> str:
    pairs = " UNION ALL ".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, {correlation(a, b)} AS r
        FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for i, a in enumerate(CIRCUIT_NUMERIC_COLUMNS)
        for b in CIRCUIT_NUMERIC_COLUMNS[i + 1 :]
    )
    return f"""{CIRCUITS_CTE},
    numbers AS MATERIALIZED (SELECT {", ".join(CIRCUIT_NUMERIC_COLUMNS)} FROM circuits WHERE {condition}),
    pairs AS ({pairs})"""


FEATURE_CORRELATION_MATRIX = f"WITH {_correlations_cte('true')} SELECT * FROM pairs"

CORRELATED_FEATURE_REMOVAL = f"""
WITH {_correlations_cte(TRAINING_FILTER)}
SELECT feature, max(abs(r)) AS max_abs_r, coalesce(max(abs(r)) > 0.95, false) AS dropped
FROM (SELECT unnest({list(CIRCUIT_NUMERIC_COLUMNS)}) AS feature) LEFT JOIN pairs ON feature = feature_b
GROUP BY feature
"""
