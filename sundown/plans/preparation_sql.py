"""The preparation queries in DuckDB SQL. Sampling queries cover everything except the random row selection."""

from sundown.domain import MEASURE_COLUMNS
from sundown.plans.inputs_sql import (
    CIRCUITS_CTE,
    COMPLETED_ORDER_FILTER,
    FEEDBACK_CTE,
    VALID_DURATION_FILTER,
    TRAINING_FILTER,
    each,
    count_edges_below,
    percentiles,
    sorted_values,
    union,
)
from sundown.plans.preparation import (
    IMPUTED_CATEGORY_COLUMNS,
    ONE_HOT_COLUMNS,
    TARGET_ENCODING_CANDIDATES,
)

_KEY = "cir_id, prod_yr_mth"
_TRAINING_CIRCUITS_CTE = (
    f"{CIRCUITS_CTE}, training AS (SELECT * FROM circuits WHERE {TRAINING_FILTER})"
)
_MODE = "(SELECT t.@ FROM training t WHERE t.@ IS NOT NULL GROUP BY t.@ ORDER BY count(*) DESC, t.@ LIMIT 1)"
_IMPUTED_CATEGORY = f"coalesce(@, {_MODE}, 'Unknown')"
_IQR = "(quantile_cont(@, 0.75) - quantile_cont(@, 0.25))"
_FENCES = (
    f"quantile_cont(@, 0.25) - 1.5 * {_IQR}",
    f"quantile_cont(@, 0.75) + 1.5 * {_IQR}",
)
_INNER_EDGES = f"[edge FOR edge IN list_distinct({percentiles('v', (20, 40, 60, 80))}) IF edge > v[1]]"

MONTHLY_SAMPLE_QUOTAS = f"""
WITH {FEEDBACK_CTE},
usable AS (SELECT *, coalesce(disco_ord_num, '') <> '' AS ordered FROM feedback WHERE {TRAINING_FILTER} AND {COMPLETED_ORDER_FILTER}),
learned AS (
    SELECT prod_yr_mth, {_INNER_EDGES} AS edges
    FROM (SELECT prod_yr_mth, {sorted_values("disco_duration")} AS v FROM usable WHERE ordered GROUP BY ALL)
),
strata AS (
    SELECT *, if(ordered, 1 + {count_edges_below("edges", "disco_duration")}, 0)::INT AS stratum,
           count(*) OVER (PARTITION BY prod_yr_mth, ordered) AS n
    FROM usable LEFT JOIN learned USING (prod_yr_mth)
)
SELECT row_id, prod_yr_mth, stratum,
       greatest(1, least(2000, n) * count(*) OVER (PARTITION BY prod_yr_mth, stratum) // n)::INT AS quota
FROM strata
"""

DURATION_STRATA = f"""
SELECT row_id, disco_duration, (1 + {count_edges_below("edges", "disco_duration")})::INT AS stratum
FROM (
    SELECT *, (SELECT {_INNER_EDGES} FROM (SELECT {sorted_values("disco_duration")} AS v FROM feedback_rows)) AS edges
    FROM feedback_rows WHERE disco_duration IS NOT NULL
)
"""

MEDIAN_MODE_IMPUTATION = f"""
WITH {_TRAINING_CIRCUITS_CTE}
SELECT {_KEY}, {each("coalesce(@, (SELECT median(t.@) FROM training t)) AS @", MEASURE_COLUMNS)},
       {each(_IMPUTED_CATEGORY + " AS @", IMPUTED_CATEGORY_COLUMNS)}
FROM circuits
"""

TARGET_ENCODING = f"""
WITH {FEEDBACK_CTE},
training AS (SELECT * FROM feedback WHERE {TRAINING_FILTER} AND {VALID_DURATION_FILTER}),
cells AS ({union(f"SELECT row_id, '@' AS column_name, {_IMPUTED_CATEGORY} AS category FROM feedback", TARGET_ENCODING_CANDIDATES)}),
learned AS (
    SELECT column_name, category, 1 / (1 + exp((20 - count(*)) / 10)) AS w, avg(disco_duration) AS mean
    FROM cells JOIN training USING (row_id)
    GROUP BY ALL
)
SELECT row_id, column_name, category,
       coalesce(w * mean, 0) + (1 - coalesce(w, 0)) * (SELECT avg(disco_duration) FROM training) AS encoded
FROM cells LEFT JOIN learned USING (column_name, category)
WHERE column_name IN (SELECT column_name FROM learned GROUP BY ALL HAVING count(*) > 10)
"""

ONE_HOT_ENCODING = f"""
WITH {_TRAINING_CIRCUITS_CTE},
cells AS ({union(f"SELECT {_KEY}, '@' AS name, {_IMPUTED_CATEGORY} AS category FROM circuits", ONE_HOT_COLUMNS)}),
vocabulary AS (
    SELECT *, upper(name) || '_' || category AS label
    FROM (SELECT DISTINCT name, category FROM cells WHERE {TRAINING_FILTER})
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY category) > 1
)
SELECT {_KEY}, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(label ORDER BY list_position({list(ONE_HOT_COLUMNS)}, name)) FILTER (label IS NOT NULL), []) AS active
FROM cells LEFT JOIN vocabulary USING (name, category)
GROUP BY {_KEY}
"""

_ROBUST_SCALE = f"(SELECT if({_IQR} = 0, 1, {_IQR}) FROM training)"

ROBUST_SCALING = f"""
WITH {_TRAINING_CIRCUITS_CTE}
SELECT {_KEY}, {each(f"(@ - (SELECT median(@) FROM training)) / {_ROBUST_SCALE} AS @", MEASURE_COLUMNS)}
FROM circuits
"""

_STANDARD_SCALE = "(SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM training)"

STANDARD_SCALING = f"""
WITH {FEEDBACK_CTE}, training AS (SELECT * FROM feedback WHERE {TRAINING_FILTER})
SELECT row_id, {each(f"(@ - (SELECT avg(@) FROM training)) / {_STANDARD_SCALE} AS @", MEASURE_COLUMNS)}, disco_duration
FROM feedback
"""

KNN_IMPUTATION = f"""
WITH {FEEDBACK_CTE},
training AS (SELECT * FROM feedback),
scaled AS (SELECT *, {each(f"@ / {_ROBUST_SCALE} AS s_@", MEASURE_COLUMNS)} FROM feedback),
cells AS ({union(f"SELECT row_id, {each('s_@', MEASURE_COLUMNS)}, '@' AS feature, @ AS amount FROM scaled", MEASURE_COLUMNS)}),
candidates AS (
    SELECT a.row_id, feature, b.row_id AS donor, b.amount, round(sqrt(
        ({each("coalesce((a.s_@ - b.s_@) * (a.s_@ - b.s_@), 0)", MEASURE_COLUMNS, " + ")})
        / nullif({each("(a.s_@ - b.s_@ IS NOT NULL)::INT", MEASURE_COLUMNS, " + ")}, 0)
    ), 9) AS distance
    FROM cells a JOIN cells b USING (feature)
    WHERE a.amount IS NULL AND b.amount IS NOT NULL
),
nearest AS (
    SELECT row_id, feature, list_avg(min_by(amount, (distance, donor), 5)) AS mean
    FROM candidates WHERE distance IS NOT NULL GROUP BY ALL
)
SELECT row_id, feature, coalesce(mean, overall) AS imputed
FROM (SELECT *, avg(amount) OVER (PARTITION BY feature) AS overall FROM cells)
LEFT JOIN nearest USING (row_id, feature)
WHERE amount IS NULL
"""


def _within_fences(source: str) -> str:
    return f"@ BETWEEN (SELECT {_FENCES[0]} FROM {source}) AND (SELECT {_FENCES[1]} FROM {source})"


_OUTLIER_FILTERS_CTE = ", ".join(
    each(
        f"left_{step + 1} AS MATERIALIZED (SELECT * FROM left_{step} WHERE {_within_fences(f'left_{step}')})",
        [name],
    )
    for step, name in enumerate(MEASURE_COLUMNS)
)

IQR_OUTLIER_REMOVAL = f"""
WITH {CIRCUITS_CTE}, left_0 AS MATERIALIZED (SELECT {_KEY}, {", ".join(MEASURE_COLUMNS)} FROM circuits), {_OUTLIER_FILTERS_CTE}
SELECT * FROM left_{len(MEASURE_COLUMNS)}
"""

_OUTLIER_COLUMN_NAME = f"CASE WHEN NOT {_within_fences('training')} THEN '@' END"

IQR_OUTLIER_FLAGS = f"""
WITH {_TRAINING_CIRCUITS_CTE}
SELECT {_KEY}, [name FOR name IN names IF name IS NOT NULL] AS outlying, list_count(names) > 0 AS is_outlier
FROM (SELECT {_KEY}, [{each(_OUTLIER_COLUMN_NAME, MEASURE_COLUMNS)}] AS names FROM circuits)
"""
