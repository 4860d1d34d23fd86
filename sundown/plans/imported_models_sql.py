"""DuckDB SQL for the imported linear model queries."""

from sundown.plans.inputs_sql import CIRCUITS_CTE, SCORING_FILTER, each, union
from sundown.sources.schemas import CIRCUIT_MASTER

_NUMERIC_COLUMNS = ("margin", *CIRCUIT_MASTER.columns_of("double"))
_CATEGORICAL_COLUMNS = (
    "cir_tech_type",
    "cir_bill_type",
    "vrtcl_mrkt_name",
    "dom_intl_flag",
    "int_ext_flag",
)

_FEATURE_VALUE = f"""coalesce(CASE
    WHEN feature = 'INTERCEPT' OR {each("feature = upper('@_') || @", _CATEGORICAL_COLUMNS, " OR ")} THEN 1
    {each("WHEN feature = upper('@') THEN @", _NUMERIC_COLUMNS, " ")}
END, 0)"""
CLIPPED_DAYS = f"CASE WHEN count(weight) = count(*) THEN least(greatest(sum(weight * {_FEATURE_VALUE}), 0), 365) END"

SAVED_MODEL_SCORING = f"""
WITH {CIRCUITS_CTE}
SELECT *, avg(prediction) OVER (PARTITION BY cir_id, prod_yr_mth) AS predicted_duration
FROM (
    SELECT cir_id, prod_yr_mth, model, if(count(weight) = count(*), 'ok', 'failed') AS status,
           {CLIPPED_DAYS} AS prediction
    FROM circuits JOIN saved_models ON {SCORING_FILTER}
    GROUP BY cir_id, prod_yr_mth, model
)
"""

FEATURE_ALIGNMENT = f"""
WITH {CIRCUITS_CTE}
SELECT cir_id, prod_yr_mth, model, list({_FEATURE_VALUE}::FLOAT ORDER BY slot) AS features
FROM circuits JOIN saved_models ON {SCORING_FILTER}
GROUP BY cir_id, prod_yr_mth, model
"""

FEATURE_ALIGNMENT_AUDIT = f"""
WITH {CIRCUITS_CTE},
scored AS (SELECT * FROM circuits WHERE {SCORING_FILTER}),
names AS (
    {union("SELECT prod_yr_mth, upper('@') AS feature FROM scored", _NUMERIC_COLUMNS)}
    UNION ALL {union("SELECT prod_yr_mth, upper('@_') || @ FROM scored WHERE @ IS NOT NULL", _CATEGORICAL_COLUMNS)}
),
supplied AS (
    SELECT prod_yr_mth, unnest((SELECT list(DISTINCT model) FROM saved_models)) AS model, feature
    FROM (SELECT DISTINCT * FROM names)
),
expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT prod_yr_mth) FROM scored)) AS prod_yr_mth, model, feature
    FROM saved_models WHERE feature <> 'INTERCEPT'
)
SELECT *, 'kept' AS status FROM (FROM supplied INTERSECT FROM expected)
UNION ALL SELECT *, 'added' FROM (FROM expected EXCEPT FROM supplied)
UNION ALL SELECT *, 'excluded' FROM (FROM supplied EXCEPT FROM expected)
"""
