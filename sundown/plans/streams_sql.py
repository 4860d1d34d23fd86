"""DuckDB SQL for the results of the streaming queries once all input has been processed."""

from sundown.plans.extracts_sql import latest_orders_sql
from sundown.plans.imported_models_sql import CLIPPED_DAYS
from sundown.plans.inputs_sql import CIRCUITS_CTE, FEEDBACK_CTE, SNAPSHOTS_CTE

STREAM_LATEST_ORDERS = (
    f"WITH {SNAPSHOTS_CTE} {latest_orders_sql('length(disco_ord_num) > 0')}"
)

STREAM_MONTHLY_COUNTS = f"""
WITH {CIRCUITS_CTE}
SELECT prod_yr_mth, coalesce(nullif(rev_loc_div_code, ''), 'Unknown') AS division,
       count(*) AS circuits, avg(margin) AS mean_margin
FROM circuits
GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""
WITH {FEEDBACK_CTE}
SELECT prod_yr_mth, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (abs(miss) / if(disco_duration = 0, 1, disco_duration) > 0.3) AS high_errors
FROM (SELECT *, prediction - disco_duration AS miss FROM feedback)
WHERE prod_yr_mth IS NOT NULL AND miss IS NOT NULL
GROUP BY ALL
"""

STREAM_CIRCUIT_SCORING = f"""
WITH {CIRCUITS_CTE}
SELECT cir_id, prod_yr_mth, {CLIPPED_DAYS} AS predicted_duration
FROM circuits LEFT JOIN saved_models ON model = 'ridge'
GROUP BY cir_id, prod_yr_mth
"""
