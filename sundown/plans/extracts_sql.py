"""DuckDB SQL for the extract queries."""

from sundown.plans.inputs_sql import (
    CIRCUITS_CTE,
    FEEDBACK_CTE,
    VALID_DURATION_FILTER,
    SCORING_FILTER,
    SNAPSHOTS_CTE,
    TRAINING_FILTER,
)
from sundown.sources.schemas import CIRCUIT_ATTRIBUTES

_CIRCUIT_COLUMNS = f"cir_id, prod_yr_mth, {', '.join(CIRCUIT_ATTRIBUTES)}, margin"
_ORDER_COLUMNS = "mig_status, disco_ord_num, disco_date_ordering_strt"
_DIVISION_FILTER = "rev_loc_div_code IN ('LRG', 'PUB', 'WHL', 'SAM')"


def latest_orders_sql(condition: str) -> str:
    return f"""
    SELECT disco_ord_num, cir_id, report_date, mig_status, disco_date_ordering_strt, disco_date_bcom,
           (disco_date_bcom - disco_date_ordering_strt)::INT AS disco_duration
    FROM snapshots
    WHERE {condition}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY disco_ord_num
        ORDER BY report_date DESC, disco_date_bcom DESC NULLS LAST, disco_date_ordering_strt DESC NULLS LAST,
                 cir_id DESC NULLS LAST, mig_status DESC NULLS LAST
    )"""


_LATEST_CTE = f"{SNAPSHOTS_CTE}, latest AS ({latest_orders_sql('report_date < (SELECT max(report_date) FROM snapshots)')})"

LATEST_ORDER_SNAPSHOT = f"WITH {_LATEST_CTE} SELECT * FROM latest"

TRAINING_EXTRACT = f"""
WITH {CIRCUITS_CTE}, {_LATEST_CTE}
SELECT {_CIRCUIT_COLUMNS}, {_ORDER_COLUMNS}, disco_date_bcom, disco_duration
FROM circuits JOIN latest USING (cir_id)
WHERE {TRAINING_FILTER} AND {_DIVISION_FILTER} AND disco_ord_num <> '' AND disco_duration >= 0
"""

CLOSED_MONTH_EXTRACT = f"""
WITH {CIRCUITS_CTE}, {_LATEST_CTE}
SELECT {_CIRCUIT_COLUMNS}, {_ORDER_COLUMNS}, disco_date_bcom, disco_duration
FROM circuits JOIN latest USING (cir_id)
WHERE prod_yr_mth = 202501 AND {_DIVISION_FILTER} AND disco_ord_num <> '' AND {VALID_DURATION_FILTER}
"""

OPEN_ORDERS_EXTRACT = f"""
WITH {CIRCUITS_CTE}, {_LATEST_CTE}
SELECT {_CIRCUIT_COLUMNS}, {_ORDER_COLUMNS}
FROM circuits JOIN latest USING (cir_id)
WHERE {SCORING_FILTER} AND {_DIVISION_FILTER}
  AND disco_ord_num <> '' AND disco_date_ordering_strt IS NOT NULL AND disco_date_bcom IS NULL
"""

SCORING_EXTRACT = f"""
WITH {CIRCUITS_CTE}, {_LATEST_CTE}
SELECT DISTINCT {_CIRCUIT_COLUMNS}, mig_status
FROM circuits LEFT JOIN latest USING (cir_id)
WHERE {SCORING_FILTER} AND {_DIVISION_FILTER} AND mig_status = 'MIGRATION HAS NOT STARTED'
"""

VENDOR_CIRCUITS_EXTRACT = f"""
WITH {CIRCUITS_CTE}
SELECT {_CIRCUIT_COLUMNS}
FROM circuits
WHERE prod_yr_mth = 202501 AND vendor LIKE '%FRN%'
  AND cir_id IN (SELECT cir_id FROM order_snapshots WHERE disco_ord_num IS NULL)
"""

TRAINING_SET_APPEND = f"""
WITH {FEEDBACK_CTE}
SELECT 'warehouse' AS origin, NULL::BIGINT AS row_id, * FROM ({TRAINING_EXTRACT})
UNION ALL BY NAME
SELECT 'feedback' AS origin, * FROM feedback WHERE prod_yr_mth = 202501
"""

WAREHOUSE_LANDING = f"""
WITH {CIRCUITS_CTE}, delivered AS (SELECT prod_yr_mth, count(*) AS rows_read FROM circuit_master GROUP BY ALL)
SELECT prod_yr_mth, rows_read, count(*) AS rows_written, count(DISTINCT nasp_id) AS customers,
       sum(total_rev) AS total_rev
FROM circuits JOIN delivered USING (prod_yr_mth)
GROUP BY ALL
"""

STAGED_PERIOD_TABLE = f"""
WITH {CIRCUITS_CTE}
SELECT prod_yr_mth, rev_loc_div_code AS division, count(*) AS circuits, count(margin) AS priced_circuits,
       avg(margin) AS mean_margin
FROM circuits
WHERE {TRAINING_FILTER} AND {_DIVISION_FILTER}
GROUP BY ALL
"""

LATE_ACTUALS_MERGE = f"""
WITH {_LATEST_CTE},
closed AS (
    SELECT cir_id, disco_duration FROM latest
    WHERE disco_ord_num <> '' AND {VALID_DURATION_FILTER}
    QUALIFY 1 = row_number() OVER (PARTITION BY cir_id ORDER BY disco_date_bcom DESC, disco_ord_num DESC)
)
SELECT row_id, run_ts, cir_id, coalesce(l.actual, disco_duration) AS actual,
       CASE WHEN l.actual IS NOT NULL THEN 'logged' WHEN disco_duration IS NULL THEN 'open' ELSE 'merged' END AS origin
FROM prediction_log l LEFT JOIN closed USING (cir_id)
"""
