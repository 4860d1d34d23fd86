"""DuckDB SQL for the feature queries."""

from sundown.domain import DISCOUNT_COLUMNS, SPEED_COLUMNS
from sundown.plans.inputs_sql import (
    CIRCUITS_CTE,
    TRAINING_FILTER,
    each,
    count_edges_below,
    percentiles,
    sorted_values,
    union,
)

_KEY = "cir_id, prod_yr_mth"
_KBPS = r"""coalesce(TRY(floor(
    regexp_extract(@, '[0-9]+(\.[0-9]{1,6})?|\.[0-9]{1,6}')::DECIMAL(26, 6)
    * CASE WHEN @ ILIKE '%kbps%' THEN 1 WHEN @ ILIKE '%gbps%' THEN 1000000 ELSE 1000 END
)::BIGINT), 0)"""
_PARSED_CTE = f"""{CIRCUITS_CTE},
parsed AS (
    SELECT * REPLACE ({each(_KBPS + " AS @", SPEED_COLUMNS)}), {each("coalesce(@, 0)", DISCOUNT_COLUMNS, " + ")} AS total_disc
    FROM circuits
)"""
_MAX_SPEED = f"greatest({', '.join(SPEED_COLUMNS)})"

SPEED_FEATURES = f"""
WITH {_PARSED_CTE}
SELECT {_KEY}, {", ".join(SPEED_COLUMNS)},
       port_speed / if(access_speed = 0, 1, access_speed) AS speed_ratio,
       list_stddev_samp(speeds) / if(list_avg(speeds) = 0, 1, list_avg(speeds)) AS speed_variation,
       {_MAX_SPEED} AS max_speed,
       CASE WHEN max_speed > 1000000 THEN 'Ultra' WHEN max_speed > 100000 THEN 'High'
            WHEN max_speed > 10000 THEN 'Medium' WHEN max_speed > 0 THEN 'Low' END AS speed_tier
FROM (SELECT *, [{each("@::DOUBLE", SPEED_COLUMNS)}] AS speeds FROM parsed)
"""

SPEED_QUINTILE_TIERS = f"""
WITH {_PARSED_CTE},
speeds AS ({union(f"SELECT {_KEY}, '@' AS speed_column, @ AS kbps FROM parsed", SPEED_COLUMNS)}),
learned AS (
    SELECT speed_column, list_distinct({percentiles("v", (20, 40, 60, 80))}) AS edges
    FROM (SELECT speed_column, {sorted_values("kbps")} AS v FROM speeds WHERE {TRAINING_FILTER} GROUP BY ALL)
    WHERE v[1] < v[-1]
)
SELECT {_KEY}, speed_column, kbps,
       CASE WHEN len(edges) > 1 THEN ['Very Low', 'Low', 'Medium', 'High', 'Very High'][below + 1] END AS tier,
       CASE WHEN len(edges) = 1 THEN below::INT END AS is_high
FROM (SELECT *, {count_edges_below("edges", "kbps")} AS below FROM speeds JOIN learned USING (speed_column))
"""

SPEED_TEXT_AUDIT = f"""
WITH {CIRCUITS_CTE}
SELECT *, {each(_KBPS, ["text"])} AS kbps,
       coalesce(TRY(trunc(regexp_replace(text, '[^0-9.]', '', 'g')::DOUBLE * 1000)::BIGINT), 0) AS unitless_kbps,
       kbps <> unitless_kbps AS differs
FROM ({union("SELECT '@' AS speed_column, @ AS text, count(*) AS n FROM circuits GROUP BY @", SPEED_COLUMNS)})
"""

VENDOR_COUNTS = rf"""
WITH {CIRCUITS_CTE}
SELECT {_KEY}, list_unique([
    CASE WHEN regexp_matches(name, 'QWT|CTL|LV3') THEN 'LUM' ELSE regexp_replace(name, '^[\s\v]+|[\s\v]+$', '', 'g') END
    FOR name IN regexp_extract_all(coalesce(vendor, ''), '[^,]+(?:,[\s\v]*LLC)?')
])::INT AS vendor_count
FROM circuits
"""

CALENDAR_FEATURES = f"""
WITH {CIRCUITS_CTE}
SELECT {_KEY}, prod_yr_mth // 100 AS year, m AS month, (m % 3 = 0)::INT AS is_quarter_end,
       (m = 12)::INT AS is_year_end, sin(2 * pi() * m / 12) AS month_sin, cos(2 * pi() * m / 12) AS month_cos,
       (DATE '2025-03-31' - cir_inst_date)::INT AS circuit_age_days, month(cir_inst_date)::INT AS inst_month,
       quarter(cir_inst_date)::INT AS inst_quarter, (isodow(cir_inst_date) - 1)::INT AS inst_day_of_week,
       sin(2 * pi() * inst_quarter / 4) AS quarter_sin, cos(2 * pi() * inst_quarter / 4) AS quarter_cos
FROM (SELECT *, prod_yr_mth % 100 AS m FROM circuits)
"""

ENDPOINT_DISTANCE_BUCKETS = f"""
WITH {CIRCUITS_CTE},
distances AS (
    SELECT {_KEY}, 2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 WHEN h < 0 THEN 0 ELSE h END)) AS km
    FROM (
        SELECT *, pow(sin(radians(second_lat - first_lat) / 2), 2) + cos(radians(first_lat))
                  * cos(radians(second_lat)) * pow(sin(radians(second_lgntd - first_lgntd) / 2), 2) AS h
        FROM circuits
    )
),
filled AS (SELECT *, coalesce(km, (SELECT median(km) FROM distances WHERE {TRAINING_FILTER})) AS known FROM distances),
learned AS (
    SELECT if(list_unique(span) = 6, span[2:5], [v[1] + (v[-1] - v[1]) * k / 5 FOR k IN [1, 2, 3, 4]]) AS edges
    FROM (
        SELECT v, {percentiles("v", (0, 20, 40, 60, 80, 100))} AS span
        FROM (SELECT {sorted_values("known")} AS v FROM filled WHERE {TRAINING_FILTER})
    )
)
SELECT {_KEY}, km AS endpoint_distance_km,
       CASE WHEN edges[1] IS NOT NULL
            THEN ['Very_Close', 'Close', 'Medium', 'Far', 'Very_Far'][{count_edges_below("edges", "known")} + 1]
       END AS distance_bucket
FROM (SELECT *, (SELECT edges FROM learned) AS edges FROM filled)
"""

DISCOUNT_FEATURES = f"""
WITH {_PARSED_CTE}
SELECT {_KEY}, total_disc, {" + ".join(DISCOUNT_COLUMNS)} AS total_disc_strict, (total_disc > 0)::INT AS has_multiple_disc,
       {each("if(@ > 0, 1, 0)", DISCOUNT_COLUMNS, " + ")} AS disconnect_complexity,
       {each("100 * @_disc / if(@_speed = 0, 1, @_speed) AS @_disc_rate", ("access", "port"))},
       total_disc_strict * access_speed AS speed_disc_interaction
FROM parsed
"""

_SQUARE_AND_LOG = "pow(@, 2) AS @_squared, ln(1 + if(@ < 0, 0, @)::DOUBLE) AS log_@"

MARGIN_INTERACTIONS = f"""
WITH {_PARSED_CTE}
SELECT {_KEY}, margin, margin * ln(1 + {_MAX_SPEED}::DOUBLE) AS margin_speed_interaction,
       margin / if(total_disc = 0, 1, total_disc) AS margin_disconnect_ratio,
       {each(_SQUARE_AND_LOG, ("margin", "access_speed", "port_speed", "total_disc"))}
FROM parsed
"""

CATEGORY_COMBINATIONS = f"""
WITH {CIRCUITS_CTE}
SELECT {_KEY}, string_split(sr_crctp, 'x')[-1] AS sr_crctp, string_split(rptg_crctp, 'x')[-1] AS rptg_crctp,
       cir_tech_type || '_' || first_onnet AS tech_onnet_combo,
       cir_tech_type || '_' || cir_bill_type AS tech_bill_combo,
       vrtcl_mrkt_name || '_' || sales_tier AS market_tier_combo
FROM circuits
"""

MISSING_INDICATORS = f"""
WITH {CIRCUITS_CTE}
SELECT {_KEY},
       {each("(@ IS NULL)::INT AS @_is_missing", ("margin", "access_speed", "port_speed", "cir_tech_type", "vendor"))}
FROM circuits
"""

CUSTOMER_MARGIN_FEATURES = f"""
WITH {CIRCUITS_CTE}
SELECT {_KEY}, nasp_id,
       CASE WHEN nasp_id IS NOT NULL THEN count(*) OVER customer END AS customer_circuit_count,
       CASE WHEN nasp_id IS NOT NULL THEN avg(margin) OVER customer END AS customer_avg_margin,
       margin - customer_avg_margin AS margin_vs_customer_avg
FROM circuits
WINDOW customer AS (PARTITION BY nasp_id)
"""

ENGINEERED_FEATURE_TABLE = f"""
SELECT * FROM ({SPEED_FEATURES})
JOIN ({VENDOR_COUNTS}) USING ({_KEY})
JOIN ({CALENDAR_FEATURES}) USING ({_KEY})
JOIN ({ENDPOINT_DISTANCE_BUCKETS}) USING ({_KEY})
JOIN ({DISCOUNT_FEATURES}) USING ({_KEY})
JOIN ({MARGIN_INTERACTIONS}) USING ({_KEY})
JOIN ({CATEGORY_COMBINATIONS}) USING ({_KEY})
JOIN ({MISSING_INDICATORS}) USING ({_KEY})
JOIN ({CUSTOMER_MARGIN_FEATURES}) USING ({_KEY})
"""
