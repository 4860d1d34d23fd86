"""DuckDB SQL reference implementations of the evaluation queries."""

from sundown.plans.inputs_sql import FEEDBACK_CTE, PREDICTIONS_CTE, each
from sundown.sources.schemas import LOGGED_MODELS

_PAIRS_CTE = f"""{PREDICTIONS_CTE},
pairs AS (
    SELECT *, prediction - actual AS miss, abs(prediction - actual) / if(actual = 0, 1, actual) AS relative_miss
    FROM predictions WHERE prediction IS NOT NULL AND actual IS NOT NULL
)"""
_AVERAGED_CTE = f"""{PREDICTIONS_CTE},
averaged AS (
    SELECT row_id, run_ts, count(prediction)::INT AS models_used, avg(prediction) AS plain,
           avg(least(greatest(prediction, 0), 365)) FILTER (prediction IS NOT NULL) AS clipped
    FROM predictions GROUP BY ALL
)"""
_BUCKETS_CTE = """buckets(bucket, above, upto) AS (
    VALUES ('<7 days', -1, 7), ('7-14 days', 7, 14), ('14-30 days', 14, 30), ('30-60 days', 30, 60),
           ('60-90 days', 60, 90), ('90-180 days', 90, 180), ('180-365 days', 180, 365)
)"""
_R2 = "CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END"
_REGRESSION_METRICS = f"""count(*) AS n, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    {_R2} AS r2, CASE WHEN bool_and(actual <> 0) THEN 100 * avg(abs(relative_miss)) END AS mape"""

ENSEMBLE_COMPLETION_DATES = f"""
WITH {_AVERAGED_CTE}
SELECT row_id, cir_id, models_used, clipped AS predicted_duration,
       disco_date_ordering_strt::TIMESTAMP + to_milliseconds(round(clipped * 86400000)::BIGINT) AS estimated_completion
FROM logged JOIN averaged USING (row_id)
"""

VOTING_ENSEMBLE = f"""
WITH {_PAIRS_CTE},
scores AS (
    SELECT run_ts, model, greatest(coalesce(r2, 0), 0) AS score
    FROM (SELECT DISTINCT run_ts, model FROM predictions)
    LEFT JOIN (SELECT run_ts, model, {_R2} AS r2 FROM pairs GROUP BY ALL) USING (run_ts, model)
),
weights AS (
    SELECT *, coalesce(score / nullif(sum(score) OVER (PARTITION BY run_ts), 0), 0.2) AS weight FROM scores
)
SELECT row_id, run_ts, {each("max(weight) FILTER (model = '@') AS weight_@", LOGGED_MODELS)},
       sum(weight * prediction) / nullif(sum(weight) FILTER (prediction IS NOT NULL), 0) AS prediction_voting
FROM predictions JOIN weights USING (run_ts, model)
GROUP BY ALL
"""

PREDICTION_STATISTICS = f"""
WITH {PREDICTIONS_CTE}
SELECT run_ts, model, count(*) AS run_rows, count(prediction) AS n, avg(prediction) AS mean_days,
       median(prediction) AS median_days, min(prediction) AS min_days, max(prediction) AS max_days,
       stddev_samp(prediction) AS std_days, count(*) FILTER (prediction < 0) AS negatives
FROM predictions
GROUP BY ALL
"""

DURATION_BUCKET_DISTRIBUTION = f"""
WITH {_AVERAGED_CTE}, {_BUCKETS_CTE}
SELECT run_ts, bucket, count(*) FILTER (clipped > above AND clipped <= upto) AS n,
       100 * n / nullif(count(clipped), 0) AS percent
FROM averaged JOIN buckets ON true
GROUP BY run_ts, bucket
"""

DURATION_RANGE_REPORT = f"""
WITH {_AVERAGED_CTE}, ranges(lowest, highest) AS (VALUES (0, 30), (31, 60), (61, 90), (91, 180), (181, 365))
SELECT run_ts, concat(lowest, '-', highest) AS day_range, count(*) FILTER (plain BETWEEN lowest AND highest) AS n,
       count(*) FILTER (plain >= 0 AND ceil(plain) BETWEEN lowest AND highest) AS n_contiguous,
       100 * n / count(*) AS percent, 100 * n_contiguous / count(*) AS percent_contiguous
FROM averaged JOIN ranges ON true
GROUP BY run_ts, lowest, highest
"""

MODEL_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY round(r2, 9) DESC NULLS LAST, model)::INT AS place,
       place = 1 AS is_best
FROM (SELECT run_ts, model, {_REGRESSION_METRICS} FROM pairs GROUP BY ALL)
"""

REGRESSION_REPORT = f"""
WITH {_PAIRS_CTE}
SELECT model, {_REGRESSION_METRICS}, {each("avg(@) AS @_mean, stddev_samp(@) AS @_std", ("actual", "predicted", "residual"))},
       {each("quantile_cont(abs(miss), 0.@) AS p@", (10, 25, 50, 75, 90))}
FROM (SELECT *, prediction AS predicted, -miss AS residual FROM pairs)
GROUP BY ALL
"""

BUCKET_CONFUSION_MATRIX = f"""
WITH {FEEDBACK_CTE}, {_BUCKETS_CTE}
SELECT a.bucket AS actual_bucket, p.bucket AS predicted_bucket, count(row_id) AS n,
       count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY a.bucket), 0) AS share
FROM buckets a JOIN buckets p ON true
LEFT JOIN feedback ON disco_duration > a.above AND disco_duration <= a.upto
                  AND prediction >= 0 AND prediction > p.above AND prediction <= p.upto
GROUP BY a.bucket, p.bucket
"""

ERROR_HISTOGRAM = f"""
WITH {_PAIRS_CTE}
SELECT *, n / sum(n) OVER (PARTITION BY model) AS share
FROM (SELECT model, 5 * floor(miss / 5)::BIGINT AS bin_start, count(*) AS n FROM pairs GROUP BY ALL)
"""

RESIDUAL_PROFILE = f"""
WITH {_PAIRS_CTE}
SELECT model, 5 * floor(prediction / 5)::BIGINT AS bin_start, count(*) AS n, avg(prediction) AS predicted_mean,
       avg(actual) AS actual_mean, -avg(miss) AS residual_mean, stddev_samp(miss) AS residual_std
FROM pairs
GROUP BY ALL
"""

HIGH_ERROR_CASES = f"""
WITH {_PAIRS_CTE}
SELECT row_id, model, run_ts, cir_id, actual, prediction, miss AS "error", abs(miss) AS abs_error,
       100 * relative_miss AS pct_error
FROM pairs
WHERE relative_miss > 0.3
"""

ERROR_BIAS_SUMMARY = f"""
WITH {_PAIRS_CTE}
SELECT run_ts, model, count(*) AS n, avg(miss) AS bias, count(*) FILTER (miss > 0) AS over_predictions,
       count(*) FILTER (miss < 0) AS under_predictions, count(*) FILTER (relative_miss > 0.3) AS high_errors,
       100 * high_errors / n AS high_error_percent
FROM pairs
GROUP BY run_ts, model
"""
