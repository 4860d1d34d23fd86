"""DuckDB SQL for the experiment result queries."""

from sundown.operators.importances import ESSENTIAL_COLUMNS
from sundown.plans.inputs_sql import each, union
from sundown.sources.schemas import FEEDBACK_ROWS

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_METRICS = ("mae", "mse", "rmse", "r2")

_RANKED_CTE = """ranked AS (
    SELECT experiment_id, stage, model, feature,
           row_number() OVER (PARTITION BY experiment_id, stage, model ORDER BY importance DESC, feature)::INT AS place,
           importance
    FROM (SELECT DISTINCT * FROM feature_importances WHERE isfinite(importance))
)"""

TOP_FEATURE_IMPORTANCES = f"WITH {_RANKED_CTE} SELECT * FROM ranked WHERE place <= 20"

IMPORTANCE_SHIFT = f"""
WITH {_RANKED_CTE},
shifts AS (
    SELECT experiment_id, feature, a.place - 1 AS old_rank, b.place - 1 AS new_rank, a.place - b.place AS rank_change,
           100 * (b.importance - a.importance) / nullif(a.importance, 0) AS change_pct
    FROM ranked a JOIN ranked b USING (experiment_id, model, feature)
    WHERE model = 'rf' AND a.stage = 'base' AND b.stage = 'enhanced' AND a.place <= 20 AND b.place <= 20
)
SELECT experiment_id, feature, row_number() OVER (
           PARTITION BY experiment_id ORDER BY round(abs(change_pct), 6) DESC NULLS LAST, feature
       )::INT AS place, old_rank, new_rank, rank_change, change_pct
FROM shifts
QUALIFY place <= 10
"""

IMPORTANCE_SOURCE_COLUMNS = f"""
WITH {_RANKED_CTE},
candidates AS (
    SELECT *, upper(unnest({FEEDBACK_ROWS.columns})) AS source_column
    FROM ranked WHERE stage = 'base' AND model = 'rf' AND place <= 30
)
SELECT experiment_id, source_column, source_column IN {ESSENTIAL_COLUMNS} AS essential,
       (count(*) FILTER (contains(feature, source_column)))::INT AS features,
       sum(if(contains(feature, source_column), importance, 0)) AS importance
FROM candidates
WHERE source_column NOT IN ('ROW_ID', 'PREDICTION', 'PROD_YR_MTH') AND NOT regexp_matches(source_column, 'DISC|DATE')
GROUP BY experiment_id, source_column
HAVING essential OR features > 0
"""

_LINES_CTE = r"""lines AS (
    SELECT file_id, experiment_id, file_name, string_split(parts[1], ',') AS header,
           unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS parts FROM result_files)
)"""
_METRIC_LINE = f"""(arg_min(split_part(line, ' ', 2), line_no)
    FILTER (regexp_full_match(line, upper('@') || ': {_NUMBER_PATTERN}')))::DOUBLE AS @"""

SUMMARY_METRICS_PARSE = f"""
WITH {_LINES_CTE},
marked AS (
    SELECT *, ends_with(line, ':')
              AND regexp_full_match(lead(line, 1, '') OVER (PARTITION BY file_id ORDER BY line_no), '-+') AS opens
    FROM lines WHERE ends_with(file_name, '.txt')
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id ORDER BY line_no)::INT AS section_no FROM marked),
sections AS (
    SELECT * FROM numbered WHERE section_no > 0
    QUALIFY NOT bool_or(line = '') OVER (PARTITION BY file_id, section_no ORDER BY line_no)
)
SELECT file_id, section_no, experiment_id, max(left(line, length(line) - 1)) FILTER (opens) AS model,
       {each(_METRIC_LINE, _METRICS)}
FROM sections
GROUP BY ALL
"""

MODEL_METRIC_COMPARISON = f"""
WITH parsed AS ({SUMMARY_METRICS_PARSE})
SELECT model, metric, count(*) AS n, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM ({union("SELECT model, '@' AS metric, @ AS x FROM parsed WHERE @ IS NOT NULL", _METRICS)})
GROUP BY ALL
"""

_MODELS_CTE = f"""{_LINES_CTE},
models AS (
    SELECT file_id, experiment_id, file_name, split_part(line, ',', 1) AS model, header[2:] AS names, [
        CASE WHEN regexp_full_match(cell, '{_NUMBER_PATTERN}') THEN cell::DOUBLE END FOR cell IN string_split(line, ',')[2:]
    ] AS numbers
    FROM lines
    WHERE file_name GLOB 'metrics_*.csv' AND line_no > 1 AND model <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, model)
)"""

LATEST_MODEL_LEADERBOARD = f"""
WITH {_MODELS_CTE},
newest AS (
    SELECT first(file_id ORDER BY file_name DESC, file_id DESC) AS file_id
    FROM result_files WHERE file_name GLOB 'metrics_*.csv' GROUP BY experiment_id
),
figures AS (
    SELECT experiment_id, model, file_name,
           {each("numbers[list_position(names, upper('@'))] AS @", ("r2", "mae", "rmse"))}
    FROM models JOIN newest USING (file_id)
)
SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY r2 DESC NULLS LAST, model)::INT AS place,
       place = 1 AS is_best
FROM figures
"""

RUN_ARTIFACT_CATALOG = f"""
WITH {_MODELS_CTE}
SELECT file_id, experiment_id, 'metric' AS kind, model, name, numbers[list_position(names, name)] AS number,
       NULL::VARCHAR AS setting
FROM (SELECT *, unnest(list_distinct(names)) AS name FROM models)
WHERE number IS NOT NULL
UNION ALL
SELECT file_id, experiment_id, 'config', '', split_part(line, ': ', 1) AS name, NULL,
       arg_max(substr(line, strpos(line, ': ') + 2), line_no)
FROM lines
WHERE file_name GLOB 'config_*.txt' AND contains(line, ': ')
GROUP BY file_id, experiment_id, name
"""

RESULTS_FOLDER_JOB = f"""
WITH {_MODELS_CTE},
written AS (
    SELECT experiment_id, file_name, max(file_id) AS file_id
    FROM result_files WHERE regexp_full_match(file_name, '[A-Za-z0-9][A-Za-z0-9_.-]*') GROUP BY ALL
),
newest AS (
    SELECT arg_max(file_id, file_name) AS file_id FROM written WHERE file_name GLOB 'metrics_*.csv'
    GROUP BY experiment_id
),
figures AS (
    SELECT file_id, model, 'summary' AS source, {each("@", _METRICS)} FROM ({SUMMARY_METRICS_PARSE})
    QUALIFY section_no = min(section_no) OVER (PARTITION BY file_id, model)
    UNION ALL
    SELECT file_id, model, 'metrics', {each("numbers[list_position(names, upper('@'))]", _METRICS)}
    FROM models JOIN newest USING (file_id)
)
SELECT experiment_id, file_name, model, source, r2, mae, mse, rmse,
       row_number() OVER (PARTITION BY file_id ORDER BY r2 DESC NULLS LAST, model)::INT AS place, place = 1 AS is_best
FROM figures JOIN written USING (file_id)
"""
