"""The upload queries in DuckDB SQL."""

from sundown.plans.inputs_sql import each

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_COLUMNS = "cir_id prod_yr_mth nasp_nm cir_inst_date access_speed access_disc margin vendor disco_duration prediction"


def _parse_fields_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match(',' || {line}, '(?:,(?:{_CSV_FIELD_PATTERN}))+') THEN [
        CASE WHEN starts_with(field, ',"') THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
        FOR field IN regexp_extract_all(',' || {line}, ',(?:{_CSV_FIELD_PATTERN})')
    ] ELSE [] END"""


def _parse_number_sql(column: str) -> str:
    value = f"TRY_CAST({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


_FILES_CTE = rf"""
split AS (
    SELECT file_id, file_name, [
        line FOR line IN string_split_regex(regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM upload_files
),
headed AS (
    SELECT *, [name FOR name IN ['CIR_ID', 'DISCO_DURATION', 'PREDICTION'] IF NOT list_contains(names, name)] AS absent
    FROM (SELECT *, {_parse_fields_sql("lines[1]")} AS names FROM split)
),
files AS (
    SELECT *, CASE WHEN NOT ends_with(file_name, '.csv') THEN 'unsupported' WHEN len(lines) = 0 THEN 'empty'
                   WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM headed
),
good AS (
    SELECT * FROM (
        SELECT file_id, names, line_no::INT AS line_no, {_parse_fields_sql("line")} AS fields
        FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files WHERE status = 'ok')
    )
    WHERE line_no > 1 AND len(fields) = len(names)
)"""

UPLOAD_VALIDATION = f"""
WITH {_FILES_CTE}
SELECT file_id, status, CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing,
       CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS good_lines, len(lines) - 1 - good_lines AS bad_lines
FROM files LEFT JOIN (SELECT file_id, count(*) AS n FROM good GROUP BY ALL) USING (file_id)
"""

UPLOAD_INGEST = f"""
WITH {_FILES_CTE},
cells AS (
    SELECT file_id, line_no,
           {each("nullif(trim(fields[list_position(names, upper('@'))], ' '), '') AS @", _COLUMNS.split())}
    FROM good
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(prod_yr_mth, '[0-9]{{6}}') THEN prod_yr_mth::INT END AS prod_yr_mth,
    CASE WHEN regexp_full_match(cir_inst_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND cir_inst_date >= '0001'
         THEN TRY_CAST(cir_inst_date AS DATE) END AS cir_inst_date,
    coalesce({_parse_number_sql("access_disc")}, 0) AS access_disc,
    {_parse_number_sql("margin")} AS margin,
    {_parse_number_sql("disco_duration")} AS disco_duration,
    {_parse_number_sql("prediction")} AS prediction
)
FROM cells
"""
