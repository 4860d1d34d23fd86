"""Validate uploaded feedback files and parse their lines into typed rows.

Each file has its own header, and malformed lines must be distinguished from lines with invalid values. Spark's CSV
reader supports neither, so lines are parsed with regular expressions that run in linear time on any input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.functions import text

SUFFIX = ".csv"
LINES_PER_CHUNK = 1000
REQUIRED_COLUMNS = ("CIR_ID", "DISCO_DURATION", "PREDICTION")

BOM_PATTERN = r"\A\x{FEFF}"
HEADER_LINE_PATTERN = rf"{BOM_PATTERN}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

COLUMN_PARSERS = {
    "cir_id": None,
    "prod_yr_mth": text.to_month,
    "nasp_nm": None,
    "cir_inst_date": text.to_date,
    "access_speed": None,
    "access_disc": lambda value: F.zeroifnull(text.to_number(value)),
    "margin": text.to_number,
    "vendor": None,
    "disco_duration": text.to_number,
    "prediction": text.to_number,
}


def _parse_line(line: Column) -> Column:
    """Return a struct of the raw ``line`` and its extracted ``fields``, with quotes preserved."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({CSV_FIELD_PATTERN})"), 1
    )
    return F.struct(line.alias("line"), fields.alias("fields"))


def _is_well_formed(parsed: Column) -> Column:
    """Check that joining the fields reproduces the line. Misplaced quotes match no field, so they fail this check."""
    return F.array_join(parsed["fields"], ",") == parsed["line"]


def _is_valid_line(parsed: Column, expected_field_count: Column) -> Column:
    return (F.size(parsed["fields"]) == expected_field_count) & _is_well_formed(parsed)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _extract_data_lines() -> Column:
    lines = F.array_remove(text.lines(F.regexp_replace("content", BOM_PATTERN, "")), "")
    return F.filter(lines, lambda _, index: index > 0)


def _inspect_headers(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``missing`` required columns and validation ``status``."""
    first_line = F.regexp_extract("content", HEADER_LINE_PATTERN, 1)
    status = (
        F.when(~F.col("file_name").endswith(SUFFIX), "unsupported")
        .when(F.isnull("content") | (first_line == ""), "empty")
        .when(F.col("missing") != "", "missing_columns")
        .otherwise("ok")
    )
    header = _parse_line(first_line)
    column_names = F.when(
        _is_well_formed(header), F.transform(header["fields"], _unquote)
    ).otherwise(F.array())
    return (
        uploads_df.withColumn("header", column_names)
        .withColumn(
            "missing",
            F.array_join(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header"), ","),
        )
        .withColumn("status", status)
    )


def validate(uploads_df: DataFrame) -> DataFrame:
    """Return each file's validation status, with valid and invalid line counts for loadable files."""
    count_exprs = F.expr("count_if(fits) AS good"), F.expr("count_if(NOT fits) AS bad")
    counts_df = parse_lines(uploads_df).groupBy("file_id").agg(*count_exprs)
    return (
        _inspect_headers(uploads_df)
        .join(counts_df, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_name",
            "status",
            "IF(status = 'missing_columns', missing, NULL) AS missing",
            *(
                f"IF(status = 'ok', coalesce({kind}, 0), NULL) AS {kind}_lines"
                for kind in ("good", "bad")
            ),
        )
    )


def parse_lines(uploads_df: DataFrame) -> DataFrame:
    """Return one row per data line of each loadable file, with the header indices of the columns to extract.

    Raw lines are repartitioned before parsing, so a very large file is spread across many tasks.
    """
    column_indices = F.array(
        *(
            F.array_position("header", name.upper()).cast("int") - 1
            for name in COLUMN_PARSERS
        )
    )
    num_partitions = int(
        uploads_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _inspect_headers(uploads_df)
        .where(F.col("status") == "ok")
        .select(
            "file_id",
            F.size("header").alias("width"),
            column_indices.alias("slots"),
            "content",
        )
        .select(
            "file_id",
            "width",
            "slots",
            F.posexplode(_extract_data_lines()).alias("position", "line"),
        )
        .repartition(
            num_partitions, "file_id", F.floor(F.col("position") / LINES_PER_CHUNK)
        )
        .withColumns(
            {"line_no": F.col("position") + 2, "parsed": _parse_line(F.col("line"))}
        )
        .select(
            "file_id",
            "line_no",
            "slots",
            "parsed",
            _is_valid_line(F.col("parsed"), F.col("width")).alias("fits"),
        )
    )


def to_typed_rows(lines_df: DataFrame) -> DataFrame:
    """Convert valid lines from ``parse_lines`` to typed rows. Empty, missing and unparseable values become null."""
    cells = F.transform(
        "slots",
        lambda index: F.nullif(
            F.trim(_unquote(F.get("parsed.fields", index))), F.lit("")
        ),
    )
    valid_df = lines_df.where("fits").withColumn("cells", cells)
    columns = []
    for index, (name, parser) in enumerate(COLUMN_PARSERS.items()):
        cell = F.col("cells")[index]
        columns.append((parser(cell) if parser else cell).alias(name))
    return valid_df.select("file_id", "line_no", *columns)


def get_rejected_files(uploads_df: DataFrame) -> DataFrame:
    reason = F.concat_ws(
        ": ", "status", F.when(F.col("status") == "missing_columns", F.col("missing"))
    )
    return (
        _inspect_headers(uploads_df)
        .where(F.col("status") != "ok")
        .select("file_id", "file_name", reason.alias("reason"))
    )


def get_quarantined_records(uploads_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and malformed raw lines that ``to_typed_rows`` excludes, each with a reason."""
    reason = F.when(_is_well_formed(F.col("parsed")), "wrong_field_count").otherwise(
        "malformed_quotes"
    )
    invalid_df = lines_df.where("NOT fits").select(
        "file_id", reason.alias("reason"), "line_no", "parsed.line"
    )
    return (
        get_rejected_files(uploads_df)
        .drop("file_name")
        .unionByName(invalid_df, allowMissingColumns=True)
    )
