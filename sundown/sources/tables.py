"""Readers for input tables and data files. Failed reads raise instead of returning an empty DataFrame."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sundown.domain import ROW_ID
from sundown.execution import materialize
from sundown.functions.constants import quoted
from sundown.operators.columns import require_columns, clean_values, with_expressions
from sundown.sources.files import is_folder
from sundown.sources.schemas import FEEDBACK_ROWS, Table

# Maximum files per micro-batch, so progress through a backlog is committed incrementally.
FILES_PER_BATCH = 1000
INTEGER_TYPES = ("int", "bigint")


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path, which can be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the raw table with its declared schema.

    The stored columns are validated first, because a declared column missing from Parquet would be read as null.
    """
    path = table_path(data_dir, table)
    require_columns(spark.read.parquet(path), table.columns, table.name)
    return spark.read.schema(table.schema()).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table's files as a stream, including files that arrive with an old modification time."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema).option(
        "maxFileAge", "36500d"
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A non-glob source path must be a folder, so a single file is read through a glob that matches only that file.
    path = table_path(data_dir, table)
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{table.name}}}.parquet"
    )


def read_file(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    column_types: Mapping[str, str] = FEEDBACK_ROWS.types,
    multi_line: bool = False,
) -> DataFrame:
    """Read circuit rows from a ``.csv`` or ``.parquet`` file or folder, cleaning values and lowercasing column names.

    Columns are cast to ``column_types`` by name. Values that fail the cast become null, except that an integer column
    containing fractional values is read as double. A ``row_id`` is generated if the file has none; an existing
    ``row_id`` must be unique.

    A CSV record with the wrong number of fields raises an error. So does a newline inside quotes, unless ``multi_line``
    is set, in which case each file is read by a single task.
    """
    match path.rstrip("/").rpartition(".")[2]:
        case "csv":
            options = {
                "header": True,
                "escape": '"',
                "enforceSchema": False,
                "mode": "FAILFAST",
            }
            # Materialize to avoid column pruning: Spark only validates the field count when all columns are read.
            df = materialize(spark.read.csv(path, multiLine=multi_line, **options))
        case "parquet":
            df = spark.read.parquet(path)
        case _:
            raise ValueError(f"Only .csv and .parquet files can be read, not {path}")
    df = df.toDF(*(name.lower() for name in df.columns))
    require_columns(df, required, path)
    target_types = {
        name: column_types[name]
        for name, dtype in df.dtypes
        if column_types.get(name, dtype) != dtype
    }
    target_types |= dict.fromkeys(
        _find_fractional_columns(
            df, [name for name in target_types if target_types[name] in INTEGER_TYPES]
        ),
        "double",
    )
    cast_exprs = {
        name: _try_cast_expr(name, data_type)
        for name, data_type in target_types.items()
    }
    df = clean_values(with_expressions(df, cast_exprs) if cast_exprs else df)
    if ROW_ID in df.columns:
        return df
    return materialize(with_expressions(df, {ROW_ID: "monotonically_increasing_id()"}))


def _find_fractional_columns(df: DataFrame, columns: list[str]) -> list[str]:
    checks = [
        f"any(try_cast({quoted(name)} AS decimal(38, 6)) % 1 != 0)" for name in columns
    ]
    return (
        [
            name
            for name, is_fractional in zip(columns, df.selectExpr(*checks).first())
            if is_fractional
        ]
        if columns
        else []
    )


def _try_cast_expr(name: str, data_type: str) -> str:
    # Cast through decimal, because spreadsheets and pandas write 12 as 12.0 in integer columns with missing values.
    value = (
        f"try_cast({quoted(name)} AS decimal(38, 6))"
        if data_type in INTEGER_TYPES
        else quoted(name)
    )
    return f"try_cast({value} AS {data_type})"


def read_text_files(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively read each matching file as one row, with the columns of the upload and result tables.

    ``file_id`` is a hash of the file path and ``experiment_id`` of its parent path, so both are stable across reruns.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "xxhash64(regexp_replace(path, '/[^/]*$', '')) AS experiment_id",
        "substring_index(path, '/', -1) AS file_name",
        "STRING(content) AS content",
    )
