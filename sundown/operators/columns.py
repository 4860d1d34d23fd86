"""Column validation and cleaning helpers driven only by a DataFrame's schema."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from sundown.domain import CIRCUIT_ID
from sundown.functions.constants import quoted


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> None:
    existing = set(df.columns)
    if missing := [name for name in dict.fromkeys(columns) if name not in existing]:
        raise ValueError(
            f"Required columns are missing from {source}: {', '.join(missing)}"
        )


def numeric_columns(df: DataFrame, but: Iterable[str] = ()) -> list[str]:
    excluded = set(but)
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in excluded]


def text_columns(df: DataFrame, but: Iterable[str] = ()) -> list[str]:
    excluded = set(but)
    return [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in excluded
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    columns = {**{name: quoted(name) for name in df.columns}, **expressions}
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))


def clean_values(df: DataFrame) -> DataFrame:
    """Right-trim all string columns except the circuit id, and replace NaN and infinite doubles with null."""
    templates = {
        "string": "rtrim({0})",
        "double": "IF(abs({0}) < DOUBLE('inf'), {0}, NULL)",
    }
    to_clean = [
        (name, data_type)
        for name, data_type in df.dtypes
        if data_type in templates and name != CIRCUIT_ID
    ]
    return with_expressions(
        df,
        {
            name: templates[data_type].format(quoted(name))
            for name, data_type in to_clean
        },
    )


def add_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    existing = set(df.columns)
    null_exprs = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in dtypes.items()
        if name not in existing
    }
    return with_expressions(df, null_exprs) if null_exprs else df


def column_names(labels: Iterable[str]) -> list[str]:
    """Sanitize data-derived labels into unique column names. Labels may contain any character or differ only in case."""
    names: dict[str, str] = {}
    for label in labels:
        name = base_name = re.sub(r"[^0-9A-Za-z_]", "_", label)
        suffix = 1
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name.lower()] = name
    return list(names.values())
