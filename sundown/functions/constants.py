"""Helpers for embedding small Python values in a query plan as literals.

Projections over hundreds of generated features are written as SQL strings, which costs one call into the JVM
instead of several per column. ``quoted``, ``sql_number`` and ``sql_text`` escape identifiers and values for that SQL.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 8


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_number(value: float) -> str:
    return f"DOUBLE('{float(value)!r}')"


def sql_text(value: str) -> str:
    """Return a hex-encoded SQL string literal, so quotes, backslashes and ``${...}`` are not interpreted."""
    return f"STRING(X'{value.encode().hex()}')"


def constant(value: object, data_type: str) -> Column:
    """Encode a nested array of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_lookup(key: Column, mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Return ``mapping[key]``, or null if the key is missing. Keys must be strings or integers.

    Spark map lookups are linear scans, so large mappings are split into small buckets by the CRC32 of the key.
    """
    key = key.cast(key_type)
    buckets = [[] for _ in range(max(1, len(mapping) // KEYS_PER_BUCKET))]
    for map_key in mapping:
        buckets[zlib.crc32(str(map_key).encode()) % len(buckets)].append(map_key)
    keys = constant(buckets, f"array<array<{key_type}>>")
    values = constant(
        [[mapping[map_key] for map_key in bucket] for bucket in buckets],
        f"array<array<{value_type}>>",
    )
    bucket_index = (
        (F.crc32(key.cast("string").cast("binary")) % len(buckets)).cast("int")
        if len(buckets) > 1
        else 0
    )
    return F.get(
        F.get(values, bucket_index),
        F.array_position(F.get(keys, bucket_index), key).cast("int") - 1,
    )


def explode_literal_rows(rows: Iterable[Mapping], schema: str) -> Column:
    """Return a generator column that emits ``rows`` for every input row, such as all of a report's buckets."""
    return F.inline(constant(list(rows), f"array<struct<{schema}>>"))


def explode_rows(entries: Iterable[Sequence[Column]], schema: str) -> Column:
    """Return a generator column that emits one row per entry. Each entry holds that row's column expressions."""
    structs = [
        F.struct(*(value.alias(f"_{index}") for index, value in enumerate(entry)))
        for entry in entries
    ]
    return F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from literal rows without a Python worker. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(explode_literal_rows(rows, schema))
