"""Calendar arithmetic that does not depend on the session's time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECONDS_PER_DAY = 86_400_000


def extract_year(year_month: Column) -> Column:
    return F.floor(year_month / 100).cast("int")


def extract_month(year_month: Column) -> Column:
    return (year_month % 100).cast("int")


def encode_cyclical(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical value as ``<name>_sin`` and ``<name>_cos``, so the end of a cycle is close to its start."""
    angle = 2 * math.pi * position / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def add_fractional_days(date: Column, days: Column) -> Column:
    """Add fractional days to midnight of ``date``, returning a ``timestamp_ntz`` with millisecond precision."""
    milliseconds = F.round(days * MILLISECONDS_PER_DAY).cast("bigint")
    return date.cast("timestamp_ntz") + F.expr("INTERVAL '0.001' SECOND") * milliseconds
