"""Null-aware arithmetic on single columns and across the columns of a row."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers them all."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, leaving null and NaN unchanged."""
    return (
        F.when(value < lower, lower)
        .when((value > upper) & ~F.isnan(value), upper)
        .otherwise(value)
    )


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Divide, treating a divisor of 0 as 1."""
    return numerator / F.when(divisor == 0, 1).otherwise(divisor)


def square(value: Column) -> Column:
    """Square a value as a double to avoid integer overflow."""
    return value.cast("double") * value


def log_of_positive_part(value: Column) -> Column:
    """Return ln(1 + value), treating negative values as 0."""
    return F.log1p(F.when(value < 0, 0).otherwise(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def strict_sum(values: Iterable[Column]) -> Column:
    """Sum the values from left to right, returning null if any value is null."""
    return reduce(operator.add, values)


def row_sum(values: Iterable[Column]) -> Column:
    """Sum the values from left to right, treating nulls as 0."""
    return strict_sum(F.zeroifnull(value) for value in values)


def row_non_null_count(values: Iterable[Column]) -> Column:
    return strict_sum(flag(value.isNotNull()) for value in values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, or null if all are null."""
    return F.try_divide(row_sum(values), row_non_null_count(values))


def row_weighted_mean(values: Sequence[Column], weights: Sequence[Column]) -> Column:
    """Return the weighted mean of the non-null values, or null if their weights sum to 0."""
    pairs = list(zip(values, weights, strict=True))
    return F.try_divide(
        row_sum(value * weight for value, weight in pairs),
        row_sum(F.when(value.isNotNull(), weight) for value, weight in pairs),
    )


def row_coefficient_of_variation(values: Sequence[Column]) -> Column:
    """Divide the sample standard deviation of the non-null values by their mean; null with fewer than two values."""
    count, values = row_non_null_count(values), [
        value.cast("double") for value in values
    ]
    # Compute the variance from pairwise differences to avoid repeating the mean expression in every term.
    sum_squared_diffs = row_sum(
        F.pow(left - right, 2) for left, right in combinations(values, 2)
    )
    return safe_divide(
        F.sqrt(F.try_divide(sum_squared_diffs, count * (count - 1))), row_mean(values)
    )


def pearson_correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation aggregate of two columns without nulls; null if either is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        ),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    hav_angle = haversine(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon2 - lon1)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(hav_angle, 0.0, 1.0)))
