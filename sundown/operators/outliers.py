"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges (IQR) below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import cached
from sundown.operators.quantiles import SortedSeries, column_percentiles
from sundown.sources.files import JsonStateMixin

IQR_MULTIPLIER = 1.5
IQR_PERCENTILES = (25, 75)


@dataclass(frozen=True)
class Fences(JsonStateMixin):
    """Lower and upper outlier bounds for each column with non-null training values."""

    limits: dict[str, list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Fences":
        return cls.around(column_percentiles(train_df, columns, IQR_PERCENTILES))

    @classmethod
    def around(cls, quartiles: Mapping[str, Sequence[float]]) -> "Fences":
        return cls(
            {
                name: [q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)]
                for name, (q1, q3) in quartiles.items()
            }
        )

    def inside(self, column: str) -> Column:
        """Return whether the value is within bounds, or null if the value is null or the column has no bounds."""
        return F.col(column).between(*self.limits.get(column, (None, None)))

    def outlying(self) -> Column:
        """Return the names of the columns in which the row has an outlier. Missing values are never outliers."""
        names = [F.when(~self.inside(column), column) for column in self.limits]
        return F.array_compact(F.array(*names).cast("array<string>"))

    def is_outlier(self) -> Column:
        return F.size(self.outlying()) > 0


def remove_outliers_sequentially(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with outliers or nulls one column at a time, computing each column's bounds from the remaining rows."""
    is_inlier = F.lit(True)
    with cached(df.select(*columns)) as numeric_df:
        for column in columns:
            quartiles = SortedSeries.of_columns(
                numeric_df.where(is_inlier), [column]
            ).percentiles(IQR_PERCENTILES)
            is_inlier &= Fences.around(quartiles).inside(column)
    return df.where(is_inlier)
