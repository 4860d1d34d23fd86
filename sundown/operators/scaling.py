"""Feature centring and scaling with parameters fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.functions.constants import quoted, sql_number
from sundown.operators.columns import with_expressions
from sundown.operators.quantiles import QUARTILES, column_percentiles
from sundown.sources.files import JsonStateMixin


@dataclass(frozen=True)
class Scaler(JsonStateMixin):
    """Applies ``(x - centre) / spread`` per column. Zero spread becomes 1; columns all null in training yield null."""

    columns: list[str]
    centres: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def robust(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit using the median and interquartile range, which are robust to long tails."""
        quartiles = column_percentiles(train_df, columns, QUARTILES)
        return cls(
            list(columns),
            {name: median for name, (_, median, _) in quartiles.items()},
            {
                name: (upper - lower) or 1.0
                for name, (lower, _, upper) in quartiles.items()
            },
        )

    @classmethod
    def standard(
        cls, train_df: DataFrame, columns: Sequence[str], values: Column | None = None
    ) -> "Scaler":
        """Fit using the mean and population standard deviation. ``values`` can supply the columns as one array."""
        values = F.array(*columns) if values is None else values
        stats_df = (
            train_df.select(
                F.posexplode(values.cast("array<double>")).alias("slot", "value")
            )
            .where(F.isnotnull("value"))
            .groupBy("slot")
            .agg(F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value"))
        )
        centres, spreads = {}, {}
        for idx, minimum, maximum, mean, stddev in stats_df.collect():
            # Rounding error can give a constant column a tiny standard deviation, which would inflate scaled values.
            centres[columns[idx]], spreads[columns[idx]] = (
                (mean, stddev) if minimum < maximum else (minimum, 1.0)
            )
        return cls(list(columns), centres, spreads)

    def sql(self, column: str, expr: str | None = None) -> str:
        """Return the SQL expression that scales ``column``. If given, ``expr`` is scaled in place of the column."""
        if column not in self.centres:
            return "DOUBLE(NULL)"
        return f"({expr or quoted(column)} - {sql_number(self.centres[column])}) / {sql_number(self.spreads[column])}"

    def transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, {name: self.sql(name) for name in self.columns})
