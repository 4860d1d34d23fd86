"""Single-pass profiling of categorical columns, and category-to-value lookups."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.functions.constants import create_literal_df, map_lookup, quoted, sql_text
from sundown.operators.columns import with_expressions
from sundown.operators.joins import join_lookup
from sundown.operators.ranking import top_rows

UNKNOWN = "Unknown"
# Columns with more distinct values than this are target encoded rather than one-hot encoded.
LOW_CARDINALITY_THRESHOLD = 10
# Lookups for columns with up to this many categories are inlined in the query plan; larger ones use a join.
MAX_INLINE_CATEGORIES = 800


def count_categories(
    df: DataFrame, columns: Sequence[str], target_col: str | None = None
) -> DataFrame:
    """Return the count (``rows``) and target sum (``total``) per ``column_name`` and ``category``, including null."""
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (slot, category)",
        f"DOUBLE({quoted(target_col) if target_col else 'NULL'}) AS target",
    )
    column_name = map_lookup(F.col("slot"), dict(enumerate(columns)), "int", "string")
    return (
        unpivoted_df.groupBy("slot", "category")
        .agg(F.count("*").alias("rows"), F.sum("target").alias("total"))
        .select(column_name.alias("column_name"), "category", "rows", "total")
    )


def profile_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's null count, distinct count, minimum and mode. Mode ties go to the lowest value."""
    all_columns_df = create_literal_df(
        counts_df.sparkSession,
        ({"column_name": name, "rows": 0} for name in columns),
        "column_name string, rows bigint",
    )
    is_not_null = F.isnotnull("category")
    mode = F.min(
        F.when(is_not_null, F.struct((-F.col("rows")).alias("fewer"), "category"))
    )
    return (
        counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~is_not_null, F.col("rows"))).alias("null_rows"),
            F.count("category").alias("distinct_values"),
            F.coalesce(mode["category"], F.lit(UNKNOWN)).alias("top_value"),
            F.zeroifnull(-mode["fewer"]).alias("top_rows"),
            F.min("category").alias("lowest_value"),
            F.sum("rows").alias("all_rows"),
            F.try_divide(F.sum("total"), F.sum("rows")).alias("mean_target"),
        )
    )


def fill_categories(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    return with_expressions(
        df,
        {
            name: f"ifnull({quoted(name)}, {sql_text(fill)})"
            for name, fill in defaults.items()
        },
    )


@dataclass(frozen=True)
class Census:
    """Category statistics from one pass over the training data. ``counts`` can be any size and stays distributed."""

    counts: DataFrame
    columns: dict[str, Row]

    @classmethod
    def of(
        cls, train_df: DataFrame, columns: Sequence[str], target_col: str | None = None
    ) -> "Census":
        counts_df = materialize(count_categories(train_df, columns, target_col))
        profiles = {
            row.column_name: row for row in profile_counts(counts_df, columns).collect()
        }
        return cls(counts_df, {name: profiles[name] for name in columns})

    @property
    def modes(self) -> dict[str, str]:
        return {name: profile.top_value for name, profile in self.columns.items()}

    @property
    def categories(self) -> int:
        return sum(profile.distinct_values for profile in self.columns.values())

    def with_many_values(self) -> list[str]:
        return [
            name
            for name, profile in self.columns.items()
            if profile.distinct_values > LOW_CARDINALITY_THRESHOLD
        ]

    def filled_counts(self, columns: Sequence[str]) -> DataFrame:
        """Return the category counts for ``columns`` after imputing nulls with the mode."""
        mode = map_lookup(F.col("column_name"), self.modes, "string", "string")
        return (
            self.counts.where(F.col("column_name").isin(list(columns)))
            .groupBy("column_name", F.coalesce("category", mode).alias("category"))
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        )


@dataclass(frozen=True)
class CategoryLookup:
    """A lookup table mapping ``column_name`` and ``category`` to a ``value``, for columns of any cardinality."""

    table: DataFrame
    inline_rows: int = MAX_INLINE_CATEGORIES

    @cached_property
    def _first_rows(self) -> dict[str, dict]:
        """Collect up to ``inline_rows + 1`` rows per column; the extra row detects columns over the inline limit."""
        columns = defaultdict(dict)
        limited_df = top_rows(
            self.table, ["column_name"], ["category"], self.inline_rows + 1
        )
        for column, category, value in sorted(
            limited_df.select("column_name", "category", "value").collect()
        ):
            columns[column][category] = value
        return columns

    def listed(self, column: str) -> dict[str, object] | None:
        """Return a column's sorted category-to-value mapping, or None if it is too large to inline."""
        return (
            self._first_rows[column]
            if len(self._first_rows[column]) <= self.inline_rows
            else None
        )

    def replace(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the categories in ``columns`` with their lookup values. Unmatched categories become null."""
        value_type = dict(self.table.dtypes)["value"]
        inline_exprs = {}
        for name in columns:
            if (mapping := self.listed(name)) is not None:
                inline_exprs[name] = map_lookup(
                    F.col(name), mapping, "string", value_type
                )
                continue
            lookup_df = (
                self.table.where(F.col("column_name") == name)
                .select("category", "value")
                .toDF(name, "_value")
            )
            df = (
                join_lookup(df, lookup_df, [name])
                .withColumn(name, F.col("_value"))
                .drop("_value")
            )
        return df.withColumns(inline_exprs)
