"""Target, ordinal and one-hot encoders for categorical columns, fitted on the training data."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.functions.constants import map_lookup
from sundown.operators.categories import (
    CategoryLookup,
    Census,
    count_categories,
    fill_categories,
)
from sundown.operators.ranking import with_row_number
from sundown.sources.files import read_state, write_state

# The weight of a category's mean is a logistic function of its row count, reaching 0.5 at this many rows.
HALF_WEIGHT_ROWS = 20
SMOOTHING = 10


def indicator_name(column: str, category: str) -> str:
    return f"{column.upper()}_{category}"


def collect_categories(stats: Census, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect categories, sorted by code point, for columns that get one named feature per category."""
    rows = stats.filled_counts(columns).collect() if columns else []
    return {
        name: sorted(row.category for row in rows if row.column_name == name)
        for name in columns
    }


def _smoothed_mean(count: Column, total: Column, prior: float | None) -> Column:
    weight = 1 / (1 + F.exp((HALF_WEIGHT_ROWS - count) / SMOOTHING))
    return (weight * F.try_divide(total, count) + (1 - weight) * F.lit(prior)).alias(
        "value"
    )


def _read_lookup(spark: SparkSession, path: str, value_type: str) -> CategoryLookup:
    return CategoryLookup(
        spark.read.schema(
            f"column_name string, category string, value {value_type}"
        ).parquet(path)
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its mean target, shrinking rarer categories towards the global mean ``prior``."""

    modes: dict[str, str]
    prior: float | None
    encodings: CategoryLookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, candidate_cols: Sequence[str], target_col: str
    ) -> "TargetEncoder":
        """Fit the encoder on the candidate columns whose cardinality is too high for one-hot encoding."""
        return cls.from_census(
            Census.of(
                train_df.where(F.isnotnull(target_col)), candidate_cols, target_col
            )
        )

    @classmethod
    def from_census(cls, stats: Census) -> "TargetEncoder":
        columns = stats.with_many_values()
        prior = next(iter(stats.columns.values())).mean_target
        encoding = _smoothed_mean(F.col("rows"), F.col("total"), prior)
        lookup_df = stats.filled_counts(columns).select(
            "column_name", "category", encoding
        )
        return cls(
            {name: stats.modes[name] for name in columns},
            prior,
            CategoryLookup(lookup_df),
        )

    @property
    def columns(self) -> list[str]:
        return list(self.modes)

    def fill(self, df: DataFrame) -> DataFrame:
        return fill_categories(df, self.modes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace categories with encodings. Nulls are imputed with the mode; unseen categories get the global mean."""
        if not self.columns:
            return df
        return self.encodings.replace(self.fill(df), self.columns).fillna(
            self.prior, self.columns
        )

    def out_of_fold(
        self, train_df: DataFrame, target_col: str, fold_col: str
    ) -> DataFrame:
        """Encode each training row using category statistics from the other folds only, to avoid target leakage."""
        if not self.columns:
            return train_df
        tagged_df = self.fill(train_df).withColumns(
            {name: F.concat_ws(" ", fold_col, name) for name in self.columns}
        )
        category_window = Window.partitionBy(
            "column_name", F.split("category", " ", 2)[1]
        )
        count, total = (
            F.sum(name).over(category_window) - F.col(name)
            for name in ("rows", "total")
        )
        counts_df = count_categories(tagged_df, self.columns, target_col)
        lookup_df = materialize(
            counts_df.select(
                "column_name", "category", _smoothed_mean(count, total, self.prior)
            )
        )
        return (
            CategoryLookup(lookup_df)
            .replace(tagged_df, self.columns)
            .fillna(self.prior, self.columns)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.encodings.table.write.parquet(f"{path}/encodings")
        write_state(spark, path, {"modes": self.modes, "prior": self.prior})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        state = read_state(spark, path)
        return cls(
            **state, encodings=_read_lookup(spark, f"{path}/encodings", "double")
        )


@dataclass(frozen=True)
class CodeEncoder:
    """Assigns ordinal codes from 1 by descending frequency, or 0 if unseen. ``levels`` is the code count per column."""

    modes: dict[str, str]
    levels: dict[str, int]
    codes: CategoryLookup

    @classmethod
    def from_census(cls, stats: Census) -> "CodeEncoder":
        counts_df = stats.filled_counts(list(stats.columns))
        ranked_df = with_row_number(
            counts_df, ["column_name"], [F.desc("rows"), "category"], stats.categories
        )
        lookup_df = ranked_df.selectExpr("column_name", "category", "place AS value")
        levels = {
            name: max(profile.distinct_values, 1) + 1
            for name, profile in stats.columns.items()
        }
        return cls(stats.modes, levels, CategoryLookup(lookup_df))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.codes.replace(
            fill_categories(df, self.modes), list(self.modes)
        ).fillna(0, list(self.modes))

    def save(self, spark: SparkSession, path: str) -> None:
        self.codes.table.write.parquet(f"{path}/codes")
        write_state(spark, path, {"modes": self.modes, "levels": self.levels})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CodeEncoder":
        return cls(
            **read_state(spark, path), codes=_read_lookup(spark, f"{path}/codes", "int")
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes the training categories, dropping each column's lowest as the reference category.

    ``vocabulary`` has a row per indicator: its ``column_name``, ``category``, ``name`` and matrix index (``slot``).
    """

    modes: dict[str, str]
    width: int
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        stats = Census.of(train_df, columns)

        def lookup_by_column(values: Iterable, value_type: str) -> Column:
            return map_lookup(
                F.col("column_name"), dict(zip(columns, values)), "string", value_type
            )

        profiles = stats.columns.values()
        *offsets, width = accumulate(
            (max(0, profile.distinct_values - 1) for profile in profiles), initial=0
        )
        vocab = stats.counts.where(
            F.col("category")
            != lookup_by_column((p.lowest_value for p in profiles), "string")
        )
        name = F.concat(
            lookup_by_column(
                (indicator_name(column, "") for column in columns), "string"
            ),
            "category",
        )
        vocab = with_row_number(vocab, ["column_name"], ["category"], stats.categories)
        index = lookup_by_column(offsets, "int") + F.col("place") - 1
        return cls(
            stats.modes,
            width,
            vocab.select(
                "column_name", "category", name.alias("name"), index.alias("slot")
            ),
        )

    def active(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the matrix ``width`` and the names of each row's non-zero indicators."""
        return self._ones(df, "name").select(
            *keys, F.lit(self.width).alias("width"), F.col("ones").alias("active")
        )

    def matrix(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the one-hot matrix as sparse rows of ``size``, ``indices`` and ``values``, at any cardinality."""
        values_sql = "array_repeat(1Y, size(ones)) AS values"
        return self._ones(df, "slot").selectExpr(
            *keys, f"{self.width} AS size", "ones AS indices", values_sql
        )

    def _ones(self, df: DataFrame, value_col: str) -> DataFrame:
        lookup = CategoryLookup(
            self.vocabulary.select(
                "column_name", "category", F.col(value_col).alias("value")
            )
        )
        encoded_df = lookup.replace(fill_categories(df, self.modes), list(self.modes))
        return encoded_df.withColumn("ones", F.array_compact(F.array(*self.modes)))

    def save(self, spark: SparkSession, path: str) -> None:
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        write_state(spark, path, {"modes": self.modes, "width": self.width})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotEncoder":
        return cls(
            **read_state(spark, path),
            vocabulary=spark.read.parquet(f"{path}/vocabulary"),
        )
