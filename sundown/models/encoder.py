"""Encode numeric and categorical columns as an imputed, scaled, single-precision feature matrix."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.functions.constants import constant, quoted
from sundown.models.matrix import FEATURES, MOST_SET_CODES
from sundown.operators.categories import Census, fill_categories
from sundown.operators.columns import column_names
from sundown.operators.encoding import (
    CodeEncoder,
    TargetEncoder,
    collect_categories,
    indicator_name,
)
from sundown.operators.scaling import Scaler
from sundown.sources.files import read_json, write_json

# Scaled values are clipped to avoid single-precision overflow.
MAX_FEATURE_VALUE = "1e30"
# Precompute one-hot vectors for columns with up to this many indicators. The lookup table grows quadratically.
MAX_PRECOMPUTED_INDICATORS = 32


class Encoding(StrEnum):
    """Categorical encoding strategies. Each one distinguishes all categories in the training data.

    ``TARGET`` uses smoothed target encoding for high-cardinality columns and one-hot encoding for the rest. The other
    strategies never use the label. ``CODES`` assigns ordinal codes by descending frequency and is only suitable for
    tree models. Trees use categorical splits on the most frequent codes; a column with more categories also gets an
    ordinal feature containing all its codes.
    """

    TARGET = "target"
    ONE_HOT = "one_hot"
    CODES = "codes"


@dataclass(frozen=True)
class MatrixEncoder:
    """Imputes, encodes and scales columns into a feature array.

    Missing numeric values are imputed with the training median and missing categories with the mode. ``lookup``
    encodes each of its columns as a single number. Columns in ``vocabularies`` are one-hot encoded, and unseen
    categories set no indicator.
    """

    encoding: Encoding
    training_rows: int
    modes: dict[str, str]
    vocabularies: dict[str, list[str]]
    lookup: TargetEncoder | CodeEncoder | None
    robust: Scaler
    standard: Scaler | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
        label_column: str,
        encoding: Encoding = Encoding.TARGET,
        standardise: bool = False,
    ) -> "MatrixEncoder":
        category_stats = Census.of(train_df, categorical_columns, label_column)
        num_rows = category_stats.columns[categorical_columns[0]].all_rows
        if not num_rows:
            raise ValueError("There are no usable rows to train on")
        if encoding is Encoding.TARGET:
            lookup = TargetEncoder.from_census(category_stats)
            robust_scaler = Scaler.robust(
                lookup.transform(train_df), [*numeric_columns, *lookup.columns]
            )
        else:
            lookup = (
                CodeEncoder.from_census(category_stats)
                if encoding is Encoding.CODES
                else None
            )
            robust_scaler = Scaler.robust(train_df, numeric_columns)
        vocabularies = collect_categories(
            category_stats,
            [
                name
                for name in categorical_columns
                if not lookup or name not in lookup.modes
            ],
        )
        encoder = cls(
            encoding,
            num_rows,
            {name: category_stats.modes[name] for name in vocabularies},
            vocabularies,
            lookup,
            robust_scaler,
        )
        if not standardise:
            return encoder
        standard_scaler = Scaler.standard(
            encoder.transform(train_df, []), encoder.names, F.col(FEATURES)
        )
        return replace(encoder, standard=standard_scaler)

    @property
    def names(self) -> list[str]:
        return list(self._sources)

    @property
    def levels(self) -> dict[str, int]:
        return {name: min(count, MOST_SET_CODES) for name, count in self._codes.items()}

    def per_column(self, feature_shares: Mapping[str, float]) -> dict[str, float]:
        """Sum the per-feature shares by source column."""
        totals = Counter()
        for name, share in feature_shares.items():
            totals[self._sources[name][0]] += share
        return dict(totals)

    def transform(
        self,
        df: DataFrame,
        passthrough_columns: Sequence[str],
        feature_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``passthrough_columns`` and the feature array, restricted to ``feature_names`` if given."""
        return self.assemble(
            self.lookup.transform(df) if self.lookup else df,
            passthrough_columns,
            feature_names,
        )

    def assemble(
        self,
        encoded_df: DataFrame,
        passthrough_columns: Sequence[str],
        feature_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply the remaining steps of ``transform`` to a DataFrame already encoded by ``lookup``."""

        def get_one_hot_source(name: str) -> str | None:
            column, category = self._sources[name]
            return None if category is None else column

        feature_groups = groupby(
            self.names if feature_names is None else feature_names, get_one_hot_source
        )
        feature_arrays = [
            (
                self._indicators(column, list(group))
                if column
                else self._numbers(list(group))
            )
            for column, group in feature_groups
        ]
        return fill_categories(encoded_df, self.modes).select(
            *map(quoted, passthrough_columns), F.concat(*feature_arrays).alias(FEATURES)
        )

    @property
    def _codes(self) -> dict[str, int]:
        return self.lookup.levels if self.encoding is Encoding.CODES else {}

    @cached_property
    def _sources(self) -> dict[str, tuple[str, str | None]]:
        """Map each feature name to its source column and, for a one-hot indicator, its category."""
        sources = [(name, name, None) for name in (*self.robust.columns, *self._codes)]
        sources += [
            (f"{name}_code", name, None)
            for name, count in self._codes.items()
            if count > MOST_SET_CODES
        ]
        for name, categories in self.vocabularies.items():
            sources += [
                (indicator_name(name, category), name, category)
                for category in categories[1:]
            ]
        return dict(
            zip(
                column_names(feature_name for feature_name, *_ in sources),
                (source[1:] for source in sources),
            )
        )

    def _numbers(self, feature_names: Sequence[str]) -> Column:
        def build_feature_sql(name: str) -> str:
            column = self._sources[name][0]
            sql = quoted(column)
            if name in self.levels:
                sql = f"IF({sql} < {MOST_SET_CODES}, {sql}, 0)"
            elif column not in self._codes:
                sql = f"greatest(least(coalesce({self.robust.sql(column)}, 0D), {MAX_FEATURE_VALUE}), -{MAX_FEATURE_VALUE})"
            return f"FLOAT({self.standard.sql(name, sql) if self.standard else sql})"

        return F.expr(f"array({', '.join(map(build_feature_sql, feature_names))})")

    def _indicators(self, column: str, feature_names: Sequence[str]) -> Column:
        """One-hot encode a column in a single expression, so the query plan doesn't grow with its cardinality."""

        def scale_indicator(name: str, bit: int) -> float:
            return (
                (bit - self.standard.centres[name]) / self.standard.spreads[name]
                if self.standard
                else bit
            )

        indicators = [
            {
                "category": self._sources[name][1],
                "on": scale_indicator(name, 1),
                "off": scale_indicator(name, 0),
            }
            for name in feature_names
        ]
        if len(indicators) <= MAX_PRECOMPUTED_INDICATORS:
            one_hot_vectors = [
                [
                    indicator["on" if indicator is active else "off"]
                    for indicator in indicators
                ]
                for active in (None, *indicators)
            ]
            categories = constant(
                [indicator["category"] for indicator in indicators], "array<string>"
            )
            vector_index = F.zeroifnull(
                F.array_position(categories, F.col(quoted(column)))
            )
            return F.get(
                constant(one_hot_vectors, "array<array<float>>"),
                vector_index.cast("int"),
            )
        return F.zip_with(
            F.array_repeat(quoted(column), len(indicators)),
            constant(indicators, "array<struct<category string, on float, off float>>"),
            lambda category, indicator: F.when(
                category == indicator["category"], indicator["on"]
            ).otherwise(indicator["off"]),
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        if self.lookup:
            self.lookup.save(spark, f"{directory}/lookup")
        scalers = {
            "robust": asdict(self.robust),
            "standard": self.standard and asdict(self.standard),
        }
        state = {
            name: getattr(self, name)
            for name in ("encoding", "training_rows", "modes", "vocabularies")
        }
        write_json(spark, f"{directory}/encoder.json", state | scalers)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "MatrixEncoder":
        state = read_json(spark, f"{directory}/encoder.json")
        encoding = Encoding(state.pop("encoding"))
        lookup_cls = {Encoding.TARGET: TargetEncoder, Encoding.CODES: CodeEncoder}.get(
            encoding
        )
        scalers = {
            name: state[name] and Scaler(**state[name])
            for name in ("robust", "standard")
        }
        return cls(
            encoding,
            lookup=lookup_cls and lookup_cls.load(spark, f"{directory}/lookup"),
            **(state | scalers),
        )
