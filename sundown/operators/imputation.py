"""Median and mode imputation fitted on training data. See ``neighbours`` for k-nearest-neighbour imputation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sundown.operators.categories import count_categories, profile_counts
from sundown.operators.quantiles import column_percentiles
from sundown.sources.files import JsonStateMixin


@dataclass(frozen=True)
class TypicalValues(JsonStateMixin):
    """Impute numeric columns with their median, where one exists, and categorical columns with their mode."""

    medians: dict[str, float]
    modes: dict[str, str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "TypicalValues":
        medians = column_percentiles(train_df, numeric_cols, [50])
        profiles = profile_counts(
            count_categories(train_df, categorical_cols), categorical_cols
        ).collect()
        return cls(
            {name: median for name, (median,) in medians.items()},
            {profile.column_name: profile.top_value for profile in profiles},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.fillna(self.medians | self.modes)
