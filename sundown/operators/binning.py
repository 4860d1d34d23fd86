"""Binning with edges that are fitted once on the training data and then applied to any month."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.domain import SPEED_COLUMNS
from sundown.functions.bins import bin_label
from sundown.operators.features import DISTANCE
from sundown.operators.quantiles import (
    QUINTILES,
    SortedSeries,
    column_percentiles,
    interpolate,
    neighbouring_ranks,
    position,
)
from sundown.sources.files import JsonStateMixin

# Bin labels in ascending order.
QUINTILE_TIERS = ("Very Low", "Low", "Medium", "High", "Very High")
DISTANCE_BUCKETS = ("Very_Close", "Close", "Medium", "Far", "Very_Far")

DISTANCE_BUCKET = "distance_bucket"
EDGE_PERCENTILES = (0, *QUINTILES, 100)


@dataclass(frozen=True)
class QuintileTiers(JsonStateMixin):
    """Distinct quintile edges of each non-constant column. A single edge gives an ``is_high`` flag instead of tiers."""

    edges: dict[str, list[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str] = SPEED_COLUMNS
    ) -> "QuintileTiers":
        percentiles = column_percentiles(train_df, columns, EDGE_PERCENTILES)
        return cls(
            {
                name: sorted(set(edges))
                for name, (low, *edges, high) in percentiles.items()
                if low < high
            }
        )

    def label(self, column: str) -> Column:
        return bin_label(F.col(column), self.edges[column], QUINTILE_TIERS)

    def tier(self, column: str) -> Column:
        return (
            self.label(column)
            if len(self.edges[column]) > 1
            else F.lit(None).cast("string")
        )

    def is_high(self, column: str) -> Column:
        edge, *other_edges = self.edges[column]
        return (F.lit(None) if other_edges else F.col(column) > edge).cast("int")


@dataclass(frozen=True)
class DistanceBuckets(JsonStateMixin):
    """Five equal-frequency buckets, falling back to equal-width buckets when ties produce duplicate edges.

    Null distances are imputed with the median, both when fitting the edges and when applying them.
    """

    median: float | None
    edges: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "DistanceBuckets":
        distances_df = train_df.select(
            DISTANCE, F.when(F.isnull(DISTANCE), 0.0).alias("unknown")
        )
        series = SortedSeries.of_columns(distances_df, distances_df.columns)
        num_observed = series.sizes.get(DISTANCE, 0)
        num_nulls = series.sizes.get("unknown", 0)
        if not num_observed:
            return cls(None, [])
        # Imputation inserts a run of medians in the middle of the sorted distances, shifting the upper half's ranks.
        middle = position(50, num_observed)
        imputed_ranks = range(num_observed // 2, num_observed // 2 + num_nulls)
        positions = [
            position(percent, num_observed + num_nulls) for percent in EDGE_PERCENTILES
        ]
        observed_ranks = {
            rank: rank if rank < imputed_ranks.start else rank - num_nulls
            for rank in neighbouring_ranks(positions)
            if rank not in imputed_ranks
        }
        values = series.values_at(
            {DISTANCE: {*observed_ranks.values(), *neighbouring_ranks([middle])}}
        )
        median = interpolate(
            values[DISTANCE, math.floor(middle)],
            values[DISTANCE, math.ceil(middle)],
            middle,
        )

        def get_value(rank: int) -> float:
            return (
                values[DISTANCE, observed_ranks[rank]]
                if rank in observed_ranks
                else median
            )

        low, *edges, high = (
            interpolate(get_value(math.floor(p)), get_value(math.ceil(p)), p)
            for p in positions
        )
        if len({low, *edges, high}) < len(EDGE_PERCENTILES):
            edges = [low + (high - low) * percent / 100 for percent in QUINTILES]
        return cls(median, edges)

    def bucket(self) -> Column:
        if self.median is None:
            return F.lit(None).cast("string")
        return bin_label(
            F.coalesce(DISTANCE, F.lit(self.median)), self.edges, DISTANCE_BUCKETS
        )
