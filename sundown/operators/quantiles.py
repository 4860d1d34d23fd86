"""Scalable exact and approximate order statistics.

Spark's built-in ``percentile`` collects all distinct values of a group in one task, so it is not used here.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.functions.constants import constant, create_literal_df, quoted
from sundown.operators.joins import join_lookup

QUARTILES = (25, 50, 75)
QUINTILES = (20, 40, 60, 80)

# The first pass uses log-scale histogram cells (bins) with a relative width of 0.5%.
CELLS_PER_LOG_UNIT = 200
# Cell budget for each later pass, split among the cells that still contain an unresolved rank.
CELLS_PER_PASS = 1 << 18


class _Cell(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high``, starting at the zero-based rank ``start``."""

    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


class _Histogram:
    def __init__(self, cells: pd.DataFrame):
        self.sizes, self.lows, self.highs = (
            cells[name].to_numpy() for name in ("size", "low", "high")
        )
        self.ends = self.sizes.cumsum()

    def cell_of(self, rank: int, start: int = 0) -> _Cell:
        idx = np.searchsorted(self.ends, rank - start, side="right")
        size = int(self.sizes[idx])
        return _Cell(
            start + int(self.ends[idx]) - size,
            size,
            self.lows[idx].item(),
            self.highs[idx].item(),
        )


def _initial_cell_keys(column: str) -> list[Column]:
    value = F.col(column).cast("double")
    return [value > 0, F.floor(F.log(F.abs(value)) * CELLS_PER_LOG_UNIT)]


def _histograms(
    values_df: DataFrame, group_col: str, *cell: Column
) -> dict[int, _Histogram]:
    aggs = (
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cells = (
        values_df.groupBy(group_col, *cell)
        .agg(*aggs)
        .select(group_col, "size", "low", "high")
        .toArrow()
        .to_pandas()
    )
    return {
        int(group_id): _Histogram(group)
        for group_id, group in cells.sort_values("low").groupby(group_col)
    }


class SortedSeries:
    """Looks up values by rank in a small number of finite-valued series, without sorting or shuffling the values.

    Each pass over the data builds a histogram with a bounded number of cells, aggregated before the shuffle. The
    next pass subdivides only the cells that contain a requested rank. Millions of values take two passes and
    trillions take about four; a heavily repeated value occupies a single cell. Nulls are ignored.
    """

    def __init__(self, values_df: DataFrame, names: Sequence[str] | None = None):
        self._values = values_df.where("series IS NOT NULL AND value IS NOT NULL")
        histograms = _histograms(self._values, "series", *_initial_cell_keys("value"))
        self._numbers = {
            names[series_id] if names else series_id: series_id
            for series_id in histograms
        }
        self._histograms = {
            key: histograms[series_id] for key, series_id in self._numbers.items()
        }
        self.sizes = {
            key: int(histogram.ends[-1]) for key, histogram in self._histograms.items()
        }

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "SortedSeries":
        """Build one series per column, keyed by column name."""
        columns_sql = ", ".join(map(quoted, columns))
        return cls(
            df.selectExpr(f"posexplode(array({columns_sql})) AS (series, value)"),
            columns,
        )

    @classmethod
    def of_groups(cls, df: DataFrame, group: Column, value: Column) -> "SortedSeries":
        """Build one series per value of ``group``, a low-cardinality integer such as a month or a stratum."""
        return cls(df.select(group.alias("series"), value.alias("value")))

    def values_at(
        self, ranks_by_key: Mapping[Hashable, Iterable[int]]
    ) -> dict[tuple[Hashable, int], float]:
        """Return the values at the given zero-based ranks, keyed by series and rank."""
        cells = {
            (key, rank): self._histograms[key].cell_of(rank)
            for key, ranks in ranks_by_key.items()
            for rank in ranks
        }
        while unresolved := {
            key_rank: cell
            for key_rank, cell in cells.items()
            if cell.value_at(key_rank[1]) is None
        }:
            histograms = self._subdivide(
                list({(key, cell) for (key, _), cell in unresolved.items()})
            )
            for (key, rank), cell in unresolved.items():
                cells[key, rank] = histograms[key, cell].cell_of(rank, cell.start)
        return {(key, rank): cell.value_at(rank) for (key, rank), cell in cells.items()}

    def percentiles(self, percents: Sequence[int]) -> dict[Hashable, list[float]]:
        """Return linearly interpolated percentiles for each non-empty series."""
        ranks_by_key = {
            key: [position(percent, size) for percent in percents]
            for key, size in self.sizes.items()
        }
        values = self.values_at(
            {key: neighbouring_ranks(ranks) for key, ranks in ranks_by_key.items()}
        )
        return {
            key: [
                interpolate(
                    values[key, math.floor(rank)], values[key, math.ceil(rank)], rank
                )
                for rank in ranks
            ]
            for key, ranks in ranks_by_key.items()
        }

    def _subdivide(
        self, cells: Sequence[tuple[Hashable, _Cell]]
    ) -> dict[tuple[Hashable, _Cell], _Histogram]:
        value_type = dict(self._values.dtypes)["value"]
        bounds_df = create_literal_df(
            self._values.sparkSession,
            (
                {
                    "cell": cell_id,
                    "series": self._numbers[key],
                    "start": cell.low,
                    "end": cell.high,
                }
                for cell_id, (key, cell) in enumerate(cells)
            ),
            f"cell int, series bigint, start {value_type}, end {value_type}",
        )
        # The broadcast table has at most one row per requested rank.
        candidates_df = self._values.join(F.broadcast(bounds_df), "series").where(
            "value BETWEEN start AND end"
        )
        num_subcells = max(2, CELLS_PER_PASS // len(cells))
        histograms = _histograms(
            candidates_df,
            "cell",
            F.expr(f"floor((value - start) / (end - start) * {num_subcells})"),
        )
        return {cell: histograms[cell_id] for cell_id, cell in enumerate(cells)}


def position(percent: int, size: int) -> Fraction:
    """Return the zero-based fractional rank of a percentile among ``size`` sorted values."""
    return Fraction(percent * (size - 1), 100)


def neighbouring_ranks(positions: Iterable[Fraction]) -> set[int]:
    return {rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))}


def interpolate(lower: float, upper: float, rank: Fraction) -> float:
    """Interpolate linearly, using exact arithmetic to avoid floating-point error in whole-number bin edges."""
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (rank % 1))


def column_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> dict[str, list[float]]:
    """Compute exact percentiles, skipping all-null columns. Materialize ``df`` first: it is scanned several times."""
    return SortedSeries.of_columns(df, columns).percentiles(percents) if columns else {}


def group_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of each group with non-null values, for any number of groups of any size.

    A per-group histogram, aggregated before the shuffle, locates the cells around the median. Only their distinct
    values are shuffled: they are range-partitioned evenly, and the partitions that contain a median are searched.
    """
    values_df = df.select(*keys, column).dropna(subset=column)
    group_window = Window.partitionBy(*keys)
    median_cells_df = (
        values_df.groupBy(*keys, *_initial_cell_keys(column))
        .agg(
            F.count("*").alias("size"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        )
        .withColumns(
            {
                "end": F.sum("size").over(group_window.orderBy("low")),
                "total": F.sum("size").over(group_window),
            }
        )
        .where("total BETWEEN 2 * (end - size) AND 2 * end")
        .groupBy(*keys, "total")
        .agg(
            F.expr("min(end - size) AS below"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    candidates_df = join_lookup(values_df, median_cells_df, keys).where(
        F.col(column).between(F.col("low"), F.col("high"))
    )
    counts_df = candidates_df.groupBy(*keys, "total", "below", column).count()
    counts_df = materialize(
        counts_df.repartitionByRange(*keys, column).withColumn(
            "range", F.spark_partition_id()
        )
    )
    median_ranges_df = (
        counts_df.groupBy(*keys, "total", "below", "range")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "end", F.col("below") + F.sum("size").over(group_window.orderBy("range"))
        )
        .withColumn("start", F.col("end") - F.col("size"))
        .where("total BETWEEN 2 * start AND 2 * end")
    )
    range_window = Window.partitionBy(*keys, "range").orderBy(column)
    return (
        counts_df.drop("total", "below")
        .join(median_ranges_df, [*keys, "range"])
        .withColumn("through", F.col("start") + F.sum("count").over(range_window))
        .where("total BETWEEN 2 * (through - count) AND 2 * through")
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"))
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles in one pass, returning keys, ``name``, ``percent``, the exact count ``n`` and ``estimate``.

    ``rank_error`` is the allowed rank error as a fraction of the value count. The sketches use four times
    the accuracy this requires, since merging them loses some precision.
    """
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    accuracy = math.ceil(4 / rank_error)
    sketches = [
        F.expr(
            f"struct(count({name}) AS n, percentile_approx({name}, array({quantiles_sql}), {accuracy}) AS at) AS {name}"
        )
        for name in map(quoted, columns)
    ]
    return (
        df.groupBy(*keys)
        .agg(*sketches)
        .unpivot(list(keys), list(columns), "name", "sketch")
        .select(
            "*",
            F.posexplode(constant(list(percents), "array<int>")).alias(
                "slot", "percent"
            ),
        )
        .select(
            *keys,
            "name",
            "percent",
            "sketch.n",
            F.get("sketch.at", F.col("slot")).alias("estimate"),
        )
    )
