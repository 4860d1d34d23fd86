"""Distributed k-nearest-neighbour (KNN) imputation of numeric columns, without an all-pairs comparison.

1. Among rows with identical values, only the k that can win a tie-break are kept as donors.
2. A pilot sample of bounded size is broadcast. Its tree partitions the remaining donors into cells of similar size.
3. Adjacent cells are grouped into regions, which grow with the data up to a per-task limit. Rows with rare missingness
   patterns produce many small cells that nearly every query must scan; these cells share a few regions.
4. Each missing value is a query that first finds its nearest pilot donors. Their distance bounds the search, so the
   query is routed only to regions with a cell that could contain a closer donor.
5. Each region is searched in its own task, oversized ones in several, and each query's nearest candidates are kept.

Every donor is either in the pilot sample or in a cell, so the result is exact. With a ``slack`` above 1, the search is
approximate and skips cells that cannot contain a donor closer by that factor. This is much cheaper, and no returned
donor is more than ``slack`` times as far away as the true k-th nearest neighbour.

When there are few enough donors, imputation needs no regions: all donors are broadcast and no query is shuffled to them.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sundown.domain import SEED
from sundown.execution import materialize, ship_package
from sundown.functions.constants import constant, map_lookup, quoted, sql_text
from sundown.operators.box_tree import (
    LARGE_LEAF_SIZE,
    LEAF_SIZE,
    MISSING_ROW_ID,
    Box,
    BoxTree,
    DonorIndex,
    Searches,
)
from sundown.operators.columns import with_expressions
from sundown.operators.ranking import top_rows
from sundown.operators.sampling import draw, random_number
from sundown.operators.scaling import Scaler

NEIGHBOURS = 5
APPROXIMATE_SLACK = 1.5
FEWEST_GAPS_PER_TASK = 1000

FINDS = "id bigint, wanted int, distance double, donor bigint, value double"


@dataclass(frozen=True)
class PartitionLimits:
    """Limits on broadcast and per-task data sizes. They affect performance, but never the result of an exact search."""

    pilot_share: float = 1 / 16
    pilot_rows: int = 1 << 18
    cell_rows: int = 1 << 14
    fewest_pilot_rows_per_cell: int = 16
    regions: int = 32
    donors_per_task: int = 1 << 19
    gaps_per_task: int = 1 << 17
    broadcast_values: int = 1 << 22

    def pilot_for(self, donors: int) -> tuple[int, int]:
        """Return the pilot sample size and the number of pilot rows per cell."""
        sample_size = min(self.pilot_rows, math.ceil(donors * self.pilot_share))
        return sample_size, max(
            self.fewest_pilot_rows_per_cell,
            self.cell_rows * sample_size // max(1, donors),
        )

    def regions_of(self, cell_sizes: dict[int, int]) -> list[int]:
        """Return each cell's region. Cells are numbered in tree order, so consecutive cells are spatially close."""
        sizes = np.array(
            [cell_sizes.get(cell, 0) for cell in range(max(cell_sizes, default=0) + 1)]
        )
        rows_per_region = np.clip(
            math.ceil(sizes.sum() / self.regions), 1, self.donors_per_task // 2
        )
        return ((sizes.cumsum() - sizes) // rows_per_region).tolist()

    def tasks_for(self, num_queries: int, parallelism: int) -> int:
        """Return an explicit task count, since the search costs far more per byte than Spark assumes."""
        return max(
            1,
            min(parallelism, num_queries // FEWEST_GAPS_PER_TASK),
            math.ceil(num_queries / self.gaps_per_task),
        )


@dataclass(frozen=True)
class _ScaledSpace:
    """The scaled feature space in which distances are computed."""

    centres: np.ndarray
    spreads: np.ndarray

    def values(self, rows: pd.DataFrame | pa.RecordBatch | pa.Table) -> np.ndarray:
        vectors = rows["numbers"]
        vectors = (
            vectors.tolist()
            if isinstance(rows, pd.DataFrame)
            else pc.list_flatten(vectors)
        )
        return np.array(vectors, dtype=float).reshape(len(rows), len(self.centres))

    def scale(self, values: np.ndarray) -> np.ndarray:
        return (np.asarray(values, dtype=float) - self.centres) / self.spreads

    def points(self, rows: pd.DataFrame | pa.RecordBatch | pa.Table) -> np.ndarray:
        return self.scale(self.values(rows))

    def donors(self, rows: pa.Table, slack: float) -> DonorIndex:
        rows = rows.sort_by("id")
        values = self.values(rows)
        leaf_size = LARGE_LEAF_SIZE if slack == 1 else LEAF_SIZE
        return DonorIndex(
            np.array(rows["id"], dtype=np.int64), self.scale(values), values, leaf_size
        )


@dataclass(frozen=True)
class NeighbourImputer:
    """KNN imputer. Distances are computed over ``columns``, scaled by interquartile range or by the given ``scaler``."""

    columns: Sequence[str]
    neighbours: int = NEIGHBOURS
    slack: float = 1.0
    layout: PartitionLimits = PartitionLimits()
    scaler: Scaler | None = None

    def points(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Convert ``df`` to the search schema: a unique integer ``id`` and the feature vector ``numbers``."""
        vector = F.expr(f"array({', '.join(map(quoted, self.columns))})").cast(
            "array<double>"
        )
        return df.select(key, vector).toDF("id", "numbers")

    def gaps(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per missing value: the unique integer ``key``, ``feature``, its ``donors`` and their mean.

        If no donor is found, ``imputed`` falls back to the column mean.
        """
        points_df = materialize(self.points(df, key))
        return self._gaps(points_df, points_df).withColumnRenamed("id", key)

    def fill(self, df: DataFrame, key: str) -> DataFrame:
        """Impute missing values in ``df``, using its own rows as donors."""
        return self.fill_from(df, materialize(self.points(df, key)))

    def fill_from(self, df: DataFrame, donors: DataFrame) -> DataFrame:
        """Impute missing values from materialized donor ``points``. Queries are deduplicated; ``df`` is read twice."""
        row_hash = F.expr(
            f"xxhash64({', '.join(f'isnull({name}), {name}' for name in map(quoted, self.columns))})"
        )
        queries = (
            self.points(df, row_hash)
            .where("exists(numbers, number -> number IS NULL)")
            .distinct()
        )
        if (
            self.slack == 1
            and donors.count() * len(self.columns) <= self.layout.broadcast_values
        ):
            fill_values = self._fills_by_broadcast(materialize(queries), donors)
        else:
            fill_values = F.map_from_entries(
                F.collect_list(F.struct("feature", "imputed"))
            ).alias("_fills")
            fill_values = (
                self._gaps(materialize(queries), donors)
                .groupBy(F.col("id").alias("_content"))
                .agg(fill_values)
            )
        fill_exprs = {
            name: f"coalesce({quoted(name)}, _fills[{sql_text(name)}])"
            for name in self.columns
        }
        joined_df = df.withColumn("_content", row_hash).join(
            materialize(fill_values), "_content", "left"
        )
        return with_expressions(joined_df, fill_exprs).drop("_content", "_fills")

    def _fills_by_broadcast(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        """Impute from broadcast donors. Columns with the same donor null mask share neighbours, so share one search per row."""
        spark = queries.sparkSession
        ship_package(spark)
        means, space = self._measured(donors)
        donors_pdf = (
            top_rows(donors, ["numbers"], ["id"], self.neighbours)
            .toArrow()
            .to_pandas()
            .sort_values("id")
        )
        values = space.values(donors_pdf)
        first_col_by_mask = {}
        search_cols = np.array(
            [
                first_col_by_mask.setdefault(mask.tobytes(), i)
                for i, mask in enumerate(np.isnan(values).T)
            ]
        )
        # Append a sentinel row of zeros for neighbour slots that have no donor.
        padded_values = np.vstack([values, np.zeros(len(search_cols))])
        broadcast = spark.sparkContext.broadcast(
            (
                DonorIndex(np.arange(len(values)), space.scale(values), values),
                padded_values,
            )
        )

        def impute_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, donor_values = broadcast.value
            for batch in batches:
                points = space.points(batch)
                row_idx, col_idx = np.nonzero(np.isnan(points))
                query_ids, inverse = np.unique(
                    row_idx * len(search_cols) + search_cols[col_idx],
                    return_inverse=True,
                )
                searches = Searches.begin(
                    points[query_ids // len(search_cols)],
                    query_ids % len(search_cols),
                    self.neighbours,
                    1.0,
                )
                index.improve(searches)
                donor_ids = np.sort(searches.donors)[inverse]
                total = sum(
                    donor_values[
                        np.minimum(donor_ids, len(donor_values) - 1).T, col_idx
                    ]
                )
                num_donors = (donor_ids != MISSING_ROW_ID).sum(axis=1)
                imputed = np.where(
                    num_donors,
                    total / np.maximum(num_donors, 1),
                    np.array(means, dtype=float)[col_idx],
                )
                offsets = np.searchsorted(row_idx, np.arange(1, len(batch)))
                yield batch[["id"]].assign(
                    wanted=np.split(col_idx, offsets),
                    imputed=np.split(imputed, offsets),
                )

        num_tasks = self.layout.tasks_for(
            queries.count(), spark.sparkContext.defaultParallelism
        )
        imputed_df = queries.repartition(num_tasks, "id").mapInPandas(
            impute_batches, "id bigint, wanted array<int>, imputed array<double>"
        )
        names = F.transform(
            "wanted", lambda i: constant(list(self.columns), "array<string>")[i]
        )
        return imputed_df.select(
            F.col("id").alias("_content"),
            F.map_from_arrays(names, "imputed").alias("_fills"),
        )

    def _measured(self, donors: DataFrame) -> tuple[list[float | None], _ScaledSpace]:
        """Return the donors' column means and scaled feature space."""
        features_df = donors.selectExpr(
            *(f"numbers[{i}] AS {quoted(name)}" for i, name in enumerate(self.columns))
        )
        means = features_df.groupBy().avg().first()
        scaler = self.scaler or Scaler.robust(features_df, self.columns)
        return list(means), _ScaledSpace(
            np.array([scaler.centres.get(name, 0.0) for name in self.columns]),
            np.array([scaler.spreads.get(name, 1.0) for name in self.columns]),
        )

    def _gaps(self, queries: DataFrame, donors: DataFrame) -> DataFrame:
        spark = queries.sparkSession
        ship_package(spark)
        missing_df = (
            queries.selectExpr("*", "posexplode(numbers) AS (wanted, value)")
            .where("value IS NULL")
            .drop("value")
        )
        num_tasks = self.layout.tasks_for(
            missing_df.count(), spark.sparkContext.defaultParallelism
        )
        means, space = self._measured(donors)
        candidates = self._search(missing_df, donors, space, num_tasks)
        nearest_df = top_rows(
            candidates, ["id", "wanted"], ["distance", "donor"], self.neighbours
        )
        neighbours = F.array_sort(
            F.collect_list(F.when(F.isnotnull("value"), F.struct("donor", "value")))
        )
        mean = F.try_divide(
            F.aggregate("taken.value", F.lit(0.0), lambda acc, value: acc + value),
            F.size("taken"),
        )
        return (
            nearest_df.groupBy("id", "wanted")
            .agg(neighbours.alias("taken"))
            .select(
                "id",
                map_lookup(
                    F.col("wanted"), dict(enumerate(self.columns)), "int", "string"
                ).alias("feature"),
                F.col("taken.donor").alias("donors"),
                F.coalesce(
                    mean,
                    map_lookup(
                        F.col("wanted"), dict(enumerate(means)), "int", "double"
                    ),
                ).alias("imputed"),
            )
        )

    def _search(
        self, queries: DataFrame, rows: DataFrame, space: _ScaledSpace, num_tasks: int
    ) -> DataFrame:
        # Spark sorts by scalar columns much faster than by an array of doubles, which it copies for every comparison.
        axes = {f"axis_{i}": F.col("numbers")[i] for i in range(len(self.columns))}
        ranked_df = top_rows(
            rows.withColumns(axes), list(axes), ["id"], self.neighbours
        )
        donors = materialize(ranked_df.select("id", F.array(*axes).alias("numbers")))
        pilot_rows, pilot_rows_per_cell = self.layout.pilot_for(donors.count())
        in_pilot, _ = draw(
            donors,
            F.lit(0),
            random_number(["id"], SEED, "pilot"),
            lambda _: {0: pilot_rows},
        )
        pilot = donors.where(in_pilot).toArrow().sort_by("id")
        cells = BoxTree(space.points(pilot), pilot_rows_per_cell)
        assigned_df = materialize(_place(donors.where(~in_pilot), cells, space))
        boxes, cell_sizes = _measure(assigned_df, space)
        cells.enclose(boxes)

        regions = self.layout.regions_of(cell_sizes)
        region_sizes = Counter()
        for cell, size in cell_sizes.items():
            region_sizes[regions[cell]] += size
        assigned_df = assigned_df.withColumn(
            "region", constant(regions, "array<int>")[F.col("cell")]
        )

        pilot_index = space.donors(pilot, self.slack)
        routed_df = materialize(
            self._route(
                queries.repartition(num_tasks, "id"), pilot_index, cells, regions, space
            )
        )
        region_queries = routed_df.selectExpr(
            "id", "wanted", "numbers", "limit", "limit_id", "explode(regions) AS region"
        )
        pilot_candidates = routed_df.selectExpr(
            "id", "wanted", "inline(arrays_zip(distance, donor, value))"
        )
        candidates = pilot_candidates.unionByName(
            self._search_regions(
                assigned_df, region_sizes, region_queries, space, num_tasks
            )
        )
        return candidates.withColumn("value", F.nanvl("value", F.lit(None)))

    def _route(
        self,
        queries: DataFrame,
        pilot_index: DonorIndex,
        cells: BoxTree,
        regions: list[int],
        space: _ScaledSpace,
    ) -> DataFrame:
        """Add each query's nearest pilot donors, the resulting distance bound and the regions that may have closer donors."""
        broadcast = queries.sparkSession.sparkContext.broadcast((pilot_index, cells))

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index, tree = broadcast.value
            for batch in batches:
                searches = Searches.begin(
                    space.points(batch),
                    batch["wanted"].to_numpy(),
                    self.neighbours,
                    self.slack,
                )
                index.improve(searches)
                results = {
                    "distance": searches.distances,
                    "donor": searches.donors,
                    "value": searches.values,
                }
                candidate_regions = [set() for _ in range(len(batch))]
                for cell, query_idx in tree.reach(searches):
                    for i in query_idx.tolist():
                        candidate_regions[i].add(regions[cell])
                yield _with_columns(
                    batch,
                    **{
                        name: _to_list_array(matrix) for name, matrix in results.items()
                    },
                    limit=pa.array(searches.distances[:, -1]),
                    limit_id=pa.array(searches.donors[:, -1]),
                    regions=pa.array(
                        map(sorted, candidate_regions), pa.list_(pa.int32())
                    ),
                )

        result_schema = (
            "distance array<double>, donor array<bigint>, value array<double>"
        )
        query_schema = "id bigint, numbers array<double>, wanted int"
        queries = queries.selectExpr("BIGINT(id) AS id", "numbers", "wanted")
        return queries.mapInArrow(
            route_batches,
            f"{query_schema}, {result_schema}, limit double, limit_id bigint, regions array<int>",
        )

    def _search_regions(
        self,
        donors: DataFrame,
        region_sizes: dict[int, int],
        queries: DataFrame,
        space: _ScaledSpace,
        num_tasks: int,
    ) -> DataFrame:
        """Search each region. Oversized regions are split into donor shards and query slices, and every pair is searched."""
        split_counts = {
            "shard": _region_split_count(region_sizes, self.layout.donors_per_task),
            "slice": _region_split_count(
                dict(queries.groupBy("region").count().collect()),
                self.layout.gaps_per_task,
            ),
        }

        def salt_and_group(
            rows: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            rows = rows.withColumn(
                salt_col, F.pmod(F.hash("id"), split_counts[salt_col])
            )
            rows = rows.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), split_counts[replica_col] - 1)),
            )
            return rows.repartition(num_tasks, "region", *split_counts).groupBy(
                "region", *split_counts
            )

        def search_group(donor_table: pa.Table, query_table: pa.Table) -> pa.Table:
            limits = query_table["limit"].to_numpy(), query_table["limit_id"].to_numpy()
            col_idx = query_table["wanted"].to_numpy()
            searches = Searches.begin(
                space.points(query_table), col_idx, self.neighbours, self.slack, limits
            )
            if len(query_table):
                space.donors(donor_table, self.slack).improve(searches)
            match_idx = np.nonzero(~np.isnan(searches.values))
            results = {
                "distance": searches.distances,
                "donor": searches.donors,
                "value": searches.values,
            }
            matched_queries = query_table.select(["id", "wanted"]).take(match_idx[0])
            return _with_columns(
                matched_queries,
                **{
                    name: pa.array(matrix[match_idx])
                    for name, matrix in results.items()
                },
            )

        return (
            salt_and_group(donors, "shard", "slice")
            .cogroup(salt_and_group(queries, "slice", "shard"))
            .applyInArrow(search_group, FINDS)
        )


def _with_columns(
    rows: pa.RecordBatch | pa.Table, **columns: pa.Array
) -> pa.RecordBatch | pa.Table:
    return rows.from_arrays(
        [*rows.columns, *columns.values()], [*rows.schema.names, *columns]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _place(donors: DataFrame, cells: BoxTree, space: _ScaledSpace) -> DataFrame:
    broadcast = donors.sparkSession.sparkContext.broadcast(cells)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_columns(
                batch, cell=pa.array(broadcast.value.leaf_of(space.points(batch)))
            )

    donors = donors.selectExpr("BIGINT(id) AS id", "numbers")
    return donors.mapInArrow(assign_cells, "id bigint, numbers array<double>, cell int")


def _measure(
    assigned_df: DataFrame, space: _ScaledSpace
) -> tuple[dict[int, Box], dict[int, int]]:
    """Return each cell's bounding box and donor count. The pilot sample size bounds the number of cells collected."""

    def aggregate_per_axis(agg_func: str) -> Column:
        agg_exprs = (
            f"{agg_func}(nanvl(numbers[{axis}], NULL))"
            for axis in range(len(space.centres))
        )
        return F.expr(f"array({', '.join(agg_exprs)})")

    boxes, sizes = {}, {}
    stats_df = assigned_df.groupBy("cell").agg(
        aggregate_per_axis("min"),
        aggregate_per_axis("max"),
        aggregate_per_axis("count"),
        F.min("id"),
        F.count("*"),
    )
    for cell, low, high, non_null_counts, min_id, size in stats_df.collect():
        boxes[cell], sizes[cell] = (
            Box(
                space.scale(low),
                space.scale(high),
                np.equal(non_null_counts, size),
                min_id,
            ),
            size,
        )
    return boxes, sizes


def _region_split_count(sizes: dict[int, int], rows_per_split: int) -> Column:
    split_counts = {
        region: math.ceil(size / rows_per_split)
        for region, size in sizes.items()
        if size > rows_per_split
    }
    return F.coalesce(map_lookup(F.col("region"), split_counts, "int", "int"), F.lit(1))
