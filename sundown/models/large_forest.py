"""Random forests too large for the driver, trained with the PLANET approach (Panda et al., 2009).

Nodes with too many rows for one task are split using histograms aggregated by Spark. They form the top levels of the
trees (``trunks``). Rows are then shuffled by the trunk leaf they reach, and a single task builds the subtree below it.
The subtrees (``branches``) stay in a DataFrame and are cogrouped with the input rows at prediction time.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.execution import materialize, ship_package
from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.models.splits import NODE_DTYPE, Splitter, leaves
from sundown.models.trees import DEEPEST
from sundown.operators.sampling import random_number
from sundown.sources.files import exists, read_json, write_json

# Leaf limit for MLlib, which keeps the forest on the driver and sends it to the tasks on every iteration.
MOST_DRIVER_LEAVES = 200_000
# Limit on a subtree's row count times the number of candidate features per split.
MOST_BRANCH_VALUES = 1 << 20
MOST_BRANCH_VISITS = 500_000
# The defaults and the approximate sample size for bin edges match MLlib. The trees still train on all rows.
DEFAULTS = dict(
    max_depth=5,
    max_bins=32,
    max_features="auto",
    min_samples_leaf=1,
    subsample=1.0,
    bootstrap=True,
)
EDGE_ROWS = 10_000

STATE = "forest.json"


def _resolve_max_depth(params: Mapping) -> int:
    return min((DEFAULTS | params)["max_depth"] or DEEPEST, DEEPEST)


def exceeds_driver_capacity(matrix: Matrix, params: Mapping) -> bool:
    """Check whether the forest could exceed the driver's leaf limit. Depth and row count both bound a tree's leaves."""
    leaves_per_tree = MOST_DRIVER_LEAVES / params["trees"]
    return (
        2 ** _resolve_max_depth(params) > leaves_per_tree
        and matrix.rows.count() > leaves_per_tree
    )


def _num_features_per_split(strategy: str, features: int, trees: int) -> int:
    subset_sizes = {
        "all": features,
        "sqrt": math.sqrt(features),
        "log2": math.log2(features),
        "onethird": features / 3,
    }
    subset_sizes["auto"] = subset_sizes["onethird" if trees > 1 else "all"]
    requested = (
        subset_sizes[strategy]
        if strategy in subset_sizes
        else float(strategy) * (1 if strategy.isdigit() else features)
    )
    return min(max(math.ceil(requested), 1), features)


def _list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _build_splitter(matrix: Matrix, params: Mapping, seed: int) -> Splitter:
    max_bins = params["max_bins"]
    is_sampled = F.pmod(
        random_number(matrix.keys, seed, "edges"), F.lit(matrix.rows.count())
    ) < max(EDGE_ROWS, max_bins**2)
    sample = _list_array_to_matrix(
        matrix.rows.where(is_sampled)
        .select(FEATURES)
        .toArrow()[FEATURES]
        .combine_chunks()
    )

    def compute_bin_edges(name: str, values: np.ndarray) -> list[float]:
        distinct = (
            np.arange(matrix.levels[name])
            if name in matrix.levels
            else np.unique(values).astype(float)
        )
        if len(distinct) <= max_bins or name in matrix.levels:
            return ((distinct[:-1] + distinct[1:]) / 2).tolist()
        return np.unique(
            np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
        ).tolist()

    features_per_split = _num_features_per_split(
        params["max_features"].lower(), len(matrix.names), params["trees"]
    )
    is_categorical = [name in matrix.levels for name in matrix.names]
    return Splitter(
        list(map(compute_bin_edges, matrix.names, sample.T)),
        is_categorical,
        features_per_split,
        params["min_samples_leaf"],
    )


def _bootstrap_rows(
    matrix: Matrix, splitter: Splitter, params: Mapping, seed: int
) -> DataFrame:
    """Return each row's binned features, label and per-tree sample counts."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        draw_weights = rng.poisson if params["bootstrap"] else partial(rng.binomial, 1)
        for batch in batches:
            weights = draw_weights(
                params["subsample"], (len(batch), params["trees"])
            ).astype(np.int8)
            bins = splitter.pack(_list_array_to_matrix(batch[FEATURES]))
            yield pa.record_batch(
                {"bins": bins, LABEL: batch[LABEL], "weights": list(weights)}
            )

    train_df = matrix.rows.select(FEATURES, F.col(LABEL).cast("double"))
    return materialize(
        train_df.mapInArrow(
            sample_batches, f"bins binary, {LABEL} double, weights array<tinyint>"
        )
    )


def _compute_histogram(
    bagged: DataFrame,
    splitter: Splitter,
    nodes: np.ndarray,
    opened: np.ndarray,
    tried: np.ndarray,
):
    """Aggregate the histogram over all rows for the trunk nodes being split."""
    shape = 2, tried.size * splitter.bins

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            bins = splitter.unpack(batch["bins"].to_numpy(zero_copy_only=False))
            labels = batch[LABEL].to_numpy()
            for tree, weights in enumerate(_list_array_to_matrix(batch["weights"]).T):
                row_stats = np.stack([weights, weights * labels])
                sums += splitter.histogram(
                    bins, splitter.descend(nodes, bins, tree), row_stats, opened, tried
                )
        cells = np.flatnonzero(sums[0])
        yield pa.record_batch(
            {"cell": cells, "rows": sums[0, cells], "total": sums[1, cells]}
        )

    histogram_df = (
        bagged.mapInArrow(aggregate_partition, "cell bigint, rows double, total double")
        .groupBy("cell")
        .sum("rows", "total")
    )
    cells, *sums = (column.to_numpy() for column in histogram_df.toArrow().columns)
    histogram = np.zeros(shape)
    histogram[:, cells] = sums
    return histogram


def _route_to_subtrees(
    rows: DataFrame, splitter: Splitter, trunks: np.ndarray, trees: int
) -> DataFrame:
    """Explode each row into one per ``tree``, with the ID of the subtree (``branch``) that its ``bins`` route to."""

    @F.pandas_udf("array<int>")
    def find_subtree_ids(packed_bins: pd.Series) -> pd.Series:
        bins = splitter.unpack(packed_bins)
        return pd.Series(
            list(
                np.column_stack(
                    [splitter.descend(trunks, bins, tree) for tree in range(trees)]
                )
            )
        )

    return rows.select(
        "*", F.posexplode(find_subtree_ids("bins")).alias("tree", "branch")
    )


@dataclass(frozen=True)
class LargeForest:
    """A distributed random forest. ``trunks`` starts with the roots; ``branches`` holds the ``nodes`` below trunk leaves."""

    features: list[str]
    params: dict
    gains: list[float]
    splitter: Splitter
    trunks: np.ndarray
    branches: DataFrame

    @classmethod
    def fit(cls, matrix: Matrix, params: Mapping, seed: int) -> "LargeForest":
        spark, resolved_params, seed = (
            matrix.rows.sparkSession,
            DEFAULTS | params,
            seed % 2**64,
        )
        ship_package(spark)
        splitter = _build_splitter(matrix, resolved_params, seed)
        num_trees = params["trees"]
        max_depth = _resolve_max_depth(params)
        bagged_df = _bootstrap_rows(matrix, splitter, resolved_params, seed)
        max_subtree_rows = MOST_BRANCH_VALUES // splitter.tries
        weights_df = bagged_df.select(
            LABEL, F.posexplode("weights").alias("tree", "weight")
        )
        tree_totals = (
            weights_df.groupBy("tree")
            .agg(F.sum("weight"), F.sum(F.col("weight") * F.col(LABEL)))
            .collect()
        )
        roots = leaves(*np.array(sorted(tree_totals)).T[1:])
        histogram_fn = partial(_compute_histogram, bagged_df, splitter)
        trunks, depths, gains = splitter.grow(
            roots,
            histogram_fn,
            max_depth,
            max_subtree_rows,
            np.random.default_rng([seed, 0, 1]),
        )

        def fit_subtree(rows: pd.DataFrame) -> pd.DataFrame:
            subtree_id = rows["branch"].iloc[0]
            bins = splitter.unpack(rows["bins"])
            node_ids = np.zeros(len(rows), int)
            row_stats = np.stack([rows["weight"], rows["weight"] * rows[LABEL]])

            def compute_local_histogram(
                nodes: np.ndarray, opened: np.ndarray, tried: np.ndarray
            ) -> np.ndarray:
                node_ids[:] = splitter.descend(nodes, bins, node_ids)
                return splitter.histogram(bins, node_ids, row_stats, opened, tried)

            rng = np.random.default_rng([seed, subtree_id, 2])
            nodes, _, subtree_gains = splitter.grow(
                trunks[[subtree_id]],
                compute_local_histogram,
                max_depth - depths[subtree_id],
                0,
                rng,
            )
            return pd.DataFrame(
                {
                    "branch": [subtree_id],
                    "nodes": [nodes.tobytes()],
                    "gains": [subtree_gains],
                }
            )

        # A trunk leaf that still has too many rows could not be split, so it stays a leaf and no task needs its rows.
        subtree_ids = np.flatnonzero(
            (trunks["left"] == 0) & (trunks["rows"] < max_subtree_rows)
        ).tolist()
        routed_df = _route_to_subtrees(
            bagged_df, splitter, trunks, num_trees
        ).selectExpr("branch", "bins", LABEL, "weights[tree] weight")
        routed_df = routed_df.where(
            f"weight > 0 AND branch IN ({', '.join(map(str, subtree_ids)) or 'NULL'})"
        )
        num_partitions = max(
            num_trees, math.ceil(roots["rows"].sum() / max_subtree_rows)
        )
        grouped = routed_df.repartition(num_partitions, "branch").groupBy("branch")
        subtrees_df = materialize(
            grouped.applyInPandas(
                fit_subtree, "branch int, nodes binary, gains array<double>"
            )
        )
        for feature_index, gain in (
            subtrees_df.select(F.posexplode("gains"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            gains[feature_index] += gain
        return cls(
            list(matrix.names),
            dict(params),
            gains.tolist(),
            splitter,
            trunks,
            subtrees_df.drop("gains"),
        )

    def predict(self, df: DataFrame, features_col: Column, output: str) -> DataFrame:
        """Add predictions as ``output``. Large inputs are salted so that no task holds all the rows for one subtree."""
        ship_package(df.sparkSession)
        splitter = self.splitter
        trunks = self.trunks
        num_trees = self.params["trees"]

        @F.pandas_udf("binary")
        def bin_features(features: pd.Series) -> pd.Series:
            return pd.Series(splitter.pack(np.stack(features)))

        def predict_subtree(
            rows_pdf: pd.DataFrame, subtree_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            nodes = (
                np.frombuffer(subtree_pdf["nodes"].iloc[0], NODE_DTYPE)
                if len(subtree_pdf)
                else trunks[rows_pdf["branch"].iloc[:1]]
            )
            leaf_ids = splitter.descend(nodes, splitter.unpack(rows_pdf["bins"]))
            return rows_pdf[["_row"]].assign(days=nodes["value"][leaf_ids])

        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        num_salts = max(1, math.ceil(indexed_df.count() / MOST_BRANCH_VISITS))
        salted_rows = indexed_df.select(
            "_row",
            F.pmod(F.hash("_row"), num_salts).alias("slice"),
            bin_features(features_col).alias("bins"),
        )
        salted_rows = _route_to_subtrees(
            salted_rows, splitter, trunks, num_trees
        ).groupBy("branch", "slice")
        subtrees_df = self.branches.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS slice"
        )
        predictions_df = salted_rows.cogroup(
            subtrees_df.groupBy("branch", "slice")
        ).applyInPandas(predict_subtree, "_row bigint, days double")
        # Sum in sorted order so that floating-point rounding is deterministic across runs.
        total = F.aggregate(
            F.sort_array(F.collect_list("days")), F.lit(0.0), lambda acc, x: acc + x
        )
        scored_df = indexed_df.join(
            predictions_df.groupBy("_row").agg((total / num_trees).alias("_days")),
            "_row",
        )
        return scored_df.withColumn(output, F.col("_days")).drop("_row", "_days")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the error reduction, or equal shares if no tree has a split."""
        gains = np.array(self.gains) if any(self.gains) else np.ones(len(self.gains))
        return dict(zip(self.features, (gains / gains.sum()).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        # Limit records per file: each subtree takes megabytes, and readers load a whole batch of rows at once.
        self.branches.write.option("maxRecordsPerFile", 8).parquet(f"{folder}/branches")
        state = {"features": self.features, "params": self.params, "gains": self.gains}
        serialized_fields = {
            "splitter": asdict(self.splitter),
            "trunks": self.trunks.tolist(),
        }
        write_json(spark, f"{folder}/{STATE}", state | serialized_fields)

    @staticmethod
    def is_stored(spark: SparkSession, folder: str) -> bool:
        return exists(spark, f"{folder}/{STATE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LargeForest":
        state = read_json(spark, f"{folder}/{STATE}")
        parsed_fields = {
            "splitter": Splitter(**state["splitter"]),
            "trunks": np.array(list(map(tuple, state["trunks"])), NODE_DTYPE),
        }
        return cls(
            **(state | parsed_fields), branches=spark.read.parquet(f"{folder}/branches")
        )
