"""The numeric feature matrix used to train every model family."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import get_job_concurrency, materialize
from sundown.functions.constants import quoted
from sundown.operators.sampling import FOLDS, random_folds

FEATURES = "features"
LABEL = "label"
FOLD = "fold"

# Maximum cardinality for categorical tree splits. Features with more categories are treated as ordinal.
MOST_SET_CODES = 32
PARTITIONS = 2
# A row with about 150 features takes roughly 1 KB during training, which scans it hundreds of times.
MOST_TASK_ROWS = 160_000


def get_partition_count(rows: int) -> int:
    return math.ceil(rows / MOST_TASK_ROWS)


def pack_features(names: Sequence[str]) -> Column:
    """Combine the named columns into a single feature array."""
    return F.expr(f"array({', '.join(map(quoted, names))})").alias(FEATURES)


def unpack_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the feature array with one column per feature."""
    feature_exprs = (
        f"{FEATURES}[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    )
    return df.selectExpr(f"* EXCEPT ({FEATURES})", *feature_exprs)


def align_feature_array(available: Sequence[str], wanted: Sequence[str]) -> Column:
    """Reorder the array of ``available`` features to match ``wanted``, filling missing features with 0."""
    if list(available) == list(wanted):
        return F.col(FEATURES)
    feature_exprs = {
        name: f"{FEATURES}[{index}]" for index, name in enumerate(available)
    }
    return F.expr(
        f"array({', '.join(feature_exprs.get(name, 'FLOAT(0)') for name in wanted)})"
    )


@dataclass(frozen=True)
class Matrix:
    """Training data. ``rows`` holds the ``keys``, a ``label`` and a ``features`` array in the order of ``names``.

    ``levels`` gives the cardinality of each feature that trees split as categorical rather than by threshold.
    """

    rows: DataFrame
    keys: Sequence[str]
    names: Sequence[str]
    levels: Mapping[str, int] = field(default_factory=dict)

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits. Each caches its own copy of the rows, so a large matrix allows only a few."""
        return get_job_concurrency(
            self.rows.sparkSession, self.rows.rdd.getNumPartitions()
        )

    def settled(self, size: int, partitions: int = PARTITIONS) -> "Matrix":
        """Repartition and materialize the ``size`` rows, increasing ``partitions`` as needed for ``MOST_TASK_ROWS``."""
        return self.in_parts(max(partitions, get_partition_count(size)))

    def in_parts(self, num_partitions: int) -> "Matrix":
        """Repartition and sort by key so that seeded fits, which sample per partition, are reproducible on any cluster."""
        sorted_df = self.rows.repartition(
            num_partitions, *self.keys
        ).sortWithinPartitions(*self.keys)
        return replace(self, rows=materialize(sorted_df))

    def where(self, condition: Column) -> "Matrix":
        return replace(self, rows=self.rows.where(condition))

    def narrowed(self, names: Sequence[str]) -> "Matrix":
        return replace(
            self,
            rows=materialize(
                self.rows.withColumn(FEATURES, align_feature_array(self.names, names))
            ),
            names=names,
        )

    def with_folds(self, fold: Column) -> "Matrix":
        return replace(self, rows=self.rows.withColumn(FOLD, fold))

    def with_random_folds(self, seed: int, folds: int = FOLDS) -> "Matrix":
        return self.with_folds(random_folds(self.rows, self.keys, folds, seed))
