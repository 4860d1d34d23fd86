"""Validate, sample and normalize embedding vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import list_array_to_matrix
from sundown.llm.fitting import collect_sample, stratified_sample

VEC_ID = "vec_id"
EMBEDDING = "embedding"


def prepare_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return valid ``id`` and ``vector`` rows, deduplicated by id and materialized in the shared directory.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    If an id has several vectors, the lexicographically smallest is kept.
    """
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    vectors_df = embeddings_df.select(
        F.col(VEC_ID).cast("long").alias("id"), F.col(EMBEDDING).alias("vector")
    )
    vectors_df = vectors_df.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return materialize(vectors_df.groupBy("id").agg(F.min("vector").alias("vector")))


def count_by_dimension(vectors_df: DataFrame) -> dict[int, int]:
    """Count vectors by dimension. Only vectors of the same dimension can be compared."""
    return dict(sorted(vectors_df.groupBy(F.size("vector")).count().collect()))


def filter_by_dimension(vectors_df: DataFrame, dimension: int) -> DataFrame:
    return vectors_df.where(F.size("vector") == dimension)


def sample_vectors(vectors_df: DataFrame, limit: int) -> np.ndarray:
    """Sample at most ``limit`` vectors by hashing their ids. The input must not be empty."""
    sample_df = stratified_sample(
        vectors_df.withColumn("all", F.lit(True)), limit, "all", ["id"]
    )
    return list_array_to_matrix(collect_sample(sample_df, limit)["vector"])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that its largest absolute value is in [0.5, 1).

    The scaling is exact, and the result can be squared without overflow.
    """
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
