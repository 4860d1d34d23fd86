"""Maximum inner product search using randomly rotated one-bit codes with error bounds (Gao and Long, 2024).

A code and two scalars give an inner product estimate and its error margin. Exact scores are computed only for vectors
whose upper bound reaches a query's current ``k``-th best score. Each task holds one block of queries and streams one
stripe (hash partition) of the index, so the search takes O(queries x vectors) time in bounded memory.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.llm.batches import (
    Batches,
    matrix_to_binary_array,
    binary_array_to_matrix,
    map_sorted_groups,
    map_slices,
    list_array_to_matrix,
    iter_row_slices,
)
from sundown.llm.vectors import (
    VEC_ID,
    count_by_dimension,
    filter_by_dimension,
    sample_vectors,
    normalize_rows,
    prepare_valid_vectors,
)

MIN_CODE_BITS = 256
# Error margin, in standard deviations of the estimation error.
CONFIDENCE = 3.0
NUMBERS_PER_QUERY_BLOCK = 1 << 21
STRIPE_VECTORS = (1 << 10, 1 << 18)
FEWEST_STRIPES = 16
QUERIES_AT_ONCE = 128
NUMBERS_AT_ONCE = 1 << 18
FOUND = f"query_id long, {VEC_ID} long, score double"


@dataclass(frozen=True)
class OneBitQuantiser:
    """Encodes vectors as the signs of ``(vector - centre) @ rotation``, projecting short ones to a higher dimension."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> Self:
        dimension = sample.shape[1]
        n_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, dimension))
        ).Q
        return cls(sample.mean(axis=0), rotation.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed codes, bias-correcting scale factors and error margins for a unit-norm query."""
        residuals = vectors - self.centre
        n_bits = self.rotation.shape[1]
        norms = np.linalg.norm(residuals, axis=1)
        rotated = normalize_rows(residuals) @ self.rotation
        # Cosine similarity between each residual and its code.
        cosines = np.clip(
            np.abs(rotated).sum(axis=1), 1, math.sqrt(n_bits)
        ) / math.sqrt(n_bits)
        margins = (
            CONFIDENCE * norms * np.sqrt((1 - cosines**2) / (n_bits - 1)) / cosines
        )
        rounding_error = 1e-6 * (norms + np.linalg.norm(self.centre))
        return (
            np.packbits(rotated > 0, axis=1),
            norms / (cosines * math.sqrt(n_bits)),
            margins + rounding_error,
        )

    def estimate(
        self, unit_queries: np.ndarray, signs: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each unit query with each vector, given ``signs`` from ``unpack_signs``."""
        rotated = (unit_queries @ self.rotation).astype(np.float32)
        return rotated @ signs.T * scales + (unit_queries @ self.centre)[:, None]


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes, axis=1) * np.float32(2) - 1


def nearest_neighbours(
    queries: DataFrame, embeddings: DataFrame, k: int, max_sample: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query searches vectors of the same dimension, excluding its own id,
    and gets all of them if there are at most ``k``. Ties are broken by the smaller id. Each dimension has its own
    quantiser, centred on the mean of at most ``max_sample`` vectors; all vectors are indexed.

    Vectors rejected by ``prepare_valid_vectors`` are excluded from both inputs, and rows are deduplicated by id.
    Empty input returns an empty result. Other columns are ignored.
    """
    vectors = prepare_valid_vectors(embeddings)
    queries = prepare_valid_vectors(queries)
    candidates = embeddings.sparkSession.createDataFrame([], FOUND)
    vector_counts = count_by_dimension(vectors)
    for dimension, n_queries in count_by_dimension(queries).items():
        if dimension in vector_counts:
            n_blocks = math.ceil(
                n_queries * (dimension + 2 * k) / NUMBERS_PER_QUERY_BLOCK
            )
            max_stripes, min_stripes = (
                math.ceil(vector_counts[dimension] / size) for size in STRIPE_VECTORS
            )
            n_stripes = min(max_stripes, max(min_stripes, FEWEST_STRIPES))
            inputs = filter_by_dimension(queries, dimension), filter_by_dimension(
                vectors, dimension
            )
            candidates = candidates.union(
                _top_k_per_stripe(*inputs, n_blocks, n_stripes, k, max_sample)
            )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), VEC_ID)
    )
    return candidates.select("query_id", rank.alias("rank"), VEC_ID, "score").where(
        F.col("rank") <= k
    )


def _top_k_per_stripe(
    queries: DataFrame,
    vectors: DataFrame,
    n_blocks: int,
    n_stripes: int,
    k: int,
    max_sample: int,
) -> DataFrame:
    quantiser = OneBitQuantiser.fit(sample_vectors(vectors, max_sample))
    schema = f"{vectors.schema.toDDL()}, code binary, scale double, margin double"
    index = map_slices(vectors, partial(_encode, quantiser), schema)
    index = index.withColumn("stripe", _hash_partition_id(n_stripes)).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    queries = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "stripe", _explode_partition_ids(n_stripes)
    )
    tiles = queries.unionByName(index, allowMissingColumns=True).withColumn(
        "indexed", F.isnotnull("code")
    )
    return map_sorted_groups(
        tiles,
        ["block", "stripe"],
        ["indexed", "id"],
        partial(_search, quantiser, k),
        FOUND,
    )


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.hash("id"), F.lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _encode(quantiser: OneBitQuantiser, rows: pa.RecordBatch) -> pa.RecordBatch:
    codes, scales, margins = quantiser.encode(list_array_to_matrix(rows["vector"]))
    columns = {
        "code": matrix_to_binary_array(codes),
        "scale": scales,
        "margin": margins,
    }
    return pa.record_batch({"id": rows["id"], "vector": rows["vector"], **columns})


def _search(quantiser: OneBitQuantiser, k: int, tile: Batches) -> Batches:
    """Find each query's top ``k`` within one (block, stripe) tile. Query rows must precede index rows."""
    tagged_batches = (
        (flag, batch.filter(pc.equal(batch["indexed"], flag)))
        for batch in tile
        for flag in (False, True)
    )
    accumulators = []
    for is_indexed, group in groupby(
        filter(lambda item: len(item[1]), tagged_batches), key=itemgetter(0)
    ):
        batches = map(itemgetter(1), group)
        if not is_indexed:
            queries = pa.concat_batches(list(batches))
            starts = range(0, len(queries), QUERIES_AT_ONCE)
            accumulators = [
                _TopKAccumulator(quantiser, queries.slice(start, QUERIES_AT_ONCE), k)
                for start in starts
            ]
            continue
        for rows in iter_row_slices(batches):
            signs = unpack_signs(binary_array_to_matrix(rows["code"]))
            vectors = list_array_to_matrix(rows["vector"])
            for accumulator in accumulators:
                accumulator.consider(rows, signs, vectors)
    return (accumulator.found() for accumulator in accumulators)


class _TopKAccumulator:
    """Tracks the running top ``k`` vectors for each query in a small batch. A score of ``-inf`` marks an empty slot."""

    def __init__(self, quantiser: OneBitQuantiser, queries: pa.RecordBatch, k: int):
        self.quantiser, self.k = quantiser, k
        self.query_ids = queries["id"].to_numpy()
        self.queries = list_array_to_matrix(queries["vector"])
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def consider(
        self, rows: pa.RecordBatch, signs: np.ndarray, vectors: np.ndarray
    ) -> None:
        ids, scales, margins = (
            rows[name].to_numpy() for name in ("id", "scale", "margin")
        )
        estimates = self.quantiser.estimate(normalize_rows(self.queries), signs, scales)
        not_self = self.query_ids[:, None] != ids
        cutoff = self.scores[:, -1] / np.linalg.norm(self.queries, axis=1)
        if np.isneginf(cutoff).any() and len(ids) > self.k:
            # Until k vectors have been scored, use the k-th largest lower bound as the pruning cutoff.
            cutoff = np.fmax(
                cutoff,
                np.partition(np.where(not_self, estimates - margins, -np.inf), -self.k)[
                    :, -self.k
                ],
            )
        query_idx, row_idx = np.nonzero(
            not_self & ~(estimates + margins < cutoff[:, None])
        )
        n_chunks = 1 + len(query_idx) * vectors.shape[1] // NUMBERS_AT_ONCE
        chunks = zip(
            np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks)
        )
        scores = np.concatenate(
            [
                (self.queries[query_chunk] * vectors[row_chunk]).sum(axis=1)
                for query_chunk, row_chunk in chunks
            ]
        )
        is_candidate = scores >= self.scores[query_idx, -1]
        self._merge(
            query_idx[is_candidate], ids[row_idx[is_candidate]], scores[is_candidate]
        )

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        all_query_idx = np.arange(len(self.queries))
        query = np.concatenate([np.repeat(all_query_idx, self.k), query])
        ids = np.concatenate([self.ids.ravel(), ids])
        scores = np.concatenate([self.scores.ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        top_k_idx = order[
            np.searchsorted(query[order], all_query_idx)[:, None] + np.arange(self.k)
        ]
        self.ids, self.scores = ids[top_k_idx], scores[top_k_idx]

    def found(self) -> pa.RecordBatch:
        query_ids = np.repeat(self.query_ids, self.k)
        scores = self.scores.ravel()
        results = pa.record_batch(
            {"query_id": query_ids, VEC_ID: self.ids.ravel(), "score": scores}
        )
        return results.filter(~np.isneginf(scores))
