"""Find near-duplicate documents using MinHash LSH, signature filtering and exact Jaccard similarity of word shingles.

Identical shingle sets are deduplicated before the search. Signature matches only define candidate clusters; the final
edges are recomputed within each cluster from the full shingle sets. No stage materializes all pairs in a group.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import (
    TokenizedTexts,
    binary_array_to_matrix,
    apply_text_udf,
    sorted_distinct,
)
from sundown.llm.columns import DOC_ID, TEXT, text_hash
from sundown.llm.components import connected_components
from sundown.llm.groups import (
    LinkPredicate,
    filter_multi_member_groups,
    find_spanning_edges,
)

# Odd multipliers derived from the golden ratio, for 64-bit and 32-bit hash mixing.
MIX_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_32 = np.uint32(0x9E3779B1)
SHINGLES_AT_ONCE = 512
SIGNATURES_PER_BLOCK = 2048
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 1 << 19
# Signature similarity may fall at most this many standard deviations below the threshold.
SIGNATURE_SLACK = 4.5


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and shingles are stored as 64-bit hashes. With the default
    ``bands`` and ``rows`` per band, the false negative rate is 1 in 40,000 at exactly 75% similarity and 1 in 7 million
    at 80%.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes: one if it has under ``width`` words, none if it has no words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        # Zero-pad each text so that shingles don't cross into the next one.
        starts = words.offsets + self.width * np.arange(len(words.offsets))
        padded_hashes = np.zeros(starts[-1] + self.width, np.uint64)
        padded_hashes[np.arange(len(words.codes)) + self.width * words.owners()] = (
            words.hashes()
        )
        shingles = np.zeros(starts[-1], np.uint64)
        for shift in range(self.width):
            shingles = (shingles ^ (shingles >> 29)) * MIX_64 + padded_hashes[
                shift : shift + starts[-1]
            ]
        counts = np.minimum(
            words.counts(), np.maximum(words.counts() - self.width + 1, 1)
        )
        return [
            sorted_distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, digest and signature (one byte of the minimum of each hash ``a * x + b``)."""
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.bands * self.rows, 1)
        )
        multipliers, offsets = (multipliers | 1).astype(np.uint32), offsets.astype(
            np.uint32
        )

        def compute_signature(shingles: np.ndarray) -> bytes:
            keys = shingles.astype(np.uint32)
            min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
            for start in range(0, len(keys), SHINGLES_AT_ONCE):
                hashed = multipliers * keys[start : start + SHINGLES_AT_ONCE]
                min_hashes = np.minimum(
                    min_hashes, np.add(hashed, offsets, out=hashed).min(axis=1)
                )
            return (min_hashes * MIX_32 >> 24).astype(np.uint8).tobytes()

        sets = self.shingle_sets(texts)
        fields = [
            list(map(func, sets))
            for func in (len, xxhash.xxh3_128_digest, compute_signature)
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in self.shingle_sets(texts)], pa.binary()
        )

    def buckets(self) -> Column:
        band_hash = (
            f"xxhash64(band, substring(signature, band * {self.rows} + 1, {self.rows}))"
        )
        return F.expr(f"transform(sequence(0, {self.bands - 1}), band -> {band_hash})")

    def compare_signatures(self, payloads: pa.Array) -> LinkPredicate:
        signatures = binary_array_to_matrix(payloads)
        threshold = self.percent / 100
        n_hashes = self.bands * self.rows
        min_matches = n_hashes * threshold - SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        return (
            lambda left, right: (signatures[left, None] == signatures[right]).sum(
                axis=2, dtype=np.uint16
            )
            >= min_matches
        )

    def compare_sets(self, payloads: pa.Array) -> LinkPredicate:
        sets = [np.frombuffer(payload, np.uint64) for payload in payloads.to_pylist()]
        sizes = np.array(list(map(len, sets)))
        intersection_sizes = _pairwise_intersection_sizes(sets)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            n_shared = intersection_sizes[np.ix_(left, right)].astype(np.int64)
            return 100 * n_shared >= self.percent * (
                sizes[left, None] + sizes[right] - n_shared
            )

        return meets_threshold


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the compared ``text_hash`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Null, empty and blank texts never match. Texts are compared in full, regardless of length. Rows with the same id are
    deduplicated to the one with the smallest text hash, and rows with a null id are dropped. Empty input returns an
    empty result. Other columns are ignored.
    """
    sketch = apply_text_udf(
        minhash.sketches, "n_shingles long, digest binary, signature binary"
    )
    rows = docs.where(F.isnotnull(DOC_ID)).select(
        _node_id(), text_hash().alias("text_hash"), sketch.alias("sketch")
    )
    sketches = materialize(
        _min_row_per_key(rows.select("id", "text_hash", "sketch.*"), "id")
    )
    unique_sketches = materialize(
        _min_row_per_key(sketches.where("n_shingles > 0"), "digest")
    )

    bucket_entries = unique_sketches.select(
        F.explode(minhash.buckets()).alias("group"), "id", F.lit(1).alias("weight")
    )
    buckets = materialize(
        filter_multi_member_groups(bucket_entries, SIGNATURES_PER_BLOCK)
    )
    signatures = buckets.join(
        unique_sketches.selectExpr("id", "signature AS payload"), "id"
    )
    clusters = connected_components(
        find_spanning_edges(signatures, minhash.compare_signatures)
    )
    candidates = materialize(
        clusters.join(unique_sketches.select("id", "text_hash", "n_shingles"), "id")
    )

    texts = _lookup_docs(
        docs.select(DOC_ID, TEXT), candidates.withColumnRenamed("id", DOC_ID)
    )
    shingle_sets = texts.select(
        _node_id(), apply_text_udf(minhash.packed_sets, "binary").alias("payload")
    )
    members = filter_multi_member_groups(
        _build_verification_groups(candidates, buckets), SHINGLES_PER_BLOCK
    ).join(shingle_sets, "id")
    components = connected_components(
        find_spanning_edges(members, minhash.compare_sets)
    )

    digest_components = unique_sketches.join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component_exprs = (
        "coalesce(component, id) AS component_id",
        "component_id = id AS kept",
    )
    return sketches.join(digest_components, "digest", "left").selectExpr(
        f"id AS {DOC_ID}", "n_shingles", *component_exprs, "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one full row for the smallest id in each near-duplicate group. All rows with a null id are kept."""
    representatives = find_near_duplicates(docs, minhash).where("kept")
    return _lookup_docs(docs, representatives).union(docs.where(F.isnull(DOC_ID)))


def _node_id() -> Column:
    return F.col(DOC_ID).cast("long").alias("id")


def _min_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    value_cols = [name for name in rows.columns if name != key]
    return (
        rows.groupBy(key)
        .agg(F.min(F.struct(*value_cols)).alias("least"))
        .select(key, "least.*")
    )


def _lookup_docs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one ``docs`` row per id and text hash in ``wanted``. Deduplication reuses the join's sort order."""
    join_keys = [DOC_ID, "text_hash"]
    rows = docs.select(
        DOC_ID, text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    return (
        rows.join(wanted.select(*join_keys).hint("merge"), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _build_verification_groups(candidates: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep small or dense clusters whole to shuffle each set only once; split large, sparse ones by LSH bucket."""
    members = buckets.join(candidates, "id")
    cluster_stats = members.groupBy("component").agg(
        F.sum("size").alias("pairs"), F.count_distinct("id").alias("members")
    )
    sparse_clusters = materialize(
        cluster_stats.where(f"members > {SETS_PER_BLOCK} AND pairs / members < members")
    )
    groups = members.join(sparse_clusters, "component", "left").selectExpr(
        "xxhash64(component, IF(pairs IS NULL, NULL, group)) AS group",
        "id",
        f"least(greatest(n_shingles, {SHINGLES_PER_BLOCK // SETS_PER_BLOCK}), {SHINGLES_PER_BLOCK}) AS weight",
    )
    return materialize(groups.distinct())


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size for each pair of different sets, using only elements found in multiple sets."""
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
    order = np.argsort(elements)
    is_duplicate = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[order][is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_AT_ONCE]))
        incidence = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
