"""Find near-duplicate embeddings using learned binary codes, Hamming hash tables and exact cosine similarity.

Identical vectors are indexed once. The tables hold only codes; a vector is joined back only in buckets that contain a
nearby code. Buckets are compared in tiles, which emit edge counts and a spanning forest instead of every pair.

A very large cluster of near-duplicates would still take quadratic time. However, vectors within half the threshold
angle of a centroid form a clique, so its internal edges are counted from its size and skipped in the tiles.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import (
    matrix_to_binary_array,
    binary_array_to_matrix,
    matrix_to_list_array,
    map_slices,
    map_tiles,
    list_array_to_matrix,
)
from sundown.llm.components import connected_components
from sundown.llm.groups import (
    TILE,
    flood_fill,
    assign_block,
    into_tiles,
    filter_multi_member_groups,
    find_unresolved_groups,
)
from sundown.llm.hamming_index import HammingIndex
from sundown.llm.vectors import (
    VEC_ID,
    count_by_dimension,
    filter_by_dimension,
    rescale_rows,
    sample_vectors,
    normalize_rows,
    prepare_valid_vectors,
)

VECTORS_PER_BLOCK = 1024
TABLE_SHIFT = 32
CLIQUE_SEEDS = 512
MIN_SAMPLED_PER_CLIQUE = 8
NO_CLIQUE = -1
LINKS = "id long, root long, links long"


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    max_sample: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for every row.

    Pairs with similarity below ``cosine`` never match. Recall is approximately ``recall`` for pairs at the threshold,
    regardless of dataset size, and higher for more similar pairs. Only vectors of the same dimension are compared. Each
    dimension has its own index, which is fitted on at most ``max_sample`` vectors and covers all of that dimension.

    Vectors rejected by ``prepare_valid_vectors`` match nothing and are kept; rows with a null id get a null component.
    Rows that share an id are treated as one vector and get the same result. Empty input gives empty output. Other
    columns are ignored.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    vectors_df = prepare_valid_vectors(embeddings_df).withColumn("digest", digest)
    agg_cols = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(vectors_df.groupBy("digest").agg(*agg_cols))
    edges_df = embeddings_df.sparkSession.createDataFrame([], LINKS)
    for dimension, num_vectors in count_by_dimension(distinct_df).items():
        if num_vectors == 1:
            continue
        same_dimension_df = filter_by_dimension(distinct_df, dimension).drop("digest")
        sample = sample_vectors(same_dimension_df, max_sample)
        index = HammingIndex.fit(sample, num_vectors, cosine, recall)
        centres = _find_dense_centroids(sample, num_vectors, cosine)
        edges_df = edges_df.union(
            materialize(
                _find_similarity_edges(same_dimension_df, index, centres, cosine)
            )
        )

    components_df = (
        distinct_df.join(
            edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges_df.select("id", "root")), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
    )
    joined_df = embeddings_df.select(F.col(VEC_ID).cast("long").alias("id")).join(
        vectors_df.join(components_df, "digest"), "id", "left"
    )
    return joined_df.selectExpr(
        f"id AS {VEC_ID}",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "component_id <=> id AS kept",
    )


def _find_dense_centroids(
    sample: np.ndarray, num_vectors: int, cosine: float
) -> np.ndarray:
    """Return centroids of clusters estimated to exceed one block. They save work without changing the match criterion."""
    remaining, centres = normalize_rows(sample), []
    for seed_vector in remaining[:CLIQUE_SEEDS]:
        is_similar = remaining @ seed_vector >= cosine
        if is_similar.sum() > max(
            MIN_SAMPLED_PER_CLIQUE, VECTORS_PER_BLOCK * len(sample) / num_vectors
        ):
            centres.append(remaining[is_similar].mean(axis=0))
            remaining = remaining[~is_similar]
    return normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _find_similarity_edges(
    vectors_df: DataFrame, index: HammingIndex, centres: np.ndarray, cosine: float
) -> DataFrame:
    schema = "id long, copies long, clique long, code binary, keys array<int>"
    encoded_df = materialize(
        map_slices(vectors_df, partial(_encode, index, centres, cosine), schema)
    )
    entries_df = encoded_df.selectExpr(
        "id", "clique", "code", "1 AS weight", "posexplode(keys) AS (table, key)"
    )
    entries_df = entries_df.selectExpr(
        f"shiftleft(BIGINT(table), {TABLE_SHIFT}) + key AS group",
        "* EXCEPT (table, key)",
    )
    buckets_df = filter_multi_member_groups(entries_df, VECTORS_PER_BLOCK).withColumn(
        "block", assign_block()
    )
    schema = "group long, id long, blocks long, clique long, code binary"
    candidates_df = materialize(
        map_tiles(
            buckets_df, ["group", "block"], partial(_retrieve_candidates, index), schema
        )
    )

    in_clique = F.col("clique") != NO_CLIQUE
    main_cliques_df = (
        candidates_df.where(in_clique)
        .groupBy("group")
        .agg(F.mode("clique", deterministic=True).alias("main"))
    )
    members_df = candidates_df.join(materialize(main_cliques_df), "group", "left")
    # Materialize because a per-bucket count directly after the join would stop Spark from splitting skewed partitions.
    members_df = materialize(
        members_df.selectExpr("* EXCEPT (main)", "NOT (clique <=> main) AS loose")
    )
    tiles_df = into_tiles(members_df, find_unresolved_groups(members_df)).join(
        vectors_df, "id"
    )
    reranked_df = map_tiles(tiles_df, TILE, partial(_rerank, index, cosine), LINKS)

    cliques_df = (
        encoded_df.where(in_clique)
        .groupBy("clique")
        .agg(F.min("id").alias("root"), F.sum("copies").alias("size"))
    )
    return reranked_df.union(
        encoded_df.join(F.broadcast(cliques_df), "clique").selectExpr(
            "id", "root", "size - copies"
        )
    )


def _encode(
    index: HammingIndex, centres: np.ndarray, cosine: float, rows: pa.RecordBatch
) -> pa.RecordBatch:
    vectors = list_array_to_matrix(rows["vector"])
    clique_ids = np.full(len(rows), NO_CLIQUE)
    for clique_id, similarities in enumerate(centres @ normalize_rows(vectors).T):
        clique_ids[
            (clique_ids == NO_CLIQUE)
            & (similarities > math.cos(math.acos(cosine) / 2) + 1e-9)
        ] = clique_id
    codes = index.codes(vectors)
    encoded_cols = {
        "clique": clique_ids,
        "code": matrix_to_binary_array(codes),
        "keys": matrix_to_list_array(index.keys(codes)),
    }
    return pa.record_batch({"id": rows["id"], "copies": rows["copies"], **encoded_cols})


def _retrieve_candidates(index: HammingIndex, block: pa.RecordBatch) -> pa.RecordBatch:
    """Keep rows with another code within the Hamming radius. Multi-block buckets are filtered later, per tile."""
    block, codes = block.select(
        ["group", "id", "blocks", "clique", "code"]
    ), binary_array_to_matrix(block["code"])
    return (
        block
        if block["blocks"][0].as_py() > 1
        else block.filter(index.within_radius(codes, codes).sum(axis=1) > 1)
    )


def _rerank(index: HammingIndex, cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify a tile's candidate pairs by exact cosine similarity, and return each matched vector's root and edge count.

    Each pair is assigned to one tile of the first table in which it shares a key, so it is counted only once.
    """
    ids, copies, block_ids, clique_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "clique")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    codes = binary_array_to_matrix(tile["code"])
    vectors = rescale_rows(list_array_to_matrix(tile["vector"]))
    pair_mask = index.within_radius(codes[left], codes[right])
    pair_mask &= (clique_ids[left, None] != clique_ids[right]) | (
        clique_ids[right] == NO_CLIQUE
    )
    for keys in index.keys(codes).T[: tile["group"][0].as_py() >> TABLE_SHIFT]:
        pair_mask &= keys[left, None] != keys[right]
    norms = np.linalg.norm(vectors, axis=1)
    pair_mask &= (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right]) >= cosine
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = pair_mask
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    roots = flood_fill(
        lambda sources, targets: adjacency[np.ix_(sources, targets)], matched_indices
    )
    edge_counts = np.array(
        [copies[adjacency[i]].sum() for i in matched_indices], np.int64
    )
    return pa.record_batch(
        {"id": ids[matched_indices], "root": ids[roots], "links": edge_counts}
    )
