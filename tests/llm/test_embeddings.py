import numpy as np
import pytest

from sundown.llm import embedding_dedup, nearest, queries
from sundown.llm.embedding_dedup import find_embedding_duplicates
from sundown.llm.hamming_index import HammingIndex
from sundown.llm.nearest import OneBitQuantiser, nearest_neighbours, unpack_signs
from sundown.llm.vectors import normalize_rows
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import sql_frame

NAN, INFINITY = float("nan"), float("inf")
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0, -0.0],
    [1.0, None, 0.0],
    [1.0, NAN, 0.0],
    [1.0, -INFINITY, 0.0],
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def rotate_vectors(rng, unit_vectors: np.ndarray, cosines) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, query_ids, k: int
) -> dict[tuple, float]:
    top_k = {}
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        top_k |= {
            (query_id, rank, ids[i]): scores[i] for rank, i in enumerate(top_indices, 1)
        }
    return top_k


def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 100)
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((900, 64)))
    perturbed = rotate_vectors(
        rng, base_vectors[:300], rng.uniform(0.85, 0.97, (300, 1))
    )
    cluster = rotate_vectors(
        rng, np.tile(base_vectors[400], (300, 1)), rng.uniform(0.96, 0.999, (300, 1))
    )
    vectors = np.vstack(
        [base_vectors, 3 * perturbed, cluster, np.tile(cluster[0], (500, 1))]
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    actual = (
        find_embedding_duplicates(embeddings(spark, enumerate(vectors.tolist())))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        actual.n_links <= adjacency.sum(axis=1)
    ).all() and actual.n_links.sum() >= 0.999 * adjacency.sum()
    expected = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (actual.component_id != actual.vec_id.map(expected)).sum() <= 1
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_large_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_dfs = []
    original = embedding_dedup.into_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "into_tiles",
        lambda *dfs: tile_dfs.append(original(*dfs)) or tile_dfs[-1],
    )
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((100, 64)))
    vectors = np.vstack(
        [
            base_vectors[1:],
            rotate_vectors(rng, np.tile(base_vectors[0], (8000, 1)), 0.995),
        ]
    )
    result_df = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert dict(result_df.groupBy("n_links").count().collect()) == {0: 99, 7999: 8000}
    assert result_df.where("kept").count() == 100 and tile_dfs[0].count() < 30 * 8000


@pytest.mark.parametrize(
    "population, shift", [(2000, 0.0), (50_000_000, 0.0), (2000, 1.0)]
)
def test_hamming_index_prunes_candidates_with_high_recall(population, shift):
    rng = np.random.default_rng(2)
    sample, held_out = (
        normalize_rows(rng.standard_normal((2000, 64)) + shift) for _ in range(2)
    )
    index = HammingIndex.fit(sample, population, 0.9, 0.999)
    codes = index.codes(held_out)
    rotated_codes = index.codes(rotate_vectors(rng, held_out, 0.9))
    in_radius = index.within_radius(codes, rotated_codes)
    assert (
        (index.keys(codes) == index.keys(rotated_codes)).any(axis=1)
        & in_radius.diagonal()
    ).mean() > 0.99
    assert (
        in_radius.mean() < 0.01
        and np.abs(np.unpackbits(codes, axis=1).mean(axis=0) - 0.5).max() < 0.08
    )


def test_dedup_handles_invalid_vectors_and_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (1, [1.0, 0.0, 0.0]),
        (2, [1e300, 1e299, 0.0]),
        (3, [0.0, 1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0, 0.0]),
        *enumerate(INVALID_EMBEDDINGS + INVALID_EMBEDDINGS, 10),
    ]
    expected = (
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False)]
        + [(row[0], 0, row[0], True) for row in rows[3:]]
    )
    actual = find_embedding_duplicates(embeddings(spark, rows)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert find_embedding_duplicates(embeddings(spark, [])).count() == 0


def test_dedup_only_links_vectors_of_same_dimension(spark):
    vectors = (
        [[1.0, 0.0, 0.0]] * 4
        + [[1.0, 0.1, 0.0]]
        + [[1.0, 0.0], [1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [1.0], [1.0]]
    )
    actual = sorted(
        find_embedding_duplicates(embeddings(spark, enumerate(vectors))).collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [(4, 0)] * 5 + [
        (2, 5)
    ] * 3 + [(0, 8), (1, 9), (1, 9)]
    assert [row.vec_id for row in actual if row.kept] == [0, 5, 8, 9]


def test_search_only_matches_vectors_of_same_dimension(spark):
    vectors = [
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 0.0],
        [3.0, 0.0, 0.0],
        [1.0, 2.0],
        [3.0, 4.0],
        [2.0],
        [-4.0],
        [1.0] * 4,
    ]
    df = embeddings(spark, enumerate(vectors))
    actual = sorted(
        nearest_neighbours(df, df.where("vec_id < 7"), 1).drop("rank").collect()
    )
    assert actual == [
        (0, 2, 3),
        (1, 2, 6),
        (2, 1, 6),
        (3, 4, 11),
        (4, 3, 11),
        (5, 6, -8),
        (6, 5, -8),
    ]


def test_queries_match_brute_force(spark, medium):
    embeddings_pdf = sql_frame(
        medium, "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id"
    )
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    expected = brute_force_top_k(ids, vectors, ids[ids % 20 == 0], 20)
    actual = {
        tuple(row[:3]): row.score
        for row in queries.nearest_embeddings(spark, medium).collect()
    }
    true_positives = {key[::2] for key in actual} & {key[::2] for key in expected}
    assert len(actual) == len(expected) and len(true_positives) >= 0.995 * len(expected)
    assert all(
        actual[key] == pytest.approx(expected[key], abs=1e-14)
        for key in actual.keys() & expected.keys()
    )
    groups = (
        queries.group_embedding_duplicates(spark, medium)
        .toPandas()
        .sort_values("vec_id")
    )
    assert list(groups.n_links) == list(
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9).sum(axis=1) - 1
    )


def test_quantiser_error_bounds_hold_and_prune_most_candidates():
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((20_000, 64)) + 0.3) * rng.uniform(
        0.5, 2, (20_000, 1)
    )
    query_vectors = normalize_rows(rng.standard_normal((50, 64)))
    quantiser = OneBitQuantiser.fit(vectors[:1000])
    codes, scales, error_bounds = quantiser.encode(vectors)
    estimates = quantiser.estimate(query_vectors, unpack_signs(codes), scales)
    exact = query_vectors @ vectors.T
    assert (
        abs((estimates - exact).mean()) < 0.02
        and (np.abs(estimates - exact) <= error_bounds).mean() > 0.995
    )
    assert (estimates + error_bounds >= np.sort(exact)[:, -20:-19]).mean() < 0.05


def test_multi_block_search_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(nearest, "NUMBERS_PER_QUERY_BLOCK", 3000)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((6000, 16)) * rng.uniform(0.2, 1, (6000, 1))
    vectors[::3] = 2 * vectors[1]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = {
        tuple(row[:3])
        for row in nearest_neighbours(df.where("vec_id % 20 = 0"), df, 5).collect()
    }
    expected = brute_force_top_k(np.arange(6000), vectors, range(0, 6000, 20), 5)
    assert len(actual) == len(expected) and len(actual & expected.keys()) >= 0.99 * len(
        expected
    )


def test_search_handles_invalid_vectors_and_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (1, [1.0, 0.0, 0.0]),
        (2, [-2.0, 1.0, 0.0]),
        (None, [1.0, 0.0, 0.0]),
    ]
    df = embeddings(spark, [*rows, (3, [1.0, 0.0]), *enumerate(INVALID_EMBEDDINGS, 10)])
    assert sorted(map(tuple, nearest_neighbours(df, df, 20).collect())) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert nearest_neighbours(df.limit(0), df, 20).count() == 0
    assert nearest_neighbours(df, df.limit(0), 20).count() == 0
