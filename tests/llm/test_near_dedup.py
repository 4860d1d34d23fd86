import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from sundown.llm import near_dedup, queries
from sundown.llm.batches import binary_array_to_matrix
from sundown.llm.near_dedup import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    find_connected_components,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import sql_frame


def brute_force_near_duplicates(rows) -> list[tuple[int, int, int, bool]]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return sorted(
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in find_connected_components(shingles, edges).items()
    )


def run_near_dedup(spark, rows) -> list[tuple]:
    return sorted(
        map(
            tuple,
            find_near_duplicates(documents(spark, rows)).drop("text_hash").collect(),
        )
    )


def test_query_matches_brute_force(spark, small):
    expected = brute_force_near_duplicates(
        sql_frame(small, "SELECT doc_id, text FROM documents").itertuples(index=False)
    )
    assert not all(row[3] for row in expected)
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, small).collect()))
        == expected
    )


def test_jaccard_threshold_transitive_matches_and_large_groups_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SIGNATURES_PER_BLOCK", 32)
    monkeypatch.setattr(near_dedup, "SETS_PER_BLOCK", 32)
    rng = random.Random(3)
    boundary, chain, base, long_doc = (
        random_words(rng, count) for count in (104, 900, 70, 60_000)
    )
    texts = [boundary, boundary[:79], boundary[26:], long_doc, long_doc[5000:]] + [
        chain[start : start + 100] for start in range(0, 800, 8)
    ]
    for _ in range(150):
        edit_positions = set(rng.sample(range(70), rng.randint(1, 3)))
        texts.append(
            [
                f"new{len(texts)}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts = [" ".join(words) for words in texts]
    texts += [None, "", " \n", " \n", "A b", "a\tB\n", "b a", "É", "é", "a b c d e"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_near_duplicates(rows)
    component_by_doc = {row[0]: row[2] for row in expected}
    assert (
        component_by_doc[rows[0][0]]
        == component_by_doc[rows[1][0]]
        != component_by_doc[rows[2][0]]
    )
    assert run_near_dedup(spark, rows) == expected


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (None, "copy"),
        (None, "copy"),
        (1, "copy"),
        (1, "copy"),
        (2, None),
        (3, None),
        (4, "one"),
        (4, "two"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(doc_id, "Copy") for doc_id in range(10, 2000)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 0, 1, 2, 3, 4]
    assert run_near_dedup(spark, []) == []


def test_minhash_estimates_jaccard_similarity_with_expected_variance():
    rng, minhash = random.Random(4), MinHash()
    pairs = [
        (words, words[:79]) for words in (random_words(rng, 104) for _ in range(500))
    ]
    sketches = minhash.sketches(
        pa.array([" ".join(words) for pair in pairs for words in pair])
    )
    signatures = binary_array_to_matrix(sketches.field("signature"))
    matches = signatures[::2] == signatures[1::2]
    assert abs(matches.mean() - 0.75) < 0.01 and matches.mean(
        axis=1
    ).std() < 1.15 * np.sqrt(0.75 * 0.25 / 200)
    assert (
        matches.reshape(500, minhash.bands, minhash.rows).all(axis=2).any(axis=1).all()
    )
