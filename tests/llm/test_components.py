import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sundown.llm.batches import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    TokenizedTexts,
    iter_text_slices,
)
from sundown.llm.components import connected_components
from sundown.llm.groups import filter_multi_member_groups, find_spanning_edges
from tests.llm.corpora import find_connected_components


def test_components_match_union_find(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(2000, 2400))]
    edges += [(rng.randrange(-100, 200), rng.randrange(-100, 200)) for _ in range(150)]
    edges = [edge for edge in edges if edge[0] != edge[1]]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7000, 7000), (7001, None)], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
    assert connected_components(edges_df.limit(0)).count() == 0


def test_spanning_edges_give_same_components_as_all_pairs(spark):
    """Use one large group with a dense cluster, a second cluster, and chains connected only across blocks."""

    def build_matcher(payloads):
        values = np.array([int(payload) for payload in payloads.to_pylist()])
        assert len(values) < 400
        return lambda left, right: np.abs(values[left, None] - values[right]) <= 3

    rng = random.Random(2)
    values = (
        [rng.randrange(3) for _ in range(600)]
        + [5000] * 200
        + rng.sample(range(1500), 400)
    )
    df = spark.createDataFrame(
        [(0, *row) for row in enumerate(values)], "group long, id long, value string"
    )
    members_df = df.select(
        "group",
        "id",
        F.lit(1).alias("weight"),
        F.col("value").cast("binary").alias("payload"),
    )
    edges = find_spanning_edges(
        filter_multi_member_groups(members_df, 100), build_matcher
    ).collect()
    matching_pairs = np.argwhere(
        np.abs(np.subtract.outer(values, values)) <= 3
    ).tolist()
    assert find_connected_components(
        range(len(values)), edges
    ) == find_connected_components(range(len(values)), matching_pairs)
    assert len(edges) < 2 * len(values)


def test_tokenizes_sliced_arrow_array():
    texts = ["skipped", " a  b\ta\n", "", "\v", "é x b"]
    tokenized = TokenizedTexts.of(pa.array(texts)[1:])
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        "a",
        "b",
        "a",
        "é x",
        "b",
    ]
    assert tokenized.owners().tolist() == [0, 0, 0, 3, 3]


def test_slices_cover_all_texts_within_size_limits():
    texts = pa.array(["a", "x" * (MAX_SLICE_BYTES + 1), *[""] * (MAX_SLICE_ROWS + 1)])
    assert [row_slice.stop for row_slice in iter_text_slices(texts)] == [
        1,
        2,
        MAX_SLICE_ROWS + 2,
        MAX_SLICE_ROWS + 3,
    ]
