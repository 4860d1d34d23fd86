"""Tests that KNN imputation uses bounded memory and avoids shuffling incomplete rows for small donor sets."""

import tracemalloc

import numpy as np
import pandas as pd

from sundown.operators.box_tree import DonorIndex, Searches
from sundown.operators.neighbours import PartitionLimits, NeighbourImputer


def test_many_queries_in_one_leaf_use_bounded_memory():
    donors, queries = np.split(np.random.default_rng(0).normal(size=(4128, 50)), [128])
    queries[:, 0] = np.nan
    searches = Searches.begin(queries, np.zeros(len(queries), int), 5, 1.0)
    tracemalloc.start()
    DonorIndex(np.arange(len(donors)), donors, donors).improve(searches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100e6
    assert searches.donors.tolist() == [
        np.nansum((donors - row) ** 2, axis=1).argsort()[:5].tolist() for row in queries
    ]


def test_broadcast_imputation_matches_partitioned_search(spark, monkeypatch):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(300, 4)).round(1), columns=list("abcd"))
    pdf = pdf.mask(rng.random(pdf.shape) < [0.2, 0.2, 0.2, 0.99]).assign(
        squared=lambda x: x.a**2, none=np.nan
    )
    pdf.iloc[-1] = np.nan
    df = (
        spark.createDataFrame(pdf.rename_axis("id").reset_index())
        .replace(np.nan, None, list(pdf))
        .coalesce(1)
    )
    partitioned_result = (
        NeighbourImputer(list(pdf), layout=PartitionLimits(broadcast_values=0))
        .fill(df, "id")
        .collect()
    )
    monkeypatch.delattr(NeighbourImputer, "_search_regions")
    assert sorted(NeighbourImputer(list(pdf)).fill(df, "id").collect()) == sorted(
        partitioned_result
    )
