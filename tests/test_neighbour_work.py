"""Tests that the neighbour search prunes candidate pairs, avoids row-by-row conversion and handles edge cases."""

import math

import numpy as np
import pytest

from sundown.operators import neighbours
from sundown.operators.box_tree import DonorIndex, Searches
from sundown.operators.neighbours import NeighbourImputer


def test_unbounded_search_prunes_candidates_before_ranking(monkeypatch):
    pair_counts, offer = [], Searches.offer
    monkeypatch.setattr(
        Searches,
        "offer",
        lambda self, *args: pair_counts.append(len(args[0])) or offer(self, *args),
    )
    donors, queries = np.split(np.random.default_rng(0).normal(size=(328, 4)), [128])
    queries[:, 0] = np.nan
    searches = Searches.begin(queries, np.zeros(len(queries), int), 5, 1.0)
    DonorIndex(np.arange(len(donors)), donors, donors).improve(searches)
    assert searches.donors.tolist() == [
        np.nansum((donors - row) ** 2, axis=1).argsort()[:5].tolist() for row in queries
    ]
    assert sum(pair_counts) <= 6 * len(queries)


def test_plans_avoid_array_sort_keys_and_pandas_conversion(spark, monkeypatch, capsys):
    materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours, "materialize", lambda df: df.explain() or materialize(df)
    )
    df = spark.range(50).selectExpr(
        "id", "DOUBLE(id) AS a", "DOUBLE(nullif(id % 7, 0)) AS b"
    )
    NeighbourImputer(["a", "b"]).gaps(df, "id").explain()
    plans = capsys.readouterr().out
    assert "Pandas" not in plans and "transform(numbers" not in plans


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], set()),
        (
            [(1, 1.0, None), (2, None, None), (3, None, 4.0)],
            {(1, "b", 4), (2, "a", 1), (2, "b", 4), (3, "a", 1)},
        ),
        (
            [(None, 0.0, None), (2, -0.0, 3.0), (2, -0.0, 3.0), (3, 0.0, 9.0)],
            {(None, "b", 5)},
        ),
    ],
    ids=["no rows", "no shared number", "null and repeated ids"],
)
def test_imputation_edge_cases(spark, rows, expected):
    result_df = NeighbourImputer(["a", "b"]).gaps(
        spark.createDataFrame(rows, "id int, a double, b double"), "id"
    )
    assert set(result_df.drop("donors").collect()) == expected


def test_donor_nan_is_treated_as_missing(spark):
    rows = [
        (0, 0.0, None),
        *((n, float(n), math.nan if n % 2 else float(n)) for n in range(1, 40)),
    ]
    imputer = NeighbourImputer(["a", "b"], scaler=neighbours.Scaler(["a", "b"], {}, {}))
    result_df = imputer.gaps(
        spark.createDataFrame(rows, "id bigint, a double, b double"), "id"
    )
    assert result_df.collect() == [(0, "b", [2, 4, 6, 8, 10], 6.0)]
