"""Tests comparing the nearest-neighbour search with a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from sundown.domain import MEASURE_COLUMNS
from sundown.operators.neighbours import PartitionLimits, NeighbourImputer
from sundown.plans import inputs, preparation
from tests.support import assert_same_rows

# Use low limits so that a few thousand rows are partitioned into many cells, shards and slices.
SMALL_LAYOUT = PartitionLimits(
    pilot_rows=150,
    cell_rows=64,
    fewest_pilot_rows_per_cell=8,
    donors_per_task=60,
    gaps_per_task=300,
)


def rank_candidate_donors(pdf: pd.DataFrame):
    """Yield (row ID, column, distances) for each missing value, with distances indexed by donor ID, nearest first."""
    scaled = (
        pdf / (pdf.quantile(0.75) - pdf.quantile(0.25)).replace(0, 1)
    ).sort_index()
    for row_id, row in scaled[scaled.isna().any(axis=1)].iterrows():
        distances = (
            np.sqrt(((scaled - row) ** 2).mean(axis=1))
            .round(9)
            .dropna()
            .sort_values(kind="stable")
        )
        for column in row.index[row.isna()]:
            yield row_id, column, distances[
                pdf[column].reindex(distances.index).notna()
            ]


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Edge-case data with heavy tails, many ties, constant and sparse columns, all-null rows and one-third duplicates."""
    rng, size = np.random.default_rng(3), 2400
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=size),
            "tailed": rng.standard_cauchy(size),
            "steps": rng.integers(0, 3, size).astype(float),
            "sparse": np.where(rng.random(size) < 0.85, 0, rng.exponential(50, size)),
            "constant": 1.0,
        },
        index=rng.permutation(size) - 100 + 2**60,
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0.08, 0.08, 0.08, 0.08, 0.01])
    pdf.iloc[:800] = [0.25, -1.5, 1, 0, 1]
    pdf.iloc[-3:] = np.nan
    return pdf


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pdf.rename_axis("id").reset_index()).replace(
        np.nan, None, list(pdf)
    )


@pytest.mark.parametrize("layout", [PartitionLimits(), SMALL_LAYOUT])
def test_exact_search_matches_brute_force(spark, awkward, layout):
    imputations = (
        NeighbourImputer(list(awkward), layout=layout)
        .gaps(to_spark_df(spark, awkward), "id")
        .collect()
    )
    imputations = {(row.id, row.feature): row for row in imputations}
    assert len(imputations) == awkward.isna().to_numpy().sum()
    for row_id, column, candidates in rank_candidate_donors(awkward):
        donors = sorted(candidates.index[:5])
        imputation = imputations[row_id, column]
        assert imputation.donors == donors
        assert imputation.imputed == pytest.approx(
            (awkward[column].loc[donors] if donors else awkward[column]).mean()
        )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_approximate_search_stays_within_distance_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = (
        inputs.feedback(spark, data_dir)
        .select("row_id", *MEASURE_COLUMNS)
        .toPandas()
        .set_index("row_id")
    )
    result = preparation.approx_knn_imputation(spark, data_dir).toArrow()
    imputations = {(row["row_id"], row["feature"]): row for row in result.to_pylist()}
    assert len(imputations) == pdf.isna().to_numpy().sum()
    for row_id, column, candidates in rank_candidate_donors(pdf):
        donors = imputations[row_id, column]["donors"]
        assert donors == sorted(set(donors)) and len(donors) == min(5, len(candidates))
        if donors:
            assert (
                candidates.loc[donors].max()
                <= 1.5 * candidates.iloc[len(donors) - 1] + 1e-8
            )
            assert imputations[row_id, column]["imputed"] == pytest.approx(
                pdf[column].loc[donors].mean()
            )
    assert_same_rows(preparation.approx_knn_imputation(spark, data_dir), result)


def test_imputation_preserves_non_null_values_and_handles_few_donors(spark):
    rows = [
        (1, 1.0, None, None),
        (2, 2.0, 4.0, None),
        (3, 9.0, 8.0, None),
        (4, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double")
    imputed_df = NeighbourImputer(["a", "b", "c"]).fill(df, "id")
    assert sorted(map(tuple, imputed_df.collect())) == [
        (1, 1, 6, None),
        rows[1],
        rows[2],
        (4, 4, 6, None),
    ]
