"""Tests for distributed training, persistence and scoring of random forests too large for the driver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sundown.models import large_forest
from sundown.models.families import fit_model, load_model
from sundown.models.large_forest import LargeForest
from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.models.trees import TreeModel
from tests.support import r_squared


@pytest.fixture(scope="module")
def matrix(spark) -> Matrix:
    features_df = spark.range(4000, numPartitions=2).selectExpr(
        "id", *(f"pmod(hash(id, '{n}'), 20) AS {n}" for n in "abc")
    )
    label_expr = f"a * b / 7 + 30 * sin(c * c) + hash(id) / 1e9 AS {LABEL}"
    df = features_df.selectExpr(
        "id", f"array(FLOAT(a), FLOAT(b), FLOAT(c)) AS {FEATURES}", label_expr
    )
    return Matrix(df, ["id"], ["a", "b", "c"], {"c": 20})


def predictions(model, matrix: Matrix):
    return (
        model.predict(matrix.rows, F.col(FEATURES), "days").toPandas().sort_values("id")
    )


def test_tree_built_from_subtrees_matches_mllib(matrix, monkeypatch):
    monkeypatch.setattr(large_forest, "MOST_BRANCH_VALUES", 3000)
    monkeypatch.setattr(large_forest, "MOST_BRANCH_VISITS", 1500)
    params = {
        "trees": 1,
        "max_depth": 6,
        "min_samples_leaf": 25,
        "max_features": "all",
        "bootstrap": False,
    }
    forest = LargeForest.fit(matrix, params, 42)
    expected = TreeModel.fit(matrix, "rf", params, 42)
    assert forest.branches.count() > 3
    assert np.allclose(
        predictions(forest, matrix).days, predictions(expected, matrix).days
    )
    assert forest.importances() == pytest.approx(expected.importances())


def test_large_forest_round_trips_through_parquet(spark, matrix, monkeypatch, tmp_path):
    monkeypatch.setattr(large_forest, "MOST_DRIVER_LEAVES", 1000)
    params = {"trees": 4, "max_depth": None, "max_features": "sqrt"}
    assert not large_forest.exceeds_driver_capacity(matrix, params | {"max_depth": 7})
    forest = fit_model(matrix.where(F.col("id") >= 500), "rf", params, 42)
    forest.save(spark, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/branches").count() == 4
    holdout = matrix.where(F.col("id") < 500)
    scored = predictions(forest, holdout)
    assert len(scored) == 500 and r_squared(scored.label, scored.days) > 0.9
    assert list(
        predictions(load_model(spark, str(tmp_path), "rf"), holdout).days
    ) == list(scored.days)
