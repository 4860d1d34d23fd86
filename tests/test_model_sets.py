"""Preprocessing and scoring tests: saved models are reproducible and each row is scored independently."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest

from sundown.jobs import scoring
from sundown.jobs.training import Settings, fit_models
from sundown.models import neural
from sundown.models.families import NEURAL_GRID, expand_grid
from sundown.models.matrix import FEATURES, Matrix, align_feature_array
from sundown.models.model_set import ModelSet
from sundown.models.selection import select_features
from sundown.models.stopping import Losses, best_step, run_with_early_stopping
from sundown.plans import inputs
from tests.support import assert_same_rows, r_squared

SETTINGS = Settings(models=("rf", "gb", "ridge"), trees=2, blends=True)


@pytest.fixture(scope="module")
def rows(spark, odd):
    return inputs.feedback(spark, odd)


@pytest.fixture(scope="module")
def model_set(rows) -> ModelSet:
    return fit_models(inputs.labelled(rows), ["row_id"], SETTINGS)


@pytest.fixture(scope="module")
def stored(spark, model_set, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    model_set.save(spark, str(model_dir))
    (model_dir / "99990101_unfinished").mkdir()
    return model_dir


@pytest.fixture(scope="module")
def scores(model_set, rows):
    return model_set.score(rows, ["row_id"]).checkpoint()


def test_dirty_rows_get_finite_predictions(rows, scores):
    predictions = scores.drop("row_id").toPandas()
    assert predictions.shape == (rows.count(), 5) and np.isfinite(predictions).all(
        axis=None
    )


def test_reloaded_models_reproduce_predictions_on_subset(spark, stored, rows, scores):
    subset_scores_df = ModelSet.load(spark, str(stored)).score(
        rows.where("row_id % 2 = 0"), ["row_id"]
    )
    assert_same_rows(subset_scores_df, scores.where("row_id % 2 = 0"))


def test_outcome_and_id_columns_do_not_leak_into_features(model_set, rows, scores):
    leakage_cols = [
        name
        for name in rows.columns
        if name.startswith(("disco_", "nasp_id", "cir_id", "cir_disc", "mig_"))
    ]
    assert_same_rows(
        model_set.score(rows.drop("prediction", *leakage_cols), ["row_id"]), scores
    )


def test_scoring_handles_unseen_categories_and_missing_columns(spark, model_set):
    unseen_df = spark.sql(
        "SELECT 1 AS row_id, 'NEVER SEEN' AS cir_tech_type, 1e300 AS margin"
    )
    assert np.isfinite(model_set.score(unseen_df, ["row_id"]).toPandas()).all(axis=None)


def test_manifest_contains_parameters_and_importances(stored, model_set):
    manifest = json.loads(next(stored.glob("*/manifest.json")).read_text())
    assert manifest["params"]["gb"]["trees"] == 2 and sum(
        manifest["importances"]["rf"].values()
    ) == pytest.approx(1)
    assert sum(model_set.blends["voting_ensemble"].weights) == pytest.approx(1)


def test_features_are_aligned_to_each_model(spark, model_set):
    df = spark.sql(f"SELECT array(1F, 2F, 3F) AS {FEATURES}")
    assert df.select(align_feature_array(["a", "b", "c"], ["c", "gone", "a"])).first()[
        0
    ] == [3, 0, 1]
    older_model = replace(model_set.models["ridge"], features=["margin", "gone"])
    counts = replace(model_set, models={"older": older_model}).alignment("older")
    assert counts == {"added": 1, "excluded": len(model_set.preprocessor.names) - 1}


def test_training_rejects_invalid_input(rows):
    with pytest.raises(ValueError, match="no usable rows"):
        fit_models(rows.limit(0), ["row_id"], SETTINGS)
    with pytest.raises(ValueError, match="margin, vendor"):
        fit_models(rows.drop("margin", "vendor"), ["row_id"], SETTINGS)
    with pytest.raises(ValueError, match="Unknown model svr"):
        fit_models(rows, ["row_id"], replace(SETTINGS, models=["svr"]))


@pytest.mark.parametrize("method", ["rf", "xgb", "lasso"])
def test_selection_drops_constant_and_collinear_features(spark, method):
    features_expr = (
        f"array(FLOAT(id % 7), FLOAT(id % 7 * 2), 1F, FLOAT(id % 5)) AS {FEATURES}"
    )
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", features_expr, "DOUBLE(id % 7 + id % 5) AS label"
    )
    selected = select_features(
        Matrix(df, ["id"], ["days", "twice", "constant", "other"]), method, 42, trees=10
    ).names
    assert selected in (["days", "other"], ["twice", "other"])


def test_early_stopping_counts_patience_from_first_minimum_loss():
    history = run_with_early_stopping(
        (Losses(0, loss) for loss in [5, 3, 4, 3, 6, 1]), patience=3
    )
    assert len(history) == 5 and best_step(history) == 2
    assert len(run_with_early_stopping(Losses(0, -step) for step in range(1000))) == 100


def test_network_averaged_across_partitions_learns_nonlinear_function(spark):
    ids_df = spark.range(12_000, numPartitions=6).where("id < 10000")
    features_df = ids_df.selectExpr(
        "id", "hash(id, 1) / 2e9 AS a", "hash(id, 2) / 2e9 AS b"
    )
    df = features_df.selectExpr(
        "id", f"array(FLOAT(a), FLOAT(b)) AS {FEATURES}", "30 + 20 * a * b AS label"
    )
    params = expand_grid(NEURAL_GRID)[0] | {"dropout": 0.0}
    network = neural.NeuralModel.fit(Matrix(df, ["id"], ["a", "b"]), params, seed=42)
    scored = network.predict(df, df[FEATURES], "days").toPandas()
    assert r_squared(scored.label, scored.days) > 0.95


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [3, 4, 2, 1]
    weights = rng.normal(size=29)
    features = rng.normal(size=(6, 3))
    labels = rng.normal(size=6)
    masks = [(rng.random((6, units)) < 0.7) / 0.7 for units in sizes[1:-1]]

    def mse_loss(perturbed_weights):
        return np.mean(
            (
                neural.forward(perturbed_weights, sizes, features, masks)[-1][:, 0]
                - labels
            )
            ** 2
        )

    numerical_grad = [
        (mse_loss(weights + step) - mse_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert neural.compute_gradient(
        weights, sizes, features, labels, masks
    ) == pytest.approx(numerical_grad, abs=1e-5)
