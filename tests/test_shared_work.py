"""Verify that intermediate results shared by several job steps are computed only once."""

from pyspark.ml.functions import array_to_vector

from sundown.jobs import retraining
from sundown.jobs.training import Settings, fit_models
from sundown.models import model_set, trees
from sundown.operators import extracts
from sundown.plans import inputs


def test_completion_forecast_deduplicates_snapshots_once(
    spark, tiny, tmp_path, monkeypatch
):
    calls = []
    original_latest_orders = extracts.latest_orders
    monkeypatch.setattr(
        extracts,
        "latest_orders",
        lambda df: calls.append(df) or original_latest_orders(df),
    )
    retraining.forecast_completions(
        inputs.extracts(spark, tiny), str(tmp_path), Settings(models=["gb"], trees=1)
    )
    assert len(calls) == 1


def test_tree_models_share_one_feature_vector_with_precomputed_indicators(
    spark, tiny, monkeypatch, capsys
):
    labelled_df = inputs.labelled(inputs.feedback(spark, tiny))
    calls = []
    models = fit_models(labelled_df, ["row_id"], Settings(trees=1))
    for module in (model_set, trees):
        monkeypatch.setattr(
            module,
            "array_to_vector",
            lambda array: calls.append(array) or array_to_vector(array),
        )
    models.score(labelled_df, ["row_id"]).explain()
    assert len(calls) == 1 and "zip_with" not in capsys.readouterr().out
