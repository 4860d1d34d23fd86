"""End-to-end job tests that check holdout accuracy and the artifacts written to the output directory."""

import json

import numpy as np
import pandas as pd
import pytest

from sundown.domain import CIRCUIT_KEY, ORDER_KEY
from sundown.models.model_set import ModelSet
from sundown.plans import extracts_sql, jobs
from tests.support import assert_same_rows, r_squared, sql_frame

BASE_COLUMNS = ["prediction_rf", "prediction_gb", "prediction_xgb"]
VALID_FEEDBACK_SQL = "FROM feedback_rows WHERE prod_yr_mth BETWEEN 202301 AND 202412 AND disco_duration BETWEEN 1 AND 365"


def assert_same_keys(actual: pd.DataFrame, expected: pd.DataFrame, keys) -> None:
    assert sorted(actual[list(keys)].values.tolist()) == sorted(
        expected[list(keys)].values.tolist()
    )


def read_latest_report(output_dir, pattern: str) -> str:
    return max(output_dir.glob(pattern)).read_text()


@pytest.fixture(scope="module")
def extract(small) -> pd.DataFrame:
    return sql_frame(small, extracts_sql.TRAINING_EXTRACT)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Output directory shared by jobs that use the base models, so the models are trained only once."""
    return tmp_path_factory.mktemp("monthly")


@pytest.fixture(scope="module")
def fully_trained(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("full")
    return jobs.train_models_job(spark, small, str(output_dir)).toPandas(), output_dir


def test_full_training(spark, extract, fully_trained):
    result, output_dir = fully_trained
    assert_same_keys(result, extract[extract.disco_duration.between(1, 365)], ORDER_KEY)
    predictions = result.filter(like="prediction_")
    is_test = result.role == "test"
    assert abs(is_test.sum() - len(result) / 5) <= 5 and predictions[
        ~is_test
    ].isna().all(axis=None)
    assert predictions.shape[1] == 7 and np.isfinite(predictions[is_test]).all(
        axis=None
    )

    model_set = ModelSet.load(spark, f"{output_dir}/models")
    for name in model_set.names:
        r2 = r_squared(result.actual[is_test], result[f"prediction_{name}"][is_test])
        assert r2 > 0.2 and model_set.metrics[name]["r2"] == pytest.approx(r2)
    assert (
        len(model_set.models["rf"].features) < len(model_set.preprocessor.names)
        and len(model_set.cv_r2) == 5
    )
    best_model = max(model_set.names, key=lambda name: model_set.metrics[name]["r2"])
    assert f"by R2: {best_model}" in read_latest_report(
        output_dir, "training_summary_*.txt"
    )
    assert "selector_trees: 100" in read_latest_report(output_dir, "config_*.txt")


def test_trees_and_network_share_split_and_features(spark, small, tmp_path):
    result = jobs.trees_and_network_job(spark, small, str(tmp_path)).toPandas()
    feedback = sql_frame(
        small,
        f"{VALID_FEEDBACK_SQL} AND disco_date_bcom - disco_date_ordering_strt IS NOT NULL",
    )
    assert_same_keys(result, feedback, ["row_id"])
    counts = result.role.value_counts()
    test_rows = result[result.role == "test"]
    assert (
        abs(counts.test - len(result) / 5) <= 5
        and abs(counts.validation - (len(result) - counts.test) / 5) <= 5
    )
    model_set = ModelSet.load(spark, f"{tmp_path}/compared/models")
    assert list(result)[3:] == [
        f"prediction_{name}" for name in model_set.names
    ] and model_set.names[7:] == ["nn"]
    assert all(
        r_squared(test_rows.actual, test_rows[column]) > 0.1
        for column in list(result)[3:]
    )
    assert result.iloc[:, 3:].count().eq(len(test_rows)).all()
    assert (
        len({tuple(model.features) for model in model_set.models.values()}) == 1
        and model_set.models["nn"].history
    )
    assert model_set.best != "nn" and f"by R2: {model_set.best}" in read_latest_report(
        tmp_path, "compared/training_summary_*.txt"
    )


def test_monthly_scoring_is_reproducible_from_saved_models(
    spark, small, extract, folder
):
    first_run_df = jobs.monthly_scoring_job(spark, small, str(folder))
    assert_same_rows(jobs.monthly_scoring_job(spark, small, str(folder)), first_run_df)
    assert len(list(folder.glob("models/*/manifest.json"))) == 1
    assert len(list(folder.glob("predictions_*/*/*.csv"))) == 4

    result = first_run_df.toPandas()
    assert_same_keys(
        result, sql_frame(small, extracts_sql.SCORING_EXTRACT), CIRCUIT_KEY
    )
    assert result[BASE_COLUMNS].ge(0).all(axis=None) and result[BASE_COLUMNS].le(
        365
    ).all(axis=None)
    assert np.allclose(result.predicted_duration, result[BASE_COLUMNS].mean(axis=1))
    monthly_means = result.groupby("prod_yr_mth").predicted_duration.mean()
    assert (monthly_means / extract.disco_duration.mean()).between(0.5, 2).all()
    assert "Predictions for 202502" in read_latest_report(
        folder, "scoring_summary_*.txt"
    )


def test_evaluation_covers_full_extract(spark, small, extract, folder):
    metrics = jobs.evaluate_models_job(spark, small, str(folder)).toPandas()
    assert (
        set(metrics.model) == {"rf", "gb", "xgb"}
        and (metrics.n == len(extract)).all()
        and (metrics.r2 > 0).all()
    )
    assert np.allclose(metrics.actual_variance, extract.disco_duration.var(ddof=0))
    assert np.allclose(metrics.r2, 1 - metrics.mse / metrics.actual_variance)


def test_backtest(spark, small, folder):
    result = jobs.closed_month_backtest_job(spark, small, str(folder)).toPandas()
    assert_same_keys(
        result,
        sql_frame(small, extracts_sql.CLOSED_MONTH_EXTRACT),
        ["cir_id", "disco_ord_num"],
    )
    assert np.allclose(
        result.error, result[BASE_COLUMNS].mean(axis=1) - result.actual_duration
    )
    assert np.allclose(
        result.pct_error, 100 * result.error.abs() / result.actual_duration
    )
    r2 = r_squared(result.actual_duration, result.predicted_duration)
    assert r2 > 0.2 and f"r2: {r2:.4f}" in read_latest_report(
        folder, "backtest_summary_*.txt"
    )


def test_vendor_scoring(spark, small, folder):
    result = jobs.vendor_scoring_job(spark, small, str(folder)).toPandas()
    assert_same_keys(
        result, sql_frame(small, extracts_sql.VENDOR_CIRCUITS_EXTRACT), ["cir_id"]
    )
    assert (
        result.duration_predict.nunique() > 1
        and (result.is_negative == (result.duration_predict < 0)).all()
    )
    assert "added: 0" in read_latest_report(folder, "xgb_scoring_*.txt")


def test_completion_forecast_uses_enhanced_models_for_february_only(
    spark, small, folder
):
    result = jobs.completion_forecast_job(spark, small, str(folder)).toPandas()
    assert_same_keys(
        result, sql_frame(small, extracts_sql.OPEN_ORDERS_EXTRACT), ORDER_KEY
    )
    assert set(zip(result.prod_yr_mth, result.model_set)) == {
        (202501, "base"),
        (202502, "enhanced"),
    }
    duration_seconds = (
        result.estimated_completion - pd.to_datetime(result.disco_date_ordering_strt)
    ).dt.total_seconds()
    assert np.allclose(
        duration_seconds, result[BASE_COLUMNS].mean(axis=1) * 86_400, rtol=0, atol=1
    )
    base, enhanced = (
        ModelSet.load(spark, f"{folder}/{name}")
        for name in ("models", "enhanced/models")
    )
    assert enhanced.training_rows > base.training_rows


def test_feedback_retraining_preserves_original_models_and_reports_comparison(
    spark, small, folder
):
    jobs.vendor_scoring_job(spark, small, str(folder))
    result = jobs.feedback_retraining_job(spark, small, str(folder)).toPandas()
    assert_same_keys(
        result,
        sql_frame(small, "FROM feedback_rows WHERE prod_yr_mth = 202502"),
        ["row_id"],
    )
    member_preds = result.filter(like="prediction_").drop(columns="prediction_ensemble")
    assert member_preds.shape[1] == 7 and np.allclose(
        result.prediction_ensemble, member_preds.mean(axis=1, skipna=False)
    )
    labelled = result[result.actual.between(1, 365)]
    assert r_squared(labelled.actual, labelled.prediction_ensemble) > 0.1
    report = read_latest_report(folder, "enhanced/enhancement_report_*.txt")
    assert (
        "_cubed" in report
        and "change_pct=" in report
        and len(list(folder.glob("models/*/manifest.json"))) == 1
    )


@pytest.fixture(scope="module")
def file_models(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("file")
    return jobs.predict_file_job(spark, small, str(output_dir)).toPandas(), output_dir


def test_file_prediction(small, file_models):
    result, output_dir = file_models
    assert_same_keys(
        result,
        sql_frame(small, "FROM feedback_rows WHERE prod_yr_mth > 202412"),
        ["row_id"],
    )
    labelled = result[result.actual.between(1, 365)]
    assert all(
        r_squared(labelled.actual, labelled[column]) > 0.2 for column in BASE_COLUMNS
    )
    assert_same_keys(
        pd.read_csv(next(output_dir.glob("predictions_*.csv/*.csv"))),
        result,
        ["row_id"],
    )


def test_retraining_from_another_directory_targets_per_model_errors(
    spark, small, file_models, tmp_path
):
    original_preds, originals_dir = file_models
    paths_before = sorted(originals_dir.rglob("*"))
    result = jobs.retrain_from_originals_job(
        spark, small, str(tmp_path), str(originals_dir)
    ).toPandas()
    assert sorted(originals_dir.rglob("*")) == paths_before and set(result.model) == {
        "rf",
        "gb",
        "xgb",
    }
    feedback = sql_frame(
        small, "FROM feedback_rows WHERE prod_yr_mth IN (202501, 202502)"
    ).set_index("row_id")
    numeric_features = feedback.select_dtypes("float").drop(
        columns=["prediction", "disco_duration"], errors="ignore"
    )
    for model, group in result.set_index("row_id").groupby("model"):
        assert sorted(group.index) == sorted(feedback.index)
        assert np.allclose(
            group.prediction_original,
            original_preds.set_index("row_id")[f"prediction_{model}"][group.index],
        )
        assert (
            group.prediction_enhanced.notna() == (group.prod_yr_mth == 202502)
        ).all()
        errors = (group.prediction_original - group.actual)[
            group.prod_yr_mth == 202501
        ].dropna()
        correlations = numeric_features.loc[errors.index].corrwith(errors.abs())
        assert {tuple(names) for names in group.targeted} == {
            tuple(sorted(correlations.index[correlations.abs() > 0.1]))
        }
        assert np.allclose(
            group.bias_correction.fillna(0),
            errors.mean() / 2 if abs(errors.mean()) > 5 else 0,
        )
        february_rows = group[
            group.actual.between(1, 365) & (group.prod_yr_mth == 202502)
        ]
        assert r_squared(february_rows.actual, february_rows.prediction_enhanced) > 0.1
    report = read_latest_report(tmp_path, "enhancement_report_*.txt")
    assert (
        "Error summary of xgb" in report
        and "change_pct=" in report
        and list(tmp_path.glob("models/*/manifest.json"))
    )


def test_outlier_trimmed_training_saves_only_best_model(spark, small, tmp_path):
    result = jobs.outlier_trimmed_training_job(spark, small, str(tmp_path)).toPandas()
    feedback = sql_frame(
        small,
        f"{VALID_FEEDBACK_SQL} AND disco_date_bcom - disco_date_ordering_strt IS NOT NULL",
    )
    features = feedback[["margin", "access_disc", "port_disc"]]
    q1 = features.quantile(0.25)
    q3 = features.quantile(0.75)
    is_outlier = (
        features.lt(q1 - 1.5 * (q3 - q1)) | features.gt(q3 + 1.5 * (q3 - q1))
    ).any(axis=1)
    assert_same_keys(result, feedback, ["row_id"])
    assert_same_keys(result[result.role == "outlier"], feedback[is_outlier], ["row_id"])
    test_rows = result[result.role == "test"]
    assert abs(
        len(test_rows) - (~is_outlier).sum() / 5
    ) < 1 and result.prediction.count() == len(test_rows)
    model_set = ModelSet.load(spark, f"{tmp_path}/trimmed/models")
    best_r2 = max(metrics["r2"] for metrics in model_set.metrics.values())
    assert (
        model_set.names == list(set(result.best_model)) and len(model_set.metrics) == 5
    )
    assert best_r2 > 0.1 and r_squared(
        test_rows.actual, test_rows.prediction
    ) == pytest.approx(best_r2)


def test_neural_training_restores_best_epoch_weights(spark, small, tmp_path):
    result = jobs.neural_training_job(spark, small, str(tmp_path)).toPandas()
    assert_same_keys(result, sql_frame(small, VALID_FEEDBACK_SQL), ["row_id"])
    test, validation = (result[result.role == role] for role in ("test", "validation"))
    assert (
        abs(len(test) - len(result) / 5) < 1
        and abs(len(validation) - (len(result) - len(test)) / 5) < 1
    )
    assert (
        np.isfinite(result.prediction).all()
        and r_squared(test.actual, test.prediction) > 0.1
    )

    curve = jobs.neural_learning_curve(spark, small, str(tmp_path)).toPandas()
    (best,) = curve[curve.is_best].itertuples()
    assert (
        len(curve) == min(best.epoch + 10, 100)
        and best.validation_mse == curve.validation_mse.min()
    )
    assert ((validation.prediction - validation.actual) ** 2).mean() == pytest.approx(
        best.validation_mse, rel=1e-4
    )


def test_scoring_matrix_matches_training_schema(spark, odd, tmp_path):
    training_df = jobs.training_matrix(spark, odd, str(tmp_path)).drop(
        *ORDER_KEY, "disco_duration"
    )
    scoring_df = jobs.scoring_matrix(spark, odd, str(tmp_path))
    assert_same_keys(
        scoring_df.toPandas(), sql_frame(odd, extracts_sql.SCORING_EXTRACT), CIRCUIT_KEY
    )
    assert scoring_df.dtypes[2:] == training_df.dtypes and {
        data_type for _, data_type in training_df.dtypes
    } == {"float"}
    assert np.isfinite(training_df.union(scoring_df.drop(*CIRCUIT_KEY)).toPandas()).all(
        axis=None
    )
    assert len(list(tmp_path.glob("preprocessor/*/state.json"))) == 1
