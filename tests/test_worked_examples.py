"""Tests on small tables with hand-computed results, covering ties, boundary values, nulls and stored outputs."""

import math
from datetime import date, datetime

import pytest

from sundown.operators.binning import DistanceBuckets
from sundown.operators.feedback import TargetedFeatures
from sundown.plans import (
    evaluation,
    extracts,
    features,
    feedback,
    imported_models,
    preparation,
    profiles,
)
from sundown.sources import schemas
from sundown.sources.files import find_latest_state_folder
from sundown.sources.stored import StoredTable
from tests.support import write_table


def write_circuits(data_dir, **columns) -> None:
    """Write one circuit per position in the column value lists, defaulting to a training month."""
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    keyed_rows = (
        {"cir_id": f"C{index}", "prod_yr_mth": 202401} | row
        for index, row in enumerate(rows)
    )
    write_table(data_dir, schemas.CIRCUIT_MASTER, keyed_rows)


def write_prediction_log(data_dir, **columns) -> None:
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    defaults = {"run_ts": datetime(2025, 1, 1), "prod_yr_mth": 202401}
    keyed_rows = (
        defaults | {"row_id": index, "cir_id": f"C{index}"} | row
        for index, row in enumerate(rows)
    )
    write_table(data_dir, schemas.PREDICTION_LOG, keyed_rows)


def test_order_deduplication_breaks_ties_by_progress_and_excludes_latest_report(
    spark, tmp_path
):
    states = [
        (1, "old", None),
        (2, "open", None),
        (2, "done", date(2024, 1, 9)),
        (3, "unsettled", None),
    ]
    rows = (
        {
            "disco_ord_num": "D1 ",
            "report_date": date(2024, 2, day),
            "mig_status": status,
            "disco_date_bcom": completed,
        }
        for day, status, completed in states
    )
    write_table(tmp_path, schemas.ORDER_SNAPSHOTS, rows)
    latest_df = extracts.latest_order_snapshot(spark, str(tmp_path))
    assert latest_df.select("disco_ord_num", "mig_status").collect() == [("D1", "done")]


def test_one_hot_encoding_handles_ties_and_unseen_values_and_stores_matrix(
    spark, tmp_path
):
    programs = ["a", "b ", "b", "c", "c", None, "new"]
    write_circuits(tmp_path, program=programs, prod_yr_mth=[202401] * 6 + [202501])
    rows = (
        preparation.one_hot_encoding(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("cir_id")
        .collect()
    )
    b, c = ["PROGRAM_b"], ["PROGRAM_c"]
    assert [row.active for row in rows] == [[], b, b, c, c, b, []] and {
        row.width for row in rows
    } == {2}
    stored_df = (
        StoredTable.within(spark, str(tmp_path / "out"), "one_hot_matrix")
        .read()
        .orderBy("cir_id")
    )
    assert [row.indices for row in stored_df.collect()] == [
        [],
        [0],
        [0],
        [1],
        [1],
        [0],
        [],
    ]


def test_second_feature_of_correlated_pair_is_dropped(spark, tmp_path):
    write_circuits(
        tmp_path,
        access_disc=[1, 2, 3, 4],
        port_disc=[-2, -4, -6, None],
        other_disc=[1, -1, -1, 1],
    )
    rows = profiles.correlated_feature_removal(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert [row.feature for row in rows if row.dropped] == ["port_disc"]
    stored_df = StoredTable.within(
        spark, str(tmp_path / "out"), "uncorrelated_features"
    ).read()
    assert (
        stored_df.columns[2:] == [row.feature for row in rows if not row.dropped]
        and stored_df.count() == 4
    )


def test_distance_buckets_include_upper_bound_and_store_edges(spark, tmp_path):
    zeros = [0.0] * 6
    km_per_degree = 6371 * math.pi / 180
    write_circuits(
        tmp_path,
        first_lat=zeros,
        first_lgntd=zeros,
        second_lat=zeros,
        second_lgntd=range(6),
    )
    rows = (
        features.endpoint_distance_buckets(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("cir_id")
        .collect()
    )
    assert [row.distance_bucket for row in rows] == [
        "Very_Close",
        "Very_Close",
        "Close",
        "Medium",
        "Far",
        "Very_Far",
    ]
    buckets = DistanceBuckets.load(
        spark,
        find_latest_state_folder(spark, str(tmp_path / "out"), "distance_buckets"),
    )
    assert [buckets.median, *buckets.edges] == pytest.approx(
        [km_per_degree * degrees for degrees in (2.5, 1, 2, 3, 4)]
    )


def test_saved_targeted_features_apply_to_new_rows(spark, tmp_path):
    rows = (
        {"row_id": n, "margin": n, "disco_duration": 10, "prediction": 10 + 6 * n}
        for n in (1, 2, 3)
    )
    write_table(tmp_path, schemas.FEEDBACK_ROWS, rows)
    feedback.targeted_features(spark, str(tmp_path), str(tmp_path / "out"))
    loaded = TargetedFeatures.load(
        spark,
        find_latest_state_folder(spark, str(tmp_path / "out"), "targeted_features"),
    )
    expected = {
        "margin_squared": 16,
        "margin_cubed": 64,
        "log_margin": math.log(5),
        "bias_correction_model": 6,
    }
    assert loaded.transform(spark.sql("SELECT 4D AS margin")).drop(
        "margin"
    ).first().asDict() == pytest.approx(expected)


def test_error_metrics_are_computed_per_model(spark, tmp_path):
    write_circuits(tmp_path, access_disc=[1, 2, 3])
    write_prediction_log(
        tmp_path,
        actual=[10] * 4,
        prediction_rf=[14, 18, 22, 30],
        prediction_gb=[7, 8, 9, math.nan],
    )
    stats = {
        tuple(row[:4]): row.value
        for row in feedback.per_model_error_analysis_job(spark, str(tmp_path)).collect()
    }
    expected_summaries = {
        "rf": [4, 11, 4, 5.5],
        "gb": [3, -2, 0, None],
        "cat": [0, None, 0, None],
    }
    for model, expected in expected_summaries.items():
        metrics = "n", "bias", "high_errors", "bias_correction"
        assert [
            stats[model, "summary", "model", metric] for metric in metrics
        ] == expected
    assert [
        stats[model, "correlation", "access_disc", "r"] for model in ("rf", "gb")
    ] == pytest.approx([1, -1])
    assert [
        stats["rf", "range", "access_disc", f"Q{quartile}"] for quartile in (1, 2, 3, 4)
    ] == [4, 8, None, 12]


def test_median_handles_interpolation_ties_and_all_null_input(spark, tmp_path):
    write_prediction_log(
        tmp_path, prediction_rf=[-5, 0, 100, 101], prediction_gb=[7, 7, 9, None]
    )
    medians = (
        evaluation.prediction_statistics(spark, str(tmp_path))
        .select("model", "median_days")
        .collect()
    )
    assert dict(medians) == {"rf": 50, "gb": 7, "xgb": None, "lgb": None, "cat": None}


def test_imported_model_scoring_clips_predictions_and_excludes_corrupt_model_from_average(
    spark, tmp_path
):
    write_circuits(
        tmp_path, prod_yr_mth=[202501], cir_tech_type=["TDM "], access_disc=[2]
    )
    weights_by_model = {
        "plain": {
            "INTERCEPT": 1,
            "ACCESS_DISC": 10,
            "CIR_TECH_TYPE_TDM": 4,
            "CIR_TECH_TYPE_tdm": 99,
            "MARGIN": 99,
        },
        "steep": {"ACCESS_DISC": 1000},
        "damaged": {"INTERCEPT": 1, "GONE": None},
    }
    rows = (
        {"model": model, "slot": slot, "feature": feature, "weight": weight}
        for model, weights in weights_by_model.items()
        for slot, (feature, weight) in enumerate(weights.items())
    )
    write_table(tmp_path, schemas.SAVED_MODELS, rows)
    predictions = imported_models.saved_model_scoring(spark, str(tmp_path)).collect()
    expected = [
        ("damaged", "failed", None, 195),
        ("plain", "ok", 25, 195),
        ("steep", "ok", 365, 195),
    ]
    assert sorted(row[2:] for row in predictions) == expected
