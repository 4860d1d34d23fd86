"""Verify that reruns and interrupted writes leave stored tables complete and free of duplicates."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sundown.domain import FORECAST_MONTH, Months
from sundown.operators.imputation import TypicalValues
from sundown.operators.outliers import Fences
from sundown.operators.scaling import Scaler
from sundown.plans import (
    experiments,
    experiments_sql,
    extracts,
    features,
    inputs,
    preparation,
    uploads,
)
from sundown.sources import files, schemas
from sundown.sources.stored import StoredTable
from tests.support import assert_same_rows, run_sql, write_table


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    original_df = table.read()
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).select(
                F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
            )
        )
    assert table.read().count() == 3
    table.replace(original_df.union(original_df))
    assert (original_df.count(), table.read().count()) == (3, 6)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/note.txt", "première")
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{tmp_path}/note.txt", "second")
    assert files.read_text(spark, f"{tmp_path}/note.txt") == "première"


@pytest.mark.parametrize(
    ("query", "name", "kind", "source"),
    [
        (preparation.robust_scaling, "robust_scaler", Scaler, inputs.circuits),
        (preparation.standard_scaling, "standard_scaler", Scaler, inputs.feedback),
        (
            preparation.median_mode_imputation,
            "typical_values",
            TypicalValues,
            inputs.circuits,
        ),
    ],
)
def test_latest_saved_state_reproduces_query_result(
    spark, odd, tmp_path, query, name, kind, source
):
    assert files.find_latest_state_folder(spark, str(tmp_path), name) is None
    files.write_state(
        spark, files.new_state_folder(spark, str(tmp_path), name), "an earlier state"
    )
    result_df = query(spark, odd, str(tmp_path))
    transformer = kind.load(
        spark, files.find_latest_state_folder(spark, str(tmp_path), name)
    )
    assert_same_rows(
        transformer.transform(source(spark, odd)).select(*result_df.columns), result_df
    )


def test_saved_iqr_fences_reproduce_outlier_flags(spark, odd, tmp_path):
    expected_df = preparation.iqr_outlier_flags(spark, odd, str(tmp_path)).drop(
        "outlying"
    )
    fences = Fences.load(
        spark, files.find_latest_state_folder(spark, str(tmp_path), "outlier_fences")
    )
    actual_df = inputs.circuits(spark, odd).withColumn(
        "is_outlier", fences.is_outlier()
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_rerun_overwrites_training_extract(spark, tiny, tmp_path):
    full_df = extracts.training_extract(spark, tiny, str(tmp_path))
    single_month_df = extracts.training_extract(
        spark, tiny, str(tmp_path), Months(202406, 202406)
    )
    assert 0 < single_month_df.count() < full_df.count()
    assert_same_rows(single_month_df, full_df.where("prod_yr_mth = 202406"))


def test_feedback_month_append_is_idempotent(spark, tiny, tmp_path):
    initial_df = extracts.training_set_append(spark, tiny, str(tmp_path))
    assert_same_rows(
        extracts.training_set_append(spark, tiny, str(tmp_path)), initial_df
    )
    combined_df = extracts.training_set_append(
        spark, tiny, str(tmp_path), FORECAST_MONTH
    )
    assert combined_df.count() > initial_df.count()
    assert_same_rows(combined_df.where("prod_yr_mth != 202502"), initial_df)


def test_landing_overwrites_only_incoming_months(spark, tmp_path):
    def run_landing(name, keys):
        write_table(
            tmp_path / name,
            schemas.CIRCUIT_MASTER,
            [{"cir_id": c, "prod_yr_mth": m} for c, m in keys],
        )
        return extracts.warehouse_landing(
            spark, str(tmp_path / name), str(tmp_path / "out")
        ).collect()

    run_landing("first", [("A", 202301), ("A", 202302), ("B", 202302)])
    assert run_landing("second", [("C", 202302), ("C", 202302)]) == [
        (202302, 2, 1, 0, None)
    ]
    landed_df = StoredTable.within(
        spark, str(tmp_path / "out"), "circuit_master"
    ).read()
    assert sorted(landed_df.select("cir_id", "prod_yr_mth").collect()) == [
        ("A", 202301),
        ("C", 202302),
    ]


def test_upload_ingest_loads_valid_rows_once_and_quarantines_invalid_data(
    spark, tmp_path
):
    # The malformed files and lines are synthetic test data.
    header = "PREDICTION,CIR_ID,DISCO_DURATION\n"
    output_dir = str(tmp_path / "out")
    batches = [
        [
            (1, "a.csv", header + '1,A,2\n3,B\n4,"C,5'),
            (2, "b.xlsx", header),
            (3, "c.csv", "CIR_ID\nA"),
        ],
        [(4, "d.csv", header + "6,D,junk")],
    ]
    for batch in batches:
        write_table(
            tmp_path,
            schemas.UPLOAD_FILES,
            [dict(zip(schemas.UPLOAD_FILES.columns, row)) for row in batch],
        )
        loaded_df = uploads.upload_ingest(spark, str(tmp_path), output_dir)
    assert sorted(
        loaded_df.select("cir_id", "prediction", "disco_duration").collect()
    ) == [("A", 1, 2), ("D", 6, None)]
    assert sorted(
        StoredTable.within(spark, output_dir, "upload_quarantine").read().collect()
    ) == [
        (1, "malformed_quotes", 4, '4,"C,5'),
        (1, "wrong_field_count", 3, "3,B"),
        (2, "unsupported", None, None),
        (3, "missing_columns: DISCO_DURATION,PREDICTION", None, None),
    ]
    uploads.upload_validation(spark, str(tmp_path), output_dir)
    rejected_df = StoredTable.within(spark, output_dir, "rejected_uploads").read()
    assert sorted(row.file_id for row in rejected_df.collect()) == [2, 3]


def test_artifact_catalog_appends_only_new_files(spark, tmp_path):
    for file_id in (1, 2):
        new_file = {
            "file_id": file_id,
            "experiment_id": 7,
            "file_name": "config_1.txt",
            "content": f"seed: {file_id}",
        }
        write_table(tmp_path, schemas.RESULT_FILES, [new_file])
        catalog_df = experiments.run_artifact_catalog(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert catalog_df.count() == 2
    assert_same_rows(
        catalog_df, run_sql(tmp_path, experiments_sql.RUN_ARTIFACT_CATALOG)
    )


def test_merged_duration_is_retained_after_source_snapshot_is_removed(spark, tmp_path):
    log_row = {
        "row_id": 1,
        "run_ts": datetime(2025, 1, 1),
        "prod_yr_mth": 202501,
        "cir_id": "A",
    }
    latest = {"report_date": date(2025, 3, 1)}
    closed = {"cir_id": "A", "report_date": date(2025, 2, 1), "disco_ord_num": "D1"}
    closed |= {
        "disco_date_ordering_strt": date(2025, 1, 1),
        "disco_date_bcom": date(2025, 1, 13),
    }
    for name, snapshots in {
        "with": [closed, latest],
        "again": [closed, latest],
        "without": [latest],
    }.items():
        write_table(tmp_path / name, schemas.PREDICTION_LOG, [log_row])
        write_table(tmp_path / name, schemas.ORDER_SNAPSHOTS, snapshots)
        merged_df = extracts.late_actuals_merge(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
        assert merged_df.select("actual", "origin").collect() == [(12, "merged")]


def test_feature_table_stores_build_parameters(spark, tiny, tmp_path):
    features.engineered_feature_table(spark, tiny, str(tmp_path), as_of="2026-01-01")
    properties = StoredTable.within(
        spark, str(tmp_path), "engineered_features"
    ).properties()
    assert (
        properties["as_of"] == "2026-01-01"
        and len(properties["distance_buckets"]["edges"]) == 4
    )
    assert len(list(tmp_path.glob("engineered_features/*/prod_yr_mth=*"))) == 26
