"""Tests for table, file and database readers and SQL script execution."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from sundown.domain import Months
from sundown.plans import (
    evaluation,
    experiments,
    extracts,
    features,
    feedback,
    imported_models,
)
from sundown.sources import results
from sundown.sources.reports import format_metric_lines, write_report, write_run_record
from sundown.sources.schemas import CIRCUIT_MASTER, SAVED_MODELS
from sundown.sources.tables import read_file, read_table, read_text_files
from sundown.sources.warehouse import (
    Database,
    conform_to_schema,
    monthly_partition_predicates,
    run_script,
)


def test_missing_table_or_column_raises(spark, tiny, tmp_path):
    with pytest.raises(AnalysisException):
        extracts.training_extract(spark, str(tmp_path))
    incomplete_df = read_table(spark, tiny, CIRCUIT_MASTER).drop("vendor", "port_speed")
    incomplete_df.write.parquet(f"{tmp_path}/circuit_master.parquet")
    with pytest.raises(ValueError, match="circuit_master: port_speed, vendor"):
        features.engineered_feature_table(spark, str(tmp_path))


def test_csv_columns_are_cast_by_name(spark, tmp_path):
    path = tmp_path / "january.csv"
    path.write_text(
        "VENDOR,CIR_ID,Disco_Duration,MARGIN,CIR_INST_DATE\n"
        '"A, LLC ""x"" ",007,12.0,1.5,2024-01-31 00:00:00\n'
        ",008,soon,NaN,never\n"
    )
    df = read_file(spark, str(path), required=["cir_id"]).orderBy("row_id")
    assert df.drop("row_id").collect() == [
        ('A, LLC "x"', "007", 12, 1.5, date(2024, 1, 31)),
        (None, "008", None, None, None),
    ]
    with pytest.raises(ValueError, match="january.csv: prediction"):
        read_file(spark, str(path), required=["cir_id", "prediction"])
    with pytest.raises(ValueError, match="Only .csv and .parquet"):
        read_file(spark, str(tmp_path / "january.xlsx"))


def test_csv_requires_multi_line_for_quoted_newlines_and_preserves_decimals(
    spark, tmp_path
):
    path = tmp_path / "january.csv"
    path.write_text(
        'row_id,cir_id,vendor,disco_duration\n1,a,"two\nlines",12.7\n2,b,plain,0.9\n3,c,,4\n'
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        read_file(spark, str(path))
    rows = read_file(spark, str(path), multi_line=True).collect()
    assert rows == [
        (1, "a", "two\nlines", 12.7),
        (2, "b", "plain", 0.9),
        (3, "c", None, 4),
    ]


def test_results_folder_job_ranks_models_per_file(spark, tmp_path):
    contents = {
        "1/training_summary_1.txt": "rf:\n--\nR2: 0.5\n\ngb:\n--\nR2: 0.5\nMSE: 4\n\nrf:\n--\nR2: 0.9\n\nab:\n--\n",
        "1/metrics_1.csv": ",R2\nold,0.1\n",
        "1/metrics_2.csv": "",
        "2/metrics_1.csv": ",MSE,R2\nrf,9,-1\n",
        "2/metrics_2.csv.tmp": ",R2\nleftover,1\n",
        "2/.hidden.txt": "x:\n--\nR2: 1\n",
        "notes/other.txt": "x:\n--\nR2: 1\n",
    }
    for name, content in contents.items():
        (tmp_path / "past runs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "past runs" / name).write_text(content)
    ranked_df = experiments.results_folder_job(
        spark, "unused", folder=f"{tmp_path}/past runs"
    )
    assert sorted(
        ranked_df.select(
            "experiment_id", "place", "model", "source", "r2", "mse"
        ).collect()
    ) == [
        (1, 1, "gb", "summary", 0.5, 4),
        (1, 2, "rf", "summary", 0.5, None),
        (1, 3, "ab", "summary", None, None),
        (2, 1, "rf", "metrics", -1, 9),
    ]
    with pytest.raises(FileNotFoundError):
        experiments.results_folder_job(spark, "unused", folder=f"{tmp_path}/absent")


def test_jdbc_reads_use_fetch_size_and_monthly_partitions(spark):
    # The URL and credentials are fake; no JDBC driver accepts this URL.
    database = Database("jdbc:nowhere://warehouse", {"password": "made-up"})
    assert database.properties["fetchsize"] == "10000" and "made-up" not in repr(
        database
    )
    assert monthly_partition_predicates(Months(202412, 202501)) == [
        "prod_yr_mth = 202412",
        "prod_yr_mth = 202501",
    ]
    with pytest.raises((Py4JJavaError, PySparkException), match="No suitable"):
        database.table(
            spark,
            "circuits",
            CIRCUIT_MASTER,
            monthly_partition_predicates(Months(202412, 202501)),
        )
    with pytest.raises((Py4JJavaError, PySparkException), match="No suitable"):
        database.query(spark, "SELECT 1")


def test_database_rows_conform_to_declared_schema(spark):
    source_df = spark.sql(
        "SELECT 1.50 AS WEIGHT, 'm' AS MODEL, 2BD AS SLOT, 'F' AS FEATURE, 0 AS OTHER"
    )
    conformed_df = conform_to_schema(source_df, SAVED_MODELS)
    assert dict(
        conformed_df.dtypes
    ) == SAVED_MODELS.types and conformed_df.collect() == [("m", 2, "F", 1.5)]


def test_bound_parameters_prevent_sql_injection(spark, tiny):
    untrusted_values = [
        "LRG') OR true --",
        "\\') OR ('1' = '1",
        '"',
        ":first_month",
        "PUB",
    ]
    summary_df = extracts.staged_period_table(
        spark, tiny, divisions=untrusted_values, name="only_public"
    )
    assert {row.division for row in summary_df.collect()} == {"PUB"}
    assert spark.table("only_public").count() == sum(
        row.circuits for row in summary_df.collect()
    )


@pytest.mark.parametrize(
    "failing", ["SELECT * FROM no_such_table", "SELECT 1 / (id - id) FROM range(2)"]
)
def test_failing_statement_aborts_script(spark, failing):
    with pytest.raises(PySparkException):
        run_script(
            spark,
            [failing, "CREATE TEMPORARY VIEW never_made AS SELECT :one AS one"],
            {"one": 1},
        )
    assert not spark.catalog.tableExists("never_made")


def test_reports_round_trip(spark, tmp_path):
    metrics = {
        "rf": {"mae": 1.5, "mse": 4.0, "rmse": 2.0, "r2": None},
        "gb": {"mae": 1.0, "mse": 2.25, "rmse": 1.5, "r2": -0.25},
    }
    write_run_record(spark, f"{tmp_path}/run", {"old": metrics["gb"]}, {"seed": 41})
    write_run_record(spark, f"{tmp_path}/run", metrics, {"seed": 42})
    write_report(
        spark,
        f"{tmp_path}/run/training_summary",
        {"Accuracy": format_metric_lines(metrics), "Notes": []},
    )
    files_df = read_text_files(spark, str(tmp_path))
    sections = results.parse_summary_sections(files_df).collect()
    assert {
        row.model: {name: row[name] for name in metrics["rf"]} for row in sections
    } == metrics
    assert sorted(
        results.build_leaderboard(files_df).select("place", "model").collect()
    ) == [(1, "gb"), (2, "rf")]
    assert sorted(row.setting for row in results.settings(files_df).collect()) == [
        "41",
        "42",
    ]


def test_reporting_queries_write_output_files(spark, tiny, tmp_path):
    run_count = (
        evaluation.duration_range_report(spark, tiny, str(tmp_path))
        .select("run_ts")
        .distinct()
        .count()
    )
    summaries = [
        path.read_text() for path in tmp_path.glob("run_summaries/*/run=*/*.txt")
    ]
    assert len(summaries) == run_count and all(
        "rows: " in text and "181-365 days: " in text for text in summaries
    )

    feedback.feedback_report(spark, tiny, str(tmp_path))
    assert "model bias: " in next(tmp_path.glob("feedback_report_*.txt")).read_text()

    imported_models.saved_model_scoring(spark, tiny, str(tmp_path))
    assert "no weight for" in next(tmp_path.glob("scoring_status_*.txt")).read_text()
    headers = [
        path.read_text().splitlines()[0]
        for path in tmp_path.glob("predictions_*.csv/prod_yr_mth=*/*.csv")
    ]
    assert headers == ["cir_id,model,status,prediction,predicted_duration"] * 2
