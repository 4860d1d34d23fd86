"""Queries over artifacts from past experiments: feature importances, summaries, metrics and settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.operators import importances
from sundown.sources import results
from sundown.sources.files import new_state_folder
from sundown.sources.result_folders import read_result_folder, write_result_folder
from sundown.sources.schemas import FEATURE_IMPORTANCES, FEEDBACK_ROWS, RESULT_FILES
from sundown.sources.stored import StoredTable
from sundown.sources.tables import read_table, table_path


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance for each saved model."""
    top_features_df = importances.top_features(
        read_table(spark, data_dir, FEATURE_IMPORTANCES)
    )
    return top_features_df.select(
        *importances.MODEL_KEY, "feature", "place", "importance"
    )


def importance_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest importance changes among the random forest's top features after retraining."""
    return importances.largest_shifts(read_table(spark, data_dir, FEATURE_IMPORTANCES))


def importance_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 30 most important encoded features to the raw columns required for scoring."""
    source_cols = importances.scoring_columns(
        spark.read.parquet(table_path(data_dir, FEEDBACK_ROWS)).columns
    )
    return importances.source_columns(
        read_table(spark, data_dir, FEATURE_IMPORTANCES), source_cols
    )


def summary_metrics_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each model's metrics from the text summaries."""
    return results.parse_summary_sections(
        read_table(spark, data_dir, RESULT_FILES)
    ).drop("file_name")


def model_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by model type across all text summaries."""
    return (
        summary_metrics_parse(spark, data_dir)
        .unpivot("model", [name.lower() for name in results.METRICS], "metric", "value")
        .where(F.isnotnull("value"))
        .groupBy("model", "metric")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def latest_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each experiment's latest metrics file by R2."""
    return results.build_leaderboard(read_table(spark, data_dir, RESULT_FILES))


def run_artifact_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append new metrics and settings files to the artifact catalog table."""
    table = StoredTable.within(spark, output, "artifact_catalog")
    table.append(
        results.catalog(
            table.unseen(read_table(spark, data_dir, RESULT_FILES), "file_id")
        )
    )
    return table.read()


def results_folder_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Rank the models from every summary and each experiment's latest metrics file in a results folder.

    If ``folder`` is omitted, the result files table is first exported to a new folder.
    """
    if folder is None:
        folder = new_state_folder(spark, output, "results")
        write_result_folder(read_table(spark, data_dir, RESULT_FILES), folder)
    return results.build_file_rankings(read_result_folder(spark, folder))
