"""Queries that analyse patterns in the prediction errors reported by field teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import ROW_ID
from sundown.functions.constants import explode_rows
from sundown.functions.errors import LARGE_ERROR_THRESHOLD
from sundown.jobs.retraining import analyse_model_errors
from sundown.operators.feedback import (
    DEFAULT_MODEL_NAME,
    ErrorAnalysis,
    TargetedFeatures,
)
from sundown.plans import inputs
from sundown.sources.files import new_state_folder, resolve_output_folder
from sundown.sources.reports import write_report


def error_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric features most correlated with the absolute prediction error."""
    return ErrorAnalysis(inputs.feedback(spark, data_dir)).correlations().drop("lowest")


def error_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error per quartile of the three features most correlated with the absolute error."""
    return ErrorAnalysis(inputs.feedback(spark, data_dir)).by_quartile()


def targeted_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive features from the error analysis for every row, and save their definitions for later months."""
    feedback = inputs.feedback(spark, data_dir)
    targeted = TargetedFeatures.fit({DEFAULT_MODEL_NAME: ErrorAnalysis(feedback)})
    targeted.save(spark, new_state_folder(spark, output, "targeted_features"))
    entries = [
        (F.lit(name), F.expr(sql)) for name, sql in targeted.expressions().items()
    ]
    return feedback.select(
        ROW_ID, explode_rows(entries, "feature string, value double")
    )


def feedback_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feedback report: bias, large errors, correlated features and errors by quartile."""
    analysis = ErrorAnalysis(inputs.feedback(spark, data_dir))
    write_report(
        spark,
        f"{resolve_output_folder(spark, output)}/feedback_report",
        analysis.report_sections(),
    )
    return analysis.table()


def per_model_error_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Analyse logged prediction errors against circuit attributes, and write a report with a section per model."""
    log = inputs.prediction_log(spark, data_dir)
    circuits = inputs.circuits(spark, data_dir)
    return analyse_model_errors(
        log, circuits, resolve_output_folder(spark, output), threshold
    )
