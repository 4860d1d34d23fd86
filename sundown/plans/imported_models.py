"""Queries that apply the linear models in the ``saved_models`` table to the scoring months."""

from pyspark.sql import DataFrame, SparkSession

from sundown.domain import CIRCUIT_KEY, MONTH, SCORING_MONTHS
from sundown.execution import run_concurrently, materialize
from sundown.models import imported
from sundown.operators.columns import clean_values
from sundown.plans import inputs
from sundown.sources.files import resolve_output_folder, write_csv
from sundown.sources.reports import format_value_lines, write_report
from sundown.sources.schemas import CIRCUIT_MASTER, SAVED_MODELS
from sundown.sources.tables import read_table


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAVED_MODELS)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply every model to the scoring months, report invalid models, and write predictions partitioned by month."""
    output_dir = resolve_output_folder(spark, output)
    models = _read_saved_models(spark, data_dir)
    circuits = inputs.circuits(spark, data_dir).where(SCORING_MONTHS.within())
    actions = [
        lambda: materialize(imported.score_circuits(circuits, CIRCUIT_KEY, models)),
        imported.find_invalid_models(models).collect,
    ]
    predictions, invalid_models = run_concurrently(spark, actions)
    failures = dict(sorted(invalid_models))
    write_report(
        spark,
        f"{output_dir}/scoring_status",
        {"Failed models": format_value_lines(failures)},
    )
    write_csv(predictions, f"{output_dir}/predictions", folder_per=MONTH)
    return predictions


def feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors that match each model's training features and order, filling missing features with zero."""
    circuits = inputs.circuits(spark, data_dir).where(SCORING_MONTHS.within())
    return imported.align_features(
        circuits, CIRCUIT_KEY, _read_saved_models(spark, data_dir)
    )


def feature_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched, missing and extra features for each model and scoring month."""
    master = clean_values(read_table(spark, data_dir, CIRCUIT_MASTER)).where(
        SCORING_MONTHS.within()
    )
    return imported.audit_feature_alignment(master, _read_saved_models(spark, data_dir))
