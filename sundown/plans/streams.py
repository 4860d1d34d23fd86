"""Streaming queries over the input tables. When rerun with the same ``output``, they process only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.sources.files import resolve_output_folder
from sundown.sources.schemas import (
    CIRCUIT_MASTER,
    FEEDBACK_ROWS,
    ORDER_SNAPSHOTS,
    SAVED_MODELS,
)
from sundown.sources.tables import read_table, stream_table
from sundown.streaming import live_tables


def stream_latest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each disconnect order as snapshots arrive."""
    snapshots = stream_table(spark, data_dir, ORDER_SNAPSHOTS)
    return live_tables.current_orders(
        snapshots, f"{resolve_output_folder(spark, output)}/current_orders"
    )


def stream_monthly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count circuits per month and division as rows arrive, deduplicating redelivered rows."""
    circuit_master = stream_table(spark, data_dir, CIRCUIT_MASTER)
    return live_tables.monthly_circuit_counts(
        circuit_master, f"{resolve_output_folder(spark, output)}/monthly_counts"
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the deployed model's bias and errors per month as feedback arrives."""
    feedback = stream_table(spark, data_dir, FEEDBACK_ROWS)
    return live_tables.monthly_errors(
        feedback, f"{resolve_output_folder(spark, output)}/monthly_errors"
    )


def stream_circuit_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None, model: str = "ridge"
) -> DataFrame:
    """Score each incoming circuit once per month with an imported linear model. A missing model yields nulls."""
    weights = read_table(spark, data_dir, SAVED_MODELS).where(F.col("model") == model)
    circuit_master = stream_table(spark, data_dir, CIRCUIT_MASTER)
    return live_tables.scored_circuits(
        circuit_master,
        weights,
        f"{resolve_output_folder(spark, output)}/scored_circuits",
    )
