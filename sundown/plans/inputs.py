"""Readers for the cleaned input tables used by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sundown.domain import DIVISIONS, TRAINING_MONTHS, Months, is_valid_duration
from sundown.operators.columns import clean_values
from sundown.operators.extracts import Extracts, deduplicate_circuits
from sundown.sources.schemas import (
    CIRCUIT_MASTER,
    FEEDBACK_ROWS,
    ORDER_SNAPSHOTS,
    PREDICTION_LOG,
)
from sundown.sources.tables import read_table


def circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_circuits(read_table(spark, data_dir, CIRCUIT_MASTER))


def extracts(
    spark: SparkSession, data_dir: str, divisions: Sequence[str] = DIVISIONS
) -> Extracts:
    master, snapshots = (
        read_table(spark, data_dir, table)
        for table in (CIRCUIT_MASTER, ORDER_SNAPSHOTS)
    )
    return Extracts(master, snapshots, divisions)


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_values(read_table(spark, data_dir, FEEDBACK_ROWS))


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_values(read_table(spark, data_dir, PREDICTION_LOG))


def labelled(df: DataFrame, months: Months = TRAINING_MONTHS) -> DataFrame:
    """Filter to rows in the given months that have a valid duration."""
    return df.where(months.within() & is_valid_duration())
