"""Queries that profile the input tables to guide encoding, scaling and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import (
    CIRCUIT_ID,
    CIRCUIT_KEY,
    COORDINATE_COLUMNS,
    DISCOUNT_COLUMNS,
    MARGIN_COMPONENT_COLUMNS,
    TRAINING_MONTHS,
)
from sundown.execution import materialize
from sundown.functions.constants import create_literal_df
from sundown.operators.categories import (
    LOW_CARDINALITY_THRESHOLD,
    count_categories,
    profile_counts,
)
from sundown.operators.columns import text_columns, clean_values
from sundown.operators.correlation import (
    pairwise_correlations,
    max_correlation_with_earlier,
    drop_correlated,
)
from sundown.operators.profiles import estimate_cardinalities, label_profile
from sundown.operators.quantiles import QUARTILES, QUINTILES, approximate_percentiles
from sundown.plans import inputs
from sundown.sources.schemas import CIRCUIT_MASTER
from sundown.sources.stored import StoredTable
from sundown.sources.tables import read_table

CIRCUIT_NUMERIC_COLUMNS = (
    *DISCOUNT_COLUMNS,
    "other_adj",
    *MARGIN_COMPONENT_COLUMNS,
    "margin",
    *COORDINATE_COLUMNS,
)
FEATURE_RANK_ERROR = 0.001


def monthly_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly target statistics and counts of valid rows with and without an order number."""
    return label_profile(inputs.feedback(spark, data_dir), TRAINING_MONTHS)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's null count, distinct count and mode, and the encoding suited to its cardinality."""
    circuits = inputs.circuits(spark, data_dir)
    columns = text_columns(circuits, but=[CIRCUIT_ID])
    return profile_counts(count_categories(circuits, columns), columns).select(
        "column_name",
        F.zeroifnull("null_rows").alias("null_rows"),
        "distinct_values",
        "top_value",
        "top_rows",
        F.when(F.col("distinct_values") > LOW_CARDINALITY_THRESHOLD, "target")
        .otherwise("one_hot")
        .alias("encoding"),
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality per month and overall, in one scan and without a large shuffle."""
    circuit_master = clean_values(read_table(spark, data_dir, CIRCUIT_MASTER))
    estimates = estimate_cardinalities(circuit_master, text_columns(circuit_master))
    return estimates.withColumn(
        "high_cardinality", F.col("distinct_values") > LOW_CARDINALITY_THRESHOLD
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles and quintiles in one pass, with a relative rank error of 0.001."""
    percents = sorted(QUARTILES + QUINTILES)
    circuits = inputs.circuits(spark, data_dir)
    estimates = approximate_percentiles(
        circuits, [], CIRCUIT_NUMERIC_COLUMNS, percents, FEATURE_RANK_ERROR
    )
    return estimates.withColumnRenamed("name", "feature")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns over the rows where both are non-null."""
    return pairwise_correlations(
        inputs.circuits(spark, data_dir), CIRCUIT_NUMERIC_COLUMNS
    )


def correlated_feature_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop features highly correlated with an earlier one in the training months, and save the rest for all months."""
    circuits = materialize(
        inputs.circuits(spark, data_dir).select(*CIRCUIT_KEY, *CIRCUIT_NUMERIC_COLUMNS)
    )
    pairs = pairwise_correlations(
        circuits.where(TRAINING_MONTHS.within()), CIRCUIT_NUMERIC_COLUMNS
    ).collect()
    max_correlations = max_correlation_with_earlier(
        CIRCUIT_NUMERIC_COLUMNS,
        {(pair.feature_a, pair.feature_b): pair.r for pair in pairs},
    )
    selected_features = drop_correlated(max_correlations)
    table = StoredTable.within(spark, output, "uncorrelated_features")
    table.replace(
        circuits.select(*CIRCUIT_KEY, *selected_features),
        {"features": selected_features},
    )
    summary_rows = (
        {"feature": name, "max_abs_r": r, "dropped": name not in selected_features}
        for name, r in max_correlations.items()
    )
    return create_literal_df(
        spark, summary_rows, "feature string, max_abs_r double, dropped boolean"
    )
