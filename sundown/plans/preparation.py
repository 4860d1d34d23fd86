"""Preprocessing queries: sampling, splitting, imputation, encoding, scaling and outlier removal.

Queries that fit on the training months save their fitted state, so the same transform can be applied to later months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown import domain
from sundown.domain import (
    CIRCUIT_KEY,
    DURATION,
    MEASURE_COLUMNS,
    MONTH,
    ORDER_NUMBER,
    ROW_ID,
    TRAINING_MONTHS,
)
from sundown.execution import materialize
from sundown.functions.constants import explode_rows
from sundown.operators.encoding import OneHotEncoder, TargetEncoder
from sundown.operators.imputation import TypicalValues
from sundown.operators.neighbours import APPROXIMATE_SLACK, NeighbourImputer
from sundown.operators.outliers import Fences, remove_outliers_sequentially
from sundown.operators.sampling import (
    MONTHLY_SAMPLE_SIZE,
    MonthlySample,
    quintile_stratum,
    stratified_sample_flag,
)
from sundown.operators.scaling import Scaler
from sundown.plans import inputs
from sundown.sources.files import new_state_folder, resolve_output_folder
from sundown.sources.reports import format_value_lines, write_report
from sundown.sources.stored import StoredTable

IMPUTED_CATEGORY_COLUMNS = ("cir_tech_type", "cir_bill_type", "program", "biz_case")
TARGET_ENCODING_CANDIDATES = (
    "lvl_4_prd_nm",
    "vrtcl_mrkt_name",
    "sales_tier",
    "cir_tech_type",
    "cir_bill_type",
    "program",
)
ONE_HOT_COLUMNS = (
    "dom_intl_flag",
    "rev_type_flag",
    "cost_type_flag",
    "first_addr_type_code",
    "first_onnet",
    "cir_tech_type",
    "cir_bill_type",
    "program",
)


def _circuit_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the circuit key and ``columns`` so that deduplication runs once for both fit and transform."""
    return materialize(inputs.circuits(spark, data_dir).select(*CIRCUIT_KEY, *columns))


def balanced_monthly_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = MONTHLY_SAMPLE_SIZE,
) -> DataFrame:
    """Save a sample balanced across months, and return every valid row with a flag for whether it was sampled."""
    folder = resolve_output_folder(spark, output)
    valid_df = inputs.feedback(spark, data_dir).where(
        TRAINING_MONTHS.within() & domain.is_completed_disconnect()
    )
    labels = materialize(valid_df.select(ROW_ID, MONTH, ORDER_NUMBER, DURATION))
    sample = MonthlySample.of(labels, [ROW_ID], TRAINING_MONTHS, size=size)
    StoredTable.within(spark, folder, "monthly_sample").replace(
        valid_df.where(sample.sampled).hint("rebalance")
    )

    count_exprs = F.count_if(domain.has_order()).alias("with_order"), F.count_if(
        ~domain.has_order()
    ).alias("without_order")
    monthly_counts = (
        labels.where(sample.sampled)
        .groupBy(MONTH)
        .agg(F.struct(*count_exprs))
        .collect()
    )
    lines = format_value_lines(
        {month: counts.asDict() for month, counts in sorted(monthly_counts)}
    )
    write_report(spark, f"{folder}/sample_summary", {"Sampled rows per month": lines})
    sampling_columns = {
        "stratum": sample.stratum,
        "quota": sample.quota,
        "sampled": sample.sampled,
    }
    return labels.withColumns(sampling_columns).drop(ORDER_NUMBER, DURATION)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 20% of the labelled rows as the test set, stratified by duration quintile."""
    labels = (
        inputs.feedback(spark, data_dir)
        .select(ROW_ID, DURATION)
        .where(F.isnotnull(DURATION))
    )
    stratum = quintile_stratum(labels, DURATION)
    return labels.withColumns(
        {
            "stratum": stratum,
            "is_test": stratified_sample_flag(labels, [ROW_ID], stratum),
        }
    )


def median_mode_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute numeric columns with training medians and categorical columns with training modes."""
    circuits = _circuit_columns(
        spark, data_dir, *MEASURE_COLUMNS, *IMPUTED_CATEGORY_COLUMNS
    )
    imputer = TypicalValues.fit(
        circuits.where(TRAINING_MONTHS.within()),
        MEASURE_COLUMNS,
        IMPUTED_CATEGORY_COLUMNS,
    )
    imputer.save(spark, new_state_folder(spark, output, "typical_values"))
    return imputer.transform(circuits)


def target_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Target-encode high-cardinality columns with each category's smoothed mean duration."""
    feedback = inputs.feedback(spark, data_dir)
    path = new_state_folder(spark, output, "target_encoder")
    TargetEncoder.fit(
        inputs.labelled(feedback), TARGET_ENCODING_CANDIDATES, DURATION
    ).save(spark, path)
    encoder = TargetEncoder.load(spark, path)
    imputed_df = encoder.fill(feedback).select(
        ROW_ID, *encoder.columns, F.array(*encoder.columns).alias("categories")
    )
    entries = [
        (F.lit(name), F.col("categories")[i], F.col(name))
        for i, name in enumerate(encoder.columns)
    ]
    encoded_df = encoder.transform(imputed_df)
    return encoded_df.select(
        ROW_ID,
        explode_rows(entries, "column_name string, category string, encoded double"),
    )


def one_hot_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the code columns with a fixed vocabulary, save the matrix and list each row's active features."""
    folder = resolve_output_folder(spark, output)
    circuits = _circuit_columns(spark, data_dir, *ONE_HOT_COLUMNS)
    encoder = OneHotEncoder.fit(
        circuits.where(TRAINING_MONTHS.within()), ONE_HOT_COLUMNS
    )
    encoder.save(spark, new_state_folder(spark, folder, "one_hot_encoder"))
    StoredTable.within(spark, folder, "one_hot_matrix").replace(
        encoder.matrix(circuits, CIRCUIT_KEY)
    )
    return encoder.active(circuits, CIRCUIT_KEY)


def robust_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Centre numeric columns on their training median and scale them by their interquartile range."""
    circuits = _circuit_columns(spark, data_dir, *MEASURE_COLUMNS)
    scaler = Scaler.robust(circuits.where(TRAINING_MONTHS.within()), MEASURE_COLUMNS)
    scaler.save(spark, new_state_folder(spark, output, "robust_scaler"))
    return scaler.transform(circuits)


def standard_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise numeric columns with their training mean and standard deviation. The target is not scaled."""
    feedback = inputs.feedback(spark, data_dir)
    scaler = Scaler.standard(feedback.where(TRAINING_MONTHS.within()), MEASURE_COLUMNS)
    scaler.save(spark, new_state_folder(spark, output, "standard_scaler"))
    return scaler.transform(feedback.select(ROW_ID, *MEASURE_COLUMNS, DURATION))


def knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing numeric value with the mean of the five nearest neighbours that have that feature."""
    return (
        NeighbourImputer(MEASURE_COLUMNS)
        .gaps(inputs.feedback(spark, data_dir), ROW_ID)
        .drop("donors")
    )


def approx_knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with faster approximate KNN, using five neighbours within 1.5 times the true fifth-nearest distance."""
    return NeighbourImputer(MEASURE_COLUMNS, slack=APPROXIMATE_SLACK).gaps(
        inputs.feedback(spark, data_dir), ROW_ID
    )


def iqr_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with IQR outliers or missing values, filtering one column at a time."""
    return remove_outliers_sequentially(
        _circuit_columns(spark, data_dir, *MEASURE_COLUMNS), MEASURE_COLUMNS
    )


def iqr_outlier_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each row's outlier columns, using IQR fences fitted for all columns at once on the training months."""
    circuits = _circuit_columns(spark, data_dir, *MEASURE_COLUMNS)
    fences = Fences.fit(circuits.where(TRAINING_MONTHS.within()), MEASURE_COLUMNS)
    fences.save(spark, new_state_folder(spark, output, "outlier_fences"))
    flagged_df = circuits.select(*CIRCUIT_KEY, fences.outlying().alias("outlying"))
    return flagged_df.withColumn("is_outlier", F.size("outlying") > 0)
