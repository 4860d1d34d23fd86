"""Queries that derive features for every circuit and month."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import (
    AS_OF_DATE,
    CIRCUIT_KEY,
    MONTH,
    SPEED_COLUMNS,
    TRAINING_MONTHS,
)
from sundown.execution import materialize
from sundown.functions.constants import explode_rows
from sundown.functions.text import speed_kbps, unitless_speed_kbps
from sundown.operators import features
from sundown.operators.binning import DISTANCE_BUCKET, DistanceBuckets, QuintileTiers
from sundown.operators.categories import count_categories
from sundown.operators.features import CUSTOMER, CUSTOMER_COLUMNS, DISTANCE
from sundown.plans import inputs
from sundown.sources.files import new_state_folder
from sundown.sources.stored import StoredTable


def _select_with_key(circuits: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return circuits.select(
        *CIRCUIT_KEY, *(column.alias(name) for name, column in columns.items())
    )


def _read_circuits_in_kbps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_speeds_in_kbps(inputs.circuits(spark, data_dir))


def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five free-text speeds to Kbps and derive their ratio, variation, maximum and fixed-threshold tier."""
    return (
        _read_circuits_in_kbps(spark, data_dir)
        .select(*CIRCUIT_KEY, *SPEED_COLUMNS)
        .withColumns(features.speed_columns())
    )


def speed_quintile_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit quintile tiers for each speed column on the training months, save them, and apply them to every row."""
    speeds = materialize(
        _read_circuits_in_kbps(spark, data_dir).select(*CIRCUIT_KEY, *SPEED_COLUMNS)
    )
    tiers = QuintileTiers.fit(speeds.where(TRAINING_MONTHS.within()))
    tiers.save(spark, new_state_folder(spark, output, "speed_tiers"))
    entries = [
        (F.lit(name), F.col(name), tiers.tier(name), tiers.is_high(name))
        for name in tiers.edges
    ]
    return speeds.select(
        *CIRCUIT_KEY,
        explode_rows(
            entries, "speed_column string, kbps bigint, tier string, is_high int"
        )
    )


def speed_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw speed string and compare its Kbps value with that of legacy models, which ignore the unit."""
    raw_speed = F.col("category")
    return (
        count_categories(inputs.circuits(spark, data_dir), SPEED_COLUMNS)
        .select(
            F.col("column_name").alias("speed_column"),
            raw_speed.alias("text"),
            F.col("rows").alias("n"),
            speed_kbps(raw_speed).alias("kbps"),
            unitless_speed_kbps(raw_speed).alias("unitless_kbps"),
        )
        .withColumn("differs", F.col("kbps") != F.col("unitless_kbps"))
    )


def vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct carriers in each circuit's vendor list, treating merged carriers as one."""
    return _select_with_key(inputs.circuits(spark, data_dir), features.vendor_columns())


def calendar_features(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF_DATE
) -> DataFrame:
    """Derive calendar, cyclical and age features from the month and the install date."""
    return _select_with_key(
        inputs.circuits(spark, data_dir), features.calendar_columns(as_of)
    )


def endpoint_distance_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each circuit's endpoint distance and assign it to one of five buckets fitted on the training months."""
    distances = materialize(
        _select_with_key(inputs.circuits(spark, data_dir), features.distance_columns())
    )
    buckets = DistanceBuckets.fit(distances.where(TRAINING_MONTHS.within()))
    buckets.save(spark, new_state_folder(spark, output, "distance_buckets"))
    return distances.withColumn(DISTANCE_BUCKET, buckets.bucket())


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each circuit's discount total, discount count and discount-speed interactions."""
    return _select_with_key(
        _read_circuits_in_kbps(spark, data_dir), features.discount_columns()
    )


def margin_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin, its speed and discount interactions, and square and log transforms of key numeric features."""
    return _select_with_key(
        _read_circuits_in_kbps(spark, data_dir), features.margin_columns()
    )


def category_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip multiplier prefixes from circuit types and build categorical feature crosses."""
    return _select_with_key(
        inputs.circuits(spark, data_dir), features.category_columns()
    )


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing values in important circuit attributes before imputation."""
    return _select_with_key(
        inputs.circuits(spark, data_dir), features.missing_columns()
    )


def customer_margin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's circuit count and mean margin to its circuits, tolerating skew in the customer key."""
    margins = materialize(
        inputs.circuits(spark, data_dir).select(*CIRCUIT_KEY, CUSTOMER, "margin")
    )
    return features.with_customer_features(
        margins, features.aggregate_customers(margins)
    ).drop("margin")


def engineered_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: str = AS_OF_DATE,
) -> DataFrame:
    """Write all engineered features partitioned by month, with the as-of date and distance buckets as metadata."""
    circuits = inputs.circuits(spark, data_dir)
    projected = materialize(
        circuits.withColumns(features.distance_columns()).select(
            MONTH, CUSTOMER, "margin", DISTANCE
        )
    )
    buckets = DistanceBuckets.fit(projected.where(TRAINING_MONTHS.within()))
    circuits = features.with_customer_features(
        circuits, features.aggregate_customers(projected)
    )

    engineered = features.row_features(
        circuits, [*CIRCUIT_KEY, *CUSTOMER_COLUMNS], as_of
    )
    columns = engineered.drop(*CUSTOMER_COLUMNS).columns
    columns.insert(columns.index(DISTANCE) + 1, DISTANCE_BUCKET)
    engineered = engineered.withColumn(DISTANCE_BUCKET, buckets.bucket()).selectExpr(
        *columns, *CUSTOMER_COLUMNS
    )
    table = StoredTable.within(spark, output, "engineered_features", partition=MONTH)
    table.replace(engineered, {"as_of": as_of, "distance_buckets": asdict(buckets)})
    return table.read()
