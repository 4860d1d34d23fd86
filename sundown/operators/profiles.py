"""Data quality metrics for profiling the data before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.domain import DURATION, MONTH, Months, is_completed_disconnect, has_order
from sundown.execution import materialize
from sundown.functions.constants import create_literal_df, quoted

OVERALL_PERIOD = "all"
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def label_profile(
    df: DataFrame, training_months: Months, target: str = DURATION
) -> DataFrame:
    """Return monthly target statistics and valid row counts, plus the minimum valid count across training months."""
    is_valid = is_completed_disconnect(target)
    monthly_df = df.groupBy(MONTH).agg(
        F.count("*").alias("n"),
        F.count_if(F.isnull(target)).alias("null_durations"),
        F.min(target).alias("min_duration"),
        F.max(target).alias("max_duration"),
        F.avg(target).alias("mean_duration"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(is_valid & has_order()).alias("with_order"),
        F.count_if(is_valid & ~has_order()).alias("without_order"),
    )
    monthly_df = materialize(monthly_df)
    return monthly_df.withColumn(
        "fewest_valid",
        monthly_df.where(training_months.within()).agg(F.min("valid_rows")).scalar(),
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``distinct_values`` per ``column_name`` and ``period`` (each month and the whole table).

    The overall estimate merges the monthly HyperLogLog sketches, so the data is scanned once. Values are hashed
    first because the sketch would ignore empty strings.
    """
    hash_exprs = [
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in map(quoted, columns)
    ]
    sketches = [
        F.expr(f"hll_sketch_agg({name}, {SKETCH_BITS}) AS {name}")
        for name in map(quoted, columns)
    ]
    periods = F.explode(F.array(F.col(MONTH).cast("string"), F.lit(OVERALL_PERIOD)))
    placeholder_df = create_literal_df(
        df.sparkSession,
        ({"column_name": name, "period": OVERALL_PERIOD} for name in columns),
        "column_name string, period string, sketch binary",
    )
    return (
        df.selectExpr(MONTH, *hash_exprs)
        .groupBy(MONTH)
        .agg(*sketches)
        .unpivot(MONTH, list(columns), "column_name", "sketch")
        .select("column_name", periods.alias("period"), "sketch")
        .unionByName(placeholder_df)
        .groupBy("column_name", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"))
    )
