"""Evaluation of predicted against actual durations. Inputs have ``prediction`` and ``actual`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.domain import PREDICTION
from sundown.execution import materialize
from sundown.functions import errors
from sundown.functions.bins import DURATION_BUCKETS, duration_bucket
from sundown.functions.constants import create_literal_df, map_lookup
from sundown.operators.joins import join_lookup
from sundown.operators.predictions import ACTUAL, column_of, unpivot_predictions
from sundown.operators.quantiles import column_percentiles
from sundown.operators.ranking import row_number_within

ERROR_PERCENTILES = (10, 25, 50, 75, 90)
BIN_WIDTH_DAYS = 5


def pairs(
    df: DataFrame, models: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and model, dropping rows with a null prediction or actual duration."""
    return unpivot_predictions(
        df.where(F.isnotnull(ACTUAL)), models, [*id_cols, ACTUAL]
    ).where(F.isnotnull(PREDICTION))


def with_errors(
    df: DataFrame, prediction_col: str = PREDICTION, actual_col: str = ACTUAL
) -> DataFrame:
    return df.withColumns(
        errors.error_columns(F.col(prediction_col), F.col(actual_col))
    )


def filter_high_errors(
    df: DataFrame, threshold: float = errors.LARGE_ERROR_THRESHOLD
) -> DataFrame:
    return with_errors(
        df.where(errors.relative_error(F.col(PREDICTION), F.col(ACTUAL)) > threshold)
    )


def compute_regression_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``rmse``, ``r2`` and ``mape`` per group."""
    input_cols = F.col(PREDICTION), F.col(ACTUAL)
    return df.groupBy(*keys).agg(
        *errors.regression_metrics(*input_cols), errors.mape(*input_cols)
    )


def collect_model_metrics(df: DataFrame, models: Sequence[str]) -> dict[str, dict]:
    """Collect regression metrics per model in the given order, omitting models with no predictions to evaluate."""
    metrics = {
        row.model: row.asDict()
        for row in compute_regression_metrics(pairs(df, models), ["model"]).collect()
    }
    return {model: metrics[model] for model in models if model in metrics}


def best_model(metrics: dict[str, dict]) -> str | None:
    """Return the model with the highest R2, ranking undefined R2 last and breaking ties by name."""
    return min(
        metrics,
        key=lambda name: (
            metrics[name]["r2"] is None,
            -(metrics[name]["r2"] or 0),
            name,
        ),
        default=None,
    )


def rank_by_r2(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the few models in each group by R2, adding ``place`` and ``is_best`` columns."""
    rank = row_number_within(keys, [F.round("r2", 9).desc_nulls_last(), "model"])
    return metrics_df.withColumn("place", rank).withColumn(
        "is_best", F.col("place") == 1
    )


def bias_summary(
    df: DataFrame, keys: Sequence[str], threshold: float = errors.LARGE_ERROR_THRESHOLD
) -> DataFrame:
    agg_exprs = errors.bias_metrics(F.col(PREDICTION), F.col(ACTUAL), threshold)
    summary_df = df.groupBy(*keys).agg(F.count("*").alias("n"), *agg_exprs)
    return summary_df.withColumn(
        "high_error_percent", F.try_divide(100 * F.col("high_errors"), "n")
    )


def regression_report(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Report per-model metrics, mean and stddev of actuals, predictions and residuals, and exact error percentiles."""
    prediction = F.col(PREDICTION)
    actual = F.col(ACTUAL)
    abs_errors_df = df.where(actual.isNotNull()).select(
        *(F.abs(actual - F.col(column_of(m))).alias(m) for m in models)
    )
    percentiles = column_percentiles(abs_errors_df, models, ERROR_PERCENTILES)
    agg_exprs = []
    for name, value in {
        "actual": actual,
        "predicted": prediction,
        "residual": actual - prediction,
    }.items():
        agg_exprs += [
            F.avg(value).alias(f"{name}_mean"),
            F.stddev_samp(value).alias(f"{name}_std"),
        ]
    model_percentiles = map_lookup(
        F.col("model"), percentiles, "string", "array<double>"
    )
    return (
        pairs(df, models)
        .groupBy("model")
        .agg(
            *errors.regression_metrics(prediction, actual),
            errors.mape(prediction, actual),
            *agg_exprs,
        )
        .withColumns(
            {
                f"p{percent}": F.get(model_percentiles, i)
                for i, percent in enumerate(ERROR_PERCENTILES)
            }
        )
    )


def _bin_start(column: str, width: int) -> Column:
    return F.try_multiply(F.floor(F.col(column) / width), F.lit(width)).alias(
        "bin_start"
    )


def error_histogram(
    df: DataFrame, keys: Sequence[str], width: int = BIN_WIDTH_DAYS
) -> DataFrame:
    """Count each group's signed errors in bins of ``width`` days, with each bin's share of the group."""
    bins_df = materialize(
        with_errors(df)
        .groupBy(*keys, _bin_start("error", width))
        .agg(F.count("*").alias("n"))
    )
    totals_df = bins_df.groupBy(*keys).agg(F.sum("n").alias("total"))
    return join_lookup(bins_df, totals_df, keys).selectExpr(
        *keys, "bin_start", "n", "n / total AS share"
    )


def residual_profile(
    df: DataFrame, keys: Sequence[str], width: int = BIN_WIDTH_DAYS
) -> DataFrame:
    """Aggregate actual durations and residuals by prediction bin. A trend shows where a model is miscalibrated."""
    residual = F.col(ACTUAL) - F.col(PREDICTION)
    return df.groupBy(*keys, _bin_start(PREDICTION, width)).agg(
        F.count("*").alias("n"),
        F.avg(PREDICTION).alias("predicted_mean"),
        F.avg(ACTUAL).alias("actual_mean"),
        F.avg(residual).alias("residual_mean"),
        F.stddev_samp(residual).alias("residual_std"),
    )


def confusion_matrix(
    df: DataFrame, prediction_col: str = PREDICTION, actual_col: str = ACTUAL
) -> DataFrame:
    """Count rows for every pair of actual and predicted duration buckets, with their share of the actual bucket."""
    keys = "actual_bucket", "predicted_bucket"
    buckets_df = df.select(
        duration_bucket(F.col(actual_col)),
        duration_bucket(F.col(prediction_col)),
        F.lit(1),
    )
    zero_counts_df = create_literal_df(
        df.sparkSession,
        (
            dict(zip(keys, (actual, predicted)), n=0)
            for actual in DURATION_BUCKETS
            for predicted in DURATION_BUCKETS
        ),
        "actual_bucket string, predicted_bucket string, n int",
    )
    counts_df = (
        zero_counts_df.union(buckets_df)
        .dropna()
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )
    return counts_df.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("actual_bucket")))
    )
