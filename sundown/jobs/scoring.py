"""Scoring jobs for saved models: evaluation, file and monthly predictions, backtests and completion dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.domain import (
    CIRCUIT_ID,
    CIRCUIT_KEY,
    DURATION,
    MONTH,
    ORDER_NUMBER,
    ORDER_KEY,
    PREDICTION,
    ROW_ID,
    START_DATE,
)
from sundown.execution import run_concurrently, materialize
from sundown.functions import errors
from sundown.functions.dates import add_fractional_days
from sundown.models.model_set import ModelSet
from sundown.operators import predictions
from sundown.operators.columns import require_columns, add_missing_columns
from sundown.operators.evaluation import with_errors
from sundown.operators.predictions import ACTUAL, PREDICTED, column_of
from sundown.operators.quantiles import SortedSeries
from sundown.sources.files import write_csv
from sundown.sources.reports import format_value_lines, write_report


def build_failure_section(model_set: ModelSet) -> dict[str, list[str]]:
    return {"Failed models": format_value_lines(model_set.failures)}


def _write_scoring_report(
    df: DataFrame, path_stem: str, sections: dict[str, list[str]], model_set: ModelSet
) -> None:
    write_report(
        df.sparkSession, path_stem, sections | build_failure_section(model_set)
    )


def evaluate(
    model_set: ModelSet, df: DataFrame, output_dir: str, target: str = DURATION
) -> DataFrame:
    """Return each available model's metrics on rows with a non-null target, and report them with any model failures."""
    require_columns(df, [target], "the evaluation rows")
    scored_df = model_set.score(
        df.withColumn(ACTUAL, F.col(target)).where(F.isnotnull(ACTUAL)), [ACTUAL]
    )
    available_models = [
        name for name in model_set.names if name not in model_set.failures
    ]
    count_col, *metric_cols = errors.regression_metrics(
        F.col(PREDICTION), F.col(ACTUAL)
    )
    unpivoted_df = predictions.unpivot_predictions(
        scored_df, available_models, [ACTUAL]
    )
    metrics_df = materialize(
        unpivoted_df.groupBy("model").agg(
            count_col, F.var_pop(ACTUAL).alias("actual_variance"), *metric_cols
        )
    )
    metrics = {
        row.model: row[1].asDict()
        for row in metrics_df.select(
            "model", F.struct(*metrics_df.columns[1:])
        ).collect()
    }
    _write_scoring_report(
        df,
        f"{output_dir}/evaluation",
        {"Accuracy": format_value_lines(metrics)},
        model_set,
    )
    return metrics_df


def predict(
    model_set: ModelSet,
    df: DataFrame,
    output_dir: str,
    target: str = DURATION,
    average: str = "ensemble_average",
) -> DataFrame:
    """Write each row's predicted days per model, the ensemble mean and the target value, if present."""
    df = add_missing_columns(df, {CIRCUIT_ID: "string", target: "int"}).withColumn(
        ACTUAL, F.col(target)
    )
    scored_df = model_set.score(df, [ROW_ID, CIRCUIT_ID, ACTUAL])
    scored_df = materialize(
        scored_df.withColumn(
            column_of(average), predictions.mean_prediction(model_set.names)
        )
    )
    path = write_csv(scored_df, f"{output_dir}/predictions")
    _write_scoring_report(
        df, f"{output_dir}/prediction_status", {"Written": [path]}, model_set
    )
    return scored_df


def score_months(
    model_set: ModelSet, circuits_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write clipped predictions and their ensemble mean partitioned by month, plus monthly distribution reports."""
    scored_df = predictions.clip_predictions(
        model_set.score(circuits_df, CIRCUIT_KEY), model_set.names
    )
    scored_df = materialize(
        scored_df.withColumn(PREDICTED, predictions.mean_prediction(model_set.names))
    )
    write_tasks = [
        lambda: write_csv(scored_df, f"{output_dir}/predictions", folder_per=MONTH),
        lambda: _write_scoring_report(
            circuits_df,
            f"{output_dir}/scoring_summary",
            build_month_sections(scored_df),
            model_set,
        ),
        lambda: write_report(
            circuits_df.sparkSession,
            f"{output_dir}/prediction_analysis",
            _build_distribution_sections(scored_df),
        ),
    ]
    list(run_concurrently(circuits_df.sparkSession, write_tasks))
    return scored_df


def _build_distribution_sections(scored_df: DataFrame) -> dict[str, list[str]]:
    """Build one report section per month with the median, standard deviation and percentage per duration bucket."""
    medians = SortedSeries.of_groups(
        scored_df, F.col(MONTH), F.col(PREDICTED)
    ).percentiles([50])
    stats_by_month = {
        month: {"median": medians.get(month), "standard deviation": stddev}
        for month, stddev in sorted(
            scored_df.groupBy(MONTH).agg(F.stddev_samp(PREDICTED)).collect()
        )
    }
    for row in predictions.bucket_distribution(scored_df, [MONTH], PREDICTED).collect():
        stats_by_month[row[MONTH]][f"percent in {row.bucket}"] = row.percent
    return {
        f"Spread of {month}": format_value_lines(stats)
        for month, stats in stats_by_month.items()
    }


def build_month_sections(scored_df: DataFrame) -> dict[str, list[str]]:
    summary_df = predictions.range_summary(scored_df, [MONTH], PREDICTED).select(
        MONTH, predictions.range_summary_text()
    )
    return {
        f"Predictions for {month}": [text]
        for month, text in sorted(summary_df.collect())
    }


def backtest(
    model_set: ModelSet, completed_df: DataFrame, output_dir: str
) -> tuple[DataFrame, dict]:
    """Write prediction errors for a later month's completed orders and return them with regression metrics."""
    actual_col = "actual_duration"
    scored_df = model_set.score(
        completed_df.withColumn(actual_col, F.col(DURATION)),
        [CIRCUIT_ID, ORDER_NUMBER, actual_col],
    )
    scored_df = scored_df.withColumn(
        PREDICTED, predictions.mean_prediction(model_set.names)
    )
    scored_df = materialize(with_errors(scored_df, PREDICTED, actual_col))
    write_csv(scored_df, f"{output_dir}/backtest")
    metrics = (
        scored_df.agg(*errors.regression_metrics(F.col(PREDICTED), F.col(actual_col)))
        .first()
        .asDict()
    )
    _write_scoring_report(
        completed_df,
        f"{output_dir}/backtest_summary",
        {"Back-test": format_value_lines(metrics)},
        model_set,
    )
    return scored_df, metrics


def predict_completion_dates(
    model_set: ModelSet, open_orders_df: DataFrame, keep_cols: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Estimate each open order's completion date as its start date plus the mean predicted duration in days."""
    scored_df = model_set.score(open_orders_df, [*keep_cols, START_DATE]).withColumn(
        PREDICTED, predictions.mean_prediction(model_set.names)
    )
    return scored_df.withColumn(
        "estimated_completion", add_fractional_days(F.col(START_DATE), F.col(PREDICTED))
    )


def score_with_model(
    model_set: ModelSet, model_name: str, circuits_df: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each circuit's duration with one model, and report feature alignment and negative predictions."""
    if model_name not in model_set.models:
        raise ValueError(
            f"Model {model_name} is not available: {model_set.failures.get(model_name, 'it was never trained')}"
        )
    predicted_days = F.col(column_of(model_name))
    scored_df = materialize(model_set.only(model_name).score(circuits_df, [CIRCUIT_ID]))
    negative_stats = (
        scored_df.where(predicted_days < 0)
        .agg(F.count("*").alias("count"), F.min(predicted_days).alias("lowest"))
        .first()
    )
    sections = {
        "Feature alignment": format_value_lines(model_set.alignment(model_name)),
        "Negative predictions": format_value_lines(negative_stats.asDict()),
    }
    write_report(
        circuits_df.sparkSession, f"{output_dir}/{model_name}_scoring", sections
    )
    return scored_df.select(
        CIRCUIT_ID,
        predicted_days.alias("duration_predict"),
        (predicted_days < 0).alias("is_negative"),
    )
