"""Queries that ensemble, summarise and evaluate predictions from previous scoring runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import CIRCUIT_ID, DURATION, PREDICTION, ROW_ID, START_DATE
from sundown.execution import materialize
from sundown.functions.dates import add_fractional_days
from sundown.functions.numeric import row_non_null_count
from sundown.operators import evaluation, predictions
from sundown.operators.predictions import ACTUAL, PREDICTED, column_of
from sundown.operators.quantiles import approximate_percentiles
from sundown.plans import inputs
from sundown.sources.files import new_state_folder
from sundown.sources.schemas import LOGGED_MODELS
from sundown.sources.stored import StoredTable

RUN = "run_ts"
PERCENTILE_RANK_ERROR = 0.005


def _read_prediction_pairs(
    spark: SparkSession, data_dir: str, *id_cols: str
) -> DataFrame:
    return evaluation.pairs(
        inputs.prediction_log(spark, data_dir), LOGGED_MODELS, id_cols
    )


def _with_clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = predictions.clip_predictions(
        inputs.prediction_log(spark, data_dir), LOGGED_MODELS
    )
    return log_df.withColumn(PREDICTED, predictions.mean_prediction(LOGGED_MODELS))


def ensemble_completion_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip and average each row's predictions to estimate its completion timestamp."""
    return _with_clipped_average(spark, data_dir).select(
        ROW_ID,
        CIRCUIT_ID,
        row_non_null_count(F.col(column_of(model)) for model in LOGGED_MODELS).alias(
            "models_used"
        ),
        PREDICTED,
        add_fractional_days(F.col(START_DATE), F.col(PREDICTED)).alias(
            "estimated_completion"
        ),
    )


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each run's models by their R2 on the labelled rows and blend their predictions."""
    ensemble_df = predictions.with_voting_prediction(
        inputs.prediction_log(spark, data_dir), LOGGED_MODELS, [RUN]
    )
    return ensemble_df.select(
        ROW_ID,
        RUN,
        *(f"weight_{model}" for model in LOGGED_MODELS),
        column_of("voting"),
    )


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's predictions per run to detect failed models and negative durations."""
    unpivoted_df = predictions.unpivot_predictions(
        inputs.prediction_log(spark, data_dir), LOGGED_MODELS, [RUN]
    )
    return predictions.summarise_predictions(unpivoted_df, [RUN, "model"], PREDICTION)


def duration_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each run's predicted durations across the seven duration buckets."""
    return predictions.bucket_distribution(
        _with_clipped_average(spark, data_dir), [RUN], PREDICTED
    )


def duration_range_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count circuits per run and day range, and write a text summary for each run."""
    log_df = inputs.prediction_log(spark, data_dir).withColumn(
        PREDICTED, predictions.mean_prediction(LOGGED_MODELS)
    )
    summary_df = materialize(predictions.range_summary(log_df, [RUN], PREDICTED))
    run_name = F.regexp_replace(F.col(RUN).cast("string"), "[^0-9]", "").alias("run")
    text_df = summary_df.select(run_name, predictions.range_summary_text())
    text_df.write.partitionBy("run").text(
        new_state_folder(spark, output, "run_summaries")
    )
    return summary_df.select(RUN, F.inline("ranges"))


def model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save regression metrics per run and model, and rank each run's models by R2."""
    metrics_df = materialize(
        evaluation.compute_regression_metrics(
            _read_prediction_pairs(spark, data_dir, RUN), [RUN, "model"]
        )
    )
    StoredTable.within(spark, output, "model_metrics").replace(
        metrics_df.unpivot([RUN, "model"], None, "metric", "value")
    )
    return evaluation.rank_by_r2(metrics_df, [RUN])


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's metrics, standard deviations, residuals and exact error percentiles across all runs."""
    return evaluation.regression_report(
        inputs.prediction_log(spark, data_dir), LOGGED_MODELS
    )


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the absolute error per run and model in one pass."""
    errors_df = evaluation.with_errors(_read_prediction_pairs(spark, data_dir, RUN))
    percents = evaluation.ERROR_PERCENTILES
    return approximate_percentiles(
        errors_df, [RUN, "model"], ["abs_error"], percents, PERCENTILE_RANK_ERROR
    ).drop("name")


def bucket_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual versus predicted duration buckets from the feedback data."""
    return evaluation.confusion_matrix(
        inputs.feedback(spark, data_dir), PREDICTION, DURATION
    )


def error_histogram(
    spark: SparkSession, data_dir: str, width: int = evaluation.BIN_WIDTH_DAYS
) -> DataFrame:
    """Return a histogram of each model's signed errors."""
    return evaluation.error_histogram(
        _read_prediction_pairs(spark, data_dir), ["model"], width
    )


def residual_profile(
    spark: SparkSession, data_dir: str, width: int = evaluation.BIN_WIDTH_DAYS
) -> DataFrame:
    """Aggregate actual durations and residuals per model and prediction bin, to avoid plotting every point."""
    return evaluation.residual_profile(
        _read_prediction_pairs(spark, data_dir), ["model"], width
    )


def high_error_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions with an absolute percentage error above 30%."""
    high_errors_df = evaluation.filter_high_errors(
        _read_prediction_pairs(spark, data_dir, ROW_ID, RUN, CIRCUIT_ID)
    )
    return high_errors_df.select(
        ROW_ID,
        "model",
        RUN,
        CIRCUIT_ID,
        ACTUAL,
        PREDICTION,
        "error",
        "abs_error",
        "pct_error",
    )


def error_bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias, over- and under-prediction counts and high-error rate per run and model."""
    return evaluation.bias_summary(
        _read_prediction_pairs(spark, data_dir, RUN), [RUN, "model"]
    )
