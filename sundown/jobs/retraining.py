"""Retraining jobs that run once a month's actual durations are available."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import (
    CIRCUIT_ID,
    CIRCUIT_KEY,
    FEEDBACK_MONTH,
    FORECAST_MONTH,
    MONTH,
    ORDER_KEY,
    PREDICTION,
    ROW_ID,
    TRAINING_MONTHS,
    Months,
)
from sundown.execution import run_concurrently, materialize
from sundown.functions.constants import create_literal_df, map_lookup
from sundown.functions.errors import LARGE_ERROR_THRESHOLD
from sundown.jobs import scoring
from sundown.jobs.training import Examples, Settings, build_summary_sections, train
from sundown.models.families import TREE_FAMILIES
from sundown.models.model_set import ModelSet
from sundown.models.preprocessor import INPUTS
from sundown.operators import importances
from sundown.operators.columns import numeric_columns
from sundown.operators.extracts import Extracts
from sundown.operators.feedback import (
    BIAS_TERM,
    DEFAULT_MODEL_NAME,
    ErrorAnalysis,
    ModelErrors,
    TargetedFeatures,
)
from sundown.operators.joins import join_lookup
from sundown.operators.predictions import ACTUAL, column_of, unpivot_predictions
from sundown.sources.files import new_state_folder, write_csv, write_state
from sundown.sources.reports import (
    format_metric_lines,
    format_value_lines,
    write_report,
)

RETRAINING_SETTINGS = Settings(
    models=TREE_FAMILIES,
    months=TRAINING_MONTHS.through(FEEDBACK_MONTH),
    trees=10,
    selection="rf",
    blends=True,
)


def load_or_train_base_models(
    extracts: Extracts, folder: str, settings: Settings = Settings()
) -> ModelSet:
    """Load the models saved in ``folder``, first training them on the labelled extract if none exist."""
    spark = extracts.master.sparkSession
    if not ModelSet.is_stored(spark, f"{folder}/models"):
        train(Examples.from_warehouse(extracts, settings.months), folder, settings)
    return ModelSet.load(spark, f"{folder}/models")


def analyse_model_errors(
    log_df: DataFrame,
    circuits_df: DataFrame,
    folder: str,
    threshold: float = LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Report how the errors of each logged ``prediction_<model>`` correlate with numeric features.

    Features are joined to the prediction log on circuit and month.
    """
    numeric_cols = _numeric_input_columns(circuits_df)
    joined_df = join_lookup(
        log_df,
        circuits_df.select(*dict.fromkeys([*CIRCUIT_KEY, *numeric_cols])),
        CIRCUIT_KEY,
    )
    errors = ModelErrors.of(joined_df, ACTUAL, numeric_cols, threshold)
    write_report(
        log_df.sparkSession, f"{folder}/model_error_report", errors.report_sections()
    )
    return errors.table(log_df.sparkSession)


def retrain_with_feedback(
    training_df: DataFrame | None,
    feedback_df: DataFrame,
    upcoming_df: DataFrame,
    folder: str,
    settings: Settings = RETRAINING_SETTINGS,
    prediction_col: str = PREDICTION,
    threshold: float = LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Analyse feedback errors, retrain with the feedback and features targeting those errors, and score upcoming rows.

    All output is written to ``<folder>/enhanced``; the models in ``folder`` itself are only read, for comparison.
    """
    spark = feedback_df.sparkSession
    models_path = f"{folder}/models"
    analysis = ErrorAnalysis(
        feedback_df,
        settings.target,
        prediction_col,
        threshold,
        _numeric_input_columns(feedback_df),
    )
    original_models = (
        ModelSet.load(spark, models_path)
        if ModelSet.is_stored(spark, models_path)
        else None
    )
    errors = ModelErrors({DEFAULT_MODEL_NAME: analysis})
    enhanced_folder = f"{folder}/{importances.ENHANCED}"
    return _retrain(
        _build_examples(training_df, feedback_df),
        upcoming_df,
        errors,
        original_models,
        enhanced_folder,
        settings,
    )


def retrain_from_originals(
    training_df: DataFrame,
    feedback_df: DataFrame,
    upcoming_df: DataFrame,
    originals_folder: str,
    folder: str,
    settings: Settings = RETRAINING_SETTINGS,
    threshold: float = LARGE_ERROR_THRESHOLD,
) -> DataFrame:
    """Score the feedback with the models in ``originals_folder`` and retrain each with features targeting their errors.

    All output is written to ``folder``. Returns one row per model and feedback or upcoming row, with the original
    prediction, the model's targeted features and bias term and, for upcoming rows, the retrained prediction.
    """
    original_models = ModelSet.load(
        feedback_df.sparkSession, f"{originals_folder}/models"
    )
    target = settings.target
    model_names = list(original_models.models)
    numeric_cols = _numeric_input_columns(feedback_df)
    passthrough_cols = list(
        dict.fromkeys(["is_feedback", ROW_ID, CIRCUIT_ID, MONTH, target, *numeric_cols])
    )
    scored_df = original_models.score(
        _union_feedback(upcoming_df, feedback_df), passthrough_cols
    )
    scored_df = materialize(
        scored_df.select(*passthrough_cols, *map(column_of, model_names))
    )
    errors = ModelErrors.of(
        scored_df.where("is_feedback"), target, numeric_cols, threshold
    )
    settings = replace(settings, models=model_names, blends=False)
    predictions_df = _retrain(
        _build_examples(training_df, feedback_df),
        upcoming_df,
        errors,
        original_models,
        folder,
        settings,
    )

    targeted_features = TargetedFeatures.fit(errors.analyses)
    model_col = F.col("model")
    original_df = unpivot_predictions(
        scored_df, model_names, ["is_feedback", ROW_ID, MONTH, target]
    ).withColumnRenamed(PREDICTION, "original")
    retrained_df = unpivot_predictions(
        predictions_df, model_names, [ROW_ID]
    ).withColumn("is_feedback", F.lit(False))
    return original_df.join(
        retrained_df, ["is_feedback", ROW_ID, "model"], "left"
    ).select(
        ROW_ID,
        model_col,
        MONTH,
        F.col(target).alias(ACTUAL),
        F.col("original").alias(column_of("original")),
        F.sort_array(
            map_lookup(model_col, targeted_features.bases, "string", "array<string>")
        ).alias("targeted"),
        map_lookup(model_col, targeted_features.bias_terms, "string", "double").alias(
            BIAS_TERM
        ),
        F.col(PREDICTION).alias(column_of(importances.ENHANCED)),
    )


def _numeric_input_columns(df: DataFrame) -> list[str]:
    return [name for name in numeric_columns(df) if name in INPUTS]


def _union_feedback(df: DataFrame, feedback_df: DataFrame) -> DataFrame:
    """Union ``df`` with the feedback. Row ids are only unique per file, so ``is_feedback`` becomes part of the key."""
    flagged_df = feedback_df.withColumn("is_feedback", F.lit(True))
    return df.withColumn("is_feedback", F.lit(False)).unionByName(
        flagged_df, allowMissingColumns=True
    )


def _build_examples(training_df: DataFrame | None, feedback_df: DataFrame) -> Examples:
    if training_df is None or training_df.isEmpty():
        raise ValueError(
            "Retraining needs the original training rows as well as the feedback"
        )
    return Examples(_union_feedback(training_df, feedback_df), ["is_feedback", ROW_ID])


def _retrain(
    examples: Examples,
    upcoming_df: DataFrame,
    errors: ModelErrors,
    original_models: ModelSet | None,
    folder: str,
    settings: Settings,
) -> DataFrame:
    spark = upcoming_df.sparkSession
    targeted_features = TargetedFeatures.fit(errors.analyses)
    findings = {name: analysis.findings for name, analysis in errors.analyses.items()}
    write_state(spark, new_state_folder(spark, folder, "error_analysis"), findings)
    targeted_features.save(spark, new_state_folder(spark, folder, "targeted_features"))

    model_set = train(
        examples,
        folder,
        replace(settings, recipe=replace(settings.recipe, targeted=targeted_features)),
    ).model_set
    predictions_df = scoring.predict(
        model_set, upcoming_df, folder, settings.target, average="ensemble"
    )

    sections = errors.report_sections() | {
        "Targeted features": list(targeted_features.expressions())
    }
    sections |= build_summary_sections(model_set) | {
        "Importance shifts": _format_feature_shifts(spark, original_models, model_set)
    }
    write_report(spark, f"{folder}/enhancement_report", sections)
    return predictions_df


def _format_feature_shifts(
    spark: SparkSession, original_models: ModelSet | None, retrained_models: ModelSet
) -> list[str]:
    if original_models is None:
        return ["There are no original models to compare with."]
    base_importances_df = original_models.importance_table(spark, importances.BASE)
    shifts_df = importances.largest_shifts(
        base_importances_df.union(
            retrained_models.importance_table(spark, importances.ENHANCED)
        )
    )
    ranked_shifts_df = shifts_df.orderBy("place").select(
        "feature", F.struct("change_pct", "old_rank", "new_rank")
    )
    return format_value_lines(
        {feature: shift.asDict() for feature, shift in ranked_shifts_df.collect()}
    )


def compare_model_sets(
    spark: SparkSession, before: ModelSet, after: ModelSet
) -> DataFrame:
    """Compare the per-model metrics of two model sets evaluated on the same test set."""
    model_sets = {"before": before, "after": after}
    metric_names = ("mae", "rmse", "r2")
    records = []
    for name in after.names:
        record = {"model": name, "n_test": after.metrics.get(name, {}).get("n", 0)}
        for suffix, model_set in model_sets.items():
            record[f"n_{suffix}"] = model_set.training_rows
            record |= {
                f"{metric}_{suffix}": model_set.metrics.get(name, {}).get(metric)
                for metric in metric_names
            }
        records.append(record)
    metrics_schema = ", ".join(
        f"{metric}_{suffix} double" for metric in metric_names for suffix in model_sets
    )
    comparison_df = create_literal_df(
        spark,
        records,
        f"model string, n_before bigint, n_after bigint, n_test bigint, {metrics_schema}",
    )
    return comparison_df.withColumn("r2_change", F.col("r2_after") - F.col("r2_before"))


def forecast_completions(
    extracts: Extracts,
    folder: str,
    settings: Settings = Settings(),
    closed_month: Months = FEEDBACK_MONTH,
    next_month: Months = FORECAST_MONTH,
) -> DataFrame:
    """Forecast completion dates of in-progress orders for two months.

    ``closed_month`` is scored with the base models, and ``next_month`` with models retrained through ``closed_month``.
    """
    spark = extracts.master.sparkSession
    extended_settings = replace(settings, months=settings.months.through(closed_month))
    extracts = extracts.with_stored_orders()

    def forecast(model_set: ModelSet, stage: str, months: Months) -> DataFrame:
        in_progress_df = extracts.running(months).withColumn("model_set", F.lit(stage))
        return materialize(
            scoring.predict_completion_dates(
                model_set, in_progress_df, [*ORDER_KEY, "model_set"]
            )
        )

    training_tasks = [
        lambda: load_or_train_base_models(extracts, folder, settings),
        lambda: train(
            Examples.from_warehouse(extracts, extended_settings.months),
            f"{folder}/enhanced",
            extended_settings,
        ).model_set,
    ]
    base_models, enhanced_models = run_concurrently(spark, training_tasks)
    scoring_tasks = [
        lambda: forecast(base_models, importances.BASE, closed_month),
        lambda: forecast(enhanced_models, importances.ENHANCED, next_month),
        lambda: scoring.backtest(base_models, extracts.closed(closed_month), folder),
    ]
    base_forecast_df, enhanced_forecast_df, (_, backtest_metrics) = run_concurrently(
        spark, scoring_tasks
    )
    forecasts_df = base_forecast_df.unionByName(
        enhanced_forecast_df, allowMissingColumns=True
    )
    write_csv(forecasts_df, f"{folder}/completion_forecast", folder_per=MONTH)
    sections = {
        "Base models": format_metric_lines(base_models.metrics),
        "Base models on the closed month": format_value_lines(backtest_metrics),
        "Enhanced models": format_metric_lines(enhanced_models.metrics),
    }
    sections |= scoring.build_month_sections(
        forecasts_df
    ) | scoring.build_failure_section(base_models)
    write_report(spark, f"{folder}/enhancement_summary", sections)
    return forecasts_df
