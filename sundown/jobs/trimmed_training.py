"""Simplified training pipeline: remove outliers, one-hot encode, standardise, and keep only the best model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.domain import MONTH, PREDICTION
from sundown.jobs import training
from sundown.jobs.training import ROLE, TEST, TRAIN, UNUSED, Examples, Settings
from sundown.models.encoder import Encoding
from sundown.models.families import TREE_FAMILIES
from sundown.models.preprocessor import PreprocessingConfig
from sundown.operators.outliers import Fences
from sundown.operators.predictions import ACTUAL, column_of
from sundown.operators.sampling import stratified_sample_flag
from sundown.sources.reports import format_value_lines, write_report, write_run_record

OUTLIER = "outlier"
TRIMMED_COLUMNS = ("margin", "access_disc", "port_disc")

TRIMMED_TRAINING_SETTINGS = Settings(
    models=TREE_FAMILIES,
    trees=10,
    candidates=2,
    selection="rf",
    recipe=PreprocessingConfig(Encoding.ONE_HOT, standardise=True),
)


def train_trimmed(
    examples: Examples, output_dir: str, settings: Settings = TRIMMED_TRAINING_SETTINGS
) -> DataFrame:
    """Save the model with the best test R2. Return each eligible row's split role and, for test rows, its prediction."""
    spark = examples.rows.sparkSession
    keys = list(examples.keys)
    sample = training.sample_by_month(examples, settings)
    is_outlier = Fences.fit(sample.rows, TRIMMED_COLUMNS).is_outlier()
    is_test = stratified_sample_flag(
        sample.rows.where(~is_outlier), keys, seed=settings.seed
    )
    split_df = sample.rows.withColumn(
        ROLE, F.when(is_outlier, OUTLIER).when(is_test, TEST).otherwise(TRAIN)
    )

    model_set = training.fit_models(
        split_df.where(F.col(ROLE) == TRAIN), keys, settings
    )
    model_set, predictions_df = training.evaluate_on_holdout(
        model_set, split_df.where(F.col(ROLE) == TEST), keys, settings.target
    )
    best_name = model_set.best or model_set.names[0]
    model_set.only(best_name).save(spark, f"{output_dir}/models")

    count_cols = F.count("*").alias("usable"), F.count_if(sample.sampled).alias(
        "sampled"
    )
    monthly_counts = sample.labels.groupBy(MONTH).agg(*count_cols).collect()
    smallest_month = min(monthly_counts, key=lambda row: (row.usable, row[MONTH]))
    sampling_stats = {
        "rows before sampling": sum(row.usable for row in monthly_counts),
        "rows after sampling": sum(row.sampled for row in monthly_counts),
        "smallest month": smallest_month[MONTH],
        "rows in the smallest month": smallest_month.usable,
    }
    write_run_record(spark, output_dir, model_set.metrics, settings.described())
    sections = {
        "Sampling": format_value_lines(sampling_stats)
    } | training.build_summary_sections(model_set.only(best_name))
    write_report(spark, f"{output_dir}/training_summary", sections)

    outcomes_df = split_df.select(*keys, ROLE).join(
        predictions_df.select(*keys, column_of(best_name)), keys, "left"
    )
    return sample.labels.join(outcomes_df, keys, "left").select(
        *keys,
        F.coalesce(ROLE, F.lit(UNUSED)).alias(ROLE),
        F.col(settings.target).alias(ACTUAL),
        F.lit(best_name).alias("best_model"),
        F.col(column_of(best_name)).alias(PREDICTION),
    )
