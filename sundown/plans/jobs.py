"""Training and scoring jobs that run on the tables in a data folder.

Jobs with the same ``output`` share models: a job that finds saved models reuses them instead of retraining.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sundown.domain import (
    CIRCUIT_KEY,
    DURATION,
    FEEDBACK_MONTH,
    FORECAST_MONTH,
    ORDER_KEY,
    ROW_ID,
    SCORING_MONTHS,
    SEED,
    TRAINING_MONTHS,
    TRACKED_VENDOR,
    Months,
)
from sundown.execution import materialize
from sundown.functions.constants import create_literal_df
from sundown.jobs import retraining, scoring, training
from sundown.jobs.neural_training import train_network
from sundown.jobs.retraining import load_or_train_base_models
from sundown.jobs.training import FULL_TRAINING_SETTINGS, Examples, Settings
from sundown.jobs.trimmed_training import train_trimmed
from sundown.models.ensembles import STACKED_ENSEMBLE, VOTING_ENSEMBLE
from sundown.models.families import resolve_families
from sundown.models.matrix import LABEL, unpack_features
from sundown.models.model_set import ModelSet
from sundown.models.preprocessor import Preprocessor
from sundown.models.stopping import build_learning_curve
from sundown.plans import inputs
from sundown.sources.files import (
    new_state_folder,
    find_latest_state_folder,
    resolve_output_folder,
)
from sundown.sources.schemas import FEEDBACK_ROWS
from sundown.sources.stored import StoredTable
from sundown.sources.tables import read_file, table_path


def train_models_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = FULL_TRAINING_SETTINGS,
) -> DataFrame:
    """Tune five tree models and two ensembles on the warehouse extract and save them with their reports.

    Returns every valid row with its role in training, plus predictions for the test rows.
    """
    examples = Examples.from_warehouse(
        inputs.extracts(spark, data_dir), settings.months
    )
    return training.train(
        examples, resolve_output_folder(spark, output), settings
    ).outcomes()


def trees_and_network_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file: str | None = None,
    target: str = DURATION,
    model_type: str = "all",
    seed: int = SEED,
) -> DataFrame:
    """Train the tree models, ensembles and neural network on the same split and save them to ``<output>/compared``.

    ``file`` defaults to the feedback table. ``model_type`` is ``ml`` (tree models), ``dl`` (neural network) or ``all``.
    """
    path = file or table_path(data_dir, FEEDBACK_ROWS)
    df = read_file(spark, path, [target], {target: "double", **FEEDBACK_ROWS.types})
    settings = replace(
        FULL_TRAINING_SETTINGS,
        models=resolve_families([model_type]),
        target=target,
        seed=seed,
    )
    return training.train(
        Examples(df), f"{resolve_output_folder(spark, output)}/compared", settings
    ).outcomes()


def evaluate_models_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = DURATION,
) -> DataFrame:
    """Evaluate the saved models on the full labelled extract, without sampling or clipping."""
    folder = resolve_output_folder(spark, output)
    extracts = inputs.extracts(spark, data_dir)
    return scoring.evaluate(
        load_or_train_base_models(extracts, folder), extracts.labelled(), folder, target
    )


def monthly_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = SCORING_MONTHS,
) -> DataFrame:
    """The monthly run: predict how long the circuits whose migration has not started will take to disconnect."""
    folder = resolve_output_folder(spark, output)
    extracts = inputs.extracts(spark, data_dir)
    return scoring.score_months(
        load_or_train_base_models(extracts, folder), extracts.unstarted(months), folder
    )


def seven_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = SCORING_MONTHS,
) -> DataFrame:
    """Run monthly scoring with the five tree models and the stacked and voting ensembles from ``train_models_job``."""
    folder = resolve_output_folder(spark, output)
    if not ModelSet.is_stored(
        spark,
        f"{folder}/models",
        [*FULL_TRAINING_SETTINGS.models, STACKED_ENSEMBLE, VOTING_ENSEMBLE],
    ):
        train_models_job(spark, data_dir, folder)
    circuits = inputs.extracts(spark, data_dir).unstarted(months)
    return scoring.score_months(
        ModelSet.load(spark, f"{folder}/models"), circuits, folder
    )


def closed_month_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = FEEDBACK_MONTH,
) -> DataFrame:
    """Backtest the saved models on completed disconnects from a month after the training period."""
    folder = resolve_output_folder(spark, output)
    extracts = inputs.extracts(spark, data_dir)
    return scoring.backtest(
        load_or_train_base_models(extracts, folder), extracts.closed(months), folder
    )[0]


def completion_forecast_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast completion of in-progress disconnects: January with the base models, February after retraining."""
    return retraining.forecast_completions(
        inputs.extracts(spark, data_dir), resolve_output_folder(spark, output)
    )


def vendor_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vendor: str = TRACKED_VENDOR,
    model: str = "xgb",
) -> DataFrame:
    """Score one vendor's circuits with a single saved model and flag invalid predictions."""
    folder = resolve_output_folder(spark, output)
    extracts = inputs.extracts(spark, data_dir)
    return scoring.score_with_model(
        load_or_train_base_models(extracts, folder),
        model,
        extracts.of_vendor(vendor),
        folder,
    )


def feedback_retraining_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Analyse January's errors, retrain with January data and features targeting those errors, and score February."""
    return retraining.retrain_with_feedback(
        *_split_by_period(spark, data_dir), resolve_output_folder(spark, output)
    )


def retrain_from_originals_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    originals: str | None = None,
) -> DataFrame:
    """Retrain the models in ``originals`` using January's errors, and score February with the old and new models.

    ``originals`` defaults to ``<output>/originals``. If it has no models, ``predict_file_job`` trains them there first.
    """
    folder = resolve_output_folder(spark, output)
    originals = originals or f"{folder}/originals"
    if not ModelSet.is_stored(spark, f"{originals}/models"):
        predict_file_job(spark, data_dir, originals)
    return retraining.retrain_from_originals(
        *_split_by_period(spark, data_dir), originals, folder
    )


def _split_by_period(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    feedback = inputs.feedback(spark, data_dir)
    return [
        feedback.where(months.within())
        for months in (TRAINING_MONTHS, FEEDBACK_MONTH, FORECAST_MONTH)
    ]


def predict_file_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the feedback file's rows after the training months with every saved model.

    If no saved models exist, train them first on the file's training months.
    """
    folder = resolve_output_folder(spark, output)
    feedback = read_file(spark, table_path(data_dir, FEEDBACK_ROWS))
    if not ModelSet.is_stored(spark, f"{folder}/models"):
        training.fit_models(inputs.labelled(feedback), [ROW_ID], Settings()).save(
            spark, f"{folder}/models"
        )
    return scoring.predict(
        ModelSet.load(spark, f"{folder}/models"),
        feedback.where(TRAINING_MONTHS.later()),
        folder,
    )


def outlier_trimmed_training_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train five models on the feedback with outliers removed and save the best to ``<output>/trimmed``."""
    return train_trimmed(
        Examples(inputs.feedback(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/trimmed",
    )


def neural_training_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the neural network on the labelled feedback, save it to ``<output>/neural`` and score those rows."""
    labelled_df = inputs.labelled(inputs.feedback(spark, data_dir))
    return train_network(
        labelled_df, [ROW_ID], f"{resolve_output_folder(spark, output)}/neural"
    )[1]


def neural_learning_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved network's training and validation loss per epoch, training it first if none exists."""
    folder = resolve_output_folder(spark, output)
    if not ModelSet.is_stored(spark, f"{folder}/neural/models"):
        neural_training_job(spark, data_dir, folder)
    (network,) = ModelSet.load(spark, f"{folder}/neural/models").models.values()
    schema = "epoch int, train_mse double, validation_mse double, is_best boolean"
    return create_literal_df(
        spark, build_learning_curve(network.history, "epoch"), schema
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the full preprocessor on a monthly sample of the extract, then save it and the sample's feature matrix."""
    folder = resolve_output_folder(spark, output)
    sample = training.sample_by_month(
        Examples.from_warehouse(inputs.extracts(spark, data_dir)),
        FULL_TRAINING_SETTINGS,
    )
    preprocessor, matrix = Preprocessor.fit(
        sample.rows, ORDER_KEY, DURATION, FULL_TRAINING_SETTINGS.recipe
    )
    preprocessor.save(spark, new_state_folder(spark, folder, "preprocessor"))
    table = StoredTable.within(spark, folder, "training_matrix")
    table.replace(
        unpack_features(matrix.rows, matrix.names).withColumnRenamed(LABEL, DURATION)
    )
    return table.read()


def scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = SCORING_MONTHS,
) -> DataFrame:
    """Apply the saved preprocessor to the scoring months, producing exactly the training matrix's features."""
    folder = resolve_output_folder(spark, output)
    if not find_latest_state_folder(spark, folder, "preprocessor"):
        training_matrix(spark, data_dir, folder)
    preprocessor = Preprocessor.load(
        spark, find_latest_state_folder(spark, folder, "preprocessor")
    )
    circuits = inputs.extracts(spark, data_dir).unstarted(months)
    return unpack_features(
        materialize(preprocessor.transform(circuits, CIRCUIT_KEY)), preprocessor.names
    )
