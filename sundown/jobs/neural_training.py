"""Standalone neural network training with separate validation and test sets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.domain import DURATION, PREDICTION, SEED
from sundown.execution import materialize
from sundown.jobs.training import ROLE, TEST, TRAIN, VALIDATION
from sundown.models.families import NEURAL, NEURAL_GRID, expand_grid
from sundown.models.model_set import ModelSet
from sundown.models.neural import NeuralModel, is_validation_row
from sundown.models.preprocessor import Preprocessor
from sundown.operators.evaluation import collect_model_metrics
from sundown.operators.predictions import ACTUAL, column_of
from sundown.operators.sampling import stratified_sample_flag
from sundown.sources.reports import (
    format_metric_lines,
    format_value_lines,
    write_report,
)


def train_network(
    df: DataFrame,
    keys: Sequence[str],
    folder: str,
    target: str = DURATION,
    seed: int = SEED,
) -> tuple[NeuralModel, DataFrame]:
    """Train the network with early stopping and save it. Return the network and each row's split and prediction."""
    spark = df.sparkSession
    is_test = stratified_sample_flag(df, keys, seed=seed)
    is_validation = is_validation_row(df.where(~is_test), keys, seed)
    split = F.when(is_test, TEST).when(is_validation, VALIDATION).otherwise(TRAIN)
    df = df.withColumns({ROLE: split, ACTUAL: F.col(target)})

    preprocessor, train_matrix = Preprocessor.fit(
        df.where(F.col(ROLE) == TRAIN), keys, target
    )
    validation_matrix = preprocessor.matrix(
        df.where(F.col(ROLE) == VALIDATION), keys, target
    )
    combined_matrix = replace(
        train_matrix, rows=train_matrix.rows.unionByName(validation_matrix.rows)
    )
    network = NeuralModel.fit(
        combined_matrix, expand_grid(NEURAL_GRID)[0], seed, is_validation
    )

    model_set = ModelSet(preprocessor, {NEURAL: network})
    scored_df = materialize(model_set.score(df, [*keys, ROLE, ACTUAL]))
    model_set = replace(
        model_set,
        metrics=collect_model_metrics(scored_df.where(F.col(ROLE) == TEST), [NEURAL]),
    )
    model_set.save(spark, f"{folder}/models")
    loss_lines = format_value_lines(
        {
            epoch: losses._asdict()
            for epoch, losses in enumerate(network.history, start=1)
        }
    )
    sections = {
        "Held-out accuracy": format_metric_lines(model_set.metrics),
        "Loss per epoch": loss_lines,
    }
    write_report(spark, f"{folder}/training_summary", sections)
    return network, scored_df.withColumnRenamed(column_of(NEURAL), PREDICTION)
