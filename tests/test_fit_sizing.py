"""Tests that training scales task count with row count and lowers fit concurrency as memory per fit grows."""

import threading
import time

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from sundown.jobs import training
from sundown.models import families, preprocessor, search
from sundown.models import matrix as matrices
from sundown.models.linear import LinearModel
from sundown.models.matrix import FEATURES, FOLD, LABEL, Matrix
from sundown.models.preprocessor import Preprocessor
from sundown.plans import inputs


class StopJob(Exception):
    """Raised to abort a job once the step under test has been reached."""


def numbers(spark, num_rows: int, num_partitions: int) -> Matrix:
    columns = (
        f"array(FLOAT(id)) AS {FEATURES}",
        f"DOUBLE(id) AS {LABEL}",
        f"INT(id % 2 + 1) AS {FOLD}",
    )
    return Matrix(
        spark.range(num_rows, numPartitions=num_partitions).selectExpr("id", *columns),
        ["id"],
        ["number"],
    )


def max_partition_rows(df) -> int:
    return (
        df.select(F.spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def make_fit_stub(thread_ids: set, result=None):
    """Create a fit stub that records its thread ID and returns ``result``, or raises ``StopJob`` if that is None."""

    def fit(*_):
        thread_ids.add(threading.get_ident())
        time.sleep(0.2)
        if result is None:
            raise StopJob
        return result

    return fit


@pytest.fixture
def one_core(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(matrices, "MOST_TASK_ROWS", 50)


def test_large_search_uses_many_partitions_and_fits_sequentially(spark, monkeypatch):
    assert (
        max_partition_rows(numbers(spark, 700_000, 2).settled(700_000).rows) < 160_000
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(
        search,
        "fit_model",
        make_fit_stub(thread_ids := set(), LinearModel(["number"], {}, [1.0], 0.0)),
    )
    assert search.search_hyperparameters(
        numbers(spark, 30, 3), {"gb": [{}]}, 42, folds=2
    )["gb"].best.fold_r2 == [1, 1]
    assert len(thread_ids) == 1


def test_preprocessing_repartitions_single_partition_training_data(
    spark, tiny, one_core, monkeypatch
):
    def materialize_stub(df):
        assert max_partition_rows(df) < 75 and df.count() == labelled_df.count() > 100
        raise StopJob

    labelled_df = inputs.labelled(inputs.feedback(spark, tiny)).coalesce(1)
    monkeypatch.setattr(preprocessor, "materialize", materialize_stub)
    with pytest.raises(StopJob):
        Preprocessor.fit(labelled_df, ["row_id"], "disco_duration")


def test_model_families_are_fitted_sequentially_on_large_matrix(
    spark, one_core, monkeypatch
):
    monkeypatch.setattr(
        families, "fit_model", make_fit_stub(thread_ids := set(), "model")
    )
    assert training.fit_model_families(
        numbers(spark, 30, 3), {"rf": {}, "gb": {}}, 42
    ) == {"rf": "model", "gb": "model"}
    assert len(thread_ids) == 1


def test_preprocessing_repartitions_single_partition_validation_data(
    spark, tiny, one_core
):
    df = inputs.labelled(inputs.feedback(spark, tiny)).coalesce(1)
    validation_matrix = Preprocessor.fit(df, ["row_id"], "disco_duration")[0].matrix(
        df, ["row_id"], "disco_duration"
    )
    assert (
        max_partition_rows(validation_matrix.rows) < 75
        and validation_matrix.rows.count() == df.count() > 100
    )
