"""Tests that fitted models and their metrics depend only on the training data and use all of it."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from sundown.jobs.training import Settings, fit_models
from sundown.models import linear
from sundown.models.encoder import Encoding, MatrixEncoder
from sundown.models.matrix import FEATURES, LABEL, Matrix, unpack_features
from sundown.models.preprocessor import Preprocessor, PreprocessingConfig
from sundown.models.trees import TreeModel
from sundown.plans import inputs
from tests.support import assert_same_rows, r_squared


@pytest.fixture(scope="module")
def planted(spark) -> Matrix:
    """Build a matrix of four independent binary features that explain the label variance in the ratio 9:4:1:0."""
    features = [f"FLOAT(bit_get(id, {bit}))" for bit in range(4)]
    label = f"30D + 3 * {features[0]} + 2 * {features[1]} + {features[2]} AS {LABEL}"
    df = spark.range(1600, numPartitions=1).selectExpr(
        "id", f"array({', '.join(features)}) AS {FEATURES}", label
    )
    return Matrix(df, ["id"], ["nine", "four", "one", "none"])


def predictions(model: TreeModel, matrix: Matrix):
    return (
        model.predict(matrix.rows, F.col(FEATURES), "days").toPandas().sort_values("id")
    )


@pytest.mark.parametrize("encoding", [Encoding.ONE_HOT, Encoding.CODES])
def test_every_training_category_has_distinct_encoding(spark, tmp_path, encoding):
    df = spark.range(1000).selectExpr(
        "id", "1D AS number", "'c' || id AS category", f"1D AS {LABEL}"
    )
    MatrixEncoder.fit(df, ["number"], ["category"], LABEL, encoding).save(
        spark, str(tmp_path)
    )
    encoded_df = MatrixEncoder.load(spark, str(tmp_path)).transform(df, [])
    assert encoded_df.distinct().count() == 1000


def test_boosting_importances_equal_normalized_error_reduction(
    spark, planted, tmp_path
):
    model = TreeModel.fit(
        planted, "gb", {"trees": 20, "max_depth": 1, "learning_rate": 0.3}, 42
    )
    assert list(model.importances().values()) == pytest.approx(
        [9 / 14, 4 / 14, 1 / 14, 0], abs=0.005
    )
    model.save(spark, str(tmp_path))
    assert TreeModel.load(spark, str(tmp_path)).importances() == pytest.approx(
        model.importances()
    )


def test_learning_rate_also_applies_to_first_tree(planted):
    model = TreeModel.fit(
        planted, "gb", {"trees": 3, "max_depth": 3, "learning_rate": 0.1}, 42
    )
    scored_pdf = predictions(model, planted)
    assert r_squared(scored_pdf.label, scored_pdf.days) == pytest.approx(1 - 0.9**6)
    assert model.loss_per_tree(planted) == pytest.approx(
        [3.5 * 0.81**num_trees for num_trees in (1, 2, 3)]
    )


def test_random_forest_is_deterministic_across_core_counts(planted, monkeypatch):
    def fit_and_predict(num_cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        matrix = Matrix(
            planted.rows.repartition(num_cores), planted.keys, planted.names
        ).settled(100_000)
        return list(
            predictions(
                TreeModel.fit(matrix, "rf", {"trees": 3, "max_depth": 2}, 42), planted
            ).days
        )

    assert fit_and_predict(1) == fit_and_predict(6)


def test_high_cardinality_noise_column_does_not_inflate_cv_r2(spark, small):
    df = inputs.labelled(inputs.feedback(spark, small))
    df = df.withColumns(
        {
            "program": F.col("row_id").cast("string"),
            "disco_duration": F.hash("row_id") % 100,
        }
    )
    assert fit_models(df, ["row_id"], Settings(models=["ridge"])).cv_r2["ridge"] < 0.02


def test_missing_values_are_flagged_then_imputed_and_reloaded_preprocessor_matches(
    spark, small, tmp_path
):
    df = inputs.labelled(inputs.feedback(spark, small))
    preprocessor, matrix = Preprocessor.fit(
        df, ["row_id"], "disco_duration", PreprocessingConfig(neighbours=True)
    )
    features_pdf = (
        unpack_features(matrix.rows, matrix.names).toPandas().set_index("row_id")
    )
    raw_pdf = df.toPandas().set_index("row_id").loc[features_pdf.index]
    assert features_pdf.margin_is_missing.sum() == raw_pdf.margin.isna().sum() > 0
    for feature, source_col in {
        "margin_squared": "margin",
        "circuit_age_days": "cir_inst_date",
    }.items():
        assert features_pdf[feature][raw_pdf[source_col].isna()].nunique() > 1
    preprocessor.save(spark, str(tmp_path))
    subset_df = Preprocessor.load(spark, str(tmp_path)).transform(
        df.where("row_id % 3 = 0"), ["row_id"]
    )
    assert_same_rows(subset_df, matrix.rows.where("row_id % 3 = 0").drop(LABEL))


def test_lasso_raises_when_weights_do_not_converge(planted, monkeypatch):
    monkeypatch.setattr(linear, "MOST_STEPS", 1)
    with pytest.raises(ArithmeticError):
        linear.Moments.of(planted).fit("lasso", {"alpha": 0.01})
