"""Random forests and gradient-boosted trees trained with MLlib."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.sources.files import read_json, write_json

FOREST = "rf"

# Maps this package's parameter names to MLlib's.
PARAMETERS = {
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "max_features": "featureSubsetStrategy",
    "min_samples_leaf": "minInstancesPerNode",
    "subsample": "subsamplingRate",
    "bootstrap": "bootstrap",
}

# Maximum tree depth supported by MLlib.
DEEPEST = 30

_VECTOR, _DAYS = "_vector", "_days"


def _to_feature_vectors(matrix: Matrix) -> DataFrame:
    """Build MLlib vectors with metadata that avoids a data scan and marks indexed features as categorical."""
    nominal = [
        {"idx": i, "num_vals": matrix.levels[n]}
        for i, n in enumerate(matrix.names)
        if n in matrix.levels
    ]
    attributes = {"num_attrs": len(matrix.names)} | (
        {"attrs": {"nominal": nominal}} if nominal else {}
    )
    return matrix.rows.select(
        array_to_vector(F.col(FEATURES)).alias(
            _VECTOR, metadata={"ml_attr": attributes}
        ),
        LABEL,
    )


@dataclass(frozen=True)
class TreeModel:
    """A random forest, or gradient-boosted trees with the mean label ``centre`` as their base prediction.

    MLlib's boosting gives the first tree full weight regardless of the learning rate. To compensate, predictions are
    shrunk towards the mean by scaling their offset from it by ``1 - (1 - learning_rate) ** num_trees``.

    ``gains`` returns each boosted tree's reduction in training loss. It needs a pass over the data, so it runs lazily.
    """

    features: list[str]
    params: dict
    trees: RandomForestRegressionModel | GBTRegressionModel
    centre: float = 0.0
    gains: Callable[[], list[float]] = list

    @classmethod
    def fit(
        cls, matrix: Matrix, family: str, params: Mapping, seed: int
    ) -> "TreeModel":
        """Fit a random forest for family ``rf``, otherwise boosted trees. ``max_depth=None`` uses MLlib's maximum."""
        kwargs = {
            PARAMETERS[name]: value
            for name, value in params.items()
            if name not in ("trees", "learning_rate")
        }
        kwargs |= {
            "featuresCol": _VECTOR,
            "labelCol": LABEL,
            "predictionCol": _DAYS,
            "seed": seed,
        }
        if "max_depth" in params:
            kwargs["maxDepth"] = min(params["max_depth"] or DEEPEST, DEEPEST)
        df = _to_feature_vectors(matrix)
        features = list(matrix.names)
        if family == FOREST:
            return cls(
                features,
                dict(params),
                RandomForestRegressor(numTrees=params["trees"], **kwargs).fit(df),
            )
        # MLlib fits each tree to twice the residual, so halve the learning rate to compensate.
        trees = GBTRegressor(
            maxIter=params["trees"], stepSize=params["learning_rate"] / 2, **kwargs
        ).fit(df)
        label_mean, variance = matrix.rows.agg(F.avg(LABEL), F.var_pop(LABEL)).first()
        gains = cache(
            lambda: (
                -np.diff([variance, *trees.evaluateEachIteration(df, "squared")])
            ).tolist()
        )
        return cls(features, dict(params), trees, label_mean, gains)

    @property
    def boosted(self) -> bool:
        return isinstance(self.trees, GBTRegressionModel)

    def predict(self, df: DataFrame, inputs: Column, output: str) -> DataFrame:
        return self.predict_vectors(df, array_to_vector(inputs), output)

    def predict_vectors(self, df: DataFrame, vectors: Column, output: str) -> DataFrame:
        scored_df = self.trees.transform(df.withColumn(_VECTOR, vectors))
        predicted_days = self.centre + self._covered(self.params["trees"]) * (
            F.col(_DAYS) - self.centre
        )
        return scored_df.withColumn(output, predicted_days).drop(_VECTOR, _DAYS)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the error reduction, or equal shares if no tree has a split.

        Boosted trees are weighted by gain, as MLlib's importances ignore that the first tree contributes by far the most.
        """
        scores = np.zeros(len(self.features))
        for model, gain in (
            zip(self.trees.trees, self.gains()) if self.boosted else [(self.trees, 1.0)]
        ):
            scores += max(gain, 0.0) * model.featureImportances.toArray()
        scores = scores if scores.any() else scores + 1
        return dict(zip(self.features, (scores / scores.sum()).tolist()))

    def loss_per_tree(self, matrix: Matrix) -> list[float]:
        """Return the mean squared error after each boosting iteration.

        Predictions interpolate between ``centre`` and MLlib's output, so their MSE is derived from the MSE of each
        and the mean squared difference between the two.
        """
        df = _to_feature_vectors(matrix)
        base_mse = df.agg(F.avg((F.col(LABEL) - self.centre) ** 2)).first()[0]
        eval_dfs = df, df.withColumn(LABEL, F.lit(self.centre))
        mllib_mse, sq_diff = (
            np.array(self.trees.evaluateEachIteration(eval_df, "squared"))
            for eval_df in eval_dfs
        )
        shrinkage = self._covered(np.arange(1, len(sq_diff) + 1))
        return (
            (1 - shrinkage) * base_mse
            + shrinkage * mllib_mse
            - shrinkage * (1 - shrinkage) * sq_diff
        ).tolist()

    def _covered(self, steps: int | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - self.params["learning_rate"]) ** steps if self.boosted else 1.0

    def first_trees(self, count: int) -> "TreeModel":
        """Return the boosted model truncated to its first ``count`` trees. Only the JVM API has such a constructor."""
        j_model = self.trees._java_obj
        j_class = getattr(SparkSession.active()._jvm, j_model.getClass().getName())
        subset = j_class(
            j_model.uid(),
            j_model.trees()[:count],
            j_model.treeWeights()[:count],
            j_model.numFeatures(),
        )
        trees = (
            GBTRegressionModel(subset).setFeaturesCol(_VECTOR).setPredictionCol(_DAYS)
        )
        return replace(self, params=self.params | {"trees": count}, trees=trees)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.write().session(spark).save(f"{folder}/trees")
        state = {
            "features": self.features,
            "params": self.params,
            "centre": self.centre,
            "gains": self.gains(),
        }
        write_json(spark, f"{folder}/model.json", state | {"boosted": self.boosted})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        state = read_json(spark, f"{folder}/model.json")
        model_class = (
            GBTRegressionModel if state.pop("boosted") else RandomForestRegressionModel
        )
        trees = model_class.read().session(spark).load(f"{folder}/trees")
        if trees.numFeatures != len(state["features"]):
            raise ValueError(
                f"The trees take {trees.numFeatures} features, but {len(state['features'])} are named"
            )
        return cls(
            state["features"],
            state["params"],
            trees,
            state["centre"],
            state["gains"].copy,
        )
