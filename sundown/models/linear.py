"""Ridge, lasso and elastic-net regression in a single pass over the data.

Sums of cross products are sufficient statistics for least squares. Spark aggregates them once per fold. Each
combination of penalty and folds then reduces to a small system of equations, so a full cross-validated grid
search reads the data only once.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.functions.constants import constant
from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.sources.files import read_json, write_json

# L1 ratio per family: the fraction of the penalty that is L1 rather than L2.
L1_SHARES = {"ridge": 0.0, "lasso": 1.0, "elastic": 0.5}
TOLERANCE = 1e-12
# Nearly collinear features slow convergence, so the tolerance is relaxed after this many iterations.
PATIENT_STEPS, LOOSE_TOLERANCE = 5000, 1e-7
MOST_STEPS = 500_000


@dataclass(frozen=True)
class LinearModel:
    features: list[str]
    params: dict
    weights: list[float]
    intercept: float

    def predict(self, df: DataFrame, features_col: Column, output: str) -> DataFrame:
        terms = F.zip_with(
            features_col,
            constant(self.weights, "array<double>"),
            lambda value, weight: value * weight,
        )
        return df.withColumn(
            output, F.aggregate(terms, F.lit(self.intercept), lambda acc, x: acc + x)
        )

    def importances(self) -> dict[str, float]:
        return {name: abs(weight) for name, weight in zip(self.features, self.weights)}

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/model.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls(**read_json(spark, f"{folder}/model.json"))


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics: ``sums[i, j]`` is the sum of ``x[i] * x[j]`` over rows ``x = [1, *features, label]``."""

    features: Sequence[str]
    sums: np.ndarray

    @classmethod
    def by_group(cls, matrix: Matrix, group: Column) -> dict[int, "Moments"]:
        """Compute the moments per group. Intended for a small number of groups, such as folds."""
        num_terms = len(matrix.names) + 2
        terms = F.concat(
            F.array(F.lit(1.0)),
            F.col(FEATURES).cast("array<double>"),
            F.array(F.col(LABEL)),
        )
        product_sums = F.expr(
            f"array({', '.join(f'sum(term * terms[{index}])' for index in range(num_terms))})"
        )
        aggregated_rows = (
            matrix.rows.select(group.alias("part"), terms.alias("terms"))
            .select("*", F.posexplode("terms").alias("slot", "term"))
            .groupBy("part", "slot")
            .agg(product_sums)
            .collect()
        )
        moments_by_group = {}
        for group_id, index, sums in aggregated_rows:
            moments_by_group.setdefault(
                group_id, cls(matrix.names, np.zeros((num_terms, num_terms)))
            ).sums[index] = sums
        return moments_by_group

    @classmethod
    def of(cls, matrix: Matrix) -> "Moments":
        return cls.total(matrix.names, cls.by_group(matrix, F.lit(0)).values())

    @classmethod
    def total(cls, features: Sequence[str], parts: Iterable["Moments"]) -> "Moments":
        return cls(
            features,
            sum((part.sums for part in parts), np.zeros((len(features) + 2,) * 2)),
        )

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    def fit(self, family: str, params: Mapping) -> LinearModel:
        """Fit a model by minimizing the family's loss. The intercept is never penalized.

        Ridge adds ``alpha`` times the squared weights to the sum of squared errors. Lasso and elastic net start
        from half the mean squared error: lasso adds ``alpha`` times the absolute weights, and elastic net adds
        half of that plus ``alpha / 4`` times the squared weights.
        """
        if not self.rows:
            raise ValueError("There are no usable rows to train on")
        alpha = params["alpha"]
        l1_ratio = L1_SHARES[family]
        means = self.sums[0, 1:] / self.rows * params.get("fit_intercept", True)
        cross_products = self.sums[1:, 1:] / self.rows - np.outer(means, means)
        gram = cross_products[:-1, :-1]
        xty = cross_products[:-1, -1]
        if l1_ratio:
            weights = _solve_elastic_net(
                gram, xty, alpha * l1_ratio, alpha * (1 - l1_ratio)
            )
        else:
            weights = np.linalg.solve(gram + alpha / self.rows * np.eye(len(gram)), xty)
        return LinearModel(
            list(self.features),
            dict(params),
            weights.tolist(),
            float(means[-1] - means[:-1] @ weights),
        )

    def r_squared(self, model: LinearModel) -> float | None:
        """Return the model's R2 on the aggregated rows, or None if the label is constant."""
        label_sum_squares = self.sums[-1, -1]
        total_sum_squares = label_sum_squares - self.sums[0, -1] ** 2 / max(
            1, self.rows
        )
        if total_sum_squares <= TOLERANCE * label_sum_squares:
            return None
        residual_coefs = np.array([model.intercept, *model.weights, -1.0])
        return float(
            1 - residual_coefs @ self.sums @ residual_coefs / total_sum_squares
        )


def _solve_elastic_net(
    gram: np.ndarray, xty: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Solve for the weights using FISTA (Beck and Teboulle, 2009), restarting the momentum on overshoot.

    Features are scaled to unit norm first, so that differences in scale don't slow convergence.
    """
    gram = gram + l2 * np.eye(len(gram))
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram = gram / np.outer(norms, norms)
    xty = xty / norms
    step_size = 1 / max(1.0, np.linalg.eigvalsh(gram)[-1])
    threshold = step_size * l1 / norms
    momentum_steps = 0
    weights = lookahead = np.zeros(len(gram))
    for iteration in range(MOST_STEPS):
        new_weights = lookahead - step_size * (gram @ lookahead - xty)
        new_weights -= new_weights.clip(-threshold, threshold)
        tolerance = TOLERANCE if iteration < PATIENT_STEPS else LOOSE_TOLERANCE
        if (
            np.abs(new_weights - lookahead).max()
            <= tolerance * np.abs(new_weights).max()
        ):
            return new_weights / norms
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    raise ArithmeticError(
        f"The weights have not settled after {MOST_STEPS} steps; a larger alpha settles sooner"
    )
