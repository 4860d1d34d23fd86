"""Feature selection by importance and correlation."""

from collections.abc import Collection
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F

from sundown.models.families import fit_model
from sundown.models.matrix import FEATURES, Matrix
from sundown.operators.correlation import max_correlation_with_earlier, drop_correlated

# Features whose importance doesn't exceed this are dropped.
IMPORTANCE_THRESHOLD = 0.001
SELECTOR_TREES = 100
SELECTOR_PARAMS = {
    "rf": {"max_depth": 5, "min_samples_leaf": 5},
    "xgb": {"max_depth": 2, "min_samples_leaf": 5, "learning_rate": 0.1},
    "lasso": {"alpha": 0.01},
}


def rank_features(
    matrix: Matrix, method: str, seed: int, trees: int = SELECTOR_TREES
) -> dict[str, float]:
    """Fit a ``method`` model and return its feature importances in descending order, breaking ties by name."""
    if method not in SELECTOR_PARAMS:
        raise ValueError(
            f"Unknown selection method {method}; choose from {', '.join(SELECTOR_PARAMS)}"
        )
    importances = fit_model(
        matrix, method, SELECTOR_PARAMS[method] | {"trees": trees}, seed
    ).importances()
    return sort_by_importance(importances)


def sort_by_importance(importances: dict[str, float]) -> dict[str, float]:
    return dict(sorted(importances.items(), key=lambda entry: (-entry[1], entry[0])))


def find_uncorrelated_features(matrix: Matrix) -> list[str]:
    """Return the features that are not highly correlated with an earlier feature."""
    vectors_df = matrix.rows.select(array_to_vector(F.col(FEATURES)).alias(FEATURES))
    corr = Correlation.corr(vectors_df, FEATURES).first()[0].toArray()
    names = matrix.names
    pairs = [
        pair for pair in combinations(range(len(names)), 2) if np.isfinite(corr[pair])
    ]
    return drop_correlated(
        max_correlation_with_earlier(
            names, {(names[a], names[b]): corr[a, b] for a, b in pairs}
        )
    )


def select_features(
    matrix: Matrix,
    method: str,
    seed: int,
    trees: int = SELECTOR_TREES,
    include: Collection[str] = (),
) -> Matrix:
    """Keep important features and those in ``include``, then drop highly correlated ones. Preserves feature order."""
    importances = rank_features(matrix, method, seed, trees)
    names = [
        name
        for name in matrix.names
        if importances[name] > IMPORTANCE_THRESHOLD or name in include
    ]
    selected = matrix.narrowed(names or matrix.names)
    return selected.narrowed(find_uncorrelated_features(selected))
