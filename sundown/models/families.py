"""Model families, their hyperparameter grids, and helpers to fit and load a model of any family."""

import itertools
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import SparkSession

from sundown.models.large_forest import LargeForest, exceeds_driver_capacity
from sundown.models.linear import L1_SHARES, LinearModel, Moments
from sundown.models.matrix import Matrix
from sundown.models.neural import NeuralModel
from sundown.models.trees import FOREST, TreeModel

Model = TreeModel | LargeForest | LinearModel | NeuralModel
ParamGrid = Mapping[str, Sequence]

# The four boosted families share one algorithm, configured to resemble four well-known boosting libraries.
TREE_FAMILIES = (FOREST, "gb", "xgb", "lgb", "cat")
BASE_FAMILIES = TREE_FAMILIES[:3]
LINEAR_FAMILIES = tuple(L1_SHARES)
NEURAL = "nn"
FAMILIES = (*TREE_FAMILIES, *LINEAR_FAMILIES, NEURAL)

# Regularization strengths for the linear families, with and without an intercept.
LINEAR_GRID = {"fit_intercept": (True, False), "alpha": (0.001, 0.01, 0.1, 1.0, 10.0)}
NEURAL_GRID = {
    "hidden_units": ((128, 64, 32),),
    "dropout": (0.3, 0.1),
    "learning_rate": (0.001, 0.0003),
    "batch_rows": (32,),
    "replicas": (4,),
}
# Aliases for groups of families.
MODEL_TYPES = {"ml": TREE_FAMILIES, "dl": (NEURAL,), "all": (*TREE_FAMILIES, NEURAL)}

# Full-depth search spaces for the tree families, for runs with a larger time budget. A depth of None is unlimited.
BOOSTING_GRID = {
    "learning_rate": (0.01, 0.05, 0.1, 0.2),
    "max_depth": (3, 5, 7, 9),
    "subsample": (0.8, 0.9, 1.0),
    "min_samples_leaf": (1, 2, 4),
}
_SAMPLED_BOOSTING = {
    "learning_rate": (0.01, 0.05, 0.1),
    "max_depth": (5, 7, 9),
    "subsample": (0.8, 0.9, 1.0),
    "max_features": ("0.8", "0.9", "all"),
}
DEEP_GRIDS = {
    FOREST: {
        "max_depth": (20, 30, 40, None),
        "min_samples_leaf": (1, 2, 4),
        "max_features": ("sqrt", "log2"),
        "bootstrap": (True, False),
    },
    "gb": BOOSTING_GRID | {"max_features": ("sqrt", "log2", "all")},
    "xgb": _SAMPLED_BOOSTING | {"min_samples_leaf": (1, 3, 5)},
    "lgb": _SAMPLED_BOOSTING | {"min_samples_leaf": (10, 20, 30)},
    "cat": {"learning_rate": (0.01, 0.05, 0.1), "max_depth": (4, 6, 8, 10)},
}


def resolve_families(
    names: Iterable[str], allowed: Sequence[str] = FAMILIES
) -> tuple[str, ...]:
    """Resolve family names and model type aliases to distinct families. Raise if any is not in ``allowed``."""
    families = tuple(
        dict.fromkeys(
            family for name in names for family in MODEL_TYPES.get(name, [name])
        )
    )
    if unknown := [family for family in families if family not in allowed]:
        raise ValueError(
            f"Unknown model {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
    return families


def default_grid(family: str, trees: int) -> ParamGrid:
    """Return the family's parameter grid, with default values first. Fewer trees get higher learning rates."""
    if family not in TREE_FAMILIES:
        return NEURAL_GRID if family == NEURAL else LINEAR_GRID

    def scale_learning_rates(*base_rates: float) -> list[float]:
        return [
            round(min(1.0, base_rate / math.sqrt(trees)), 4) for base_rate in base_rates
        ]

    grids = {
        FOREST: {
            "max_depth": (7, 5, 6),
            "max_features": ("onethird", "sqrt", "log2"),
            "min_samples_leaf": (4, 1, 2),
            "bootstrap": (True, False),
        },
        "gb": {
            "max_depth": (3, 2),
            "learning_rate": scale_learning_rates(1.2, 0.9, 1.6),
            "subsample": (1.0, 0.8, 0.9),
            "min_samples_leaf": (20, 5, 10),
        },
        "xgb": {
            "max_depth": (3, 4),
            "learning_rate": scale_learning_rates(1.0, 1.3, 1.6),
            "subsample": (0.8, 0.9, 1.0),
            "max_features": ("0.8", "0.9", "all"),
            "min_samples_leaf": (15, 5, 10),
        },
        "lgb": {
            "max_depth": (3, 4),
            "learning_rate": scale_learning_rates(1.4, 1.0, 1.2),
            "subsample": (0.9, 0.8, 1.0),
            "max_features": ("0.6", "0.7", "0.9"),
            "min_samples_leaf": (30, 10, 20),
        },
        "cat": {
            "max_depth": (2, 3),
            "learning_rate": scale_learning_rates(1.8, 1.2, 1.5),
            "max_bins": (64,),
            "min_samples_leaf": (10, 20, 40),
        },
    }
    return {"trees": (trees,), **grids[family]}


def expand_grid(grid: ParamGrid) -> list[dict]:
    """Return every parameter combination in the grid, starting with the default."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def sample_grid(grid: ParamGrid, num_samples: int, seed: int) -> list[dict]:
    """Draw distinct parameter combinations using Latin hypercube sampling.

    Every value of a parameter is drawn once before any repeats, so even a small sample spans the grid.
    """
    rng = random.Random(seed)

    def cycle_shuffled(values: Sequence) -> Iterator:
        while True:
            yield from rng.sample(values, len(values))

    distinct_values = [list(dict.fromkeys(values)) for values in grid.values()]
    draws = zip(*map(cycle_shuffled, distinct_values))
    samples = {}
    while len(samples) < min(num_samples, math.prod(map(len, distinct_values))):
        values = next(draws)
        samples[values] = dict(zip(grid, values))
    return list(samples.values())


def select_candidate_params(
    grid: ParamGrid, num_candidates: int, seed: int
) -> list[dict]:
    """Return up to ``num_candidates`` parameter combinations: the default, followed by random samples."""
    default = {name: values[0] for name, values in grid.items()}
    return [
        default,
        *(
            params
            for params in sample_grid(grid, num_candidates, seed)
            if params != default
        ),
    ][:num_candidates]


def fit_model(matrix: Matrix, family: str, params: Mapping, seed: int) -> Model:
    if family in LINEAR_FAMILIES:
        return Moments.of(matrix).fit(family, params)
    if family == FOREST and exceeds_driver_capacity(matrix, params):
        return LargeForest.fit(matrix, params, seed)
    return (
        NeuralModel.fit(matrix, params, seed)
        if family == NEURAL
        else TreeModel.fit(matrix, family, params, seed)
    )


def load_model(spark: SparkSession, folder: str, family: str) -> Model:
    if family == FOREST and LargeForest.is_stored(spark, folder):
        return LargeForest.load(spark, folder)
    model_class = (
        TreeModel
        if family in TREE_FAMILIES
        else NeuralModel if family == NEURAL else LinearModel
    )
    return model_class.load(spark, folder)
