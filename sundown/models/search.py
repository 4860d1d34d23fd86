"""Hyperparameter tuning by cross-validation. The matrix must have a ``fold`` column, which all candidates share."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.execution import run_concurrently
from sundown.functions.errors import r_squared
from sundown.models.families import LINEAR_FAMILIES, Model, fit_model
from sundown.models.linear import Moments
from sundown.models.matrix import FEATURES, FOLD, LABEL, Matrix
from sundown.operators.predictions import column_of
from sundown.operators.sampling import FOLDS


@dataclass(frozen=True)
class Trial:
    """One set of hyperparameters and its R2 on each held-out fold."""

    params: dict
    fold_r2: list[float | None]

    @property
    def cv_r2(self) -> float | None:
        return None if None in self.fold_r2 else fmean(self.fold_r2)


@dataclass
class SearchResult:
    """Trials for one model family. Only the best trial's fold models are kept; ties go to the earliest trial."""

    trials: list[Trial] = field(default_factory=list)
    fold_models: list[Model] = field(default_factory=list)

    @property
    def best(self) -> Trial:
        return max(
            self.trials,
            key=lambda trial: -math.inf if trial.cv_r2 is None else trial.cv_r2,
        )

    def record(
        self, params: dict, folds: Sequence[tuple[Model | None, float | None]]
    ) -> None:
        self.trials.append(Trial(params, [r2 for _, r2 in folds]))
        if self.best is self.trials[-1]:
            self.fold_models = [model for model, _ in folds]

    def table(self) -> list[dict]:
        return [
            {
                "candidate": number,
                **trial.params,
                "fold_r2": trial.fold_r2,
                "cv_r2": trial.cv_r2,
            }
            | {"is_best": trial is self.best and trial.cv_r2 is not None}
            for number, trial in enumerate(self.trials, start=1)
        ]


def search_linear(
    features: Sequence[str],
    moments: Mapping[int, Moments],
    family: str,
    candidates: Sequence[dict],
    folds: int = FOLDS,
) -> SearchResult:
    """Cross-validate linear models from per-fold ``moments``, without rescanning the data."""

    def evaluate_fold(params: dict, fold: int) -> tuple[Model | None, float | None]:
        train_moments = Moments.total(
            features, (stats for fold_id, stats in moments.items() if fold_id != fold)
        )
        model = train_moments.fit(family, params) if train_moments.rows else None
        return model, (
            moments[fold].r_squared(model) if model and fold in moments else None
        )

    result = SearchResult()
    for params in candidates:
        result.record(
            params, [evaluate_fold(params, fold) for fold in range(1, folds + 1)]
        )
    return result


def search_hyperparameters(
    matrix: Matrix,
    candidates: Mapping[str, Sequence[dict]],
    seed: int,
    folds: int = FOLDS,
) -> dict[str, SearchResult]:
    """Cross-validate each model family's candidate hyperparameters. Fits run concurrently across families."""

    def evaluate_fold(
        family: str, params: dict, fold: int
    ) -> tuple[Model, float | None]:
        model = fit_model(matrix.where(F.col(FOLD) != fold), family, params, seed)
        scored_df = model.predict(
            matrix.rows.where(F.col(FOLD) == fold), F.col(FEATURES), column_of(family)
        )
        return (
            model,
            scored_df.agg(r_squared(F.col(column_of(family)), F.col(LABEL))).first()[0],
        )

    results = {family: SearchResult() for family in candidates}
    if linear := [family for family in candidates if family in LINEAR_FAMILIES]:
        moments = Moments.by_group(matrix, F.col(FOLD))
        results |= {
            name: search_linear(matrix.names, moments, name, candidates[name], folds)
            for name in linear
        }
    trials = [
        (family, params)
        for family in candidates
        if family not in linear
        for params in candidates[family]
    ]
    fits = [
        partial(evaluate_fold, family, params, fold)
        for family, params in trials
        for fold in range(1, folds + 1)
    ]
    fold_results = run_concurrently(matrix.rows.sparkSession, fits, matrix.fits_at_once)
    for family, params in trials:
        results[family].record(params, [next(fold_results) for _ in range(folds)])
    return results


def out_of_fold(
    matrix: Matrix, search_results: Mapping[str, SearchResult], folds: int = FOLDS
) -> DataFrame:
    """Return each row with an out-of-fold prediction from the best trial of every model family."""
    predictions_df = None
    for fold in range(1, folds + 1):
        fold_df = matrix.rows.where(F.col(FOLD) == fold)
        for family, result in search_results.items():
            fold_df = result.fold_models[fold - 1].predict(
                fold_df, F.col(FEATURES), column_of(family)
            )
        predictions_df = (
            fold_df if predictions_df is None else predictions_df.union(fold_df)
        )
    return predictions_df.drop(FEATURES)
