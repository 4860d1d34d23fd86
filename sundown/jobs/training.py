"""Training pipeline: sample, split, preprocess, select features, tune, blend, evaluate and save."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown import domain
from sundown.domain import (
    COMPLETION_DATE,
    DURATION,
    MONTH,
    ORDER_NUMBER,
    ORDER_KEY,
    ROW_ID,
    SEED,
    START_DATE,
    TRAINING_MONTHS,
    Months,
)
from sundown.execution import run_concurrently, materialize
from sundown.models import families
from sundown.models.ensembles import fit_blends
from sundown.models.families import (
    BASE_FAMILIES,
    LINEAR_FAMILIES,
    NEURAL,
    TREE_FAMILIES,
    ParamGrid,
    Model,
)
from sundown.models.matrix import Matrix
from sundown.models.model_set import ModelSet
from sundown.models.neural import is_validation_row
from sundown.models.preprocessor import INPUTS, Preprocessor, PreprocessingConfig
from sundown.models.search import out_of_fold, search_hyperparameters
from sundown.models.selection import SELECTOR_TREES, select_features
from sundown.operators.columns import require_columns
from sundown.operators.evaluation import collect_model_metrics
from sundown.operators.extracts import Extracts
from sundown.operators.importances import NUM_TOP_FEATURES
from sundown.operators.predictions import ACTUAL
from sundown.operators.sampling import (
    MONTHLY_SAMPLE_SIZE,
    MonthlySample,
    quintile_stratum,
    random_folds,
    stratified_sample_flag,
)
from sundown.sources.reports import (
    format_metric_lines,
    format_value_lines,
    write_report,
    write_run_record,
)

ROLE = "role"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNUSED = "unused"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Training configuration. The defaults favour speed; increase ``trees`` and ``candidates`` for better accuracy.

    ``candidates`` is the number of hyperparameter combinations cross-validated per model, taken from ``grids`` or the
    model's default grid. ``selection`` optionally names the model family used for feature selection, which is fitted
    with ``selector_trees`` trees. The neural network uses its own validation split for early stopping and is excluded
    from blends.
    """

    models: Sequence[str] = BASE_FAMILIES
    target: str = DURATION
    months: Months = TRAINING_MONTHS
    monthly_rows: int = MONTHLY_SAMPLE_SIZE
    seed: int = SEED
    trees: int = 16
    candidates: int = 1
    selection: str | None = None
    selector_trees: int = SELECTOR_TREES
    blends: bool = False
    recipe: PreprocessingConfig = PreprocessingConfig()
    grids: Mapping[str, ParamGrid] = field(default_factory=dict)

    def candidate_settings(self) -> dict[str, list[dict]]:
        """Return candidate hyperparameters per model. Linear models use their full grid, as it adds no cost."""
        candidates = {}
        for name in families.resolve_families(self.models):
            grid = self.grids.get(name) or families.default_grid(name, self.trees)
            if name in LINEAR_FAMILIES:
                candidates[name] = families.expand_grid(grid)
            elif name == NEURAL:
                candidates[name] = families.expand_grid(families.NEURAL_GRID | grid)[:1]
            else:
                candidates[name] = families.select_candidate_params(
                    {"trees": (self.trees,)} | grid, self.candidates, self.seed
                )
        return candidates

    def described(self) -> dict[str, object]:
        simple_fields = {
            name: value
            for name, value in vars(self).items()
            if name not in ("months", "recipe", "grids")
        }
        preprocessing_fields = {
            "encoding": self.recipe.encoding.value,
            "partitions": self.recipe.partitions,
        }
        return (
            simple_fields
            | {"months": (self.months.first, self.months.last)}
            | preprocessing_fields
        )


FULL_TRAINING_SETTINGS = Settings(
    models=TREE_FAMILIES,
    trees=10,
    candidates=2,
    selection="rf",
    blends=True,
    recipe=PreprocessingConfig(neighbours=True),
)


@dataclass(frozen=True)
class Examples:
    """Labelled rows with unique ``keys``. The optional ``only`` efficiently loads rows for given circuits and months."""

    rows: DataFrame
    keys: Sequence[str] = (ROW_ID,)
    only: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_warehouse(
        cls, extracts: Extracts, months: Months = TRAINING_MONTHS
    ) -> "Examples":
        extracts = extracts.with_stored_orders()
        return cls(
            extracts.labelled(months),
            ORDER_KEY,
            lambda keys_df: extracts.only(keys_df).labelled(months),
        )


@dataclass(frozen=True)
class TrainingSample:
    """Keys and labels of all eligible rows, the sampling predicate, and the sampled rows with their attributes."""

    labels: DataFrame
    sampled: Column
    rows: DataFrame


@dataclass(frozen=True)
class Training:
    """Training result. ``roles`` holds each eligible row's keys, ``role`` and ``actual``; ``tested`` holds test predictions."""

    model_set: ModelSet
    roles: DataFrame
    tested: DataFrame

    def outcomes(self) -> DataFrame:
        """Return every eligible row with its split role and, for test rows, its predictions."""
        predictions_df = self.tested.drop(ACTUAL)
        return self.roles.join(
            predictions_df, self.roles.drop(ROLE, ACTUAL).columns, "left"
        )


def fit_model_families(
    matrix: Matrix, params_by_model: Mapping[str, dict], seed: int
) -> dict[str, Model]:
    fit_tasks = [
        partial(families.fit_model, matrix, name, params, seed)
        for name, params in params_by_model.items()
    ]
    return dict(
        zip(
            params_by_model,
            run_concurrently(matrix.rows.sparkSession, fit_tasks, matrix.fits_at_once),
        )
    )


def fit_models(
    train_df: DataFrame, keys: Sequence[str], settings: Settings
) -> ModelSet:
    """Fit the preprocessor and the models on all rows of ``train_df``."""
    candidates = settings.candidate_settings()
    seed = settings.seed
    base_models = [name for name in candidates if name != NEURAL]
    should_blend = settings.blends and len(base_models) > 1
    cv_candidates = {
        name: candidates[name]
        for name in base_models
        if should_blend or len(candidates[name]) > 1
    }
    fold = random_folds(train_df, keys, seed=seed) if cv_candidates else None
    preprocessor, matrix = Preprocessor.fit(
        train_df, keys, settings.target, settings.recipe, fold
    )
    if settings.selection:
        derived_features = settings.recipe.targeted.expressions()
        matrix = select_features(
            matrix, settings.selection, seed, settings.selector_trees, derived_features
        )
    logger.info(
        "Training on %d rows and %d features",
        preprocessor.encoder.training_rows,
        len(matrix.names),
    )

    if not cv_candidates:
        return ModelSet(
            preprocessor,
            fit_model_families(
                matrix,
                {name: param_sets[0] for name, param_sets in candidates.items()},
                seed,
            ),
        )
    cv_results = search_hyperparameters(matrix, cv_candidates, seed)
    best_params = {
        name: cv_results[name].best.params if name in cv_results else param_sets[0]
        for name, param_sets in candidates.items()
    }
    fit_tasks = [
        lambda: fit_model_families(matrix, best_params, seed),
        lambda: (
            fit_blends(out_of_fold(matrix, cv_results), list(cv_results))
            if should_blend
            else {}
        ),
    ]
    models, blends = run_concurrently(train_df.sparkSession, fit_tasks)
    return ModelSet(
        preprocessor,
        models,
        blends,
        {name: result.best.cv_r2 for name, result in cv_results.items()},
    )


def sample_by_month(examples: Examples, settings: Settings) -> TrainingSample:
    """Sample rows per month, so the total sample size is bounded by the number of months.

    Sampling needs only a few narrow columns. The wide rows are then loaded for the sampled circuits only, which
    avoids shuffling the attributes of the other circuits.
    """
    keys = examples.keys
    months = settings.months
    target = settings.target
    label_columns = dict.fromkeys([*keys, MONTH, ORDER_NUMBER, target])
    require_columns(
        examples.rows,
        [*label_columns, START_DATE, COMPLETION_DATE, *INPUTS],
        "the training rows",
    )
    is_eligible = months.within() & domain.is_completed_disconnect(target)
    labels_df = materialize(examples.rows.where(is_eligible).select(*label_columns))
    is_sampled = MonthlySample.of(
        labels_df, keys, months, target, settings.monthly_rows, settings.seed
    ).sampled
    df = examples.only(labels_df.where(is_sampled)) if examples.only else examples.rows
    df = df.where(is_eligible & is_sampled).select(*(label_columns | INPUTS))
    return TrainingSample(labels_df, is_sampled, materialize(df.hint("rebalance")))


def evaluate_on_holdout(
    model_set: ModelSet, test_df: DataFrame, keys: Sequence[str], target: str
) -> tuple[ModelSet, DataFrame]:
    """Return the model set with its holdout metrics attached, and the holdout predictions."""
    predictions_df = materialize(
        model_set.score(test_df.withColumn(ACTUAL, F.col(target)), [*keys, ACTUAL])
    )
    return (
        replace(
            model_set, metrics=collect_model_metrics(predictions_df, model_set.names)
        ),
        predictions_df,
    )


def train(
    examples: Examples, output_dir: str, settings: Settings = Settings()
) -> Training:
    """Train and evaluate on an 80/20 split of a monthly sample, and save models and reports to ``output_dir``."""
    spark = examples.rows.sparkSession
    keys = examples.keys
    start_time = time.monotonic()
    sample = sample_by_month(examples, settings)
    is_test = stratified_sample_flag(
        sample.rows,
        keys,
        quintile_stratum(sample.rows, settings.target),
        seed=settings.seed,
    )
    model_set = fit_models(sample.rows.where(~is_test), keys, settings)
    model_set, predictions_df = evaluate_on_holdout(
        model_set, sample.rows.where(is_test), keys, settings.target
    )

    model_set.save(spark, f"{output_dir}/models")
    write_run_record(spark, output_dir, model_set.metrics, settings.described())
    timing = {"Time": format_value_lines({"seconds": time.monotonic() - start_time})}
    sections = (
        {"Settings": format_value_lines(settings.described())}
        | build_summary_sections(model_set)
        | timing
    )
    write_report(spark, f"{output_dir}/training_summary", sections)

    role = F.when(~sample.sampled, UNUSED).when(is_test, TEST)
    if NEURAL in model_set.models:
        role = role.when(
            is_validation_row(sample.rows.where(~is_test), keys, settings.seed),
            VALIDATION,
        )
    role = role.otherwise(TRAIN).alias(ROLE)
    return Training(
        model_set,
        sample.labels.select(*keys, role, F.col(settings.target).alias(ACTUAL)),
        predictions_df,
    )


def build_summary_sections(model_set: ModelSet) -> dict[str, list[str]]:
    """Build the report sections for a trained model set: data, metrics, hyperparameters and top features."""
    first_name, first_model = next(iter(model_set.models.items()))
    data_stats = {
        "training rows": model_set.training_rows,
        "prepared features": len(model_set.preprocessor.names),
        "used features": len(first_model.features),
    }
    top_features = dict(
        islice(model_set.importances()[first_name].items(), NUM_TOP_FEATURES)
    )
    return {
        "Data": format_value_lines(data_stats),
        "Held-out accuracy": format_metric_lines(model_set.metrics),
        "Best model": format_value_lines({"by R2": model_set.best}),
        "Parameters": format_value_lines(
            {name: model.params for name, model in model_set.models.items()}
        ),
        "Cross-validated R2": format_value_lines(model_set.cv_r2),
        f"Leading features of {first_name}": format_value_lines(top_features),
    }
