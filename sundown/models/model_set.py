"""Trained models bundled with their preprocessor, saved after training and loaded for scoring."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.execution import run_concurrently
from sundown.functions.constants import create_literal_df
from sundown.models.ensembles import with_blend_prediction
from sundown.models.families import NEURAL, Model, load_model
from sundown.models.linear import LinearModel
from sundown.models.matrix import FEATURES, align_feature_array
from sundown.models.preprocessor import Preprocessor
from sundown.models.selection import sort_by_importance
from sundown.models.trees import TreeModel
from sundown.operators.evaluation import best_model
from sundown.operators.predictions import column_of
from sundown.sources import files
from sundown.sources.schemas import FEATURE_IMPORTANCES

MANIFEST = "manifest.json"
# Exceptions that loading or scoring a corrupt model can raise.
DAMAGE = (Py4JJavaError, PySparkException, OSError, ValueError, KeyError, TypeError)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSet:
    """Base ``models`` and the ``blends`` that combine them. ``failures`` records why saved models failed to load or predict."""

    preprocessor: Preprocessor
    models: dict[str, Model]
    blends: dict[str, LinearModel] = field(default_factory=dict)
    cv_r2: dict[str, float | None] = field(default_factory=dict)
    metrics: dict[str, dict] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)
    stored_order: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """Models and blends that get a prediction column, including failed ones. The neural network comes last."""
        return sorted(
            self.stored_order or [*self.models, *self.blends],
            key=lambda name: name == NEURAL,
        )

    @property
    def training_rows(self) -> int:
        return self.preprocessor.encoder.training_rows

    @property
    def best(self) -> str | None:
        """The model or blend with the best held-out R2. The neural network is excluded unless it is the only candidate."""
        return best_model(
            {name: scores for name, scores in self.metrics.items() if name != NEURAL}
            or self.metrics
        )

    def only(self, name: str) -> "ModelSet":
        return replace(
            self, models={name: self.models[name]}, blends={}, stored_order=()
        )

    def score(self, rows: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` and each model's unclipped prediction in days (null for failed models)."""
        used_features = {
            name for model in self.models.values() for name in model.features
        }
        feature_names = [
            name for name in self.preprocessor.names if name in used_features
        ]
        scored_df = self.preprocessor.transform(
            rows, passthrough_columns, feature_names
        )
        # Building the MLlib vector costs more than evaluating the trees, so reuse one across models.
        shared_vector_models = [
            n
            for n, model in self.models.items()
            if isinstance(model, TreeModel) and model.features == feature_names
        ]
        scored_df = scored_df.withColumn("_shared", array_to_vector(F.col(FEATURES)))
        for name in shared_vector_models:
            scored_df = self.models[name].predict_vectors(
                scored_df, F.col("_shared"), column_of(name)
            )
        scored_df = scored_df.drop("_shared")
        for name, model in self.models.items():
            if name not in shared_vector_models:
                scored_df = model.predict(
                    scored_df,
                    align_feature_array(feature_names, model.features),
                    column_of(name),
                )
        for name, blend in self.blends.items():
            scored_df = with_blend_prediction(scored_df, name, blend)
        scored_df = scored_df.drop(FEATURES).withColumns(
            {column_of(n): F.lit(None).cast("double") for n in self.failures}
        )
        return scored_df.select(*passthrough_columns, *map(column_of, self.names))

    def alignment(self, name: str) -> dict[str, int]:
        """Count the model's features that must be zero-filled and the preprocessed features it doesn't use."""
        available = set(self.preprocessor.names)
        expected = set(self.models[name].features)
        return {
            "added": len(expected - available),
            "excluded": len(available - expected),
        }

    def importances(self) -> dict[str, dict[str, float]]:
        return {
            name: sort_by_importance(model.importances())
            for name, model in self.models.items()
        }

    def importance_table(
        self, spark: SparkSession, stage: str, experiment_id: int = 0
    ) -> DataFrame:
        """Return the feature importances in the schema expected by the importance reports."""
        rows = (
            {
                "experiment_id": experiment_id,
                "stage": stage,
                "model": model,
                "feature": name,
                "importance": importance,
            }
            for model, importances in self.importances().items()
            for name, importance in importances.items()
        )
        return create_literal_df(spark, rows, FEATURE_IMPORTANCES.schema())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the set to a timestamped subfolder. The manifest is written last and acts as the commit marker."""
        path = f"{folder}/{files.utc_timestamp()}"
        artifacts = {"preprocessor": self.preprocessor, **self.models, **self.blends}
        list(
            run_concurrently(
                spark,
                [
                    partial(artifact.save, spark, f"{path}/{name}")
                    for name, artifact in artifacts.items()
                ],
            )
        )
        manifest = {
            "models": list(self.models),
            "blends": list(self.blends),
            "params": {name: model.params for name, model in self.models.items()},
            "cv_r2": self.cv_r2,
            "metrics": self.metrics,
            "importances": self.importances(),
        }
        files.write_json(spark, f"{path}/{MANIFEST}", manifest)

    @staticmethod
    def is_stored(spark: SparkSession, folder: str, names: Sequence[str] = ()) -> bool:
        """Check whether a complete set exists and the latest one contains the models and blends in ``names``."""
        path = files.find_latest_complete_folder(spark, folder, MANIFEST)
        manifest = path and files.read_json(spark, f"{path}/{MANIFEST}")
        return bool(manifest) and set(names) <= {
            *manifest["models"],
            *manifest["blends"],
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelSet":
        """Load the latest complete set. Corrupt models are logged and skipped, and dependent blends are skipped too."""
        path = files.find_latest_complete_folder(spark, folder, MANIFEST)
        if path is None:
            raise FileNotFoundError(f"No completely stored models in {folder}")
        manifest, failures = files.read_json(spark, f"{path}/{MANIFEST}"), {}
        names = manifest["models"] + manifest["blends"]

        def try_load_model(name: str) -> Model | None:
            try:
                return _validate_model(spark, load_model(spark, f"{path}/{name}", name))
            except DAMAGE as error:
                failures[name] = " ".join(
                    f"{type(error).__name__} {error}".splitlines()[:2]
                )
                logger.warning(
                    "Model %s in %s cannot be used: %s", name, path, failures[name]
                )
                return None

        loaded = dict(
            zip(
                names,
                run_concurrently(
                    spark, [partial(try_load_model, name) for name in names]
                ),
            )
        )
        if failed_models := [name for name in manifest["models"] if name in failures]:
            failures |= dict.fromkeys(
                manifest["blends"], f"needs {', '.join(failed_models)}"
            )
        models, blends = (
            {n: loaded[n] for n in manifest[kind] if n not in failures}
            for kind in ("models", "blends")
        )
        if not models:
            raise RuntimeError(f"None of the models in {path} can be used: {failures}")
        preprocessor = Preprocessor.load(spark, f"{path}/preprocessor")
        return cls(
            preprocessor,
            models,
            blends,
            manifest["cv_r2"],
            manifest["metrics"],
            failures,
            names,
        )


def _validate_model(spark: SparkSession, model: Model) -> Model:
    """Smoke-test the model on one row and return it. A failure during scoring would abort the job for all models."""
    zeros = F.array_repeat(F.lit(0).cast("float"), len(model.features))
    prediction = (
        model.predict(spark.range(1, numPartitions=1), zeros, "days").first().days
    )
    if prediction is None or not math.isfinite(prediction):
        raise ValueError(f"It predicts {prediction} days")
    return model
