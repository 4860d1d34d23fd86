"""Model ensembles, fitted on out-of-fold predictions to avoid leaking test labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sundown.models.linear import LinearModel, Moments
from sundown.models.matrix import LABEL, Matrix, pack_features
from sundown.operators.predictions import column_of, voting_weights

STACKED_ENSEMBLE = "stacked_ensemble"
VOTING_ENSEMBLE = "voting_ensemble"
STACKING_L2_PENALTY = 1.0


def fit_blends(
    out_of_fold_df: DataFrame, model_names: Sequence[str]
) -> dict[str, LinearModel]:
    """Fit ridge stacking and R2-weighted voting ensembles, each a linear model over the base models' predictions."""
    columns = [column_of(model_name) for model_name in model_names]
    moments = Moments.of(
        Matrix(out_of_fold_df.select(LABEL, pack_features(columns)), [], columns)
    )
    base_models = {
        name: LinearModel(
            columns, {}, [float(column == name) for column in columns], 0.0
        )
        for name in columns
    }
    weights = voting_weights(
        {name: moments.r_squared(model) for name, model in base_models.items()}
    )
    return {
        STACKED_ENSEMBLE: moments.fit("ridge", {"alpha": STACKING_L2_PENALTY}),
        VOTING_ENSEMBLE: LinearModel(columns, {}, list(weights.values()), 0.0),
    }


def with_blend_prediction(
    predictions_df: DataFrame, blend_name: str, blend: LinearModel
) -> DataFrame:
    return blend.predict(
        predictions_df, pack_features(blend.features), column_of(blend_name)
    )
