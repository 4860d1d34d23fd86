"""Small, interpretable linear models trained on a circuit's raw measures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import DURATION, ROW_ID
from sundown.models.linear import LinearModel
from sundown.models.matrix import FEATURES, LABEL, Matrix
from sundown.operators.scaling import Scaler


def _scaled_features_sql(scaler: Scaler) -> str:
    return f"array({', '.join(f'coalesce({scaler.sql(name)}, 0D)' for name in scaler.columns)})"


def build_scaled_matrix(
    df: DataFrame, scaler: Scaler, target: str = DURATION
) -> Matrix:
    """Build a double-precision matrix of the scaler's columns. Nulls are imputed with 0, the center after scaling."""
    scaled_df = df.selectExpr(
        ROW_ID,
        f"DOUBLE({target}) AS {LABEL}",
        f"{_scaled_features_sql(scaler)} AS {FEATURES}",
    )
    return Matrix(scaled_df, [ROW_ID], scaler.columns)


@dataclass(frozen=True)
class MeasureModel:
    """A linear model bundled with its input scaler."""

    scaler: Scaler
    linear: LinearModel

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        return self.linear.predict(
            df, F.expr(_scaled_features_sql(self.scaler)), output
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.linear.save(spark, folder)
        self.scaler.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MeasureModel":
        return cls(Scaler.load(spark, folder), LinearModel.load(spark, folder))
