"""Preprocessing pipeline from circuit rows to model inputs. Fitted state is persisted and never refitted in scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import AS_OF_DATE, MONTH
from sundown.execution import run_concurrently, materialize
from sundown.functions.constants import quoted
from sundown.models.encoder import Encoding, MatrixEncoder
from sundown.models.matrix import (
    FEATURES,
    FOLD,
    LABEL,
    PARTITIONS,
    Matrix,
    get_partition_count,
)
from sundown.operators.binning import DISTANCE_BUCKET, DistanceBuckets, QuintileTiers
from sundown.operators.categories import UNKNOWN
from sundown.operators.columns import (
    numeric_columns,
    require_columns,
    text_columns,
    clean_values,
    add_missing_columns,
)
from sundown.operators.features import row_features
from sundown.operators.feedback import TargetedFeatures
from sundown.operators.neighbours import NeighbourImputer
from sundown.sources.files import read_state, write_state
from sundown.sources.schemas import CIRCUIT_ATTRIBUTES

# Attributes that identify a customer or a site, or that are only known after the circuit is disconnected.
IGNORED = (
    "nasp_id",
    "nasp_nm",
    "first_city",
    "first_state",
    "first_zip",
    "first_lata",
    "div_port",
    "div_access",
    "cir_disc_date",
)
# Attributes used only to derive features, then dropped before encoding.
SPENT = (
    MONTH,
    "access_speed_up",
    "cir_inst_date",
    "vendor",
    "second_lat",
    "second_lgntd",
)

# Allowlist of model input columns, which prevents leakage from IDs, statuses, outcomes and earlier predictions.
INPUTS = {MONTH: "int", "margin": "double"} | {
    name: dtype for name, dtype in CIRCUIT_ATTRIBUTES.items() if name not in IGNORED
}

_KEPT = "_kept"


@dataclass(frozen=True)
class PreprocessingConfig:
    """Configuration for feature preprocessing.

    ``neighbours`` imputes all missing numeric features from the nearest training rows instead of using medians.
    ``partitions`` is the minimum number of partitions used for training; increase it on a cluster. Like the seed,
    it affects which rows each tree samples.
    """

    encoding: Encoding = Encoding.TARGET
    standardise: bool = False
    neighbours: bool = False
    partitions: int = PARTITIONS
    as_of: str = AS_OF_DATE
    targeted: TargetedFeatures = field(default_factory=TargetedFeatures.none)


@dataclass(frozen=True)
class Preprocessor:
    """Applies feature engineering, binning, encoding, scaling and imputation to each row independently.

    ``donors`` holds the numeric features of the training rows when nearest-neighbour imputation is enabled.
    """

    as_of: str
    targeted: TargetedFeatures
    tiers: QuintileTiers
    distances: DistanceBuckets
    encoder: MatrixEncoder
    donors: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        keys: Sequence[str],
        target: str,
        recipe: PreprocessingConfig = PreprocessingConfig(),
        fold: Column | None = None,
    ) -> tuple["Preprocessor", Matrix]:
        """Fit on rows with unique ``keys`` and return the preprocessor and the training feature matrix.

        If ``fold`` is given, the matrix includes a fold column and any target encoding is computed out of fold.
        """
        require_columns(training, [*keys, target, *INPUTS], "the training rows")
        passthrough_cols = keys if fold is None else [*keys, FOLD]
        training = training if fold is None else training.withColumn(FOLD, fold)
        df = _select_inputs(
            _repartition_if_oversized(training, keys),
            passthrough_cols,
            f"DOUBLE({quoted(target)}) AS {LABEL}",
        )
        df = materialize(_engineer_features(df, recipe.targeted, recipe.as_of))
        fit_tasks = [lambda: QuintileTiers.fit(df), lambda: DistanceBuckets.fit(df)]
        tiers, distances = run_concurrently(df.sparkSession, fit_tasks)
        binned_df = _bin_features(df, tiers, distances)
        numeric_cols = numeric_columns(binned_df, but=[LABEL])
        categorical_cols = text_columns(binned_df)
        encoder = MatrixEncoder.fit(
            binned_df,
            numeric_cols,
            categorical_cols,
            LABEL,
            recipe.encoding,
            recipe.standardise,
        )
        preprocessor = cls(recipe.as_of, recipe.targeted, tiers, distances, encoder)
        if recipe.neighbours:
            key_hash = F.xxhash64(*(F.col(_KEPT)[name] for name in keys))
            preprocessor = replace(
                preprocessor,
                donors=materialize(preprocessor._imputer.points(df, key_hash)),
            )
            binned_df = preprocessor._imputer.fill_from(binned_df, preprocessor.donors)
        if fold is not None and recipe.encoding is Encoding.TARGET:
            encoded_df = encoder.assemble(
                encoder.lookup.out_of_fold(binned_df, LABEL, f"{_KEPT}.{FOLD}"),
                [_KEPT, LABEL],
            )
        else:
            encoded_df = encoder.transform(binned_df, [_KEPT, LABEL])
        matrix = Matrix(
            encoded_df.select(f"{_KEPT}.*", LABEL, FEATURES),
            keys,
            encoder.names,
            encoder.levels,
        )
        return preprocessor, matrix.settled(encoder.training_rows, recipe.partitions)

    @property
    def _imputer(self) -> NeighbourImputer:
        """Imputer over all scaled numeric columns, excluding target-encoded ones to avoid label leakage."""
        scaler = self.encoder.robust
        lookup = self.encoder.lookup
        numeric_cols = [
            name for name in scaler.columns if not lookup or name not in lookup.modes
        ]
        return NeighbourImputer(numeric_cols, scaler=scaler)

    @property
    def names(self) -> list[str]:
        return self.encoder.names

    def transform(
        self, rows: DataFrame, keep: Sequence[str], names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns and the feature array, limited to ``names`` if given.

        Absent input columns are treated as missing values.
        """
        features_df = _engineer_features(
            _select_inputs(rows, keep), self.targeted, self.as_of
        )
        binned_df = _bin_features(features_df, self.tiers, self.distances)
        if self.donors is not None:
            binned_df = self._imputer.fill_from(materialize(binned_df), self.donors)
        return self.encoder.transform(binned_df, [_KEPT], names).select(
            f"{_KEPT}.*", FEATURES
        )

    def matrix(self, rows: DataFrame, keys: Sequence[str], target: str) -> Matrix:
        """Build a feature matrix from labelled holdout rows."""
        labelled_df = _repartition_if_oversized(rows, keys).withColumn(
            LABEL, F.col(target).cast("double")
        )
        return Matrix(
            materialize(self.transform(labelled_df, [*keys, LABEL])),
            keys,
            self.names,
            self.encoder.levels,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoder.save(spark, folder)
        if has_donors := self.donors is not None:
            self.donors.write.parquet(f"{folder}/donors")
        component_states = {
            name: asdict(getattr(self, name))
            for name in ("targeted", "tiers", "distances")
        }
        write_state(
            spark,
            folder,
            {
                "as_of": self.as_of,
                "features": self.names,
                "imputes": has_donors,
                **component_states,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        state = read_state(spark, folder)
        return cls(
            state["as_of"],
            TargetedFeatures(**state["targeted"]),
            QuintileTiers(**state["tiers"]),
            DistanceBuckets(**state["distances"]),
            MatrixEncoder.load(spark, folder),
            spark.read.parquet(f"{folder}/donors") if state["imputes"] else None,
        )


def _repartition_if_oversized(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if any partition is oversized, as preprocessed rows are much larger than on disk."""
    partition_sizes = [
        row["count"]
        for row in rows.select(F.spark_partition_id().alias("at"))
        .groupBy("at")
        .count()
        .collect()
    ]
    return (
        rows.repartition(get_partition_count(sum(partition_sizes)), *keys)
        if get_partition_count(max(partition_sizes, default=0)) > 1
        else rows
    )


def _select_inputs(
    rows: DataFrame, passthrough_cols: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select model inputs, nesting passthrough columns in a struct to avoid name collisions with features."""
    passthrough_expr = f"struct({', '.join(map(quoted, passthrough_cols))}) AS {_KEPT}"
    return add_missing_columns(rows, INPUTS).selectExpr(
        passthrough_expr, *extra_exprs, *INPUTS
    )


def _engineer_features(
    input_df: DataFrame, targeted: TargetedFeatures, as_of: str
) -> DataFrame:
    return clean_values(
        targeted.transform(row_features(input_df, input_df.columns, as_of))
    )


def _bin_features(
    features_df: DataFrame, tiers: QuintileTiers, distances: DistanceBuckets
) -> DataFrame:
    tier_exprs = {f"{name}_tier": tiers.label(name) for name in tiers.edges}
    speed_tier = F.coalesce("speed_tier", F.lit(UNKNOWN))
    return features_df.withColumns(
        tier_exprs | {DISTANCE_BUCKET: distances.bucket(), "speed_tier": speed_tier}
    ).drop(*SPENT)
