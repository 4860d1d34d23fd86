"""Externally trained linear models, imported as a table of ``model``, ``slot``, ``feature`` and ``weight``.

A feature is ``INTERCEPT``, a numeric column such as ``MARGIN``, or a one-hot indicator named ``COLUMN_value``. Null
values and features missing from the circuit data default to 0, so a model always gets the inputs it was fitted on.

The weights stay in a DataFrame and can be any size: each circuit joins only the weights for its five categories.
One row per model is sent to every task, since the output has a row per circuit and model anyway.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.domain import MAX_DURATION_DAYS, MONTH
from sundown.functions.numeric import clip, finite, strict_sum
from sundown.operators.joins import BROADCAST_BYTES, BYTES_PER_FIELD
from sundown.operators.predictions import PREDICTED
from sundown.sources.schemas import CIRCUIT_MASTER

INTERCEPT = "INTERCEPT"
NUMERIC_FEATURES = {
    name.upper(): name for name in ("margin", *CIRCUIT_MASTER.columns_of("double"))
}
CATEGORICAL_COLUMNS = (
    "cir_tech_type",
    "cir_bill_type",
    "vrtcl_mrkt_name",
    "dom_intl_flag",
    "int_ext_flag",
)


def find_invalid_models(weights_df: DataFrame) -> DataFrame:
    """Return the ``model`` and ``reason`` for each model with a null or non-finite weight."""
    reason = F.format_string(
        "no weight for %d of its features, such as %s",
        F.count("*"),
        F.min_by("feature", "slot"),
    )
    return (
        weights_df.where(finite(F.col("weight")).isNull())
        .groupBy("model")
        .agg(reason.alias("reason"))
    )


def with_predictions(
    circuits_df: DataFrame,
    weights_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``predictions`` array of ``model`` and clipped ``prediction`` (null for invalid models), plus the mean."""
    weights_df = weights_df.withColumn("weight", finite(F.col("weight")))
    numeric_exprs = _numeric_feature_exprs()
    models_df = weights_df.groupBy("model").agg(
        F.every(F.isnotnull("weight")).alias("sound"),
        *(
            F.sum(F.when(F.col("feature") == name, F.col("weight")).otherwise(0)).alias(
                name
            )
            for name in numeric_exprs
        ),
    )
    joined_df = _with_category_weights(circuits_df, weights_df, broadcast_bytes)

    def predict(model: Column) -> Column:
        terms = [model[name] * value for name, value in numeric_exprs.items()]
        terms += [
            F.coalesce(F.col(f"{column}_weights")[model["model"]], F.lit(0.0))
            for column in CATEGORICAL_COLUMNS
        ]
        prediction = F.when(
            model["sound"], clip(strict_sum(terms), 0.0, float(MAX_DURATION_DAYS))
        )
        return F.struct(model["model"].alias("model"), prediction.alias("prediction"))

    valid_predictions = F.array_compact("predictions.prediction")
    mean = F.try_divide(
        F.aggregate(valid_predictions, F.lit(0.0), lambda acc, x: acc + x),
        F.size(valid_predictions),
    )
    return (
        joined_df.withColumn("models", _collect_list_subquery(models_df, F.struct("*")))
        .select(
            *circuits_df.columns, F.transform("models", predict).alias("predictions")
        )
        .withColumn(PREDICTED, mean)
    )


def score_circuits(
    circuits_df: DataFrame, keys: Sequence[str], weights_df: DataFrame
) -> DataFrame:
    """Return one row per circuit and ``model`` with its ``status``, ``prediction`` and the mean over valid models."""
    scored_df = with_predictions(circuits_df, weights_df).select(
        *keys, F.inline("predictions"), PREDICTED
    )
    return scored_df.selectExpr(
        *keys,
        "model",
        "IF(prediction IS NULL, 'failed', 'ok') AS status",
        "prediction",
        PREDICTED,
    )


def align_features(
    circuits_df: DataFrame, keys: Sequence[str], weights_df: DataFrame
) -> DataFrame:
    """Return one row per circuit and ``model`` with exactly the ``features`` the model expects, in single precision."""
    ordered_features = F.array_sort(F.collect_list(F.struct("slot", "feature")))[
        "feature"
    ]
    models = _collect_list_subquery(
        weights_df.groupBy("model").agg(ordered_features.alias("expected")),
        F.struct("*"),
    )
    entries = [(F.lit(name), value) for name, value in _numeric_feature_exprs().items()]
    entries += [(_indicator_name(column), F.lit(1.0)) for column in CATEGORICAL_COLUMNS]
    entries = F.array(
        *(
            F.struct(name.alias("feature"), value.alias("value"))
            for name, value in entries
        )
    )
    feature_map = F.map_from_entries(
        F.filter(entries, lambda entry: entry["feature"].isNotNull())
    )
    return (
        circuits_df.select(*keys, feature_map.alias("supplied"), models.alias("models"))
        .select(*keys, "supplied", F.inline("models"))
        .selectExpr(
            *keys,
            "model",
            "transform(expected, name -> FLOAT(coalesce(supplied[name], 0))) AS features",
        )
    )


def audit_feature_alignment(circuits_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Label features per month and model: ``kept`` (in both), ``added`` (model only, zero-filled) or ``excluded`` (data only)."""
    categories_df = circuits_df.select(
        MONTH,
        F.explode(F.array(*map(_indicator_name, CATEGORICAL_COLUMNS))).alias("feature"),
    )
    months_df = circuits_df.select(MONTH).distinct()
    available_df = (
        categories_df.dropna()
        .distinct()
        .union(
            months_df.withColumn("feature", F.explode(F.lit(list(NUMERIC_FEATURES))))
        )
    )
    expected_df = (
        weights_df.where(F.col("feature") != INTERCEPT)
        .select("model", "feature")
        .distinct()
    )
    return (
        _cross_join_values(
            available_df.withColumn("status", F.lit("excluded")),
            weights_df.select("model").distinct(),
        )
        .unionByName(
            _cross_join_values(
                expected_df.withColumn("status", F.lit("added")), months_df
            )
        )
        .groupBy(MONTH, "model", "feature")
        .agg(
            F.when(F.count("*") > 1, "kept").otherwise(F.min("status")).alias("status")
        )
    )


def _with_category_weights(
    circuits_df: DataFrame, weights_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Add ``<column>_weights``, a map from each model to its weight for the row's category in that column.

    Shuffling on a flag column would skew all circuits into two tasks, so each column's weights are sized separately
    and broadcast if they fit its share of ``broadcast_bytes``. Only high-cardinality columns use a shuffle join.
    """
    source_column = F.coalesce(
        *(
            F.when(F.col("feature").startswith(_indicator_prefix(column)), column)
            for column in CATEGORICAL_COLUMNS
        )
    )
    estimated_bytes = F.sum(
        F.octet_length("feature") + F.octet_length("model") + 3 * BYTES_PER_FIELD
    )
    bytes_by_column = dict(
        weights_df.groupBy(source_column).agg(estimated_bytes).collect()
    )
    broadcast_columns = [
        column
        for column in CATEGORICAL_COLUMNS
        if bytes_by_column.get(column, 0) <= broadcast_bytes / len(CATEGORICAL_COLUMNS)
    ]

    def build_lookup(columns: list[str]) -> DataFrame:
        category_weights_df = weights_df.where(source_column.isin(columns)).repartition(
            "feature"
        )
        summed_df = category_weights_df.groupBy("feature", "model").agg(
            F.sum("weight").alias("weight")
        )
        return summed_df.groupBy("feature").agg(
            F.map_from_entries(F.collect_list(F.struct("model", "weight")))
        )

    broadcast_df = F.broadcast(build_lookup(broadcast_columns))
    for column in CATEGORICAL_COLUMNS:
        lookup_df = (
            broadcast_df if column in broadcast_columns else build_lookup([column])
        ).toDF(f"{column}_feature", f"{column}_weights")
        circuits_df = circuits_df.join(
            lookup_df, _indicator_name(column) == F.col(f"{column}_feature"), "left"
        )
    return circuits_df


def _numeric_feature_exprs() -> dict[str, Column]:
    return {INTERCEPT: F.lit(1.0)} | {
        name: F.coalesce(column, F.lit(0.0))
        for name, column in NUMERIC_FEATURES.items()
    }


def _indicator_prefix(column: str) -> str:
    return f"{column.upper()}_"


def _indicator_name(column: str) -> Column:
    """Return the one-hot feature name for the row's category."""
    return F.concat(F.lit(_indicator_prefix(column)), column)


def _collect_list_subquery(small_df: DataFrame, value: Column) -> Column:
    return (
        small_df.select(value.alias("value"))
        .agg(F.sort_array(F.collect_list("value")))
        .scalar()
    )


def _cross_join_values(df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the single-column ``small_df``, which holds the models or the months."""
    (column,) = small_df.columns
    return df.withColumn(
        column, _collect_list_subquery(small_df, F.col(column))
    ).withColumn(column, F.explode(column))
