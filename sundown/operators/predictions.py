"""Ensembling and summary statistics for predictions. Each model's predictions are in ``prediction_<model>``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.domain import MAX_DURATION_DAYS, PREDICTION
from sundown.functions.bins import DURATION_BUCKETS, duration_bucket
from sundown.functions.constants import quoted
from sundown.functions.errors import r_squared
from sundown.functions.numeric import clip, row_mean, row_weighted_mean, strict_sum
from sundown.operators.joins import join_lookup
from sundown.operators.quantiles import group_medians

ACTUAL = "actual"
PREDICTED = "predicted_duration"

# Inclusive bounds, in days, of each range in the run summaries.
DAY_RANGES = ((0, 30), (31, 60), (61, 90), (91, 180), (181, 365))


def column_of(model: str) -> str:
    return f"{PREDICTION}_{model}"


def get_model_names(df: DataFrame) -> list[str]:
    return [
        name.removeprefix(column_of(""))
        for name in df.columns
        if name.startswith(column_of(""))
    ]


def unpivot_predictions(
    df: DataFrame, models: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the prediction columns into one ``prediction`` per input row and ``model``."""
    renamed_df = df.selectExpr(
        *map(quoted, id_cols),
        *(f"{quoted(column_of(m))} AS {quoted(m)}" for m in models),
    )
    return renamed_df.unpivot(list(id_cols), list(models), "model", PREDICTION)


def clip_predictions(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Clip predictions to the valid duration range."""
    return df.withColumns(
        {
            name: clip(F.col(name), 0.0, float(MAX_DURATION_DAYS))
            for name in map(column_of, models)
        }
    )


def mean_prediction(models: Sequence[str]) -> Column:
    """Return the row-wise mean of the models' non-null predictions."""
    return row_mean([F.col(column_of(model)) for model in models])


def with_voting_prediction(
    df: DataFrame, models: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add ``prediction_voting`` and per-group ``weight_<model>`` columns, proportional to the positive R2 scores."""
    weight_cols = [f"weight_{model}" for model in models]
    predictions = [F.col(column_of(model)) for model in models]
    scores_df = df.groupBy(*keys).agg(
        *(
            F.greatest(r_squared(pred, F.col(ACTUAL)), F.lit(0.0)).alias(name)
            for name, pred in zip(weight_cols, predictions)
        )
    )
    total_score = strict_sum(map(F.col, weight_cols))
    equal_weight = F.lit(1 / len(models))
    weights_df = scores_df.withColumns(
        {
            name: F.coalesce(F.try_divide(name, total_score), equal_weight)
            for name in weight_cols
        }
    )
    weighted_mean = row_weighted_mean(
        predictions, [F.col(name) for name in weight_cols]
    )
    return join_lookup(df, weights_df, keys).withColumn(
        column_of("voting"), weighted_mean
    )


def summarise_predictions(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute summary statistics of predicted days per group, including the count of negative predictions."""
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("run_rows"),
        F.count(column).alias("n"),
        F.avg(column).alias("mean_days"),
        F.min(column).alias("min_days"),
        F.max(column).alias("max_days"),
        F.stddev_samp(column).alias("std_days"),
        F.count_if(F.col(column) < 0).alias("negatives"),
    )
    return stats_df.join(
        group_medians(df, keys, column), list(keys), "left"
    ).selectExpr(
        *keys,
        "run_rows",
        "n",
        "mean_days",
        "median AS median_days",
        "min_days",
        "max_days",
        "std_days",
        "negatives",
    )


def bucket_distribution(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the count and percentage of bucketed rows per group and duration ``bucket``, including empty buckets."""
    bucket = F.col("bucket")
    counts = [
        F.struct(F.lit(name).alias("bucket"), F.count_if(bucket == name).alias("n"))
        for name in DURATION_BUCKETS
    ]
    return (
        df.withColumn("bucket", duration_bucket(F.col(column)))
        .groupBy(*keys)
        .agg(F.count(bucket).alias("bucketed"), F.array(*counts).alias("buckets"))
        .select(*keys, "bucketed", F.inline("buckets"))
        .select(
            *keys,
            "bucket",
            "n",
            F.try_divide(100 * F.col("n"), "bucketed").alias("percent"),
        )
    )


def range_summary(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group with ``rows``, ``mean``, ``minimum``, ``maximum`` and an array of day ``ranges``.

    ``n`` uses each range's inclusive bounds, so 30.5 days falls in no range; ``n_contiguous`` closes those gaps.
    """
    days, ranges = F.col(column), []
    for lower, upper in DAY_RANGES:
        inclusive_count = F.count_if(days.between(lower, upper))
        contiguous_count = (
            F.count_if((days > lower - 1) & (days <= upper))
            if lower
            else inclusive_count
        )
        ranges.append(
            F.struct(
                F.lit(f"{lower}-{upper}").alias("day_range"),
                inclusive_count.alias("n"),
                contiguous_count.alias("n_contiguous"),
                F.try_divide(100 * inclusive_count, F.count("*")).alias("percent"),
                F.try_divide(100 * contiguous_count, F.count("*")).alias(
                    "percent_contiguous"
                ),
            )
        )
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.avg(days).alias("mean"),
        F.min(days).alias("minimum"),
        F.max(days).alias("maximum"),
        F.array(*ranges).alias("ranges"),
    )


def range_summary_text() -> Column:
    """Format a ``range_summary`` row as multiline text."""

    def format_range(entry: Column) -> Column:
        return F.format_string(
            "%s days: %d (%.2f%%)",
            entry.day_range,
            entry.n_contiguous,
            entry.percent_contiguous,
        )

    stats = [
        F.concat(F.lit(f"{name}: "), F.round(name, 2).cast("string"))
        for name in ("mean", "minimum", "maximum")
    ]
    return F.concat_ws(
        "\n",
        F.format_string("rows: %d", "rows"),
        *stats,
        F.transform("ranges", format_range),
    )


def voting_weights(r2_scores: Mapping[str, float | None]) -> dict[str, float]:
    """Normalise the positive R2 scores into weights that sum to 1, or use equal weights if none is positive."""
    scores = {model: max(0.0, score or 0.0) for model, score in r2_scores.items()}
    total = sum(scores.values())
    return {
        model: score / total if total else 1 / len(scores)
        for model, score in scores.items()
    }
