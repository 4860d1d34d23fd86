"""Reports on stored feature importances, keyed by ``experiment_id``, ``stage``, ``model`` and ``feature``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.functions.constants import explode_literal_rows
from sundown.functions.numeric import finite
from sundown.operators.ranking import top_rows

EXPERIMENT = "experiment_id"
MODEL_KEY = (EXPERIMENT, "stage", "model")
BASE, ENHANCED = "base", "enhanced"

NUM_TOP_FEATURES = 20
NUM_LARGEST_SHIFTS = 10
NUM_TRACED_FEATURES = 30

# Always required for scoring, regardless of feature importance.
ESSENTIAL_COLUMNS = (
    "ACCESS_SPEED",
    "PORT_SPEED",
    "RPTG_CIR_SPEED",
    "SR_CRCTP",
    "RPTG_CRCTP",
    "VRTCL_MRKT_NAME",
    "CIR_TECH_TYPE",
    "CIR_BILL_TYPE",
)
# Excluded from scoring inputs: metadata columns, and names containing these substrings, which may leak the target.
METADATA_COLUMNS = ("ROW_ID", "PREDICTION", "PROD_YR_MTH")
LEAKAGE_MARKERS = ("DISC", "DATE")


def top_features(importances: DataFrame, limit: int = NUM_TOP_FEATURES) -> DataFrame:
    """Return each model's most important features, with their 1-based rank in ``place``."""
    valid_df = importances.select(*MODEL_KEY, "feature", "importance").where(
        finite(F.col("importance")).isNotNull()
    )
    return top_rows(
        valid_df.distinct(), MODEL_KEY, [F.desc("importance"), "feature"], limit
    )


def largest_shifts(importances: DataFrame, model: str = "rf") -> DataFrame:
    """Return the largest importance changes among features ranked top both before and after retraining. Ranks are 0-based."""
    top_df = top_features(
        importances.where(
            (F.col("model") == model) & F.col("stage").isin(BASE, ENHANCED)
        )
    )
    agg_exprs = []
    for label, stage in {"old": BASE, "new": ENHANCED}.items():
        in_stage = F.col("stage") == stage
        agg_exprs += [
            F.max(F.when(in_stage, F.col("place") - 1)).alias(f"{label}_rank"),
            F.max(F.when(in_stage, F.col("importance"))).alias(label),
        ]
    shifts_df = (
        top_df.groupBy(EXPERIMENT, "feature")
        .agg(*agg_exprs)
        .dropna(subset=["old", "new"])
        .selectExpr(
            "*",
            "old_rank - new_rank AS rank_change",
            "try_divide(100 * (new - old), old) AS change_pct",
        )
    )
    sort_order = [F.round(F.abs("change_pct"), 6).desc_nulls_last(), "feature"]
    return top_rows(shifts_df, [EXPERIMENT], sort_order, NUM_LARGEST_SHIFTS).select(
        EXPERIMENT,
        "feature",
        "place",
        "old_rank",
        "new_rank",
        "rank_change",
        "change_pct",
    )


def scoring_columns(columns: Iterable[str]) -> list[str]:
    """Return the upper-case names of the raw columns allowed as scoring inputs."""
    names = (column.upper() for column in columns)
    return [
        name
        for name in names
        if name not in METADATA_COLUMNS and not any(m in name for m in LEAKAGE_MARKERS)
    ]


def source_columns(
    importances: DataFrame, raw_columns: Sequence[str], model: str = "rf"
) -> DataFrame:
    """Return the source columns of each experiment's top base features, matched by name, plus the essential columns."""
    top_df = top_features(
        importances.where((F.col("model") == model) & (F.col("stage") == BASE)),
        NUM_TRACED_FEATURES,
    )
    raw_columns = sorted({*raw_columns, *ESSENTIAL_COLUMNS})
    candidates = explode_literal_rows(
        (
            {"source_column": name, "essential": name in ESSENTIAL_COLUMNS}
            for name in raw_columns
        ),
        "source_column string, essential boolean",
    )
    total = F.aggregate(
        "matches.importance", F.lit(0.0), lambda acc, importance: acc + importance
    )
    return (
        top_df.groupBy(EXPERIMENT)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("place", "feature", "importance"))
            ).alias("leading")
        )
        .select(EXPERIMENT, "leading", candidates)
        .withColumn(
            "matches",
            F.filter(
                "leading", lambda entry: entry.feature.contains(F.col("source_column"))
            ),
        )
        .where(F.col("essential") | (F.size("matches") > 0))
        .select(
            EXPERIMENT,
            "source_column",
            "essential",
            F.size("matches").alias("features"),
            total.alias("importance"),
        )
    )
