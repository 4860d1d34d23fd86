"""Pairwise correlations between DataFrame columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.functions.constants import constant, create_literal_df, quoted
from sundown.functions.numeric import pearson_correlation

# Two features with an absolute correlation above this threshold are considered redundant.
CORRELATION_THRESHOLD = 0.95


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and Pearson ``r`` for each column pair in one pass, over rows where both are non-null."""
    pairs = list(combinations(range(len(columns)), 2))
    index_arrays = [
        constant([pair[side] for pair in pairs], "array<int>") for side in (0, 1)
    ]
    values_df = df.selectExpr(
        f"array({', '.join(f'DOUBLE({quoted(name)})' for name in columns)}) AS values"
    )
    corr_df = (
        values_df.select("values", F.posexplode(index_arrays[0]).alias("pair", "first"))
        .select(
            "pair",
            F.get("values", F.col("first")).alias("a"),
            F.get("values", F.get(index_arrays[1], F.col("pair"))).alias("b"),
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            pearson_correlation(F.col("a"), F.col("b")).alias("r"),
        )
    )
    pairs_df = create_literal_df(
        df.sparkSession,
        (
            {"pair": pair_id, "feature_a": columns[a], "feature_b": columns[b]}
            for pair_id, (a, b) in enumerate(pairs)
        ),
        "pair int, feature_a string, feature_b string",
    )
    return pairs_df.join(corr_df, "pair", "left").select(
        "feature_a", "feature_b", F.zeroifnull("n").alias("n"), "r"
    )


def max_correlation_with_earlier(
    columns: Sequence[str], correlations: Mapping[tuple[str, str], float | None]
) -> dict[str, float | None]:
    """Return each column's maximum absolute correlation with any preceding column, or None if none is defined."""
    max_correlations = {}
    for index, name in enumerate(columns):
        earlier_correlations = [
            correlations.get((other, name)) for other in columns[:index]
        ]
        max_correlations[name] = max(
            (abs(r) for r in earlier_correlations if r is not None), default=None
        )
    return max_correlations


def drop_correlated(
    max_correlations: Mapping[str, float | None],
    threshold: float = CORRELATION_THRESHOLD,
) -> list[str]:
    return [name for name, r in max_correlations.items() if r is None or r <= threshold]
