"""Deterministic samples, splits and folds with exact sizes.

Each row's random number is a hash of its key and the seed. Sampling n rows then reduces to the predicate
"hash <= n-th smallest hash", so rows are never sorted or shuffled and a large stratum only adds scan cost.
These functions scan the DataFrame several times to find the cutoffs and return the predicate, which is also
valid for any other DataFrame with the same rows.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.domain import DURATION, MONTH, ORDER_NUMBER, SEED, Months, has_order
from sundown.functions.bins import bin_label
from sundown.functions.constants import map_lookup
from sundown.functions.numeric import flag, strict_sum
from sundown.operators.columns import require_columns
from sundown.operators.quantiles import QUINTILES, SortedSeries

MONTHLY_SAMPLE_SIZE = 2000
TEST_FRACTION = 0.2
FOLDS = 5

STRATA_PER_MONTH = 10


def random_number(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit hash per key, salted so that samples with different ``purpose`` are independent."""
    return F.xxhash64(F.lit(f"{purpose} {seed}"), *keys)


def draw(
    df: DataFrame, stratum: Column, row_hash: Column, quota_fn: Callable[[dict], dict]
) -> tuple[Column, dict]:
    """Return a predicate for each stratum's lowest hashes, and the quotas ``quota_fn`` derives from stratum sizes."""
    series = SortedSeries.of_groups(df, stratum, row_hash)
    quotas = quota_fn(series.sizes)
    cutoffs = series.values_at(
        {key: [quota - 1] for key, quota in quotas.items() if quota > 0}
    )
    cutoff = map_lookup(
        stratum, {key: value for (key, _), value in cutoffs.items()}, "bigint", "bigint"
    )
    return F.coalesce(row_hash <= cutoff, F.lit(False)), quotas


def _inner_edges(series: SortedSeries) -> dict[int, list[float]]:
    """Return the distinct quintile edges above the minimum, so that equal values share a stratum."""
    percentiles = series.percentiles((0, *QUINTILES))
    return {
        key: sorted({edge for edge in edges if edge > minimum})
        for key, (minimum, *edges) in percentiles.items()
    }


@dataclass(frozen=True)
class MonthlySample:
    """Samples up to ``size`` rows per month with an order number, stratified proportionally by duration quintile,
    and up to ``size`` without one (stratum 0). This keeps high-volume months from dominating a model.
    """

    stratum: Column
    quota: Column
    sampled: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        months: Months,
        target: str = DURATION,
        size: int = MONTHLY_SAMPLE_SIZE,
        seed: int = SEED,
    ) -> "MonthlySample":
        require_columns(df, [*keys, MONTH, ORDER_NUMBER, target])
        df = df.where(months.within())
        month = F.col(MONTH)
        duration = F.col(target)
        monthly_edges = _inner_edges(
            SortedSeries.of_groups(df.where(has_order()), month, duration)
        )
        edges = map_lookup(month, monthly_edges, "int", "array<double>")
        bin_index = strict_sum(
            flag(F.get(edges, idx) < duration) for idx in range(len(QUINTILES))
        )
        stratum = F.when(has_order(), bin_index + 1).otherwise(0)

        def allocate_quotas(sizes: dict[int, int]) -> dict[int, int]:
            groups = {
                key: (key // STRATA_PER_MONTH, key % STRATA_PER_MONTH > 0)
                for key in sizes
            }
            totals = Counter()
            for key, group in groups.items():
                totals[group] += sizes[key]
            return {
                key: max(1, min(size, totals[group]) * sizes[key] // totals[group])
                for key, group in groups.items()
            }

        stratum_key = month.cast("bigint") * STRATA_PER_MONTH + stratum
        is_sampled, quotas = draw(
            df, stratum_key, random_number(keys, seed, "sample"), allocate_quotas
        )
        return cls(
            stratum, map_lookup(stratum_key, quotas, "bigint", "int"), is_sampled
        )


def quintile_stratum(df: DataFrame, target: str) -> Column:
    """Return the 1-based quintile of each row's target value."""
    require_columns(df, [target])
    edges = _inner_edges(SortedSeries.of_columns(df, [target])).get(target)
    if edges is None:
        raise ValueError(f"No row has a usable value in the target column {target}")
    return bin_label(F.col(target), edges, range(1, len(edges) + 2))


def stratified_sample_flag(
    df: DataFrame,
    keys: Sequence[str],
    stratum: Column | None = None,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    purpose: str = "test",
) -> Column:
    """Return a predicate that selects ``fraction`` of each stratum, rounded to the nearest row."""
    is_sampled, _ = draw(
        df,
        F.lit(0) if stratum is None else stratum,
        random_number(keys, seed, purpose),
        lambda sizes: {key: round(size * fraction) for key, size in sizes.items()},
    )
    return is_sampled


def consecutive_folds(
    df: DataFrame, sort_key: Column, num_folds: int = FOLDS
) -> Column:
    """Assign 1-based folds in order of a unique numeric ``sort_key``. Remainder rows go one each to the first folds."""
    series = SortedSeries.of_groups(df, F.lit(0), sort_key)
    fold_size, remainder = divmod(series.sizes.get(0, 0), num_folds)
    end_ranks = (
        [fold * fold_size + min(fold, remainder) - 1 for fold in range(1, num_folds)]
        if series.sizes
        else []
    )
    cutoffs = series.values_at({0: end_ranks})
    return bin_label(
        sort_key, [cutoffs[0, rank] for rank in end_ranks], range(1, num_folds + 1)
    )


def random_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = FOLDS, seed: int = SEED
) -> Column:
    return consecutive_folds(df, random_number(keys, seed, "fold"), num_folds)
