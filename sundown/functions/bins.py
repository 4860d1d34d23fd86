"""Right-closed binning: a value on an edge belongs to the bin below it."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (Kbps) and labels of the fixed speed tiers.
SPEED_TIER_EDGES = (10_000, 100_000, 1_000_000)
SPEED_TIERS = ("Low", "Medium", "High", "Ultra")

# Duration buckets used in reports, mapped to their inclusive upper bounds in days.
DURATION_BUCKETS = {
    "<7 days": 7,
    "7-14 days": 14,
    "14-30 days": 30,
    "30-60 days": 60,
    "60-90 days": 90,
    "90-180 days": 180,
    "180-365 days": 365,
}


def bin_label(
    value: Column, edges: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return ``labels[k]``, where k counts the ascending edges strictly below the value. Nulls stay null."""
    label_expr = F.when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value <= edge, label)
    return label_expr.otherwise(labels[len(edges)])


def speed_tier(kbps: Column) -> Column:
    """Return the fixed tier for a speed, or null if the speed is 0 (unknown)."""
    return F.when(kbps > 0, bin_label(kbps, SPEED_TIER_EDGES, SPEED_TIERS))


def duration_bucket(days: Column) -> Column:
    """Return the bucket for a duration of 0 to 365 days, or null if it is out of range."""
    *edges, max_days = DURATION_BUCKETS.values()
    return F.when(
        days.between(0, max_days), bin_label(days, edges, list(DURATION_BUCKETS))
    )
