"""Feature engineering for circuits. All features are row-level except the customer aggregates."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import (
    AS_OF_DATE,
    COORDINATE_COLUMNS,
    DISCOUNT_COLUMNS,
    MONTH,
    SPEED_COLUMNS,
)
from sundown.functions import numeric
from sundown.functions.bins import speed_tier
from sundown.functions.constants import quoted
from sundown.functions.dates import encode_cyclical, extract_month, extract_year
from sundown.functions.numeric import flag, safe_divide
from sundown.functions.text import base_type, cross_categories, speed_kbps, vendor_count
from sundown.operators.columns import require_columns
from sundown.operators.joins import join_lookup

CUSTOMER = "nasp_id"
CUSTOMER_COLUMNS = (
    CUSTOMER,
    "customer_circuit_count",
    "customer_avg_margin",
    "margin_vs_customer_avg",
)
INSTALL_DATE = "cir_inst_date"
DISTANCE = "endpoint_distance_km"

CIRCUIT_TYPES = ("sr_crctp", "rptg_crctp")
COMBINATIONS = {
    "tech_onnet_combo": ("cir_tech_type", "first_onnet"),
    "tech_bill_combo": ("cir_tech_type", "cir_bill_type"),
    "market_tier_combo": ("vrtcl_mrkt_name", "sales_tier"),
}
# Columns for which a missing value is informative in itself.
MISSING_INDICATOR_COLUMNS = (
    "margin",
    "access_speed",
    "port_speed",
    "cir_tech_type",
    "vendor",
)

ROW_FEATURE_INPUTS = (
    MONTH,
    INSTALL_DATE,
    *SPEED_COLUMNS,
    *DISCOUNT_COLUMNS,
    *COORDINATE_COLUMNS,
    *CIRCUIT_TYPES,
    *MISSING_INDICATOR_COLUMNS,
    *(name for pair in COMBINATIONS.values() for name in pair),
)


def with_speeds_in_kbps(circuits: DataFrame) -> DataFrame:
    """Parse the free-text speed columns into kbps. Must run before the speed, discount and margin features."""
    return circuits.withColumns(
        {name: speed_kbps(F.col(name)) for name in SPEED_COLUMNS}
    )


def speed_columns() -> dict[str, Column]:
    max_speed = F.greatest(*SPEED_COLUMNS)
    return {
        "speed_ratio": safe_divide(F.col("port_speed"), F.col("access_speed")),
        "speed_variation": numeric.row_coefficient_of_variation(
            [F.col(name) for name in SPEED_COLUMNS]
        ),
        "max_speed": max_speed,
        "speed_tier": speed_tier(max_speed),
    }


def vendor_columns() -> dict[str, Column]:
    return {"vendor_count": vendor_count(F.col("vendor"))}


def calendar_columns(as_of: str = AS_OF_DATE) -> dict[str, Column]:
    """Return the date features. Age is computed at a fixed date, so features do not depend on when a row is scored."""
    month = extract_month(F.col(MONTH))
    install_date = F.col(INSTALL_DATE)
    return {
        "year": extract_year(F.col(MONTH)),
        "month": month,
        "is_quarter_end": flag(month.isin(3, 6, 9, 12)),
        "is_year_end": flag(month == 12),
        **encode_cyclical("month", month, 12),
        "circuit_age_days": F.datediff(F.lit(as_of), install_date),
        "inst_month": F.month(install_date),
        "inst_quarter": F.quarter(install_date),
        "inst_day_of_week": F.weekday(install_date),
        **encode_cyclical("quarter", F.quarter(install_date), 4),
    }


def distance_columns() -> dict[str, Column]:
    return {DISTANCE: numeric.haversine_km(*map(F.col, COORDINATE_COLUMNS))}


def discount_columns() -> dict[str, Column]:
    """Return the discount features. Despite its name, ``has_multiple_disc`` flags any positive total discount."""
    discounts = [F.col(name) for name in DISCOUNT_COLUMNS]
    total = numeric.row_sum(discounts)
    strict_total = numeric.strict_sum(discounts)
    return {
        "total_disc": total,
        "total_disc_strict": strict_total,
        "has_multiple_disc": flag(total > 0),
        "disconnect_complexity": numeric.strict_sum(
            flag(discount > 0) for discount in discounts
        ),
        "access_disc_rate": safe_divide(
            100 * F.col("access_disc"), F.col("access_speed")
        ),
        "port_disc_rate": safe_divide(100 * F.col("port_disc"), F.col("port_speed")),
        "speed_disc_interaction": strict_total * F.col("access_speed"),
    }


def margin_columns() -> dict[str, Column]:
    margin = F.col("margin")
    total_discount = numeric.row_sum(map(F.col, DISCOUNT_COLUMNS))
    columns = {
        "margin": margin,
        "margin_speed_interaction": margin * F.log1p(F.greatest(*SPEED_COLUMNS)),
        "margin_disconnect_ratio": safe_divide(margin, total_discount),
    }
    base_columns = {
        name: F.col(name) for name in ("margin", "access_speed", "port_speed")
    } | {"total_disc": total_discount}
    for name, value in base_columns.items():
        columns |= {
            f"{name}_squared": numeric.square(value),
            f"log_{name}": numeric.log_of_positive_part(value),
        }
    return columns


def category_columns() -> dict[str, Column]:
    types = {name: base_type(F.col(name)) for name in CIRCUIT_TYPES}
    return types | {
        name: cross_categories(F.col(left), F.col(right))
        for name, (left, right) in COMBINATIONS.items()
    }


def missing_columns() -> dict[str, Column]:
    """Return the missing-value indicators. They read the raw values, so apply them before parsing the speeds."""
    return {
        f"{name}_is_missing": flag(F.isnull(name)) for name in MISSING_INDICATOR_COLUMNS
    }


@lru_cache(maxsize=4)
def _derived_columns(_: SparkSession, as_of: str) -> dict[str, Column]:
    """Return the feature expressions. Cached per session, as building them is slower than applying them to a month of data."""
    return (
        speed_columns()
        | vendor_columns()
        | calendar_columns(as_of)
        | distance_columns()
        | discount_columns()
        | margin_columns()
        | category_columns()
    )


def row_features(
    circuits: DataFrame, passthrough: Sequence[str], as_of: str = AS_OF_DATE
) -> DataFrame:
    """Return the ``passthrough`` columns followed by all row-level features."""
    require_columns(circuits, ROW_FEATURE_INPUTS)
    missing_flags = missing_columns()
    derived = _derived_columns(circuits.sparkSession, as_of)
    features_df = with_speeds_in_kbps(circuits.withColumns(missing_flags)).withColumns(
        derived
    )
    return features_df.selectExpr(
        *map(
            quoted,
            dict.fromkeys([*passthrough, *SPEED_COLUMNS, *derived, *missing_flags]),
        )
    )


def aggregate_customers(circuits: DataFrame) -> DataFrame:
    return (
        circuits.where(F.isnotnull(CUSTOMER))
        .groupBy(CUSTOMER)
        .agg(
            F.count("*").alias("customer_circuit_count"),
            F.avg("margin").alias("customer_avg_margin"),
        )
    )


def with_customer_features(circuits: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the output of ``aggregate_customers`` to each row, without shuffling all of a customer's rows to one task."""
    return join_lookup(
        circuits, customers, [CUSTOMER], rows_per_key="customer_circuit_count"
    ).withColumn(
        "margin_vs_customer_avg", F.col("margin") - F.col("customer_avg_margin")
    )
