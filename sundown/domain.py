"""Business definitions shared by all jobs: month ranges, column groups and label validity rules."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CIRCUIT_ID = "cir_id"
MONTH = "prod_yr_mth"
ORDER_NUMBER = "disco_ord_num"
START_DATE = "disco_date_ordering_strt"
COMPLETION_DATE = "disco_date_bcom"
STATUS = "mig_status"
DIVISION = "rev_loc_div_code"
DURATION = "disco_duration"
PREDICTION = "prediction"
ROW_ID = "row_id"
CIRCUIT_KEY = (CIRCUIT_ID, MONTH)
ORDER_KEY = (CIRCUIT_ID, MONTH, ORDER_NUMBER)

SEED = 42
MAX_DURATION_DAYS = 365
AS_OF_DATE = "2025-03-31"

# The sales divisions whose circuits are modelled.
DIVISIONS = ("LRG", "PUB", "WHL", "SAM")
# The status of circuits that are scored before their disconnect, and the carrier that is scored separately.
NOT_STARTED = "MIGRATION HAS NOT STARTED"
TRACKED_VENDOR = "FRN"

SPEED_COLUMNS = (
    "rptg_cir_speed",
    "access_speed",
    "access_speed_up",
    "port_speed",
    "pvc_car_speed",
)
DISCOUNT_COLUMNS = ("access_disc", "port_disc", "pvc_car_disc", "other_disc")
MARGIN_COMPONENT_COLUMNS = ("total_rev", "total_cost", "occ_cost_nonaflt_m6364")
COORDINATE_COLUMNS = ("first_lat", "first_lgntd", "second_lat", "second_lgntd")

# Raw numeric circuit columns used as model inputs.
MEASURE_COLUMNS = (*DISCOUNT_COLUMNS, "other_adj", "margin", "first_lat", "first_lgntd")


@dataclass(frozen=True)
class Months:
    """An inclusive range of YYYYMM months."""

    first: int
    last: int

    def within(self) -> Column:
        return F.col(MONTH).between(self.first, self.last)

    def later(self) -> Column:
        return F.col(MONTH) > self.last

    def each(self) -> list[int]:
        return [
            month
            for month in range(self.first, self.last + 1)
            if 1 <= month % 100 <= 12
        ]

    def through(self, other: "Months") -> "Months":
        """Return the smallest range that covers both this range and ``other``."""
        return Months(min(self.first, other.first), max(self.last, other.last))


TRAINING_MONTHS = Months(202301, 202412)
FEEDBACK_MONTH = Months(202501, 202501)
FORECAST_MONTH = Months(202502, 202502)
SCORING_MONTHS = FEEDBACK_MONTH.through(FORECAST_MONTH)


def margin() -> Column:
    """Return revenue minus own cost and other carriers' charges, or null if any component is null."""
    revenue, cost, charges = map(F.col, MARGIN_COMPONENT_COLUMNS)
    return revenue - (cost + charges)


def order_duration_days() -> Column:
    return F.datediff(COMPLETION_DATE, START_DATE)


def has_order() -> Column:
    """Check that the disconnect order number is not null, empty or blank."""
    return F.isnotnull(ORDER_NUMBER) & (F.rtrim(ORDER_NUMBER) != "")


def is_valid_duration(target: str = DURATION) -> Column:
    return F.col(target).between(1, MAX_DURATION_DAYS)


def is_completed_disconnect(target: str = DURATION) -> Column:
    """Check that the duration is valid and both the start and completion dates are non-null."""
    return (
        is_valid_duration(target)
        & F.isnotnull(START_DATE)
        & F.isnotnull(COMPLETION_DATE)
    )
