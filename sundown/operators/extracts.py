"""Warehouse extracts that join a period's circuits to the latest state of their disconnect orders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown import domain
from sundown.domain import (
    CIRCUIT_ID,
    CIRCUIT_KEY,
    COMPLETION_DATE,
    DIVISION,
    DURATION,
    ORDER_NUMBER,
    ROW_ID,
    START_DATE,
    STATUS,
    Months,
)
from sundown.execution import materialize
from sundown.operators.columns import clean_values
from sundown.operators.joins import NarrowSide, join_lookup, semi_join
from sundown.operators.ranking import deduplicate_by_key, first_row
from sundown.sources.schemas import CIRCUIT_ATTRIBUTES

REPORTED = "report_date"
ORDER_COLUMNS = (
    ORDER_NUMBER,
    CIRCUIT_ID,
    REPORTED,
    STATUS,
    START_DATE,
    COMPLETION_DATE,
)
CIRCUIT_COLUMNS = (*CIRCUIT_KEY, *CIRCUIT_ATTRIBUTES, "margin")


def deduplicate_circuits(master: DataFrame) -> DataFrame:
    """Clean values, add the margin, and deduplicate to one row per circuit and month."""
    return deduplicate_by_key(
        clean_values(master).withColumn("margin", domain.margin()), CIRCUIT_KEY
    )


def get_latest_orders(snapshots: DataFrame) -> DataFrame:
    """Return each order's latest record and its duration, breaking report date ties by furthest progress."""
    order_by = [
        F.desc_nulls_last(name)
        for name in (REPORTED, COMPLETION_DATE, START_DATE, CIRCUIT_ID, STATUS)
    ]
    return first_row(
        snapshots.select(*ORDER_COLUMNS), [ORDER_NUMBER], order_by
    ).withColumn(DURATION, domain.order_duration_days())


def latest_orders(snapshots: DataFrame) -> DataFrame:
    """Return each order's latest state, excluding the most recent report because it may still be incomplete."""
    max_report_date = snapshots.agg(F.max(REPORTED)).scalar()
    return get_latest_orders(
        clean_values(snapshots.where(F.col(REPORTED) < max_report_date))
    )


@dataclass(frozen=True)
class Extracts:
    """Builds extracts from the raw circuit and order tables.

    Both sides are deduplicated before the join, so a circuit contributes one row per month however often it was
    delivered. Circuits without a matching order are filtered out on read. Both sides are shuffled by circuit only
    for the join, which lets adaptive query execution split partitions skewed by circuits with many orders.
    ``stored_orders`` holds the latest orders once they are materialized.
    """

    master: DataFrame
    snapshots: DataFrame
    divisions: Sequence[str] = domain.DIVISIONS
    stored_orders: DataFrame | None = None

    def with_stored_orders(self) -> "Extracts":
        """Materialize the latest orders so that a job using several extracts deduplicates the snapshots only once."""
        return (
            replace(self, stored_orders=materialize(self._orders()))
            if self.stored_orders is None
            else self
        )

    def only(self, wanted: DataFrame) -> "Extracts":
        """Restrict the extracts to the circuits and months in ``wanted``."""
        return replace(self, master=semi_join(self.master, wanted.select(*CIRCUIT_KEY)))

    def labelled(self, months: Months = domain.TRAINING_MONTHS) -> DataFrame:
        """Return one row per circuit, month and completed order, with the order duration in days."""
        return self._with_orders(
            months, F.col(DURATION) >= 0, [COMPLETION_DATE, DURATION]
        )

    def closed(self, months: Months = domain.FEEDBACK_MONTH) -> DataFrame:
        """Return the labelled rows with a valid duration."""
        return self._with_orders(
            months, domain.is_valid_duration(), [COMPLETION_DATE, DURATION]
        )

    def running(self, months: Months = domain.SCORING_MONTHS) -> DataFrame:
        """Return one row per circuit, month and order that has started but not completed."""
        return self._with_orders(
            months, F.isnotnull(START_DATE) & F.isnull(COMPLETION_DATE), []
        )

    def unstarted(self, months: Months = domain.SCORING_MONTHS) -> DataFrame:
        """A row per circuit and month for the circuits whose migration has not started."""
        orders_df = self._orders().where(F.col(STATUS) == domain.NOT_STARTED)
        return _filter_circuits_with_orders(
            self._modelled(months), orders_df
        ).withColumn(STATUS, F.lit(domain.NOT_STARTED))

    def of_vendor(
        self,
        vendor: str = domain.TRACKED_VENDOR,
        months: Months = domain.FEEDBACK_MONTH,
    ) -> DataFrame:
        """Return a vendor's circuits, across all divisions, that appear in any report without a disconnect order."""
        circuits = self._circuits(months.within() & F.col("vendor").contains(vendor))
        return _filter_circuits_with_orders(
            circuits, self.snapshots.where(F.isnull(ORDER_NUMBER))
        )

    def _orders(self) -> DataFrame:
        return (
            latest_orders(self.snapshots)
            if self.stored_orders is None
            else self.stored_orders
        )

    def _circuits(self, condition: Column) -> DataFrame:
        return deduplicate_circuits(self.master.where(condition)).selectExpr(
            *CIRCUIT_COLUMNS
        )

    def _modelled(self, months: Months) -> DataFrame:
        return self._circuits(
            months.within() & F.rtrim(DIVISION).isin(list(self.divisions))
        )

    def _with_orders(
        self, months: Months, condition: Column, label_cols: Sequence[str]
    ) -> DataFrame:
        orders_df = self._orders().where(domain.has_order() & condition)
        orders = NarrowSide.of(
            orders_df.select(CIRCUIT_ID, STATUS, ORDER_NUMBER, START_DATE, *label_cols),
            [CIRCUIT_ID],
        )
        return orders.joined_to(
            replace(self, master=orders.candidates(self.master))._modelled(months)
        )


def _filter_circuits_with_orders(
    circuits: DataFrame, orders_df: DataFrame
) -> DataFrame:
    return circuits.join(
        orders_df.select(CIRCUIT_ID).distinct(), CIRCUIT_ID, "left_semi"
    )


def merge_actuals(
    log_df: DataFrame, snapshots: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Backfill the log's null ``actual`` from the circuit's last completed order, recording the source in ``origin``.

    ``previous_df`` is the result of the previous merge. Its backfilled durations are retained if the order has
    since been dropped from the reports.
    """
    closed_df = latest_orders(snapshots).where(
        domain.has_order() & domain.is_valid_duration() & F.isnotnull(CIRCUIT_ID)
    )
    latest_df = first_row(
        closed_df, [CIRCUIT_ID], [F.desc(COMPLETION_DATE), F.desc(ORDER_NUMBER)]
    )
    df = join_lookup(log_df, latest_df.select(CIRCUIT_ID, DURATION), [CIRCUIT_ID])
    backfill = F.col(DURATION)
    if previous_df is not None:
        prior_actuals_df = previous_df.where(F.col("origin") == "merged").select(
            ROW_ID, F.col("actual").alias("kept")
        )
        df = df.join(prior_actuals_df, ROW_ID, "left")
        backfill = F.coalesce(DURATION, "kept")
    origin = (
        F.when(F.isnotnull("actual"), "logged")
        .when(backfill.isNotNull(), "merged")
        .otherwise("open")
    )
    return df.withColumns(
        {"origin": origin, "actual": F.coalesce("actual", backfill)}
    ).select(*log_df.columns, "origin")
