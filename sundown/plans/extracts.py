"""Queries that extract warehouse data into the training and scoring tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.domain import (
    CIRCUIT_ID,
    CIRCUIT_KEY,
    DIVISION,
    DIVISIONS,
    FEEDBACK_MONTH,
    MONTH,
    ROW_ID,
    TRAINING_MONTHS,
    Months,
)
from sundown.execution import materialize
from sundown.operators.columns import clean_values
from sundown.operators.extracts import (
    deduplicate_circuits,
    latest_orders,
    merge_actuals,
)
from sundown.operators.ranking import deduplicate_by_key
from sundown.plans import inputs
from sundown.session import default_settings
from sundown.sources.schemas import CIRCUIT_MASTER, ORDER_SNAPSHOTS, PREDICTION_LOG
from sundown.sources.stored import StoredTable, concurrent_writer_settings
from sundown.sources.tables import read_table
from sundown.sources.warehouse import run_script

# Limit each task to four years of concurrent month writers; any more would leave too little buffer memory per file.
MOST_OPEN_MONTHS = 48

STAGING_SCRIPT = (
    """
    CREATE OR REPLACE TEMPORARY VIEW IDENTIFIER(:staged) AS
    SELECT * FROM IDENTIFIER(:circuits)
    WHERE prod_yr_mth BETWEEN :first_month AND :last_month AND array_contains(:divisions, rev_loc_div_code)
    """,
    """
    SELECT prod_yr_mth, rev_loc_div_code AS division,
           count(*) AS circuits, count(margin) AS priced_circuits, avg(margin) AS mean_margin
    FROM IDENTIFIER(:staged)
    GROUP BY prod_yr_mth, rev_loc_div_code
    """,
)


def training_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = TRAINING_MONTHS,
    divisions: Sequence[str] = DIVISIONS,
) -> DataFrame:
    """Write the labelled training table: monthly circuit records joined to their completed disconnect orders."""
    table = StoredTable.within(spark, output, "training_extract")
    table.replace(inputs.extracts(spark, data_dir, divisions).labelled(months))
    return table.read()


def closed_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest ground truth: the feedback month's circuits with completed disconnects of valid duration."""
    return inputs.extracts(spark, data_dir).closed()


def scoring_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circuits of the scoring months whose migration has not started."""
    return inputs.extracts(spark, data_dir).unstarted()


def open_orders_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-progress disconnect orders joined to their circuits in the scoring months."""
    return inputs.extracts(spark, data_dir).running()


def vendor_circuits_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored vendor's circuits that have at least one snapshot without a disconnect order."""
    return inputs.extracts(spark, data_dir).of_vendor()


def latest_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state and duration, excluding the most recent report, which may be incomplete."""
    return latest_orders(read_table(spark, data_dir, ORDER_SNAPSHOTS))


def training_set_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Months = FEEDBACK_MONTH,
) -> DataFrame:
    """Append a month of feedback to the stored training set, initialising it from the training extract if needed.

    Each feedback month has its own partition, so a rerun overwrites that month instead of duplicating its rows.
    """
    table = StoredTable.within(spark, output, "training_set", partition="delivery")
    if not table.exists():
        extract = inputs.extracts(spark, data_dir).labelled()
        table.replace(
            extract.selectExpr("'warehouse' AS origin", "*", "'warehouse' AS delivery")
        )
    feedback = inputs.feedback(spark, data_dir).where(months.within())
    table.replace_partitions(
        feedback.selectExpr(
            "'feedback' AS origin", "*", f"'feedback_' || {MONTH} AS delivery"
        )
    )
    return table.read().selectExpr(
        "origin", ROW_ID, f"* EXCEPT (origin, {ROW_ID}, delivery)"
    )


def warehouse_landing(
    spark: SparkSession, origin: str | DataFrame, output: str | None = None
) -> DataFrame:
    """Ingest the circuit table, partitioned by month, and reconcile rows written against rows read for each month.

    ``origin`` is the data directory or a database-backed DataFrame (``Database.table``), which is fetched only once.
    Existing partitions for months absent from the source are left unchanged.

    Each task uses concurrent writers, one per month, so the write does not shuffle or sort the wide rows.
    The data is rebalanced by month first only if there are too many months to keep a writer open for each.
    """
    source = (
        materialize(origin)
        if isinstance(origin, DataFrame)
        else read_table(spark, origin, CIRCUIT_MASTER)
    )
    table = StoredTable.within(spark, output, CIRCUIT_MASTER.name, partition=MONTH)
    source_counts = materialize(
        source.groupBy(MONTH).agg(F.count("*").alias("rows_read"))
    )
    circuits = deduplicate_by_key(clean_values(source), CIRCUIT_KEY)
    if 0 < (num_months := source_counts.count()) <= MOST_OPEN_MONTHS:
        with default_settings(spark, concurrent_writer_settings(num_months)):
            table.replace_partitions(circuits)
    else:
        table.replace_partitions(circuits.hint("rebalance", MONTH))
    target_stats = (
        table.read()
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("rows_written"),
            F.count_distinct("nasp_id").alias("customers"),
            F.sum("total_rev").alias("total_rev"),
        )
    )
    return source_counts.join(target_stats, MONTH, "left")


def staged_period_table(
    spark: SparkSession,
    data_dir: str,
    months: Months = TRAINING_MONTHS,
    divisions: Sequence[str] = DIVISIONS,
    name: str = "staged_period",
) -> DataFrame:
    """Stage a period's circuits as a temporary view for downstream SQL, and summarise them by month and division."""
    source_view = f"{name}_source"
    master = read_table(spark, data_dir, CIRCUIT_MASTER)
    # Duplicates match in every column, so it is safe to filter by division before the deduplication shuffle.
    deduplicate_circuits(
        master.where(F.rtrim(DIVISION).isin(list(divisions)))
    ).createOrReplaceTempView(source_view)
    params = {
        "first_month": months.first,
        "last_month": months.last,
        "divisions": list(divisions),
    }
    return run_script(
        spark, STAGING_SCRIPT, {"circuits": source_view, "staged": name, **params}
    )


def late_actuals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving actual durations from completed orders into the stored prediction log."""
    table = StoredTable.within(spark, output, PREDICTION_LOG.name)
    log, snapshots = (
        read_table(spark, data_dir, source)
        for source in (PREDICTION_LOG, ORDER_SNAPSHOTS)
    )
    table.replace(
        merge_actuals(log, snapshots, table.read() if table.exists() else None)
    )
    return table.read().select(ROW_ID, "run_ts", CIRCUIT_ID, "actual", "origin")
