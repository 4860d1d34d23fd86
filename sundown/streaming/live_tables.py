"""Tables maintained incrementally from streams.

Each function stores its table and checkpoint under ``folder`` and returns the table once all available data is
processed. Calling it again with the same folder resumes from the checkpoint. Writes are idempotent, so replaying
a batch after a restart has no effect. No watermark is set, because rows can arrive arbitrarily late.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown import domain
from sundown.domain import CIRCUIT_KEY, DIVISION, DURATION, MONTH, PREDICTION
from sundown.functions import errors
from sundown.models.imported import with_predictions
from sundown.operators.categories import UNKNOWN
from sundown.operators.columns import clean_values
from sundown.operators.extracts import ORDER_COLUMNS, get_latest_orders
from sundown.operators.predictions import PREDICTED
from sundown.sources.stored import StoredTable
from sundown.streaming.runner import run_stream

BATCHES_PER_COMPACTION = 64


def _read_or_empty(table: StoredTable, template_df: DataFrame) -> DataFrame:
    """Read the table with the columns of ``template_df``, or return an empty DataFrame if it doesn't exist yet."""
    return (
        table.read().select(*template_df.columns)
        if table.exists()
        else table.spark.createDataFrame([], template_df.schema)
    )


def _deduplicate_circuit_months(df: DataFrame) -> DataFrame:
    """Deduplicate rows by circuit and month.

    Streaming ``dropDuplicates`` shuffles every row by key, so exact duplicates are first removed within each
    Arrow batch. Otherwise, a row delivered millions of times would skew the shuffle and stall one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(CIRCUIT_KEY)
    )


def current_orders(
    snapshots_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Upsert each order's latest state, at a cost proportional to batch size rather than table size.

    Each micro-batch appends its latest row per order, and ``read_orders`` selects the latest overall (merge-on-read).
    Every ``compact_every`` batches, the table is compacted to remove superseded rows.
    """
    table = StoredTable(snapshots_df.sparkSession, f"{folder}/table")

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.append(get_latest_orders(batch_df))
        if (batch_id + 1) % compact_every == 0:
            table.replace(read_orders(table))

    orders_df = clean_values(snapshots_df.select(*ORDER_COLUMNS)).where(
        domain.has_order()
    )
    run_stream(
        table.spark,
        orders_df.writeStream.foreachBatch(upsert),
        f"{folder}/checkpoint",
        trigger_interval,
    )
    return (
        read_orders(table)
        if table.exists()
        else _read_or_empty(
            table, orders_df.withColumn(DURATION, domain.order_duration_days())
        )
    )


def read_orders(table: StoredTable) -> DataFrame:
    """Return the latest row per order from the table maintained by ``current_orders``."""
    return get_latest_orders(table.read())


def _maintain_totals(
    totals_df: DataFrame, folder: str, trigger_interval: str | None
) -> DataFrame:
    table = StoredTable(totals_df.sparkSession, f"{folder}/table")
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    run_stream(table.spark, writer, f"{folder}/checkpoint", trigger_interval)
    return _read_or_empty(table, totals_df)


def monthly_circuit_counts(
    master_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Aggregate circuit count and mean margin by month and division, after deduplicating by circuit and month."""
    division = F.coalesce(F.nullif(F.rtrim(DIVISION), F.lit("")), F.lit(UNKNOWN))
    totals_df = (
        _deduplicate_circuit_months(
            master_df.select(
                *CIRCUIT_KEY,
                division.alias("division"),
                domain.margin().alias("margin"),
            )
        )
        .groupBy(MONTH, "division")
        .agg(F.count("*").alias("circuits"), F.avg("margin").alias("mean_margin"))
    )
    return _maintain_totals(totals_df, folder, trigger_interval)


def monthly_errors(
    feedback_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Aggregate the deployed model's bias, MAE, RMSE and high-error count by month."""
    predicted_and_actual = F.col(PREDICTION), F.col(DURATION)
    totals_df = (
        clean_values(feedback_df.select(MONTH, PREDICTION, DURATION))
        .dropna()
        .groupBy(MONTH)
        .agg(
            *errors.regression_metrics(*predicted_and_actual),
            *errors.bias_metrics(*predicted_and_actual),
        )
        .select(MONTH, "n", "bias", "mae", "rmse", "high_errors")
    )
    return _maintain_totals(totals_df, folder, trigger_interval)


def scored_circuits(
    master_df: DataFrame,
    weights_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append the imported models' mean prediction per circuit and month. Only three columns reach the state store."""
    circuits_df = clean_values(master_df).withColumn("margin", domain.margin())
    scored_df = with_predictions(circuits_df, weights_df).select(
        *CIRCUIT_KEY, PREDICTED
    )
    writer = (
        _deduplicate_circuit_months(scored_df)
        .writeStream.format("parquet")
        .option("path", f"{folder}/table")
    )
    run_stream(master_df.sparkSession, writer, f"{folder}/checkpoint", trigger_interval)
    return master_df.sparkSession.read.schema(scored_df.schema).parquet(
        f"{folder}/table"
    )
