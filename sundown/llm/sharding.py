"""Split a corpus into contiguous shards of roughly equal byte size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.columns import DOC_ID, TEXT, text_hash, text_or_empty, join_doc_results

SHARD_COLUMNS = ("size", "byte_offset", "shard", "slot")


def stored_size(text: Column | str = TEXT) -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. A null text counts only the separator."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column | None = None, order_by: str = DOC_ID
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` (the zero-based index within the shard) to every row.

    Rows are ordered by ``order_by`` and the total byte range is split evenly. Each row goes to the shard containing
    its midpoint, so no shard deviates from the target size by more than the largest row. Offsets are a running sum
    within each range partition plus the totals of preceding partitions, so no task processes more than one range.
    All columns of ``df`` are shuffled, so pass only those that are needed, with a positive ``size``.

    Null keys sort first. Duplicate keys, rows and texts are not deduplicated: each row gets its own slot, and
    duplicates may land in different shards. A row larger than the target size can leave a shard empty. Empty input
    produces empty output. Input columns with the same names as the four added columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = stored_size() if size is None else F.greatest(size.cast("long"), F.lit(1))
    assigned_df = _with_offsets(
        df.select(
            F.struct("*").alias("row"), df[order_by].alias("key"), size.alias("size")
        )
    )
    assigned_df = assigned_df.withColumn(
        "shard",
        F.expr(
            f"INT((2 * CAST(byte_offset AS DECIMAL(20)) + size) * {num_shards} DIV (2 * all_bytes))"
        ),
    )
    shard_starts_df = assigned_df.groupBy("shard").agg(F.min("position").alias("first"))
    assigned_df = assigned_df.join(F.broadcast(shard_starts_df), "shard").withColumn(
        "slot", F.col("position") - F.col("first")
    )
    return assigned_df.select(
        *_passthrough_columns(df, but=SHARD_COLUMNS), *SHARD_COLUMNS
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write the documents as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Shard assignment uses only ids and sizes. Duplicate rows are all written with the shard and slot of the first.
    """
    sizes_df = docs.select(
        DOC_ID, text_hash().alias("text_hash"), stored_size().alias("size")
    )
    first_assignment = F.min(F.struct("shard", "slot")).alias("place")
    assigned_df = join_doc_results(
        docs,
        assign_shards(sizes_df, num_shards, F.col("size"))
        .groupBy(DOC_ID, "text_hash")
        .agg(first_assignment),
    )
    assigned_df = assigned_df.select(
        *_passthrough_columns(docs, but=["shard", "slot"]), "verdict.place.*"
    ).repartitionById(num_shards, "shard")
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _passthrough_columns(df: DataFrame, but: Sequence[str]) -> list[Column]:
    return [
        F.col("row")[name].alias(name) for name in df.columns if name.lower() not in but
    ]


def _with_offsets(sized_df: DataFrame) -> DataFrame:
    """Add each row's global ``byte_offset`` and zero-based ``position``, and the total size ``all_bytes``."""
    num_partitions = int(sized_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = ["key", "size", "serial"]
    # The serial number lets a skewed key span several partitions. The first materialization avoids rereading the
    # source to sample range bounds. The second keeps totals and running sums on the same ranges, which could
    # otherwise change on recomputation.
    indexed_df = materialize(
        sized_df.withColumn("serial", F.monotonically_increasing_id())
    )
    partitioned_df = materialize(
        indexed_df.repartitionByRange(num_partitions, *sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
    )

    range_totals_df = partitioned_df.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("range")
    range_offsets_df = range_totals_df.select(
        "range",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_columns = {
        "byte_offset": F.col("bytes_before")
        + F.sum("size").over(partition_window)
        - F.col("size"),
        "position": F.col("rows_before") + F.count("*").over(partition_window) - 1,
    }
    return (
        partitioned_df.repartitionById(num_partitions, "range")
        .join(F.broadcast(range_offsets_df), "range")
        .withColumns(offset_columns)
    )
