"""Row numbering, top-N selection and deduplication within groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.execution import materialize

ROWS_PER_RANGE = 1_000_000
# Maximum number of duplicate key hashes to broadcast.
MOST_REPEATED_KEYS = 4_000_000
# Approximate per-task limits on keys counted and full rows sorted during deduplication.
MOST_COUNTED_KEYS = 250_000
MOST_SORTED_ROWS = 100_000


def row_number_within(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Return the 1-based row number in groups of bounded size; otherwise see ``with_row_number`` and ``top_rows``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def with_row_number(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], rows: int
) -> DataFrame:
    """Add row numbers as ``place`` for groups of any size. ``rows`` is the approximate total; keys must be non-null.

    Inputs too large for one task are range-partitioned, and each partition is offset by the preceding row counts.
    """
    if rows <= ROWS_PER_RANGE:
        return frame.withColumn("place", row_number_within(keys, order))
    partitioned_df = frame.repartitionByRange(
        math.ceil(rows / ROWS_PER_RANGE), *keys, *order
    )
    range_keys = [*keys, "_range"]
    # Materialize so that counts and row numbers use the same partition boundaries, which can change on recomputation.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.cast("int").alias("_before"))
    )
    row_number = F.col("_before") + row_number_within(range_keys, order)
    return partitioned_df.join(offsets_df, range_keys).select(
        *frame.columns, row_number.alias("place")
    )


def top_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row numbers in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    """
    return frame.withColumn("place", row_number_within(keys, order)).where(
        F.col("place") <= limit
    )


def first_row(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return (
        frame.withColumn("_place", row_number_within(keys, order))
        .where("_place = 1")
        .drop("_place")
    )


def deduplicate_by_key(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Unlike ``distinct``, this compares only the keys and allows column pruning. A scan of the keys finds the
    duplicates, and only their rows are sorted and shuffled; if there are too many duplicate keys to broadcast, all
    rows are. A unique key with a hash collision is sorted with the duplicates and retained. Counting and sorting
    use partitions of bounded size. The input is counted and then scanned three times.
    """
    row_count = frame.count()
    key_hash = F.xxhash64(*keys)
    hashes_df = _in_parts(
        frame.select(key_hash.alias("_repeated")),
        ["_repeated"],
        row_count,
        MOST_COUNTED_KEYS,
    )
    dup_hashes_df = materialize(
        hashes_df.groupBy("_repeated").count().where("count > 1")
    )
    dup_key_count, dup_row_count, max_rows_per_key = dup_hashes_df.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()

    def deduplicate(df: DataFrame, num_rows: int) -> DataFrame:
        # A skewed key that would exceed the partition size is better reduced to one row per task before the shuffle.
        fits_partition = dup_key_count and max_rows_per_key <= MOST_SORTED_ROWS
        return first_row(
            _in_parts(df, keys, num_rows, MOST_SORTED_ROWS) if fits_partition else df,
            keys,
            keys[:1],
        )

    if dup_key_count > MOST_REPEATED_KEYS:
        return deduplicate(frame, row_count)
    join_condition = key_hash == F.col("_repeated")
    unique_df, duplicates_df = (
        frame.join(F.broadcast(dup_hashes_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(deduplicate(duplicates_df, dup_row_count))


def _in_parts(
    frame: DataFrame, keys: Sequence[str], rows: int, part_rows: int
) -> DataFrame:
    """Repartition by key if ``rows`` exceeds ``part_rows``, scaling the partition count with the row count."""
    if rows <= part_rows:
        return frame
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(math.ceil(rows / part_rows), parallelism), *keys)
