"""Join helpers that broadcast based on measured size and handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.functions.constants import quoted
from sundown.functions.numeric import row_sum
from sundown.operators.columns import text_columns

BROADCAST_BYTES = 32 << 20
BYTES_PER_FIELD = 16
HEAVY_KEYS = 1000
SALTS = 512
# The number of 64-bit words in the join key bitmap, which caps its broadcast size.
BITMAP_WORDS = 1 << 19
# A hash join cannot spill, so it is only used when the build side is within these per-task and per-key row limits.
MOST_HASHED_ROWS = 1_000_000
MOST_HASHED_PER_KEY = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Left-join a lookup table of scalar columns that has at most one row per key.

    The lookup is materialized and broadcast if its estimated size is small enough. Otherwise both sides are
    shuffled, and the most frequent keys of ``df`` are salted to reduce skew. Finding these hot keys takes an extra
    pass over ``df``, unless ``rows_per_key`` names a lookup column that holds their row counts.
    """
    lookup, size_bytes = _measured(lookup)
    if size_bytes <= broadcast_bytes:
        joined_df = df.join(F.broadcast(lookup), list(keys), "left")
    else:
        key_counts = (
            lookup.withColumnRenamed(rows_per_key, "count")
            if rows_per_key
            else df.groupBy(*keys).count()
        )
        joined_df = _salted_join(df, lookup, keys, key_counts)
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys(df.columns + lookup.columns))
    )


def semi_join(
    df: DataFrame, keys: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the rows with a match in ``keys``. If small enough, ``keys`` is broadcast to filter during the scan."""
    keys, size_bytes = _measured(keys)
    return df.join(
        F.broadcast(keys) if size_bytes <= broadcast_bytes else keys,
        keys.columns,
        "left_semi",
    )


@dataclass(frozen=True)
class NarrowSide:
    """The narrow side of an inner join with a wide DataFrame on ``keys``. It may have any number of ``rows``.

    Shuffling and sorting the wide side dominates the cost of the join. A ``bitmap`` of key hashes acts as a Bloom
    filter that drops unmatched wide rows before the shuffle, and a hash join avoids the sort. ``rows`` is read twice.
    """

    rows: DataFrame
    keys: Sequence[str]
    bitmap: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "NarrowSide":
        word_index, mask = _bitmap_position(keys)
        bitmap = rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits"), F.count("*").alias("_rows")
        )
        return cls(rows, keys, materialize(bitmap))

    def candidates(self, wide_df: DataFrame) -> DataFrame:
        """Pre-filter ``wide_df`` without a shuffle, keeping all matches plus false positives from hash collisions."""
        # Equal values of different types hash differently.
        if wide_df.select(*self.keys).dtypes != self.rows.select(*self.keys).dtypes:
            return wide_df
        word_index, mask = _bitmap_position(self.keys)
        is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
        return wide_df.join(F.broadcast(self.bitmap), is_set, "left_semi")

    def joined_to(self, wide_df: DataFrame) -> DataFrame:
        """Inner-join with a shuffle hash hint, omitted if the narrow side has too many rows per task or per key."""
        spark = wide_df.sparkSession
        num_tasks = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        num_rows, max_per_word = self.bitmap.agg(
            F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.max("_rows"))
        ).first()
        use_hash_join = (
            num_rows / num_tasks <= MOST_HASHED_ROWS
            and max_per_word <= MOST_HASHED_PER_KEY
        )
        return wide_df.join(
            self.rows.hint("shuffle_hash") if use_hash_join else self.rows,
            list(self.keys),
        )


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a row's join key."""
    bit_index = f"pmod(xxhash64({', '.join(map(quoted, keys))}), {64 * BITMAP_WORDS})"
    return F.expr(f"{bit_index} DIV 64"), F.expr(
        f"shiftleft(1L, INT({bit_index} % 64))"
    )


def _measured(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated size in bytes."""
    row_bytes = [
        F.lit(BYTES_PER_FIELD * len(df.columns)),
        *map(F.octet_length, text_columns(df)),
    ]
    df = materialize(df)
    return df, df.agg(F.sum(row_sum(row_bytes))).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Left-join, salting null keys and the ``HEAVY_KEYS`` most frequent keys. Any other key has under 0.1% of the rows."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_key_hashes = (
        key_counts.orderBy(F.desc("count"))
        .limit(HEAVY_KEYS)
        .selectExpr(key_hash)
        .collect()
    )
    is_hot_key = F.expr(
        f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_key_hashes) or 'NULL'})"
    )
    num_salts = F.when(
        is_hot_key | F.expr(" OR ".join(f"isnull({quoted(key)})" for key in keys)),
        SALTS,
    ).otherwise(1)
    # Derive the salt from the row's content, so a retried task sends each row to the same partition.
    salted_df = df.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], "left")
