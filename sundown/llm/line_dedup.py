"""Deduplicate lines across documents, using only DataFrame operations.

Duplicate detection shuffles only hashes, ids and positions, and produces a small bitmap per document. The texts are
shuffled once, when the bitmaps are applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.columns import (
    DOC_ID,
    TEXT,
    WHITESPACE,
    text_hash,
    text_or_empty,
    uniform,
    join_doc_results,
)

N_CHARS = "n_chars"
MIN_LINE_LENGTH = 20
MIN_DOCUMENT_FREQUENCY = 3
# Lines are keyed by a 128-bit hash; 64 bits would collide in a large corpus.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
SAMPLES_PER_PARTITION = 200
HOT_KEYS_PER_PARTITION = 8


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to remove.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lower-casing A-Z. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in the document with
    the largest id, which retains all its occurrences.

    ``keep`` maps ``n`` to a 64-bit word whose bit ``i`` is set if line ``64 * n + i`` is kept. All-ones words are
    omitted, as are documents with only such words.

    Null and empty texts count as one empty line. Rows that share an id count as one document, but each text gets its
    own bitmap. Null is a valid id and sorts lowest. Empty input gives empty output. Other columns are ignored.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_length))
    hot_key_stats = F.broadcast(_aggregate_frequent_lines(occurrences))

    # Range partitioning co-locates all rows of a hash, and the sort puts the occurrences to keep first.
    sort_order = [F.desc(DOC_ID), "position"]
    hash_window = Window.partitionBy(*LINE_HASH_COLUMNS).orderBy(sort_order[0])
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        occurrences.join(hot_key_stats, LINE_HASH_COLUMNS, "left_anti")
        .repartitionByRange(*LINE_HASH_COLUMNS)
        .sortWithinPartitions(*LINE_HASH_COLUMNS, *sort_order)
        .withColumns(
            {
                "holder": F.dense_rank().over(hash_window),
                "keeper": F.first(DOC_ID).over(hash_window),
            }
        )
        .withColumn("documents", F.max("holder").over(unbounded_window))
    )
    with_stats = ranked.drop("holder").unionByName(
        occurrences.join(hot_key_stats, LINE_HASH_COLUMNS)
    )
    duplicates = with_stats.where(
        (F.col("documents") >= min_documents)
        & ~F.col(DOC_ID).eqNullSafe(F.col("keeper"))
    )

    bitmap_words = duplicates.groupBy(
        DOC_ID, "text_hash", F.shiftright("position", 6).alias("word")
    )
    bitmap_words = bitmap_words.agg(
        F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits")
    )
    bitmap = F.map_from_entries(F.array_sort(F.collect_list(F.struct("word", "bits"))))
    return bitmap_words.groupBy(DOC_ID, "text_hash").agg(bitmap.alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``document`` (all input columns, with only the kept lines), ``n_lines`` and ``n_dropped`` for each row.

    If every line is removed, the text becomes empty. A null text stays null.
    """
    joined = join_doc_results(docs, bitmaps).select(
        "row", "verdict.keep", _lines(f"row.{TEXT}").alias("lines")
    )
    words_sql = "transform(sequence(0, shiftright(size(lines) - 1, 6)), word -> coalesce(keep[word], -1L))"
    keep_flags = F.expr(
        f"flatten(transform({words_sql}, bits -> transform(sequence(0, 63), bit -> bit_get(bits, bit) = 1)))"
    )
    filtered_text = F.array_join(
        F.zip_with("lines", keep_flags, lambda line, flag: F.when(flag, line)), "\n"
    )
    text = F.when(F.isnull("keep"), F.col(f"row.{TEXT}")).otherwise(filtered_text)
    return joined.select(
        F.col("row").withField(TEXT, text).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr(
            "coalesce(aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits)), 0L)"
        ).alias("n_dropped"),
    )


def remove_duplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENT_FREQUENCY,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, preserving the input columns.

    If ``n_chars`` is present, it is recomputed for modified documents. If ``keep_emptied`` is false, modified documents
    with only whitespace left are dropped; otherwise every row is kept.
    """
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))
    if not keep_emptied:
        cleaned = cleaned.where(
            (F.col("n_dropped") == 0)
            | (F.btrim(f"document.{TEXT}", F.lit(WHITESPACE)) != "")
        )
    if N_CHARS in docs.columns:
        document = F.col("document")
        length = F.when(
            F.col("n_dropped") > 0,
            F.length(document[TEXT]).try_cast(docs.schema[N_CHARS].dataType),
        )
        cleaned = cleaned.withColumn(
            "document", document.withField(N_CHARS, length.otherwise(document[N_CHARS]))
        )
    return cleaned.select("document.*")


def _lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select(DOC_ID, text_hash().alias("text_hash"), TEXT)
    lines = texts.select(
        DOC_ID, "text_hash", F.posexplode(_lines(TEXT)).alias("position", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(
        F.length("line") >= min_length
    )
    # lower() is many times faster than translate(), but would also case-fold non-ASCII letters.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line"))
    lines = lines.withColumn(
        "key",
        key.otherwise(
            F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS]
    return lines.select(*hashes, DOC_ID, "text_hash", "position")


def _aggregate_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Return the exact document frequency (``documents``) and largest document id (``keeper``) of each hot key.

    Hot keys are line hashes frequent enough to skew a partition, capped at a few per partition. They use map-side
    aggregation instead of the sort. They are detected by sampling, which affects only the execution path for a line,
    never whether it is removed.
    """
    num_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_rate = SAMPLES_PER_PARTITION * num_partitions / max(occurrences.count(), 1)
    sample_counts = (
        occurrences.where(
            uniform("probe", DOC_ID, "text_hash", "position") < sample_rate
        )
        .groupBy(*LINE_HASH_COLUMNS)
        .count()
    )
    hot_keys = sample_counts.where(
        F.col("count") >= SAMPLES_PER_PARTITION / HOT_KEYS_PER_PARTITION
    )
    hot_keys = hot_keys.orderBy(F.desc("count")).limit(
        HOT_KEYS_PER_PARTITION * num_partitions
    )
    hot_key_docs = (
        occurrences.join(F.broadcast(hot_keys), LINE_HASH_COLUMNS, "left_semi")
        .select(*LINE_HASH_COLUMNS, DOC_ID)
        .distinct()
    )
    return materialize(
        hot_key_docs.groupBy(*LINE_HASH_COLUMNS).agg(
            F.count("*").alias("documents"), F.max(DOC_ID).alias("keeper")
        )
    )
