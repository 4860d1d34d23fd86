"""Column names and expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
WHITESPACE = " \t\n\v\f\r"


def text_or_empty(text: Column | str = TEXT) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str = TEXT) -> Column:
    """Make text safe for Python tasks by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def text_hash(text: Column | str = TEXT) -> Column:
    """Hash the text to distinguish rows with the same id without shuffling the full text."""
    return F.xxhash64(text_or_empty(text))


def uniform(seed: str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def join_doc_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join documents to their results, returning the structs ``row`` and ``verdict`` (null if unmatched).

    ``results_df`` is narrow and has at most one row per ``doc_id`` and ``text_hash``. It grows with the corpus, so it
    isn't broadcast; a shuffle hash join avoids sorting the texts. The structs prevent column name collisions.
    """
    wrapped_docs_df = docs_df.select(F.struct("*").alias("row"))
    results_df = results_df.select(F.struct("*").alias("verdict")).hint("shuffle_hash")
    same_id = F.col(f"row.{DOC_ID}").eqNullSafe(F.col(f"verdict.{DOC_ID}"))
    return wrapped_docs_df.join(
        results_df,
        same_id & (text_hash(f"row.{TEXT}") == F.col("verdict.text_hash")),
        "left",
    )
