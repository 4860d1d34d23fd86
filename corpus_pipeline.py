"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns, including extra ones,
and all accept an empty DataFrame. See the operators' docstrings for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from sundown.llm.language import LanguageModel, filter_by_language_score
from sundown.llm.line_dedup import remove_duplicate_lines
from sundown.llm.near_dedup import drop_near_duplicates
from sundown.llm.packing import pack_chunks
from sundown.llm.queries import fit_mixture, read_corpus_table, build_token_chunks
from sundown.sources.files import resolve_output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or whose passages match no known language. Fill null ``lang``."""
    return filter_by_language_score(docs, LanguageModel.train(docs), mixed=True)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in one document. Drop documents left blank."""
    return remove_duplicate_lines(docs, keep_emptied=False)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Empty texts and null ids are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens in the target domain and source proportions. Null sources count as one source."""
    return fit_mixture(docs, read_corpus_table(spark, sf_dir, "labels")).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ``ids`` into sequences of 4096. Long texts are chunked; empty ones yield only their end token.

    Returns one row per chunk with its ``sequence_id`` and ``offset``; ``packing.assemble_sequences`` concatenates them.
    """
    return pack_chunks(build_token_chunks(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage's result is written as Parquet to ``<output>/<stage>``, which must not exist yet, and then read back.
    ``output`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir)
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
