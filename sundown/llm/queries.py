"""Predefined corpus queries with the signature ``query(spark, data_dir) -> DataFrame``, each over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sundown.llm import line_dedup, packing, secret_scan, sharding
from sundown.llm.columns import DOC_ID, TEXT, text_or_empty
from sundown.llm.domains import DOMAIN, DomainClassifier
from sundown.llm.embedding_dedup import find_embedding_duplicates
from sundown.llm.language import LANG, LanguageModel
from sundown.llm.mixing import SOURCE, Mixture, MixtureTargets
from sundown.llm.near_dedup import find_near_duplicates
from sundown.llm.nearest import nearest_neighbours
from sundown.llm.tokens import resolve_tokenizer_path
from sundown.llm.toxicity import ToxicityModel
from sundown.llm.vectors import VEC_ID

NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
TOKENIZER = "word_bpe_49k.json"
LOW_QUALITY = "low_quality"
# Sample half the tokens without replacement, downweighting low-quality text and upweighting rare languages and sources.
MIXTURE_TARGETS = MixtureTargets(
    domains={LOW_QUALITY: 0.05}, smoothing=0.5, budget=0.5, max_rate=1.0
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to 16 shards of nearly equal byte size, with a checksum of each text."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir).select(
        DOC_ID, sharding.stored_size().alias("size"), checksum
    )
    return sharding.assign_shards(docs, NUM_SHARDS, F.col("size")).selectExpr(
        DOC_ID,
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "byte_offset",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest of strong matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        DOC_ID,
        *(count_spans(rule.kind) for rule in secret_scan.STRONG_RULES),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning total and dropped line counts and a digest of each cleaned text."""
    docs = read_corpus_table(spark, data_dir).select(DOC_ID, TEXT)
    digest = F.sha2(text_or_empty(f"document.{TEXT}"), 256).alias("kept_sha256")
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.select(f"document.{DOC_ID}", "n_lines", "n_dropped", digest)


def group_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its duplicate group, and whether it is kept."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(4) == 2
    prediction = (
        LanguageModel.train(docs.where(~held_out)).predict().alias("prediction")
    )
    return docs.select(DOC_ID, held_out.alias("held_out"), prediction).select(
        DOC_ID, "held_out", "prediction.*"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's position and a checksum of its token ids."""
    return packing.pack_chunks(
        build_token_chunks(read_corpus_table(spark, data_dir)).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 75%) and whether it is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, for each id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col(VEC_ID) % QUERY_SAMPLE_INTERVAL == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )


def compute_mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate under ``MIXTURE_TARGETS``, and sampled copy count."""
    docs = read_corpus_table(spark, data_dir).select(DOC_ID, TEXT, LANG, SOURCE)
    mixture = fit_mixture(docs, read_corpus_table(spark, data_dir, "labels"))
    posteriors = F.map_from_arrays(
        F.lit(mixture.classifier.domains), "posterior"
    ).alias("posteriors")
    rated = mixture.rate_documents(docs)
    return rated.select(
        f"document.{DOC_ID}",
        f"document.{SOURCE}",
        "n_tokens",
        "rate",
        "copies",
        posteriors,
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        DOC_ID, held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenise and chunk documents with ``TOKENIZER``, adding a checksum of each chunk's token ids."""
    return packing.chunk_documents(docs, resolve_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def fit_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a mixture with one low-quality domain and one high-quality domain per language, as covered by ``labels``."""
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .when(F.col("quality") == 1, F.col(LANG))
        .alias(DOMAIN)
    )
    domain_labels = (
        labels.select(DOC_ID, "quality")
        .join(docs.select(DOC_ID, LANG), DOC_ID)
        .select(DOC_ID, domain)
    )
    return Mixture.fit(
        docs, DomainClassifier.train(docs, domain_labels), MIXTURE_TARGETS
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % n_folds
