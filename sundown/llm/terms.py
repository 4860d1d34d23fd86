"""Extract terms (words and stems) from texts and select those that discriminate one class of documents."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.llm.batches import (
    TokenizedTexts,
    map_slices,
    apply_text_udf,
    sorted_distinct,
    to_utf8_bytes,
)
from sundown.llm.columns import TEXT
from sundown.llm.fitting import collect_sample

STEM_LENGTHS = (4, 5, 6, 7)
STEM_SUFFIX = "*"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"

MIN_LIFT = 12
# Minimum log-likelihood ratio. Fewer than one in exp(MIN_EVIDENCE) terms reaches it by chance.
MIN_EVIDENCE = 10
MAX_CANDIDATE_TERMS = 16_384
WORDS_PER_DOCUMENT = 5


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term vocabulary, and the text and term indices for every term of each distinct word in a text.

    A word's terms are its lowercase form and its stems. A stem is a prefix of four to seven characters that is
    shorter than the word, followed by ``*``.
    """
    tokenized, word_terms = _tokenize_and_stem(texts)
    encoded = word_terms.dictionary_encode()
    text_indices, word_indices = _distinct_text_word_pairs(
        tokenized, np.ones(len(tokenized.vocabulary), bool)
    )
    term_indices = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(tokenized.vocabulary))[:, word_indices]
    )
    return (
        encoded.dictionary,
        np.broadcast_to(text_indices, term_indices.shape)[term_indices >= 0],
        term_indices[term_indices >= 0],
    )


def find_terms(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and lowest term index for each distinct word in a text that matches any of ``terms``."""
    tokenized, word_terms = _tokenize_and_stem(texts)
    term_indices = (
        pc.index_in(word_terms, pa.array(terms, pa.string()))
        .fill_null(len(terms))
        .to_numpy()
    )
    term_indices = term_indices.reshape(
        1 + len(STEM_LENGTHS), len(tokenized.vocabulary)
    ).min(axis=0)
    text_indices, word_indices = _distinct_text_word_pairs(
        tokenized, term_indices < len(terms)
    )
    return text_indices, term_indices[word_indices]


def select_discriminative_terms(sample_df: DataFrame, limit: int) -> list[str]:
    """Select terms that predict ``label`` (a probability) in a sample of at most ``limit`` texts, strongest first.

    A term is skipped if every positive text containing it already has ``WORDS_PER_DOCUMENT`` words covered by stronger
    terms. Otherwise every rare word in a positive text with many near-duplicates would appear predictive.
    """
    candidates = _select_candidate_terms(sample_df)
    table, text_indices, term_indices = collect_terms(sample_df, candidates, limit)
    is_positive = table["label"].to_numpy()[text_indices] > 0.5
    text_indices = text_indices[is_positive]
    term_indices = term_indices[is_positive]
    sort_order = np.argsort(term_indices, kind="stable")
    posting_lists = np.split(
        text_indices[sort_order],
        np.searchsorted(term_indices[sort_order], np.arange(1, len(candidates))),
    )
    coverage_counts = np.zeros(len(table), int)
    selected_terms = []
    for term, postings in zip(candidates, posting_lists):
        if (coverage_counts[postings] < WORDS_PER_DOCUMENT).any():
            np.add.at(coverage_counts, postings, 1)
            selected_terms.append(term)
    return selected_terms


def collect_terms(
    sample_df: DataFrame, terms: list[str], limit: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Collect at most ``limit`` rows without the text column, plus the row and term indices of ``terms`` matches."""

    def find_term_indices(texts: pa.Array) -> pa.Array:
        text_indices, term_indices = find_terms(texts, terms)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), term_indices.astype(np.int32)
        )

    table = collect_sample(
        sample_df.withColumn(
            "terms", apply_text_udf(find_term_indices, "array<int>")
        ).drop(TEXT),
        limit,
    )
    matches = table["terms"].combine_chunks()
    return (
        table,
        pc.list_parent_indices(matches).to_numpy(),
        matches.flatten().to_numpy(),
    )


def _tokenize_and_stem(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokenized texts and the terms of their vocabulary.

    Terms are concatenated in vocabulary-sized blocks: whole words first, then one block per stem length. A stem is
    null if the word is too short for it.
    """
    cleaned_texts = pa.array(
        [text.translate(PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(texts)],
        pa.string(),
    )
    tokenized = TokenizedTexts.of(pc.ascii_lower(cleaned_texts))
    normalized_words = pc.utf8_lower(
        pc.utf8_trim(tokenized.vocabulary, UNICODE_PUNCTUATION)
    )
    return tokenized, pa.concat_arrays(
        [
            normalized_words,
            *(_extract_stems(normalized_words, length) for length in STEM_LENGTHS),
        ]
    )


def _distinct_text_word_pairs(
    tokenized: TokenizedTexts, vocabulary_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word index) pairs for words in ``vocabulary_mask``, sorted by text."""
    token_mask = vocabulary_mask[tokenized.codes]
    packed_pairs = sorted_distinct(
        (tokenized.owners()[token_mask] << 32) + tokenized.codes[token_mask]
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_SUFFIX, ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _select_candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return terms at least ``MIN_LIFT`` times as frequent in positive texts, ranked by log-likelihood ratio."""
    positive_share = sample_df.agg(
        F.try_divide(F.sum(F.col("label") * F.length(TEXT)), F.sum(F.length(TEXT)))
    ).first()[0]
    if positive_share is None or not 0 < positive_share < 1:
        return []
    counts_df = map_slices(
        sample_df.select(TEXT, "label"),
        _count_terms,
        "term string, positive double, negative double",
    )
    counts_df = counts_df.groupBy("term").agg(
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative")
    )
    positive = F.col("positive")
    negative = F.col("negative")
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / (positive + negative) / expected_share)
        ).otherwise(0)
        for count, expected_share in (
            (positive, positive_share),
            (negative, 1 - positive_share),
        )
    )
    high_lift_df = counts_df.where(
        positive / positive_share >= MIN_LIFT * negative / (1 - positive_share)
    )
    most_specific_first = F.col("term").endswith(STEM_SUFFIX), -F.length("term"), "term"
    ranked_df = high_lift_df.where(log_likelihood_ratio >= MIN_EVIDENCE).orderBy(
        -F.round(log_likelihood_ratio, 6), *most_specific_first
    )
    return [row["term"] for row in ranked_df.limit(MAX_CANDIDATE_TERMS).collect()]


def _count_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    terms, text_indices, term_indices = extract_terms(rows[TEXT])
    labels = rows["label"].to_numpy()[text_indices]
    positive, negative = (
        np.bincount(term_indices, weights, len(terms)).astype(float)
        for weights in (labels, 1 - labels)
    )
    return pa.record_batch({"term": terms, "positive": positive, "negative": negative})
