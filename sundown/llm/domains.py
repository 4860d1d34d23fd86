"""Domain classification: softmax regression on hashed word features, trained from a table of labels."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.llm.batches import (
    TokenizedTexts,
    matrix_to_binary_array,
    binary_array_to_matrix,
    apply_text_udf,
)
from sundown.llm.columns import DOC_ID
from sundown.llm.fitting import collect_sample, descend, sample_texts, softmax

DOMAIN = "domain"
DEFAULT_DOMAIN = "all"
WORD_BUCKETS = 1024
BATCH_SIZE = 256
TRAINING_STEPS = 600
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = 8000,
        seed: int = 0,
    ) -> Self:
        """Train on the texts of at most ``max_documents`` rows of ``labels_df``, which has ``doc_id`` and ``domain``.

        Sampling is balanced across domains, and the true class priors are restored afterwards. Null domains and ids
        without a matching document are ignored; if no examples remain, every text is assigned the domain ``all``.
        """
        texts_df = sample_texts(
            docs_df,
            labels_df.select(DOC_ID, F.col(DOMAIN).cast("string")),
            max_documents,
            DOMAIN,
        )
        features_col = apply_text_udf(
            lambda texts: matrix_to_binary_array(
                _hash_word_features(TokenizedTexts.of(texts)).astype(np.float16)
            ),
            "binary",
        )
        sample = collect_sample(
            texts_df.select(DOMAIN, "weight", "draw", features_col.alias("features")),
            max_documents,
        )
        if not len(sample):
            return cls([DEFAULT_DOMAIN], np.zeros((WORD_BUCKETS, 1)), np.zeros(1))
        domains, first_indices, labels = np.unique(
            sample[DOMAIN].to_pylist(), return_index=True, return_inverse=True
        )
        features = binary_array_to_matrix(sample["features"]).view(np.float16)
        one_hot = np.eye(len(domains))
        weights = np.zeros((WORD_BUCKETS, len(domains)))
        biases = np.zeros(len(domains))
        rng = np.random.default_rng(seed)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            batch = features[batch_indices].astype(np.float64)
            logit_grad = (
                softmax(batch @ weights + biases) - one_hot[labels[batch_indices]]
            ) / BATCH_SIZE
            return [
                batch.T @ logit_grad + WEIGHT_DECAY * weights,
                logit_grad.sum(axis=0),
            ]

        descend([weights, biases], compute_gradients, TRAINING_STEPS, LEARNING_RATE)
        return cls(
            domains.tolist(),
            weights,
            biases + np.log(sample["weight"].to_numpy()[first_indices]),
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's whitespace-delimited token count and its posterior probabilities over ``domains``."""
        tokens = TokenizedTexts.of(texts)
        return tokens.counts(), softmax(
            _hash_word_features(tokens) @ self.weights + self.biases
        )


def _hash_word_features(tokens: TokenizedTexts) -> np.ndarray:
    """Return the square root of the relative term frequency per hash bucket, a unit vector for each non-empty text."""
    flat_indices = tokens.owners() * WORD_BUCKETS + (
        tokens.hashes() % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(
        flat_indices, minlength=len(tokens.counts()) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return np.sqrt(counts / np.maximum(tokens.counts(), 1)[:, None])
