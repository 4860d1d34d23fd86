"""Score texts for toxicity using weak supervision: labelling functions, a label model and a linear classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import apply_text_udf
from sundown.llm.columns import DOC_ID, TEXT
from sundown.llm.fitting import descend, sample_texts, sigmoid
from sundown.llm.label_model import LabelModel
from sundown.llm.terms import collect_terms, find_terms, select_discriminative_terms
from sundown.llm.voters import (
    GENERAL_LABELLING_FUNCTIONS,
    MAX_LABELLING_FUNCTIONS,
    LabellingFunction,
    cast_votes,
)

TOXIC = "toxic"
MINED_LEXICONS = 4
TRAINING_STEPS = 600
LEARNING_RATE = 0.2
DROPOUT = 0.3
# L1 and L2 regularization strengths, relative to a loss summed over documents.
SPARSITY, SMALLNESS = 0.1, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the number of distinct words in a text that match each of ``terms``.

    The labelling functions (``voters``) and the label model are kept for inspection.
    """

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: Sequence[LabellingFunction]
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = GENERAL_LABELLING_FUNCTIONS,
        max_documents: int = 20_000,
    ) -> Self:
        """Train on a corpus. ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1) may cover few documents or none.

        1. Mine lexicons from the labelled documents to extend the labelling functions to other languages.
        2. Apply the labelling functions to all documents and fit the label model to the vote pattern counts.
        3. Train the classifier on the label model's posteriors, using the given label where there is one.

        Steps 1 and 3 each sample at most ``max_documents`` texts, half from each class. Null labels and null ids are
        ignored, and an id with several labels is toxic if any is positive. With no training signal, all scores are low.
        """
        gold_labels_df = materialize(
            labels_df.groupBy(DOC_ID).agg(
                F.max((F.col(TOXIC) > 0).cast("double")).alias("label")
            )
        )
        mined_terms = select_discriminative_terms(
            materialize(sample_texts(docs, gold_labels_df, max_documents, "label")),
            max_documents,
        )
        labelling_functions = [
            *labelling_functions,
            *_build_labelling_functions(mined_terms),
        ]
        if len(labelling_functions) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"The distinct ballots are collected, which allows {MAX_LABELLING_FUNCTIONS} voters, not {len(labelling_functions)}"
            )

        votes_df = docs.select(
            DOC_ID,
            apply_text_udf(partial(cast_votes, labelling_functions), "long").alias(
                "ballot"
            ),
        )
        votes_df = materialize(votes_df.join(gold_labels_df, DOC_ID, "left"))
        pattern_counts = votes_df.groupBy("ballot", "label").count().toArrow()
        pattern_counts = pattern_counts.sort_by(
            [("ballot", "ascending"), ("label", "ascending")]
        )
        polarities = np.array([1 if lf.for_toxic else -1 for lf in labelling_functions])
        label_model = LabelModel.fit(
            *(pattern_counts[name].to_numpy() for name in ("ballot", "count", "label")),
            polarities,
        )

        posteriors_df = votes_df.withColumn(
            "label", F.coalesce("label", label_model.posterior_column(F.col("ballot")))
        )
        posteriors_df = posteriors_df.withColumn("likely", F.col("label") >= 0.5)
        sample_df = materialize(
            sample_texts(docs, posteriors_df, max_documents, "likely")
        )
        lexicon_terms = [
            term for lf in labelling_functions if lf.for_toxic for term in lf.terms
        ]
        terms = list(
            dict.fromkeys(
                select_discriminative_terms(sample_df, max_documents) + lexicon_terms
            )
        )
        return cls(
            terms,
            *_fit_logistic_regression(
                *collect_terms(sample_df, terms, max_documents), len(terms)
            ),
            labelling_functions,
            label_model,
        )

    def score(self, text: Column | str = TEXT) -> Column:
        """Return the probability that a text is toxic.

        Each text is scored independently and in full. Null and empty texts get the lowest score.
        """
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_indices, term_indices = find_terms(texts, self.terms)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(text_indices, self.weights[term_indices], len(texts))
            )
        )


def _build_labelling_functions(mined_terms: list[str]) -> list[LabellingFunction]:
    """Build one labelling function per tier of term strength, plus two that require several words from any tier."""
    tiers = np.array_split(np.array(mined_terms, object), MINED_LEXICONS)
    tier_functions = [
        LabellingFunction(f"mined_grade_{tier}", list(terms))
        for tier, terms in enumerate(tiers, 1)
    ]
    return tier_functions + [
        LabellingFunction(f"mined_{count}_words", mined_terms, min_words=count)
        for count in (2, 3)
    ]


def _fit_logistic_regression(
    sample: pa.Table, row_indices: np.ndarray, term_indices: np.ndarray, num_terms: int
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft labels. Weights are non-negative, so adding benign text never lowers a score.

    Each step applies dropout to the term matches. Otherwise the labelling functions' terms would fully explain the
    labels they generated, leaving no weight for co-occurring terms.
    """
    labels, sample_weights = sample["label"].to_numpy(), sample["weight"].to_numpy()
    sample_weights = sample_weights * len(sample) / max(sample_weights.sum(), 1)
    weights = np.zeros(num_terms)
    bias = np.full(1, -2.0)
    rng = np.random.default_rng(0)

    def compute_gradients() -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        keep_mask = rng.random(len(row_indices)) >= DROPOUT
        errors = sample_weights * (
            sigmoid(
                bias
                + np.bincount(
                    row_indices[keep_mask],
                    weights[term_indices[keep_mask]],
                    len(sample),
                )
            )
            - labels
        )
        return [
            np.bincount(
                term_indices[keep_mask], errors[row_indices[keep_mask]], num_terms
            )
            + SPARSITY
            + SMALLNESS * weights,
            errors.sum(),
        ]

    descend([weights, bias], compute_gradients, TRAINING_STEPS, LEARNING_RATE)
    return np.maximum(weights, 0), float(bias[0])
