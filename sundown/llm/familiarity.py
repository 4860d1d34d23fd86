"""Detect out-of-distribution text by n-gram coverage, which a softmax over the known languages cannot do."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep each language's most frequent n-grams until they cover this fraction of its held-out text.
NGRAM_COVERAGE = 0.95
# A window must reach this fraction of the held-out coverage, with a tolerance so that one rare word can't reject it.
MIN_RELATIVE_COVERAGE = 0.5
NGRAM_TOLERANCE = 4


@dataclass(frozen=True)
class NgramCoverageModel:
    """The frequent n-grams of all languages (``grams``) and each language's held-out coverage (``usual``)."""

    grams: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(cls, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Fit each language's vocabulary and coverage from leave-one-out n-gram counts over its distinct windows."""
        frequent_ngrams, coverages = [], []
        for label in range(labels.max() + 1):
            ngrams, letter_mask = _extract_ngrams(
                np.unique(windows[labels == label], axis=0)
            )
            vocabulary, ngram_ids = np.unique(ngrams[letter_mask], return_inverse=True)
            window_counts = np.bincount(
                np.unique(ngram_ids * len(ngrams) + np.nonzero(letter_mask)[0])
                // len(ngrams)
            )
            leave_one_out_counts = (
                window_counts[ngram_ids] - 1 if len(ngram_ids) else np.zeros(1)
            )
            min_count = max(1, np.quantile(leave_one_out_counts, 1 - NGRAM_COVERAGE))
            frequent_ngrams.append(vocabulary[window_counts >= min_count])
            coverages.append((leave_one_out_counts >= min_count).mean())
        return cls(np.unique(np.concatenate(frequent_ngrams)), np.array(coverages))

    def accepts(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each window has enough known n-grams, given its predicted language in ``labels``."""
        ngrams, letter_mask = _extract_ngrams(windows)
        is_known = (
            pc.is_in(ngrams.ravel(), pa.array(self.grams))
            .to_numpy(zero_copy_only=False)
            .reshape(ngrams.shape)
        )
        return (is_known & letter_mask).sum(
            axis=1
        ) + NGRAM_TOLERANCE >= MIN_RELATIVE_COVERAGE * self.usual[
            labels
        ] * letter_mask.sum(
            axis=1
        )


def is_letter(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the letter bytes in lower-cased text: a-z and all non-ASCII bytes."""
    return ((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 127)


def _extract_ngrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return within-word 4-grams (previous, current and next two bytes) as uint32, and a current-byte letter mask."""
    letters = windows * is_letter(windows)
    previous = letters[:, :-3]
    current = letters[:, 1:-2]
    next1 = letters[:, 2:-1]
    next2 = letters[:, 3:]
    return (
        np.stack([previous, current, next1, next2 * (next1 > 0)], axis=2).view(
            np.uint32
        )[..., 0],
        current > 0,
    )
