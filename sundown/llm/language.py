"""Language identification with a byte-level network that is trained on labelled documents and scores the full text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.llm.batches import apply_text_udf, to_utf8_bytes
from sundown.llm.byte_network import FILTERS_PER_WIDTH, KERNEL_WIDTHS, ByteNetwork
from sundown.llm.columns import DOC_ID, TEXT
from sundown.llm.familiarity import NgramCoverageModel, is_letter
from sundown.llm.fitting import collect_sample, stratified_sample

LANG = "lang"
UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Email addresses, URLs, keys and numbers, which carry no language signal.
NON_PROSE_PATTERN = r"[!-~]*(?:[0-9@]|://)[!-~]*"
WINDOW_BYTES = 128
# Windows overlap just enough for every convolution filter to cover every position.
STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
TRAINING_WINDOWS_PER_TEXT = 8


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None
    familiarity: NgramCoverageModel | None

    @classmethod
    def train(
        cls,
        labelled_docs: DataFrame,
        max_documents: int = 4000,
        filters_per_width: int = FILTERS_PER_WIDTH,
    ) -> Self:
        """Train on the ``text`` and ``lang`` of at most ``max_documents`` documents, balanced across languages.

        Each document contributes up to eight evenly spaced windows. Rows with a null language or no letters are
        ignored; if none remain, the model has no languages. ``doc_id`` is used only for sampling.
        """
        sampled_docs = stratified_sample(
            labelled_docs.select(DOC_ID, TEXT, F.col(LANG).cast("string")),
            max_documents,
            LANG,
            [DOC_ID, TEXT],
        )
        windows_col = apply_text_udf(_sample_training_windows, "binary").alias("bytes")
        sample = collect_sample(
            sampled_docs.where(F.col(TEXT).rlike(LETTER_PATTERN)).select(
                LANG, "draw", windows_col
            ),
            max_documents,
        )
        if not len(sample):
            return cls([], None, None)
        languages, labels = np.unique(sample[LANG].to_pylist(), return_inverse=True)
        windows = np.frombuffer(
            b"".join(sample["bytes"].to_pylist()), np.uint8
        ).reshape(-1, WINDOW_BYTES)
        labels = np.repeat(
            labels, pc.binary_length(sample["bytes"]).to_numpy() // WINDOW_BYTES
        )
        network = ByteNetwork.train(windows, labels, filters_per_width)
        return cls(languages.tolist(), network, NgramCoverageModel.fit(windows, labels))

    def predict(self, text: Column | str = TEXT) -> Column:
        """Predict the language of each text, as a struct of ``lang_pred``, ``score`` and ``recognised``.

        ``score`` is the predicted language's mean probability over all windows, weighted by letter count.
        ``recognised`` is the same weighted mean of each window's top probability, so it stays high for text that mixes
        known languages. A window that fails the n-gram coverage check contributes 0 to it, however few languages the
        model has. Email addresses, URLs and words with digits are ignored unless no other word has a letter.

        Null texts, texts without letters, and all texts if the model has no languages, get ``und`` with both scores 0.
        Ties go to the language that sorts first. The result depends only on the text, regardless of its length.
        """
        return apply_text_udf(
            self._predict, "lang_pred string, score double, recognised double", text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions, (scores, recognised) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, LETTER_PATTERN))
        if self.network and len(valid_indices):
            windows, offsets = _extract_windows(texts.take(valid_indices))
            weighted_probs = self.network.probabilities(windows) * is_letter(
                windows
            ).sum(axis=1, keepdims=True)
            in_distribution = self.familiarity.accepts(
                windows, weighted_probs.argmax(axis=1)
            )
            votes = np.add.reduceat(weighted_probs, offsets)
            predictions[valid_indices] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[valid_indices] = votes.max(axis=1) / votes.sum(axis=1)
            recognised[valid_indices] = np.add.reduceat(
                weighted_probs.max(axis=1) * in_distribution, offsets
            ) / votes.sum(axis=1)
        fields = [pa.array(predictions, pa.string()), scores, recognised]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "recognised"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, mixed: bool = False
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, filling a null ``lang`` with the prediction.

    With ``mixed``, also keep texts that mix known languages, using the most likely one as the prediction. In both
    modes, drop texts whose ``recognised`` score is below ``min_score``, such as gibberish or unseen languages.

    Other values are unchanged, and ``lang`` is not added if the input lacks it. A model with no languages can't score
    texts, so it drops only those without letters.
    """
    if not model.languages:
        return docs.where(F.col(TEXT).rlike(LETTER_PATTERN))
    # The generator blocks predicate pushdown, so inference runs once per text for both the filter and the label.
    scored_docs = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(model.predict()))
    )
    is_confident = (
        F.col("recognised") if mixed else F.least("score", "recognised")
    ) >= min_score
    filtered_docs = scored_docs.where(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    )
    row = F.col("row")
    if LANG in docs.columns:
        row = row.withField(
            LANG,
            F.coalesce(
                row[LANG], F.col("lang_pred").try_cast(docs.schema[LANG].dataType)
            ),
        )
    return filtered_docs.select(row.alias("row")).select("row.*")


def _strip_non_prose(texts: pa.Array) -> pa.Array:
    """Remove non-prose tokens from each text, unless that would leave it with no letters."""
    prose = pc.replace_substring_regex(texts, NON_PROSE_PATTERN, "")
    return pc.if_else(pc.match_substring_regex(prose, LETTER_PATTERN), prose, texts)


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded sliding windows over the lower-cased texts, and the index of each text's first window."""
    values = to_utf8_bytes(pc.utf8_lower(_strip_non_prose(texts)))
    counts = np.array([len(value) // STRIDE + 1 for value in values])
    padded = b"".join(
        (b" " + value).ljust((count - 1) * STRIDE + WINDOW_BYTES)
        for value, count in zip(values, counts)
    )
    starts = STRIDE * np.arange(counts.sum()) + (WINDOW_BYTES - STRIDE) * np.repeat(
        np.arange(len(texts)), counts
    )
    return (
        sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_BYTES)[starts],
        np.cumsum(counts) - counts,
    )


def _sample_training_windows(texts: pa.Array) -> pa.Array:
    windows, offsets = _extract_windows(texts)
    samples = (
        text_windows[:: 1 + (len(text_windows) - 1) // TRAINING_WINDOWS_PER_TEXT]
        for text_windows in np.split(windows, offsets[1:])
    )
    return pa.array([sample.tobytes() for sample in samples], pa.binary())
