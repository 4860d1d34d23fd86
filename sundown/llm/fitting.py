"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sundown.llm.columns import DOC_ID, TEXT, uniform, sanitize_text

MAX_CLASSES = 1000


def stratified_sample(
    df: DataFrame, limit: int, label_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Sample up to roughly ``limit`` rows, balanced across the values of ``label_col``, by hashing ``key_cols``.

    Adds ``weight``, the inverse sampling probability, and ``draw``, which ``limit_sample`` uses to enforce the limit.
    """
    df = df.where(F.isnotnull(label_col))
    class_counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has over {MAX_CLASSES} values, too many for the classes of a model"
        )
    weights = [
        F.lit(item)
        for label, count in class_counts
        for item in (label, max(1.0, count * len(class_counts) / limit))
    ]
    df = df.withColumn(
        "weight",
        F.create_map(*weights)[F.col(label_col)] if class_counts else F.lit(1.0),
    )
    return df.withColumn("draw", uniform("sample", *key_cols) * F.col("weight")).where(
        "draw < 1"
    )


def limit_sample(df: DataFrame, limit: int) -> DataFrame:
    return df.orderBy("draw").limit(limit)


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    return limit_sample(df, limit).toArrow()


def sample_texts(
    docs: DataFrame, labels_df: DataFrame, limit: int, label_col: str
) -> DataFrame:
    """Join at most ``limit`` sampled labels to their texts. Only the sample is broadcast, and no text is shuffled."""
    sampled_labels = limit_sample(
        stratified_sample(labels_df, limit, label_col, [DOC_ID]), limit
    )
    return docs.select(DOC_ID, sanitize_text().alias(TEXT)).join(
        F.broadcast(sampled_labels), DOC_ID
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def descend(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
