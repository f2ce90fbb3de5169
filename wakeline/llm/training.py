"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tasks import hash_sample, text_or_empty

MAX_EXAMPLES_PER_CLASS = 10_000
"""Default maximum number of labelled training examples per class."""


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    per_class: int = MAX_EXAMPLES_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Hash-sample full texts with their binary labels, taking at most ``per_class`` per value of the last label.

    The output columns are ``text``, ``targets`` (the labels in the given order), ``weight`` (the number of
    labelled rows the example represents) and ``draw`` (a hash of the text, used to assign folds).

    Rows with a null id or last label are dropped; other null labels are treated as 0. Examples are deduplicated
    by id and by text, preferring label 1 over 0, so a large group of duplicates becomes a single example.
    """
    if per_class < 1:
        raise ValueError("per_class must be positive")
    targets = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(0)) for name in label_cols)
    )
    valid_labels_df = labels.filter(F.col(label_cols[-1]).cast("int").isin(0, 1))
    valid_labels_df = (
        valid_labels_df.groupBy(F.col(id_col).alias("id"))
        .agg(F.max(targets).alias("targets"))
        .dropna()
    )
    class_label = F.element_at("targets", -1)
    class_counts = dict(valid_labels_df.groupBy(class_label).count().collect())

    def sample_class(label: int) -> DataFrame:
        count = class_counts.get(label, 0)
        sample_df = hash_sample(
            valid_labels_df.filter(class_label == label), "id", count, per_class
        )
        return sample_df.withColumn("weight", F.lit(max(1.0, count / per_class)))

    texts_df = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return (
        texts_df.join(F.broadcast(sample_class(0).union(sample_class(1))), "id")
        .groupBy("id", F.struct("targets", "weight").alias("label"))
        .agg(F.max("text").alias("text"))
        .groupBy(F.sha2("text", 256))
        .agg(F.max("label").alias("label"), F.first("text").alias("text"))
        .select("text", "label.*", F.xxhash64("text").alias("draw"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def run_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> Iterator[int]:
    """Update the parameters in place using Adam with linear learning rate decay, yielding after each step."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        yield step
