"""A quality classifier built from pooled random-indexing vectors, a two-layer network and temperature scaling.

For temperature scaling, see Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import rows_to_lists, to_matrix
from wakeline.llm.random_indexing import WordVectors
from wakeline.llm.tasks import Columns, text_or_empty, with_computed_columns
from wakeline.llm.training import run_adam, sigmoid

_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_WEIGHT_DECAY = 3e-4


@dataclass(frozen=True)
class MultilayerPerceptron:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._layers(features)[2]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        target: np.ndarray,
        sample_weight: np.ndarray,
        hidden_units: int,
        seed: int,
    ) -> MultilayerPerceptron:
        """Minimise the weighted log loss over mini-batches. With no training rows, every logit is 0."""
        rng, (num_samples, num_features) = np.random.default_rng(seed), features.shape
        initial_weights = rng.normal(
            0, num_features**-0.5, (num_features, hidden_units)
        )
        parameters = [
            initial_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.zeros(1),
        ]
        if not num_samples:
            return cls(np.zeros(num_features), np.ones(num_features), *parameters)
        network = cls(features.mean(axis=0), features.std(axis=0) + 0.01, *parameters)
        normalised_weight = sample_weight / sample_weight.mean() / _BATCH_SIZE

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(num_samples, size=_BATCH_SIZE)
            inputs, hidden, logits = network._layers(features[batch_indices])
            error = normalised_weight[batch_indices] * (
                sigmoid(logits) - target[batch_indices]
            )
            hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
            return [
                inputs.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
                hidden_error.sum(axis=0),
                error @ hidden + _WEIGHT_DECAY * network.output_weights,
                error.sum(keepdims=True),
            ]

        for _ in run_adam(parameters, compute_gradients, _TRAINING_STEPS, rate=0.01):
            pass
        return network


def fit_temperature(
    logits: np.ndarray, target: np.ndarray, sample_weight: np.ndarray
) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    Targets are smoothed with one pseudo-example per class, so a perfectly classified fold does not cause overconfidence.
    """
    if not len(logits):
        return 1.0
    smoothed = (target * len(target) + 1) / (len(target) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            ((np.logaddexp(0, scaled) - smoothed * scaled) @ sample_weight).argmin()
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier that uses only the document text as input."""

    vectors: WordVectors
    network: MultilayerPerceptron
    temperature: float

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Texts are not truncated. Null text is treated as empty, pooled to a zero vector and scored as usual.
        Rows are scored independently without a shuffle, so duplicates are preserved and empty input gives
        empty output. Existing columns with the same names are replaced.
        """

        def score_batch(texts: pa.Array) -> Columns:
            scores = sigmoid(
                self.network.logits(self.vectors.pool(texts)) / self.temperature
            )
            return scores, (scores >= 0.5).astype(np.int32)

        return with_computed_columns(
            documents,
            text_or_empty(text_col),
            "score double, predicted int",
            score_batch,
        )


def fit_quality_classifier(
    examples: DataFrame, vectors: WordVectors, hidden_units: int = 64, seed: int = 0
) -> QualityClassifier:
    """Fit on the output of ``training.sample_labelled_examples``, collecting pooled vectors rather than text to the driver.

    A fifth of the examples is held out to calibrate the temperature. With no examples, every
    score is 0.5, so nothing is rejected.
    """
    features_df = with_computed_columns(
        examples,
        F.col("text"),
        "features array<double>",
        lambda texts: [rows_to_lists(vectors.pool(texts))],
    )
    table = features_df.select(
        "features", F.element_at("targets", -1).alias("target"), "weight", "draw"
    ).toArrow()
    table = table.sort_by("draw")
    features = to_matrix(table["features"].combine_chunks(), vectors.pooled_width)
    target = table["target"].to_numpy()
    sample_weight = table["weight"].to_numpy()
    is_held_out = table["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    network = MultilayerPerceptron.fit(
        features[~is_held_out],
        target[~is_held_out],
        sample_weight[~is_held_out],
        hidden_units,
        seed,
    )
    temperature = fit_temperature(
        network.logits(features[is_held_out]),
        target[is_held_out],
        sample_weight[is_held_out],
    )
    return QualityClassifier(vectors, network, temperature)
