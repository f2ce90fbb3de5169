"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, "Classifier chains").

Each category has a logistic model whose inputs are word and stem features (``cues``) and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities,
so each model learns how reliable the upstream models are on unseen texts.

Features are binary and have non-negative weights. A long text contains many features by chance, but far
apart, so a window slides over the full text one word at a time and each category uses its highest-scoring
window. Adding text before or after a passage can therefore never lower a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import from_lists, offsets_to_row_indices, to_lists, to_matrix
from wakeline.llm.tasks import (
    Columns,
    map_batches,
    slices,
    text_or_empty,
    with_computed_columns,
)
from wakeline.llm.training import run_adam, sigmoid
from wakeline.llm.words import ALPHANUMERIC, WordSpans
from wakeline.plans.scratch import materialize, scratch_scope

# Common English words used to assign categories to examples labelled toxic.
SEED_WORDS = {
    "threat": ("die", "destroy", "hurt", "kill", "punch", "shoot"),
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "useless",
        "vermin",
        "worthless",
    ),
}

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DOC_FREQUENCY = 2
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
_REGULARISATION_STRENGTH = 0.25
_DROPOUT = 0.3
_TRAINING_STEPS = 200
_WEIGHT_UNIT = 2.0**-30

WINDOW_WORDS = 128
"""Default sliding window size in words. Feature weights are summed only within a window."""


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _extract_features(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and 64-bit feature codes for whole words, then for stems of each length."""
    positions = np.arange(len(words.starts))
    prefixes = words.heads().view(np.int64)
    lengths = words.ends - words.starts
    yield positions, words.hashes().view(np.int64)
    for stem_length in _STEM_LENGTHS:
        long_enough = lengths >= stem_length
        positions = positions[long_enough]
        prefixes = prefixes[long_enough]
        lengths = lengths[long_enough]
        yield positions, prefixes & (1 << 8 * stem_length) - 1


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_occurrences(
    words: WordSpans, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and word position of each vocabulary match, sorted by feature, then position."""
    feature_indices, match_positions = [], []
    for positions, codes in _extract_features(words):
        matches = pc.index_in(codes, vocabulary)
        match_positions.append(
            positions[matches.is_valid().to_numpy(zero_copy_only=False)]
        )
        feature_indices.append(matches.drop_null().to_numpy().astype(np.int64))
    return _distinct_pairs(
        np.concatenate(feature_indices), np.concatenate(match_positions)
    )


def _max_window_scores(
    texts: pa.Array, vocabulary: pa.Array, weights: np.ndarray, window_words: int
) -> np.ndarray:
    """For each text and column of ``weights``, return the maximum sum over the distinct features in any window.

    Only windows that start at a feature occurrence need checking. Each occurrence contributes to a range of
    window starts: from the first that covers it and follows the feature's previous occurrence, up to its own
    position. Sums use fixed-point integers, so a text's score does not depend on other texts in the batch.
    """
    words = _words(texts)
    feature_idx, positions = _find_occurrences(words, vocabulary)
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    prev_positions = np.where(
        np.diff(feature_idx, prepend=-1) == 0, np.roll(positions, 1), -1
    )
    earliest_starts = np.maximum.reduce(
        [prev_positions + 1, positions + 1 - window_words, words.bounds[text_idx]]
    )
    window_starts, first_occurrence, window_idx = np.unique(
        positions, return_index=True, return_inverse=True
    )

    quantised_weights = np.rint(weights[feature_idx] / _WEIGHT_UNIT).astype(np.int64)
    deltas, max_scores = (
        np.zeros((num_rows, weights.shape[1]), np.int64)
        for num_rows in (len(window_starts) + 1, len(texts))
    )
    np.add.at(
        deltas, np.searchsorted(window_starts, earliest_starts), quantised_weights
    )
    np.subtract.at(deltas, window_idx + 1, quantised_weights)
    np.maximum.at(max_scores, text_idx[first_occurrence], deltas.cumsum(axis=0)[:-1])
    return max_scores * _WEIGHT_UNIT


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """A binary feature matrix of ``count`` examples in COO format: example ``rows[i]`` has feature ``cues[i]``."""

    rows: np.ndarray
    cues: np.ndarray
    count: int


@dataclass(frozen=True)
class _LogisticModel:
    """A logistic regression model with one weight per feature, one per upstream category, and a bias."""

    of_cues: np.ndarray
    of_earlier: np.ndarray
    bias: np.ndarray

    def predict(
        self, features: _SparseFeatureMatrix, upstream_probs: np.ndarray
    ) -> np.ndarray:
        return self.probability(
            np.bincount(features.rows, self.of_cues[features.cues], features.count),
            upstream_probs,
        )

    def probability(
        self, feature_scores: np.ndarray, upstream_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(feature_scores + upstream_probs @ self.of_earlier + self.bias)

    @classmethod
    def fit(
        cls,
        features: _SparseFeatureMatrix,
        num_features: int,
        upstream_probs: np.ndarray,
        target: np.ndarray,
        sample_weight: np.ndarray,
    ) -> _LogisticModel:
        """Minimise the weighted log loss plus an L1 penalty, which eliminates redundant features.

        Each step applies dropout to the inputs of positive examples. Otherwise co-occurring features would
        share their weight, and a text containing only one of them would go undetected.
        """
        rng = np.random.default_rng(0)
        prior_odds = (sample_weight @ target + 0.5) / (
            sample_weight @ (1 - target) + 1.5
        )
        model = cls(
            np.zeros(num_features),
            np.zeros(upstream_probs.shape[1]),
            np.log([prior_odds]),
        )

        def compute_gradients() -> list[np.ndarray]:
            keep_mask = (
                rng.random(len(features.rows)) >= _DROPOUT * target[features.rows]
            )
            masked_features = _SparseFeatureMatrix(
                features.rows[keep_mask], features.cues[keep_mask], features.count
            )
            masked_probs = upstream_probs * (
                rng.random(upstream_probs.shape) >= _DROPOUT * target[:, None]
            )
            error = sample_weight * (
                model.predict(masked_features, masked_probs) - target
            )
            feature_gradient = np.bincount(
                masked_features.cues, error[masked_features.rows], num_features
            )
            return [
                feature_gradient + _REGULARISATION_STRENGTH,
                error @ masked_probs + _REGULARISATION_STRENGTH,
                error.sum(keepdims=True),
            ]

        num_steps = _TRAINING_STEPS if sample_weight @ target else 0
        for _ in run_adam(
            [model.of_cues, model.of_earlier, model.bias],
            compute_gradients,
            num_steps,
            rate=0.5,
        ):
            model.of_cues.clip(0, out=model.of_cues)
            model.of_earlier.clip(0, out=model.of_earlier)
        return model


@dataclass(frozen=True)
class ToxicityClassifierChain:
    """A fitted classifier chain whose last category is the overall toxicity label."""

    categories: tuple[str, ...]
    cues: pa.Array
    links: tuple[_LogisticModel, ...]

    def probabilities(
        self, texts: pa.Array, window_words: int = WINDOW_WORDS
    ) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        weights = np.column_stack([model.of_cues for model in self.links])
        scores = _max_window_scores(texts, self.cues, weights, window_words)
        for i, model in enumerate(self.links):
            scores[:, i] = model.probability(scores[:, i], scores[:, :i])
        return scores

    def score(
        self,
        documents: DataFrame,
        threshold: float = 0.5,
        text_col: str = "text",
        window_words: int = WINDOW_WORDS,
    ) -> DataFrame:
        """Add ``toxicity`` (the last category's probability), ``toxic`` and the probabilities of all ``categories``.

        Texts are not truncated. Null or empty text has no features and gets the lowest probabilities. The
        threshold is inclusive. Rows are scored independently without a shuffle, so duplicates are preserved
        and empty input produces empty output. Existing columns with the output names are replaced.
        """
        if window_words < 1:
            raise ValueError("a window needs a word at least")

        def score_batch(texts: pa.Array) -> Columns:
            probs = self.probabilities(texts, window_words).T.copy()
            return (
                probs[-1],
                probs[-1] >= threshold,
                pa.StructArray.from_arrays(list(probs), self.categories),
            )

        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        schema = f"toxicity double, toxic boolean, categories struct<{fields}>"
        return with_computed_columns(
            documents, text_or_empty(text_col), schema, score_batch
        )


def with_seeded_categories(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Expand a binary toxicity label into one target per category, followed by the original label.

    A toxic example belongs to every category for which it contains a seed word. Seed words are not used in scoring.
    """
    toxic_label = F.element_at("targets", -1)
    patterns = (
        rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        for words in seed_words.values()
    )
    category_labels = (
        F.when((toxic_label == 1) & F.col("text").rlike(pattern), 1).otherwise(0)
        for pattern in patterns
    )
    return examples.withColumn("targets", F.array(*category_labels, toxic_label))


@scratch_scope()
def fit_chain(
    examples: DataFrame, categories: Sequence[str], folds: int = 3
) -> ToxicityClassifierChain:
    """Fit a chain on the output of ``training.sample_labelled_examples``, with targets in ``categories`` order.

    Spark counts the features and selects those strongly associated with toxic texts. Feature indices are
    collected to the driver instead of texts. Labels are document-level, so each example is treated as one window.
    A category with no positive examples always scores below 0.5, as does every category if there are no
    examples.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need two folds at least")
    examples = materialize(examples)
    vocabulary = _select_features(examples)

    def vectorise(texts: pa.Array) -> Columns:
        words = _words(texts)
        feature_idx, positions = _find_occurrences(words, vocabulary)
        rows, columns = _distinct_pairs(
            np.searchsorted(words.bounds, positions, "right") - 1, feature_idx
        )
        return [to_lists(columns, np.searchsorted(rows, np.arange(len(texts) + 1)))]

    table = (
        with_computed_columns(examples, F.col("text"), "cues array<int>", vectorise)
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    columns, offsets = from_lists(table["cues"].combine_chunks())
    features = _SparseFeatureMatrix(
        offsets_to_row_indices(offsets), columns.astype(np.int64), len(table)
    )
    targets = to_matrix(table["targets"].combine_chunks(), len(categories))
    sample_weight = table["weight"].to_numpy()
    fold_ids = table["draw"].to_numpy() % folds

    models = []
    out_of_fold_probs = np.zeros_like(targets)
    for i, target in enumerate(targets.T):
        upstream_probs = out_of_fold_probs[:, :i].copy()
        models.append(
            _LogisticModel.fit(
                features, len(vocabulary), upstream_probs, target, sample_weight
            )
        )
        for holdout_mask in (
            fold_ids == fold for fold in range(folds) if i + 1 < len(categories)
        ):
            fold_model = _LogisticModel.fit(
                features,
                len(vocabulary),
                upstream_probs,
                target,
                sample_weight * ~holdout_mask,
            )
            out_of_fold_probs[holdout_mask, i] = fold_model.predict(
                features, upstream_probs
            )[holdout_mask]
    return ToxicityClassifierChain(tuple(categories), vocabulary, tuple(models))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's partial document frequencies, over all texts and over toxic texts."""
    for batch in batches:
        for part in slices(batch["text"]):
            toxic_labels = batch["toxic"][part].to_numpy()
            words = _words(batch["text"][part])
            text_idx = offsets_to_row_indices(words.bounds)
            for positions, codes in _extract_features(words):
                features = pa.array(codes).dictionary_encode()
                rows, columns = _distinct_pairs(
                    text_idx[positions], features.indices.to_numpy()
                )
                yield features.dictionary, np.bincount(columns), np.bincount(
                    columns, toxic_labels[rows]
                )


def _select_features(examples: DataFrame) -> pa.Array:
    """Return the codes of features significantly associated with toxic texts, by log-likelihood ratio."""
    labelled_df = examples.select("text", F.array_max("targets").alias("toxic"))
    total_count, toxic_count = labelled_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    feature_counts_df = (
        map_batches(labelled_df, "feature long, texts int, toxic int", _count_features)
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    class_stats = (
        (F.col("toxic"), base_rate),
        (F.col("texts") - F.col("toxic"), 1 - base_rate),
    )
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / F.col("texts") / prior)).otherwise(0)
        for n, prior in class_stats
    )
    is_candidate = (F.col("toxic") >= _MIN_DOC_FREQUENCY) & (
        F.col("toxic") / F.col("texts") >= (1 + base_rate) / 2
    )
    selected_df = feature_counts_df.filter(
        is_candidate & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    ).select("feature")
    return selected_df.toArrow()["feature"].combine_chunks().sort()
