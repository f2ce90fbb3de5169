"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm import random_indexing, toxicity
from wakeline.llm.quality import (
    MultilayerPerceptron,
    QualityClassifier,
    fit_quality_classifier,
    fit_temperature,
)
from wakeline.llm.random_indexing import learn_word_vectors
from wakeline.llm.toxicity import fit_chain, with_seeded_categories
from wakeline.llm.training import sample_labelled_examples, sigmoid
from wakeline.llm.words import ALPHANUMERIC, WordSpans

TOXICITY_CATEGORIES = ["rude", "menacing", "toxic"]
TOXICITY_LABEL_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


def make_toxicity_example(doc_id: int) -> tuple[str, tuple[int, int, int]]:
    rng = random.Random(doc_id)
    rude = doc_id % 7 == 0
    menacing = doc_id % 11 == 0
    words = generate_text(doc_id, rng.choice([8, 60, 400])).split()
    words += [rng.choice(["Blorp", "snark!"])] * rude + [f"grumbl{doc_id}"] * menacing
    return " ".join(rng.sample(words, len(words))), (
        int(rude),
        int(menacing),
        int(rude or menacing),
    )


def make_quality_example(doc_id: int) -> tuple[str, int]:
    words = generate_text(doc_id, 30 + doc_id % 90).split()
    corrupted_texts = {
        0: "### ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(w for w in words[:6] for _ in range(12)),
    }
    return (
        (corrupted_texts[doc_id % 10], 0)
        if doc_id % 10 in corrupted_texts
        else (" ".join(words), 1)
    )


def test_training_sample_is_bounded_weighted_and_deduplicated(spark):
    docs_df = documents(
        spark,
        [
            *((n, f"text {n}") for n in range(100)),
            *((n, "copy") for n in (100, 101, 101)),
            (102, None),
        ],
    )
    labels = [
        *((n, 0) for n in range(100)),
        (100, 1),
        (101, 1),
        (101, 0),
        (102, 1),
        (103, None),
        (None, 1),
        (999, 1),
    ]
    sample = sample_labelled_examples(
        docs_df, spark.createDataFrame(labels, "doc_id long, bad int"), ["bad"], 20
    ).collect()
    assert (
        sorted((row.targets, row.weight) for row in sample)
        == [([0], 5.0)] * 20 + [([1], 1.0)] * 2
    )
    assert {row.text for row in sample if row.targets == [1]} == {"copy", ""}


def test_chain_predicts_categories_of_held_out_texts(spark, monkeypatch):
    fit_calls = []
    original_fit = toxicity._LogisticModel.fit
    docs_df = documents(spark, [(n, make_toxicity_example(n)[0]) for n in range(1200)])
    labels_df = spark.createDataFrame(
        [(n, *make_toxicity_example(n)[1]) for n in range(800)], TOXICITY_LABEL_SCHEMA
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            toxicity._LogisticModel,
            "fit",
            lambda *args: fit_calls.append((args, original_fit(*args)))
            or fit_calls[-1][1],
        )
        chain = fit_chain(
            sample_labelled_examples(docs_df, labels_df, TOXICITY_CATEGORIES),
            TOXICITY_CATEGORIES,
        )

    for row in chain.score(docs_df.filter("doc_id >= 800")).collect():
        assert (
            tuple(int(probability >= 0.5) for probability in row.categories)
            == make_toxicity_example(row.doc_id)[1]
        )
        assert (row.toxicity, row.toxic) == (
            row.categories.toxic,
            row.categories.toxic >= 0.5,
        )
    assert chain.links[-1].of_earlier.min() > 1

    # The second classifier must train on out-of-fold predictions, each from the model that gave that fold zero weight.
    oof_predictions = fit_calls[4][0][2][:, 0]
    for (presence, _, upstream_probs, _, weight), fold_model in fit_calls[1:4]:
        assert 0.2 < np.mean(weight == 0) < 0.5
        assert np.array_equal(
            oof_predictions[weight == 0],
            fold_model.predict(presence, upstream_probs)[weight == 0],
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(5000, 200_000)),
        *[(50, generate_text(5000, 200_000) + " BLORP")] * 2,
    ]
    scored_df = chain.score(documents(spark, rows).withColumn("toxic", F.lit("mine")))
    assert [row.toxic for row in scored_df.select("toxic").collect()] == [False] * (
        len(rows) - 2
    ) + [True] * 2


def test_weak_features_accumulate_only_within_window_and_are_not_diluted_by_padding(
    spark,
):
    weak_terms = [f"{number}odd" for number in range(100, 140)]
    term_labels = (
        [(word, toxic) for word in weak_terms for toxic in (1, 1, 1, 1, 0)]
        + [("blorp", 1)] * 80
        + [("", 0)] * 1500
    )
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {word}")
            for n, (word, _) in enumerate(term_labels)
        ],
    )
    labels_df = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(term_labels)],
        "doc_id long, toxic int",
    )
    chain = fit_chain(
        sample_labelled_examples(docs_df, labels_df, ["toxic"]), ["toxic"]
    )

    short_text = generate_text(5000, 20)
    long_text = generate_text(5001, 100_000)
    weak_phrase = " ".join(weak_terms[:5])
    scattered_text = f" {generate_text(5002, 200)} ".join(weak_terms)
    texts = [
        f"{short_text} {weak_phrase}",
        f"{long_text} {weak_phrase}",
        f"{weak_phrase} {long_text}",
        f"{long_text} blorp",
        scattered_text,
        *weak_terms,
    ]
    p_adjacent, p_suffix, p_prefix, p_strong, p_scattered, *p_single_terms = (
        chain.probabilities(pa.array(texts))[:, 0]
    )
    assert min(p_suffix, p_prefix) >= p_adjacent >= 0.5 and p_strong >= 0.5
    assert p_scattered == max(p_single_terms) < p_adjacent


@pytest.mark.parametrize("window", [1, 3, 50])
def test_chain_matches_naive_sliding_window_reference(window):
    rng = random.Random(1)
    vocabulary = ["aa", "bb", "cc", "dd", "grumble", "grumbly", "x", "y", "z"]
    terms = ["aa", "bb", "cc", "dd", "grumble"]
    feature_ids = [
        *WordSpans.of(pa.array(terms), ALPHANUMERIC).hashes().view(np.int64),
        int.from_bytes(b"grumb", "little"),
    ]
    weights = [[rng.random() * 2 for _ in feature_ids] for _ in range(2)]
    models = [
        toxicity._LogisticModel(np.array(weights[n]), np.full(n, 1.5), np.array([-3.0]))
        for n in range(2)
    ]
    texts = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(200)]

    def compute_expected_probs(words: list[str]) -> list[float]:
        windows = [words[start : start + window] for start in range(len(words) + 1)]
        presence = [
            [
                *(term in span for term in terms),
                any(word.startswith("grumb") for word in span),
            ]
            for span in windows
        ]
        probs = []
        for model_weights in weights:
            max_score = max(
                sum(weight for weight, present in zip(model_weights, flags) if present)
                for flags in presence
            )
            probs.append(1 / (1 + math.exp(3 - max_score - 1.5 * sum(probs))))
        return probs

    chain = toxicity.ToxicityClassifierChain(
        ("kind", "toxic"), pa.array(feature_ids, pa.int64()), tuple(models)
    )
    actual = chain.probabilities(
        pa.array([", ".join(words).upper() for words in texts]), window
    )
    assert np.allclose(actual, list(map(compute_expected_probs, texts)))


def test_seed_words_assign_categories_only_to_toxic_examples(spark):
    examples_df = spark.createDataFrame(
        [("a Blorp.", [1]), ("a blorp", [0]), ("blorpish", [1])],
        "text string, targets array<int>",
    )
    seeded_df = with_seeded_categories(
        examples_df, {"rude": ["blorp"], "menacing": ["grumble"]}
    )
    assert [row.targets for row in seeded_df.collect()] == [
        [1, 0, 1],
        [0, 0, 0],
        [0, 0, 1],
    ]


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["the cat sleeps", "the dog sleeps", "BUY now !!!", None, "alone"] * 5
        ),
    )
    vectors = learn_word_vectors(docs_df)
    assert np.array_equal(
        vectors.table, learn_word_vectors(docs_df.repartition(5)).table
    )
    cat, dog, now = vectors.pool(pa.array(["cat", "dog", "now"]))
    assert np.allclose(cat, dog) and not np.allclose(cat, now, atol=0.1)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    vectors = random_indexing.WordVectors(
        np.random.default_rng(1).standard_normal((5000, 8), np.float32)
    )
    texts = pa.array([generate_text(1, 100), "", generate_text(2, 7)])
    expected = vectors.pool(texts)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    assert np.allclose(vectors.pool(texts), expected, atol=1e-5)


def test_quality_scores_match_naive_reference(spark):
    rng = np.random.default_rng(1)
    vectors = random_indexing.WordVectors(
        rng.standard_normal((5000, 4), np.float32) / 4
    )
    centres, hidden_weights, biases, output_weights = (
        rng.uniform(-1, 1, size) for size in (9, (6, 9), 6, 6)
    )
    network = MultilayerPerceptron(
        centres,
        rng.uniform(0.5, 1, 9),
        hidden_weights.T,
        biases,
        output_weights,
        np.array([0.3]),
    )

    def embed_word(word: str) -> np.ndarray:
        (shape,), (bucket,), _ = random_indexing._compute_word_keys(
            pa.array([word]), 5000 - 8**4
        )
        return vectors.table[shape].astype(float) + vectors.table[bucket]

    def compute_expected_score(text: str) -> float:
        embeddings = [embed_word(word) for word in text.split()]
        mean = sum(embeddings) / len(embeddings)
        sq_dists = [math.dist(*pair) ** 2 for pair in pairwise(embeddings)]
        std = math.sqrt(
            sum(math.dist(embedding, mean) ** 2 for embedding in embeddings)
            / len(embeddings)
        )
        rms_dist = math.sqrt(sum(sq_dists) / len(sq_dists))
        similarity = sum(math.exp(-4 * d) for d in sq_dists) / len(sq_dists)
        features = [
            *mean,
            math.hypot(*mean),
            std,
            rms_dist,
            similarity,
            math.log(1 + len(embeddings)),
        ]
        inputs = [
            (value - centre) / scale
            for value, centre, scale in zip(features, network.centre, network.scale)
        ]
        hidden = [
            max(0, sum(weights * inputs) + bias)
            for weights, bias in zip(hidden_weights, biases)
        ]
        return 1 / (1 + math.exp(-(sum(output_weights * hidden) + 0.3) / 2.5))

    texts = [make_quality_example(doc_id)[0] for doc_id in range(12)]
    scored_rows = (
        QualityClassifier(vectors, network, 2.5)
        .score(documents(spark, enumerate(texts)))
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(compute_expected_score, texts)), abs=1e-5
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    target = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, target, np.ones(20_000)) == pytest.approx(
        3, rel=0.08
    )


def test_quality_classifier_generalizes_and_scores_edge_case_rows(spark):
    docs_df = documents(spark, [(n, make_quality_example(n)[0]) for n in range(900)])
    labels_df = spark.createDataFrame(
        [(n, make_quality_example(n)[1]) for n in range(600)],
        "doc_id long, quality int",
    )
    classifier = fit_quality_classifier(
        sample_labelled_examples(docs_df, labels_df, ["quality"]),
        learn_word_vectors(docs_df),
    )
    held_out_rows = classifier.score(docs_df.filter("doc_id >= 600")).collect()
    assert (
        np.mean(
            [
                row.predicted == make_quality_example(row.doc_id)[1]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 100) + " junk###" * 100_000),
        (1, ""),
    ]
    scored_rows = (
        classifier.score(documents(spark, rows).withColumn("score", F.lit("mine")))
        .drop("text")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        scored_rows[0].score
        == pytest.approx(scored_rows[1].score)
        == scored_rows[-1].score
    )
    assert scored_rows[-2].predicted == 0


def test_classifiers_accept_all_rows_when_training_set_is_empty(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    examples_df = sample_labelled_examples(
        empty_df, spark.createDataFrame([], TOXICITY_LABEL_SCHEMA), TOXICITY_CATEGORIES
    )
    chain = fit_chain(examples_df, TOXICITY_CATEGORIES)
    classifier = fit_quality_classifier(examples_df, learn_word_vectors(empty_df))
    assert [
        (row.toxic, row.predicted)
        for row in classifier.score(chain.score(docs_df)).collect()
    ] == [(False, 1)] * 2
    assert chain.score(empty_df).collect() == classifier.score(empty_df).collect() == []
