from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    compute_components,
    documents,
    generate_text,
)
from wakeline.llm import crowds, tasks
from wakeline.llm import jaccard_join as module
from wakeline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.shingles import compute_shingle_sets


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    return compute_components(
        {
            id_a: {
                id_b
                for id_b, b in shingle_sets.items()
                if id_a != id_b and a and 5 * len(a & b) >= 4 * len(a | b)
            }
            for id_a, a in shingle_sets.items()
        }
    )


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def collect_clusters(result_df) -> dict[int, tuple[int, int]]:
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.class_id, row.n_links) for row in rows}


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 4),
        generate_text(2, 5),
        generate_text(3, 500),
        "a b " * 20,
    ]
    assert list(map(len, compute_shingle_sets(pa.array(texts), 5))) == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("crowd", [4, 24])
def test_dense_clusters_chains_duplicates_and_edge_cases_match_brute_force(
    no_broadcast, monkeypatch, crowd
):
    monkeypatch.setattr(tasks, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(module, "_CROWD_NODES", crowd)
    monkeypatch.setattr(crowds, "_SHINGLES_PER_RANGE", 1000)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *(apply_word_edits(base_text, 1 + seed % 4, seed) for seed in range(70)),
        *[base_text] * 40,
        *(f"{passage} {generate_text(100 + seed, seed)}" for seed in range(30)),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 90, 9)),
        *(generate_text(200 + seed, 40) for seed in range(20)),
        generate_text(3, 30_000),
        generate_text(3, 30_000) + " end",
        generate_text(3, 30_000) + " " + generate_text(4, 9_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))
    df = documents(no_broadcast, texts.items()).withColumns(
        dict.fromkeys(["node", "id", "class_id"], F.lit("x"))
    )
    assert collect_clusters(jaccard_join(df, block_nodes=8)) == brute_force_clusters(
        texts
    )


def test_threshold_is_inclusive_and_duplicate_ids_count_as_one_document(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(words[-83:])),
    ]
    rows += [
        rows[1],
        (2, rows[1][1].lower()),
        (None, rows[0][1]),
        (4, generate_text(1, 30)),
        (4, generate_text(2, 30)),
    ]
    assert collect_clusters(jaccard_join(documents(spark, rows))) == {
        1: (1, 1),
        2: (1, 1),
        3: (3, 0),
        4: (4, 0),
    }


def test_skips_pairwise_verification_for_dense_clusters_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_verify", lambda tile, forest: 1 / 0)
    rows = [
        (seed, apply_word_edits(generate_text(1, 300), 1, seed)) for seed in range(200)
    ]
    rows += [
        (seed, f"{generate_text(2, 200)} {generate_text(seed, 60)}")
        for seed in range(1000, 1600)
    ]
    expected = dict.fromkeys(range(200), (0, 199)) | {
        seed: (seed, 0) for seed in range(1000, 1600)
    }
    assert (
        collect_clusters(jaccard_join(documents(spark, rows), block_nodes=16))
        == expected
    )


def make_templated_text(doc_id: int, n_unique_words: int) -> str:
    return " ".join(
        [
            *(f"own{doc_id}x{i}" for i in range(n_unique_words)),
            *(f"t{i}" for i in range(174)),
        ]
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_most_templated_pages_are_pruned_before_verification(spark, monkeypatch, count):
    verified_count = spark.sparkContext.accumulator(0)
    verify = module._verify
    monkeypatch.setattr(
        module,
        "_verify",
        lambda tile, forest: verified_count.add(len(tile)) or verify(tile, forest),
    )
    pages_df = documents(
        spark,
        [
            (doc_id, make_templated_text(doc_id, 22 + doc_id % 20))
            for doc_id in range(count)
        ],
    )
    assert collect_clusters(jaccard_join(pages_df)) == {
        doc_id: (doc_id, 0) for doc_id in range(count)
    }
    assert verified_count.value <= count / 10


def test_pruning_preserves_all_matches_between_templated_pages(no_broadcast):
    texts = {doc_id: make_templated_text(doc_id, doc_id % 50) for doc_id in range(150)}
    assert collect_clusters(
        jaccard_join(documents(no_broadcast, texts.items()), block_nodes=16)
    ) == brute_force_clusters(texts)


def test_prefixes_are_shortened_until_expected_and_measured_recall_are_met():
    assert LSHForest().prefix_length({8: 1000}) == 5
    assert LSHForest().prefix_length({8: 998, 3: 2}) == 3
    assert LSHForest(recall=0.9).prefix_length({8: 950, 2: 50}) == 8
    assert LSHForest(threshold=0.5).prefix_length({}) == 1
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)


def test_measured_recall_matches_expected_recall():
    forest = LSHForest(recall=0.9, trees=4)
    match_lengths = forest._sign(
        pa.array([generate_text(seed, 54) for seed in range(2000)])
    )[3]
    for prefix_length in (3, 5, 8):
        assert np.mean(match_lengths >= prefix_length) == pytest.approx(
            forest.expected_recall(prefix_length), abs=0.04
        )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_word_edits(text, 1, 1)),
        (9, text),
        (2, generate_text(2, 50)),
        (3, None),
        (None, text),
    ]
    df = documents(spark, rows).withColumns({"kept": F.lit("mine"), "id": F.lit(0)})
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert deduplicated_df.select("doc_id", "kept").orderBy("doc_id").collect() == [
        (n, "mine") for n in (None, 2, 3, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
