from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS
from wakeline.llm.arrays import splitmix64
from wakeline.llm.corpus import cycling_weights
from wakeline.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    permute,
    compute_shard_counts,
)

SCHEMA = "doc_id long, source string, text string"


def make_document(doc_id: int, source: str | None, n_words: int) -> tuple:
    return doc_id, source, " ".join(f"{doc_id}:{i}" for i in range(n_words))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([10, 100, 890], [3, 1, 1], 1000, 3) == [30, 300, 670]
    assert compute_capped_targets([500, 0, 500, 7], [1, 2, 3, 0], 1000, 3) == [
        250,
        0,
        750,
        0,
    ]
    assert compute_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutations_are_one_to_one_and_differ_by_key(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first.tolist() not in (second.tolist(), list(range(size)))


def test_shard_counts_vary_around_weights_and_sum_to_quotas():
    quotas = np.array([5000, 0, 3000, 2003, 1])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_counts(shard, quotas, 100, 0) for shard in range(101))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist() and counts.min() == 0
    assert counts.sum(axis=1).tolist() == [100] * 100 + [4]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 3 < counts[:100, 0].std() < 10


def test_usage_matches_reference_loop_over_packed_blocks(spark):
    rows = [
        make_document(doc_id, "ab"[doc_id % 5 == 0], doc_id % 23)
        for doc_id in range(200)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = Counter()
    sort_keys = dict(
        df.selectExpr(
            "doc_id", "xxhash64(0, struct(doc_id, source, xxhash64(text)))"
        ).collect()
    )
    for source_index, source in enumerate("ab"):
        shuffled = sorted(
            (row for row in rows if row[1] == source), key=lambda row: sort_keys[row[0]]
        )
        tokens = [doc_id for doc_id, _, text in shuffled for _ in text.split()]
        n_full_blocks, stream = len(tokens) // 16, []
        for epoch in range(3):
            key = splitmix64(
                splitmix64(np.full(n_full_blocks, source_index << 32 | epoch))
            )
            for block in [
                *permute(
                    np.arange(n_full_blocks), np.full(n_full_blocks, n_full_blocks), key
                ),
                n_full_blocks,
            ]:
                stream += tokens[16 * block : 16 * block + 16]
        expected.update(stream[: sum(doc_id % 23 for doc_id in range(200)) // 2])
    usage_df = mix_sources(df, {"a": 1, "b": 1}, block_size=16, shard_blocks=10).usage()
    assert Counter(dict(usage_df.select("doc_id", "taken").collect())) == expected


def test_usage_blocks_and_passages_are_consistent(no_broadcast):
    rows = [make_document(n, "hot", 1 + n % 40) for n in range(300)] + [
        make_document(300, "hot", 3000)
    ]
    rows += [make_document(400 + n, "small", 25) for n in range(6)] + [
        make_document(500 + n, None, 70) for n in range(60)
    ]
    rows += [make_document(600, "unwanted", 10)]
    df = no_broadcast.createDataFrame(rows, SCHEMA)
    settings = {
        "weights": {"hot": 1, "small": 2, None: 3},
        "block_size": 16,
        "shard_blocks": 50,
    }
    mix = mix_sources(df, **settings)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()

    total = sum(row.size for row in usage)
    targets = {
        "small": 450,
        "hot": (total - 450) / 4,
        None: (total - 450) * 3 / 4,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in usage} == targets
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == math.floor(
            target
        )
    assert all(
        row.taken <= math.ceil(row.target / row.source_size) * row.size for row in usage
    )

    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    ) == Counter({r[0]: r.taken for r in usage})
    assert max(token_counts.values()) == 3
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != 16
    )
    assert partial_block_counts <= Counter(
        {row.source: math.ceil(row.target / row.source_size) for row in usage}
    )
    assert (
        mix.passages()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning(cast(")
        == 0
    )
    assert (
        Counter(token for row in mix.passages().collect() for token in row.text.split())
        == token_counts
    )
    assert Counter(
        mix_sources(df.repartition(5), **settings).usage().collect()
    ) == Counter(usage)


def test_edge_case_and_duplicate_rows_are_treated_as_separate_documents(spark):
    rows = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "no id"),
        *[(20, "a", "one two")] * 3,
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["key", "size", "row"], F.lit("mine"))
    )
    mix = mix_sources(df, cycling_weights, share=2, block_size=4)
    assert "Broadcast" not in mix.spans._jdf.queryExecution().executedPlan().toString()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, _, text in rows]
    assert Counter(row[:2] + (row.taken,) for row in mix.usage().collect()) == Counter(
        (*s, 2 * s[1]) for s in sizes
    )
    expected = [
        (*row, "mine", "mine", "mine") for row, (_, size) in zip(rows, sizes) if size
    ]
    assert Counter(map(tuple, mix.passages().collect())) == Counter(expected * 2)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_produces_empty_mix(spark, rows):
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), cycling_weights)
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mix.passages().collect() == []
