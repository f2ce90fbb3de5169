from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents
from wakeline.llm.sharding import shard_by_bytes, write_shards


def make_skewed_df(spark):
    """Build rows of 16 to 115 bytes with a skewed rank column.

    A third of the rows share one rank, and the rest are distributed very unevenly.
    """
    rank = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.pow(F.col("id") - 900, 3).cast("long")
    )
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("x"), F.col("id") % 100).alias("text"),
        rank.alias("rank"),
    )


def collect_in_order(sharded_df) -> list:
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    return rows


@pytest.mark.parametrize(
    ("order", "shards", "tolerance"),
    [(None, 7, 0.001), ("rank", 7, 0.0), ("rank", 2, 0.001)],
)
def test_shard_boundaries_are_within_tolerance(spark, order, shards, tolerance):
    rows = collect_in_order(
        shard_by_bytes(make_skewed_df(spark), shards, order, tolerance)
    )
    assert sorted(row.doc_id for row in rows) == list(range(20_000))
    end_offsets = list(
        accumulate(
            sum(row.size for row in rows if row.shard == shard)
            for shard in range(shards)
        )
    )
    target_size = end_offsets[-1] / shards
    assert all(
        abs(end - target_size * shard) <= max(tolerance * target_size, 115 / 2)
        for shard, end in enumerate(end_offsets, 1)
    )
    if order:
        ranks = [(row.rank is not None, row.rank or 0) for row in rows]
        assert ranks == sorted(ranks)


def test_zero_tolerance_shards_match_global_sort(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "é" * rng.choice([0, 3, 40, 2_000]))
        for doc_id in rng.sample(range(-(10**9), 10**9), 900)
    ]
    sorted_rows = sorted(rows)
    offsets = [0, *accumulate(len(text.encode()) + 16 for _, text in sorted_rows)]
    bounds = [
        min(
            range(len(offsets)), key=lambda i: abs(offsets[i] - offsets[-1] * shard / 7)
        )
        for shard in range(8)
    ]
    expected = [
        (row[0], shard)
        for shard, (start, end) in enumerate(pairwise(bounds))
        for row in sorted_rows[start:end]
    ]
    actual = collect_in_order(
        shard_by_bytes(documents(spark, rows), 7, "doc_id", tolerance=0)
    )
    assert [(row.doc_id, row.shard) for row in actual] == expected


def test_sharding_shuffles_once_and_is_independent_of_input_partitioning(spark):
    sharded_df = shard_by_bytes(make_skewed_df(spark), 5)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert collect_in_order(sharded_df) == collect_in_order(
        shard_by_bytes(make_skewed_df(spark).repartition(5, "text"), 5)
    )
    assert collect_in_order(sharded_df) != collect_in_order(
        shard_by_bytes(make_skewed_df(spark), 5, seed=1)
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "y" * 300_000),
        *[(60, "again")] * 30,
        (None, "a"),
        (None, None),
    ]
    df = documents(spark, input_rows).withColumns(
        dict.fromkeys(["size", "shard", "major"], F.lit("mine"))
    )
    write_shards(shard_by_bytes(df, 40), str(tmp_path / "shards"))
    rows = collect_in_order(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert all(
        row.size == len((row.text or "").encode()) + 16 and row.major == "mine"
        for row in rows
    )
    assert all(0 <= row.shard < 40 for row in rows)


def test_handles_empty_input_and_single_shard(spark):
    assert shard_by_bytes(documents(spark, []), 4).collect() == []
    assert [
        row.shard
        for row in collect_in_order(
            shard_by_bytes(documents(spark, enumerate("abcde")), 1)
        )
    ] == [0] * 5
