from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm.bit_sliced_search import top_k

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf, 0.0]]


def brute_force_top_k(
    vectors: dict[int, list[float]],
    query_ids: list[int],
    k: int,
    exclude_own_id: bool = True,
) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(quantised[query_id], vector)), vec_id)
            for vec_id, vector in quantised.items()
            if vec_id != query_id or not exclude_own_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread", [0.004, 1.0, 500_000.0], ids=["many ties", "usual", "huge"]
)
def test_top_k_matches_brute_force_across_blocks(spark, spread):
    vectors = dict(
        enumerate(
            (np.random.default_rng(1).standard_normal((400, 7)) * spread).tolist(), -100
        )
    )
    vectors |= {
        500: [0.0] * 7,
        510: [],
        520: [spread, -spread],
        530: vectors[0],
        531: vectors[0],
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, vectors[1]),
        *zip(range(600, 700, 10), INVALID_VECTORS),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "score", "vector"], F.lit("x"))
    )
    result_df = top_k(
        df.filter("vec_id % 10 = 0"), df, 5, block_rows=150, block_queries=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, [n for n in vectors if n % 10 == 0], 5
    )


@pytest.mark.parametrize("exclude", [True, False])
def test_returns_all_candidates_when_fewer_than_k(spark, exclude):
    vectors = {1: [0.5, -0.25], 2: [-1.0, 0.001], 3: [0.5, -0.25]}
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    result_df = top_k(df, df, 5, exclude_own_id=exclude, block_rows=1)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, [1, 2, 3], 5, exclude
    )


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    df = spark.createDataFrame(
        [(1, [2.0**50, 1 / 256]), (2, [3 / 256, -1 / 256]), (3, [-(2.0**50), 0.0])],
        SCHEMA,
    )
    assert top_k(df.filter("vec_id = 1"), df, 1).collect() == [(1, 1, 2, 3 * 2**58 - 1)]
    with pytest.raises(Exception, match="a score of query 1 does not fit 64 bits"):
        top_k(df.filter("vec_id = 1"), df, 2).collect()
    with pytest.raises(Exception, match="component of vector 4 does not fit"):
        top_k(df, spark.createDataFrame([(4, [1e300, 1.0])], SCHEMA), 1)


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert top_k(df.limit(0), df, 3).count() == top_k(df, df.limit(0), 3).count() == 0
