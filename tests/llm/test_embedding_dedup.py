from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import compute_components
from wakeline.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from wakeline.llm.product_quantiser import (
    ProductQuantiser,
    find_nearest_centroids,
    choose_num_subspaces,
)
from wakeline.llm.queries import similar_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force_components(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    return compute_components(
        {
            vec_id: set(np.flatnonzero(mask).tolist()) - {vec_id}
            for vec_id, mask in enumerate(adjacency)
        }
    )


def collect_components(result_df) -> dict[int, tuple[int, int]]:
    rows = result_df.collect()
    assert len(rows) == len({row.vec_id for row in rows})
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return {row.vec_id: (row.component_id, row.n_links) for row in rows}


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            vectors,
            3 * make_vectors_at_cosine(vectors, rng.uniform(0.945, 0.96, 2000), rng),
        ]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = find_near_duplicate_vectors(df, sample_size=1000)
    actual = collect_components(result_df)
    expected = brute_force_components(vectors)
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    recall = sum(n_links for _, n_links in actual.values()) / sum(
        n_links for _, n_links in expected.values()
    )
    assert recall >= 0.98
    assert measure_recall(df, result_df, F.col("vec_id") >= 0) == pytest.approx(recall)


@pytest.fixture(scope="module")
def wide(spark):
    """Return a DataFrame of 256-dimensional vectors and their expected connected components.

    The vectors lie in a 32-dimensional subspace and form pairs just above the similarity threshold.
    """
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((4000, 32)))
    vectors = np.vstack(
        [vectors, make_vectors_at_cosine(vectors, np.full(4000, 0.950001), rng)]
    )
    vectors = vectors @ np.linalg.qr(rng.standard_normal((256, 32)))[0].T
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    return spark.createDataFrame(table), brute_force_components(vectors)


def test_finds_all_pairs_in_high_dimensional_input_much_larger_than_sample(wide):
    df, expected = wide
    actual = collect_components(find_near_duplicate_vectors(df, sample_size=512))
    assert sum(n_links for _, n_links in actual.values()) == 8000
    assert actual == expected


def test_lower_recall_target_holds_out_of_sample(wide):
    df, expected = wide
    actual = collect_components(
        find_near_duplicate_vectors(df, recall=0.99, sample_size=512)
    )
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in expected)
    assert sum(n_links for _, n_links in actual.values()) / 8000 >= 0.98


def test_quantiser_prunes_most_high_dimensional_pairs_without_false_negatives(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.standard_normal((3000, 768)))
    vectors = np.vstack(
        [vectors, make_vectors_at_cosine(vectors[:300], np.full(300, 0.950001), rng)]
    )
    quantiser = ProductQuantiser.fit(
        vectors[1000:3000], 4, choose_num_subspaces(768), 0.95, 1.0
    )
    members = vectors[:1000][
        find_nearest_centroids(vectors[:1000], quantiser.centres) == 0
    ]
    codes, errors = quantiser.encode(members, np.zeros(len(members), int))
    candidate_mask = quantiser.shortlist(0, codes, errors, vectors, 0.95)
    assert (
        candidate_mask[members @ vectors.T >= 0.95].all()
        and candidate_mask.mean() < 0.001
    )

    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert collect_components(
        similar_embeddings(spark, str(tmp_path))
    ) == brute_force_components(vectors)


def test_dense_cluster_with_border_points_and_duplicates_matches_brute_force(
    no_broadcast,
):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.standard_normal((500, 24)))
    cluster = make_vectors_at_cosine(
        np.tile(background[0], (300, 1)), rng.uniform(0.96, 1, 300), rng
    )
    angles = np.arange(12) * 0.25
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    vectors = rng.permutation(
        np.vstack([background, cluster, arc, np.tile(cluster[:3], (20, 1))])
    )
    df = no_broadcast.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert collect_components(
        find_near_duplicate_vectors(df, recall=1.0, block_nodes=40)
    ) == brute_force_components(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (22, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["id", "kept", "vector"], F.lit("x"))
    )
    expected = {vec_id: (vec_id, 0) for vec_id in range(len(invalid))} | dict.fromkeys(
        [20, 21, 22], (20, 2)
    )
    assert collect_components(find_near_duplicate_vectors(df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
