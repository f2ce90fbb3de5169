from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import compute_components
from wakeline.llm import tasks
from wakeline.llm.components import connected_components
from wakeline.llm.tasks import (
    map_tiles,
    repartition_if_underparallelised,
    slices,
    with_computed_columns,
)
from wakeline.llm.words import NON_SPACE, WordSpans


@given(st.lists(st.text("ab \n\0é漢", max_size=40), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_word_spans_match_split_and_hash_without_collisions(texts):
    words = WordSpans.of(pa.array(["skipped", *texts])[1:], NON_SPACE)
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert [actual[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        text.encode().split() for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))
    assert words.positions_in(pa.array(["b", "ab"])).tolist() == [
        {b"b": 0, b"ab": 1}.get(word, -1) for word in actual
    ]


def test_slices_cover_all_values_without_splitting_them():
    texts = pa.array(["aaaa", "", "b" * 50, "cc", "dddddd"])
    assert [texts[batch].to_pylist() for batch in slices(texts, 10)] == [
        ["aaaa", ""],
        ["b" * 50, "cc"],
        ["dddddd"],
    ]
    assert list(slices(texts[:0], 10)) == []


def test_filter_on_computed_column_evaluates_udf_once(spark):
    texts_df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    result_df = with_computed_columns(
        texts_df,
        F.col("text"),
        "one int, two int",
        lambda batch: ([1] * len(batch), [2] * len(batch)),
    )
    assert (
        result_df.filter("one = 1")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_map_tiles_balances_partitions_with_one_shuffle(spark):
    df = spark.range(90).withColumn("tile", F.col("id") % 9)
    sizes_df = map_tiles(
        df, ["tile"], F.col("tile"), "size int", lambda tile: [[len(tile)]]
    )
    assert (
        sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert [
        row[1] for row in sizes_df.groupBy(F.spark_partition_id()).sum("size").collect()
    ] == [30, 30, 30]


def test_connected_components_on_path_star_and_random_graphs(no_broadcast):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1100), 100)
    edges = [*zip(path, path[1:]), *((9999, leaf) for leaf in range(2000, 4000))]
    edges += [tuple(rng.sample(range(-60, 60), 2)) for _ in range(60)]
    adjacency: dict[int, set[int]] = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set()).add(src)
    edges_df = no_broadcast.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [
        (node, root)
        for node, (root, _) in sorted(compute_components(adjacency).items())
        if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


def test_repartitions_only_when_input_has_too_few_splits(spark, tmp_path, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    for name, num_files in {"one": 1, "many": num_cores}.items():
        spark.range(10_000, numPartitions=num_files).write.parquet(str(tmp_path / name))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert repartition_if_underparallelised(single_file_df, "id") is single_file_df

    monkeypatch.setattr(tasks, "_LEAST_TASK_BYTES", 1)
    partition_sizes = [
        row[1]
        for row in repartition_if_underparallelised(single_file_df, "id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (num_cores, 10_000)
    assert repartition_if_underparallelised(multi_file_df, "id") is multi_file_df

    monkeypatch.setattr(tasks, "_ROW_GROUP_BYTES", 1)
    assert repartition_if_underparallelised(single_file_df, "id") is single_file_df
