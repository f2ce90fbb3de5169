"""Tests for the skew-safe primitives, checked against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import make_df, to_sorted_tuples
from wakeline.plans.cycles import find_cycle_edges
from wakeline.plans.intervals import max_over_containing_spans, join_containing_spans
from wakeline.plans.joins import (
    salted_inner_join,
    salted_lookup_join,
    prefilter_by_keys,
    prefilter_sparse_matches,
)
from wakeline.plans.quantiles import exact_percentiles
from wakeline.plans.running import as_of_join, with_row_number, with_running_aggregates
from wakeline.plans.scratch import materialize_with_counts, get_shared_folder
from wakeline.plans.walks import (
    find_cycle_members,
    aggregate_upstream,
    find_terminal_nodes,
)


def make_skewed_facts(session):
    """Return 20,000 rows, of which 50% share one hot key and 10% have a null key."""
    key = F.when(F.col("id") < 10_000, 7).when(F.col("id") >= 12_000, F.col("id"))
    return session.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(no_broadcast, how):
    facts = make_skewed_facts(no_broadcast)
    lookup = make_df(
        no_broadcast,
        "key BIGINT, label STRING",
        [(7, "a"), (7, "b"), (15_000, "c"), (None, "d")],
    )
    assert_same_rows(
        salted_lookup_join(facts, lookup, "key", "id", how),
        facts.join(lookup, "key", how),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(no_broadcast):
    facts = make_skewed_facts(no_broadcast)
    joined = salted_lookup_join(facts, facts.groupBy("key").count(), "key", "id")
    partition_sizes = Counter(
        pid
        for pid, key in joined.select(F.spark_partition_id(), "key").collect()
        if key == 7
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 6_000


def test_salted_inner_join_matches_unsalted_join_when_both_sides_are_skewed(
    no_broadcast,
):
    def make_join_input(id_col, hot_key):
        key = F.when(F.col("id") < 1_000, "both").when(F.col("id") < 3_000, hot_key)
        rare_key = F.element_at(
            F.lit(["left", "right", "cold"]), (F.col("id") - 2_999).cast("int")
        )
        return no_broadcast.range(3_003).select(
            F.col("id").alias(id_col), key.otherwise(rare_key).alias("key")
        )

    def checksum_by_key(joined):
        return joined.groupBy("key").agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))

    left = make_join_input("a", "left")
    right = make_join_input("b", "right")
    assert_same_rows(
        checksum_by_key(salted_inner_join(left, right, "key", "a", "b")),
        checksum_by_key(left.join(right, "key")),
    )


def test_salted_lookup_rejects_full_join_and_mismatched_key_types(spark):
    facts = make_skewed_facts(spark)
    with pytest.raises(ValueError, match="full"):
        salted_lookup_join(facts, facts, "key", "id", "full")
    with pytest.raises(TypeError, match="bigint and int"):
        salted_lookup_join(facts, make_df(spark, "key INT", [(7,)]), "key", "id")


def test_prefilter_keeps_all_matches_and_requires_broadcastable_keys(
    spark, no_broadcast
):
    def run_prefilter(session, keys):
        df = session.range(2_000_000).select(F.nullif("id", F.lit(0)).alias("key"))
        return prefilter_by_keys(df, keys, ["key"])

    small_keys = make_df(spark, "key BIGINT", [(5,), (5,), (None,)])
    assert to_sorted_tuples(run_prefilter(spark, small_keys)) == [(None,), (5,)]
    assert (
        run_prefilter(spark, spark.range(1_000_000).toDF("key")).count()
        == run_prefilter(no_broadcast, small_keys).count()
        == 2_000_000
    )


def test_sparse_prefilter_keeps_all_matches_for_large_batch(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")

    def make_keyed_df(start: int, end: int, *extra_ids):
        ids = session.range(start, end).union(
            make_df(session, "id BIGINT", [(key,) for key in extra_ids])
        )
        return ids.select("id", F.explode(F.lit([1, 2])).alias("part"))

    df = make_keyed_df(0, 5_000, None)
    join_keys = ["id", "part"]
    assert prefilter_sparse_matches(
        df, make_keyed_df(5_000, 9_000), join_keys
    ).isEmpty()
    assert_same_rows(
        prefilter_sparse_matches(
            df, make_keyed_df(4_998, 9_000, None, 4_998), join_keys
        ),
        make_keyed_df(4_998, 5_000, None),
    )
    assert_same_rows(
        prefilter_sparse_matches(df, make_keyed_df(1_000, 9_000), join_keys), df
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_carry_across_block_boundaries(spark, inclusive):
    rng = random.Random(1)
    rows = [
        (key, at, rng.choice([None, *range(9)]))
        for key in ("a", None)
        for at in rng.sample(range(-60, 60), 70)
    ]
    aggregates = {"total": (F.sum, "n"), "most": (F.max, "n")}
    actual = with_running_aggregates(
        make_df(spark, "key STRING, at BIGINT, n INT", rows),
        ["key"],
        "at",
        aggregates,
        inclusive,
        block_bits=3,
    )
    assert actual.count() == len(rows)
    for row in actual.collect():
        window_values = [
            n
            for key, at, n in rows
            if key == row.key and at < row.at + inclusive and n is not None
        ]
        assert (row.total, row.most) == (
            (sum(window_values), max(window_values)) if window_values else (None, None)
        )


def test_row_numbers_are_consecutive_across_range_partitions(no_broadcast):
    rows = [("hot", 0, f"{index:03}") for index in range(300)] + [
        (None, 1, "b"),
        (None, 0, "c"),
    ]
    numbered = with_row_number(
        make_df(no_broadcast, "key STRING, n INT, id STRING", rows),
        ["key"],
        ["n", "id"],
        "rank",
    )
    assert to_sorted_tuples(numbered, "id", "rank") == [
        (f"{index:03}", index + 1) for index in range(300)
    ] + [("b", 2), ("c", 1)]


def test_as_of_join_returns_running_max(spark):
    rng = random.Random(2)
    right_rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-40, 40), value)
        for value in range(30)
    ]
    left_rows = [
        (row_id, rng.choice(["a", "b", "c", None]), rng.randrange(-45, 45))
        for row_id in range(200)
    ]
    actual = as_of_join(
        make_df(spark, "id INT, key STRING, at BIGINT", left_rows),
        make_df(spark, "key STRING, at BIGINT, value INT", right_rows),
        ["key"],
        "at",
        "value",
        "id",
        block_bits=2,
    )
    assert to_sorted_tuples(actual, "id", "value") == [
        (
            row_id,
            max(
                (
                    value
                    for right_key, right_at, value in right_rows
                    if key and right_key == key and right_at <= at
                ),
                default=None,
            ),
        )
        for row_id, key, at in left_rows
    ]


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "wide": [int(rng.lognormvariate(9, 4)) for _ in range(2_000)],
        "tied": [0] * 5 + [9] * 5,
        None: [2**62],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    actual = exact_percentiles(
        make_df(spark, "key STRING, n BIGINT", rows), ["key"], "n", percentiles
    )
    assert {row.key: list(row[1:]) for row in actual.collect()} == {
        key: [
            sorted(values)[(percentile * len(values) - 1) // 100]
            for percentile in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_interval_joins_match_brute_force_search(spark):
    rng = random.Random(4)
    times = [
        -(2**63),
        -70_000,
        2**63 - 1,
        *range(-9, 20),
        *(rng.randrange(2**bits) for bits in range(5, 45)),
    ]
    spans = [
        (rng.choice("ab"), rng.choice(times), rng.choice(times), value)
        for value in range(40)
    ]
    spans += [
        ("c", time, time + rng.randrange(4), value)
        for value, time in enumerate(times[3:])
    ]
    points = [(key, time) for key in "abcd" for time in times]
    expected_matches = {
        (*point, value)
        for point in points
        for key, first, last, value in spans
        if key == point[0] and first <= point[1] <= last
    }

    join_inputs = make_df(spark, "key STRING, at BIGINT", points * 2), make_df(
        spark, "key STRING, first BIGINT, last BIGINT, value INT", spans
    )
    assert to_sorted_tuples(
        join_containing_spans(*join_inputs, "key", "value"), "key", "at", "value"
    ) == sorted(expected_matches)
    max_by_point = {(key, time): value for key, time, value in sorted(expected_matches)}
    assert to_sorted_tuples(
        max_over_containing_spans(*join_inputs, "key", "value")
    ) == [(*point, value) for point, value in max_by_point.items()]


def make_cyclic_pointer_graph() -> dict[int, int]:
    """Build a graph with a long chain, cycles of several lengths, and random trees attached to them."""
    rng = random.Random(5)
    pointers = {node: node + 1 for node in range(70)}
    for start, length in ((100, 1), (110, 2), (120, 8), (140, 21)):
        cycle = rng.sample(range(start, start + length), length)
        pointers.update(zip(cycle, [*cycle[1:], cycle[0]]))
    for node in range(200, 330):
        pointers[node] = rng.choice([node - 1, rng.choice(list(pointers))])
    return pointers


def follow_pointers(pointers: dict[int, int], node: int) -> list[int]:
    visited = [node]
    while visited[-1] in pointers and pointers[visited[-1]] not in visited:
        visited.append(pointers[visited[-1]])
    return visited


@pytest.fixture(params=["spark", "no_broadcast"])
def pointer_rows(request):
    return make_df(
        request.getfixturevalue(request.param),
        "node INT, target INT",
        make_cyclic_pointer_graph().items(),
    )


def test_terminal_nodes_match_sequential_traversal(pointer_rows):
    pointers = make_cyclic_pointer_graph()
    paths = {node: follow_pointers(pointers, node) for node in sorted(pointers)}
    assert to_sorted_tuples(find_terminal_nodes(pointer_rows)) == [
        (node, None, None) if path[-1] in pointers else (node, path[-1], len(path) - 1)
        for node, path in paths.items()
    ]


def test_cycle_members_include_cycle_id_position_and_length(pointer_rows):
    pointers = make_cyclic_pointer_graph()
    cycles = [
        path
        for node in sorted(pointers)
        if pointers.get((path := follow_pointers(pointers, node))[-1]) == node
    ]
    assert to_sorted_tuples(
        find_cycle_members(pointer_rows), "node", "cycle", "place", "length"
    ) == [
        (cycle[0], min(cycle), cycle.index(min(cycle)), len(cycle)) for cycle in cycles
    ]


def test_aggregate_upstream_counts_each_node_once_excluding_self(pointer_rows):
    pointers = make_cyclic_pointer_graph()
    upstream_hops = defaultdict(dict)
    for node in pointers:
        for hops, downstream_node in enumerate(
            follow_pointers(pointers, node)[1:], start=1
        ):
            upstream_hops[downstream_node][node] = hops
    actual = aggregate_upstream(
        pointer_rows.withColumns({"total": F.col("node"), "most": F.col("node")}),
        ["total"],
        ["most"],
    )
    assert to_sorted_tuples(actual) == [
        (node, sum(hops), max(hops), max(hops.values()))
        for node, hops in sorted(upstream_hops.items())
    ]


def generate_random_edges(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {(rng.randrange(20, 60), rng.randrange(20, 60)) for _ in range(55)}


def make_path_edges(*nodes: int) -> set[tuple[int, int]]:
    return set(zip(nodes, nodes[1:]))


GRAPHS = {
    "bridged rings": make_path_edges(0, 1, 2, 1)
    | make_path_edges(2, 3, 4, 5, 6, 4)
    | make_path_edges(6, 7)
    | make_path_edges(8, 8),
    "diamond into a ring": make_path_edges(10, 11, 13, 14, 4, 5, 4)
    | make_path_edges(10, 12, 13),
    "long chain and ring": make_path_edges(*range(300))
    | make_path_edges(*range(400, 700), 400),
    "many cycles through one node": set().union(
        *(make_path_edges(0, node, -node, node, 0) for node in range(1, 200))
    ),
    "random": generate_random_edges(6),
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_cycle_edges_match_reachability_search(spark, links):
    def find_reachable_nodes(node: int) -> set[int]:
        visited = {node}
        while frontier := {dst for src, dst in links if src in visited} - visited:
            visited |= frontier
        return visited

    actual = find_cycle_edges(make_df(spark, "a INT, b INT", links), "a", "b")
    assert to_sorted_tuples(actual) == sorted(
        (src, dst) for src, dst in links if src in find_reachable_nodes(dst)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, counts = materialize_with_counts(spark.range(5), late=F.col("id") > 2)
    assert counts == {"rows": 5, "late": 2}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)
