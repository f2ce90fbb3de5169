"""Tests that compare order-dependent reducers with sequential reference implementations."""

from __future__ import annotations

import random
from functools import reduce
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import make_df, step, to_sorted_tuples
from wakeline.jobs.reductions import make_checksum_and_failures_reducer
from wakeline.plans.folds import Reducer, fold_in_order
from wakeline.queries.execution import fold_child_results


def fold_sequentially(results: list[dict], checksum: int = 0) -> tuple:
    for result in results:
        checksum = (checksum * 31 + result["value"]) % 1_000_000_007
    failure_streaks = [
        list(group)
        for failed, group in groupby(results, lambda result: result["failed"])
        if failed
    ]
    longest = max(failure_streaks, key=len, default=[])
    return (
        len(results),
        checksum,
        len(longest),
        longest[0]["function_id"] if longest else None,
    )


@given(
    st.lists(st.tuples(st.booleans(), st.integers(-(2**63), 2**63 - 1)), max_size=30),
    st.randoms(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_default_reducer_merge_is_associative(outcomes, rng):
    results = [
        {"function_id": 3 * n, "failed": failed, "value": value}
        for n, (failed, value) in enumerate(outcomes)
    ]
    reducer = make_checksum_and_failures_reducer(seed=7)
    partials = [reducer.start, *map(reducer.of_row, results)]
    while len(partials) > 1:
        i = rng.randrange(len(partials) - 1)
        partials[i : i + 2] = [reducer.merge(*partials[i : i + 2])]
    assert reducer.finish(partials[0]) == fold_sequentially(results, 7)


def test_skewed_group_is_folded_in_order_across_tasks(no_broadcast):
    def map_row(row: dict) -> tuple:
        from pyspark import TaskContext

        return [[row["n"] % 5, 1], [1, 0]], {TaskContext.get().partitionId(): 1}

    def merge(left: tuple, right: tuple) -> tuple:
        product = [
            [sum(a * b for a, b in zip(row, col)) % 1009 for col in zip(*right[0])]
            for row in left[0]
        ]
        for partition_id, row_count in right[1].items():
            left[1][partition_id] = left[1].get(partition_id, 0) + row_count
        return product, left[1]

    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 50}"]),
            rng.randrange(-(2**63), 2**63),
            n,
        )
        for n in range(9_000)
    ]
    identity = [[1, 0], [0, 1]]
    output_schema = "product ARRAY<ARRAY<INT>>, most_in_a_task INT"
    reducer = Reducer(
        (identity, {}),
        map_row,
        merge,
        lambda acc: (acc[0], max(acc[1].values())),
        output_schema,
    )
    df = make_df(no_broadcast, "key STRING, position BIGINT, n INT", rows)
    actual = {
        row.key: row
        for row in fold_in_order(df, ["key"], ["position"], reducer).collect()
    }

    assert actual.keys() == {key for key, _, _ in rows}
    for key, row in actual.items():
        partials = [
            ([[n % 5, 1], [1, 0]], {})
            for _, n in sorted(record[1:] for record in rows if record[0] == key)
        ]
        assert row.product == reduce(merge, partials)[0]
    assert actual["hot"].most_in_a_task < 0.8 * sum(key == "hot" for key, _, _ in rows)
    assert fold_in_order(df.limit(0), ["key"], ["position"], reducer).isEmpty()


def test_only_partition_boundary_groups_serialize_partial_aggregates(no_broadcast):
    class PartialAggregate:
        def __init__(self, was_sent: bool = False) -> None:
            self.was_sent = was_sent

        def __reduce__(self) -> tuple:
            return PartialAggregate, (True,)

    reducer = Reducer(
        None,
        lambda _: PartialAggregate(),
        lambda _, right: right,
        lambda acc: [acc.was_sent],
        "sent BOOLEAN",
    )
    df = make_df(
        no_broadcast, "key INT, position INT", [divmod(n, 2) for n in range(600)]
    )
    sent_flags = [
        row.sent for row in fold_in_order(df, ["key"], ["position"], reducer).collect()
    ]
    assert len(sent_flags) == 300 and sum(sent_flags) <= 2 * int(
        no_broadcast.conf.get("spark.sql.shuffle.partitions")
    )


def test_fold_keeps_nulls_and_duplicates_and_resets_accumulator_per_group(spark):
    def merge(left: tuple, right: tuple) -> tuple:
        left[0].extend(right[0])
        return left

    output_schema = "position ARRAY<INT>, nothing STRING"
    reducer = Reducer(
        ([-1],),
        lambda row: ([row["position"]],),
        merge,
        lambda acc: (acc[0], None),
        output_schema,
    )
    keys = [None, "", "a", "b", "c"]
    df = make_df(
        spark,
        "key STRING, position INT",
        [(key, position) for key in keys for position in (2, None, 1, 2)],
    )
    actual = {
        key: values
        for key, *values in fold_in_order(df, ["key"], ["position"], reducer).collect()
    }
    assert actual == {key: [[-1, None, 1, 2, 2], None] for key in keys}


def test_child_results_are_folded_by_ordinal_and_written_once(spark, history, target):
    def make_await_step(ordinal, output=None, **columns):
        return step("p", ordinal, "SYS.getResult", output=output, **columns)

    steps = [
        make_await_step(90, '{"~:squared":1.0,"~:units":-2}'),
        make_await_step(
            1, '{"~:squared":4,"~:units":9,"~:trace":' + "[" * 1500 + "]" * 1500 + "}"
        ),
        make_await_step(3, '{"~:squared":5}', error="boom"),
        step("p", 4, error="no await"),
        make_await_step(7, error=""),
        make_await_step(8, '{"~:units":5}', serialization="other"),
        step("childless", 0),
    ]
    source = history(operation_outputs=steps)
    for _ in range(2):
        assert to_sorted_tuples(fold_child_results(spark, source, target)) == [
            ("p", 5, 4 * 31**4 - 2, 2, 3)
        ]
    assert spark.read.parquet(f"{target}/folded_results").count() == 1
