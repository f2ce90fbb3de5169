"""Tests for tree expansion, nested documents and tree-level sampling."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, step, table, text, to_sorted_tuples, workflow
from wakeline.functions.status import FAILED_STATUSES
from wakeline.operators import ancestry, trees
from wakeline.queries.trees import sample_execution_trees, tree_documents
from wakeline.sources.history import History


@pytest.fixture(scope="module")
def fan_out(spark):
    """Build the history of a parent that gathers input, starts three children, awaits them and sums their results."""
    children = [f"p|item-{item}" for item in (1, 2, 3)]
    steps = [step("p", 0, "gather"), step("p", 7, "total")]
    for index, child in enumerate(children):
        steps += [
            step("p", 1 + index, "item", child),
            step("p", 4 + index, "SYS.getResult", child),
        ]
        steps += [step(child, 0, "square"), step(child, 1, "SYS.sleep")]
    workflows = [workflow("p"), *(workflow(child, parent="p") for child in children)]
    return table(spark, "workflow_status", workflows), table(
        spark, "operation_outputs", steps
    )


def make_roots_df(spark, *rows):
    return make_df(spark, "workflow_id STRING, max_depth INT", rows)


def test_child_is_expanded_at_start_step_not_await_step(spark, fan_out):
    actual = to_sorted_tuples(
        trees.build_tree_steps(*fan_out, make_roots_df(spark, ("p", 10))),
        "step_path",
        "function_id",
        "expanded",
    )
    root_steps = [("", ordinal, ordinal in (1, 2, 3)) for ordinal in range(8)]
    assert actual == root_steps + [
        (path, ordinal, False) for path in "123" for ordinal in (0, 1)
    ]


def test_steps_keep_child_ids_at_max_depth(spark, fan_out):
    actual = trees.build_tree_steps(*fan_out, make_roots_df(spark, ("p", 0))).collect()
    assert len(actual) == 8 and not any(row.expanded for row in actual)
    assert sum(row.child_workflow_id is not None for row in actual) == 6


def test_unknown_root_returns_no_nodes(spark, fan_out):
    assert trees.build_tree_nodes(
        *fan_out, make_roots_df(spark, ("nobody", 10))
    ).isEmpty()


def test_expansion_prunes_unrelated_workflows_in_large_history(
    spark, history, monkeypatch
):
    links = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("c", "d"),
        ("d", "e"),
        ("e", "f"),
        ("x", "c"),
    ]
    links += [(f"parent-{i}", f"child-{i}") for i in range(5_000)]
    source = history(
        workflow_status=[
            workflow(workflow_id)
            for workflow_id in {workflow_id for link in links for workflow_id in link}
        ],
        operation_outputs=[
            step(parent, ordinal, child=child)
            for ordinal, (parent, child) in enumerate(links)
        ],
    )

    def collect_documents(session):
        tables = History(session, source)
        roots_df = make_roots_df(session, ("a", 4), ("x", 1))
        return to_sorted_tuples(
            trees.assemble_documents(
                trees.build_document_parts(tables.workflows, tables.steps, roots_df)
            )
        )

    expected = collect_documents(spark)
    row_counts = []
    original_materialize = trees.materialize
    monkeypatch.setattr(
        trees,
        "materialize",
        lambda df: row_counts.append(
            (materialized_df := original_materialize(df)).count()
        )
        or materialized_df,
    )
    low_threshold_spark = spark.newSession()
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    assert collect_documents(low_threshold_spark) == expected
    link_count, *other_counts = row_counts
    assert link_count == len(links) and max(other_counts) < 30


@pytest.mark.parametrize("depth", [1, 6])
def test_steps_table_is_scanned_twice_regardless_of_depth(spark, history, depth):
    source = history(
        workflow_status=[workflow(f"w{i}") for i in range(5_000)],
        operation_outputs=[step(f"w{i}", 0, child=f"w{i + 1}") for i in range(5_000)],
    )
    low_threshold_spark = spark.newSession()
    rows_scanned = spark.sparkContext.accumulator(0)
    low_threshold_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tables = History(low_threshold_spark, source)
    steps_df = tables.steps.mapInArrow(count_scanned_rows, tables.steps.schema)
    parts_df = trees.build_document_parts(
        tables.workflows, steps_df, make_roots_df(low_threshold_spark, ("w0", depth))
    )
    assert to_sorted_tuples(trees.assemble_documents(parts_df), "node_count") == [
        (depth + 1,)
    ]
    assert rows_scanned.value == 2 * 5_000


def build_expected_documents(history: History) -> list[tuple]:
    """Build the expected documents for the call log's ``get_tree`` calls, recursively in plain Python."""
    workflows = {row.workflow_id: row for row in history.workflows.collect()}
    steps_by_workflow = defaultdict(list)
    for row in history.steps.orderBy("function_id").collect():
        steps_by_workflow[row.workflow_id].append(row)

    def get_non_null_fields(row, *names):
        return {name: row[name] for name in names if row[name] is not None}

    def build_document(path, max_depth, step_counts):
        seen_ids, entries = {None, *path}, []
        for row in steps_by_workflow[path[-1]]:
            child_id = row.child_workflow_id
            entry = get_non_null_fields(
                row, "function_id", "function_name", "output", "child_workflow_id"
            )
            entry["expanded"] = child_id not in seen_ids and len(path) <= max_depth
            if entry["expanded"] and child_id in workflows:
                entry["child_workflow"] = build_document(
                    [*path, child_id], max_depth, step_counts
                )
            seen_ids.add(child_id)
            entries.append(entry)
        step_counts.append(len(entries))
        return {
            **get_non_null_fields(
                workflows[path[-1]],
                "workflow_id",
                "status",
                "workflow_name",
                "input",
                "output",
            ),
            "steps": entries,
        }

    roots_df = history.calls.filter("command = 'get_tree'").select(
        "workflow_id", F.coalesce("max_depth", F.lit(10))
    )
    expected = []
    for root, max_depth in sorted(
        {tuple(row) for row in roots_df.collect() if row.workflow_id in workflows}
    ):
        step_counts = []
        expected.append(
            (
                root,
                max_depth,
                text(build_document([root], max_depth, step_counts)),
                len(step_counts),
                sum(step_counts),
            )
        )
    return expected


def test_documents_match_recursive_reference_and_are_written_one_per_line(
    no_broadcast, awkward, target
):
    expected = build_expected_documents(History(no_broadcast, awkward))
    assert to_sorted_tuples(tree_documents(no_broadcast, awkward, target)) == expected
    assert to_sorted_tuples(
        no_broadcast.read.text(f"{target}/tree_documents/*")
    ) == sorted((row[2],) for row in expected)


def test_sampling_keeps_failures_and_whole_trees(spark, sample):
    workflows = {
        row.workflow_id: row for row in History(spark, sample).workflows.collect()
    }
    members_by_root = defaultdict(set)
    for workflow_id in workflows:
        path = [workflow_id]
        while (
            parent := workflows[path[-1]].parent_workflow_id
        ) in workflows and parent not in path:
            path.append(parent)
        if parent is None:
            members_by_root[path[-1]].add(workflow_id)
    roots_with_failures = {
        root
        for root, ids in members_by_root.items()
        if any(workflows[member].status in FAILED_STATUSES for member in ids)
    }

    actual = to_sorted_tuples(sample_execution_trees(spark, sample))
    sampled_roots = {root for _, root, _, _ in actual}
    assert actual == sorted(
        (
            member,
            root,
            *(("failure", 1) if root in roots_with_failures else ("sampled", 10)),
        )
        for root in sampled_roots | roots_with_failures
        for member in members_by_root[root]
    )
    non_failed_count = len(members_by_root) - len(roots_with_failures)
    assert (
        abs(len(sampled_roots - roots_with_failures) - non_failed_count / 10)
        <= 1.5 * math.sqrt(non_failed_count) + 1
    )


def test_each_tree_is_sampled_independently(spark):
    def get_sampled_ids(ids):
        sampled_df = ancestry.sample_trees(
            table(spark, "workflow_status", map(workflow, ids)), one_in=4
        )
        return {row.workflow_id for row in sampled_df.collect()}

    ids = [f"w{i}" for i in range(200)]
    assert set() < get_sampled_ids(ids[99::-1]) == get_sampled_ids(ids) & set(ids[:100])
