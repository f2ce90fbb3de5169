"""Tests for fan-outs with custom items, step functions and aggregations."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.rows import at, make_df, step, to_sorted_tuples, workflow
from wakeline.functions import payload
from wakeline.jobs import accounts
from wakeline.jobs.fan_out import (
    FanOutSpec,
    gather_with_aggregates,
    gather_with_ordered_reducer,
    add_item_numbers,
    scatter_gather,
)
from wakeline.jobs.ledger import Step, make_column_step_fn
from wakeline.plans.folds import Reducer
from wakeline.queries import execution, trees, upkeep
from wakeline.sources.history import History, Workspace
from wakeline.sources.table import Table


def run_line_fan_out(spark, workspace, **overrides):
    longest_word_spec = FanOutSpec(
        parent_key="text/measure-line",
        child_key="text/measure-word",
        step=Step(
            0,
            "measure",
            make_column_step_fn(payload.write_object({"~:letters": F.length("word")})),
        ),
        read=lambda output: payload.as_integer(payload.get_field(output, "~:letters")),
        gather=gather_with_aggregates(longest=F.max("value"), mean=F.avg("value")),
        without_results={"longest": 0},
    )
    parents = make_df(
        spark,
        "workflow_id STRING, input STRING, requested_at TIMESTAMP",
        [(p, "1", at(0)) for p in "pqr"],
    )
    words = make_df(
        spark,
        "parent_id STRING, word STRING",
        [("p", "pear"), ("p", "fig"), ("q", "plum"), ("q", None)],
    )
    items = add_item_numbers(words, "word").selectExpr(
        "*", "concat(parent_id, item) AS workflow_id", "'1' AS input"
    )
    return scatter_gather(
        workspace, parents, items, replace(longest_word_spec, **overrides), at(5)
    )[0]


def test_custom_fan_out_runs_without_existing_history(spark, tmp_path, target):
    parents = run_line_fan_out(spark, Workspace(spark, str(tmp_path), target))
    assert to_sorted_tuples(
        parents,
        "workflow_id",
        "status",
        "children",
        "first_failed_id",
        "longest",
        "mean",
        "output",
    ) == [
        ("p", "SUCCESS", 2, None, 4, 3.5, '{"~:n":2,"~:longest":4,"~:mean":3.5}'),
        ("q", "ERROR", 2, "q1", 4, 4.0, None),
        ("r", "SUCCESS", 0, None, 0, None, '{"~:n":0,"~:longest":0,"~:mean":null}'),
    ]


def test_python_reducer_gathers_children_in_item_order(spark, tmp_path, target):
    concat_reducer = Reducer(
        ">",
        lambda child: str(child["value"]),
        lambda a, b: a + b,
        lambda text: [text],
        "lengths STRING",
    )
    workspace = Workspace(spark, str(tmp_path), target)
    parents = run_line_fan_out(
        spark,
        workspace,
        gather=gather_with_ordered_reducer(concat_reducer),
        without_results={},
    )
    assert to_sorted_tuples(parents, "workflow_id", "lengths") == [
        ("p", ">34"),
        ("q", ">4"),
        ("r", None),
    ]


def test_deeply_nested_recorded_result_is_replayed(spark, history, target):
    recorded_step = step(
        "p1", 0, output='{"~:letters":9,"~:trace":' + "[" * 1500 + "]" * 1500 + "}"
    )
    parents = run_line_fan_out(
        spark, Workspace(spark, history(operation_outputs=[recorded_step]), target)
    )
    assert to_sorted_tuples(
        parents.filter("workflow_id = 'p'"), "status", "replayed_children", "longest"
    ) == [("SUCCESS", 1, 9)]


def test_new_runs_are_added_to_existing_history_without_shuffle(
    no_broadcast, history, target, monkeypatch, capsys
):
    def capture_plan_and_commit(table, kind, df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_commit(table, kind, df, *args)

    plans, original_commit = [], Table._commit
    monkeypatch.setattr(Table, "_commit", capture_plan_and_commit)
    source = history(
        workflow_status=[workflow("other")], operation_outputs=[step("other", 0)]
    )
    run_line_fan_out(no_broadcast, Workspace(no_broadcast, source, target))
    target_history = History(no_broadcast, target)
    assert (target_history.workflows.count(), target_history.steps.count()) == (8, 19)
    assert ["Exchange" in plan for plan in plans] == [False] * 5


def test_account_review_is_idempotent_and_passes_audits(
    spark, history, target, written, monkeypatch
):
    line_items = [
        (30, 7, datetime(1999, 1, 2, 23)),
        (30, 7, None),
        (30, 8, None),
        (9, 8, None),
        (9, None, None),
    ]
    orders = [(30, 1), (9, 1), (100, 1), (20, 1), (5, None), (6, 3)]
    source = history(
        customer=[{"c_custkey": 1}, {"c_custkey": 2}],
        orders=[
            {"o_orderkey": order, "o_custkey": customer} for order, customer in orders
        ],
        lineitem=[
            dict(zip(("l_orderkey", "l_suppkey", "l_shipdate"), line_item))
            for line_item in line_items
        ],
    )
    for _ in range(2):
        assert to_sorted_tuples(
            execution.scatter_gather_records(spark, source, target)
        ) == [
            ("account-1", 4, 2, "account-1|20", "ERROR", 5, 2, date(1999, 1, 2)),
            ("account-2", 0, 0, None, "SUCCESS", 0, 0, None),
        ]
        monkeypatch.setattr(accounts, "_review_orders", lambda *_, **__: 1 / 0)

    parent_steps = History(spark, target).steps.filter("workflow_id = 'account-1'")
    child_ids = [f"account-1|{order}" for order in (9, 20, 30, 100)]
    assert to_sorted_tuples(parent_steps, "function_id", "child_workflow_id") == list(
        enumerate([None, *child_ids, *child_ids, None])
    )
    assert to_sorted_tuples(written("quarantine/orders")) == [
        (5, None, "no_customer"),
        (6, 3, "unknown_customer"),
    ]
    assert (
        trees.link_audit(spark, target).isEmpty()
        and upkeep.history_audit(spark, target).isEmpty()
    )
