"""Tests for idempotent, ledger-backed steps and the workflows built from them."""

from __future__ import annotations

import json
import re
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_definition,
    make_df,
    make_request,
    step,
    text,
    to_sorted_tuples,
    workflow,
)
from wakeline.functions.text import UUID_PATTERN
from wakeline.jobs import sync
from wakeline.jobs.ledger import (
    RetryPolicy,
    Step,
    make_column_step_fn,
    make_python_step_fn,
    run_step,
)
from wakeline.jobs.squares import square_items
from wakeline.queries import execution, trees, upkeep
from wakeline.sources.history import History, Workspace


def refuse(_):
    raise AssertionError("recorded work was run again")


@pytest.fixture
def ledger(spark, history, target):
    recorded_steps = [
        step("a", 0, output="recorded"),
        step("b", 0),
        step("c", 1, output="another step"),
    ]
    return Workspace(spark, history(operation_outputs=recorded_steps), target).copy_of(
        "operation_outputs"
    )


@pytest.fixture
def items(spark):
    return make_df(
        spark, "workflow_id STRING, n INT", [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    )


def test_recorded_step_is_not_rerun(items, ledger):
    first_run = run_step(
        items, ledger, Step(0, "double", make_column_step_fn(F.col("n") * 2))
    )
    assert to_sorted_tuples(first_run, "n", "output", "replayed") == [
        (1, "recorded", True),
        (2, None, True),
        (3, "6", False),
        (4, "8", False),
    ]
    assert_same_rows(
        run_step(items, ledger, Step(0, "double", refuse)).drop("replayed"),
        first_run.drop("replayed"),
    )


def test_side_effect_step_records_completion_without_output(items, ledger):
    result_df = run_step(
        items,
        ledger,
        Step(2, "notify", make_column_step_fn(F.lit("secret")), keep_output=False),
    )
    assert (
        to_sorted_tuples(result_df, "output")
        == to_sorted_tuples(ledger.read().filter("function_id = 2"), "output")
        == [(None,)] * 4
    )


def test_python_step_retries_and_records_last_error(items, ledger):
    attempts = {}

    def flaky_step_fn(item):
        attempts[item["n"]] = attempts.get(item["n"], 0) + 1
        if item["n"] == 2:
            raise KeyError(attempts[2])
        if attempts[item["n"]] < item["n"]:
            raise OSError(f"try {attempts[item['n']]}") from ValueError("inner")
        return str(attempts[item["n"]])

    retry_policy = RetryPolicy(
        3,
        timedelta(milliseconds=1),
        should_retry=lambda error: isinstance(error, OSError),
    )
    results = to_sorted_tuples(
        run_step(
            items,
            ledger,
            Step(2, "call", make_python_step_fn(flaky_step_fn, retry_policy)),
        ),
        "n",
        "output",
        "error",
    )
    assert [output for _, output, _ in results] == ["1", None, "3", None]
    non_retryable_error = json.loads(results[1][2])
    exhausted_error = json.loads(results[3][2])
    assert (non_retryable_error["~:ex/class"], non_retryable_error["~:ex/message"]) == (
        "KeyError",
        "1",
    )
    assert (
        exhausted_error["~:ex/message"],
        exhausted_error["~:ex/cause"]["~:ex/message"],
    ) == ("try 3", "inner")


def test_task_retry_does_not_duplicate_ledger_rows(spark, ledger):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    items_df = spark.range(0, 30_000, 1, 2).select(
        F.col("id").cast("string").alias("workflow_id")
    )
    run_step(
        items_df,
        ledger,
        Step(2, "touch", lambda df: df.mapInArrow(fail_first_attempt, df.schema)),
    )
    assert_same_rows(
        ledger.read().filter("function_id = 2").select("workflow_id"), items_df
    )


@pytest.mark.parametrize(
    ("work", "complaint"),
    [
        (lambda df: df.filter("n != 3"), "0 results for 1 items c"),
        (lambda df: df.union(df.filter("n = 3")), "2 results for 1 items c"),
        (
            lambda df: df.union(df.limit(1).withColumn("workflow_id", F.lit("x"))),
            "1 results for 0 items x",
        ),
    ],
)
def test_step_must_return_one_result_per_item(items, ledger, work, complaint):
    with pytest.raises(SparkRuntimeException, match=complaint):
        run_step(items, ledger, Step(2, "sloppy", work))
    assert ledger.read().count() == 3


def test_step_and_retry_policy_are_validated_on_construction():
    with pytest.raises(ValueError, match="name"):
        Step(0, " ", refuse)
    with pytest.raises(ValueError, match="max_attempts"):
        RetryPolicy(max_attempts=0)


def test_fan_out_records_child_and_parent_steps(spark, history, target, written):
    key = "calc/square-batch"
    source = history(
        dispatch_requests=[
            make_request(1, "p", key, input="{}"),
            make_request(2, "bad", key, input='{"~:n":"five"}'),
        ],
        operation_outputs=[step("p|item-2", 0, output='{"~:squared":4}')],
    )
    executed_items = []

    def track_and_square(df):
        executed_items.extend(row.item for row in df.collect())
        return square_items(df)

    assert to_sorted_tuples(
        execution.run_fan_out(spark, source, target, work=track_and_square)
    ) == [("p", 5, 1, [1, 4, 9, 16, 25], "SUCCESS", 55)]
    assert to_sorted_tuples(
        execution.run_fan_out(spark, source, target, work=refuse),
        "replayed_items",
        "sum_of_squares",
    ) == [(5, 55)]
    assert sorted(executed_items) == [1, 3, 4, 5]
    parent_steps = History(spark, target).steps.filter("workflow_id = 'p'")
    assert to_sorted_tuples(
        parent_steps, "function_id", "function_name", "child_workflow_id"
    ) == [
        (0, "list-items", None),
        *((item, "square-item", f"p|item-{item}") for item in range(1, 6)),
        *((5 + item, "SYS.getResult", f"p|item-{item}") for item in range(1, 6)),
        (11, "total-up", None),
    ]
    assert to_sorted_tuples(
        written("quarantine/unusable_requests"), "workflow_id", "reason"
    ) == [("bad", "unusable_input")]


def test_fan_out_history_passes_audits(spark, history, target):
    source = history(
        dispatch_requests=[
            make_request(1, "p", "calc/square-batch", input='{"~:n":2}')
        ],
        workflow_status=[workflow("p", "PENDING", workflow_name="square-batch")],
    )
    execution.run_fan_out(spark, source, target)
    columns = ("workflow_id", "parent_workflow_id", "workflow_name", "status", "output")
    assert to_sorted_tuples(History(spark, target).workflows, *columns) == [
        ("p", None, "square-batch", "SUCCESS", '{"~:n":2,"~:total":5}'),
        ("p|item-1", "p", "square-item", "SUCCESS", '{"~:item":1,"~:squared":1}'),
        ("p|item-2", "p", "square-item", "SUCCESS", '{"~:item":2,"~:squared":4}'),
    ]
    assert (
        trees.link_audit(spark, target).isEmpty()
        and upkeep.history_audit(spark, target).isEmpty()
    )


def test_large_fan_out_preserves_item_order(spark, history):
    source = history(
        dispatch_requests=[
            make_request(1, "p", "calc/square-batch", input='{"~:n":10000}')
        ]
    )
    assert execution.run_fan_out(spark, source).first().squares == [
        item * item for item in range(1, 10_001)
    ]


def test_stamps_are_unique_and_stable_across_reruns(spark, history, target):
    workflow_ids = ["new", "other", "stamped", "garbled", "finished"]
    source = history(
        dispatch_requests=[
            make_request(seq, workflow_id, "docs/stamp-note", input='{"~:note":"hi"}')
            for seq, workflow_id in enumerate(workflow_ids)
        ],
        workflow_status=[
            workflow("stamped", "PENDING", queue_name="q"),
            workflow("finished", "CANCELLED"),
        ],
        # The malformed output is synthetic test data.
        operation_outputs=[
            step("stamped", 0, output='{"~:stamp-id":"~uold"}'),
            step("garbled", 0, output='{"~:no'),
        ],
    )
    first_run = execution.run_stamp_workflow(spark, source, target)
    rows = {(row.workflow_id, row.function_id): row for row in first_run.collect()}
    assert {key for key, row in rows.items() if row.replayed} == {
        ("stamped", 0),
        ("garbled", 0),
    } and len(rows) == 12

    stamp = json.loads(rows["new", 0].output)
    assert (
        re.fullmatch("~u" + UUID_PATTERN, stamp["~:stamp-id"])
        and stamp["~:stamp-id"] not in rows["other", 0].output
    )
    assert stamp["~:stamped-at"] == {"~#time/instant": "2025-03-29T00:00:00Z"}
    assert [rows["new", ordinal].note for ordinal in range(3)] == ["hi", None, "hi"]
    assert rows["new", 1].output == "1743206400050"
    assert json.loads(rows["new", 2].output) == {**stamp, "~:state": "~:completed"}
    assert rows["garbled", 2].output is None

    assert_same_rows(
        execution.run_stamp_workflow(spark, source, target).drop("replayed"),
        first_run.drop("replayed"),
    )
    assert History(spark, target).steps.count() == 12
    assert to_sorted_tuples(
        History(spark, target).workflows,
        "workflow_id",
        "status",
        "queue_name",
        "output",
    ) == [
        ("finished", "CANCELLED", None, None),
        ("garbled", "ERROR", None, None),
        ("new", "SUCCESS", None, rows["new", 2].output),
        ("other", "SUCCESS", None, rows["other", 2].output),
        ("stamped", "SUCCESS", "q", '{"~:stamp-id":"~uold","~:state":"~:completed"}'),
    ]


@pytest.mark.parametrize(
    ("run", "key"),
    [
        (execution.run_stamp_workflow, "docs/stamp-note"),
        (execution.run_parent_child, "docs/relay-note"),
    ],
)
def test_replacing_state_preserves_numeric_literals(spark, history, target, run, key):
    numeric_fields = f'"~:price":1.0,"~:rate":2.50,"~:serial":{"1234567" * 6}'
    run(
        spark,
        history(
            dispatch_requests=[
                make_request(
                    1, "w", key, input=f'{{"~:state":"~:new",{numeric_fields}}}'
                )
            ]
        ),
        target,
    )
    output = History(spark, target).workflows.filter("workflow_id = 'w'").first().output
    assert (
        numeric_fields in output
        and '"~:state":"~:completed"' in output
        and "~:new" not in output
    )


def test_parent_does_not_start_child_twice(spark, history, target):
    parent_ids = ["done", "failed", "fresh", "resumed"]
    source = history(
        dispatch_requests=[
            make_request(seq, parent_id, "docs/relay-note", input='{"~:note":"hi"}')
            for seq, parent_id in enumerate(parent_ids)
        ],
        workflow_status=[
            workflow("done|child", parent="done", output="7"),
            workflow("failed|child", "CANCELLED", "failed"),
            workflow("resumed|child", "PENDING"),
        ],
        operation_outputs=[
            step("resumed", 0, child="resumed|child"),
            step("resumed|child", 0, output='{"~:stamp-id":"~uold"}'),
        ],
    )
    first_run = execution.run_parent_child(spark, source, target)
    rows = to_sorted_tuples(first_run.drop("child_workflow_id"))
    new_stamp_id = json.loads(rows[2][4])["~:stamp-id"]
    base_result = {"~:note": "hi", "~:state": "~:completed"}
    assert re.fullmatch("~u" + UUID_PATTERN, new_stamp_id)
    assert rows == [
        ("done", "replay", "SUCCESS", None, "7", 2),
        ("failed", "replay", "ERROR", None, None, 2),
        (
            "fresh",
            "fresh",
            "SUCCESS",
            None,
            text({**base_result, "~:stamp-id": new_stamp_id}),
            2,
        ),
        (
            "resumed",
            "resumed",
            "SUCCESS",
            "~uold",
            text({**base_result, "~:stamp-id": "~uold"}),
            1,
        ),
    ]
    assert_same_rows(execution.run_parent_child(spark, source, target), first_run)
    target_history = History(spark, target)
    assert to_sorted_tuples(
        target_history.workflows, "workflow_id", "parent_workflow_id"
    ) == [
        row
        for parent_id in parent_ids
        for row in ((parent_id, None), (f"{parent_id}|child", parent_id))
    ]
    parent_steps = target_history.steps.filter(F.col("workflow_id").isin(parent_ids))
    assert to_sorted_tuples(
        parent_steps, "workflow_id", "function_id", "child_workflow_id"
    ) == [
        (parent_id, ordinal, f"{parent_id}|child")
        for parent_id in parent_ids
        for ordinal in (0, 1)
    ]


def test_repeated_backfill_runs_each_tick_once(spark, history, target, written):
    ids = [f"sched-app/job-2025-03-01T00:00:0{second}Z" for second in (0, 2, 4)]
    source = history(
        workflow_definitions=[
            make_definition(1, cron="*/2 * * * * *"),
            make_definition(2, "app/nightly", cron="0 3 * * *"),
        ],
        workflow_status=[workflow(ids[0], "ERROR")],
    )
    first_run = execution.run_scheduled_ticks(spark, source, target, at(0), at(6))
    assert to_sorted_tuples(first_run, "workflow_id", "outcome") == list(
        zip(ids, ["replay", "fresh", "fresh"])
    )
    assert (
        to_sorted_tuples(
            execution.run_scheduled_ticks(spark, source, target, at(0), at(6)),
            "outcome",
        )
        == [("replay",)] * 3
    )

    target_history = History(spark, target)
    assert to_sorted_tuples(target_history.steps, "workflow_id", "function_name") == [
        (ids[1], "record-beat"),
        (ids[2], "record-beat"),
    ]
    tick = {
        "~:scheduled/at": {"~#time/instant": "2025-03-01T00:00:04Z"},
        "~:schedule/context": None,
    }
    assert to_sorted_tuples(target_history.workflows, "workflow_id", "status", "input")[
        2:
    ] == [(ids[2], "SUCCESS", text([tick]))]
    assert to_sorted_tuples(
        written("quarantine/schedules"), "workflow_key", "reason"
    ) == [("app/nightly", "invalid_cron")]


def test_sync_resends_after_failure_between_send_and_commit(
    spark, history, target, items
):
    workspace = Workspace(spark, history(), target)
    sent_rows = []

    def send_then_fail(df):
        sent_rows.extend(to_sorted_tuples(df))
        raise InterruptedError

    sync.fetch_records(
        items, sync.get_sync_ledger(workspace), make_column_step_fn(F.col("n")), run=1
    )
    with pytest.raises(InterruptedError):
        sync.push_fetched_records(
            sync.get_sync_ledger(workspace), send_then_fail, run=1
        )
    sync.push_fetched_records(
        sync.get_sync_ledger(workspace),
        lambda df: sent_rows.extend(to_sorted_tuples(df)),
        run=2,
    )
    sync.fetch_records(items, sync.get_sync_ledger(workspace), refuse, run=3)
    sync.push_fetched_records(sync.get_sync_ledger(workspace), refuse, run=3)
    assert sent_rows == [("a", "1"), ("b", "2"), ("c", "3"), ("d", "4")] * 2
    assert (
        to_sorted_tuples(
            sync.get_sync_ledger(workspace).read(), "function_id", "recorded_in_run"
        )
        == [(0, 1)] * 4 + [(1, 2)] * 4
    )
