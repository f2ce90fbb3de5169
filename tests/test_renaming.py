"""Tests for renaming workflows across the history tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import step, table, to_sorted_tuples, workflow
from wakeline.queries.upkeep import rename_workflows
from wakeline.sources.history import History


def named(workflow_id, class_name, workflow_name, status="SUCCESS"):
    return workflow(
        workflow_id,
        status,
        class_name=class_name,
        workflow_name=workflow_name,
        input='["app/old"]',
    )


def test_renames_apply_simultaneously_to_workflows_and_parent_steps(
    spark, history, target
):
    unchanged_workflows = [
        named("p", "app", "job", "PENDING"),
        named("same name", "other", "old"),
        named("no class", None, "app/old"),
    ]
    unchanged_steps = [
        step("p", 1, "SYS.getResult", "a"),
        step("p", 2, "old", "same name"),
        step("p", 3, "custom", "a"),
        step("p", 4, "old"),
        step("p", 5, "old", "missing"),
        step("p", 6, "bare", "c"),
    ]
    affected_workflows = [
        named("a", "app", "old", "ENQUEUED"),
        named("b", "app", "new"),
        named("c", None, "bare"),
    ]
    source = history(
        workflow_status=[*unchanged_workflows, *affected_workflows],
        operation_outputs=[
            *unchanged_steps,
            step("p", 0, "old", "a"),
            step("orphan", 0, "new", "b"),
        ],
    )
    renamings = [
        ("app/old", "app/new"),
        ("app/new", "v2/a/b"),
        ("bare", "ops/bare"),
        ("app/job", "app/job"),
    ]
    for _ in range(2):
        assert to_sorted_tuples(rename_workflows(spark, source, target, renamings)) == [
            ("a", None, "app/old", "app/new", True),
            ("b", None, "app/new", "v2/a/b", False),
            ("c", None, "bare", "ops/bare", False),
            ("orphan", 0, "new", "a/b", False),
            ("p", 0, "old", "new", True),
        ]
    renamed_workflows = [
        named("a", "app", "new", "ENQUEUED"),
        named("b", "v2", "a/b"),
        named("c", "ops", "bare"),
    ]
    renamed_steps = [step("p", 0, "new", "a"), step("orphan", 0, "a/b", "b")]
    assert_same_rows(
        History(spark, target).workflows,
        table(spark, "workflow_status", [*unchanged_workflows, *renamed_workflows]),
    )
    assert_same_rows(
        History(spark, target).steps,
        table(spark, "operation_outputs", [*unchanged_steps, *renamed_steps]),
    )


@pytest.mark.parametrize(
    ("renamings", "complaint"),
    [([("a/b", new_name)], "needs a namespace") for new_name in ("c", "/c", "c/")]
    + [([("a", "b/c"), ("a", "b/c")], "twice")],
)
def test_invalid_rename_fails_before_writing(
    spark, history, target, renamings, complaint
):
    with pytest.raises(ValueError, match=complaint):
        rename_workflows(spark, history(), target, renamings)
    assert not Path(target).exists()


def test_rejects_same_source_and_target(spark, history):
    with pytest.raises(ValueError, match="another folder"):
        rename_workflows(spark, source := history(), source)
