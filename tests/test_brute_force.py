"""Test queries that SQL cannot express against row-by-row Python, on the sample and edge-case histories."""

from __future__ import annotations

import json
import math
import re

import pytest

from wakeline.functions.status import FAILED_STATUSES, TERMINAL_STATUSES
from wakeline.functions.text import UUID_PATTERN
from wakeline.queries import estimates, execution, payloads
from wakeline.sources.history import History

NEW_STAMP = object()
UNREADABLE = object()


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def read(text: str | None, serialization: str | None = None):
    """Parse a JSON payload, or return ``UNREADABLE`` if it is null, invalid or in an unsupported format."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated field")
        return dict(pairs)

    if text is None or serialization not in (None, "transit_json_verbose"):
        return UNREADABLE
    try:
        return json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return UNREADABLE


def get_string_field(value, name: str) -> str | None:
    return (
        value.get(name)
        if isinstance(value, dict) and isinstance(value.get(name), str)
        else None
    )


class InMemoryHistory:
    """A history's workflows, steps and requests, collected to the driver."""

    def __init__(self, spark, source: str) -> None:
        history = History(spark, source)
        self.workflows = {row.workflow_id: row for row in history.workflows.collect()}
        self.steps = {
            (row.workflow_id, row.function_id): row for row in history.steps.collect()
        }
        self.requests = history.requests.orderBy(
            "request_id", ascending=False
        ).collect()
        self.stamps = set()

    def is_finished(self, workflow_id: str) -> bool:
        return (
            workflow_id in self.workflows
            and self.workflows[workflow_id].status in TERMINAL_STATUSES
        )

    def open_inputs(self, workflow_key: str) -> dict[str, dict]:
        requests = (
            row
            for row in self.requests
            if row.workflow_key == workflow_key and row.workflow_id is not None
        )
        first_inputs = {
            row.workflow_id: read(row.input)
            for row in requests
            if row.workflow_id.replace("\xa0", "x").strip()
        }
        return {
            workflow_id: value
            for workflow_id, value in first_inputs.items()
            if isinstance(value, dict) and not self.is_finished(workflow_id)
        }

    def assert_payload(self, text: str, expected: dict) -> None:
        """Assert that ``text`` parses to ``expected``, where ``NEW_STAMP`` matches a UUID not yet seen in this run."""
        actual = read(text)
        if expected.get("~:stamp-id") is NEW_STAMP:
            stamp_id, actual["~:stamp-id"] = actual["~:stamp-id"], NEW_STAMP
            assert (
                re.fullmatch("~u" + UUID_PATTERN, stamp_id)
                and stamp_id not in self.stamps
            )
            self.stamps.add(stamp_id)
        assert actual == expected


def test_stamp_workflow_matches_reference(spark, source):
    history = InMemoryHistory(spark, source)
    inputs = history.open_inputs("docs/stamp-note")
    rows = execution.run_stamp_workflow(spark, source).collect()
    assert inputs and sorted(row[:2] for row in rows) == [
        (workflow_id, step) for workflow_id in sorted(inputs) for step in range(3)
    ]
    outputs = {}
    for row in sorted(rows, key=lambda row: row.function_id):
        recorded_step = history.steps.get(row[:2])
        outputs[row[:2]] = read(
            row.output, recorded_step and recorded_step.serialization
        )
        stamp_output = outputs[row.workflow_id, 0]
        assert (row.replayed, row.note) == (
            recorded_step is not None,
            get_string_field(outputs[row[:2]], "~:note"),
        )
        if recorded_step:
            assert row.output == recorded_step.output
        elif row.function_name == "stamp":
            added_fields = {
                "~:stamped-at": {"~#time/instant": "2025-03-29T00:00:00Z"},
                "~:stamp-id": NEW_STAMP,
            }
            history.assert_payload(
                row.output, {**inputs[row.workflow_id], **added_fields}
            )
        elif row.function_name == "finish" and isinstance(stamp_output, dict):
            history.assert_payload(
                row.output, {**stamp_output, "~:state": "~:completed"}
            )
        else:
            assert (
                row.output
                == {"SYS.sleep": "1743206400050", "finish": None}[row.function_name]
            )


def test_parent_child_workflow_matches_reference(spark, source):
    history = InMemoryHistory(spark, source)
    inputs = history.open_inputs("docs/relay-note")
    rows = execution.run_parent_child(spark, source).collect()
    assert inputs and sorted(row[:2] for row in rows) == [
        (parent_id, f"{parent_id}|child") for parent_id in sorted(inputs)
    ]
    for row in rows:
        child = history.workflows.get(row[1])
        first_step = history.steps.get((row[1], 0))
        stamp_id = first_step and get_string_field(
            read(first_step.output, first_step.serialization), "~:stamp-id"
        )
        assert row.recorded_stamp == stamp_id
        assert row.new_steps == sum(
            (row.workflow_id, step) not in history.steps for step in (0, 1)
        )
        if history.is_finished(row.child_workflow_id):
            status = "ERROR" if child.status in FAILED_STATUSES else "SUCCESS"
            assert (row.child_outcome, row.status, row.child_result) == (
                "replay",
                status,
                child.output,
            )
        else:
            assert (row.child_outcome, row.status) == (
                "resumed" if child else "fresh",
                "SUCCESS",
            )
            added_fields = {
                "~:state": "~:completed",
                "~:stamp-id": stamp_id or NEW_STAMP,
            }
            history.assert_payload(
                row.child_result, {**inputs[row.workflow_id], **added_fields}
            )


def test_decoded_standard_payloads_match_python_parser(spark, source):
    history = InMemoryHistory(spark, source)
    rows_by_key = {
        **history.steps,
        **{(workflow_id, None): row for workflow_id, row in history.workflows.items()},
    }
    expected = {
        (*key, column): read(text, row.serialization)
        for key, row in rows_by_key.items()
        for column, text in row.asDict().items()
        if column in ("input", "output", "error") and text is not None
    }
    actual = payloads.decode_custom_format(spark, source, readers={}).collect()
    assert (
        len(actual) == len(expected)
        and {row[:3]: read(row.decoded) for row in actual} == expected
    )


def test_every_run_with_steps_gets_one_finite_score(spark, source):
    history = InMemoryHistory(spark, source)
    rows = estimates.detect_unusual_runs(spark, source).collect()
    ids_with_steps = {
        workflow_id for workflow_id, _ in history.steps
    } & history.workflows.keys()
    assert sorted(row.workflow_id for row in rows) == sorted(ids_with_steps)
    assert all(
        0 <= row.score < math.inf
        and (row.workflow_id, row.function_id) in history.steps
        for row in rows
    )


def test_every_standard_format_step_error_is_in_one_cluster(spark, source):
    steps = InMemoryHistory(spark, source).steps.values()
    standard_format_errors = [
        row
        for row in steps
        if row.error and row.serialization in (None, "transit_json_verbose")
    ]
    rows = estimates.cluster_error_messages(spark, source).collect()
    assert sum(row.step_errors for row in rows) == len(standard_format_errors)
    cluster_sizes = {row.cluster_id: row.cluster_texts for row in rows}
    assert sum(cluster_sizes.values()) == sum(
        row.step_errors + row.log_lines for row in rows
    )
