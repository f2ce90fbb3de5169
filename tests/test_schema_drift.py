"""Tests for payload schema drift between releases, with hand-computed expected results."""

from __future__ import annotations

from tests.rows import at, step, text, to_sorted_tuples, workflow
from wakeline.queries.payloads import payload_schema_drift

# The lexicographic order of these IDs differs from their release order.
VERSIONS = [
    {"version_id": name, "version_timestamp": at(second)}
    for second, name in enumerate(["9", "10", "11"])
]


def make_workflow_runs(version: str | None, *outputs, **columns) -> list[dict]:
    return [
        workflow(
            f"{version}-{index}", app_version=version, output=text(output), **columns
        )
        for index, output in enumerate(outputs)
    ]


def test_classifies_schema_changes_and_flags_upgrade_and_rollback_breakage(
    spark, history
):
    old = {
        "gone": 1,
        "widened": 1,
        "retyped": {"inner": 1},
        "loosened": 1,
        "list": [],
        "same": "~:a",
    }
    new = {
        "new": {"inner": 1},
        "widened": 1.5,
        "retyped": "text",
        "tightened": 1,
        "list": [1],
        "same": "~:b",
    }
    workflows = make_workflow_runs(
        "9", old, {**old, "tightened": 1}
    ) + make_workflow_runs("10", new, {**new, "loosened": 1, "rare": None})
    actual = payload_schema_drift(
        spark, history(workflow_status=workflows, app_versions=VERSIONS)
    )
    assert to_sorted_tuples(
        actual,
        "path",
        "change",
        "payloads_before",
        "payloads",
        "breaks_upgrade",
        "breaks_rollback",
    ) == [
        ("$.gone", "removed", 2, 0, False, True),
        ("$.loosened", "now_optional", 2, 1, False, True),
        ("$.new", "added", 0, 2, True, False),
        ("$.rare", "added", 0, 1, False, False),
        ("$.retyped", "retyped", 2, 2, True, True),
        ("$.tightened", "now_required", 1, 2, True, False),
        ("$.widened", "retyped", 2, 2, False, True),
    ]


def test_baseline_is_latest_prior_release_with_readable_payloads_for_same_step(expect):
    # The output of release 10 is intentionally truncated.
    outputs_by_version = {
        "9": "1",
        "10": "{cut",
        "11": '"one"',
        "unknown": "true",
        None: "true",
    }
    workflows = [
        workflow(f"w{version}", "PENDING", class_name=None, app_version=version)
        for version in outputs_by_version
    ]
    expect(
        "payload_schema_drift",
        [
            (
                None,
                "job",
                "step:work",
                "9",
                "11",
                "$",
                "retyped",
                ("integer",),
                ("string",),
                1,
                1,
                True,
                True,
                1,
            )
        ],
        workflow_status=[
            *workflows,
            workflow("finished", class_name=None, app_version="9"),
        ],
        operation_outputs=[
            step(f"w{version}", 0, output=output)
            for version, output in outputs_by_version.items()
        ],
        app_versions=VERSIONS,
    )
