"""Test every audit finding and status summary level against hand-computed results."""

from __future__ import annotations

from tests.rows import at, step, workflow


def test_link_audit_reports_each_finding_type(expect):
    parents = {
        "root": None,
        "sound": "root",
        "adopted": "other",
        "loose": None,
        "unstarted": "root",
        "self": "self",
    }
    parents |= {"x": "z", "y": "x", "z": "y", "way in": None, "way out": "z"}
    links = [
        ("root", child)
        for child in ("sound", "sound", "adopted", "loose", "gone", "sound ")
    ]
    links += [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("way in", "x"),
        ("z", "way out"),
    ]
    links += [("ghost 1", "ghost 2"), ("ghost 2", "ghost 1")]
    expect(
        "link_audit",
        [
            ("root", "gone", "missing_child"),
            ("root", "sound ", "missing_child"),
            ("ghost 1", "ghost 2", "missing_child"),
            ("ghost 2", "ghost 1", "missing_child"),
            ("root", "adopted", "parent_mismatch"),
            ("root", "loose", "parent_mismatch"),
            ("way in", "x", "parent_mismatch"),
            ("other", "adopted", "no_step"),
            ("root", "unstarted", "no_step"),
            ("self", "self", "cycle"),
            ("x", "y", "cycle"),
            ("y", "z", "cycle"),
            ("z", "x", "cycle"),
            ("ghost 1", "ghost 2", "cycle"),
            ("ghost 2", "ghost 1", "cycle"),
        ],
        workflow_status=[
            workflow(name, parent=parent) for name, parent in parents.items()
        ],
        operation_outputs=[
            step(parent, ordinal, child=child)
            for ordinal, (parent, child) in enumerate(links)
        ],
    )


def test_audit_history_reports_each_finding_type(expect):
    expect(
        "history_audit",
        [
            ("lower case", "unknown_status", 1),
            ("reversed", "updated_before_created", 1),
            ("reversed", "error_missing", 1),
            ("gaps", "step_gaps", 3),
            ("times", "reversed_steps", 1),
            ("times", "untimed_steps", 3),
            ("orphan", "orphan_steps", 2),
            ("orphan", "step_gaps", 1),
            ("orphan", "untimed_steps", 1),
        ],
        workflow_status=[
            workflow("sound", "ERROR", error="", updated_at=at(0)),
            workflow("cancelled without an error", "CANCELLED"),
            workflow("lower case", "success"),
            workflow("reversed", "ERROR", updated_at=at(-0.001)),
            workflow("gaps"),
            workflow("times"),
        ],
        operation_outputs=[
            *(step("sound", ordinal, span=(5, 5)) for ordinal in (-3, 0, 1)),
            *(
                step("gaps", ordinal, span=(1, 2))
                for ordinal in (1, 2, 63, 64, 65, 128)
            ),
            *(
                step("times", n, span=span)
                for n, span in enumerate([(2, 1), (None, 1), (1, None), (None, None)])
            ),
            step("orphan", 0, span=(1, 2)),
            step("orphan", 2),
        ],
    )


def test_status_summary_aggregates_each_rollup_level(expect):
    runs = [
        ("q", "job", "v1", "PENDING"),
        ("q", "job", "v1", "SUCCESS"),
        ("q", "job", None, "ENQUEUED"),
        ("q", "job", None, "CANCELLED"),
        ("q", "mail", "v1", "ERROR"),
        (None, "job", "v1", "MAX_RECOVERY_ATTEMPTS_EXCEEDED"),
        (None, "job", "v1", "SUCCESS "),
    ]
    expect(
        "status_summary",
        [
            (3, "q", "job", "v1", 2, 1, 0, 1, 0),
            (3, "q", "job", None, 2, 1, 1, 1, 0),
            (3, "q", "mail", "v1", 1, 0, 1, 1, 0),
            (3, None, "job", "v1", 2, 0, 1, 1, 1),
            (2, "q", "job", None, 4, 2, 1, 2, 0),
            (2, "q", "mail", None, 1, 0, 1, 1, 0),
            (2, None, "job", None, 2, 0, 1, 1, 1),
            (1, "q", None, None, 5, 2, 2, 3, 0),
            (1, None, None, None, 2, 0, 1, 1, 1),
            (0, None, None, None, 7, 2, 3, 4, 1),
        ],
        workflow_status=[
            workflow(
                str(i),
                status,
                queue_name=queue,
                workflow_name=name,
                app_version=version,
            )
            for i, (queue, name, version, status) in enumerate(runs)
        ],
    )
