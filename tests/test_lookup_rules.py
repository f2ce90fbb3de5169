"""Tests for lookups, version reports and schedule reports against hand-computed results."""

from __future__ import annotations

from tests.rows import (
    NOW,
    at,
    make_call,
    make_definition,
    make_event,
    at_ms,
    step,
    workflow,
)

ERROR = '{"~:ex/message":"boom"}'
EVENT_WRITES = [
    make_event(1, "w", ":job/phase", "tied, lower", second=10),
    make_event(2, "w", "phase", "tied, higher", second=10),
    make_event(0, "w", ":phase", None, second=20),
    make_event(3, "w", "job/phase", "another event", second=15),
]
EVENT_READS = [
    *(
        make_call(second, "get_event", "w", event_key=":any/phase")
        for second in (9, 10, 10, 19, 20)
    ),
    make_call(21, "get_event", "w"),
    make_call(22, "get_event", "W", event_key="phase"),
    make_call(23, "GET_EVENT", "w", event_key="phase"),
]
UNMATCHED_READS = [(21, "w", None, None, None), (22, "W", "phase", None, None)]


def test_lookup_statuses(expect):
    expect(
        "lookup_statuses",
        [
            (0, "failed", True, "ERROR", "job", at(1), None, "boom", True),
            (1, "odd", True, "done", "job", at(1), "1", ERROR, False),
            (2, "failed ", False, *[None] * 6),
            (3, None, False, *[None] * 6),
        ],
        api_calls=[
            make_call(seq, "get_status", workflow_id)
            for seq, workflow_id in enumerate(["failed", "odd", "failed ", None])
        ]
        * 2
        + [make_call(9, "list_steps", "odd")],
        workflow_status=[
            workflow("failed", "ERROR", error=ERROR),
            workflow("odd", "done", output="1", error=ERROR, serialization="packed"),
        ],
    )


def test_list_workflow_steps(expect):
    expect(
        "list_workflow_steps",
        [
            ("w", 2, 1, "work", "1", "boom", "c", at(1), None, at_ms(1), None, None),
            ("w", 10_000, 2, "work", None, "plain", None, None, None, None, None, None),
        ],
        api_calls=[
            *(
                make_call(seq, "list_steps", workflow_id)
                for seq, workflow_id in enumerate(["w", "w", None])
            ),
            make_call(5, "cancel", "v"),
        ],
        operation_outputs=[
            step("w", 10_000, error="plain"),
            step("w", 2, child="c", span=(at_ms(1), None), output="1", error=ERROR),
            step("v", 0),
        ],
    )


def test_lookup_events(expect):
    expected_by_seq = {
        9: (None, None),
        10: (2, "tied, higher"),
        19: (2, "tied, higher"),
        20: (0, None),
    }
    expected_rows = [
        (seq, "w", "phase", *event) for seq, event in expected_by_seq.items()
    ]
    expect(
        "lookup_events",
        expected_rows + UNMATCHED_READS,
        api_calls=EVENT_READS,
        event_log=EVENT_WRITES,
    )


def test_lookup_current_events(expect):
    for writes, latest_event in (
        (EVENT_WRITES, (0, None)),
        (EVENT_WRITES[:2], (2, "tied, higher")),
    ):
        expected_rows = [(seq, "w", "phase", *latest_event) for seq in (9, 10, 19, 20)]
        expect(
            "lookup_current_events",
            expected_rows + UNMATCHED_READS,
            api_calls=EVENT_READS,
            event_log=writes,
        )


def test_progress_report(expect):
    progress_payloads = {
        "ahead": '{"~:done":6,"~:total":4}',
        "zero": '{"~:done":0,"~:total":0}',
        "float": '{"~:done":1.0}',
    }
    expect(
        "progress_report",
        [
            ("ahead", at(5), 6, 4, 1.5),
            ("zero", at(5), 0, 0, None),
            ("float", at(5), None, None, None),
            ("silent", None, None, None, None),
        ],
        workflow_status=[
            *(workflow(workflow_id, "PENDING") for workflow_id in progress_payloads),
            workflow("silent", "ENQUEUED"),
            workflow("w"),
        ],
        event_log=[
            *(
                make_event(seq, workflow_id, ":job/progress", value, second=5)
                for seq, (workflow_id, value) in enumerate(progress_payloads.items())
            ),
            make_event(7, "float", "progress", progress_payloads["ahead"], second=4),
            make_event(8, "silent", "Progress", progress_payloads["ahead"]),
        ],
    )


def test_version_drain_report(expect):
    expect(
        "version_drain_report",
        [
            ("9", "pinned", at(1), None, True, 2, 1, 1, "serving"),
            ("10", None, at(NOW), None, False, 1, 0, 0, "drained"),
            ("future", None, at(NOW + 1), None, False, 0, 0, 1, "drained"),
            ("unlisted", None, None, None, False, 1, 1, 0, "stranded"),
        ],
        app_versions=[
            {
                "version_id": "9",
                "version_name": "pinned",
                "version_timestamp": at(1),
                "pinned_at": at(NOW),
            },
            {"version_id": "10", "version_timestamp": at(NOW)},
            {"version_id": "future", "version_timestamp": at(NOW + 1)},
        ],
        workflow_status=[
            workflow("a", "PENDING", app_version="9"),
            workflow("b", app_version="9"),
            workflow("c", "pending", app_version="10"),
            workflow("d", "ENQUEUED", app_version="unlisted"),
            workflow("e", "PENDING"),
        ],
        executors=[
            {"executor_id": version, "app_version": version}
            for version in ("9", "future", "nowhere")
        ],
    )


def test_version_regression(expect):
    def make_run(workflow_id, version, duration_seconds, status="SUCCESS"):
        return workflow(
            workflow_id,
            status,
            app_version=version,
            started_at_epoch_ms=at_ms(10),
            updated_at=at(10 + duration_seconds),
        )

    expect(
        "version_regression",
        [
            ("app", "job", "undated", 1, 1.0, None, None, None, None),
            ("app", "job", "9", 4, 0.25, 1000, "undated", 1.0, None),
            ("app", "job", "10", 1, 0.0, 0, "9", 0.25, 1000),
        ],
        app_versions=[
            {"version_id": "undated"},
            *({"version_id": str(n), "version_timestamp": at(n)} for n in (9, 10)),
        ],
        workflow_status=[
            make_run("a", "undated", 1, "ERROR"),
            *(make_run(f"b{seconds}", "9", seconds) for seconds in (-1, 1, 3)),
            make_run("c", "9", 2, "ERROR"),
            make_run("d", "9", 2, "CANCELLED"),
            make_run("e", "10", 0),
            make_run("f", "unlisted", 1),
        ],
    )


def test_match_schedule_ticks(expect):
    day = 86_400
    creation_offsets = {
        "before": day - 1,
        "b": day + 12,
        "B": day + 12,
        "slow": 2 * day + 12.001,
        "last-moment": 3 * day - 0.001,
    }
    expect(
        "match_schedule_ticks",
        [
            ("app/job", at(day), 2, "B", 12_000, "on_time"),
            ("app/job", at(2 * day), 2, "slow", 12_001, "late"),
            ("app/job", at(3 * day), 0, None, None, "missed"),
        ],
        workflow_definitions=[
            make_definition(1, cron="0 0 0 1-4,29 * *", registered_at=at(day))
        ],
        workflow_status=[
            *(
                workflow(workflow_id, "ERROR", created_at=at(second))
                for workflow_id, second in creation_offsets.items()
            ),
            workflow("other-class", class_name=None, created_at=at(3 * day)),
            workflow("too-new", created_at=at(NOW)),
        ],
    )
