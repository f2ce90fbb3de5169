"""Tests for the step, log and replay reports, with hand-computed results for each verdict, tie and boundary."""

from __future__ import annotations

from tests.rows import NOW, at, at_ms, step, workflow

AWAIT, SLEEP = "SYS.getResult", "SYS.sleep"


def span(start, end):
    return at_ms(start), at_ms(end)


def line(second, message="Step start", workflow_id="w"):
    return {"logged_at": at(second), "workflow_id": workflow_id, "message": message}


def make_step_spec(call_id, kind, *options, name=None, body_size=1, **columns):
    entries = [dict(zip(("opt", "kind", "literal"), option)) for option in options]
    return {
        "call_id": call_id,
        "spec_kind": kind,
        "name": name,
        "options": entries,
        "body_size": body_size,
        **columns,
    }


def make_named_steps(workflow_id, names):
    return [step(workflow_id, 2 * ordinal, name) for ordinal, name in enumerate(names)]


NAME_OPTION = ("name", "string", "load")


def test_resolve_step_options(expect):
    valid_options = [
        ("max-attempts", "integer", "3"),
        ("retry-interval", "duration", "250"),
        ("backoff-rate", "float", "1.5"),
    ]
    wrong_type_options = [
        ("max-attempts", "float", "3"),
        ("retry-interval", "integer", "250"),
        ("backoff-rate", "string", "2"),
    ]
    expect(
        "resolve_step_options",
        [
            (1, "ok", " load ", 1, None, None),
            (2, "ok", "load", None, None, None),
            (3, "ok", "load", 3, 250, 1.5),
            (4, "ok", "load", None, None, None),
            (5, "ok", "load", 1, None, 2.0),
            *((call_id, "unknown", None, None, None, None) for call_id in (6, 7)),
            *((call_id, "rejected", None, None, None, None) for call_id in (8, 9, 10)),
        ],
        step_specs=[
            make_step_spec(1, "string", *valid_options, name=" load "),
            make_step_spec(2, "built", name="load"),
            make_step_spec(
                3,
                "map",
                ("name", "string", "first"),
                ("max-attempts", "integer", "9"),
                NAME_OPTION,
                *valid_options,
            ),
            make_step_spec(4, "map", NAME_OPTION, *wrong_type_options),
            make_step_spec(
                5,
                "map",
                NAME_OPTION,
                ("Max-attempts", "integer", "3"),
                ("backoff-rate", "integer", "2"),
            ),
            make_step_spec(6, "computed"),
            make_step_spec(
                7, "map", NAME_OPTION, ("name", "computed", None), *valid_options
            ),
            make_step_spec(8, "string", name="\t"),
            make_step_spec(9, "keyword", name="load"),
            make_step_spec(10, "map", ("name", "keyword", "load"), name="load"),
        ],
    )


def test_step_spec_findings(expect):
    invalid_options = [
        ("tries", "integer", "3"),
        ("max-attempts", "integer", "0"),
        ("max-attempts", "string", "3"),
    ]
    invalid_options += [
        ("backoff-rate", "nil", None),
        ("retry-interval", "float", "1.5"),
    ]
    valid_options = [
        ("max-attempts", "integer", "1"),
        ("max-attempts", "computed", None),
        ("backoff-rate", "float", "2.0"),
    ]
    valid_options += [
        ("retry-interval", "duration", "5"),
        ("retry?", "computed", None),
        (None, "nil", None),
    ]
    expect(
        "step_spec_findings",
        [
            *((call_id, -1, "invalid-step", "error") for call_id in (1, 2, 3)),
            (2, -1, "empty-step-body", "warning"),
            *((4, index, "invalid-step", "error") for index in (0, 1)),
            *((5, index, "invalid-step-option", "warning") for index in range(1, 6)),
        ],
        step_specs=[
            make_step_spec(1, "keyword", name="load"),
            make_step_spec(2, "string", name=" ", body_size=0),
            make_step_spec(3, "map", name="load"),
            make_step_spec(
                4,
                "map",
                ("name", "string", ""),
                ("name", "keyword", "load"),
                ("name", "computed", None),
            ),
            make_step_spec(5, "map", NAME_OPTION, *invalid_options),
            make_step_spec(6, "map", NAME_OPTION, *valid_options),
            make_step_spec(7, "built", *invalid_options),
        ],
    )


def test_step_overlaps(expect):
    overlap_cases = [
        (AWAIT, "c", 11, 12, "await_in_step"),
        (SLEEP, "c", 12, 13, "child_start_in_step"),
        (SLEEP, None, 13, 14, "sleep_in_step"),
        ("SYS.setEvent", None, 14, 15, "event_in_step"),
        ("work", None, 19, 20, "nested_step"),
        ("work", None, 19, 20.001, "overlapping_step"),
    ]
    ignored_spans = [span(10, 11), span(20.001, 21), span(16, 15), (at_ms(16), None)]
    expect(
        "step_overlaps",
        [
            ("w", 0, ordinal, case[-1], 1000)
            for ordinal, case in enumerate(overlap_cases, 1)
        ],
        operation_outputs=[
            step("w", 0, span=span(10, 20)),
            *(
                step("w", n, name, child, span(start, end))
                for n, (name, child, start, end, _) in enumerate(overlap_cases, 1)
            ),
            *(
                step("w", ordinal, SLEEP, span=times)
                for ordinal, times in enumerate(ignored_spans, 10)
            ),
            step("touching", 0, span=span(0, 5)),
            step("touching", 1, SLEEP, span=span(5, 9)),
            step("touching", 2, span=span(6, 7)),
        ],
    )


def test_tag_log_lines(expect):
    spans = {"outer": (10, 20), "long": (12, 16), "short": (12, 14), "twin": (12, 14)}
    expected_tags = {
        9.9999: None,
        10: 0,
        12: 3,
        14.0009: 3,
        14.001: 1,
        17: 0,
        20: 0,
        20.001: None,
    }
    expected_rows = [
        (at(second), "w", "m", tag, None if tag is None else list(spans)[tag])
        for second, tag in expected_tags.items()
    ]
    expect(
        "tag_log_lines",
        [*expected_rows, expected_rows[1], (at(12), None, "m", None, None)],
        log_lines=[
            *(line(second, "m") for second in [*expected_tags, 10]),
            line(12, "m", None),
        ],
        operation_outputs=[
            *(
                step("w", ordinal, name, span=span(*times))
                for ordinal, (name, times) in enumerate(spans.items())
            ),
            step("w", 9, "untimed", span=(at_ms(13), None)),
        ],
    )


def test_step_retry_counts(expect):
    expect(
        "step_retry_counts",
        [("flaky", 3, 6, 2, 1, 3)],
        log_lines=[
            *map(line, [1, 1, 1.0001, 10.0009, 10.001, 15, 25, 31]),
            line(2, "step start"),
        ],
        operation_outputs=[
            step("w", 0, SLEEP, span=span(0, 5)),
            step("w", 1, "flaky", span=span(9, 10)),
            step("w", 2, "tied", span=span(0, 10)),
            step("w", 3, "flaky", span=span(15, 20), error="gave up"),
            step("w", 4, "flaky", span=span(25, 30)),
        ],
    )


def test_retry_budget(expect):
    def make_deployed_spec(call_id, name, max_attempts, version="v1"):
        options = [("name", "string", name), ("max-attempts", "integer", max_attempts)]
        return make_step_spec(
            call_id, "map", *options, workflow_key="job", app_version=version
        )

    verdicts = {
        "other-release": (None, "undeclared"),
        "signed": (None, "unknown_limit"),
        "once": (1, "over"),
        "failed": (2, "exhausted"),
        "passed": (2, "within"),
        "generous": (3, "within"),
    }
    limits = [
        ("signed", "+5"),
        ("signed", "5"),
        ("once", "1"),
        ("failed", "2"),
        ("passed", "2"),
    ]
    limits += [("generous", "1"), ("generous", "3"), ("other-release", "2", "v2")]
    expect(
        "retry_budget",
        [
            ("w", ordinal, name, 2, *verdict)
            for ordinal, (name, verdict) in enumerate(verdicts.items())
        ],
        workflow_status=[workflow("w", class_name=None, app_version="v1")],
        operation_outputs=[
            step(
                "w",
                n,
                name,
                span=span(2 * n, 2 * n + 1),
                error=None if name == "passed" else "no",
            )
            for n, name in enumerate(verdicts)
        ],
        log_lines=list(map(line, range(12))),
        deployed_step_specs=[
            make_deployed_spec(call_id, *limit) for call_id, limit in enumerate(limits)
        ],
    )


def test_workflow_time_breakdown(expect):
    expect(
        "workflow_time_breakdown",
        [("w", 10_000, 90_000, 35_000, 10_000, 45_000), ("instant", 0, 0, 0, 0, 0)],
        workflow_status=[
            workflow("w", started_at_epoch_ms=at_ms(10), updated_at=at(100)),
            workflow(
                "instant", "CANCELLED", created_at=at(5), started_at_epoch_ms=at_ms(1)
            ),
            workflow("reversed", started_at_epoch_ms=at_ms(1.001)),
            workflow("live", "PENDING", started_at_epoch_ms=at_ms(0)),
        ],
        operation_outputs=[
            *(
                step("w", n, span=span(*times))
                for n, times in enumerate([(0, 30), (15, 20), (25, 40), (95, 200)])
            ),
            step("w", 4, AWAIT, "c", span(35, 50)),
            step("w", 5, SLEEP, span=span(50, 60)),
            step("w", 6, "start", "c", span(60, 70)),
        ],
    )


def test_durable_sleeps(expect):
    now_ms = at_ms(NOW)
    expect(
        "durable_sleeps",
        [
            ("asleep", 0, now_ms + 1, None, "over"),
            ("asleep", 1, now_ms + 1, 51, "asleep"),
            ("due", 0, now_ms, None, "overdue"),
            ("done", 0, now_ms + 1, None, "over"),
            ("no-row", 0, 5, None, "over"),
            ("no-row", 1, None, None, "unreadable"),
        ],
        workflow_status=[
            workflow("asleep", "PENDING"),
            workflow("due", "PENDING"),
            workflow("done", "ENQUEUED"),
        ],
        operation_outputs=[
            step("asleep", 0, SLEEP, output=str(now_ms + 1)),
            step(
                "asleep",
                1,
                SLEEP,
                span=(now_ms - 50, None),
                output=f'{{"~#\'":{now_ms + 1}}}',
            ),
            step("due", 0, SLEEP, output=str(now_ms)),
            step("done", 0, SLEEP, output=str(now_ms + 1)),
            step("no-row", 0, SLEEP, output="5"),
            step("no-row", 1, SLEEP, output="5.0"),
        ],
    )


def test_diff_runs(expect):
    expect(
        "diff_runs",
        [
            ("run-c", "baseline", 0, "run-a", "work", "<wf>/c", "1"),
            ("run-c", "rerun", 0, "run-a", "work", "<wf>/c", None),
            ("run-c", "baseline", 1, "run-a", SLEEP, None, "<epoch-ms>"),
        ],
        workflow_status=[
            *(
                workflow(workflow_id, input="[1]")
                for workflow_id in ("run-b", "run-a", "run-c")
            ),
            workflow("other-input", input="[1 ]"),
            workflow("failed", "ERROR", input="[1]"),
            workflow("child", parent="run-a", input="[1]"),
        ],
        operation_outputs=[
            *(
                step(workflow_id, 0, child=f"{workflow_id}/c", output="1")
                for workflow_id in ("run-a", "run-b")
            ),
            *(
                step(workflow_id, 1, SLEEP, output=wake_at_ms)
                for workflow_id, wake_at_ms in (("run-a", "5"), ("run-b", "6"))
            ),
            step("run-c", 0, child="run-c/c"),
        ],
    )


def test_diff_histories(expect):
    base64_format = {"serialization": "text_base64"}
    expect(
        "diff_histories",
        [
            (
                "id",
                1,
                "changed",
                ("function_name", "error"),
                "work",
                "other",
                None,
                None,
                True,
            ),
            ("id", 2, "missing", (), "work", None, "<wf>", None, False),
            (
                "id",
                3,
                "changed",
                ("child_workflow_id", "output"),
                "work",
                "work",
                "1",
                "MQ",
                False,
            ),
            ("new", 5, "extra", (), None, "work", None, None, True),
        ],
        operation_outputs=[
            step("id", n, output=output)
            for n, output in enumerate(["1", None, "id", "1"])
        ],
        replay_outputs=[
            step("id", 0, output="MQ==", **base64_format),
            step("id", 1, "other", error=""),
            step("id", 3, child="c", output="MQ", **base64_format),
            step("new", 5),
        ],
    )


def test_step_sequence_variants(expect):
    runs = {"b": "xxyx", "B": "xyyx", "c": "yx", "empty": ""}
    expect(
        "step_sequence_variants",
        [
            ("app", "job", None, "x > y > x", 2, 0.5, "B"),
            ("app", "job", None, "y > x", 1, 0.25, "c"),
            ("app", "job", None, "", 1, 0.25, "empty"),
            ("app", "job", "v2", "", 1, 1.0, "newer"),
        ],
        workflow_status=[
            *map(workflow, runs),
            workflow("newer", app_version="v2"),
            workflow("failed", "ERROR"),
        ],
        operation_outputs=[
            row
            for workflow_id, step_names in runs.items()
            for row in make_named_steps(workflow_id, step_names)
        ],
    )


def test_largest_step_outputs(expect):
    tied_keys = [("B", 20), *(("a", ordinal) for ordinal in range(10))]
    expect(
        "largest_step_outputs",
        [
            ("work", 1, "z", 0, 4, 37, 12),
            *(
                ("work", rank, *key, 3, 37, 12)
                for rank, key in enumerate(tied_keys[:9], 2)
            ),
        ],
        operation_outputs=[
            step("z", 0, output="éé"),
            step("z", 1),
            *(step(*key, output="abc") for key in tied_keys),
        ],
    )


def test_replay_compatibility(expect):
    successful_runs = {"p1": "xyz", "p2": "xz"}
    pending_runs = {
        "prefix": "xy",
        "shortcut": "xz",
        "fresh": "",
        "swapped": "xzyx",
        "late-start": "y",
        "as-before": "xq",
    }
    expect(
        "replay_compatibility",
        [
            *(
                (workflow_id, "v1", "compatible", 2, None, None)
                for workflow_id in ("prefix", "shortcut", "fresh")
            ),
            ("swapped", "v1", "diverges", 2, 4, "y"),
            ("late-start", "v1", "diverges", 2, 0, "y"),
            ("as-before", "v1", "diverges", 2, 2, "q"),
            ("other-kind", None, "no_evidence", 0, None, None),
        ],
        app_versions=[
            {"version_id": f"v{n}", "version_timestamp": at(n)} for n in (1, 2)
        ],
        workflow_status=[
            *(
                workflow(workflow_id, app_version="v2")
                for workflow_id in successful_runs
            ),
            *(
                workflow(workflow_id, "PENDING", app_version="v1")
                for workflow_id in pending_runs
            ),
            workflow("old-release", app_version="v1"),
            workflow("failed", "ERROR", app_version="v2"),
            workflow("other-kind", "PENDING", class_name=None),
        ],
        operation_outputs=[
            row
            for workflow_id, step_names in (
                successful_runs
                | pending_runs
                | dict.fromkeys(["old-release", "failed", "other-kind"], "xq")
            ).items()
            for row in make_named_steps(workflow_id, step_names)
        ],
    )


def test_stale_awaits(expect):
    awaits = [
        ("resumed", {"error": "cancelled"}),
        ("done", {"error": "failed"}),
        ("failed", {"output": "1"}),
        ("done", {}),
        ("done", {"output": "1"}),
        ("done", {"output": "MQ==", "serialization": "text_base64"}),
        ("failed", {"error": "in other words"}),
        ("no-row", {}),
    ]
    expect(
        "stale_awaits",
        [
            ("p", 0, "resumed", "PENDING", "child_unfinished"),
            ("p", 1, "done", "SUCCESS", "outcome_differs"),
            ("p", 2, "failed", "ERROR", "outcome_differs"),
            ("p", 3, "done", "SUCCESS", "result_differs"),
        ],
        workflow_status=[
            workflow("resumed", "PENDING"),
            workflow("done", output="1"),
            workflow("failed", "ERROR"),
        ],
        operation_outputs=[
            *(
                step("p", ordinal, AWAIT, child, **outcome)
                for ordinal, (child, outcome) in enumerate(awaits)
            ),
            step("p", 9, "start", "resumed"),
        ],
    )


def test_format_drift(expect):
    default_format = "transit_json_verbose"
    expect(
        "format_drift",
        [
            ("mixed", ("", "Z", default_format), 4, 2, True),
            ("no-row", ("packed",), 1, 1, False),
        ],
        workflow_status=[
            workflow("mixed"),
            workflow("clean", serialization=default_format),
        ],
        operation_outputs=[
            *(
                step("mixed", ordinal, serialization=format_name)
                for ordinal, format_name in enumerate([default_format, "Z", ""])
            ),
            step("no-row", 0, serialization="packed"),
            step("clean", 0),
        ],
    )
