"""Tests for the queue and request reports, with hand-computed cases covering each outcome, tie and boundary."""

from __future__ import annotations

from tests.rows import NOW, at, at_ms, make_request, workflow


def make_queued_workflow(
    workflow_id, queue="q", status="ENQUEUED", created=0, started=None, **columns
):
    timestamps = {
        "created_at": at(created),
        "started_at_epoch_ms": None if started is None else at_ms(started),
    }
    return workflow(workflow_id, status, queue_name=queue, **timestamps, **columns)


def test_claim_order(expect):
    expect(
        "queue_claim_order",
        [
            ("urgent", "q", None, -1, 1),
            ("B", "q", None, 0, 2),
            ("a", "q", None, 0, 3),
            ("old", "lanes", "x", 0, 1),
            ("new", "lanes", "x", 0, 2),
            ("no-key", "lanes", None, 0, 1),
            *((f"w{n:03}", "wide", None, 0, n + 1) for n in range(300)),
        ],
        work_queues=[
            {"queue_name": "q", "concurrency": 3, "priority_enabled": True},
            {"queue_name": "lanes", "partitioning_enabled": True},
            {"queue_name": "wide", "concurrency": 300},
            {"queue_name": "closed", "concurrency": 0},
        ],
        workflow_status=[
            make_queued_workflow(
                "urgent", created=9, priority=-1, queue_partition_key="ignored"
            ),
            make_queued_workflow("a", created=1, priority=0),
            make_queued_workflow("B", created=1),
            make_queued_workflow("A-later", created=2),
            make_queued_workflow("running", status="PENDING", priority=-5),
            make_queued_workflow("old", "lanes", priority=9, queue_partition_key="x"),
            make_queued_workflow(
                "new", "lanes", created=1, priority=1, queue_partition_key="x"
            ),
            make_queued_workflow("no-key", "lanes"),
            make_queued_workflow("shut-out", "closed"),
            make_queued_workflow("unregistered", "Q"),
            *(make_queued_workflow(f"w{n:03}", "wide") for n in range(301)),
        ],
    )


def test_claimable_work(expect):
    expect(
        "claimable_work",
        [
            ("any-version", "q", None, 3, "B", "claimable"),
            ("pinned", "q", "v1", 1, "a", "claimable"),
            ("unheard", "r", "v1", 0, None, "no_listener"),
            ("retired", "q", "v0", 0, None, "no_version_match"),
            ("stray", "gone", "v1", 0, None, "unknown_queue"),
            ("queueless", None, "v0", 0, None, "unknown_queue"),
        ],
        work_queues=[{"queue_name": "q"}, {"queue_name": "r"}],
        executors=[
            {
                "executor_id": "a",
                "app_version": "v1",
                "listen_queues": ["q", "q", "gone"],
            },
            {"executor_id": "B", "app_version": "v2", "listen_queues": []},
            {"executor_id": "c"},
        ],
        workflow_status=[
            make_queued_workflow("any-version"),
            make_queued_workflow("pinned", app_version="v1"),
            make_queued_workflow("unheard", "r", app_version="v1"),
            make_queued_workflow("retired", app_version="v0"),
            make_queued_workflow("stray", "gone", app_version="v1"),
            make_queued_workflow("queueless", None, app_version="v0"),
            make_queued_workflow("running", status="PENDING"),
        ],
    )


def test_concurrency_peaks(expect):
    def make_run(workflow_id, start, end, executor=None, queue="q", status="SUCCESS"):
        return make_queued_workflow(
            workflow_id,
            queue,
            status,
            started=start,
            updated_at=at(end),
            executor_id=executor,
        )

    expect(
        "concurrency_peaks",
        [
            ("queue", "q", None, 2, at_ms(5), 1, 10_000),
            ("executor", "q", "x", 1, at_ms(0), None, 0),
            ("queue", "open", None, 1, at_ms(NOW - 3), 0, 3_000),
        ],
        work_queues=[
            {"queue_name": "q", "concurrency": 1},
            {"queue_name": "open", "concurrency": 0},
        ],
        workflow_status=[
            make_run("first", 0, 10, "x"),
            make_run("touching", 10, 20, "x", status="ERROR"),
            make_run("across", 5, 15),
            make_run("instant", 7, 7, "y"),
            make_run("waiting", 0, 20, status="ENQUEUED"),
            make_run("still-running", NOW - 3, 1, queue="open", status="PENDING"),
        ],
    )


def test_rate_limit_breaches(expect):
    start_times = {
        "a": 0,
        "b": 1,
        "a-period-later": 10,
        "just-within": 10.999,
        "t1": 40,
        "t2": 40,
        "t3": 40,
        "never": None,
    }
    expect(
        "rate_limit_breaches",
        [
            (name, "q", at_ms(start_times[name]), 3, 2)
            for name in ("just-within", "t1", "t2", "t3")
        ],
        work_queues=[
            {"queue_name": "q", "rate_limit": 2, "rate_period_ms": 10_000},
            {"queue_name": "no-period", "rate_limit": 0, "rate_period_ms": 0},
        ],
        workflow_status=[
            *(
                make_queued_workflow(name, started=start)
                for name, start in start_times.items()
            ),
            make_queued_workflow("x", "no-period", started=0),
        ],
    )


def test_wait_percentiles(expect):
    expect(
        "queue_wait_percentiles",
        [
            ("q", 0, 20, 10_500.0, 10_000, 19_000, 20_000, 20_000),
            ("q", 1, 1, 0.0, 0, 0, 0, 0),
        ],
        workflow_status=[
            *(
                make_queued_workflow(
                    f"w{wait}", started=wait, priority=[None, 0][wait % 2]
                )
                for wait in range(1, 21)
            ),
            make_queued_workflow(
                "same-millisecond", created=0.0009, started=0, priority=1
            ),
            make_queued_workflow("negative", created=1, started=0.999),
            make_queued_workflow("direct", None, started=5),
        ],
    )


def test_backlog_hourly(expect):
    first_hours = [("q", at(3600), 3, 3_600_000, 3), ("q", at(7200), 2, 7_100_000, 0)]
    expect(
        "queue_backlog_hourly",
        [
            *first_hours,
            *(
                ("q", at(3600 * hour), 1, 3_600_000 * (hour - 1), 0)
                for hour in range(3, 673)
            ),
            *(("idle", at(3600 * hour), 0, None, 0) for hour in range(1, 673)),
        ],
        work_queues=[{"queue_name": "q"}, {"queue_name": "idle"}],
        workflow_status=[
            make_queued_workflow("from-the-start", status="PENDING", started=7200),
            make_queued_workflow(
                "cancelled", status="CANCELLED", created=100, updated_at=at(7200.001)
            ),
            make_queued_workflow("left-on-the-mark", created=200, started=3600),
            make_queued_workflow("came-on-the-mark", created=3600),
        ],
    )


def test_priority_inversions(expect):
    expect(
        "priority_inversions",
        [("pushy", "q", 5, 2)],
        work_queues=[
            {"queue_name": "q", "priority_enabled": True, "partitioning_enabled": True},
            {"queue_name": "fifo"},
        ],
        workflow_status=[
            make_queued_workflow("pushy", started=10, priority=5),
            make_queued_workflow("overtaken", created=9.999, started=10.001),
            make_queued_workflow("overtaken-too", started=20, priority=4),
            make_queued_workflow("came-too-late", created=10, started=11),
            make_queued_workflow("started-together", started=10),
            make_queued_workflow("equal", started=30, priority=5),
            make_queued_workflow("other-lane", started=50, queue_partition_key="x"),
            make_queued_workflow("first", "fifo", started=1, priority=9),
            make_queued_workflow("second", "fifo", started=2),
        ],
    )


def test_request_eligibility(expect):
    expect(
        "request_eligibility",
        [
            (1, at_ms(NOW), None, "ready", False),
            (2, at_ms(NOW) + 1, at_ms(NOW) + 1, "delayed", True),
            (3, at_ms(NOW) + 9, at_ms(NOW), "expired", True),
            (4, at_ms(4), at_ms(15), "expired", False),
            (5, at_ms(5), None, "ready", False),
        ],
        dispatch_requests=[
            make_request(1, "a", requested_at=at(NOW)),
            make_request(
                2, "a", requested_at=at(NOW), delay_ms=1, deadline=at(NOW + 0.001)
            ),
            make_request(3, "a", requested_at=at(NOW), delay_ms=9, deadline=at(NOW)),
            make_request(4, "started", timeout_ms=5_000, deadline=at(NOW + 1)),
            *[make_request(5, "not-started", timeout_ms=1)] * 2,
        ],
        workflow_status=[make_queued_workflow("started", started=10)],
    )


def test_idempotency_conflicts(expect):
    expect(
        "idempotency_conflicts",
        [("a", 1, 4, 2, 3, "PENDING"), ("b", 5, 2, 1, 6, None)],
        dispatch_requests=[
            make_request(2, "a", input="1", route="enqueue"),
            make_request(1, "a", input="1"),
            *[make_request(3, "a", input="1 ")] * 2,
            make_request(4, "a", "app/other", input="1"),
            make_request(5, "b"),
            make_request(6, "b", input=""),
            *(make_request(number, "same") for number in (7, 8)),
            *(make_request(number, " ", input=str(number)) for number in (9, 10)),
        ],
        workflow_status=[workflow("a", "PENDING")],
    )
