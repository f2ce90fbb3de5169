"""Test request validation and the output of the dispatch jobs."""

from __future__ import annotations

import pytest
from tests.rows import (
    at,
    make_definition,
    make_request,
    table,
    to_sorted_tuples,
    workflow,
)
from wakeline.queries.dispatch import (
    bulk_enqueue_records,
    deduplicate_requests,
    enqueue_workflows,
    start_workflows,
)
from wakeline.sources.history import History


def test_start_inserts_new_workflows_and_quarantines_rejected_requests(
    spark, history, target, written
):
    source = history(
        workflow_definitions=[make_definition(1)],
        app_versions=[{"version_id": "v9", "version_timestamp": at(0)}],
        workflow_status=[workflow("old", output="7")],
        dispatch_requests=[
            make_request(1, "new", app_version=":newest"),
            make_request(
                2,
                "new",
                app_version=":latest",
                queue_name="  ",
                timeout_ms=5,
                input='{"~:a":1}',
            ),
            make_request(3, "new", queue_name="q"),
            make_request(4, "old"),
            make_request(5, "other", "app/unknown"),
            make_request(6, "queued", queue_name="q", priority=2),
        ],
    )
    assert to_sorted_tuples(
        start_workflows(spark, source, target),
        "request_id",
        "outcome",
        "recorded_output",
    ) == [
        (1, "bad_version", None),
        (2, "fresh", None),
        (3, "replay", None),
        (4, "replay", "7"),
        (5, "unregistered", None),
        (6, "fresh", None),
    ]
    columns = (
        "workflow_id",
        "status",
        "app_version",
        "queue_name",
        "timeout_ms",
        "priority",
        "input",
    )
    assert to_sorted_tuples(History(spark, target).workflows, *columns) == [
        ("new", "PENDING", "v9", None, 5, 0, '[{"~:a":1}]'),
        ("old", "SUCCESS", None, None, None, None, None),
        ("queued", "ENQUEUED", None, "q", None, 2, "[null]"),
    ]
    assert to_sorted_tuples(
        written("quarantine/rejected_requests"), "request_id", "reason"
    ) == [
        (1, "bad_version"),
        (5, "unregistered"),
    ]


def test_enqueue_is_idempotent_and_preserves_generated_ids(
    spark, history, target, written
):
    requests = [
        make_request(i, workflow_id, route="enqueue", queue_name="q")
        for i, workflow_id in enumerate([None, "", "a"])
    ]
    requests_path = history(
        dispatch_requests=[*requests, make_request(9, "b", route="enqueue")]
    )
    source = history()
    first, second = (
        to_sorted_tuples(
            enqueue_workflows(spark, source, target, requests_path),
            "request_id",
            "run_id",
        )
        for _ in range(2)
    )
    assert first[:2] == second[:2] and first[0][1] != first[1][1]
    assert to_sorted_tuples(History(spark, target).workflows, "workflow_id") == sorted(
        (run_id,) for _, run_id in first[:3]
    )
    rejected_df = written("quarantine/rejected_requests")
    assert to_sorted_tuples(rejected_df, "reason", "workflow_key", "workflow_id") == [
        ("missing_queue", "app/job", "b")
    ]


def test_missing_history_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no history location"):
        enqueue_workflows(spark, "")
    with pytest.raises(FileNotFoundError, match="dispatch_requests"):
        enqueue_workflows(spark, str(tmp_path))


def test_duplicate_requests_are_quarantined(spark, history, target, written):
    dedup_key = {"queue_name": "q", "deduplication_id": "d"}
    requests = [
        make_request(1, "a", **dedup_key),
        make_request(2, "b", **dedup_key, requested_at=at(0)),
        make_request(3, "c", queue_name="q"),
    ]
    deduplicate_requests(spark, history(dispatch_requests=requests * 2), target)
    assert to_sorted_tuples(written("kept_requests"), "request_id") == [(2,), (3,)]
    duplicates_df = written("quarantine/duplicate_requests")
    assert to_sorted_tuples(
        duplicates_df, "request_id", "kept_request_id", "reason"
    ) == [(1, 2, "duplicate_in_queue")]


def test_backfill_is_idempotent(spark, history, target):
    source = history(
        orders=[
            {"o_orderkey": 1, "o_orderstatus": "O"},
            {"o_orderkey": 2, "o_orderstatus": "F"},
        ]
    )
    for _ in range(2):
        bulk_enqueue_records(spark, source, target)
    columns = (
        "workflow_id",
        "status",
        "class_name",
        "workflow_name",
        "queue_name",
        "serialization",
    )
    expected = (
        "order-1",
        "ENQUEUED",
        "depot",
        "ship-parcel",
        "parcels",
        "transit_json_verbose",
    )
    assert to_sorted_tuples(History(spark, target).workflows, *columns) == [expected]
