"""Tests for streaming jobs, restarting each job from its checkpoint for every micro-batch."""

from __future__ import annotations

import pytest

from tests.compare import connect_duckdb
from tests.rows import at, deliver, make_request, step, to_sorted_tuples
from wakeline.queries.expected import expand_includes
from wakeline.queries.streams import stream_dispatch, stream_step_archive
from wakeline.streaming import events, requests, statuses, steps


def test_each_created_workflow_matches_an_accepted_request(spark, awkward):
    sql = """
        WITH @{screened_requests}
        SELECT coalesce(workflow_id, 'request-' || request_id) AS id, count(*) OVER (PARTITION BY id), request_id,
               if(route = 'start' AND queue_name IS NULL, 'PENDING', 'ENQUEUED'), queue_name, resolved_version
        FROM screened WHERE rejection IS NULL AND id NOT IN (SELECT workflow_id FROM workflow_status)
    """
    candidates = set(connect_duckdb(awkward).sql(expand_includes(sql)).fetchall())
    created = to_sorted_tuples(stream_dispatch(spark, awkward))
    assert set(created) <= candidates
    assert [row[0] for row in created] == sorted({row[0] for row in candidates})


def test_step_archive_replay_is_idempotent(spark, history, target):
    source = history(
        operation_outputs=[
            step("w", ordinal, span=(0, ordinal or None)) for ordinal in range(20)
        ]
    )
    for _ in range(2):
        assert to_sorted_tuples(
            stream_step_archive(spark, source, target), "steps"
        ) == [(1,), (19,)]
    assert (
        spark.read.parquet(f"{target}/step_archive/completed_date=1970-01-01").count()
        == 19
    )
