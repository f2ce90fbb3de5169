"""The data a streaming job reads per micro-batch must not grow with history size or the number of earlier batches."""

from __future__ import annotations

import hashlib
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    at,
    make_status_change,
    deliver,
    make_event,
    at_ms,
    make_request,
    step,
    table,
    to_sorted_tuples,
)
from wakeline.jobs.ledger import Step
from wakeline.queries import streams
from wakeline.streaming import requests, statuses, steps
from wakeline.streaming.job import STATE_SETTINGS

KEYS_PER_BATCH, KEYS_IN_BACKLOG = 2_000, 60_000
ECHO_STEP = Step(0, "echo", lambda df: df.withColumn("output", F.upper("workflow_id")))


def make_hashed_id(seq: int) -> str:
    """Return a hashed ID so that keys compress poorly and do not cluster in a range."""
    return hashlib.md5(str(seq).encode()).hexdigest()


def make_request_row(seq: int, second: int) -> dict:
    return make_request(seq, make_hashed_id(seq), requested_at=at(second))


def make_pending_change(seq: int, second: int) -> dict:
    return make_status_change(
        seq, make_hashed_id(seq), "PENDING", second, deadline_epoch_ms=at_ms(second - 1)
    )


def make_step_with_child(seq: int, _: int) -> dict:
    return step(
        make_hashed_id(seq) if seq % 3 else "busy", seq, child=make_hashed_id(-seq)
    )


def build_start_latency_stream(workspace, request_stream):
    status_feed = request_stream.select(
        "workflow_id",
        F.lit("PENDING").alias("status"),
        F.col("requested_at").alias("updated_at"),
    )
    return requests.start_latency(
        workspace, request_stream, status_feed, timedelta(hours=1)
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    (input_dir := tmp_path / "inbox").mkdir()
    return input_dir


def run_and_profile_second_stage(job) -> tuple[str, int]:
    """Process all available input and return the second stage's last batch plan and total state rows updated."""
    queries = job.start("0 seconds")
    try:
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
        state_rows_updated = sum(
            state.numRowsUpdated
            for batch in queries[1].recentProgress
            for state in batch.stateOperators
        )
        return queries[1]._jsq.explainInternal(False), state_rows_updated
    finally:
        for query in queries:
            query.stop()


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, history, target
):
    streams.stream_latest_events(
        spark, history(event_log=[make_event(1, "w", "key", "1")]), target
    )
    assert list(Path(target, "checkpoints").rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_state_store_does_not_preallocate_disk_space(spark, history, target):
    streams.stream_timeouts(
        spark, history(status_feed=[make_pending_change(1, 10)]), target
    )
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    manifest_stats = [path.stat() for path in local_dir.rglob("MANIFEST-*")]
    assert manifest_stats and all(
        512 * stat.st_blocks - stat.st_size < 2**20 for stat in manifest_stats
    )
