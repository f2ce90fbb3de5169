"""Streaming jobs run against a replay of the stored tables.

Each table is replayed in several batches, and the job restarts from its checkpoint between
them. To process live data instead, pass the same job a stream from :func:`wakeline.sources.streams.follow`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import timestamp_lit
from wakeline.jobs.ledger import Step, StepFn
from wakeline.operators.definitions import build_registry
from wakeline.operators.schedules import get_installed_schedules, expand_tick_hours
from wakeline.queries.period import LAST_WEEK_START, SNAPSHOT
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS
from wakeline.sources.streams import Replay
from wakeline.streaming import events, requests, statuses, steps


def _hash_workflow_ids(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {"output": F.sha2("workflow_id", 256), "serialization": F.lit("plain_text")}
    )


def stream_dispatch(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Dispatch a stream of requests, deduplicating by workflow id regardless of how late retries arrive."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "dispatch_requests")
    return requests.build_dispatch_job(workspace, feed.stream).replay(feed)


def stream_run_once(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    work: StepFn = _hash_workflow_ids,
    keep_output: bool = True,
) -> DataFrame:
    """Run a step once per requested workflow id, tracked in the ledger. The default step hashes the id."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "dispatch_requests")
    return requests.build_run_once_job(
        workspace, feed.stream, Step(0, "digest", work, keep_output)
    ).replay(feed)


def stream_start_latency(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = LAST_WEEK_START,
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join requests to status changes to measure start latency and report requests that never started."""
    workspace = Workspace(spark, source, target)
    request_feed = Replay(workspace, "dispatch_requests")
    status_feed = Replay(workspace, "status_feed")
    recent_requests = request_feed.stream.filter(
        F.col("requested_at") >= timestamp_lit(since)
    )
    return requests.start_latency(
        workspace, recent_requests, status_feed.stream, within
    ).replay(request_feed, status_feed)


def stream_latest_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of the latest event values from a stream of writes."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "event_log")
    return events.build_latest_events_job(workspace, feed.stream).replay(feed)


def stream_status_board(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain live workflow counts by queue and current status."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "status_feed")
    return statuses.build_status_board_job(workspace, feed.stream).replay(feed)


def stream_failure_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track each queue's failure rate over one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "status_feed")
    return statuses.build_failure_rates_job(workspace, feed.stream).replay(feed)


def stream_heartbeats(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = LAST_WEEK_START,
    end: datetime = SNAPSHOT,
    grace: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Alert when a scheduled workflow has fewer successful runs in an hour than its cron schedule specifies."""
    workspace = Workspace(spark, source, target)
    tick_hours = expand_tick_hours(
        get_installed_schedules(build_registry(workspace.source.definitions)),
        start,
        end,
        since_registration=True,
    )
    feed = Replay(workspace, "status_feed")
    return statuses.build_heartbeats_job(
        workspace, feed.stream, tick_hours, grace
    ).replay(feed)


def stream_timeouts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Emit one alert for each started workflow that passes its deadline without finishing."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, "status_feed")
    return statuses.build_timeouts_job(workspace, feed.stream).replay(feed)


def stream_step_archive(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each streamed step exactly once to an archive partitioned by day, and summarize the archive."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, STEPS)
    return steps.build_step_archive_job(workspace, feed.stream).replay(feed)


def stream_fan_in(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track how many child results each fan-out has collected, based on a stream of steps."""
    workspace = Workspace(spark, source, target)
    feed = Replay(workspace, STEPS)
    return steps.build_fan_in_job(workspace, feed.stream).replay(feed)
