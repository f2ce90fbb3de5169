"""Streaming job over event writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.operators.events import EVENT_KEYS, get_current_values
from wakeline.sources.history import Workspace
from wakeline.streaming.change_log import ChangeLog
from wakeline.streaming.job import StreamJob


def build_latest_events_job(workspace: Workspace, events_df: DataFrame) -> StreamJob:
    """Build a job that maintains the latest event values. A late-arriving older write never overwrites a newer one."""
    latest_df = get_current_values(events_df)
    events_log = ChangeLog(workspace, "live_events", EVENT_KEYS, latest_df.schema)
    return StreamJob(workspace.spark, [events_log.sink(latest_df)], events_log.read)
