"""Listings, lookups and current state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.status import ERROR, ACTIVE_STATUSES
from wakeline.jobs import serving, updates
from wakeline.operators import events, listing, reads
from wakeline.operators.statuses import summarize
from wakeline.queries.period import LAST_WEEK_START
from wakeline.sources.history import History, Workspace
from wakeline.sources.lookup_store import LookupStore

LISTING_PRESETS = {
    "by_ids": {"ids": ["reindex-all-2025-03", "no-such-id"], "load_output": False},
    "by_prefix": {"id_prefix": "inv_", "statuses": []},
    "by_queue": {
        "queue": "billing",
        "start_time": LAST_WEEK_START - timedelta(weeks=2),
        "end_time": LAST_WEEK_START,
        "load_input": False,
        "load_output": False,
    },
    "by_executor": {
        "name": "send-notice",
        "executors": ["worker-4-1-0-a", "worker-4-9-0-a", "worker-4-10-0-a"],
        "load_input": False,
    },
}


def list_workflows_page(
    spark: SparkSession,
    source: str,
    name: str | None = "issue-invoice",
    id_prefix: str | None = "inv-",
    statuses: Sequence[str] = ACTIVE_STATUSES,
    status: str | None = ERROR,
    newest_first: bool = True,
    limit: int = 50,
    offset: int = 2,
) -> DataFrame:
    """Return one page of full workflow status records. Defaults to active or failed invoice workflows."""
    return listing.list_page(
        History(spark, source).workflows,
        name=name,
        id_prefix=id_prefix,
        statuses=statuses,
        status=status,
        newest_first=newest_first,
        limit=limit,
        offset=offset,
    )


def list_workflows_filtered(
    spark: SparkSession, source: str, listings: Mapping[str, Mapping] = LISTING_PRESETS
) -> DataFrame:
    """Union several unpaginated listings, each with its own filters and payload loading options."""
    workflows = History(spark, source).workflows
    listing_dfs = (
        listing.filter_workflows(workflows, **filters).select(
            F.lit(name).alias("listing"),
            "workflow_id",
            "status",
            "created_at",
            "input",
            "output",
        )
        for name, filters in listings.items()
    )
    return reduce(DataFrame.unionByName, listing_dfs)


def lookup_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every status lookup in the call log, returning nulls for unknown ids."""
    history = History(spark, source)
    calls = listing.select_distinct_calls(
        history.calls, "get_status", "seq", "workflow_id"
    )
    return listing.lookup_statuses(calls, history.workflows)


def list_workflow_steps(spark: SparkSession, source: str) -> DataFrame:
    """List the recorded steps, numbered in execution order, of each workflow with a ``list_steps`` call."""
    history = History(spark, source)
    return listing.list_steps(
        history.steps,
        listing.select_distinct_calls(history.calls, "list_steps", "workflow_id"),
    )


def status_summary(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("queue_name", "workflow_name", "app_version"),
) -> DataFrame:
    """Count workflows by status class per queue, name and version, with subtotals and a grand total."""
    return summarize(History(spark, source).workflows, by)


def latest_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the event log to a table of current values, using last-write-wins semantics."""
    workspace = Workspace(spark, source, target)
    return updates.publish_events(workspace, workspace.source.events)


def lookup_events(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every event lookup in the call log as of the time of the call."""
    history = History(spark, source)
    calls = listing.select_distinct_calls(
        history.calls, "get_event", "seq", "ts", "workflow_id", "event_key"
    )
    return events.lookup_as_of(calls, history.events)


def lookup_current_events(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every event lookup in the call log against the current event values."""
    history = History(spark, source)
    calls = listing.select_distinct_calls(
        history.calls, "get_event", "seq", "workflow_id", "event_key"
    )
    return events.lookup_current(calls, events.get_current_values(history.events))


def progress_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each active workflow's progress, based on its latest progress event."""
    history = History(spark, source)
    return events.progress_report(history.workflows, history.events)


def build_lookup_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the history for point lookups by id, and serve every status, step list and tree call from that store."""
    workspace = Workspace(spark, source, target)
    return reads.compute_call_read_stats(
        LookupStore.build(workspace), workspace.source.calls
    )


def refresh_lookup_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update a lookup store from the status feed, and serve every read call from the store."""
    workspace = Workspace(spark, source, target)
    store = serving.apply_feed(
        serving.get_or_create_store(workspace), workspace.source.status_feed
    )
    return reads.compute_call_read_stats(store, workspace.source.calls)
