"""Bulk workflow execution, and control and recovery of in-flight workflows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.payload import Reader
from wakeline.jobs import (
    accounts,
    deadlines,
    reductions,
    registry,
    squares,
    stamps,
    sync,
    ticks,
    updates,
)
from wakeline.jobs.ledger import StepFn
from wakeline.operators import progress, schedules
from wakeline.plans.folds import Reducer
from wakeline.queries.period import HISTORY_START, SNAPSHOT
from wakeline.sources.history import History, Workspace


def run_fan_out(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    workflow_key: str = "calc/square-batch",
    now: datetime = SNAPSHOT,
    work: StepFn = squares.square_items,
) -> DataFrame:
    """Fan out one child workflow per item, reusing recorded results, and sum the results per parent."""
    return squares.run_squares(
        Workspace(spark, source, target), workflow_key, now, work
    )


def scatter_gather_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = SNAPSHOT,
) -> DataFrame:
    """Review each order in a durable child workflow, and aggregate line items and suppliers per customer."""
    outcome_cols = ("children", "failed_children", "first_failed_id", "status")
    parents = accounts.review_accounts(Workspace(spark, source, target), now)
    return parents.select(
        "workflow_id", *outcome_cols, "line_count", "suppliers", "last_shipped"
    )


def fold_child_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reducer: Reducer = reductions.make_checksum_and_failures_reducer(),
    read: Reader = reductions.squared_or_units,
    table: str = "folded_results",
) -> DataFrame:
    """Reduce each parent's awaited results in order, by default to a checksum and the longest failure streak."""
    return reductions.reduce_results(
        Workspace(spark, source, target), table, reducer, read
    )


def run_stamp_workflow(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    workflow_key: str = "docs/stamp-note",
    now: datetime = SNAPSHOT,
) -> DataFrame:
    """Run the stamp, sleep and finish steps for every open request. Replays reuse the recorded stamps."""
    return stamps.run_stamp_workflow(
        Workspace(spark, source, target), workflow_key, now
    )


def run_parent_child(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    parent_key: str = "docs/relay-note",
    child_key: str = "docs/stamp-note",
    now: datetime = SNAPSHOT,
) -> DataFrame:
    """Run parent workflows that each start and await one child. A recorded child is never started twice."""
    return stamps.run_parent_child(
        Workspace(spark, source, target), parent_key, child_key, now
    )


def run_scheduled_ticks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = HISTORY_START,
    end: datetime = SNAPSHOT,
) -> DataFrame:
    """Backfill scheduled heartbeats with one run per tick in the period, reusing recorded runs."""
    workspace = Workspace(spark, source, target)
    due_ticks = schedules.expand_ticks(
        registry.active_schedules(workspace), start, end, since_registration=True
    )
    return ticks.run_scheduled_ticks(workspace, due_ticks)


def sync_records_once(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync every customer's name to an outbox, and return the ledger joined with the sent values.

    The sync takes three runs whose only shared state is the ledger: the first stops after fetching,
    the second pushes, and the third confirms that no work remains.
    """
    workspace = Workspace(spark, source, target)
    workflow_id = F.concat(F.lit("sync-"), F.col("c_custkey").cast("string")).alias(
        "workflow_id"
    )
    customers = workspace.source.read("customer").select(workflow_id, "c_name")
    outbox = workspace.table("outbox", schema="workflow_id STRING, value STRING")

    def fetch_names(records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"output": F.col("c_name"), "serialization": F.lit("plain_text")}
        )

    sync.fetch_records(customers, sync.get_sync_ledger(workspace), fetch_names, run=1)
    sync.push_fetched_records(sync.get_sync_ledger(workspace), outbox.append, run=2)
    sync.fetch_records(customers, sync.get_sync_ledger(workspace), fetch_names, run=3)
    sync.push_fetched_records(sync.get_sync_ledger(workspace), outbox.append, run=3)

    sent_records = outbox.read().distinct().withColumn("function_id", F.lit(sync.PUSH))
    steps = (
        sync.get_sync_ledger(workspace)
        .read()
        .join(sent_records, ["workflow_id", "function_id"], "left")
    )
    return steps.select(
        "workflow_id",
        "function_id",
        "function_name",
        "output",
        "recorded_in_run",
        F.col("value").alias("sent_value"),
    )


def recover_workflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    default_cap: int = progress.DEFAULT_MAX_RECOVERY_ATTEMPTS,
    run_id: str = "1",
) -> DataFrame:
    """Determine whether, and from which step, each PENDING workflow resumes after a crash.

    Use a new ``run_id`` for each crash; rerunning with the same one is a no-op.
    """
    return updates.recover(Workspace(spark, source, target), run_id, default_cap)


def cancel_resume_workflows(
    spark: SparkSession, source: str, target: str | None = None, run_id: str = "1"
) -> DataFrame:
    """Apply the cancel and resume calls from the call log to workflow statuses, in order.

    Reuse a ``run_id`` to restart an interrupted run; a new one applies the calls received since.
    """
    workspace = Workspace(spark, source, target)
    return updates.cancel_and_resume(workspace, workspace.source.calls, run_id)


def expire_overdue_workflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = SNAPSHOT,
) -> DataFrame:
    """Cancel active workflows that are past their own or an ancestor's deadline, and report whose deadline expired."""
    return deadlines.expire(Workspace(spark, source, target), now)


def durable_sleeps(
    spark: SparkSession, source: str, now: datetime = SNAPSHOT
) -> DataFrame:
    """List each durable sleep with its wake-up time and whether the workflow is sleeping or overdue."""
    history = History(spark, source)
    return progress.durable_sleeps(history.workflows, history.steps, now)


def stalled_workflows(
    spark: SparkSession,
    source: str,
    now: datetime = SNAPSHOT,
    quiet_for: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Classify running workflows with no recent activity as sleeping, waiting for children, or stuck."""
    history = History(spark, source)
    return progress.stalled_workflows(
        history.workflows, history.steps, history.events, now, quiet_for
    )
