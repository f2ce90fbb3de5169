"""Jobs that update stored state from change feeds, control commands, crash recovery and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators import events, progress
from wakeline.operators.definitions import build_registry
from wakeline.operators.statuses import apply_commands, control_commands, newest_changes
from wakeline.plans.joins import salted_lookup_join, prefilter_by_keys
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import WORKFLOWS
from wakeline.sources.table import apply_partial_updates

# Columns that a change may overwrite. All others are immutable once the workflow is created.
MUTABLE_COLUMNS = ("status", "executor_id", "recovery_attempts", "updated_at")


def _build_updated_rows(
    stored: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return apply_partial_updates(
        prefilter_by_keys(stored, changes, ["workflow_id"]),
        changes,
        "workflow_id",
        columns,
    )


def merge_status_feed(workspace: Workspace, feed: DataFrame) -> DataFrame:
    """Upsert each workflow's latest change unless the stored row is at least as recent.

    Returns the merged table with each row's ``merge_action``: ``inserted``, ``updated`` or ``kept``.
    """
    status_table = workspace.copy_of(WORKFLOWS)
    stored = status_table.read()
    latest_changes = newest_changes(
        feed, feed.drop("workflow_id", "change_id", "updated_at", "received_at").columns
    )
    action = F.when(F.isnull("stored_at"), "inserted").when(
        F.col("updated_at") > F.col("stored_at"), "updated"
    )
    changes = materialize(
        latest_changes.join(
            stored.select("workflow_id", F.col("updated_at").alias("stored_at")),
            "workflow_id",
            "left",
        )
        .withColumn("merge_action", action)
        .filter(F.isnotnull("merge_action"))
    )
    status_table.upsert(_build_updated_rows(stored, changes, MUTABLE_COLUMNS))
    actions = changes.select("workflow_id", "merge_action")
    return (
        status_table.read()
        .join(actions, "workflow_id", "left")
        .fillna({"merge_action": "kept"})
    )


def cancel_and_resume(workspace: Workspace, calls: DataFrame, run_id: str) -> DataFrame:
    """Apply the cancel and resume calls that no earlier run has applied, and return one row per workflow.

    Retry an interrupted run with the same ``run_id`` to complete its remaining writes.
    """
    status_table = workspace.copy_of(WORKFLOWS)
    applied_table = workspace.table("applied_commands", ["seq"])
    label = f"commands-{run_id}"
    stored = status_table.read(before=label)
    commands = applied_table.insert_missing(control_commands(calls), label)
    outcomes = materialize(apply_commands(stored, commands))

    known_ids = outcomes.filter(F.isnotnull("old_status")).select("workflow_id")
    reason = F.when(F.isnull("workflow_id"), "null_id").otherwise("unknown_id")
    unmatched_commands = salted_lookup_join(
        commands, known_ids, "workflow_id", "seq", "left_anti"
    ).withColumn("reason", reason)
    workspace.quarantine("commands").append(unmatched_commands, label)

    changes = outcomes.filter(F.col("effective_commands") > 0).select(
        "workflow_id", "new_status", "changed_at"
    )
    rows_to_update = prefilter_by_keys(stored, changes, ["workflow_id"]).join(
        changes, "workflow_id"
    )
    # Keep updated_at monotonic, since a call may predate the row's last update.
    updates = {
        "status": F.col("new_status"),
        "updated_at": F.greatest("updated_at", "changed_at"),
    }
    status_table.upsert(rows_to_update.withColumns(updates), label)
    return outcomes


def recover(
    workspace: Workspace,
    run_id: str,
    default_max_attempts: int = progress.DEFAULT_MAX_RECOVERY_ATTEMPTS,
) -> DataFrame:
    """Classify every PENDING workflow after a crash, count the recovery attempt, and write the steps to replay.

    ``run_id`` identifies the crash. Retrying with the same id counts the attempt only once.
    """
    source = workspace.source
    status_table = workspace.copy_of(WORKFLOWS)
    label = f"recovery-{run_id}"
    stored = status_table.read(before=label)
    outcomes = materialize(
        progress.classify_recovery_outcomes(
            stored,
            source.steps,
            build_registry(source.definitions),
            source.executors,
            default_max_attempts,
        )
    )
    resumed = outcomes.filter(F.col("verdict") == "resume").select(
        "workflow_id", "resume_at"
    )
    replay_steps = salted_lookup_join(
        source.steps, resumed, "workflow_id", "function_id", "inner"
    )
    workspace.table("replay_steps").replace(replay_steps, label)

    changes = outcomes.filter(F.col("verdict").isin("resume", "exceeded")).select(
        "workflow_id",
        F.col("new_status").alias("status"),
        F.col("attempts").try_cast("int").alias("recovery_attempts"),
    )
    status_table.upsert(
        _build_updated_rows(stored, changes, ["status", "recovery_attempts"]), label
    )
    return outcomes


def publish_events(workspace: Workspace, writes: DataFrame) -> DataFrame:
    """Upsert the latest value of each event in ``writes``, and return the current values of all events.

    Only the latest values are stored. Each write's ``seq`` is tracked without its value, so duplicates count once.
    """
    published_table = workspace.table("published_writes", ["seq"])
    current_table = workspace.table("current_events", events.EVENT_KEYS)
    writes = events.named(writes)
    event_keys = list(events.EVENT_KEYS)
    published_table.insert_missing(writes.select("seq", *event_keys).distinct())
    if current_table.exists():
        stored = current_table.read().join(
            writes.select(*event_keys).distinct(), event_keys
        )
        writes = writes.unionByName(stored, allowMissingColumns=True)
    write_counts = (
        published_table.read().groupBy(*event_keys).agg(F.count("*").alias("writes"))
    )
    current_table.upsert_changed(
        events.get_latest_writes(writes).join(write_counts, event_keys)
    )
    return current_table.read()
