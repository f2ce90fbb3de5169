"""Refresh a lookup store from a status change feed or from a history that is still being written to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.jobs.updates import MUTABLE_COLUMNS
from wakeline.operators.statuses import newest_changes
from wakeline.plans.scratch import materialize, scratch_scope
from wakeline.sources.history import Workspace
from wakeline.sources.lookup_store import LookupStore
from wakeline.sources.schemas import STEPS, WORKFLOWS
from wakeline.sources.table import apply_partial_updates

# Write modes that a store can apply incrementally, without a full rebuild.
_SUPPORTED_WRITE_MODES = {WORKFLOWS: ("append", "upsert"), STEPS: ("append",)}
_CHECKPOINT_SCHEMA = (
    f"source STRING, generation STRING, {WORKFLOWS} BIGINT, {STEPS} BIGINT"
)


def get_or_create_store(workspace: Workspace) -> LookupStore:
    """Return the target's lookup store, building it from the source if it does not exist."""
    try:
        return LookupStore(workspace.spark, workspace.target)
    except FileNotFoundError:
        return LookupStore.build(workspace)


@scratch_scope()
def apply_feed(store: LookupStore, feed: DataFrame) -> LookupStore:
    """Upsert each workflow's latest change if newer than the stored row, ignoring stale and duplicate changes."""
    value_columns = feed.drop(
        "workflow_id", "change_id", "updated_at", "received_at"
    ).columns
    latest_changes = materialize(newest_changes(feed, value_columns))
    stored = materialize(store.statuses(latest_changes))
    stored_timestamps = stored.select(
        "workflow_id", F.col("updated_at").alias("stored_at")
    )
    updates = latest_changes.join(stored_timestamps, "workflow_id", "left").filter(
        "stored_at IS NULL OR updated_at > stored_at"
    )
    return store.refresh(
        apply_partial_updates(stored, updates, "workflow_id", MUTABLE_COLUMNS)
    )


def catch_up(workspace: Workspace) -> str:
    """Sync the target's lookup store with a source that jobs write to, such as a mirror.

    Returns ``refreshed`` if the writes since the last call were applied incrementally, ``current`` if there were
    none, or ``built`` after a full build. A full build is needed on the first call, after the source is rewritten,
    and for plain Parquet, which has no change tracking. The checkpoint is written last, so a retry after an
    interruption reapplies the same writes, which is idempotent.
    """
    source = workspace.source.location
    checkpoint_table = workspace.table("lookup_position", schema=_CHECKPOINT_SCHEMA)
    checkpoint = checkpoint_table.read().filter(F.col("source") == source).first()
    store = LookupStore(workspace.spark, workspace.target) if checkpoint else None
    offsets, changes = {}, {}
    for name, write_modes in _SUPPORTED_WRITE_MODES.items():
        table = Workspace(workspace.spark, source, source).history_table(name)
        offsets[name], changes[name] = table.changes_after(
            checkpoint[name] if checkpoint else 0, write_modes
        )

    if (
        not checkpoint
        or checkpoint.generation != store.generation
        or any(df is None for df in changes.values())
    ):
        action, store = "built", LookupStore.build(workspace)
    elif all(offset == checkpoint[name] for name, offset in offsets.items()):
        return "current"
    else:
        action, store = "refreshed", store.refresh(changes[WORKFLOWS], changes[STEPS])
    checkpoint_columns = {
        name: F.lit(value)
        for name, value in {
            **offsets,
            "source": source,
            "generation": store.generation,
        }.items()
    }
    checkpoint_table.replace(
        workspace.spark.range(1, numPartitions=1).withColumns(checkpoint_columns)
    )
    return action
