"""History maintenance: audits, change feed merges, archiving and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import renaming, retention, updates
from wakeline.operators import audit
from wakeline.queries.period import RETENTION_CUTOFF
from wakeline.sources.history import History, Workspace

EXAMPLE_RENAMES = (
    ("legacy/sync-ledger", "billing/sync-ledger"),
    ("archive/reindex-shard", "search/index-shard"),
    ("tidy-up", "ops/tidy-spool"),
)


def history_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report unknown statuses, out-of-order timestamps, missing errors, step gaps and orphaned steps."""
    history = History(spark, source)
    return audit.history_audit(history.workflows, history.steps)


def format_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find workflows with unexpected or mixed payload formats."""
    history = History(spark, source)
    return audit.format_drift(history.workflows, history.steps)


def largest_step_outputs(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Find the steps with the largest stored outputs, which are candidates for recording completion only."""
    return audit.find_largest_outputs(History(spark, source).steps, top)


def merge_status_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert workflow statuses from a change feed that may contain late and duplicate rows."""
    workspace = Workspace(spark, source, target)
    return updates.merge_status_feed(workspace, workspace.source.status_feed).select(
        "workflow_id",
        "merge_action",
        "status",
        "workflow_name",
        "executor_id",
        "recovery_attempts",
        "created_at",
        "updated_at",
    )


def archive_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate workflows and steps, then archive both partitioned by workflow creation date."""
    return retention.archive_history(Workspace(spark, source, target))


def purge_finished_trees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    before: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge entire execution trees past the retention cutoff, keeping any with unfinished or recent workflows."""
    return retention.purge_finished_trees(Workspace(spark, source, target), before)


def rename_workflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    renamings: Sequence[tuple[str, str]] = EXAMPLE_RENAMES,
) -> DataFrame:
    """Apply workflow renames across the history so that in-flight runs can continue and their parents can replay."""
    return renaming.rename_workflows(Workspace(spark, source, target), renamings)
