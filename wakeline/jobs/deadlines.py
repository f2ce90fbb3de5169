"""Enforce deadlines across workflow trees: a workflow's timeout also cancels its descendants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import CANCELLED, ERROR, SUCCESS, has_status, is_active
from wakeline.functions.times import epoch_ms, timestamp_lit
from wakeline.plans.joins import prefilter_by_keys
from wakeline.plans.scratch import scratch_scope
from wakeline.plans.walks import min_over_reachable
from wakeline.sources import files
from wakeline.sources.database import Database, RemoteTable
from wakeline.sources.database_sink import steer_workflows
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import WORKFLOWS


def get_effective_deadlines(workflows: DataFrame) -> DataFrame:
    """Return each active workflow subject to a deadline, with the earliest among its own and its ancestors'.

    ``deadline_owner`` is the workflow that set it. Ties resolve to the workflow itself, then the smallest ID.
    Deadlines of ancestors in SUCCESS or ERROR are ignored, but those of higher ancestors still apply.
    """
    deadline_applies = F.isnotnull("deadline_epoch_ms") & ~has_status(SUCCESS, ERROR)
    deadline = F.struct(
        F.col("deadline_epoch_ms").alias("at_ms"), F.col("workflow_id").alias("owner")
    )
    nodes = workflows.select(
        "workflow_id", "parent_workflow_id", F.when(deadline_applies, deadline)
    ).toDF("node", "target", "earliest")
    earliest_deadlines = (
        min_over_reachable(nodes, "earliest").dropna().toDF("workflow_id", "earliest")
    )
    is_own_deadline = F.col("deadline_epoch_ms") == F.col("earliest.at_ms")
    return earliest_deadlines.join(workflows.filter(is_active()), "workflow_id").select(
        "workflow_id",
        "status",
        F.col("earliest.at_ms").alias("deadline_epoch_ms"),
        F.when(is_own_deadline, F.col("workflow_id"))
        .otherwise(F.col("earliest.owner"))
        .alias("deadline_owner"),
    )


def _snapshot_overdue_workflows(
    space: Workspace, workflows: DataFrame, now: datetime
) -> DataFrame:
    """Store and return the workflows to cancel, so that a restart with the same ``now`` cancels the same set."""
    expired_table = space.table("expired_workflows")
    if (snapshot := expired_table.written(_expiry_label(now))) is not None:
        return snapshot
    return expired_table.append(
        get_effective_deadlines(workflows).filter(
            F.col("deadline_epoch_ms") < epoch_ms(now)
        ),
        _expiry_label(now),
    )


def _expiry_label(now: datetime) -> str:
    return f"expiry-{epoch_ms(now)}"


@scratch_scope()
def expire(space: Workspace, now: datetime) -> DataFrame:
    """Cancel active workflows whose effective deadline is before ``now``, and return them with their prior status."""
    status_table = space.copy_of(WORKFLOWS)
    workflows = status_table.read(before=_expiry_label(now))
    overdue = _snapshot_overdue_workflows(space, workflows, now)
    to_cancel = (
        prefilter_by_keys(workflows, overdue, ["workflow_id"])
        .filter(is_active())
        .join(overdue, "workflow_id", "left_semi")
    )
    updates = {
        "status": F.lit(CANCELLED),
        "updated_at": F.greatest("updated_at", timestamp_lit(now)),
    }
    status_table.upsert(to_cancel.withColumns(updates), _expiry_label(now))
    return overdue


@scratch_scope()
def expire_in_database(
    space: Workspace, database: Database, now: datetime
) -> DataFrame:
    """Like :func:`expire`, but update the application database based on the source history (usually its mirror).

    Workflows that have finished since the source was last updated are also returned, but keep their results.
    """
    overdue = _snapshot_overdue_workflows(space, space.source.workflows, now)
    updates = {
        "status": F.lit(CANCELLED),
        "updated_at": timestamp_lit(now),
        "both_ways": F.lit(False),
    }
    status_table = RemoteTable(space.spark, database, WORKFLOWS)
    run_id = files.qualify_path(space.spark, space.path(_expiry_label(now)))
    steer_workflows(
        overdue.select("workflow_id").withColumns(updates), status_table, run_id
    )
    return overdue
