"""Backfill scheduled heartbeat workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import SUCCESS
from wakeline.functions.times import format_iso_instant
from wakeline.jobs.runs import to_status_rows
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS, WORKFLOWS

_ID_PREFIX = "sched-"


def run_scheduled_ticks(workspace: Workspace, ticks: DataFrame) -> DataFrame:
    """Run a heartbeat for every tick with no recorded run, and return one row per tick.

    Run ids are derived from the schedule and tick, so the backfill is idempotent.
    """
    ledger = workspace.copy_of(STEPS)
    status_table = workspace.copy_of(WORKFLOWS)
    scheduled_at = payload.with_tag("time/instant", format_iso_instant("tick"))
    heartbeat_output = payload.write_object({"~:beat": scheduled_at})
    # Only ids with this prefix can match, and the filter lets the scan skip the rest.
    existing_runs = status_table.read().filter(
        F.col("workflow_id").startswith(_ID_PREFIX)
    )
    is_new = F.isnull("recorded")
    runs = materialize(
        ticks.withColumn(
            "workflow_id",
            F.concat(
                F.lit(_ID_PREFIX),
                "workflow_key",
                F.lit("-"),
                format_iso_instant("tick"),
            ),
        )
        .join(
            existing_runs.select("workflow_id", F.struct("output").alias("recorded")),
            "workflow_id",
            "left",
        )
        .select(
            "workflow_key",
            "tick",
            "workflow_id",
            F.when(is_new, "fresh").otherwise("replay").alias("outcome"),
            "queue_name",
            F.when(is_new, heartbeat_output)
            .otherwise(F.col("recorded.output"))
            .alias("output"),
        )
    )
    new_runs = runs.filter(F.col("outcome") == "fresh").withColumns(
        {
            "input": payload.write_object(
                {
                    "~:scheduled/at": scheduled_at,
                    "~:schedule/context": F.lit(None).cast("string"),
                }
            ),
            "status": F.lit(SUCCESS),
            "function_id": F.lit(0),
            "function_name": F.lit("record-beat"),
            "started_at_epoch_ms": F.unix_millis("tick"),
            "completed_at_epoch_ms": F.unix_millis("tick"),
        }
    )
    # Each table selects its own columns. Write the steps first, because the status row marks a tick as complete.
    rows = to_status_rows(new_runs, F.col("tick"), F.col("tick"))
    ledger.insert_missing(rows)
    status_table.append(rows)
    return runs
