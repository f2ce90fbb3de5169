"""Shared helpers for running workflows in bulk. Each step executes as one Spark job over all runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import is_terminal
from wakeline.functions.text import (
    any_null,
    class_name,
    is_blank,
    is_true,
    workflow_name,
)
from wakeline.functions.times import timestamp_lit
from wakeline.operators import oversized
from wakeline.operators.dispatch import first_requests
from wakeline.plans.joins import prefilter_by_keys, prefilter_sparse_matches
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import conform_to_schema
from wakeline.sources.table import Table, apply_partial_updates

_OUTCOME_COLUMNS = (
    "parent_workflow_id",
    "status",
    "input",
    "output",
    "error",
    "serialization",
    "updated_at",
)


def get_pending_requests(
    workspace: Workspace, workflow_key: str, **required_fields: payload.Reader
) -> DataFrame:
    """Return the first ``workflow_key`` request for each workflow id that has not finished in the source history.

    Each reader in ``required_fields`` adds a column parsed from the input. A request is quarantined if its
    input is not a readable object or any required field is null.
    """
    requests = workspace.source.requests.filter(
        (F.col("workflow_key") == workflow_key) & ~is_blank("workflow_id")
    )
    finished = prefilter_by_keys(
        workspace.source.workflows.filter(is_terminal()).select("workflow_id"),
        requests,
        ["workflow_id"],
    )
    argument = F.col("argument")
    pending = materialize(
        first_requests(
            requests.select(
                "workflow_id", "request_id", "requested_at", "workflow_key", "input"
            )
        )
        .join(finished, "workflow_id", "left_anti")
        .withColumn("argument", oversized.pick("input"))
        .select(
            "*",
            *(reader(argument).alias(name) for name, reader in required_fields.items()),
        )
        .withColumn(
            "usable",
            payload.is_object(argument) & ~any_null(["argument", *required_fields]),
        )
        .drop("argument")
    )
    invalid = (
        pending.filter(~F.col("usable"))
        .drop("usable")
        .withColumn("reason", F.lit("unusable_input"))
    )
    workspace.quarantine("unusable_requests", ["request_id"]).insert_missing(invalid)
    return pending.filter("usable").drop("usable")


def build_step_struct(
    function_id: Column | int,
    name: str,
    child: Column | None = None,
    output: Column | None = None,
    error: Column | None = None,
) -> Column:
    """Build a struct of ledger columns that records one workflow step."""
    return F.struct(
        F.lit(function_id).cast("long").alias("function_id"),
        F.lit(name).alias("function_name"),
        F.lit(child).cast("string").alias("child_workflow_id"),
        F.lit(output).cast("string").alias("output"),
        F.lit(error).cast("string").alias("error"),
    )


def to_status_rows(
    runs: DataFrame, created_at: Column, updated_at: Column
) -> DataFrame:
    """Convert runs with a ``workflow_key``, an unwrapped ``input`` and an outcome to ``workflow_status`` rows."""
    return runs.withColumns(
        {
            "class_name": class_name("workflow_key"),
            "workflow_name": workflow_name("workflow_key"),
            "created_at": created_at,
            "updated_at": updated_at,
            "recovery_attempts": F.lit(1),
            "priority": F.lit(0),
            "input": payload.write_input("input"),
            "serialization": F.lit(payload.DEFAULT_FORMAT),
        }
    )


def union_with_children(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Union parent and child runs. If a workflow id appears in both, keep the parent row."""
    parent_ids = prefilter_sparse_matches(
        parents.select("workflow_id"), children, ["workflow_id"]
    )
    child_only_runs = children.join(parent_ids, "workflow_id", "left_anti")
    return parents.unionByName(child_only_runs, allowMissingColumns=True)


def finish(status_table: Table, runs: DataFrame, now: datetime) -> None:
    """Upsert each run's outcome and, if provided, its parent id. Rows with a terminal status are left unchanged."""
    stored = prefilter_sparse_matches(status_table.read(), runs, ["workflow_id"])
    stored_state = stored.select(
        "workflow_id",
        is_terminal().alias("finished"),
        F.col("parent_workflow_id").alias("parent"),
    )
    updates = (
        conform_to_schema(
            to_status_rows(
                runs, F.least("requested_at", timestamp_lit(now)), timestamp_lit(now)
            ),
            stored.schema,
        )
        .join(stored_state, "workflow_id", "left")
        .filter(~is_true(F.col("finished")))
        .withColumn("parent_workflow_id", F.coalesce("parent_workflow_id", "parent"))
    )
    status_table.upsert(
        apply_partial_updates(stored, updates, "workflow_id", _OUTCOME_COLUMNS)
    )
