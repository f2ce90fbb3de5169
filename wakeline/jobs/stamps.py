"""A workflow that stamps its input with a random id, and a parent workflow that delegates this to a child.

Both demonstrate deterministic replay: a random value is recorded in the ledger once and reused on every replay.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import ERROR, SUCCESS, has_status, is_failed, is_terminal
from wakeline.functions.steps import AWAIT_STEP, SLEEP_STEP
from wakeline.functions.times import epoch_ms, timestamp_lit, format_iso_instant
from wakeline.jobs.ledger import Step, make_column_step_fn, run_step, to_ledger_rows
from wakeline.jobs.runs import (
    finish,
    get_pending_requests,
    build_step_struct,
    union_with_children,
)
from wakeline.operators import oversized
from wakeline.plans.joins import prefilter_by_keys
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS, WORKFLOWS

_SLEEP_DURATION = timedelta(milliseconds=50)
_STAMP_ID_FIELD = "~:stamp-id"


def _generate_stamp_id() -> Column:
    return F.concat(F.lit("~u"), F.expr("uuid()"))


def _completed_fields() -> dict[str, Column]:
    return {"~:state": F.lit("~:completed")}


def _build_step_report(step: Step, results: DataFrame) -> DataFrame:
    return results.select(
        "workflow_id",
        F.lit(step.function_id).cast("long").alias("function_id"),
        F.lit(step.name).alias("function_name"),
        "replayed",
        "output",
        payload.as_string(oversized.get_output_field("~:note")).alias("note"),
    )


def run_stamp_workflow(
    workspace: Workspace, workflow_key: str, now: datetime
) -> DataFrame:
    """Stamp each request's input with a random id, sleep, and mark it completed. Return one row per step.

    The stamp is persisted before the final step reads it, so a replay produces the same stamp.
    """
    requests = get_pending_requests(workspace, workflow_key)
    ledger = workspace.copy_of(STEPS)
    stamp_fields = {
        "~:stamped-at": payload.with_tag(
            "time/instant", format_iso_instant(timestamp_lit(now))
        ),
        _STAMP_ID_FIELD: _generate_stamp_id(),
    }
    stamp_step = Step(
        0,
        "stamp",
        make_column_step_fn(
            payload.set_fields("input", stamp_fields, oversized.is_readable)
        ),
    )
    sleep_step = Step(
        1, SLEEP_STEP, make_column_step_fn(F.lit(str(epoch_ms(now + _SLEEP_DURATION))))
    )
    finish_step = Step(
        2,
        "finish",
        make_column_step_fn(
            payload.set_fields("stamped", _completed_fields(), oversized.is_readable)
        ),
    )

    stamp_results = run_step(requests, ledger, stamp_step, now)
    sleep_results = run_step(
        stamp_results.withColumn("stamped", oversized.readable_text_or_null("output")),
        ledger,
        sleep_step,
        now,
    )
    finish_results = run_step(sleep_results, ledger, finish_step, now)

    error = F.coalesce(
        "error",
        F.when(
            F.isnull("output"), payload.write_error("the recorded stamp is unusable")
        ),
    )
    outcomes = finish_results.withColumns(
        {"error": error, "status": F.when(error.isNull(), SUCCESS).otherwise(ERROR)}
    )
    finish(workspace.copy_of(WORKFLOWS), outcomes, now)
    step_results = zip(
        (stamp_step, sleep_step, finish_step),
        (stamp_results, sleep_results, finish_results),
    )
    return reduce(
        DataFrame.unionByName,
        (_build_step_report(step, results) for step, results in step_results),
    )


def _resolve_outcomes(
    parents: DataFrame, workflows: DataFrame, steps: DataFrame
) -> DataFrame:
    """Classify each parent's child as fresh, replayed or resumed, and derive the parent's outcome."""
    child_id = F.concat("workflow_id", F.lit("|child"))
    workflow_ids = parents.select(
        F.explode(F.array("workflow_id", child_id)).alias("workflow_id")
    )
    workflows = prefilter_by_keys(workflows, workflow_ids, ["workflow_id"])
    steps = prefilter_by_keys(
        steps.filter(F.col("function_id").isin(0, 1)), workflow_ids, ["workflow_id"]
    )

    child_join_key = F.col("workflow_id").alias("child_workflow_id")
    children = workflows.select(
        child_join_key,
        F.struct("status", "output", "error", "serialization").alias("child"),
    )
    first_steps = steps.filter(F.col("function_id") == 0).select(
        child_join_key, "output", "serialization"
    )
    child_finished = is_terminal("child.status")
    child_failed = is_failed("child.status")
    stamp_fields = {
        **_completed_fields(),
        _STAMP_ID_FIELD: F.coalesce("recorded_stamp", _generate_stamp_id()),
    }
    new_result = payload.set_fields("input", stamp_fields, oversized.is_readable)
    return (
        parents.withColumn("child_workflow_id", child_id)
        .join(children, "child_workflow_id", "left")
        .join(first_steps, "child_workflow_id", "left")
        .join(steps.groupBy("workflow_id").count(), "workflow_id", "left")
        .withColumn(
            "recorded_stamp",
            payload.as_string(oversized.get_output_field(_STAMP_ID_FIELD)),
        )
        .select(
            "workflow_id",
            "child_workflow_id",
            F.when(F.isnull("child"), "fresh")
            .when(child_finished, "replay")
            .otherwise("resumed")
            .alias("child_outcome"),
            F.when(child_failed, ERROR).otherwise(SUCCESS).alias("status"),
            "recorded_stamp",
            F.when(child_finished, F.col("child.output"))
            .otherwise(new_result)
            .alias("child_result"),
            (2 - F.coalesce("count", F.lit(0))).cast("int").alias("new_steps"),
            F.when(
                child_failed,
                F.coalesce("child.error", payload.write_error("the child failed")),
            ).alias("error"),
            payload.format_name(
                F.when(child_finished, F.col("child.serialization"))
            ).alias("serialization"),
        )
    )


def run_parent_child(
    workspace: Workspace, parent_key: str, child_key: str, now: datetime
) -> DataFrame:
    """Run parent workflows that each start one child and await its result.

    The child id is derived from the parent id, so a rerun cannot start a duplicate child. Each parent's outcome
    is persisted first and all other writes are derived from it, so a rerun also returns the same rows.
    """
    ledger = workspace.copy_of(STEPS)
    status_table = workspace.copy_of(WORKFLOWS)
    requests = get_pending_requests(workspace, parent_key)
    results_table = workspace.table("parent_child_results", ["workflow_id"])
    results_table.insert_missing(
        _resolve_outcomes(requests, status_table.read(), ledger.read())
    )
    parents = results_table.read().join(requests, "workflow_id")

    child_id = F.col("child_workflow_id")
    result = F.col("child_result")
    children = parents.filter(F.col("child_outcome") != "replay").withColumns(
        {
            "workflow_id": child_id,
            "parent_workflow_id": F.col("workflow_id"),
            "workflow_key": F.lit(child_key),
            "output": result,
        }
    )
    start_step = build_step_struct(0, child_key.partition("/")[2], child_id)
    await_step = build_step_struct(1, AWAIT_STEP, child_id, result, F.col("error"))
    stamp_step = build_step_struct(0, "stamp", output=result)
    parent_steps = parents.select(
        "workflow_id", "serialization", F.inline(F.array(start_step, await_step))
    )
    child_only_runs = children.join(requests, "workflow_id", "left_anti")
    child_steps = child_only_runs.select(
        "workflow_id", "serialization", F.inline(F.array(stamp_step))
    )
    ledger.insert_missing(to_ledger_rows(parent_steps.unionByName(child_steps), now))

    json_prefix = F.rtrim(
        payload.write_object({"~:child": payload.escape_string(child_id)}), F.lit("}")
    )
    result_json = oversized.readable_text_or_null(result)
    parent_output = F.concat(
        json_prefix,
        F.lit(',"~:result":'),
        F.coalesce(result_json, F.lit("null")),
        F.lit("}"),
    )
    outcome_columns = {
        "output": F.when(has_status(SUCCESS), parent_output),
        "error": F.when(has_status(ERROR), payload.write_error("the child failed")),
    }
    finish(
        status_table,
        union_with_children(parents.withColumns(outcome_columns), children),
        now,
    )
    return parents.select(*results_table.schema.names).drop("error", "serialization")
