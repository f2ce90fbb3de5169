"""Detect problems that would occur if a workflow were replayed from its recorded steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import PENDING, SUCCESS, has_status, is_terminal
from wakeline.functions.steps import AWAIT_STEP, has_name, references_child
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import STEP_BLOCK_BITS, with_running_aggregates
from wakeline.plans.scratch import materialize


def with_transition(steps: DataFrame) -> DataFrame:
    """Add ``move``, a struct of the ``previous`` step name (null for the first step) and the current step name."""
    aggregates = {"move": (F.max, F.struct("function_id", "function_name"))}
    with_previous = with_running_aggregates(
        steps,
        ["workflow_id"],
        "function_id",
        aggregates,
        inclusive=False,
        block_bits=STEP_BLOCK_BITS,
    )
    return with_previous.withColumn(
        "move", F.struct(F.col("move.function_name").alias("previous"), "function_name")
    )


def replay_compatibility(
    workflows: DataFrame, steps: DataFrame, target_version: DataFrame
) -> DataFrame:
    """Check whether each PENDING workflow can be migrated to ``target_version`` (a single ``version_id``).

    Replay requires the code to call the recorded steps in the same order. Successful runs on the target
    version define the known step transitions. The verdict is ``diverges`` at a workflow's first unknown
    transition, or ``no_evidence`` if there are no such runs with the same class and workflow name.
    """
    workflow_type = F.struct("class_name", "workflow_name").alias("kind")
    successful_runs = salted_lookup_join(
        workflows.filter(has_status(SUCCESS)),
        target_version.toDF("app_version"),
        "app_version",
        "workflow_id",
        "left_semi",
    )
    runs = materialize(
        successful_runs.unionByName(workflows.filter(has_status(PENDING))).select(
            "workflow_id", "status", "app_version", workflow_type
        )
    )
    step_names = steps.select("workflow_id", "function_id", "function_name")
    transitions = materialize(
        with_transition(
            salted_lookup_join(
                step_names,
                runs.drop("app_version"),
                "workflow_id",
                "function_id",
                "inner",
            )
        )
    )
    known_transitions = (
        transitions.filter(has_status(SUCCESS)).select("kind", "move").distinct()
    )
    first_divergences = (
        salted_lookup_join(
            transitions.filter(has_status(PENDING)),
            known_transitions,
            known_transitions.columns,
            ["workflow_id", "function_id"],
            "left_anti",
        )
        .groupBy("workflow_id")
        .agg(F.min(F.struct("function_id", "function_name")).alias("stray"))
    )
    success_counts = runs.filter(has_status(SUCCESS)).groupBy("kind").count()
    pending_runs = runs.filter(has_status(PENDING)).join(
        first_divergences, "workflow_id", "left"
    )
    divergence = F.when(F.isnotnull("count"), F.col("stray"))
    verdict = (
        F.when(F.isnull("count"), "no_evidence")
        .when(divergence.isNull(), "compatible")
        .otherwise("diverges")
    )
    return salted_lookup_join(
        pending_runs, success_counts, "kind", "workflow_id"
    ).select(
        "workflow_id",
        "app_version",
        verdict.alias("verdict"),
        F.coalesce("count", F.lit(0)).alias("runs_compared"),
        divergence["function_id"].alias("diverges_at"),
        divergence["function_name"].alias("diverging_step"),
    )


def stale_awaits(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return await steps whose recorded outcome differs from the child workflow's current state.

    Replay returns the recorded outcome, so a parent does not observe that its child was resumed or
    repaired. Results are compared as strings, and only if both use the same serialization format.
    """
    children = workflows.select(
        F.col("workflow_id").alias("child_workflow_id"),
        "status",
        F.col("output").alias("child_output"),
        payload.format_name().alias("child_format"),
    )
    is_comparable = has_status(SUCCESS) & (
        payload.format_name() == F.col("child_format")
    )
    finding = (
        F.when(~is_terminal(), "child_unfinished")
        .when(has_status(SUCCESS) != F.isnull("error"), "outcome_differs")
        .when(
            is_comparable & ~F.col("output").eqNullSafe(F.col("child_output")),
            "result_differs",
        )
    )
    await_steps = steps.filter(has_name(AWAIT_STEP) & references_child())
    return (
        salted_lookup_join(
            await_steps,
            children,
            "child_workflow_id",
            ["workflow_id", "function_id"],
            "inner",
        )
        .withColumns({"child_status": F.col("status"), "finding": finding})
        .filter(F.isnotnull("finding"))
        .select(
            "workflow_id", "function_id", "child_workflow_id", "child_status", "finding"
        )
    )
