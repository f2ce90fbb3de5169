"""Correlate executor log lines with the recorded steps that emitted them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.steps import has_valid_timestamps, is_user_step
from wakeline.operators.step_specs import compute_attempt_limits
from wakeline.plans.intervals import max_over_containing_spans
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import carry_forward
from wakeline.plans.scratch import materialize

# Logged by an executor on every attempt of a user step.
STEP_START_MESSAGE = "Step start"

_MAX_DUPLICATES_PER_ROW = 10_000


def _get_logged_workflow_steps(steps: DataFrame, lines: DataFrame) -> DataFrame:
    return salted_lookup_join(
        steps,
        lines.select("workflow_id").distinct(),
        "workflow_id",
        "function_id",
        "left_semi",
    )


def tag_log_lines(logs: DataFrame, steps: DataFrame) -> DataFrame:
    """Tag each log line with the innermost step running at the time, or nulls if there is none.

    Duplicate lines are collapsed into size-capped batches, one row each, so they do not skew the join.
    """
    log_columns = ["logged_at", "workflow_id", "message"]
    inverted_end_time = F.bitwise_not("completed_at_epoch_ms").alias("ends_first")
    step_sort_key = F.struct(
        "started_at_epoch_ms", inverted_end_time, "function_id", "function_name"
    )
    spans = _get_logged_workflow_steps(steps, logs).select(
        "workflow_id",
        F.col("started_at_epoch_ms").alias("first"),
        F.col("completed_at_epoch_ms").alias("last"),
        step_sort_key.alias("step"),
    )
    logs = logs.withColumn("at", F.unix_millis("logged_at"))
    log_batches = (
        logs.groupBy(*log_columns, "at")
        .count()
        .withColumn(
            "left",
            F.explode(F.sequence("count", F.lit(1), F.lit(-_MAX_DUPLICATES_PER_ROW))),
        )
    )
    running_steps = max_over_containing_spans(logs, spans, "workflow_id", "step")
    return (
        salted_lookup_join(
            log_batches,
            running_steps,
            ["workflow_id", "at"],
            ["logged_at", "message", "left"],
            sample_from=logs,
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(1), F.least("left", F.lit(_MAX_DUPLICATES_PER_ROW)))
            ),
        )
        .select(*log_columns, "step.function_id", "step.function_name")
    )


def _count_step_attempts(logs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each logged step's attempt count (``tries``) and whether it eventually succeeded (``passed``).

    An attempt is attributed to the next user step to complete in its workflow. Timestamps are inverted
    (``~t``) so that a forward fill, computed as a running maximum, finds the next completion.
    """
    start_logs = logs.filter(
        (F.col("message") == STEP_START_MESSAGE) & F.isnotnull("workflow_id")
    )
    attempts = start_logs.groupBy(
        "workflow_id", F.bitwise_not(F.unix_millis("logged_at")).alias("before")
    ).agg(F.countDistinct("logged_at").alias("attempts"))
    inverted_end_time = F.bitwise_not("completed_at_epoch_ms").alias("before")
    step = F.struct(
        inverted_end_time,
        F.bitwise_not("function_id").alias("lowest"),
        "function_name",
        F.isnull("error").alias("passed"),
    )
    completions = _get_logged_workflow_steps(
        steps.filter(has_valid_timestamps() & is_user_step()), start_logs
    ).select("workflow_id", inverted_end_time, step.alias("step"))
    return (
        carry_forward(attempts, completions, ["workflow_id"], "before", "step")
        .filter(F.isnotnull("step"))
        .groupBy("workflow_id", "step")
        .agg(F.sum("attempts").alias("tries"))
        .selectExpr(
            "workflow_id",
            "~step.lowest AS function_id",
            "step.function_name",
            "step.passed",
            "tries",
        )
    )


def step_retry_counts(logs: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate logged attempts by step name. The ledger records only each step's final attempt."""
    is_retried = F.col("tries") > 1
    return (
        _count_step_attempts(logs, steps)
        .groupBy("function_name")
        .agg(
            F.count("*").alias("logged_steps"),
            F.sum("tries").alias("attempts"),
            F.count_if(is_retried).alias("retried_steps"),
            F.count_if(is_retried & F.col("passed")).alias("rescued_steps"),
            F.max("tries").alias("most_attempts"),
        )
    )


def retry_budget(
    logs: DataFrame, steps: DataFrame, workflows: DataFrame, specs: DataFrame
) -> DataFrame:
    """Compare each logged step's attempt count with the limit declared by the release that ran it.

    The ``verdict`` is ``undeclared``, ``unknown_limit``, ``over``, ``exhausted`` (the last allowed attempt
    failed) or ``within``.
    """
    workflow_key = F.concat_ws("/", "class_name", "workflow_name").alias("workflow_key")
    step_attempts = materialize(_count_step_attempts(logs, steps))
    releases = workflows.select("workflow_id", workflow_key, "app_version")
    attempts_with_release = materialize(
        salted_lookup_join(step_attempts, releases, "workflow_id", "function_id")
    )
    attempts = F.col("tries")
    max_attempts = F.col("max_attempts")
    verdict = (
        F.when(F.isnull("declarations"), "undeclared")
        .when(max_attempts.isNull(), "unknown_limit")
        .when(attempts > max_attempts, "over")
        .when((attempts == max_attempts) & ~F.col("passed"), "exhausted")
        .otherwise("within")
    )
    join_keys = ["workflow_key", "app_version", "function_name"]
    return salted_lookup_join(
        attempts_with_release,
        compute_attempt_limits(specs),
        join_keys,
        ["workflow_id", "function_id"],
    ).select(
        "workflow_id",
        "function_id",
        "function_name",
        attempts.alias("attempts"),
        max_attempts,
        verdict.alias("verdict"),
    )
