"""Progress reports for unfinished workflows: last steps, resume points, sleeps, stalls and recovery."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import (
    MAX_RECOVERY_ATTEMPTS_EXCEEDED,
    PENDING,
    has_status,
    is_active,
)
from wakeline.functions.steps import SLEEP_STEP, has_name
from wakeline.functions.text import workflow_key
from wakeline.functions.times import epoch_ms
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import STEP_BLOCK_BITS, with_running_aggregates

DEFAULT_MAX_RECOVERY_ATTEMPTS = 100


def get_last_steps(steps: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each workflow's highest ``function_id`` and that step's ``columns``."""
    last_step = F.max(F.struct("function_id", *columns)).alias("last")
    return steps.groupBy("workflow_id").agg(last_step).select("workflow_id", "last.*")


def _with_wake_time(df: DataFrame) -> DataFrame:
    """Add ``wake_at_ms``, parsed from the sleep step's output."""
    parsed_df = df.withColumn("wake_at_ms", payload.parse("output", "serialization"))
    return parsed_df.withColumn(
        "wake_at_ms", payload.as_integer(payload.unwrap_scalar(F.col("wake_at_ms")))
    )


def durable_sleeps(workflows: DataFrame, steps: DataFrame, now: datetime) -> DataFrame:
    """Return every recorded sleep with its wake-up time and state.

    Only the last step of a PENDING workflow can be ``asleep`` or ``overdue``; other sleeps are ``over``.
    """
    current_sleeps = (
        steps.groupBy("workflow_id")
        .agg(
            F.max("function_id").alias("function_id"),
            F.max(F.when(has_name(SLEEP_STEP), F.col("function_id"))).alias("current"),
        )
        .filter(F.col("function_id") == F.col("current"))
        .join(workflows.filter(has_status(PENDING)), "workflow_id", "left_semi")
    )
    state = (
        F.when(F.isnull("wake_at_ms"), "unreadable")
        .when(F.isnull("current"), "over")
        .when(F.col("wake_at_ms") > epoch_ms(now), "asleep")
        .otherwise("overdue")
    )
    return (
        _with_wake_time(steps.filter(has_name(SLEEP_STEP)))
        .join(current_sleeps, ["workflow_id", "function_id"], "left")
        .select(
            "workflow_id",
            "function_id",
            "wake_at_ms",
            F.try_subtract("wake_at_ms", "started_at_epoch_ms").alias("sleep_ms"),
            state.alias("sleep_state"),
        )
    )


def stalled_workflows(
    workflows: DataFrame,
    steps: DataFrame,
    events: DataFrame,
    now: datetime,
    idle_threshold: timedelta,
) -> DataFrame:
    """Find PENDING workflows with no status change, step or event for longer than ``idle_threshold``.

    ``reason`` classifies each one as ``sleeping``, ``waiting_for_child`` or ``stuck``.
    """
    cutoff_ms = epoch_ms(now - idle_threshold)
    candidates = workflows.filter(
        has_status(PENDING) & (F.unix_millis("updated_at") < cutoff_ms)
    )
    sleep_output = F.when(has_name(SLEEP_STEP), F.col("output")).alias("output")
    step_activity = steps.groupBy("workflow_id").agg(
        F.max("completed_at_epoch_ms").alias("stepped_ms"),
        F.max(
            F.struct("function_id", "function_name", sleep_output, "serialization")
        ).alias("last"),
    )
    event_activity = events.groupBy("workflow_id").agg(
        F.unix_millis(F.max("ts")).alias("published_ms")
    )
    active_child_counts = (
        workflows.filter(is_active())
        .groupBy(F.col("parent_workflow_id").alias("workflow_id"))
        .count()
    )
    idle_df = (
        candidates.select("workflow_id", "updated_at")
        .join(step_activity, "workflow_id", "left")
        .join(event_activity, "workflow_id", "left")
        .join(active_child_counts, "workflow_id", "left")
        .withColumn(
            "last_activity_ms",
            F.greatest(F.unix_millis("updated_at"), "stepped_ms", "published_ms"),
        )
        .filter(F.col("last_activity_ms") < cutoff_ms)
    )
    reason = (
        F.when(F.col("wake_at_ms") > epoch_ms(now), "sleeping")
        .when(F.col("count") > 0, "waiting_for_child")
        .otherwise("stuck")
    )
    return _with_wake_time(idle_df.select("*", "last.*")).select(
        "workflow_id",
        "last_activity_ms",
        F.col("function_name").alias("last_step"),
        F.coalesce("count", F.lit(0)).alias("live_children"),
        reason.alias("reason"),
    )


def with_resume_points(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``resume_at``, each workflow's first unrecorded step, and ``steps_beyond``, the step count after that gap.

    A step precedes the first gap exactly when its ``function_id`` equals its zero-based rank.
    """
    step_ids = steps.filter(F.col("function_id") >= 0).select(
        "workflow_id", "function_id"
    )
    matched_steps = salted_lookup_join(
        step_ids,
        workflows.select("workflow_id"),
        "workflow_id",
        "function_id",
        "left_semi",
    )
    is_contiguous = F.col("function_id") == F.col("rank") - 1
    resume_points = (
        with_running_aggregates(
            matched_steps,
            ["workflow_id"],
            "function_id",
            {"rank": (F.sum, F.lit(1))},
            block_bits=STEP_BLOCK_BITS,
        )
        .groupBy("workflow_id")
        .agg(
            F.count_if(is_contiguous).alias("resume_at"),
            F.count_if(~is_contiguous).alias("steps_beyond"),
        )
    )
    return workflows.join(resume_points, "workflow_id", "left").fillna(
        0, ["resume_at", "steps_beyond"]
    )


def classify_recovery_outcomes(
    workflows: DataFrame,
    steps: DataFrame,
    registry: DataFrame,
    executors: DataFrame,
    default_max_attempts: int = DEFAULT_MAX_RECOVERY_ATTEMPTS,
) -> DataFrame:
    """Classify the crash recovery outcome of each PENDING workflow.

    ``verdict`` is ``orphaned`` if it has no registry entry, ``no_executor`` if no executor runs its version,
    ``exceeded`` if another attempt would exceed its attempt limit, and ``resume`` otherwise.
    """
    pending_df = workflows.filter(has_status(PENDING)).withColumn(
        "workflow_key", workflow_key()
    )
    attempt_limits = registry.select(
        "workflow_key",
        F.coalesce("max_recovery_attempts", F.lit(default_max_attempts)).alias(
            "attempt_cap"
        ),
    )
    executor_versions = executors.select(
        "app_version", F.lit(True).alias("served")
    ).distinct()
    attempts = F.coalesce(F.col("recovery_attempts").cast("long"), F.lit(0)) + 1
    verdict = (
        F.when(F.isnull("attempt_cap"), "orphaned")
        .when(F.isnotnull("app_version") & F.isnull("served"), "no_executor")
        .when(attempts > F.col("attempt_cap"), "exceeded")
        .otherwise("resume")
    )
    pending_with_limits = salted_lookup_join(
        with_resume_points(pending_df, steps),
        attempt_limits,
        "workflow_key",
        "workflow_id",
        sample_from=pending_df,
    )
    return salted_lookup_join(
        pending_with_limits,
        executor_versions,
        "app_version",
        "workflow_id",
        sample_from=pending_df,
    ).select(
        "workflow_id",
        verdict.alias("verdict"),
        attempts.alias("attempts"),
        "attempt_cap",
        F.when(verdict == "exceeded", MAX_RECOVERY_ATTEMPTS_EXCEEDED)
        .otherwise(PENDING)
        .alias("new_status"),
        "resume_at",
        "steps_beyond",
    )
