"""Analyze step time intervals to find overlaps that break replay and to break down workflow duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import is_terminal
from wakeline.functions.steps import (
    AWAIT_STEP,
    SET_EVENT_STEP,
    SLEEP_STEP,
    has_name,
    has_valid_timestamps,
    is_user_step,
    references_child,
)
from wakeline.plans.intervals import join_containing_spans
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import with_running_aggregates
from wakeline.plans.scratch import materialize


def step_overlaps(steps: DataFrame) -> DataFrame:
    """Pair each user step with every step of the same workflow that starts strictly within its interval.

    Replay skips the body of a recorded step, so steps recorded inside that body are never reached
    again and all subsequent step ordinals shift.
    """
    timed_steps = steps.filter(has_valid_timestamps())
    outer_steps = timed_steps.filter(is_user_step()).select(
        "workflow_id",
        F.col("function_id").alias("outer_function_id"),
        F.try_add("started_at_epoch_ms", F.lit(1)).alias("first"),
        F.try_subtract("completed_at_epoch_ms", F.lit(1)).alias("last"),
    )
    violation_type = (
        F.when(has_name(AWAIT_STEP), "await_in_step")
        .when(references_child(), "child_start_in_step")
        .when(has_name(SLEEP_STEP), "sleep_in_step")
        .when(has_name(SET_EVENT_STEP), "event_in_step")
    )
    inner_steps = timed_steps.select(
        "workflow_id",
        F.col("function_id").alias("inner_function_id"),
        F.col("started_at_epoch_ms").alias("at"),
        F.col("completed_at_epoch_ms").alias("inner_end"),
        violation_type.alias("kind"),
    )
    outer_end = F.col("last") + 1
    default_violation_type = F.when(
        F.col("inner_end") <= outer_end, "nested_step"
    ).otherwise("overlapping_step")
    containing_spans = materialize(
        join_containing_spans(
            inner_steps, outer_steps, "workflow_id", "outer_function_id"
        )
    )
    return salted_lookup_join(
        inner_steps,
        containing_spans,
        ["workflow_id", "at"],
        "inner_function_id",
        "inner",
    ).select(
        "workflow_id",
        "outer_function_id",
        "inner_function_id",
        F.coalesce("kind", default_violation_type).alias("violation"),
        (F.least("inner_end", outer_end) - F.col("at")).alias("overlap_ms"),
    )


def compute_time_breakdown(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Split each finished workflow's duration into queue, user step, child await and other time.

    Overlapping intervals are counted once: steps are ordered by start time, and each contributes only
    the time after the maximum end time of the preceding steps.
    """
    run_start = F.col("started_at_epoch_ms")
    run_end = F.unix_millis("updated_at")
    runs = workflows.filter(is_terminal() & (run_start <= run_end)).select(
        "workflow_id",
        F.greatest(run_start - F.unix_millis("created_at"), F.lit(0)).alias(
            "queued_ms"
        ),
        run_start.alias("began"),
        run_end.alias("ended"),
    )
    span_start = F.greatest("started_at_epoch_ms", "began")
    span_end = F.least("completed_at_epoch_ms", "ended")
    user_and_await_steps = steps.filter(
        has_valid_timestamps() & (is_user_step() | has_name(AWAIT_STEP))
    )
    spans = (
        salted_lookup_join(
            user_and_await_steps, runs, "workflow_id", "function_id", "inner"
        )
        .filter(span_start < span_end)
        .groupBy("workflow_id", span_start.alias("start"))
        .agg(
            F.max(F.when(is_user_step(), span_end)).alias("work_end"),
            F.max(span_end).alias("busy_end"),
        )
    )

    def sum_covered_ms(end_col: str, prior_end_col: str) -> Column:
        return F.sum(
            F.greatest(F.col(end_col) - F.greatest("start", prior_end_col), F.lit(0))
        )

    running_max_ends = {
        "worked_until": (F.max, "work_end"),
        "busy_until": (F.max, "busy_end"),
    }
    totals = (
        with_running_aggregates(
            spans, ["workflow_id"], "start", running_max_ends, inclusive=False
        )
        .groupBy("workflow_id")
        .agg(
            sum_covered_ms("work_end", "worked_until").alias("work_ms"),
            sum_covered_ms("busy_end", "busy_until").alias("busy_ms"),
        )
    )
    run_ms = F.col("ended") - F.col("began")
    return (
        runs.join(totals, "workflow_id", "left")
        .fillna(0, ["work_ms", "busy_ms"])
        .select(
            "workflow_id",
            "queued_ms",
            run_ms.alias("run_ms"),
            "work_ms",
            (F.col("busy_ms") - F.col("work_ms")).alias("await_ms"),
            (run_ms - F.col("busy_ms")).alias("other_ms"),
        )
    )
