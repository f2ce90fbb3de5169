"""Predicates that classify the recorded steps in ``operation_outputs``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the workflow runtime's system steps.
SYSTEM_PREFIX = "SYS."
AWAIT_STEP = "SYS.getResult"
SLEEP_STEP = "SYS.sleep"
SET_EVENT_STEP = "SYS.setEvent"


def has_name(name: str) -> Column:
    """Return whether the step has exactly this name."""
    return F.col("function_name") == name


def references_child() -> Column:
    """Return whether the step starts or awaits a child workflow."""
    return F.col("child_workflow_id").isNotNull()


def is_user_step() -> Column:
    """Return whether the step ran application code."""
    return F.col("child_workflow_id").isNull() & ~F.col("function_name").startswith(
        SYSTEM_PREFIX
    )


def has_valid_timestamps() -> Column:
    """Return whether the start and completion timestamps are both present and in order."""
    return F.col("completed_at_epoch_ms") >= F.col("started_at_epoch_ms")


def duration_ms() -> Column:
    """Return the step's duration in milliseconds; only meaningful if its timestamps are valid."""
    return F.try_subtract("completed_at_epoch_ms", "started_at_epoch_ms")
