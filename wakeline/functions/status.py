"""Workflow statuses and status categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.text import to_column

# The six stored status values and their categories.
PENDING = "PENDING"
ENQUEUED = "ENQUEUED"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
CANCELLED = "CANCELLED"
MAX_RECOVERY_ATTEMPTS_EXCEEDED = "MAX_RECOVERY_ATTEMPTS_EXCEEDED"

ACTIVE_STATUSES = (PENDING, ENQUEUED)
FAILED_STATUSES = (ERROR, CANCELLED, MAX_RECOVERY_ATTEMPTS_EXCEEDED)
TERMINAL_STATUSES = (SUCCESS, *FAILED_STATUSES)
KNOWN_STATUSES = (*ACTIVE_STATUSES, *TERMINAL_STATUSES)


def has_status(*statuses: str) -> Column:
    """Return whether the ``status`` column exactly matches one of the given statuses."""
    return F.col("status").isin(*statuses)


def is_active(status: Column | str = "status") -> Column:
    """Return whether the workflow is running or queued."""
    return to_column(status).isin(*ACTIVE_STATUSES)


def is_failed(status: Column | str = "status") -> Column:
    """Return whether the workflow finished unsuccessfully."""
    return to_column(status).isin(*FAILED_STATUSES)


def is_terminal(status: Column | str = "status") -> Column:
    """Return whether the workflow has finished, successfully or not."""
    return to_column(status).isin(*TERMINAL_STATUSES)


def is_unknown(status: Column | str = "status") -> Column:
    """Return whether the status is none of the six known values; sensitive to case and whitespace."""
    return ~to_column(status).isin(*KNOWN_STATUSES)


def run_time_ms() -> Column:
    """Return a successful workflow's run time in milliseconds; null for other statuses or negative durations."""
    elapsed_ms = F.try_subtract(F.unix_millis("updated_at"), "started_at_epoch_ms")
    return F.when(has_status(SUCCESS) & (elapsed_ms >= 0), elapsed_ms)
