"""List workflows and look up their statuses and steps in bulk."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.status import KNOWN_STATUSES, is_terminal
from wakeline.functions.times import timestamp_lit, utc_date
from wakeline.operators import oversized
from wakeline.plans.joins import salted_lookup_join, prefilter_by_keys
from wakeline.plans.running import STEP_BLOCK_BITS, with_running_aggregates


def _creation_order(newest_first: bool) -> list[Column]:
    return [
        F.desc("created_at") if newest_first else F.asc("created_at"),
        F.asc("workflow_id"),
    ]


def filter_workflows(
    workflows: DataFrame,
    *,
    ids: Collection[str] | DataFrame | None = None,
    id_prefix: str | None = None,
    name: str | None = None,
    statuses: Collection[str] = (),
    status: str | None = None,
    queue: str | None = None,
    executors: Collection[str] | None = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    load_input: bool = True,
    load_output: bool = True,
) -> DataFrame:
    """Return the workflows that match all of the given filters, in no particular order.

    ``ids`` is a collection, or a DataFrame with a ``workflow_id`` column. ``statuses`` and ``status`` are
    combined into one list: an empty list disables the filter and an unknown status raises ``ValueError``.
    The prefix is matched literally, and both time bounds are inclusive. A payload disabled by
    ``load_input`` or ``load_output`` is not read and is returned as null. On an archive, the time bounds
    also prune ``created_date`` partitions.
    """
    requested_statuses = [*statuses, *([] if status is None else [status])]
    unknown = [value for value in requested_statuses if value not in KNOWN_STATUSES]
    if unknown:
        raise ValueError(
            f"unknown status {unknown[0]!r}; expected one of {', '.join(KNOWN_STATUSES)}"
        )
    if isinstance(ids, DataFrame):
        workflows = workflows.join(
            ids.select("workflow_id").distinct(), "workflow_id", "left_semi"
        )
        ids = None

    allowed_values = {
        "workflow_id": ids,
        "workflow_name": None if name is None else [name],
        "status": requested_statuses or None,
        "queue_name": None if queue is None else [queue],
        "executor_id": executors,
    }
    for column, values in allowed_values.items():
        if values is not None:
            workflows = workflows.filter(F.col(column).isin(list(values)))
    if id_prefix is not None:
        workflows = workflows.filter(F.col("workflow_id").startswith(id_prefix))
    is_date_partitioned = "created_date" in workflows.columns
    if start_time is not None:
        workflows = workflows.filter(F.col("created_at") >= timestamp_lit(start_time))
        if is_date_partitioned:
            workflows = workflows.filter(
                F.col("created_date")
                >= utc_date(F.unix_millis(timestamp_lit(start_time)))
            )
    if end_time is not None:
        workflows = workflows.filter(F.col("created_at") <= timestamp_lit(end_time))
        if is_date_partitioned:
            workflows = workflows.filter(
                F.col("created_date")
                <= utc_date(F.unix_millis(timestamp_lit(end_time)))
            )

    load_flags = {"input": load_input, "output": load_output}
    return workflows.withColumns(
        {
            column: F.lit(None).cast("string")
            for column, load in load_flags.items()
            if not load
        }
    )


def list_workflows(
    workflows: DataFrame,
    *,
    newest_first: bool = False,
    limit: int | None = None,
    offset: int = 0,
    **filters,
) -> DataFrame:
    """Sort the result of :func:`filter_workflows` by creation time, then id, and apply ``offset`` and ``limit``."""
    sorted_workflows = (
        filter_workflows(workflows, **filters)
        .orderBy(*_creation_order(newest_first))
        .offset(offset)
    )
    return sorted_workflows if limit is None else sorted_workflows.limit(limit)


def list_page(
    workflows: DataFrame, *, limit: int, newest_first: bool = False, **options
) -> DataFrame:
    """Return one page of :func:`list_workflows` as status records, with a 1-based ``page_position``."""
    page = list_workflows(workflows, newest_first=newest_first, limit=limit, **options)
    # The unpartitioned window is safe because it covers a single page, not the full table.
    position = (
        F.row_number()
        .over(Window.orderBy(*_creation_order(newest_first)))
        .alias("page_position")
    )
    return to_status_records(
        page.select("workflow_id", position, *page.drop("workflow_id").columns)
    )


def to_status_records(workflows: DataFrame) -> DataFrame:
    """Format workflows for callers: drop internal columns and replace ``error`` with its message."""
    records = workflows.withColumn("error", oversized.error_message())
    return records.drop("deduplication_id", "queue_partition_key", "serialization")


def to_step_records(steps: DataFrame) -> DataFrame:
    """Format steps for callers: add start and completion timestamps and replace ``error`` with its message."""
    return steps.withColumns(
        {
            "error": oversized.error_message(),
            "started_at": F.timestamp_millis("started_at_epoch_ms"),
            "completed_at": F.timestamp_millis("completed_at_epoch_ms"),
        }
    )


def select_distinct_calls(
    calls: DataFrame, command: str, *columns: Column | str
) -> DataFrame:
    """Return the distinct values of ``columns`` for calls that match ``command`` exactly."""
    return calls.filter(F.col("command") == command).select(*columns).distinct()


def lookup_statuses(calls: DataFrame, workflows: DataFrame) -> DataFrame:
    """Look up the status for each ``(seq, workflow_id)`` call. Unknown ids return nulls with ``found`` set to false."""
    lookup_df = workflows.select(
        "workflow_id",
        "status",
        "workflow_name",
        "updated_at",
        "output",
        "error",
        "serialization",
    )
    return salted_lookup_join(
        calls,
        prefilter_by_keys(lookup_df, calls, ["workflow_id"]),
        "workflow_id",
        "seq",
    ).select(
        "seq",
        "workflow_id",
        F.col("status").isNotNull().alias("found"),
        "status",
        "workflow_name",
        "updated_at",
        "output",
        oversized.error_message().alias("error_message"),
        is_terminal().alias("finished"),
    )


def list_steps(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """Return step records for the distinct workflows in ``ids``, with a 1-based ``step_position`` per workflow."""
    requested_steps = salted_lookup_join(
        steps, ids.select("workflow_id"), "workflow_id", "function_id", "left_semi"
    )
    numbered_steps = with_running_aggregates(
        requested_steps,
        ["workflow_id"],
        "function_id",
        {"step_position": (F.sum, F.lit(1))},
        block_bits=STEP_BLOCK_BITS,
    )
    return to_step_records(numbered_steps).select(
        "workflow_id",
        "function_id",
        "step_position",
        "function_name",
        "output",
        "error",
        "child_workflow_id",
        "started_at",
        "completed_at",
        "started_at_epoch_ms",
        "completed_at_epoch_ms",
        "serialization",
    )
