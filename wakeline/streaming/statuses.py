"""Streaming jobs over the status change feed: live counts, failure rates, heartbeats and timeouts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import (
    PENDING,
    SUCCESS,
    has_status,
    is_failed,
    is_terminal,
)
from wakeline.functions.text import workflow_key
from wakeline.functions.times import HOUR_MS, floor_div
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.streaming.change_log import BEFORE_ALL_BATCHES, ChangeLog
from wakeline.streaming.hour_cells import CELL_KEYS, CELL_SCHEMA, HourCells
from wakeline.streaming.job import StreamJob, build_foreach_batch_writer

_GROUP_KEYS = ["queue_name", "status"]
_CELL_COUNTS_SCHEMA = (
    "queue_name STRING, status STRING, workflows BIGINT, oldest_us BIGINT"
)
_BOARD_SCHEMA = (
    "queue_name STRING, status STRING, workflows BIGINT, oldest_updated_at TIMESTAMP"
)
_ALERT_TIMES_SCHEMA = "deadline_epoch_ms BIGINT, finished_at_ms BIGINT"
_MAX_TIME = (1 << 63) - 1


def _count_statuses_per_cell(entries_df: DataFrame) -> DataFrame:
    """Count workflows per cell, queue and status. An emptied cell yields a single row with a count of zero."""
    grouped = entries_df.select(*CELL_KEYS, "member.*").groupBy(
        *CELL_KEYS, *_GROUP_KEYS
    )
    return grouped.agg(
        F.count("updated_us").alias("workflows"), F.min("updated_us").alias("oldest_us")
    )


def build_status_board_job(workspace: Workspace, feed_df: DataFrame) -> StreamJob:
    """Build a job that maintains each workflow's current status and the counts per queue and status after each batch.

    A minimum timestamp cannot be updated incrementally when rows are removed. So each workflow is indexed by
    the hour of its latest change, a batch recounts only the affected cells, and the board aggregates all cells.
    """
    latest_change = F.max(F.struct("updated_at", "change_id", *_GROUP_KEYS)).alias(
        "newest"
    )
    hour = floor_div(F.unix_millis("updated_at"), HOUR_MS)
    states_df = (
        feed_df.groupBy("workflow_id")
        .agg(latest_change, *HourCells.bookkeeping(hour))
        .select("*", "newest.*")
    )
    statuses_df = states_df.select("workflow_id", "updated_at", *_GROUP_KEYS)
    status_log = ChangeLog(
        workspace, "current_statuses", ["workflow_id"], statuses_df.schema
    )
    cells = HourCells(
        workspace, "status_cells", "updated_us BIGINT, queue_name STRING, status STRING"
    )
    entries_df = cells.watch()
    counts_log = ChangeLog(
        workspace, "status_cell_counts", schema=f"{_CELL_COUNTS_SCHEMA}, {CELL_SCHEMA}"
    )
    board_log = ChangeLog(workspace, "status_board", schema=_BOARD_SCHEMA)

    def update_statuses(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(
            batch_df.drop("newest").withColumn(
                "updated_us", F.unix_micros("updated_at")
            )
        )
        status_log.write(changed_df, batch_id)
        cells.file(changed_df, hour, batch_id)

    def update_board(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(_count_statuses_per_cell(batch_df))
        unchanged_df = counts_log.of_batch(batch_id - 1).join(
            changed_df, CELL_KEYS, "left_anti"
        )
        counts_log.write(
            unchanged_df.unionByName(changed_df.filter("workflows > 0")), batch_id
        )
        oldest = F.timestamp_micros(F.min("oldest_us")).alias("oldest_updated_at")
        board_log.write(
            counts_log.of_batch(batch_id)
            .groupBy(*_GROUP_KEYS)
            .agg(F.sum("workflows").alias("workflows"), oldest),
            batch_id,
        )

    stages = [
        build_foreach_batch_writer(
            states_df, workspace, "current_statuses", update_statuses
        ),
        build_foreach_batch_writer(entries_df, workspace, "status_board", update_board),
    ]
    return StreamJob(workspace.spark, stages, board_log.of_last_batch)


def build_failure_rates_job(
    workspace: Workspace,
    feed_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    watermark_delay: str | None = None,
) -> StreamJob:
    """Build a job that maintains the failure rate of each queue's finished workflows over sliding windows.

    By default a change is counted however late it arrives. ``watermark_delay``, such as ``"2 days"``, sets a
    watermark instead: older windows are closed, which bounds the state of a long-running job.
    """
    finished_df = feed_df.filter(is_terminal()).select(
        "change_id", "queue_name", "status", "updated_at"
    )
    if watermark_delay:
        finished_df = finished_df.withWatermark("updated_at", watermark_delay)
    rates_df = (
        finished_df.dropDuplicates(["change_id", "updated_at"])
        .groupBy("queue_name", F.window("updated_at", window_duration, slide_duration))
        .agg(F.count("*").alias("finished"), F.count_if(is_failed()).alias("failed"))
        .select(
            "queue_name",
            F.col("window.start").alias("window_start"),
            "finished",
            "failed",
        )
        .withColumn("failure_rate", F.col("failed") / F.col("finished"))
    )
    rates_log = ChangeLog(
        workspace, "failure_rates", ["queue_name", "window_start"], rates_df.schema
    )
    return StreamJob(workspace.spark, [rates_log.sink(rates_df)], rates_log.read)


def build_heartbeats_job(
    workspace: Workspace,
    feed_df: DataFrame,
    tick_hours_df: DataFrame,
    grace_period: timedelta,
) -> StreamJob:
    """Build a job that counts each schedule's successful runs per hour and alerts if fewer than expected are on time.

    ``tick_hours_df`` comes from :func:`wakeline.operators.schedules.expand_tick_hours`. A run is on time if its
    success was received within ``grace_period``. Every hour starts in the alert state, so missing runs are
    detected without a timer.
    """
    window_keys = ["workflow_key", "window_start"]
    expected_df = workspace.table("expected_ticks").replace(
        tick_hours_df.select(
            "workflow_key",
            F.timestamp_seconds("hour").alias("window_start"),
            F.col("ticks").alias("expected"),
        )
    )
    window_start = F.timestamp_seconds(
        floor_div(F.unix_seconds("created_at"), 3600) * 3600
    )
    # After deduplication every run has one False row, plus one True row if any of its reports was on time.
    on_time_flags = F.array_distinct(
        F.array(
            F.lit(False),
            F.col("received_at") - F.col("updated_at") <= F.lit(grace_period),
        )
    )
    on_time_count = F.count_if("on_time")
    counts_df = (
        feed_df.filter(has_status(SUCCESS))
        .select(
            workflow_key().alias("workflow_key"),
            window_start.alias("window_start"),
            "workflow_id",
            F.explode(on_time_flags).alias("on_time"),
        )
        .join(expected_df, window_keys)
        .dropDuplicates([*window_keys, "workflow_id", "on_time"])
        .groupBy(*window_keys)
        .agg(
            F.max("expected").alias("expected"),
            on_time_count.alias("on_time_runs"),
            (F.count_if(~F.col("on_time")) - on_time_count).alias("late_runs"),
        )
    )

    def add_alert_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("alert", F.col("on_time_runs") < F.col("expected"))

    heartbeats_log = ChangeLog(
        workspace, "heartbeats", window_keys, add_alert_flag(counts_df).schema
    )
    heartbeats_log.write(
        add_alert_flag(
            expected_df.withColumns({"on_time_runs": F.lit(0), "late_runs": F.lit(0)})
        ),
        BEFORE_ALL_BATCHES,
    )
    return StreamJob(
        workspace.spark,
        [heartbeats_log.sink(add_alert_flag(counts_df))],
        heartbeats_log.read,
    )


def _member_if_overdue(member_col: str, clock_col: str) -> Column:
    return F.when(
        F.col(member_col)["deadline_epoch_ms"] < F.col(clock_col), F.col(member_col)
    )


def _compute_alert_deltas(members_df: DataFrame) -> DataFrame:
    """Return the alerts added to the cells (``sign`` 1) and those removed from them (``sign`` -1)."""
    old_alert = _member_if_overdue("before", "clock_before")
    new_alert = _member_if_overdue("after", "clock")
    signed_alerts = F.stack(F.lit(2), F.lit(-1), old_alert, F.lit(1), new_alert).alias(
        "sign", "alert"
    )
    deltas_df = members_df.filter(~old_alert.eqNullSafe(new_alert)).select(
        "workflow_id", signed_alerts
    )
    return deltas_df.filter(F.isnotnull("alert")).select(
        "workflow_id", "alert.*", "sign"
    )


def build_timeouts_job(workspace: Workspace, feed_df: DataFrame) -> StreamJob:
    """Build a job that maintains one alert per started workflow that passed its deadline without finishing.

    The clock is the latest ``updated_at`` seen. For each batch, the alert log records which alerts were
    ``raised``, ``amended``, or ``withdrawn`` because an on-time completion arrived late.

    Workflows that have not finished in time are indexed in the cells of their deadline's hour.
    The clock is sent to the hours that it passes, so a workflow with no further updates raises an alert
    without a watermark, which would drop late rows, and without scanning any other hour.
    """
    deadline = F.col("deadline_epoch_ms")
    finished_at = F.col("finished_at_ms")
    pending_deadline = F.when(has_status(PENDING), deadline)
    # A change that neither sets a deadline nor is terminal only advances the clock. Null its id so it adds no state.
    keyed_df = feed_df.withColumn(
        "workflow_id",
        F.when(F.isnotnull(pending_deadline) | is_terminal(), F.col("workflow_id")),
    )
    # The rollup's grand total row, which has no id, holds the feed's clock and every hour that has a deadline.
    states_df = keyed_df.rollup("workflow_id").agg(
        F.min(pending_deadline).alias("deadline_epoch_ms"),
        F.min(
            F.when(is_terminal(), F.unix_millis("updated_at")).otherwise(_MAX_TIME)
        ).alias("finished_at_ms"),
        F.max(F.unix_millis("updated_at")).alias("clock"),
        *HourCells.bookkeeping(floor_div(pending_deadline, HOUR_MS)),
        (F.grouping("workflow_id") == 1).alias("is_total"),
    )
    cells = HourCells(workspace, "deadline_cells", _ALERT_TIMES_SCHEMA)
    entries_df = cells.watch(compare=True)
    alerts_log = ChangeLog(
        workspace,
        "timeout_alerts",
        ["workflow_id"],
        f"workflow_id STRING, {_ALERT_TIMES_SCHEMA}, action STRING",
    )

    def index_deadlines(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(
            batch_df.filter(F.isnotnull(deadline) | F.col("is_total"))
        )
        total_row = changed_df.filter("is_total").select("clock", "hours").first()
        target_hour = F.when(finished_at > deadline, floor_div(deadline, HOUR_MS))
        cells.file(
            changed_df.filter(F.isnotnull("workflow_id")),
            target_hour,
            batch_id,
            *(total_row or ()),
        )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # An alert whose times change, possibly moving it to another cell, is removed and re-added, so it nets to zero.
        action = (
            F.when(F.sum("sign") > 0, "raised")
            .when(F.sum("sign") < 0, "withdrawn")
            .otherwise("amended")
        )
        deltas_df = _compute_alert_deltas(cells.members(batch_df))
        net_changes_df = deltas_df.groupBy("workflow_id").agg(
            F.max_by(deadline, "sign").alias("deadline_epoch_ms"),
            F.max_by(F.when(finished_at < _MAX_TIME, finished_at), "sign").alias(
                "finished_at_ms"
            ),
            action.alias("action"),
        )
        alerts_log.write(net_changes_df, batch_id)

    stages = [
        build_foreach_batch_writer(states_df, workspace, "deadlines", index_deadlines),
        build_foreach_batch_writer(
            entries_df, workspace, "timeout_alerts", write_alerts
        ),
    ]
    return StreamJob(
        workspace.spark,
        stages,
        lambda: alerts_log.read().filter(F.col("action") != "withdrawn").drop("action"),
    )
