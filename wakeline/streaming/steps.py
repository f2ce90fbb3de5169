"""Streaming jobs over recorded steps: archiving them and tracking fan-outs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.steps import AWAIT_STEP, has_name, references_child
from wakeline.functions.text import byte_length
from wakeline.functions.times import utc_date
from wakeline.sources.history import Workspace
from wakeline.streaming.change_log import ChangeLog
from wakeline.streaming.job import StreamJob, build_checkpointed_writer

_LINK_KEYS = ["workflow_id", "child_workflow_id"]
_COUNTER_COLUMNS = ("started", "gathered", "failed")


def build_step_archive_job(workspace: Workspace, steps_df: DataFrame) -> StreamJob:
    """Build a job that archives every step to Parquet, partitioned by ``completed_date``.

    Spark's file sink commits each batch exactly once. The result summarizes the archive per day and step name.
    """
    dated_df = steps_df.withColumn("completed_date", utc_date("completed_at_epoch_ms"))
    archive_path = workspace.path("step_archive")
    writer = (
        build_checkpointed_writer(dated_df, workspace, "step_archive")
        .format("parquet")
        .partitionBy("completed_date")
        .option("path", archive_path)
    )

    def summarize_archive() -> DataFrame:
        archive_df = workspace.spark.read.schema(dated_df.schema).parquet(archive_path)
        return archive_df.groupBy("completed_date", "function_name").agg(
            F.count("*").alias("steps"),
            F.count("error").alias("failed_steps"),
            F.countDistinct("workflow_id").alias("workflows"),
            F.sum(byte_length("output")).alias("output_bytes"),
        )

    return StreamJob(workspace.spark, [writer], summarize_archive)


def build_fan_in_job(workspace: Workspace, steps_df: DataFrame) -> StreamJob:
    """Build a job that tracks, per parent, how many started children have been awaited and how many of those failed.

    The first stage keeps per-child state, so an await may arrive before its start. A child's flags are
    monotonic, so the second stage deduplicates them and counts each one once. Even for a very large fan-out,
    the parent's counts are updated incrementally and its children are distributed across all tasks.
    """
    is_await = has_name(AWAIT_STEP)
    child_states_df = (
        steps_df.filter(references_child())
        .groupBy(*_LINK_KEYS)
        .agg(
            F.bool_or(~is_await).alias("started"),
            F.bool_or(is_await).alias("gathered"),
            F.bool_or(is_await & F.isnotnull("error")).alias("failed"),
            F.max(F.when(is_await, F.col("completed_at_epoch_ms"))).alias("result_ms"),
        )
        .filter("started")
    )
    children_log = ChangeLog(
        workspace, "fan_in_children", _LINK_KEYS, child_states_df.schema
    )

    def aggregate_metric(metric: str, agg_func: Callable[[Column], Column]) -> Column:
        return agg_func(F.when(F.col("fact") == metric, F.col("value")))

    flags_df = children_log.follow().withColumns(
        {c: F.when(F.col(c), 1).cast("long") for c in _COUNTER_COLUMNS}
    )
    totals_df = (
        flags_df.unpivot(_LINK_KEYS, [*_COUNTER_COLUMNS, "result_ms"], "fact", "value")
        .dropna()
        .dropDuplicates()
        .groupBy("workflow_id")
        .agg(
            *(aggregate_metric(c, F.count).alias(c) for c in _COUNTER_COLUMNS),
            aggregate_metric("result_ms", F.max).alias("last"),
        )
        .selectExpr(
            "workflow_id",
            *_COUNTER_COLUMNS,
            "gathered = started AS complete",
            "last AS last_result_ms",
        )
    )
    progress_log = ChangeLog(workspace, "fan_in", ["workflow_id"], totals_df.schema)
    return StreamJob(
        workspace.spark,
        [children_log.sink(child_states_df), progress_log.sink(totals_df)],
        progress_log.read,
    )
