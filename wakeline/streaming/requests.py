"""Streaming jobs over dispatch requests: workflow creation, idempotent step execution and start latency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import PENDING, has_status
from wakeline.functions.text import is_blank
from wakeline.functions.times import HOUR_MS, floor_div
from wakeline.jobs.ledger import Step, record_step
from wakeline.operators import dispatch
from wakeline.operators.definitions import build_registry
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import MICROSECOND_BLOCK_BITS, as_of_join
from wakeline.plans.scratch import materialize, materialize_with_counts
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS, VERSIONS, WORKFLOWS
from wakeline.streaming.change_log import ChangeLog
from wakeline.streaming.job import StreamJob, build_foreach_batch_writer
from wakeline.streaming.memory import Batch, remembering

_RECEIPT_SCHEMA = "request_id BIGINT, workflow_id STRING, creates BOOLEAN"
_STEP_RESULT_SCHEMA = (
    "workflow_id STRING, replayed BOOLEAN, output STRING, error STRING"
)
_LATENCY_SCHEMA = (
    "request_id BIGINT, workflow_id STRING, started_at TIMESTAMP, latency_ms BIGINT"
)


def build_dispatch_job(workspace: Workspace, requests_df: DataFrame) -> StreamJob:
    """Build a job that creates each requested workflow once, from the first accepted request to arrive.

    The result has one row per created workflow, with that request and the number of accepted requests.
    """
    status_table = workspace.copy_of(WORKFLOWS)
    registered_df = materialize(
        build_registry(workspace.source.definitions).select("workflow_key")
    )
    validated_df = dispatch.with_default_ids(
        dispatch.with_rejections(requests_df, registered_df)
    )
    rejections_log = ChangeLog(
        workspace,
        "quarantine/streamed_requests",
        ["request_id"],
        dispatch.rejected(validated_df).schema,
    )
    receipts_log = ChangeLog(workspace, "accepted_requests", schema=_RECEIPT_SCHEMA)
    is_accepted = F.isnull("rejection")

    def dispatch_batch(batch: Batch) -> None:
        accepted_df = batch.rows.filter(is_accepted)
        new_ids_df = batch.first_asked.filter(F.isnull("record"))
        new_df = dispatch.first_requests(accepted_df).join(
            new_ids_df, "workflow_id", "left_semi"
        )
        new_df, counts = materialize_with_counts(
            dispatch.resolve_latest(new_df, workspace.latest(VERSIONS))
        )
        if counts["rows"]:
            status_table.append(
                dispatch.status_rows(new_df.withColumn("run_id", F.col("workflow_id"))),
                batch.label,
            )
        creators_df = new_df.select("request_id", F.lit(True).alias("creates"))
        receipts_log.write(
            accepted_df.join(creators_df, "request_id", "left").fillna(
                {"creates": False}
            ),
            batch.number,
        )
        rejections_log.write(dispatch.rejected(batch.rows), batch.number)

    def read_created_workflows() -> DataFrame:
        creating_request_id = F.max(
            F.when(F.col("creates"), F.col("request_id"))
        ).alias("request_id")
        accepted_count = F.countDistinct("request_id").alias("accepted_requests")
        counts_df = (
            receipts_log.changes()
            .groupBy("workflow_id")
            .agg(accepted_count, creating_request_id)
            .filter(F.isnotnull("request_id"))
        )
        return counts_df.join(
            status_table.read().select(
                "workflow_id", "status", "queue_name", "app_version"
            ),
            "workflow_id",
        )

    lookup_key = F.when(is_accepted, F.col("workflow_id"))
    stage = remembering(
        workspace,
        "dispatch",
        validated_df,
        lookup_key,
        status_table,
        F.lit(True),
        dispatch_batch,
    )
    return StreamJob(workspace.spark, [stage], read_created_workflows)


def build_run_once_job(
    workspace: Workspace,
    requests_df: DataFrame,
    step: Step,
    now: datetime | None = None,
) -> StreamJob:
    """Build a job that runs a step once per requested workflow id, unless it is already in the ledger.

    The result has one row per id, with the step's result and whether it was ``replayed``. Results that
    other writers recorded for this step are cached in the job's state, so replays need no ledger scan.
    """
    ledger = workspace.copy_of(STEPS)
    job_name = f"step_{step.function_id}"
    results_log = ChangeLog(
        workspace, f"{job_name}_results", ["workflow_id"], _STEP_RESULT_SCHEMA
    )

    def run_or_replay_step(batch: Batch) -> None:
        is_new = F.isnull("record")
        requested_df, counts = materialize_with_counts(batch.first_asked, new=is_new)
        results_df = requested_df.filter(~is_new).select(
            "workflow_id", F.lit(True).alias("replayed"), "record.*"
        )
        if counts["new"]:
            executed_df = record_step(
                requested_df.filter(is_new).select("workflow_id"),
                ledger,
                step,
                now,
                batch.label,
            )
            results_df = results_df.union(
                executed_df.select("workflow_id", F.lit(False), "output", "error")
            )
        results_log.write(results_df, batch.number)

    ids_df = requests_df.filter(~is_blank("workflow_id")).select("workflow_id")
    step_result = F.when(
        F.col("function_id") == step.function_id, F.struct("output", "error")
    )
    stage = remembering(
        workspace,
        job_name,
        ids_df,
        F.col("workflow_id"),
        ledger,
        step_result,
        run_or_replay_step,
    )
    return StreamJob(workspace.spark, [stage], results_log.read)


def start_latency(
    workspace: Workspace,
    requests_df: DataFrame,
    feed_df: DataFrame,
    tolerance: timedelta,
) -> StreamJob:
    """Build a job that matches each request to its workflow's first change to PENDING within ``tolerance``.

    Requests with no match yet have a null start time and latency.

    Spark's stream-stream join would withhold unmatched requests until the watermark passes, and would pair
    every request of a hot key with every change in one task. Instead both streams are stored as Parquet,
    partitioned by hour. A batch reads only the affected partitions, and recomputes an as-of join for its
    own workflow ids.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    period = floor_div("at", tolerance_us)
    request_times_df = requests_df.filter(~is_blank("workflow_id")).select(
        "workflow_id", "request_id", F.unix_micros("requested_at").alias("at")
    )
    start_times_df = feed_df.filter(has_status(PENDING)).select(
        "workflow_id", F.unix_micros("updated_at").alias("at")
    )
    # A start can match requests in its own period and in the previous one.
    events_df = request_times_df.withColumn("period", period).unionByName(
        start_times_df.withColumn("period", F.explode(F.array(period - 1, period))),
        allowMissingColumns=True,
    )
    events_df = events_df.withColumn(
        "hour", floor_div(F.col("period") * tolerance_us, 1000 * HOUR_MS)
    )
    join_keys = ["workflow_id", "period"]
    events_path = workspace.path("start_arrivals")
    latency_log = ChangeLog(workspace, "start_latency", ["request_id"], _LATENCY_SCHEMA)

    def update_latencies(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        partition_paths = [
            f"{events_path}/hour={hour}"
            for (hour,) in incoming_df.select("hour").distinct().collect()
        ]
        if not partition_paths:
            return
        incoming_df.repartitionByRange("hour", "at", "request_id").write.parquet(
            events_path, "append", "hour"
        )
        stored_df = workspace.spark.read.schema(events_df.drop("hour").schema).parquet(
            *partition_paths
        )
        candidates_df = salted_lookup_join(
            stored_df,
            incoming_df.select(*join_keys).distinct(),
            join_keys,
            ["at", "request_id"],
            "left_semi",
        )
        # Negate the timestamps so the backward as-of join finds the next start.
        candidates_df = materialize(
            candidates_df.distinct().withColumn("back", -F.col("at"))
        )
        started_df = candidates_df.filter(F.isnull("request_id")).withColumn(
            "next", F.col("back")
        )
        requested_df = candidates_df.filter(F.isnotnull("request_id"))
        matched_df = as_of_join(
            requested_df,
            started_df,
            join_keys,
            "back",
            "next",
            "request_id",
            MICROSECOND_BLOCK_BITS,
        )
        started_at = F.timestamp_micros(
            F.when(-F.col("next") - F.col("at") <= tolerance_us, -F.col("next"))
        )
        latency_ms = F.unix_millis(started_at) - floor_div("at", 1000)
        latency_log.write(
            matched_df.withColumns(
                {"started_at": started_at, "latency_ms": latency_ms}
            ),
            batch_id,
        )

    return StreamJob(
        workspace.spark,
        [
            build_foreach_batch_writer(
                events_df, workspace, "start_latency", update_latencies
            )
        ],
        latency_log.read,
    )
