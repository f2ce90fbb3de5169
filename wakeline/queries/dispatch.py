"""Dispatch requests and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.jobs.dispatch import dispatch_requests, enqueue_in_bulk, split_duplicates
from wakeline.operators import dispatch
from wakeline.queries.period import SNAPSHOT
from wakeline.sources.history import History, Workspace


def _dispatch_route(
    workspace: Workspace, requests: str | None, route: str, *fresh_only_cols: str
) -> DataFrame:
    """Dispatch one route, reading the ``requests`` directory if given; ``fresh_only_cols`` are null for non-fresh outcomes."""
    history = History(workspace.spark, requests) if requests else workspace.source
    outcomes = dispatch_requests(workspace, history.requests, route).fillna(
        {"priority": 0}
    )
    masked_cols = (
        F.when(F.col("outcome") == "fresh", F.col(name)).alias(name)
        for name in fresh_only_cols
    )
    return outcomes.select(
        "request_id",
        "outcome",
        "workflow_id",
        "run_id",
        *masked_cols,
        "recorded_output",
    )


def start_workflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create workflows from start requests: check the registry, normalize, and assign versions and idempotent ids."""
    return _dispatch_route(
        Workspace(spark, source, target),
        requests,
        dispatch.START,
        "status",
        "app_version",
    )


def enqueue_workflows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Create ENQUEUED workflows from external requests, which require a queue but no definition."""
    detail_cols = (
        "class_name",
        "workflow_name",
        "queue_name",
        "app_version",
        "priority",
    )
    return _dispatch_route(
        Workspace(spark, source, target), requests, dispatch.ENQUEUE, *detail_cols
    ).drop("recorded_output")


def normalize_requests(spark: SparkSession, source: str) -> DataFrame:
    """Normalize each request's options and split its workflow key into class and name."""
    return dispatch.normalize(
        History(spark, source).requests.drop("input").distinct()
    ).select(
        "request_id",
        "class_name",
        "workflow_name",
        "workflow_id",
        "queue_name",
        "deduplication_id",
        "app_version",
        "queue_partition_key",
        "timeout_ms",
        "priority",
        "delay_ms",
        "deadline",
    )


def deduplicate_requests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the earliest request per queue and deduplication id, and link its duplicates to it."""
    return split_duplicates(Workspace(spark, source, target))


def idempotency_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find workflow ids that were reused for different work."""
    history = History(spark, source)
    return dispatch.idempotency_conflicts(history.requests, history.workflows)


def request_eligibility(
    spark: SparkSession, source: str, now: datetime = SNAPSHOT
) -> DataFrame:
    """Compute each request's earliest start time and expiry time from its delay, timeout and deadline."""
    history = History(spark, source)
    return dispatch.eligibility(history.requests, history.workflows, now)


def bulk_enqueue_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = SNAPSHOT,
) -> DataFrame:
    """Backfill by enqueuing one shipment per open order. Deterministic ids make reruns idempotent."""
    workspace = Workspace(spark, source, target)
    input_fields = {
        "~:order": F.col("o_orderkey"),
        "~:urgency": payload.escape_string("o_orderpriority"),
        "~:placed": payload.with_tag(
            "time/local-date", F.col("o_orderdate").cast("date").cast("string")
        ),
    }
    open_orders = workspace.source.read("orders").filter(F.col("o_orderstatus") == "O")
    shipments = open_orders.select(
        F.concat(F.lit("order-"), F.col("o_orderkey").cast("string")).alias(
            "workflow_id"
        ),
        F.concat(F.lit("tenant-"), F.col("o_custkey").cast("string")).alias(
            "queue_partition_key"
        ),
        F.coalesce(
            F.regexp_substr("o_orderpriority", F.lit("^[0-9]")).cast("int"), F.lit(0)
        ).alias("priority"),
        payload.write_input(payload.write_object(input_fields)).alias("input"),
    )
    enqueue_in_bulk(workspace, shipments, "depot/ship-parcel", "parcels", now)
    return shipments
