"""Work queues."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import queues
from wakeline.queries.period import HISTORY_START, SNAPSHOT
from wakeline.sources.history import History


def queue_claim_order(spark: SparkSession, source: str) -> DataFrame:
    """List the waiting workflows that are next to be claimed from each queue."""
    history = History(spark, source)
    return queues.compute_claim_order(history.workflows, history.queues)


def claimable_work(spark: SparkSession, source: str) -> DataFrame:
    """Report which executors can claim each waiting workflow, or why none can."""
    history = History(spark, source)
    return queues.claimable_work(history.workflows, history.queues, history.executors)


def concurrency_peaks(
    spark: SparkSession, source: str, now: datetime = SNAPSHOT
) -> DataFrame:
    """Compare peak concurrency per queue and per executor with the configured limits."""
    history = History(spark, source)
    return queues.concurrency_peaks(history.workflows, history.queues, now)


def rate_limit_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Find workflow starts that exceeded their queue's rate limit within a sliding window."""
    history = History(spark, source)
    return queues.rate_limit_breaches(history.workflows, history.queues)


def queue_wait_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute percentiles of the time workflows wait before starting, per queue and priority."""
    return queues.compute_wait_percentiles(History(spark, source).workflows)


def queue_backlog_hourly(
    spark: SparkSession,
    source: str,
    start: datetime = HISTORY_START,
    end: datetime = SNAPSHOT,
) -> DataFrame:
    """Report each queue's backlog and oldest waiting workflow at the start of every hour."""
    history = History(spark, source)
    return queues.compute_hourly_backlog(history.workflows, history.queues, start, end)


def priority_inversions(spark: SparkSession, source: str) -> DataFrame:
    """Find workflows that started while higher-priority ones were still waiting in the same queue."""
    history = History(spark, source)
    return queues.priority_inversions(history.workflows, history.queues)
