"""Sketches, predictions and scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import anomalies, faults, load, outcomes
from wakeline.operators import sketches
from wakeline.queries.period import LAST_WEEK_START
from wakeline.sources.history import History, Workspace


def approx_step_latency(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail latency for each step name."""
    return sketches.estimate_step_latency(History(spark, source).steps)


def approx_active_workflows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert daily activity sketches and estimate daily and weekly active workflows from the sketches alone."""
    workspace = Workspace(spark, source, target)
    sketch_table = workspace.table("daily_activity", ["activity_date"])
    sketch_table.upsert(sketches.build_daily_activity_sketches(workspace.source.steps))
    return sketches.estimate_active_workflows(sketch_table.read())


def approx_most_polled(
    spark: SparkSession, source: str, one_in: int = 200
) -> DataFrame:
    """Find the workflows that are polled far more often than the rest (heavy hitters)."""
    return sketches.find_most_polled_workflows(History(spark, source).calls, one_in)


def predict_failure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Predict the failure probability of each workflow created since ``cutoff``, training on earlier runs."""
    return outcomes.predict_failure(Workspace(spark, source, target), cutoff)


def predict_run_time(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Predict the run time of each workflow created since ``cutoff``, training on earlier runs."""
    return outcomes.predict_run_time(Workspace(spark, source, target), cutoff)


def forecast_queue_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = LAST_WEEK_START,
    training_weeks: int = 3,
) -> DataFrame:
    """Forecast a week of hourly arrivals per queue for sizing worker pools, and store each queue's forecast error."""
    workspace = Workspace(spark, source, target)
    workflows = workspace.source.workflows
    queues = workspace.source.queues
    forecast = workspace.table("queue_forecast").replace(
        load.forecast_arrivals(workflows, queues, start, training_weeks)
    )
    workspace.table("queue_forecast_errors").replace(
        load.evaluate_forecast(forecast, workflows, queues, start)
    )
    return forecast.drop("mean")


def cluster_error_messages(spark: SparkSession, source: str) -> DataFrame:
    """Cluster step errors and logged stack traces by underlying fault."""
    history = History(spark, source)
    return faults.cluster_error_messages(history.steps, history.logs)


def detect_unusual_runs(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each run from its step order, durations and result sizes."""
    history = History(spark, source)
    return anomalies.score_run_anomalies(history.workflows, history.steps)
