"""Forecasting hourly arrivals per queue from daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.times import HOUR_MS, epoch_ms, floor_div

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168


def _count_hourly_arrivals(
    workflows: DataFrame, queues: DataFrame, first_hour: int, num_hours: int
) -> DataFrame:
    """Count ``arrivals`` per registered queue and epoch ``hour`` in a period, filling empty hours with 0."""
    start, end = (
        F.timestamp_millis(F.lit(hour * HOUR_MS))
        for hour in (first_hour, first_hour + num_hours)
    )
    counts = (
        workflows.filter((F.col("created_at") >= start) & (F.col("created_at") < end))
        .groupBy(
            "queue_name", floor_div(F.unix_millis("created_at"), HOUR_MS).alias("hour")
        )
        .agg(F.count("*").alias("arrivals"))
    )
    hour_range = F.sequence(
        F.lit(first_hour), F.lit(first_hour + num_hours - 1).cast("long")
    )
    time_spine = queues.select("queue_name", F.explode(hour_range).alias("hour"))
    return time_spine.join(counts, ["queue_name", "hour"], "left").fillna(
        {"arrivals": 0}
    )


def _with_seasonal_factor(
    history: DataFrame, factor_col: str, season: Column, num_seasons: int
) -> DataFrame:
    """Add a seasonal factor: the ratio of the season's mean arrivals to the queue's overall mean.

    The factor is shrunk towards 1 by the fraction of between-season variance attributable to noise
    (the James-Stein estimator), so a single spike does not carry over into next week's forecast.
    """
    queue_window = Window.partitionBy("queue_name")
    history = history.withColumn(
        factor_col, F.avg("arrivals").over(Window.partitionBy("queue_name", season))
    )
    between_variance = F.sum((F.col(factor_col) - F.col("mean")) ** 2).over(
        queue_window
    ) / (num_seasons - 1)
    within_variance = F.sum((F.col("arrivals") - F.col(factor_col)) ** 2).over(
        queue_window
    ) / (F.count("*").over(queue_window) - num_seasons)
    seasonal_weight = F.greatest(
        1 - F.try_divide(within_variance, between_variance), F.lit(0.0)
    )
    return history.withColumn(
        factor_col,
        F.coalesce(
            1 + seasonal_weight * (F.try_divide(factor_col, "mean") - 1), F.lit(1.0)
        ),
    )


def forecast_arrivals(
    workflows: DataFrame, queues: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Return each queue's hourly ``expected_arrivals`` for the week from ``start``, and its ``mean`` rate.

    Only the training weeks before ``start`` are read. After one aggregation by queue and hour, the
    remaining work runs on a few hundred rows per queue.
    """
    first_hour = epoch_ms(start) // HOUR_MS
    history = _count_hourly_arrivals(
        workflows,
        queues,
        first_hour - training_weeks * _HOURS_PER_WEEK,
        training_weeks * _HOURS_PER_WEEK,
    )
    history = history.withColumn(
        "mean", F.avg("arrivals").over(Window.partitionBy("queue_name"))
    )
    history = _with_seasonal_factor(
        history, "daily", F.pmod("hour", F.lit(_HOURS_PER_DAY)), _HOURS_PER_DAY
    )
    history = _with_seasonal_factor(
        history,
        "weekly",
        floor_div(F.pmod("hour", F.lit(_HOURS_PER_WEEK)), _HOURS_PER_DAY),
        _HOURS_PER_WEEK // _HOURS_PER_DAY,
    )
    return history.filter(F.col("hour") >= first_hour - _HOURS_PER_WEEK).select(
        "queue_name",
        F.timestamp_millis((F.col("hour") + _HOURS_PER_WEEK) * HOUR_MS).alias(
            "hour_start"
        ),
        (F.col("mean") * F.col("daily") * F.col("weekly")).alias("expected_arrivals"),
        "mean",
    )


def evaluate_forecast(
    forecast: DataFrame, workflows: DataFrame, queues: DataFrame, start: datetime
) -> DataFrame:
    """Compute the mean squared error per queue for the forecast and for a constant mean-rate baseline."""
    actual = _count_hourly_arrivals(
        workflows, queues, epoch_ms(start) // HOUR_MS, _HOURS_PER_WEEK
    )
    actual = actual.withColumn(
        "hour_start", F.timestamp_millis(F.col("hour") * HOUR_MS)
    )
    return (
        forecast.join(actual, ["queue_name", "hour_start"])
        .groupBy("queue_name")
        .agg(
            F.avg((F.col("expected_arrivals") - F.col("arrivals")) ** 2).alias(
                "squared_error"
            ),
            F.avg((F.col("mean") - F.col("arrivals")) ** 2).alias("flat_squared_error"),
        )
    )
