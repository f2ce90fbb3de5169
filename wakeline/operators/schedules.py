"""Expand cron schedules into ticks and match the ticks to workflow runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import cron
from wakeline.functions.text import workflow_key
from wakeline.functions.times import ceil_div, floor_div, timestamp_lit
from wakeline.operators.definitions import get_latest_definitions
from wakeline.plans.joins import salted_lookup_join, get_shuffle_partitions
from wakeline.plans.running import carry_forward
from wakeline.plans.scratch import materialize

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def get_installed_schedules(registry: DataFrame) -> DataFrame:
    """Return the latest schedule per workflow name. Workflows of different classes collide if they share a name."""
    scheduled = registry.filter(F.isnotnull("cron")).select(
        F.col("workflow_name").alias("schedule_name"),
        "definition_id",
        "class_name",
        "cron",
        F.col("schedule_queue").alias("queue_name"),
        "workflow_key",
        "registered_at",
    )
    return get_latest_definitions(scheduled, "schedule_name", "contenders").withColumn(
        "cron_valid", cron.is_valid("cron")
    )


def _count_ticks_before(epoch_second: Column) -> Column:
    """Count the ticks in the row's ``hour`` that occur before ``epoch_second``."""
    offset = epoch_second - F.col("hour")
    minute = floor_div(offset, 60)
    prior_minute_ticks = F.array_size(
        F.filter("minutes", lambda value: value < minute)
    ) * F.array_size("seconds")
    current_minute_ticks = F.array_size(
        F.filter("seconds", lambda value: value < F.pmod(offset, F.lit(60)))
    )
    return (
        F.when(offset <= 0, 0)
        .when(
            offset >= _SECONDS_PER_HOUR,
            F.array_size("minutes") * F.array_size("seconds"),
        )
        .otherwise(
            prior_minute_ticks
            + F.when(
                F.array_contains("minutes", minute), current_minute_ticks
            ).otherwise(0)
        )
    )


def _tick_at(index: Column) -> Column:
    """Return the epoch second of the tick at the zero-based ``index`` within the row's ``hour``."""
    ticks_per_minute = F.array_size("seconds")
    minute = F.get("minutes", F.floor(index / ticks_per_minute).cast("int"))
    return F.col("hour") + minute * 60 + F.get("seconds", index % ticks_per_minute)


def expand_tick_hours(
    schedules: DataFrame, start: datetime, end: datetime, since_registration: bool
) -> DataFrame:
    """Return one row per valid schedule and UTC ``hour`` (epoch seconds) that has ``ticks`` in ``[start, end)``.

    Non-matching days are filtered out before hours are exploded. Each hour's ticks are counted without
    enumerating them, using the index range ``[first, stop)``.
    """
    effective_start = (
        F.greatest(timestamp_lit(start), "registered_at")
        if since_registration
        else timestamp_lit(start)
    )
    start_second, end_second = (
        ceil_div(F.unix_micros(bound), 1_000_000)
        for bound in (effective_start, timestamp_lit(end))
    )
    schedule_days = (
        schedules.filter("cron_valid")
        .select(
            "workflow_key",
            "queue_name",
            start_second.alias("since"),
            cron.field_values("cron").alias("values"),
        )
        .filter(F.col("since") < end_second)
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    floor_div("since", _SECONDS_PER_DAY),
                    floor_div(end_second - 1, _SECONDS_PER_DAY),
                )
            ),
        )
        .withColumns(
            {
                name: F.col("values")[index]
                for index, name in enumerate(cron.FIELD_RANGES)
            }
        )
    )
    date = F.date_from_unix_date(F.col("day").cast("int"))
    iso_weekday = F.weekday(date) + 1
    day_matches = (
        F.array_contains("days", F.dayofmonth(date))
        & F.array_contains("months", F.month(date))
        & F.arrays_overlap("weekdays", F.array(iso_weekday, iso_weekday % 7))
    )
    return (
        schedule_days.filter(day_matches)
        .withColumn("hour", F.explode("hours"))
        .withColumn(
            "hour", F.col("day") * _SECONDS_PER_DAY + F.col("hour") * _SECONDS_PER_HOUR
        )
        .withColumns(
            {
                "first": _count_ticks_before(F.col("since")),
                "stop": _count_ticks_before(end_second),
            }
        )
        .select(
            "workflow_key", "queue_name", "hour", "minutes", "seconds", "first", "stop"
        )
        .withColumn("ticks", (F.col("stop") - F.col("first")).cast("long"))
        .filter(F.col("ticks") > 0)
    )


def _explode_ticks(tick_hours: DataFrame) -> DataFrame:
    """Explode to one row per tick, repartitioning first because each hour can produce up to 3,600 rows."""
    return (
        tick_hours.repartition(
            get_shuffle_partitions(tick_hours), "workflow_key", "hour"
        )
        .withColumn("index", F.explode(F.sequence("first", F.col("stop") - 1)))
        .withColumn("tick", F.timestamp_seconds(_tick_at(F.col("index"))))
    )


def expand_ticks(
    schedules: DataFrame,
    start: datetime,
    end: datetime,
    since_registration: bool = False,
) -> DataFrame:
    """Return every tick of the valid schedules in ``[start, end)``, numbered from 1 within each schedule."""
    tick_hours = expand_tick_hours(schedules, start, end, since_registration)
    prior_tick_count = F.sum("ticks").over(
        Window.partitionBy("workflow_key").orderBy("hour")
    ) - F.col("ticks")
    tick_number = F.col("earlier") + F.col("index") - F.col("first") + 1
    return _explode_ticks(tick_hours.withColumn("earlier", prior_tick_count)).select(
        "workflow_key", "tick", tick_number.alias("tick_number"), "queue_name"
    )


def match_ticks(
    schedules: DataFrame,
    workflows: DataFrame,
    start: datetime,
    end: datetime,
    tolerance: timedelta,
) -> DataFrame:
    """Match each tick since its schedule was registered to the runs created between it and the next tick.

    A tick is ``missed`` if it has no run and ``late`` if its first run lags by more than ``tolerance``.
    An as-of join assigns each run to the latest hour whose first tick is at or before the run. The tick
    index within that hour is then computed arithmetically.
    """
    tick_hours = materialize(
        expand_tick_hours(schedules, start, end, since_registration=True)
    )
    runs_in_period = workflows.filter(
        (F.col("created_at") >= timestamp_lit(start))
        & (F.col("created_at") < timestamp_lit(end))
    )
    scheduled_runs = salted_lookup_join(
        runs_in_period.select(
            workflow_key().alias("workflow_key"), "created_at", "workflow_id"
        ),
        tick_hours.select("workflow_key").distinct(),
        "workflow_key",
        "workflow_id",
        "left_semi",
    )
    runs_per_second = scheduled_runs.groupBy(
        "workflow_key", F.unix_seconds("created_at").alias("second")
    ).agg(
        F.count("*").alias("runs"),
        F.min(F.struct("created_at", "workflow_id")).alias("run"),
    )
    first_ticks = tick_hours.select(
        "workflow_key",
        _tick_at(F.col("first")).alias("second"),
        F.struct("hour", "minutes", "seconds").alias("opened"),
    )
    runs_per_tick = (
        carry_forward(
            runs_per_second, first_ticks, ["workflow_key"], "second", "opened"
        )
        .filter(F.isnotnull("opened"))
        .select("*", "opened.*")
        .groupBy(
            "workflow_key",
            "hour",
            (_count_ticks_before(F.col("second") + 1) - 1).alias("index"),
        )
        .agg(F.sum("runs").alias("runs"), F.min("run").alias("run"))
    )
    lag_ms = F.unix_millis("run.created_at") - F.unix_millis("tick")
    is_late = lag_ms > tolerance // timedelta(milliseconds=1)
    verdict = (
        F.when(lag_ms.isNull(), "missed").when(is_late, "late").otherwise("on_time")
    )
    return (
        _explode_ticks(tick_hours)
        .join(runs_per_tick, ["workflow_key", "hour", "index"], "left")
        .select(
            "workflow_key",
            "tick",
            F.coalesce("runs", F.lit(0)).alias("runs"),
            "run.workflow_id",
            lag_ms.alias("lag_ms"),
            verdict.alias("verdict"),
        )
    )
