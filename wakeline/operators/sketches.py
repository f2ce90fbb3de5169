"""Approximate aggregates over the full history using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.steps import duration_ms, has_valid_timestamps
from wakeline.functions.times import utc_date

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_step_latency(steps: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the exact count and maximum duration per step name, plus quantiles accurate to ``rank_error``."""
    approx_quantiles = F.percentile_approx(
        duration_ms(), list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        steps.filter(has_valid_timestamps())
        .groupBy("function_name")
        .agg(
            F.count("*").alias("steps"),
            F.max(duration_ms()).alias("max_ms"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def build_daily_activity_sketches(
    steps: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return each UTC day's step count and a HyperLogLog ``sketch`` of the workflows that completed a step.

    The default precision uses about 8 kB per day and has a standard error of 0.8 percent.
    """
    return (
        steps.filter(F.isnotnull("completed_at_epoch_ms"))
        .groupBy(utc_date("completed_at_epoch_ms").alias("activity_date"))
        .agg(
            F.count("*").alias("steps"),
            F.hll_sketch_agg(F.xxhash64("workflow_id"), precision_bits).alias("sketch"),
        )
    )


def estimate_active_workflows(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active workflows using only :func:`build_daily_activity_sketches` output."""
    weekly_counts = (
        daily_sketches.select(
            F.explode(F.sequence(F.lit(0), F.lit(6))).alias("later"),
            "activity_date",
            "sketch",
        )
        .groupBy(F.date_add("activity_date", "later").alias("activity_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_week"))
    )
    return daily_sketches.join(weekly_counts, "activity_date").select(
        "activity_date",
        "steps",
        F.hll_sketch_estimate("sketch").alias("active_day"),
        "active_week",
    )


def find_most_polled_workflows(calls: DataFrame, inverse_support: int) -> DataFrame:
    """Return the workflows that account for at least ``1 / inverse_support`` of the calls with a workflow ID.

    A fixed-size frequent-items sketch finds the candidates and a second scan counts only those,
    which avoids shuffling the long tail of IDs.
    """
    workflow_ids = calls.select("workflow_id").dropna()
    candidates = workflow_ids.freqItems(
        ["workflow_id"], support=1 / (2 * inverse_support)
    ).first()[0]
    total_calls = workflow_ids.count()
    return (
        workflow_ids.filter(F.col("workflow_id").isin(candidates))
        .groupBy("workflow_id")
        .agg(F.count("*").alias("estimated_calls"))
        .filter(F.col("estimated_calls") * inverse_support >= total_calls)
        .withColumn("total_calls", F.lit(total_calls).cast("long"))
    )
