"""Anomaly scoring of runs against a baseline for their workflow kind (class and name)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.steps import duration_ms, has_valid_timestamps
from wakeline.functions.text import byte_length
from wakeline.operators.replay import with_transition
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize

# In log space, so a step with a constant duration can still vary by about 25% without being flagged.
_MIN_STDDEV = 0.25
_METRICS = ("duration", "size")


def _surprisal(metric: str) -> Column:
    """Return half the squared z-score: the negative log-likelihood relative to the mean, in nats."""
    stddev = F.greatest(f"{metric}_spread", F.lit(_MIN_STDDEV))
    return ((F.col(metric) - F.col(f"{metric}_mean")) / stddev) ** 2 / 2


def _compute_baselines(observations: DataFrame) -> DataFrame:
    """Per kind and transition, compute its ``count``, total ``departures`` from the previous step, and step statistics."""
    step_stats = observations.groupBy("kind", "function_name").agg(
        *(F.avg(metric).alias(f"{metric}_mean") for metric in _METRICS),
        *(F.stddev_pop(metric).alias(f"{metric}_spread") for metric in _METRICS),
    )
    transition_counts = (
        observations.groupBy("kind", "move")
        .count()
        .select("*", "move.function_name", F.struct("move.previous").alias("origin"))
    )
    origin_totals = transition_counts.groupBy("kind", "origin").agg(
        F.sum("count").alias("departures")
    )
    transition_stats = salted_lookup_join(
        transition_counts, origin_totals, ["kind", "origin"], "function_name", "inner"
    )
    return materialize(
        transition_stats.join(step_stats, ["kind", "function_name"]).drop(
            "function_name", "origin"
        )
    )


def score_run_anomalies(
    workflows: DataFrame, steps: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return one row per workflow with steps, scored against the runs with the same class and name.

    Each step gets three comparable surprisal (negative log-likelihood) scores: for the transition from
    the previous step, its duration, and its output size. Duration and size are assumed log-normal. A run
    takes the maximum of each component over its steps. ``score`` is the sum of the three; ``main_reason``
    and ``function_id`` identify the largest.
    """
    workflow_kinds = workflows.select(
        "workflow_id", F.struct("class_name", "workflow_name").alias("kind")
    )
    step_metrics = steps.select(
        "workflow_id",
        "function_id",
        "function_name",
        F.when(has_valid_timestamps(), F.log1p(duration_ms())).alias("duration"),
        F.when(F.isnotnull("output"), F.log1p(byte_length("output"))).alias("size"),
    )
    observations = materialize(
        salted_lookup_join(
            with_transition(step_metrics),
            workflow_kinds,
            "workflow_id",
            "function_id",
            "inner",
        )
    )
    surprisals = {
        "order": F.log(F.col("departures") / F.col("count")),
        **{name: _surprisal(name) for name in _METRICS},
    }
    score_structs = [
        F.struct(
            F.round(F.coalesce(value, F.lit(0.0)), 4).alias("score"),
            F.lit(name).alias("reason"),
            "function_id",
        )
        for name, value in surprisals.items()
    ]
    max_scores = (
        salted_lookup_join(
            observations,
            _compute_baselines(observations),
            ["kind", "move"],
            ["workflow_id", "function_id"],
            "inner",
        )
        .groupBy("workflow_id", "kind")
        .agg(
            *(
                F.max(score_struct).alias(name)
                for name, score_struct in zip(surprisals, score_structs)
            )
        )
    )
    score = F.round(sum(F.col(name)["score"] for name in surprisals), 4)
    return max_scores.select(
        "workflow_id",
        "kind.*",
        *(F.col(name)["score"].alias(f"{name}_score") for name in surprisals),
        score.alias("score"),
        F.greatest(*surprisals)["reason"].alias("main_reason"),
        F.greatest(*surprisals)["function_id"].alias("function_id"),
        (score >= threshold).alias("unusual"),
    )
