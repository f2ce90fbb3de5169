"""Work queue reports: claim order, eligible executors, and compliance with concurrency and rate limits.

Workflows may be heavily skewed toward one queue, so nothing here sorts a queue in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.status import ENQUEUED, PENDING, has_status, is_terminal
from wakeline.functions.text import is_true
from wakeline.functions.times import HOUR_MS, ceil_div, epoch_ms
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.quantiles import exact_percentiles
from wakeline.plans.running import with_row_number, with_running_aggregates
from wakeline.plans.scratch import materialize

_MAX_PUSHDOWN_LIMIT = 256


def _join_queue_settings(workflows: DataFrame, queues: DataFrame) -> DataFrame:
    """Inner join workflows to their queue's settings."""
    return salted_lookup_join(workflows, queues, "queue_name", "workflow_id", "inner")


def _lane_key() -> Column:
    return F.when(F.col("partitioning_enabled"), F.col("queue_partition_key")).alias(
        "lane_key"
    )


def _priority() -> Column:
    return F.coalesce("priority", F.lit(0))


def _interval_deltas(start: Column, end: Column) -> Column:
    """Explode an interval into +1 and -1 rows (``at``, ``change``) for a running count of open intervals."""
    start_delta = F.struct(start.alias("at"), F.lit(1).alias("change"))
    end_delta = F.struct(end.alias("at"), F.lit(-1).alias("change"))
    return F.inline(F.array(start_delta, end_delta))


def compute_claim_order(workflows: DataFrame, queues: DataFrame) -> DataFrame:
    """Rank the next workflows to be claimed from each queue partition (lane), up to the queue's concurrency limit.

    Workflows are ordered by ascending priority number if the queue has priorities enabled, then oldest first.
    """
    enqueued_df = _join_queue_settings(
        workflows.filter(has_status(ENQUEUED)), queues
    ).select(
        "workflow_id",
        "queue_name",
        _lane_key(),
        F.when(F.col("priority_enabled"), _priority())
        .otherwise(0)
        .alias("effective_priority"),
        "created_at",
        "concurrency",
    )
    partition_keys = ["queue_name", "lane_key"]
    sort_keys = ["effective_priority", "created_at", "workflow_id"]
    can_push_down_limit = is_true(F.col("concurrency") <= _MAX_PUSHDOWN_LIMIT)
    # A constant limit lets Spark prune each lane to its top rows before the shuffle.
    claim_rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    )
    pushdown_df = enqueued_df.filter(can_push_down_limit).withColumn(
        "claim_rank", claim_rank
    )
    return (
        with_row_number(
            enqueued_df.filter(~can_push_down_limit),
            partition_keys,
            sort_keys,
            "claim_rank",
        )
        .unionByName(pushdown_df.filter(F.col("claim_rank") <= _MAX_PUSHDOWN_LIMIT))
        .filter(F.isnull("concurrency") | (F.col("claim_rank") <= F.col("concurrency")))
        .drop("created_at", "concurrency")
    )


def _queue_version_key(queue: Column | None, version: Column) -> Column:
    """Build a null-safe composite join key from a queue and a version, where null represents "any"."""
    return F.array(F.lit(queue), version).cast("array<string>").alias("offer")


def claimable_work(
    workflows: DataFrame, queues: DataFrame, executors: DataFrame
) -> DataFrame:
    """Report the executors eligible to claim each enqueued workflow, or the reason there are none.

    A workflow without a version matches any executor, and an executor without a queue list listens on
    all registered queues. Both remain wildcards to avoid a cross join of executors and queues. The
    verdict is computed once per queue and version, then joined to the workflows.
    """
    queue = F.col("queue_name")
    version = F.col("app_version")
    executor_versions = executors.withColumn(
        "app_version", F.explode(F.array_distinct(F.array(version, F.lit(None))))
    )
    listener_counts = (
        executor_versions.withColumn(
            "queue_name", F.explode_outer(F.array_distinct("listen_queues"))
        )
        .filter(
            queue.isNotNull()
            | F.isnull("listen_queues")
            | (F.array_size("listen_queues") == 0)
        )
        .groupBy(_queue_version_key(queue, version))
        .agg(
            F.count("*").alias("claimers"), F.min("executor_id").alias("first_claimer")
        )
    )
    enqueued_df = workflows.filter(has_status(ENQUEUED)).select(
        "workflow_id", queue, version
    )
    is_registered = F.isnotnull("registered")
    verdict = (
        F.when(~is_registered, "unknown_queue")
        .when(F.isnull("count"), "no_version_match")
        .when(F.col("claimers") == 0, "no_listener")
        .otherwise("claimable")
    )
    lookup_keys = F.when(
        is_registered,
        F.array(_queue_version_key(queue, version), _queue_version_key(None, version)),
    )
    verdicts = (
        enqueued_df.select(queue, version)
        .distinct()
        .join(
            queues.select(queue, F.lit(True).alias("registered")), "queue_name", "left"
        )
        .withColumn("offer", F.explode_outer(lookup_keys))
        .join(listener_counts, "offer", "left")
        .groupBy(queue, version, "registered")
        .agg(
            F.coalesce(F.sum("claimers"), F.lit(0)).alias("claimers"),
            F.min("first_claimer").alias("first_claimer"),
        )
        .select("*", _queue_version_key(None, version))
        .join(
            executor_versions.groupBy(_queue_version_key(None, version)).count(),
            "offer",
            "left",
        )
        .select(
            _queue_version_key(queue, version),
            "claimers",
            "first_claimer",
            verdict.alias("verdict"),
        )
    )
    return salted_lookup_join(
        enqueued_df.select("*", _queue_version_key(queue, version)),
        verdicts,
        "offer",
        "workflow_id",
    ).drop("offer")


def concurrency_peaks(
    workflows: DataFrame, queues: DataFrame, now: datetime
) -> DataFrame:
    """Compute peak concurrency and time spent over the limit, per queue and per (queue, executor) pair."""
    start = F.col("started_at_epoch_ms")
    end = F.when(is_terminal(), F.unix_millis("updated_at")).when(
        has_status(PENDING), epoch_ms(now)
    )

    def make_scope(name: str, executor: Column, limit_column: str) -> Column:
        return F.struct(
            F.lit(name).alias("cap_scope"),
            executor.alias("executor_id"),
            F.col(limit_column).alias("cap"),
        )

    keys = ["cap_scope", "queue_name", "executor_id", "cap"]
    scopes = F.array(
        make_scope("queue", F.lit(None).cast("string"), "concurrency"),
        make_scope("executor", F.col("executor_id"), "worker_concurrency"),
    )
    deltas = (
        _join_queue_settings(workflows.filter(start < end), queues)
        .select("queue_name", start.alias("start"), end.alias("end"), F.inline(scopes))
        .filter((F.col("cap_scope") == "queue") | F.isnotnull("executor_id"))
        .select(*keys, _interval_deltas(F.col("start"), F.col("end")))
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    # Time over the limit is the sum of the breach end times minus the sum of the breach start times.
    was_over, is_over = (
        level > F.col("cap")
        for level in (F.col("level") - F.col("change"), F.col("level"))
    )
    signed_crossing_ms = (
        F.when(was_over & ~is_over, F.col("at"))
        .when(is_over & ~was_over, -F.col("at"))
        .otherwise(0)
    )
    return (
        with_running_aggregates(deltas, keys, "at", {"level": (F.sum, "change")})
        .groupBy(*keys)
        .agg(
            F.max("level").alias("peak"),
            F.min(F.struct(-F.col("level"), "at"))["at"].alias("peak_at_ms"),
            F.sum(signed_crossing_ms.cast("decimal(20, 0)"))
            .try_cast("long")
            .alias("over_cap_ms"),
        )
        .select(
            "cap_scope",
            "queue_name",
            "executor_id",
            "peak",
            "peak_at_ms",
            "cap",
            "over_cap_ms",
        )
    )


def rate_limit_breaches(workflows: DataFrame, queues: DataFrame) -> DataFrame:
    """Find workflow starts that exceeded the queue's rate limit over the sliding window ending at that start."""
    rate_limited_queues = queues.filter(
        F.isnotnull("rate_limit") & (F.col("rate_period_ms") > 0)
    )
    started_df = _join_queue_settings(
        workflows.filter(F.isnotnull("started_at_epoch_ms")), rate_limited_queues
    )
    expires_at_ms = F.try_add("started_at_epoch_ms", "rate_period_ms")
    deltas = (
        started_df.select(
            "queue_name",
            "rate_limit",
            _interval_deltas(F.col("started_at_epoch_ms"), expires_at_ms),
        )
        .filter(F.isnotnull("at"))
        .groupBy("queue_name", "rate_limit", F.col("at").alias("started_at_epoch_ms"))
        .agg(F.sum("change").alias("change"))
    )
    running_counts = with_running_aggregates(
        deltas,
        ["queue_name"],
        "started_at_epoch_ms",
        {"starts_in_period": (F.sum, "change")},
    )
    breaches = running_counts.filter(F.col("starts_in_period") > F.col("rate_limit"))
    return salted_lookup_join(
        workflows,
        breaches,
        ["queue_name", "started_at_epoch_ms"],
        "workflow_id",
        "inner",
    ).select(
        "workflow_id",
        "queue_name",
        "started_at_epoch_ms",
        "starts_in_period",
        "rate_limit",
    )


def compute_wait_percentiles(workflows: DataFrame) -> DataFrame:
    """Compute exact statistics for the wait time from creation to start, per queue and priority."""
    keys = ["queue_name", "priority"]
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    wait_ms = F.try_subtract("started_at_epoch_ms", F.unix_millis("created_at"))
    wait_times = workflows.filter(F.isnotnull("queue_name") & (wait_ms >= 0)).select(
        "queue_name", _priority().alias("priority"), wait_ms.alias("wait_ms")
    )
    return (
        wait_times.groupBy(*keys)
        .agg(
            F.count("*").alias("waits"),
            F.avg("wait_ms").alias("mean_ms"),
            F.max("wait_ms").alias("max_ms"),
        )
        .join(exact_percentiles(wait_times, keys, "wait_ms", percentiles), keys)
        .select(*keys, "waits", "mean_ms", *percentiles, "max_ms")
    )


def compute_hourly_backlog(
    workflows: DataFrame, queues: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each queue's backlog, oldest wait and arrivals at every hour boundary in ``(start, end]``.

    Workflows are pre-aggregated by enqueue and dequeue hour. When the backlog is non-empty, the oldest
    waiting workflow is the one with the earliest enqueue time among those not yet dequeued.
    """
    first_hour = epoch_ms(start) // HOUR_MS + 1
    last_hour = epoch_ms(end) // HOUR_MS
    if first_hour > last_hour:
        raise ValueError("the period holds no full hour")
    enqueued_ms = F.unix_millis("created_at")
    dequeued_ms = F.coalesce(
        "started_at_epoch_ms",
        F.when(~has_status(ENQUEUED), F.unix_millis("updated_at")),
    )
    wait_intervals = (
        workflows.filter(enqueued_ms <= last_hour * HOUR_MS)
        .groupBy(
            "queue_name",
            F.greatest(ceil_div(enqueued_ms, HOUR_MS), F.lit(first_hour - 1)).alias(
                "enters"
            ),
            F.least(ceil_div(dequeued_ms, HOUR_MS), F.lit(last_hour + 1)).alias(
                "leaves"
            ),
        )
        .agg(F.count("*").alias("arrivals"), F.min(enqueued_ms).alias("entered"))
    )
    waiting_count = F.when(F.col("enters") < F.col("leaves"), F.col("arrivals"))
    queue_events = wait_intervals.unpivot(
        ["queue_name", "arrivals", "entered", waiting_count.alias("waits")],
        ["enters", "leaves"],
        "move",
        "hour",
    )
    hour_spine = queues.select(
        "queue_name",
        F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour))).alias("hour"),
    )
    is_enqueue = F.col("move") == "enters"

    queue_window = Window.partitionBy("queue_name")
    backlog = F.coalesce(F.sum("change").over(queue_window.orderBy("hour")), F.lit(0))
    oldest_enqueued_ms = F.min("entered").over(
        queue_window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hour_spine.unionByName(queue_events, allowMissingColumns=True)
        .groupBy("queue_name", "hour")
        .agg(
            F.sum(F.when(is_enqueue, F.col("waits")).otherwise(-F.col("waits"))).alias(
                "change"
            ),
            F.sum(F.when(is_enqueue, F.col("arrivals"))).alias("arrivals"),
            F.min(F.when(~is_enqueue, F.col("entered"))).alias("entered"),
            F.bool_or(F.isnull("move")).alias("wanted"),
        )
        .withColumns({"waiting": backlog, "entered": oldest_enqueued_ms})
        .filter("wanted")
        .select(
            "queue_name",
            F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_mark"),
            "waiting",
            F.when(
                F.col("waiting") > 0, F.col("hour") * HOUR_MS - F.col("entered")
            ).alias("oldest_wait_ms"),
            F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        )
    )


def _rank_priorities(workflows: DataFrame) -> DataFrame:
    """Return each queue's distinct priorities with a zero-based ``rank`` and the ``bits`` needed to store its ranks."""
    priorities = workflows.select("queue_name", "priority").distinct()
    ranks = with_running_aggregates(
        priorities,
        ["queue_name"],
        "priority",
        {"rank": (F.sum, F.lit(1))},
        inclusive=False,
    )
    bit_widths = priorities.groupBy("queue_name").agg(
        F.length(F.bin(F.count("*") - 1)).alias("bits")
    )
    return materialize(ranks.fillna({"rank": 0}).join(bit_widths, "queue_name"))


def priority_inversions(workflows: DataFrame, queues: DataFrame) -> DataFrame:
    """Find workflows that started while higher-priority ones waited in the same lane, and count those overtaken.

    To avoid pairwise comparisons, priorities are mapped to ranks. As in a Fenwick tree, the ranks below
    a given rank split into one range per set bit. A running count of the waiting workflows in each range
    is then queried at each start time.
    """
    started_df = _join_queue_settings(
        workflows.filter(F.isnotnull("started_at_epoch_ms")),
        queues.filter("priority_enabled"),
    ).select(
        "workflow_id",
        "queue_name",
        F.struct("queue_name", _lane_key()).alias("lane"),
        _priority().alias("priority"),
        (F.unix_millis("created_at") + 1).alias("waits_from"),
        F.col("started_at_epoch_ms").alias("start"),
    )
    started_df = salted_lookup_join(
        started_df,
        _rank_priorities(started_df),
        ["queue_name", "priority"],
        "workflow_id",
    )

    # At each bit, ranks with a 0 update the count, and ranks with a 1 and the same higher bits query it.
    is_query = F.getbit("rank", "bit") == 1
    rank_ranges = started_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1))
    ).withColumn(
        "range", F.call_function("shiftright", F.col("rank"), F.col("bit") + 1)
    )
    keys = ["lane", "bit", "range"]
    range_queries = rank_ranges.filter(is_query).withColumnRenamed("start", "at")
    deltas = (
        rank_ranges.filter(~is_query & (F.col("waits_from") < F.col("start")))
        .select(*keys, _interval_deltas(F.col("waits_from"), F.col("start")))
        .unionByName(range_queries.select(*keys, "at", F.lit(0).alias("change")))
        .groupBy(*keys, "at")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("asked"),
        )
    )
    running_counts = with_running_aggregates(
        deltas, keys, "at", {"waiting": (F.sum, "change")}
    )
    waiting_counts = running_counts.filter(F.col("asked") & (F.col("waiting") > 0))
    return (
        salted_lookup_join(
            range_queries, waiting_counts, [*keys, "at"], "workflow_id", "inner"
        )
        .groupBy("workflow_id", "queue_name", "priority")
        .agg(F.sum("waiting").alias("overtaken"))
    )
