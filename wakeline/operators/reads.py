"""Batch evaluation of logged read calls against a lookup store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import byte_length
from wakeline.operators.trees import DEFAULT_MAX_DEPTH
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize
from wakeline.sources.lookup_store import LookupStore

GET_STATUS = "get_status"
LIST_STEPS = "list_steps"
GET_TREE = "get_tree"

_READ_KEYS = ["command", "workflow_id", "max_depth"]
_TOTAL_COLUMNS = ("status_rows", "step_rows", "payload_bytes")


def _compute_point_read_stats(store: LookupStore, workflow_ids: DataFrame) -> DataFrame:
    """Compute the rows and bytes fetched by ``get_status`` and ``list_steps`` per workflow, omitting empty reads."""
    result_bytes = byte_length("output") + byte_length("error")
    status_stats = store.statuses(workflow_ids).select(
        "workflow_id",
        F.lit(GET_STATUS).alias("command"),
        "status",
        F.lit(1).cast("long").alias("status_rows"),
        (byte_length("input") + result_bytes).alias("payload_bytes"),
    )
    step_stats = store.steps(workflow_ids).groupBy("workflow_id")
    step_stats = step_stats.agg(
        F.count("*").alias("step_rows"), F.sum(result_bytes).alias("payload_bytes")
    )
    return status_stats.unionByName(
        step_stats.withColumn("command", F.lit(LIST_STEPS)), allowMissingColumns=True
    )


def compute_call_read_stats(store: LookupStore, calls: DataFrame) -> DataFrame:
    """Return the workflow status and the rows and bytes fetched for each distinct status, step list or tree call.

    A call fetches each row once, even with cycles or shared children. Each tree is traversed once and
    aggregated by level, regardless of how often or at which depths it is requested.
    """
    is_tree = F.col("command") == GET_TREE
    max_depth = F.when(
        is_tree, F.greatest(F.coalesce("max_depth", F.lit(DEFAULT_MAX_DEPTH)), F.lit(0))
    ).otherwise(0)
    read_calls = calls.filter(
        F.col("command").isin(GET_STATUS, LIST_STEPS, GET_TREE)
    ).withColumn("max_depth", max_depth)
    distinct_reads = materialize(read_calls.select(*_READ_KEYS).distinct())

    tree_members = store.members(
        distinct_reads.filter(is_tree)
        .groupBy("workflow_id")
        .agg(F.max("max_depth").alias("max_depth"))
    )
    point_stats = materialize(
        _compute_point_read_stats(
            store,
            distinct_reads.select("workflow_id").union(
                tree_members.select("workflow_id")
            ),
        )
    )
    aggregates = [
        F.max("status").alias("status"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    ]
    level_stats = (
        salted_lookup_join(
            tree_members, point_stats.drop("command"), "workflow_id", "root_id", "inner"
        )
        .withColumn("status", F.when(F.col("depth") == 0, F.col("status")))
        .groupBy(F.col("root_id").alias("workflow_id"), "depth")
        .agg(*aggregates)
    )
    tree_stats = (
        distinct_reads.filter(is_tree)
        .join(level_stats, "workflow_id")
        .filter("depth <= max_depth")
        .groupBy(*_READ_KEYS)
        .agg(*aggregates)
    )
    read_stats = point_stats.withColumn("max_depth", F.lit(0)).unionByName(tree_stats)
    call_stats = salted_lookup_join(
        read_calls.select("seq", *_READ_KEYS).distinct(),
        read_stats,
        _READ_KEYS,
        "seq",
        sample_from=read_calls,
    )
    return call_stats.select(
        "seq", "command", "workflow_id", "status", *_TOTAL_COLUMNS
    ).fillna(0, list(_TOTAL_COLUMNS))
