"""Hierarchical queries that traverse parent and child pointers to any depth."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import (
    ERROR,
    has_status,
    is_failed,
    is_active,
    is_terminal,
)
from wakeline.functions.steps import AWAIT_STEP, has_name
from wakeline.functions.times import timestamp_lit
from wakeline.operators.links import distinct_links
from wakeline.operators import oversized
from wakeline.operators.progress import get_last_steps
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize
from wakeline.plans.walks import (
    find_cycle_members,
    aggregate_upstream,
    find_terminal_nodes,
)


def _get_parent_pointers(workflows: DataFrame) -> DataFrame:
    """Return each workflow (``node``) whose parent (``target``) has a status row, keeping its other columns."""
    children = workflows.withColumnsRenamed(
        {"workflow_id": "node", "parent_workflow_id": "target"}
    )
    existing_ids = workflows.select(F.col("workflow_id").alias("target"))
    return salted_lookup_join(
        children.filter(F.isnotnull("target")),
        existing_ids,
        "target",
        "node",
        "left_semi",
    )


def resolve_roots(workflows: DataFrame) -> DataFrame:
    """Add ``root_id``, ``root_name``, ``depth`` and ``ancestry`` to every workflow.

    ``ancestry`` is ``rooted`` if the parent chain ends at a workflow without a parent, ``dangling`` if it
    ends at one whose parent has no row, and ``cyclic`` if it enters a cycle and has no root.
    """
    terminal_nodes = find_terminal_nodes(
        materialize(_get_parent_pointers(workflows).select("node", "target"))
    )
    is_root = F.isnull("node")
    with_root = workflows.join(
        terminal_nodes, F.col("workflow_id") == F.col("node"), "left"
    ).select(
        *workflows.columns,
        F.when(is_root, F.col("workflow_id")).otherwise(F.col("end")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("hops")).cast("int").alias("depth"),
    )
    roots = workflows.select(
        F.col("workflow_id").alias("root_id"),
        F.col("workflow_name").alias("root_name"),
        F.when(F.isnull("parent_workflow_id"), "rooted")
        .otherwise("dangling")
        .alias("ancestry"),
    )
    return salted_lookup_join(with_root, roots, "root_id", "workflow_id").fillna(
        {"ancestry": "cyclic"}
    )


def get_tree_members(workflows: DataFrame, *columns: str) -> DataFrame:
    """Return ``workflow_id``, ``root_id`` and ``columns`` for parentless workflows and their descendants."""
    nodes = workflows.select("workflow_id", "parent_workflow_id", *columns)
    roots = nodes.filter(F.isnull("parent_workflow_id")).withColumn(
        "root_id", F.col("workflow_id")
    )
    children = nodes.filter(F.isnotnull("parent_workflow_id"))
    terminal_nodes = find_terminal_nodes(
        children.select(
            F.col("workflow_id").alias("node"),
            F.col("parent_workflow_id").alias("target"),
        )
    )
    with_root = children.join(
        terminal_nodes.select("node", "end").toDF("workflow_id", "root_id"),
        "workflow_id",
    )
    descendants = salted_lookup_join(
        with_root, roots.select("root_id"), "root_id", "workflow_id", "left_semi"
    )
    return materialize(
        roots.unionByName(descendants).select("workflow_id", "root_id", *columns)
    )


def get_finished_trees(workflows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the members of trees in which every workflow finished before ``cutoff``."""
    members = get_tree_members(workflows, "status", "updated_at")
    unfinished = members.filter(
        ~is_terminal() | (F.col("updated_at") >= timestamp_lit(cutoff))
    )
    return salted_lookup_join(
        members,
        unfinished.select("root_id").distinct(),
        "root_id",
        "workflow_id",
        "left_anti",
    )


def sample_trees(workflows: DataFrame, one_in: int) -> DataFrame:
    """Return the members of every tree with a failure, and of a ``1 / one_in`` sample of the other trees.

    Sampling uses a hash of the root id, so it is deterministic and never splits a tree.
    ``weight`` is the number of trees that each retained tree represents.
    """
    members = get_tree_members(workflows, "status")
    failed_trees = (
        members.filter(is_failed())
        .select("root_id", F.lit("failure").alias("reason"))
        .distinct()
    )
    is_sampled = (
        F.xxhash64(F.lit("tree sample"), "root_id") / 2.0**64 + 0.5 <= 1 / one_in
    )
    return (
        salted_lookup_join(members, failed_trees, "root_id", "workflow_id")
        .filter(F.isnotnull("reason") | is_sampled)
        .select(
            "workflow_id",
            "root_id",
            F.coalesce("reason", F.lit("sampled")).alias("reason"),
            F.when(F.isnull("reason"), one_in).otherwise(1).alias("weight"),
        )
    )


def subtree_rollup(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Roll up descendant totals for each parent workflow, and flag finished ones with active descendants."""
    step_counts = steps.groupBy(F.col("workflow_id").alias("node")).count()
    sum_exprs = {
        "descendants": F.lit(1),
        "live_descendants": is_active(),
        "failed_descendants": is_failed(),
        "descendant_steps": F.coalesce("count", F.lit(0)),
    }
    pointers = (
        _get_parent_pointers(workflows)
        .join(step_counts, "node", "left")
        .select(
            "node",
            "target",
            F.col("updated_at").alias("last_updated_at"),
            *(expr.cast("long").alias(name) for name, expr in sum_exprs.items()),
        )
    )
    totals = aggregate_upstream(
        materialize(pointers), list(sum_exprs), ["last_updated_at"]
    )
    return totals.join(workflows, F.col("node") == F.col("workflow_id")).select(
        "workflow_id",
        *sum_exprs,
        F.col("height").cast("int").alias("height"),
        "last_updated_at",
        (is_terminal() & (F.col("live_descendants") > 0)).alias("left_running"),
    )


def critical_path(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each root workflow's critical path: the chain of awaited children that finished last.

    ``own_ms`` is a workflow's elapsed time minus that of the next workflow on the path.
    """
    elapsed_ms = F.unix_millis("updated_at") - F.unix_millis("created_at")
    with_elapsed = workflows.withColumn("elapsed_ms", elapsed_ms)
    await_links = distinct_links(steps.filter(has_name(AWAIT_STEP))).toDF(
        "parent_workflow_id", "workflow_id"
    )
    latest_first = F.struct(
        -F.unix_micros("updated_at"), "workflow_id", "workflow_name", "elapsed_ms"
    )
    critical_children = materialize(
        with_elapsed.join(await_links, await_links.columns, "left_semi")
        .groupBy(F.col("parent_workflow_id").alias("target"))
        .agg(F.min(latest_first).alias("child"))
        .select(
            "target",
            F.col("child.workflow_id").alias("node"),
            "child.workflow_name",
            "child.elapsed_ms",
        )
    )
    roots = with_elapsed.filter(F.isnull("parent_workflow_id")).select(
        F.col("workflow_id").alias("end"),
        F.col("workflow_id").alias("node"),
        "workflow_name",
        "elapsed_ms",
    )
    paths = salted_lookup_join(
        critical_children.join(find_terminal_nodes(critical_children), "node"),
        roots.select("end"),
        "end",
        "node",
        "left_semi",
    )
    next_hop = critical_children.select(
        F.col("target").alias("node"), F.col("elapsed_ms").alias("next_ms")
    )
    return (
        roots.withColumn("hops", F.lit(0))
        .unionByName(paths.drop("target"))
        .join(next_hop, "node", "left")
        .filter((F.col("hops") > 0) | F.isnotnull("next_ms"))
        .select(
            F.col("end").alias("root_id"),
            F.col("hops").cast("int").alias("hop"),
            F.col("node").alias("workflow_id"),
            "workflow_name",
            "elapsed_ms",
            (F.col("elapsed_ms") - F.coalesce("next_ms", F.lit(0))).alias("own_ms"),
        )
    )


def failure_root_causes(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Trace each workflow in ERROR to the workflow where the failure originated.

    A workflow whose last step was a failed await points to the awaited child as its cause. These pointers
    are followed until a workflow has none, or points to one that has already been visited.
    """
    failed_last_steps = materialize(
        get_last_steps(
            steps,
            "function_name",
            "child_workflow_id",
            F.isnotnull("error").alias("failed"),
        ).filter("failed")
    )
    failed_workflows = workflows.filter(has_status(ERROR)).select(
        F.col("workflow_id").alias("node")
    )
    failed_awaits = failed_last_steps.filter(has_name(AWAIT_STEP)).select(
        F.col("workflow_id").alias("node"), F.col("child_workflow_id").alias("target")
    )
    existing_ids = workflows.select(F.col("workflow_id").alias("target"))
    cause_pointers = materialize(
        salted_lookup_join(
            failed_awaits.join(failed_workflows, "node", "left_semi"),
            existing_ids,
            "target",
            "node",
            "left_semi",
        )
    )

    # A traversal that enters a cycle ends at the member that points back to the entry node.
    cycle_members = find_cycle_members(cause_pointers)
    back_edges = cause_pointers.join(cycle_members, "node").select(
        F.col("target").alias("end"), F.col("node").alias("closer"), "length"
    )
    terminal_nodes = failed_workflows.join(
        find_terminal_nodes(cause_pointers.join(cycle_members, "node", "left_anti")),
        "node",
        "left",
    )
    origins = salted_lookup_join(
        terminal_nodes.withColumn("end", F.coalesce("end", "node")),
        back_edges,
        "end",
        "node",
    ).select(
        "node",
        F.coalesce("closer", "end").alias("workflow_id"),
        (F.coalesce("hops", F.lit(0)) + F.coalesce(F.col("length") - 1, F.lit(0)))
        .cast("int")
        .alias("hops"),
    )
    details = workflows.join(
        failed_last_steps.select("workflow_id", "function_name"), "workflow_id", "left"
    )
    return salted_lookup_join(origins, details, "workflow_id", "node", "inner").select(
        F.col("node").alias("workflow_id"),
        F.col("workflow_id").alias("origin_id"),
        "hops",
        F.col("status").alias("origin_status"),
        F.col("workflow_name").alias("origin_name"),
        F.col("function_name").alias("origin_step"),
        oversized.error_message().alias("origin_message"),
    )
