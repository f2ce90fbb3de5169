"""Build execution trees from workflows, their steps, and the child workflows those steps reference.

All trees are expanded together, with one join per level. A child is expanded at the first step that
references it, unless the depth limit is reached or the child is already on the path from the root (a cycle).
A child referenced by two parents appears under both.

``roots`` contains distinct ``workflow_id, max_depth`` pairs. If it also has a ``status`` column, as rows from
the status table do, the root status lookup is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.steps import references_child
from wakeline.functions.text import is_true
from wakeline.plans.joins import (
    salted_inner_join,
    salted_lookup_join,
    prefilter_by_keys,
)
from wakeline.plans.running import with_range_partition_id
from wakeline.plans.scratch import materialize, materialize_with_counts

DEFAULT_MAX_DEPTH = 10

_TREE_KEYS = ("root_id", "max_depth")
_NODE_KEYS = ("root_id", "route")


def select_root_workflows(
    workflows: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Return workflows that have no parent, for use as the ``roots`` argument in this module."""
    return workflows.filter(F.isnull("parent_workflow_id")).withColumn(
        "max_depth", F.lit(max_depth)
    )


def _prune_to_reachable(
    workflows: DataFrame, steps: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to rows reachable from ``roots``, to avoid shuffling the full history for a few trees.

    The ledger is scanned twice regardless of depth: once to build a narrow edge table for the breadth-first
    traversal, and once to fetch the steps of the visited IDs. The tables are returned unfiltered if they are
    small or if there are too many IDs to broadcast.
    """
    join_keys, edges = ["workflow_id"], None
    visited = frontier = roots.groupBy(*join_keys).agg(
        F.max("max_depth").alias("levels")
    )
    while prefilter_by_keys(steps, frontier, join_keys) is not steps:
        if edges is None:
            edges = materialize(
                steps.filter(references_child()).select(
                    "workflow_id", "child_workflow_id"
                )
            )
        filtered = prefilter_by_keys(edges, frontier, join_keys).join(
            frontier.filter("levels > 0"), join_keys
        )
        children = filtered.groupBy(F.col("child_workflow_id").alias("workflow_id"))
        visited_levels = visited.groupBy(*join_keys).agg(F.max("levels").alias("known"))
        candidates = children.agg((F.max("levels") - 1).alias("levels")).join(
            visited_levels, join_keys, "left"
        )
        frontier, counts = materialize_with_counts(
            candidates.filter("known IS NULL OR levels > known").drop("known")
        )
        if not counts["rows"]:
            filtered = prefilter_by_keys(steps, visited, join_keys)
            return prefilter_by_keys(workflows, visited, join_keys), (
                steps if filtered is steps else materialize(filtered)
            )
        visited = visited.union(frontier)
    return workflows, steps


def _first_child_references(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one edge per parent and child, with the first referencing step (``via``) and the ``child_status``."""
    referencing_steps = steps.filter(references_child())
    first_references = referencing_steps.groupBy(
        "workflow_id", "child_workflow_id"
    ).agg(F.min("function_id").alias("via"))
    child_statuses = workflows.select("workflow_id", "status").toDF(
        "child_workflow_id", "child_status"
    )
    return materialize(
        salted_lookup_join(
            first_references,
            child_statuses,
            "child_workflow_id",
            "workflow_id",
            sample_from=referencing_steps,
        )
    )


def _can_expand() -> Column:
    return (F.col("depth") < F.col("max_depth")) & ~F.array_contains(
        "path", F.col("child_workflow_id")
    )


def _expand_one_level(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the direct children of ``nodes``."""
    return (
        salted_inner_join(edges, nodes, "workflow_id", "via", _NODE_KEYS)
        .filter(_can_expand())
        .select(
            *_TREE_KEYS,
            F.col("child_workflow_id").alias("workflow_id"),
            F.col("child_status").alias("status"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array("child_workflow_id")).alias("path"),
            F.concat("route", F.array("via")).alias("route"),
        )
    )


def _expand_trees(
    workflows: DataFrame, edges: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return all tree nodes. ``path`` lists the workflow IDs from root to node, and ``route`` the step IDs.

    The loop only follows edges to internal nodes. Leaves, which make up most of a tree, are added in
    one final join.
    """
    parent_ids = edges.select(
        F.col("workflow_id").alias("child_workflow_id")
    ).distinct()
    resolved_edges = edges.filter(F.isnotnull("child_status"))
    internal_edges = materialize(
        salted_lookup_join(
            resolved_edges, parent_ids, "child_workflow_id", "workflow_id", "left_semi"
        )
    )
    if "status" not in roots.columns:
        roots = salted_lookup_join(
            roots,
            workflows.select("workflow_id", "status"),
            "workflow_id",
            "max_depth",
            "inner",
        )
    root_nodes = roots.select(
        F.col("workflow_id").alias("root_id"),
        "max_depth",
        "workflow_id",
        "status",
        F.lit(0).alias("depth"),
        F.array("workflow_id").alias("path"),
        F.array().cast("array<bigint>").alias("route"),
    )
    levels = [root_nodes]
    while True:
        children = _expand_one_level(levels[-1], internal_edges).filter(
            F.col("depth") < F.col("max_depth")
        )
        level, counts = materialize_with_counts(
            children, deeper=F.col("depth") + 1 < F.col("max_depth")
        )
        levels.append(level)
        if not counts["deeper"]:
            return root_nodes.unionByName(
                _expand_one_level(reduce(DataFrame.unionByName, levels), edges)
            )


def _join_node_steps(nodes: DataFrame, steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per node and step, with ``expanded`` and ``child_missing`` flags."""
    first_references = edges.select(
        "workflow_id",
        F.col("via").alias("function_id"),
        F.isnull("child_status").alias("child_missing"),
    )
    flagged_steps = steps.join(first_references, ["workflow_id", "function_id"], "left")
    is_expanded = is_true(F.isnotnull("child_missing") & _can_expand())
    return salted_inner_join(
        flagged_steps,
        nodes,
        "workflow_id",
        "function_id",
        _NODE_KEYS,
        sample_left_from=steps,
    ).withColumns(
        {"expanded": is_expanded, "child_missing": is_expanded & F.col("child_missing")}
    )


def _step_path() -> Column:
    return F.array_join(F.col("route").cast("array<string>"), "/").alias("step_path")


def build_tree_nodes(
    workflows: DataFrame, steps: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return one row per node of the trees under ``roots``.

    An unknown root produces no rows. A child without a status row is kept as a leaf with a null status.
    """
    via_function_id = F.try_element_at("route", F.lit(-1)).alias("via_function_id")
    workflows, steps = _prune_to_reachable(workflows, steps, roots)
    nodes = _expand_trees(workflows, _first_child_references(workflows, steps), roots)
    return nodes.select(
        "root_id",
        _step_path(),
        "workflow_id",
        "depth",
        "path",
        via_function_id,
        "status",
    )


def build_tree_steps(
    workflows: DataFrame, steps: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return every step of the trees under ``roots``. A step keeps its child ID even if the child is not expanded."""
    workflows, steps = _prune_to_reachable(workflows, steps, roots)
    edges = _first_child_references(workflows, steps)
    resolved_nodes = _expand_trees(workflows, edges, roots).filter(
        F.isnotnull("status")
    )
    return _join_node_steps(resolved_nodes, steps, edges).select(
        "root_id",
        _step_path(),
        "function_id",
        "workflow_id",
        "depth",
        "function_name",
        "child_workflow_id",
        "expanded",
        "child_missing",
    )


def _unclosed_json_object(*columns: str) -> Column:
    """Serialize the non-null string and boolean columns as a JSON object without its closing brace."""
    return F.rtrim(
        F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), F.lit("}")
    )


def _build_json_fragments(
    workflows: DataFrame, steps: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build JSON fragments for each node's opening, steps and closing, with ``place`` as the sort key."""
    workflows, steps = _prune_to_reachable(workflows, steps, roots)
    edges = _first_child_references(workflows, steps)
    nodes = _expand_trees(workflows, edges, roots).drop("status")
    first_steps = steps.groupBy("workflow_id").agg(
        F.min("function_id").alias("first_step")
    )
    opening_json = F.concat(
        _unclosed_json_object(
            "workflow_id", "status", "workflow_name", "input", "output"
        ),
        F.lit(',"steps":['),
    )
    enriched_nodes = salted_lookup_join(
        nodes,
        workflows.join(first_steps, "workflow_id", "left"),
        "workflow_id",
        _NODE_KEYS,
        "inner",
    )
    nodes = materialize(
        enriched_nodes.select(
            *nodes.columns, "first_step", opening_json.alias("opening")
        )
    )
    # Sort order within a step ordinal: the step's own fragment, then its child's opening, steps and closing.
    step_rank, opening_rank, body_rank, closing_rank = (
        F.lit(rank).cast("long") for rank in range(4)
    )
    sort_prefix = F.flatten(
        F.transform("route", lambda function_id: F.array(body_rank, function_id))
    )
    step_json = F.concat(
        F.when(F.col("function_id") == F.col("first_step"), "").otherwise(","),
        _unclosed_json_object(
            "function_id", "function_name", "output", "child_workflow_id", "expanded"
        ),
        F.when(
            F.col("expanded") & ~F.col("child_missing"), ',"child_workflow":'
        ).otherwise("}"),
    )

    def to_fragments(
        df: DataFrame,
        text: Column,
        *sort_suffix: Column,
        nodes: int = 0,
        steps: int = 0,
    ) -> DataFrame:
        counts = (F.lit(nodes).alias("node_count"), F.lit(steps).alias("step_count"))
        return df.select(
            *_TREE_KEYS,
            F.concat(sort_prefix, F.array(*sort_suffix)).alias("place"),
            text.alias("text"),
            *counts,
        )

    node_steps = _join_node_steps(nodes.drop("opening"), steps, edges)
    return (
        to_fragments(nodes, F.col("opening"), opening_rank, nodes=1)
        .union(
            to_fragments(
                node_steps,
                step_json,
                body_rank,
                F.col("function_id"),
                step_rank,
                steps=1,
            )
        )
        .union(
            to_fragments(
                nodes, F.when(F.col("depth") > 0, "]}}").otherwise("]}"), closing_rank
            )
        )
    )


def _concat_fragments(fragments: DataFrame, *group_keys: str) -> DataFrame:
    return fragments.groupBy(*group_keys).agg(
        F.min("place").alias("place"),
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
        ).alias("text"),
        *(F.sum(name).alias(name) for name in ("node_count", "step_count")),
    )


def build_document_parts(
    workflows: DataFrame, steps: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build the parts of a nested JSON document for each tree under ``roots``, with expanded children inlined.

    Concatenating a tree's ``text`` values in ``place`` order yields its document. A large tree is sorted and
    concatenated across many tasks, one part per task, so this representation scales to trees of any size.
    """
    fragments = with_range_partition_id(
        materialize(_build_json_fragments(workflows, steps, roots)),
        [*_TREE_KEYS, "place"],
        "part",
    )
    return _concat_fragments(fragments, *_TREE_KEYS, "part").drop("part")


def assemble_documents(parts: DataFrame) -> DataFrame:
    """Concatenate :func:`build_document_parts` output. Each document is a single value, which Spark limits to 2 GB."""
    return _concat_fragments(parts, *_TREE_KEYS).select(
        F.col("root_id").alias("workflow_id"),
        "max_depth",
        F.col("text").alias("document"),
        "node_count",
        "step_count",
    )
