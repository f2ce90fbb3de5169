"""Queries for execution trees, parent-child links and ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import ancestry, links, listing, trees
from wakeline.plans.scratch import materialize
from wakeline.sources.history import History, Workspace


def tree_nodes(
    spark: SparkSession, source: str, max_depth: int = trees.DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Flatten the execution trees of all root workflows into one table of nodes."""
    history = History(spark, source)
    return trees.build_tree_nodes(
        history.workflows,
        history.steps,
        trees.select_root_workflows(history.workflows, max_depth),
    )


def tree_steps(spark: SparkSession, source: str, max_depth: int = 3) -> DataFrame:
    """Return the steps of every execution tree up to ``max_depth``, flagging those whose child is expanded."""
    history = History(spark, source)
    return trees.build_tree_steps(
        history.workflows,
        history.steps,
        trees.select_root_workflows(history.workflows, max_depth),
    )


def tree_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return a nested JSON document for each tree requested in the call log, and write them as JSON Lines."""
    workspace = Workspace(spark, source, target)
    max_depth = F.coalesce("max_depth", F.lit(trees.DEFAULT_MAX_DEPTH)).alias(
        "max_depth"
    )
    roots = listing.select_distinct_calls(
        workspace.source.calls, "get_tree", "workflow_id", max_depth
    )
    parts = trees.build_document_parts(
        workspace.source.workflows, workspace.source.steps, roots
    )
    documents = materialize(trees.assemble_documents(parts))
    documents.select("document").write.text(workspace.new_path("tree_documents"))
    return documents


def child_links(spark: SparkSession, source: str) -> DataFrame:
    """Return each child with the steps that started and awaited it, including children never awaited."""
    return links.child_links(History(spark, source).steps)


def link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report missing children, parent mismatches, unrecorded starts and cycles."""
    history = History(spark, source)
    return links.link_audit(history.workflows, history.steps)


def gather_child_results(
    spark: SparkSession, source: str, field: str = "~:units"
) -> DataFrame:
    """Aggregate the available child results for each parent, including fan-outs that are still running."""
    history = History(spark, source)
    return links.gather_child_results(history.workflows, history.steps, field)


def resolve_roots(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the root and depth of every workflow, flagging broken ancestry."""
    resolved = ancestry.resolve_roots(History(spark, source).workflows)
    return resolved.select("workflow_id", "ancestry", "root_id", "root_name", "depth")


def subtree_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count the workflows, steps and failures under each parent, at any depth."""
    history = History(spark, source)
    return ancestry.subtree_rollup(history.workflows, history.steps)


def critical_path(spark: SparkSession, source: str) -> DataFrame:
    """Find each root workflow's critical path: the chain of awaited children that finished last."""
    history = History(spark, source)
    return ancestry.critical_path(history.workflows, history.steps)


def failure_root_causes(spark: SparkSession, source: str) -> DataFrame:
    """Trace each failed workflow through its failed children to the root cause."""
    history = History(spark, source)
    return ancestry.failure_root_causes(history.workflows, history.steps)


def sample_execution_trees(
    spark: SparkSession, source: str, one_in: int = 10
) -> DataFrame:
    """Sample complete trees for debugging: every tree with a failure, plus a fraction of the rest."""
    return ancestry.sample_trees(History(spark, source).workflows, one_in)
