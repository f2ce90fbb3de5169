"""Scatter-gather: run one durable child workflow per item and aggregate the results per parent.

The caller supplies the items, the step, a result reader and an aggregation. Children are rows and
totals are aggregates, so there is no limit on the number of items per parent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import ERROR, SUCCESS, has_status
from wakeline.functions.steps import AWAIT_STEP
from wakeline.jobs.ledger import Step, run_step, to_ledger_rows
from wakeline.jobs.runs import finish, build_step_struct, union_with_children
from wakeline.operators import oversized
from wakeline.plans.folds import Reducer, fold_in_order
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import with_row_number
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS, WORKFLOWS

GatherFn = Callable[[DataFrame], DataFrame]
"""Takes ``parent_id``, ``item`` and ``value`` of the successful children; returns aggregates per ``parent_id``."""


def gather_with_aggregates(**aggregates: Column) -> GatherFn:
    """Build a gather function from aggregate expressions over ``value``."""
    return lambda results: results.groupBy("parent_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def gather_with_ordered_reducer(reducer: Reducer) -> GatherFn:
    """Build a gather function that passes each ``item`` and ``value`` to a Python reducer in item order."""
    return lambda results: fold_in_order(results, ["parent_id"], ["item"], reducer)


@dataclass(frozen=True)
class FanOutSpec:
    """Configuration for a fan-out job.

    Each child runs ``step``. ``read`` converts its output to ``value``; a null value marks the child as failed.
    ``without_results`` holds non-null aggregate defaults for parents with no successful children.
    """

    parent_key: str
    child_key: str
    step: Step
    read: payload.Reader
    gather: GatherFn
    without_results: Mapping[str, int | float | str] = field(default_factory=dict)


def add_item_numbers(items: DataFrame, *order_by: str) -> DataFrame:
    """Add a 1-based row number ``item`` and a count ``n_items`` per ``parent_id``. ``order_by`` must have no ties."""
    counts = items.groupBy("parent_id").agg(F.count("*").alias("n_items"))
    return salted_lookup_join(
        with_row_number(items, ["parent_id"], order_by, "item"),
        counts,
        "parent_id",
        "item",
        sample_from=items,
    )


def scatter_gather(
    workspace: Workspace,
    parents: DataFrame,
    items: DataFrame,
    spec: FanOutSpec,
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Run children missing from the ledger, aggregate all recorded results, and write steps and statuses.

    ``parents`` has ``workflow_id``, ``input`` and ``requested_at``. ``items`` has the child's ``workflow_id``
    and ``input``, ``parent_id``, ``item`` and ``n_items`` (see :func:`add_item_numbers`), and any columns the step needs.

    Returns the parents with ``status``, ``children``, ``failed_children``, ``replayed_children``,
    ``first_failed_id`` and their aggregates; and the children with ``status`` and ``value``.
    """
    ledger = workspace.copy_of(STEPS, or_empty=True)
    status_table = workspace.copy_of(WORKFLOWS, or_empty=True)
    children = materialize(
        _compute_child_outcomes(run_step(items, ledger, spec.step, now), spec)
    )
    child_metadata = {
        "parent_workflow_id": F.col("parent_id"),
        "workflow_key": F.lit(spec.child_key),
    }
    children = children.withColumns(child_metadata)
    parents = materialize(_compute_parent_outcomes(parents, children, spec))
    ledger.insert_missing(
        to_ledger_rows(_build_parent_steps(parents, children, spec), now)
    )
    finish(status_table, union_with_children(parents, children), now)
    return parents, children


def _compute_child_outcomes(children: DataFrame, spec: FanOutSpec) -> DataFrame:
    has_value = F.isnotnull("value")
    parsed = children.withColumn(
        "value", oversized.pick("output", serialization="serialization")
    )
    typed = parsed.withColumn("value", spec.read(F.col("value")))
    error = F.coalesce(
        oversized.readable_text_or_null("error"), payload.write_error("no result")
    )
    return typed.withColumns(
        {
            "status": F.when(has_value, SUCCESS).otherwise(ERROR),
            "output": F.when(has_value, F.col("output")),
            "error": F.when(~has_value, error),
        }
    )


def _compute_parent_outcomes(
    parents: DataFrame, children: DataFrame, spec: FanOutSpec
) -> DataFrame:
    is_failed = has_status(ERROR)
    count_conditions = {
        "children": F.lit(True),
        "failed_children": is_failed,
        "replayed_children": F.col("replayed"),
    }
    child_counts = children.groupBy("parent_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min_by("workflow_id", F.when(is_failed, F.col("item"))).alias(
            "first_failed_id"
        ),
    )
    aggregates = spec.gather(
        children.filter(~is_failed).select("parent_id", "item", "value")
    )
    parent_stats = child_counts.join(aggregates, "parent_id", "left").withColumnRenamed(
        "parent_id", "workflow_id"
    )

    has_no_results = F.col("children") == F.col("failed_children")
    defaults = {
        name: F.when(has_no_results, value).otherwise(F.col(name))
        for name, value in spec.without_results.items()
    }
    summary = {
        "~:n": F.col("children"),
        **{f"~:{name}": F.col(name) for name in aggregates.drop("parent_id").columns},
    }
    all_succeeded = F.col("failed_children") == 0
    outcome = {
        "workflow_key": F.lit(spec.parent_key),
        "status": F.when(all_succeeded, SUCCESS).otherwise(ERROR),
        "output": F.when(all_succeeded, payload.write_object(summary)),
        "error": F.when(~all_succeeded, payload.write_error("an item has no result")),
    }
    parents = parents.join(parent_stats, "workflow_id", "left").fillna(
        0, list(count_conditions)
    )
    return parents.withColumns(defaults).withColumns(outcome)


def _build_parent_steps(
    parents: DataFrame, children: DataFrame, spec: FanOutSpec
) -> DataFrame:
    """Build each parent's step records: count items, start all children, await them in order, and aggregate."""
    item = F.col("item")
    child_id = F.col("workflow_id")
    child_name = spec.child_key.split("/", 1)[-1]
    outcome = {"output": F.col("output"), "error": F.col("error")}
    list_step = build_step_struct(
        0, "list-items", output=payload.write_object({"~:n": F.col("children")})
    )
    per_parent = F.array(
        list_step, build_step_struct(2 * F.col("children") + 1, "total-up", **outcome)
    )
    per_child = F.array(
        build_step_struct(item, child_name, child_id),
        build_step_struct(F.col("n_items") + item, AWAIT_STEP, child_id, **outcome),
    )
    return parents.select("workflow_id", F.inline(per_parent)).union(
        children.select("parent_id", F.inline(per_child))
    )
