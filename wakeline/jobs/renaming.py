"""Apply workflow renames to the stored history.

Workers look up a workflow's code by class and name, so a run that is in flight when its code is renamed would
never be picked up again. The parent's start step also records the old name, and replay stops at any step whose
name has changed. This job rewrites both names and leaves ids, payloads and timestamps unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import is_active
from wakeline.functions.steps import AWAIT_STEP, has_name, references_child
from wakeline.functions.text import class_name, is_true, workflow_name
from wakeline.jobs.imports import store_both
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import STEPS, WORKFLOWS


def _validate_renames(renames: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Validate the renames and return a mapping from old key to new key, excluding no-ops."""
    if duplicate_keys := [
        old for old, count in Counter(old for old, _ in renames).items() if count > 1
    ]:
        raise ValueError(f"the key {duplicate_keys[0]!r} is renamed twice")
    if malformed_keys := [new for _, new in renames if not all(new.partition("/"))]:
        raise ValueError(
            f"the new key {malformed_keys[0]!r} needs a namespace and a name, as in 'billing/issue-invoice'"
        )
    return {old: new for old, new in renames if old != new}


def _build_rename_column(key_mapping: dict[str, str]) -> Column:
    """Build a struct of the old and new workflow keys (``old_name``, ``new_name``), or null if not renamed."""

    def matches_key(key: Column) -> Column:
        return F.col("class_name").eqNullSafe(class_name(key)) & (
            F.col("workflow_name") == workflow_name(key)
        )

    cases = (
        F.when(matches_key(F.lit(old)), F.struct(F.lit(old), F.lit(new)))
        for old, new in key_mapping.items()
    )
    return F.coalesce(*cases, F.lit(None)).cast(
        "struct<old_name: string, new_name: string>"
    )


def rename_workflows(
    workspace: Workspace, renames: Sequence[tuple[str, str]]
) -> DataFrame:
    """Write both tables to the target with each ``(old key, new key)`` rename applied, and return the changed rows.

    Renames are applied simultaneously, so two keys can be swapped. ``function_id`` is null for workflow rows, and
    ``in_flight`` indicates whether the row belongs to an active workflow.
    """
    key_mapping = _validate_renames(renames)
    if workspace.target == workspace.source.location:
        raise ValueError("the target must be another folder than the source")
    workflows = workspace.source.workflows.withColumn(
        "renaming", _build_rename_column(key_mapping)
    )
    is_renamed = F.isnotnull("renaming")
    new_key = F.col("renaming.new_name")
    name_updates = {
        "class_name": class_name(new_key),
        "workflow_name": workflow_name(new_key),
    }
    renamed = materialize(
        workflows.filter(is_renamed).select(
            "workflow_id", "renaming.*", is_active().alias("in_flight")
        )
    )

    # Join only the start steps that match an old name. The rest of the ledger is copied unchanged.
    name_pairs = [
        (old.split("/", 1)[-1], new.split("/", 1)[-1])
        for old, new in key_mapping.items()
    ]
    has_old_name = F.col("function_name").isin(
        [old for old, new in name_pairs if old != new]
    )
    is_candidate = is_true(references_child() & ~has_name(AWAIT_STEP) & has_old_name)
    steps = workspace.source.steps
    join_keys = ["child_workflow_id", "function_name"]
    children = renamed.select(
        "workflow_id", *map(workflow_name, ("old_name", "new_name"))
    ).toDF(*join_keys, "new_name")
    start_steps = materialize(
        salted_lookup_join(
            steps.filter(is_candidate),
            children,
            join_keys,
            ["workflow_id", "function_id"],
        )
    )
    rewritten_steps = start_steps.withColumn(
        "function_name", F.coalesce("new_name", "function_name")
    ).drop("new_name")

    tables = {
        WORKFLOWS: workflows.withColumns(
            {name: F.coalesce(value, name) for name, value in name_updates.items()}
        ),
        STEPS: steps.filter(~is_candidate).unionByName(rewritten_steps),
    }
    store_both(workspace.spark, tables, workspace.target)

    active_workflows = workflows.filter(is_active()).select(
        "workflow_id", F.lit(True).alias("in_flight")
    )
    changed_steps = start_steps.filter("new_name <> function_name").selectExpr(
        "workflow_id", "function_id", "function_name AS old_name", "new_name"
    )
    changed_steps = salted_lookup_join(
        changed_steps, active_workflows, "workflow_id", "function_id"
    ).fillna({"in_flight": False})
    return changed_steps.unionByName(renamed, allowMissingColumns=True)
