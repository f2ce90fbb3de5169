"""Compare workflow runs by masking run-specific values and diffing their steps and step sequences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.payload import FormatReader, decode_text
from wakeline.functions.status import SUCCESS, has_status
from wakeline.functions.steps import SLEEP_STEP, has_name
from wakeline.functions.text import INSTANT_PATTERN, UUID_PATTERN, fingerprint
from wakeline.plans.joins import salted_inner_join, salted_lookup_join
from wakeline.plans.running import STEP_BLOCK_BITS
from wakeline.plans.scratch import materialize


def _mask_volatile_values(column: str) -> Column:
    without_id = F.replace(column, "workflow_id", F.lit("<wf>"))
    return F.regexp_replace(
        F.regexp_replace(without_id, "~u" + UUID_PATTERN, "<uuid>"),
        INSTANT_PATTERN,
        "<instant>",
    )


def normalise_steps(steps: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop step timestamps and mask each step's own workflow id, UUIDs, instants and sleep wake-up times."""
    return steps.select(
        "workflow_id",
        "function_id",
        "function_name",
        _mask_volatile_values("child_workflow_id").alias("child_ref"),
        F.when(has_name(SLEEP_STEP), "<epoch-ms>")
        .otherwise(_mask_volatile_values("output"))
        .alias("output"),
        _mask_volatile_values("error").alias("error"),
        *extra_columns,
    )


def _symmetric_difference(
    baseline: DataFrame, rerun: DataFrame, keys: list[str]
) -> DataFrame:
    """Return rows found on only one ``side``, using null-safe equality. ``keys`` must be unique on each side."""
    content = F.struct(*baseline.drop(*keys).columns)
    return (
        baseline.select(*keys, content.alias("baseline"))
        .join(rerun.select(*keys, content.alias("rerun")), keys, "full")
        .filter(~F.col("baseline").eqNullSafe(F.col("rerun")))
        .unpivot(keys, ["baseline", "rerun"], "side", "content")
        .filter(F.isnotnull("content"))
        .select(*keys, "side", "content.*")
    )


def diff_histories(
    old: DataFrame, new: DataFrame, readers: Mapping[str, FormatReader]
) -> DataFrame:
    """Return the steps that differ between two ledgers after decoding and normalising; empty if they match.

    ``change_kind`` is ``missing``, ``extra`` or ``changed``; ``is_first`` marks a workflow's first differing step.
    """
    keys = ["workflow_id", "function_id"]
    compared_columns = ["function_name", "child_workflow_id", "output", "error"]

    def prepare_side(steps: DataFrame, side: str) -> DataFrame:
        decoded = steps.withColumns(
            {
                name: F.coalesce(decode_text(name, readers), name)
                for name in ("output", "error")
            }
        )
        return (
            normalise_steps(decoded)
            .toDF(*keys, *compared_columns)
            .select(*keys, F.struct(*compared_columns).alias(side))
        )

    joined = prepare_side(old, "old").join(prepare_side(new, "new"), keys, "full")
    diffs = materialize(joined.filter(~F.equal_null("old", "new")))
    first_diffs = diffs.groupBy("workflow_id").agg(F.min("function_id").alias("first"))
    kind = (
        F.when(F.isnull("new"), "missing")
        .when(F.isnull("old"), "extra")
        .otherwise("changed")
    )
    changed_fields = (
        F.when((kind == "changed") & ~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in compared_columns
    )
    return salted_lookup_join(diffs, first_diffs, "workflow_id", "function_id").select(
        *keys,
        kind.alias("change_kind"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        *(
            F.col(f"{side}.function_name").alias(f"{side}_name")
            for side in ("old", "new")
        ),
        *(F.col(f"{side}.output").alias(f"{side}_output") for side in ("old", "new")),
        (F.col("function_id") == F.col("first")).alias("is_first"),
    )


def diff_runs(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Compare each successful top-level run with the earliest run of the same workflow and input.

    Returns one row per normalised step found only in the ``baseline`` or only in the ``rerun``.
    """
    runs = workflows.filter(
        has_status(SUCCESS) & F.isnull("parent_workflow_id") & F.isnotnull("input")
    ).select(
        "workflow_id",
        "created_at",
        fingerprint("class_name", "workflow_name", "input").alias("work"),
    )
    baseline_id = F.min(F.struct("created_at", "workflow_id"))["workflow_id"].alias(
        "baseline_id"
    )
    baselines = (
        runs.groupBy("work")
        .agg(baseline_id, F.count("*").alias("runs"))
        .filter(F.col("runs") > 1)
    )
    repeated_runs = materialize(
        salted_lookup_join(runs, baselines, "work", "workflow_id", "inner").select(
            "workflow_id", "baseline_id"
        )
    )
    is_rerun = F.col("workflow_id") != F.col("baseline_id")
    run_steps = salted_lookup_join(
        steps, repeated_runs, "workflow_id", "function_id", "inner"
    )
    normalised = materialize(normalise_steps(run_steps, "baseline_id").drop("error"))

    baseline_steps = normalised.filter(~is_rerun).drop("workflow_id")
    actual = normalised.filter(is_rerun)
    expected = salted_inner_join(
        repeated_runs.filter(is_rerun),
        baseline_steps,
        "baseline_id",
        "workflow_id",
        "function_id",
    )
    return _symmetric_difference(
        expected, actual, ["workflow_id", "function_id", "baseline_id"]
    ).select(
        "workflow_id",
        "side",
        "function_id",
        "baseline_id",
        "function_name",
        "child_ref",
        "output",
    )


def _drop_consecutive_duplicates(column: str) -> Column:
    """Remove consecutive duplicates from an array column."""
    return F.filter(
        column, lambda element, index: ~element.eqNullSafe(F.get(column, index - 1))
    ).alias(column)


def build_step_sequences(steps: DataFrame) -> DataFrame:
    """Build each workflow's ``step_sequence``: its ordered step names without consecutive duplicates.

    Each block of step ordinals is deduplicated first, so arrays stay small even for very wide fan-outs.
    """
    blocks = (
        steps.groupBy(
            "workflow_id", F.shiftright("function_id", STEP_BLOCK_BITS).alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("function_id", "function_name")))[
                "function_name"
            ].alias("names")
        )
        .select("workflow_id", "block", _drop_consecutive_duplicates("names"))
    )
    return (
        blocks.groupBy("workflow_id")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("block", "names")))["names"]
            ).alias("names")
        )
        .select(
            "workflow_id",
            F.array_join(_drop_consecutive_duplicates("names"), " > ").alias(
                "step_sequence"
            ),
        )
    )


def step_sequence_variants(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the count and share of successful runs for each step sequence, per workflow and version."""
    release = F.struct("class_name", "workflow_name", "app_version").alias("release")
    runs = workflows.filter(has_status(SUCCESS)).select("workflow_id", release)
    run_steps = salted_lookup_join(
        steps, runs.select("workflow_id"), "workflow_id", "function_id", "left_semi"
    )
    variants = materialize(
        runs.join(build_step_sequences(run_steps), "workflow_id", "left")
        .groupBy(
            "release", F.coalesce("step_sequence", F.lit("")).alias("step_sequence")
        )
        .agg(F.count("*").alias("runs"), F.min("workflow_id").alias("example_id"))
    )
    totals = variants.groupBy("release").agg(F.sum("runs").alias("count"))
    return salted_lookup_join(variants, totals, "release", "example_id").select(
        "release.*",
        "step_sequence",
        "runs",
        (F.col("runs") / F.col("count")).alias("run_share"),
        "example_id",
    )
