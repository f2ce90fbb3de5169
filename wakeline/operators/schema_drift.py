"""Detect payload schema drift between consecutive releases and flag changes that break replay.

A workflow migrated to another release replays payloads recorded by its original release. Each release's
expected schema is inferred from the payloads it writes. An *upgrade* therefore breaks if the earlier release
omitted a field that the later one always writes, or wrote a value type that the later one never does.
A *rollback* breaks under the same conditions with the releases swapped.

Payloads are traversed once and aggregated to one row per release and path before comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.payload import TAG_PREFIX
from wakeline.functions.status import is_active
from wakeline.functions.text import is_true
from wakeline.operators.payload_schemas import (
    SOURCE_KEYS,
    union_payloads,
    count_payloads,
    count_typed_paths,
    merged_places,
    with_skeletons,
)
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize

_RELEASE_PAIR_KEYS = ["origin", "previous_version", "app_version"]
_VERSION_COLUMN_BY_SIDE = {"before": "previous_version", "after": "app_version"}


def infer_release_schemas(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the value types (``kinds``) and payload count (``payloads``) per ``origin``, release and ``path``.

    ``objects`` counts the payloads that have an object at the path and could therefore have nested fields.
    """
    group_keys = [*SOURCE_KEYS, "app_version"]
    path_counts = count_typed_paths(
        with_skeletons(union_payloads(workflows, steps, "app_version")), group_keys
    )
    object_count = count_payloads(F.col("kind") == "object").alias("objects")
    merged = merged_places(path_counts, group_keys, F.col("places.steps"), object_count)
    return merged.select(
        F.struct(*SOURCE_KEYS).alias("origin"),
        "app_version",
        "path",
        "kinds",
        "payloads",
        "objects",
    )


def _pair_consecutive_releases(schemas: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair each known release with its predecessor, among the releases that have payloads for the same origin."""
    release_window = Window.partitionBy("origin").orderBy(
        "version_timestamp", "app_version"
    )
    return (
        schemas.filter(F.size("path") == 0)
        .join(versions, F.col("app_version") == F.col("version_id"))
        .select(
            "origin",
            F.lag("app_version").over(release_window).alias("previous_version"),
            "app_version",
        )
        .filter(F.isnotnull("previous_version"))
    )


def _align_schemas(schemas: DataFrame, release_pairs: DataFrame) -> DataFrame:
    """Join the ``before`` and ``after`` schemas by release pair and path, and add parent object counts."""

    def select_side(side: str, version_col: str) -> DataFrame:
        path_stats = F.struct("kinds", "payloads", "objects").alias(side)
        side_schemas = schemas.select(
            "origin", F.col("app_version").alias(version_col), "path", path_stats
        )
        return salted_lookup_join(
            side_schemas, release_pairs, ["origin", version_col], "path", "inner"
        )

    before, after = (
        select_side(side, version_col)
        for side, version_col in _VERSION_COLUMN_BY_SIDE.items()
    )
    aligned = materialize(before.join(after, [*_RELEASE_PAIR_KEYS, "path"], "full"))
    object_counts = (
        F.col(side)["objects"].alias(f"holders_{side}")
        for side in _VERSION_COLUMN_BY_SIDE
    )
    parents = aligned.select(
        *_RELEASE_PAIR_KEYS, F.col("path").alias("parent"), *object_counts
    )
    parents = parents.filter("holders_before > 0 AND holders_after > 0")
    last_segment = F.try_element_at("path", F.lit(-1))
    is_field = last_segment.startswith(".") & ~last_segment.startswith(f".{TAG_PREFIX}")
    parent_path = F.when(is_field, F.slice("path", 1, F.size("path") - 1))
    # An object keyed by ID has one child path per ID, which skews the join on the parent path.
    return salted_lookup_join(
        aligned.withColumn("parent", parent_path),
        parents,
        [*_RELEASE_PAIR_KEYS, "parent"],
        "path",
    )


def _is_required(side: str) -> Column:
    return is_true(F.col(side)["payloads"] == F.col(f"holders_{side}"))


def _is_breaking_change(writer: str, reader: str) -> Column:
    expected_types = F.col(reader)["kinds"]
    accepted_types = F.when(
        F.array_contains(expected_types, "float"),
        F.array_append(expected_types, "integer"),
    ).otherwise(expected_types)
    has_unexpected_types = (
        F.array_size(F.array_except(F.col(writer)["kinds"], accepted_types)) > 0
    )
    return is_true(has_unexpected_types) | (
        _is_required(reader) & ~_is_required(writer)
    )


def detect_schema_drift(
    workflows: DataFrame, steps: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per input, output or step result path that differs between consecutive releases.

    ``change`` is the first match among ``added``, ``removed``, ``retyped``, ``now_required`` and ``now_optional``.
    A field is required if it appears in every payload that has its parent object. Fields are compared only if both
    releases have the parent object, so descendants of an added, removed or retyped value are not reported again,
    and an array that was always empty is not a change. Unparseable payloads and unknown releases are excluded.

    ``in_flight`` counts the active workflows of that name on the earlier release, which an upgrade would put at risk.
    """
    schemas = materialize(infer_release_schemas(workflows, steps))
    aligned = _align_schemas(
        schemas, materialize(_pair_consecutive_releases(schemas, versions))
    )
    has_parent_object = F.isnotnull("holders_before")
    change_type = (
        F.when(has_parent_object & F.isnull("before"), "added")
        .when(has_parent_object & F.isnull("after"), "removed")
        .when(F.col("before.kinds") != F.col("after.kinds"), "retyped")
        .when(_is_required("after") & ~_is_required("before"), "now_required")
        .when(_is_required("before") & ~_is_required("after"), "now_optional")
    )
    release_key = F.struct("class_name", "workflow_name", "previous_version").alias(
        "release"
    )
    active_workflows = workflows.filter(is_active()).withColumnRenamed(
        "app_version", "previous_version"
    )
    changes = aligned.select(
        "origin.*",
        "previous_version",
        "app_version",
        F.concat(F.lit("$"), F.array_join("path", "")).alias("path"),
        change_type.alias("change"),
        F.col("before.kinds").alias("kinds_before"),
        F.col("after.kinds").alias("kinds"),
        F.col("before.payloads").alias("payloads_before"),
        F.col("after.payloads").alias("payloads"),
        _is_breaking_change("before", "after").alias("breaks_upgrade"),
        _is_breaking_change("after", "before").alias("breaks_rollback"),
    ).filter(F.isnotnull("change"))
    in_flight_counts = materialize(
        active_workflows.groupBy(release_key).agg(F.count("*").alias("in_flight"))
    )
    changes_with_counts = salted_lookup_join(
        changes.select("*", release_key), in_flight_counts, "release", "path"
    )
    return changes_with_counts.drop("release").fillna(
        0, ["payloads_before", "payloads", "in_flight"]
    )
