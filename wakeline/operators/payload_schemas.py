"""Schema inference for schemaless payloads.

Each payload is traversed within its row and reduced to its distinct *typed paths*: pairs of a path and the type
of its value. A schema is the union of these sets, so partial schemas can be merged in any order before the shuffle.

Traversal is expensive, and typed paths do not depend on the actual values. Each payload is therefore reduced to
a skeleton first, and identical skeletons are counted and traversed only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.payload import STRING_TYPES_BY_PREFIX, TAG_PREFIX, SCALAR_TAG
from wakeline.functions.steps import is_user_step
from wakeline.operators import oversized
from wakeline.operators.oversized import JsonNumber, parse_json
from wakeline.plans.joins import salted_lookup_join, get_shuffle_partitions
from wakeline.plans.scratch import materialize

SOURCE_KEYS = ["class_name", "workflow_name", "source"]
ARRAY_ELEMENT = "[]"
"""Path segment for an array element. A field's segment is a dot followed by its stored name."""
WRAPPER_TAG = TAG_PREFIX + SCALAR_TAG
"""Marker listed alongside a path's types when a value at that path is wrapped. It is not a type itself."""

_TYPED_PATHS_SCHEMA = "places array<struct<steps: array<string>, kind: string>>"


def union_payloads(workflows: DataFrame, steps: DataFrame, *columns: str) -> DataFrame:
    """Union workflow inputs, outputs and user step outputs as ``text``, with IDs, ``source`` and workflow ``columns``."""
    metadata_columns = ["workflow_id", "class_name", "workflow_name", *columns]
    workflow_payloads = workflows.unpivot(
        [*metadata_columns, "serialization"], ["input", "output"], "source", "text"
    )
    step_outputs = steps.filter(is_user_step() & F.isnotnull("output")).selectExpr(
        "workflow_id",
        "function_id",
        "serialization",
        "'step:' || function_name AS source",
        "output AS text",
    )
    step_payloads = salted_lookup_join(
        step_outputs,
        workflows.select(*metadata_columns),
        "workflow_id",
        "function_id",
        "inner",
    )
    return step_payloads.unionByName(
        workflow_payloads.filter(F.isnotnull("text")), allowMissingColumns=True
    )


def _infer_scalar_type(value: Column) -> Column:
    types_by_prefix = F.create_map(
        *(F.lit(text) for pair in STRING_TYPES_BY_PREFIX.items() for text in pair)
    )
    json_type = F.schema_of_variant(value)
    prefix = F.try_variant_get(value, "$", "string").substr(1, 2)
    return (
        F.when(
            json_type == "STRING",
            F.coalesce(F.try_element_at(types_by_prefix, prefix), F.lit("string")),
        )
        .when(json_type == "BIGINT", "integer")
        .when(json_type == "BOOLEAN", "boolean")
        .when(json_type == "VOID", "null")
        .otherwise("float")
    )


def _make_node(value: Column, steps: Column) -> Column:
    members = F.map_entries(payload.as_map(value))
    return F.struct(
        value.alias("value"), steps.alias("steps"), members.alias("members")
    )


def _node_tag(node: Column) -> Column:
    name = F.get(node["members"], 0)["key"]
    return F.when(
        (F.array_size(node["members"]) == 1) & name.startswith(TAG_PREFIX), name
    )


def _child_nodes(node: Column) -> Column:
    def make_member_node(member: Column) -> Column:
        child_path = F.array_append(node["steps"], F.concat(F.lit("."), member["key"]))
        return _make_node(
            member["value"],
            F.when(_node_tag(node) == WRAPPER_TAG, node["steps"]).otherwise(child_path),
        )

    def make_element_node(element: Column) -> Column:
        return _make_node(element, F.array_append(node["steps"], ARRAY_ELEMENT))

    element_nodes = F.transform(payload.elements(node["value"]), make_element_node)
    return F.coalesce(
        F.transform(node["members"], make_member_node), element_nodes, F.array()
    )


def _typed_path(node: Column) -> Column:
    kind = (
        F.when(
            node["members"].isNotNull(), F.coalesce(_node_tag(node), F.lit("object"))
        )
        .when(payload.elements(node["value"]).isNotNull(), "array")
        .otherwise(_infer_scalar_type(node["value"]))
    )
    return F.struct(node["steps"].alias("steps"), kind.alias("kind"))


def _infer_oversized_type(value: object) -> str:
    if isinstance(value, dict):
        return next(
            (name for name in value if len(value) == 1 and name.startswith(TAG_PREFIX)),
            "object",
        )
    if isinstance(value, JsonNumber):
        is_integer = value.removeprefix("-").isdigit() and len(value) <= 20
        return (
            "integer" if is_integer and -(1 << 63) <= int(value) < 1 << 63 else "float"
        )
    if isinstance(value, str):
        return STRING_TYPES_BY_PREFIX.get(value[:2], "string")
    return (
        "array" if isinstance(value, list) else "null" if value is None else "boolean"
    )


def _parse_oversized_paths(text: str) -> Iterator[tuple]:
    typed_paths = set()
    stack = [(parse_json(text), ())]
    while stack:
        value, path = stack.pop()
        typed_paths.add((path, kind := _infer_oversized_type(value)))
        if isinstance(value, dict):
            stack += (
                (child, path if kind == WRAPPER_TAG else (*path, f".{name}"))
                for name, child in value.items()
            )
        elif isinstance(value, list):
            stack += ((child, (*path, ARRAY_ELEMENT)) for child in value)
    yield (sorted(typed_paths),)


def with_typed_paths(payloads: DataFrame) -> DataFrame:
    """Add ``places``, the distinct typed paths (``steps``, ``kind``) in ``text``, or null if it is unreadable."""
    regular_df, oversized_df = oversized.split(payloads, "text")
    parsed_df = regular_df.withColumn("places", payload.parse("text", "serialization"))
    nodes = payload.expand_levels(
        _make_node(F.col("places"), F.array().cast("array<string>")),
        _child_nodes,
        F.col("levels"),
    )
    paths_df = (
        parsed_df.withColumn(
            "levels", F.when(F.isnotnull("places"), payload.depth_bound("text"))
        )
        .withColumn("places", F.array_distinct(F.transform(nodes, _typed_path)))
        .drop("levels")
    )
    if oversized_df is None:
        return paths_df
    oversized_with_copy = oversized_df.withColumn("copy", F.col("text"))
    return paths_df.unionByName(
        oversized.explode_payloads(
            oversized_with_copy, "copy", _TYPED_PATHS_SCHEMA, _parse_oversized_paths
        )
    )


def with_skeletons(payloads: DataFrame) -> DataFrame:
    """Add ``outline``, a skeleton with the same typed paths as ``text``, or null if the text is unreadable."""
    regular_df, oversized_df = oversized.split(payloads, "text")
    skeletons = regular_df.withColumn(
        "outline", payload.to_skeleton(payload.null_if_unreadable("text"))
    )
    return (
        skeletons
        if oversized_df is None
        else skeletons.union(
            oversized_df.withColumn("outline", payload.to_skeleton("text"))
        )
    )


def count_typed_paths(
    skeletons: DataFrame, group_keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Return typed paths (``places``) and a payload count (``alike``) per group and skeleton from :func:`with_skeletons`."""
    skeleton_counts = materialize(
        skeletons.groupBy(*group_keys, F.col("outline").alias("text")).agg(
            F.count("*").alias("alike")
        )
    )
    # Skeletons compress so well that partitioning by file size would leave too few tasks for the traversal.
    repartitioned_df = skeleton_counts.filter(F.isnotnull("text")).repartition(
        get_shuffle_partitions(skeleton_counts), *group_keys, "text"
    )
    return with_typed_paths(
        repartitioned_df.withColumn("serialization", F.lit(payload.DEFAULT_FORMAT))
    ).select(*group_keys, "places", "alike")


def count_payloads(condition: Column) -> Column:
    """Build an aggregate for :func:`merged_places` that counts payloads with a ``kind`` matching ``condition``."""
    return F.sum(F.when(condition, F.col("alike")).otherwise(0))


def merged_places(
    paths_df: DataFrame, group_keys: Sequence[str], path: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate ``kinds``, ``payloads``, ``merged_kind`` and whether any value is ``wrapped``, per group and ``path``.

    ``path`` is an array with one grouping key per entry in ``places``. ``aggregates`` are extra aggregates over
    ``kind``, which each row contributes once per path and type. Rows are weighted by ``alike``, or 1 if it is absent.
    """
    payload_count = (
        F.col("alike") if "alike" in paths_df.columns else F.lit(1).alias("alike")
    )
    presence_entries = F.transform(
        F.array_distinct(path),
        lambda key: F.struct(key.alias("path"), F.lit(None).alias("kind")),
    )
    type_entries = F.zip_with(
        path,
        "places.kind",
        lambda key, kind: F.struct(key.alias("path"), kind.alias("kind")),
    )
    non_null_kinds = F.array_remove("kinds", "null")
    merged_kind = (
        F.when(
            F.size(non_null_kinds) <= 1,
            F.coalesce(F.get(non_null_kinds, 0), F.lit("null")),
        )
        .when(non_null_kinds == F.lit(["float", "integer"]), "float")
        .otherwise("conflict")
    )
    return (
        paths_df.select(
            *group_keys,
            payload_count,
            F.inline(F.concat(presence_entries, type_entries)),
        )
        .groupBy(*group_keys, "path")
        .agg(
            F.sort_array(F.collect_set(F.nullif("kind", F.lit(WRAPPER_TAG)))).alias(
                "kinds"
            ),
            count_payloads(F.isnull("kind")).alias("payloads"),
            (F.count_if(F.col("kind") == WRAPPER_TAG) > 0).alias("wrapped"),
            *aggregates,
        )
        .withColumn("merged_kind", merged_kind)
    )


def infer_schemas(
    paths_df: DataFrame, group_keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Infer each group's schema from ``places``, formatting paths as strings such as ``$[].~:lines[]``.

    Ignoring nulls, ``merged_kind`` is the path's only type, ``float`` for mixed integers and floats, or else ``conflict``.
    """
    path_strings = F.transform(
        "places",
        lambda typed_path: F.concat(F.lit("$"), F.array_join(typed_path["steps"], "")),
    )
    return merged_places(paths_df, group_keys, path_strings).drop("wrapped")
