"""Extract leaves, typed fields, tags and boxed objects from schemaless payloads, and convert their formats."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.payload import (
    RESERVED_PREFIXES,
    KEYWORD_PREFIX,
    TAG_PREFIX,
    SCALAR_TAG,
    FormatReader,
)
from wakeline.functions.text import is_true
from wakeline.operators import oversized
from wakeline.operators.oversized import JsonNumber, parse_json, iter_values

# A value with no tag of its own is serialized as a boxed object with these fields.
BOX_TAG = "java-object"
BOX_CLASS_KEY = "~:java-object/class"
BOX_REPR_KEY = "~:java-object/repr"

# In JSON, an unescaped quote before a tilde can only open a string.
_OPENING_QUOTE_PATTERN = r'(?<!\\)"(?=~)'
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_TAG_NAME_PATTERN = rf'{_OPENING_QUOTE_PATTERN}(~#{_STRING_CONTENT_PATTERN})"\s*+:'
_TAG_PREFIX_PATTERN = rf'{_OPENING_QUOTE_PATTERN}(~(?:[^~^`"\\]|\\u....|\\.))(?={_STRING_CONTENT_PATTERN}"(?!\s*+:))'

_LEAF_SCHEMA = (
    "path array<string>, tag string, json_type string, text string, number double"
)


def find_unreadable_payloads(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return non-null payloads that cannot be parsed, with their text, format and a ``reason``."""
    reason = F.when(
        F.col("serialization") != payload.DEFAULT_FORMAT, "foreign_format"
    ).otherwise("invalid_json")
    regular_df, _ = oversized.split(df.select(*keys, column, "serialization"), column)
    unreadable_df = regular_df.filter(
        F.isnotnull(column) & ~payload.is_readable(column, "serialization")
    )
    return unreadable_df.withColumn("reason", reason)


def _make_node(value: Column, path: Column, tag: Column, is_content: Column) -> Column:
    return F.struct(
        value.alias("value"),
        path.alias("path"),
        tag.alias("tag"),
        is_content.alias("is_content"),
    )


def _child_nodes(node: Column) -> Column:
    """Return a node's direct children. A tag adds no path segment and is inherited by its descendants."""
    value = node["value"]
    path = node["path"]
    tag = node["tag"]

    def make_field_node(entry: Column, is_only_field: Column) -> Column:
        name = entry["key"]
        bare_name = payload.strip_prefix(name)
        is_tag = name.startswith(TAG_PREFIX) & is_only_field
        child_tag = F.when(bare_name == SCALAR_TAG, tag).otherwise(bare_name)
        segment = F.when(name.startswith(KEYWORD_PREFIX), bare_name).otherwise(name)
        return F.when(
            is_tag, _make_node(entry["value"], path, child_tag, bare_name != SCALAR_TAG)
        ).otherwise(
            _make_node(entry["value"], F.array_append(path, segment), tag, F.lit(False))
        )

    def make_element_node(element: Column, index: Column) -> Column:
        return _make_node(
            element, F.array_append(path, index.cast("string")), tag, F.lit(False)
        )

    def make_field_nodes(entries: Column) -> Column:
        return F.transform(
            entries, lambda entry: make_field_node(entry, F.size(entries) == 1)
        )

    return F.coalesce(
        F.transform(F.array(F.map_entries(payload.as_map(value))), make_field_nodes)[0],
        F.transform(payload.elements(value), make_element_node),
        F.array(),
    )


def _explode_nodes(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Explode each non-null payload into one row per ``value`` at any depth, with its ``path``.

    ``tag`` is the innermost enclosing tag, and ``is_content`` indicates whether the value is that
    tag's entire content. An unreadable payload produces one row with a null value.
    """
    root = _make_node(
        F.col("value"),
        F.array().cast("array<string>"),
        F.lit(None).cast("string"),
        F.lit(False),
    )
    max_depth = F.when(
        payload.is_readable(column, "serialization"), payload.depth_bound(column)
    ).otherwise(0)
    return (
        df.filter(F.isnotnull(column))
        .select(
            *keys,
            payload.parse(column, "serialization").alias("value"),
            max_depth.alias("levels"),
        )
        .select(
            *keys, F.inline(payload.expand_levels(root, _child_nodes, F.col("levels")))
        )
    )


def _parse_oversized_leaves(text: str) -> Iterator[tuple]:
    """Yield the leaves :func:`_explode_nodes` would reach, tracking paths as linked lists to share prefixes."""
    stack = [(parse_json(text), None, None)]
    while stack:
        value, linked_path, tag = stack.pop()
        if value and isinstance(value, list):
            stack.extend(
                (child, (linked_path, str(index)), tag)
                for index, child in enumerate(value)
            )
        elif value and isinstance(value, dict):
            for name, child in value.items():
                if len(value) == 1 and name.startswith(TAG_PREFIX):
                    stack.append(
                        (
                            child,
                            linked_path,
                            tag if name[2:] == SCALAR_TAG else name[2:],
                        )
                    )
                else:
                    stack.append(
                        (child, (linked_path, name.removeprefix(KEYWORD_PREFIX)), tag)
                    )
        else:
            path = []
            while linked_path:
                linked_path, segment = linked_path
                path.append(segment)
            json_type = {
                type(None): "VOID",
                bool: "BOOLEAN",
                str: "STRING",
                JsonNumber: "DOUBLE",
            }.get(type(value), "ARRAY")
            text_value = value if json_type == "STRING" else str(value).lower()
            yield path[::-1], tag, json_type, text_value, (
                float(value) if json_type == "DOUBLE" else None
            )


def flatten_payloads(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Flatten each non-null payload into one typed row per leaf. Unreadable payloads get kind ``unreadable``."""
    value = F.col("value")
    text = F.col("text")
    json_type = F.col("json_type")
    child_count = F.coalesce(
        F.array_size(F.map_keys(payload.as_map(value))),
        F.array_size(payload.elements(value)),
    )
    regular_df, oversized_df = oversized.split(
        df.select(*keys, column, "serialization"), column
    )
    scalar_columns = {
        "json_type": F.schema_of_variant(value),
        "text": F.try_variant_get(value, "$", "string"),
        "number": F.when(
            F.schema_of_variant(value) != "STRING",
            F.try_variant_get(value, "$", "double"),
        ),
    }
    leaves = _explode_nodes(regular_df, column, keys).filter(
        F.coalesce(child_count, F.lit(0)) == 0
    )
    leaves = leaves.withColumns(scalar_columns).drop("value", "is_content")
    if oversized_df is not None:
        leaves = leaves.unionByName(
            oversized.explode_payloads(
                oversized_df.select(*keys, column),
                column,
                _LEAF_SCHEMA,
                _parse_oversized_leaves,
            )
        )
    is_string = json_type == "STRING"
    prefix = text.substr(1, 2)
    prefix_kind = F.coalesce(
        *(
            F.when(prefix == type_prefix, kind)
            for type_prefix, kind in payload.STRING_TYPES_BY_PREFIX.items()
        )
    )
    kind = (
        F.when(is_string, F.coalesce(prefix_kind, F.lit("string")))
        .when(json_type.isNull(), "unreadable")
        .when(json_type == "VOID", "null")
        .when(json_type == "BOOLEAN", "boolean")
        .when(json_type.startswith("OBJECT") | json_type.startswith("ARRAY"), "empty")
        .otherwise("number")
    )
    text_value = (
        F.when(is_string & prefix_kind.isNotNull(), payload.strip_prefix(text))
        .when(
            is_string & prefix.isin(["~" + reserved for reserved in RESERVED_PREFIXES]),
            F.substr(text, F.lit(2)),
        )
        .when(json_type.isin("STRING", "BOOLEAN"), text)
    )
    return leaves.select(
        *keys,
        "path",
        "tag",
        kind.alias("kind"),
        text_value.alias("text_value"),
        F.when(kind == "number", F.col("number")).alias("number_value"),
    )


def make_tag_reader(readers: Mapping[str, payload.Reader], tag: str) -> payload.Reader:
    """Build a reader that unwraps values with ``tag`` and applies the matching entry in ``readers``.

    If the tag has no reader, its content is returned as JSON text instead of raising an error.
    """
    reader = readers.get(tag, F.to_json)
    return lambda value: reader(payload.get_tagged_value(value, tag))


def parse_typed_inputs(
    workflows: DataFrame, columns: Mapping[str, tuple[str, payload.Reader]]
) -> DataFrame:
    """Parse workflow arguments into typed columns; ``columns`` maps each column name to a field and its reader.

    ``input_ok`` indicates whether the input is a readable array containing exactly one object. A missing
    field or type mismatch produces null in that column only.
    """
    regular_df, oversized_df = oversized.split(
        workflows.select("workflow_id", "input", "serialization"), "input"
    )
    parsed_df = regular_df.select(
        "workflow_id", payload.parse("input", "serialization").alias("input")
    )
    arguments = parsed_df.select(
        "workflow_id", payload.get_single_argument(F.col("input")).alias("argument")
    )
    if oversized_df is not None:
        arguments = arguments.union(
            oversized_df.select(
                "workflow_id", oversized.pick("input", oversized.SOLE_ARGUMENT)
            )
        )
    return arguments.select(
        "workflow_id",
        payload.is_object(F.col("argument")).alias("input_ok"),
        *(
            reader(payload.get_field(F.col("argument"), field)).alias(name)
            for name, (field, reader) in columns.items()
        ),
    )


def _count_oversized_tags(text: str) -> Iterator[tuple[str, int]]:
    tag_counts: Counter[str] = Counter()
    for value in iter_values(text):
        if isinstance(value, dict):
            tag_counts.update(name for name in value if name.startswith(TAG_PREFIX))
        elif (
            isinstance(value, str)
            and value.startswith("~")
            and value[1:2] not in ("", *RESERVED_PREFIXES)
        ):
            tag_counts[value[:2]] += 1
    yield from tag_counts.items()


def count_tags(df: DataFrame, column: str, group_key: str) -> DataFrame:
    """Count each type tag's ``occurrences`` in readable payloads and the ``payloads`` containing it, per ``group_key``.

    A tag is a field name that starts with ``~#`` or the two-character prefix of a string value.
    Payloads are reserialized first to normalize character escapes.
    """
    regular_df, oversized_df = oversized.split(
        df.select(group_key, column, "serialization"), column
    )
    may_contain_tag = F.col(column).rlike(
        rf"\\u|{_TAG_NAME_PATTERN}|{_TAG_PREFIX_PATTERN}"
    )
    normalized_json = F.to_json(payload.parse(column, "serialization"))
    escaped_tags = F.concat(
        *(
            F.regexp_extract_all("compact", F.lit(pattern))
            for pattern in (_TAG_NAME_PATTERN, _TAG_PREFIX_PATTERN)
        )
    )
    unescaped_tag = F.try_parse_json(F.concat(F.lit('"'), "tag", F.lit('"'))).cast(
        "string"
    )
    # Explode the distinct tags (for the payload count) followed by all tags (for the occurrence count).
    distinct_tags = F.array_distinct("tags")
    is_distinct_entry = F.col("index") < F.col("kinds")
    tag_counts = (
        regular_df.filter(may_contain_tag)
        .select(group_key, normalized_json.alias("compact"))
        .select(group_key, escaped_tags.alias("tags"))
        .select(
            group_key,
            F.size(distinct_tags).alias("kinds"),
            F.posexplode(F.concat(distinct_tags, "tags")).alias("index", "tag"),
        )
        .groupBy(group_key, "tag")
        .agg(
            F.count_if(~is_distinct_entry).alias("occurrences"),
            F.count_if(is_distinct_entry).alias("payloads"),
        )
        .withColumn("tag", unescaped_tag)
    )
    if oversized_df is None:
        return tag_counts
    oversized_counts = oversized.explode_payloads(
        oversized_df.select(group_key, column),
        column,
        "tag string, occurrences long",
        _count_oversized_tags,
    )
    combined_counts = tag_counts.union(
        oversized_counts.withColumn("payloads", F.lit(1))
    )
    return combined_counts.groupBy(group_key, "tag").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "payloads"))
    )


def _parse_oversized_boxed_objects(text: str) -> Iterator[tuple]:
    for value in iter_values(text):
        if isinstance(value, dict) and value.keys() == {TAG_PREFIX + BOX_TAG}:
            content = (
                value[TAG_PREFIX + BOX_TAG]
                if isinstance(value[TAG_PREFIX + BOX_TAG], dict)
                else {}
            )
            yield tuple(
                content[name] if type(content.get(name)) is str else None
                for name in (BOX_CLASS_KEY, BOX_REPR_KEY)
            )


def find_boxed_objects(
    workflows: DataFrame, steps: DataFrame, known_classes: Sequence[str]
) -> DataFrame:
    """Find boxed host objects in all outputs and flag those a reader with ``known_classes`` can reconstruct.

    ``function_id`` is null for workflow-level outputs.
    """
    keys = ["workflow_id", "function_id"]
    outputs = steps.select(*keys, "output", "serialization").unionByName(
        workflows.select("workflow_id", "output", "serialization"),
        allowMissingColumns=True,
    )
    regular_df, oversized_df = oversized.split(
        outputs.filter(payload.may_contain("output", BOX_TAG)), "output"
    )
    boxed_class, boxed_repr = (
        payload.as_string(payload.get_field(F.col("value"), name))
        for name in (BOX_CLASS_KEY, BOX_REPR_KEY)
    )
    boxed_df = _explode_nodes(regular_df, "output", keys).filter(
        F.col("is_content") & (F.col("tag") == BOX_TAG)
    )
    boxed_df = boxed_df.select(
        *keys, boxed_class.alias("boxed_class"), boxed_repr.alias("repr")
    )
    if oversized_df is not None:
        schema = "boxed_class string, repr string"
        boxed_df = boxed_df.union(
            oversized.explode_payloads(
                oversized_df.select(*keys, "output"),
                "output",
                schema,
                _parse_oversized_boxed_objects,
            )
        )
    return (
        boxed_df.groupBy(*boxed_df.columns)
        .agg(F.count("*").alias("boxes"))
        .withColumn(
            "reconstructable", is_true(F.col("boxed_class").isin(list(known_classes)))
        )
    )


def decode_by_format(
    workflows: DataFrame, steps: DataFrame, readers: Mapping[str, FormatReader]
) -> DataFrame:
    """Decode all workflow and step payloads to the default format, using the reader for each row's format.

    ``state`` is ``decoded``; ``opaque`` if the reader's output is not a valid payload; ``unreadable``
    if the reader failed or a default-format payload is malformed; or ``no_reader``. The ``decoded``
    column is set only on success. The default format needs no entry in ``readers``.
    """
    readers = {payload.DEFAULT_FORMAT: lambda text: text, **readers}
    workflow_payloads = workflows.unpivot(
        ["workflow_id", "serialization"], ["input", "output", "error"], "part", "text"
    )
    step_payloads = steps.unpivot(
        ["workflow_id", "function_id", "serialization"],
        ["output", "error"],
        "part",
        "text",
    )
    format_name = payload.format_name()
    failure_state = (
        F.when(~format_name.isin(*readers), "no_reader")
        .when(
            (format_name == payload.DEFAULT_FORMAT)
            | payload._apply_format_reader("text", readers).isNull(),
            "unreadable",
        )
        .otherwise("opaque")
    )
    decoded_df = (
        step_payloads.unionByName(workflow_payloads, allowMissingColumns=True)
        .filter(F.isnotnull("text"))
        .withColumns(
            {
                "format_name": format_name,
                "state": failure_state,
                "decoded": payload.decode_text("text", readers),
            }
        )
        .withColumn("serialization", F.lit(payload.DEFAULT_FORMAT))
    )
    regular_df, oversized_df = oversized.split(decoded_df.drop("text"), "decoded")
    validated_df = regular_df.withColumn(
        "decoded", payload.null_if_unreadable("decoded")
    )
    validated_df = (
        validated_df if oversized_df is None else validated_df.union(oversized_df)
    )
    state = F.when(F.isnull("decoded"), F.col("state")).otherwise("decoded")
    return validated_df.select(
        "workflow_id",
        "function_id",
        "part",
        "format_name",
        state.alias("state"),
        "decoded",
    )


def convert_format(df: DataFrame, readers: Mapping[str, FormatReader]) -> DataFrame:
    """Convert workflow or step payloads to the default format where possible, and add an ``outcome`` column.

    The outcome is ``standard``, ``no_reader``, ``damaged`` if any payload in the row cannot be decoded, or
    ``converted``. Only converted rows change; they get the decoded text verbatim, even if it is invalid JSON.
    """
    payload_columns = [
        column for column in ("input", "output", "error") if column in df.columns
    ]
    decoded_columns = {column: F.col("_decoded")[column] for column in payload_columns}
    decode_failures = F.array(
        *(
            F.isnotnull(column) & text.isNull()
            for column, text in decoded_columns.items()
        )
    )
    outcome = (
        F.when(payload.format_name() == payload.DEFAULT_FORMAT, "standard")
        .when(~payload.format_name().isin(list(readers)), "no_reader")
        .when(F.array_contains(decode_failures, True), "damaged")
        .otherwise("converted")
    )
    updates = {**decoded_columns, "serialization": F.lit(payload.DEFAULT_FORMAT)}
    is_converted = F.col("outcome") == "converted"
    return (
        df.withColumn(
            "_decoded",
            F.struct(
                *(
                    payload.decode_text(column, readers).alias(column)
                    for column in payload_columns
                )
            ),
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(is_converted, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("_decoded")
    )
