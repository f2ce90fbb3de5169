"""Read and write stored payloads with Spark's VARIANT functions.

A payload is verbose Transit JSON: field names are mostly keywords (``"~:size"``), a two-character
prefix encodes another type in a string, and an object whose only field starts with ``~#`` is a tagged
value. All readers here are strict: a type mismatch returns null instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.text import INSTANT_PATTERN, to_column, is_true, matches

# Serialization format constants.
DEFAULT_FORMAT = "transit_json_verbose"
KEYWORD_PREFIX = "~:"
TAG_PREFIX = "~#"
SCALAR_TAG = "'"
STRING_TYPES_BY_PREFIX = {
    "~:": "keyword",
    "~u": "uuid",
    "~f": "decimal",
    "~n": "bigint",
    "~t": "instant",
    "~r": "uri",
}
RESERVED_PREFIXES = ("~", "^", "`")

# Field names of a serialized error.
ERROR_CLASS = "~:ex/class"
ERROR_MESSAGE = "~:ex/message"
ERROR_DATA = "~:ex/data"
ERROR_CAUSE = "~:ex/cause"

Reader = Callable[[Column], Column]
"""Converts a VARIANT to a typed column."""
FormatReader = Callable[[Column], Column]
"""Decodes text in another format to a default-format payload, as text or bytes; returns null if it is corrupt."""

_END_SENTINEL = "end of payload 5f0c1e"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DEPTH_SCAN_THRESHOLD = 8

# Matches a field name, a string, a fractional number, an integer guaranteed to fit in 64 bits, or another scalar.
# The capture groups hold the parts retained in the skeleton.
_SKELETON_TOKEN_PATTERN = (
    rf"({_STRING_PATTERN}\s*+:)"
    r'|("(?:(?:~|\\u007[eE])(?:[^"\\]|\\u....|\\.))?)(?:[^"\\]++|\\.)*+(")'
    r"|-?[0-9]++(\.)[-+0-9eE]++"
    r"|-?[1-8]?[0-9]{1,18}(?![0-9eE])"
    r"|([-0-9][-+0-9eE]*+|false)"
)
# Captured parts are delimited by two control characters, which cannot occur in JSON, until converted back to scalars.
_SKELETON_REPLACEMENTS = {
    "\x02\x03": "0",
    "\x02.\x03": "0.5",
    "\x02false": "true",
    "\x02": "",
    "\x03": "",
}
# Matches a scalar or flat object and its consecutive duplicates in an array.
_REPEATED_ELEMENT_PATTERN = rf'({_STRING_PATTERN}|[-+.\w]++|\{{(?:[^"\[{{}}]++|{_STRING_PATTERN})*+\}})(?:,\s*+\1(?=\s*+[,\]]))*+'


def format_name(serialization: Column | str = "serialization") -> Column:
    """Return the row's serialization format, falling back to the default if it is null."""
    return F.coalesce(serialization, F.lit(DEFAULT_FORMAT))


def _eager_when(condition: Column, value: Column) -> Column:
    """Like ``when(condition, value)``, but always evaluate both so that Spark can reuse their common parse."""
    return F.get(F.array(value), F.when(condition, 0))


def _parse_with_sentinel(
    text: Column | str, serialization: Column | str | None
) -> Column:
    """Parse the payload in an array, followed by a sentinel. Spark's parser stops after the first value and
    would read ``404 not found`` as a number; the sentinel is second only if there is exactly one value.
    """
    text = to_column(text)
    if serialization is not None:
        text = F.when(format_name(serialization) == DEFAULT_FORMAT, text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def is_readable(
    text: Column | str, serialization: Column | str | None = None
) -> Column:
    """Whether the text is valid JSON without a repeated field, in a row of the standard format; never null.

    Spark's parser also refuses some huge payloads. ``wakeline.operators.oversized`` reads those.
    """
    return F.try_variant_get(
        _parse_with_sentinel(text, serialization), "$[1]", "string"
    ).eqNullSafe(_END_SENTINEL)


def parse(text: Column | str, serialization: Column | str | None = None) -> Column:
    """Parse the payload as a VARIANT, returning null if it is null or unreadable."""
    value = F.try_variant_get(
        _parse_with_sentinel(text, serialization), "$[0]", "variant"
    )
    return _eager_when(is_readable(text, serialization), value)


def null_if_unreadable(text: Column | str) -> Column:
    """Return the stored text, or null if it is unreadable."""
    return F.when(is_readable(text, "serialization"), to_column(text))


def get_field(value: Column, *path: str) -> Column:
    """Return the VARIANT at a nested field path. A missing field gives SQL null; JSON nulls are preserved."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in path), "variant"
    )


def may_contain(text: Column | str, substring: str) -> Column:
    """Prefilter cheaply to avoid most parsing: JSON can only contain a substring literally or as escape sequences."""
    return to_column(text).contains(substring) | to_column(text).contains(
        "\\u" if "/" not in substring else "\\"
    )


def as_map(value: Column) -> Column:
    """Convert a JSON object to a map of VARIANTs."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def elements(value: Column) -> Column:
    """Convert a JSON array to an array of VARIANTs."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object; never null."""
    return F.try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def get_tagged_value(value: Column, tag: str) -> Column:
    """Return the content of a value tagged ``~#tag``."""
    return F.when(
        F.array_size(F.map_keys(as_map(value))) == 1, get_field(value, TAG_PREFIX + tag)
    )


def unwrap_scalar(value: Column) -> Column:
    """Return a top-level scalar, unwrapping its tag if present."""
    return F.coalesce(get_tagged_value(value, SCALAR_TAG), value)


def get_single_argument(workflow_input: Column) -> Column:
    """Return a workflow's argument, or null unless its input is a single-element array."""
    arguments = elements(workflow_input)
    return F.when(F.array_size(arguments) == 1, F.get(arguments, 0))


def as_string(value: Column) -> Column:
    """Read a JSON string as stored, including any prefix."""
    return _eager_when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_integer(value: Column) -> Column:
    """Read a 64-bit integer written without a fraction or exponent."""
    return _eager_when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def as_keyword(value: Column) -> Column:
    """Read a keyword, stripping its prefix and keeping its namespace."""
    text = as_string(value)
    return F.when(text.startswith(KEYWORD_PREFIX), strip_prefix(text))


def as_decimal(value: Column, precision: int = 38, scale: int = 18) -> Column:
    """Read a ``~f`` decimal without an exponent, rounding half away from zero."""
    text = as_string(value)
    digits = F.when(matches(text, r"~f[+-]?[0-9]+(\.[0-9]+)?"), strip_prefix(text))
    return digits.try_cast(f"decimal({precision}, {scale})")


def as_date(value: Column) -> Column:
    """Read a date in ``yyyy-MM-dd`` format."""
    text = as_string(value)
    return F.when(matches(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text).try_cast(
        "date"
    )


def as_instant(value: Column) -> Column:
    """Read an ISO 8601 UTC timestamp such as ``2025-03-01T04:05:06Z``."""
    text = as_string(value)
    return F.when(matches(text, INSTANT_PATTERN), text).try_cast("timestamp")


def as_keywords(value: Column) -> Column:
    """Return an array's distinct keywords in ascending order, skipping other elements."""
    return F.sort_array(
        F.array_distinct(F.array_compact(F.transform(elements(value), as_keyword)))
    )


def strip_prefix(text: Column) -> Column:
    """Remove the two-character prefix from a string or field name."""
    return F.substr(text, F.lit(3))


def error_message() -> Column:
    """Return the row's error message, or the raw error text if it is unreadable or has no message."""
    return F.coalesce(
        as_string(get_field(parse("error", "serialization"), ERROR_MESSAGE)), "error"
    )


def count_opening_brackets(text: Column | str) -> Column:
    """Count opening brackets, an upper bound on the number of arrays and objects in the JSON text."""
    return F.regexp_count(text, F.lit(r"[\[{]"))


def _depth_delta(token: Column) -> Column:
    return F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def depth_bound(text: Column | str) -> Column:
    """Return a readable payload's nesting depth. With few opening brackets, use their count as an upper bound."""

    def track_depth(state: Column, bracket: Column) -> Column:
        depth = state["depth"] + _depth_delta(bracket)
        return F.struct(
            depth.alias("depth"), F.greatest(depth, state["deepest"]).alias("deepest")
        )

    brackets = F.split(
        F.regexp_replace(text, rf'{_STRING_PATTERN}|[^\[\]{{}}"]++', ""), ""
    )
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest"))
    count = count_opening_brackets(text)
    return F.when(count <= _DEPTH_SCAN_THRESHOLD, count).otherwise(
        F.aggregate(brackets, initial_state, track_depth)["deepest"]
    )


def to_skeleton(text: Column | str) -> Column:
    """Normalize a readable payload to a skeleton with the same paths and value types.

    Strings keep only their prefix and numbers only their type; consecutive equal flat array elements are
    deduplicated. Payloads that differ only in their values therefore usually share a skeleton.
    """
    skeleton = F.regexp_replace(text, _SKELETON_TOKEN_PATTERN, "\x02$1$2$3$4$5\x03")
    for placeholder, replacement in _SKELETON_REPLACEMENTS.items():
        skeleton = F.replace(skeleton, F.lit(placeholder), F.lit(replacement))
    return F.regexp_replace(skeleton, _REPEATED_ELEMENT_PATTERN, "$1")


def expand_levels(
    root: Column, get_children: Callable[[Column], Column], max_depth: Column
) -> Column:
    """Return an array of ``root`` and its descendants down to ``max_depth``, in breadth-first order.

    The traversal runs within a single row, so it needs no shuffle or extra job at any depth.
    Each level copies the visited nodes, so ``max_depth`` should be close to the actual depth.
    """

    def visit_level(state: Column, _: Column) -> Column:
        next_state = F.struct(
            F.flatten(
                F.transform(state["level"], lambda node: get_children(node))
            ).alias("level"),
            F.concat(state["seen"], state["level"]).alias("seen"),
        )
        return F.when(F.array_size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = F.struct(
        F.array(root).alias("level"), F.array_repeat(root, 0).alias("seen")
    )
    return F.aggregate(
        F.sequence(F.lit(0), max_depth),
        initial_state,
        visit_level,
        lambda state: state["seen"],
    )


def escape_string(text: Column | str) -> Column:
    """Escape plain text for storage by prepending ``~`` if it starts with a reserved character."""
    text = to_column(text)
    return F.when(
        text.substr(1, 1).isin(*RESERVED_PREFIXES), F.concat(F.lit("~"), text)
    ).otherwise(text)


def with_tag(tag: str, content: Column) -> Column:
    """Build a tagged value for :func:`write_object`; null content stays null."""
    return F.when(content.isNotNull(), F.struct(content.alias(TAG_PREFIX + tag)))


def write_object(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a JSON object, preserving their order and including nulls."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def write_error(message: str) -> Column:
    """Serialize an error that contains only a message."""
    return write_object({ERROR_MESSAGE: F.lit(message)})


def write_input(argument: Column | str) -> Column:
    """Build a workflow's input by wrapping a serialized argument in a JSON array."""
    return F.concat(F.lit("["), F.coalesce(argument, F.lit("null")), F.lit("]"))


def _exclude_members(members: Column, names: list[str]) -> Column:
    """Remove the named members from a string of JSON object members, each preceded by a comma."""
    tokens = F.regexp_extract_all(
        members,
        F.lit(rf',\s*+{_STRING_PATTERN}|{_STRING_PATTERN}|[^\[\]{{}}",]++|.'),
        0,
    )

    def scan_token(state: Column, token: Column) -> Column:
        """Record in ``switches`` the token indices where a range of excluded members begins or ends."""
        depth = state["depth"]
        index = state["index"]
        boundaries = state["switches"]
        is_excluded = is_true(
            F.try_parse_json(F.substr(token, F.lit(2))).cast("string").isin(names)
        )
        is_boundary = F.when(
            (depth == 0) & token.startswith(","),
            is_excluded != (F.size(boundaries) % 2 == 1),
        )
        return F.struct(
            (depth + _depth_delta(token)).alias("depth"),
            (index + 1).alias("index"),
            F.when(is_boundary, F.array_append(boundaries, index))
            .otherwise(boundaries)
            .alias("switches"),
        )

    def filter_tokens(state: Column) -> Column:
        return F.filter(
            tokens,
            lambda _, index: F.size(
                F.filter(state["switches"], lambda boundary: boundary <= index)
            )
            % 2
            == 0,
        )

    initial_state = F.struct(
        F.lit(0).alias("depth"),
        F.lit(0).alias("index"),
        F.array().cast("array<int>").alias("switches"),
    )
    return F.array_join(
        F.aggregate(tokens, initial_state, scan_token, filter_tokens), ""
    )


def set_fields(
    text: Column | str,
    fields: Mapping[str, Column],
    is_readable: Callable[[Column | str], Column] = is_readable,
) -> Column:
    """Add or replace fields in a serialized object; return null if the text is not a readable object.

    Other members are preserved verbatim, because parsing and reserializing would turn ``1.0`` into ``1``.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    members = F.concat(F.lit(","), F.substr(trimmed, F.lit(2), F.length(trimmed) - 2))
    may_replace = F.array_contains(
        F.array(*(may_contain(text, name) for name in fields)), True
    )
    other_members = F.when(
        may_replace, _exclude_members(members, list(fields))
    ).otherwise(members)
    other_members = F.when(trimmed.startswith("{") & is_readable(text), other_members)
    separator = F.when(other_members.contains('"'), ",").otherwise("")
    return F.concat(
        F.lit("{"),
        F.substr(other_members, F.lit(2)),
        separator,
        F.substr(write_object(fields), F.lit(2)),
    )


def from_base64(text: Column) -> Column:
    """Decode standard padded base64 without whitespace; return null for any other text."""
    is_valid = matches(text, "[A-Za-z0-9+/]*+={0,2}") & (F.octet_length(text) % 4 == 0)
    return F.when(is_valid, F.unbase64(text))


def decode_text(text: Column | str, readers: Mapping[str, FormatReader]) -> Column:
    """Decode a payload with the reader for the row's format; null if there is none or the result is invalid UTF-8."""
    return F.try_validate_utf8(_apply_format_reader(text, readers))


def _apply_format_reader(
    text: Column | str, readers: Mapping[str, FormatReader]
) -> Column:
    """Like :func:`decode_text`, but without UTF-8 validation."""
    branches = (
        F.when(format_name() == name, reader(to_column(text)).cast("string"))
        for name, reader in readers.items()
    )
    return F.coalesce(*branches, F.lit(None).cast("string"))
