"""Fallback parsing for valid payloads that exceed the size limits of Spark's JSON parser.

The limits are 1,000 nesting levels, 1,000 digits per number, 50,000 characters per field name and 20
million per string. Oversized payloads are rare, so operators parse only these in Python on the executors
and read all others as VARIANT. Use :func:`split` to process whole payloads. To extract fields, use
:func:`pick` or :func:`error_message`, which are evaluated only on the rows that the query returns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BooleanType, DataType, MapType, StringType, StructType

from wakeline.functions import payload
from wakeline.functions.text import to_column, is_true
from wakeline.plans.scratch import materialize

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN_PATTERN = re.compile(
    rf'[ \t\r\n]*(?:([\[\]{{}},:"])|(true|false|null)|({_NUMBER_PATTERN}))'
)
_LITERALS = {"true": True, "false": False, "null": None}
_ROWS_PER_BATCH = 1000

# Thresholds slightly below the limits of Spark's JSON parser.
_LEVELS = 990
_NUMBER_LENGTH = 990
_NAME_LENGTH = 49_000
_MISSING = Ellipsis
_SERIALISED_VALUE_SCHEMA = (
    StructType().add("json", StringType()).add("string", StringType())
)
_EXTRACTED_VALUE_SCHEMA = (
    StructType()
    .add("value", _SERIALISED_VALUE_SCHEMA)
    .add("members", MapType(StringType(), _SERIALISED_VALUE_SCHEMA))
)

SOLE_ARGUMENT = None
"""Path segment that selects the only argument in a workflow's stored input."""


class JsonNumber(str):
    """A JSON number preserved as its source text."""


class JsonObject(dict):
    """A JSON object that records its ``span`` in the source text."""

    span: slice


class JsonArray(list):
    """A JSON array that records its ``span`` in the source text."""

    span: slice


def _tokenize(text: str) -> Iterator[tuple[str, object, int]]:
    """Yield ``(token, scalar value, end offset)`` tuples, finishing with an ``end`` token.

    The token is the punctuation character, a double quote for strings, or empty for other scalars.
    """
    at, end = 0, len(text.rstrip(" \t\r\n"))
    while at < end:
        if not (match := _TOKEN_PATTERN.match(text, at)):
            raise ValueError(f"no JSON at {at}")
        token, literal, number = match.groups("")
        value = _LITERALS[literal] if literal else JsonNumber(number)
        at = match.end()
        if token == '"':
            value, at = json.decoder.scanstring(text, at)
        yield token, value, at
    yield "end", None, at


def parse_json(text: str) -> object:
    """One JSON value of any size. Invalid text and a repeated field raise ``ValueError``."""
    tokens, root = _tokenize(text), []
    stack: list = [root]
    token, value, at = next(tokens)
    while True:
        parent, name = stack[-1], None
        if isinstance(parent, dict):
            if token != '"' or value in parent or next(tokens)[0] != ":":
                raise ValueError(f"no new field at {at}")
            name, (token, value, at) = value, next(tokens)
        if token not in ("", '"', "[", "{"):
            raise ValueError(f"no value at {at}")
        if opens_container := token in ("[", "{"):
            stack.append(value := JsonArray() if token == "[" else JsonObject())
            value.span = slice(at - 1, None)
        if name is None:
            parent.append(value)
        else:
            parent[name] = value

        token, value, at = next(tokens)
        while len(stack) > 1 and token == ("}" if isinstance(stack[-1], dict) else "]"):
            container = stack.pop()
            container.span = slice(container.span.start, at)
            opens_container, (token, value, at) = False, next(tokens)
        if opens_container:
            continue
        if token != ("," if len(stack) > 1 else "end"):
            raise ValueError(f"unexpected text at {at}")
        if token == "end":
            return root[0]
        token, value, at = next(tokens)


def _is_valid_json(text: str) -> bool:
    try:
        parse_json(text)
    except ValueError:
        return False
    return True


def _is_suspect(text: Column | str, serialization: Column | str | None) -> Column:
    """Check whether Spark cannot parse the payload and a parser size limit could be the cause. Never null."""
    length = F.octet_length(text)
    is_large = (
        (length > _NAME_LENGTH)
        | (payload.count_opening_brackets(text) > _LEVELS)
        | to_column(text).rlike("[0-9]{300}")
    )
    is_default_format = (
        F.lit(True)
        if serialization is None
        else payload.format_name(serialization) == payload.DEFAULT_FORMAT
    )
    return is_true(
        F.when(
            (length > _NUMBER_LENGTH) & is_default_format & is_large,
            ~payload.is_readable(text),
        )
    )


def split(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those that Spark parses or rejects correctly and those with valid oversized payloads.

    The second result is None if there are no oversized candidates. This eagerly scans the ``name`` column.
    """
    is_candidate = _is_suspect(name, "serialization")
    if rows.where(is_candidate).isEmpty():
        return rows, None
    candidates = materialize(
        rows.where(is_candidate).withColumn(
            "_valid", F.udf(_is_valid_json, "boolean", useArrow=True)(name)
        )
    )
    regular_df = rows.where(~is_candidate).union(
        candidates.where("NOT _valid").drop("_valid")
    )
    return regular_df, candidates.where("_valid").drop("_valid")


def _replace_lone_surrogates(value: object) -> object:
    """Encode strings as UTF-8, replacing lone surrogates with a question mark to match the JVM."""
    if isinstance(value, list | tuple):
        return type(value)(map(_replace_lone_surrogates, value))
    return value.encode(errors="replace") if isinstance(value, str) else value


def explode_payloads(
    rows: DataFrame, name: str, schema: str, read: Callable[[str], Iterable[tuple]]
) -> DataFrame:
    """Replace the payload column with the ``schema`` columns, emitting one row per tuple from ``read(text)``."""
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    output_schema = StructType([*rows.drop(name).schema, *added_schema])

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch[name]):
                records = iter(read(text.as_py()))
                while chunk := list(islice(records, _ROWS_PER_BATCH)):
                    passthrough_columns = (
                        batch.drop_columns(name).take([row_index] * len(chunk)).columns
                    )
                    added_columns = [
                        pa.array(_replace_lone_surrogates(list(values)), dtype)
                        for values, dtype in zip(zip(*chunk), arrow_types)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*passthrough_columns, *added_columns], output_schema.names
                    )

    return rows.mapInArrow(explode_batches, output_schema)


def iter_values(text: str) -> Iterator[object]:
    """Yield every value in a payload, at any depth."""
    stack = [parse_json(text)]
    while stack:
        yield (value := stack.pop())
        stack.extend(
            value.values()
            if isinstance(value, dict)
            else value if isinstance(value, list) else ()
        )


def _apply_fallback_udf(
    text: Column | str,
    serialization: Column | str | None,
    kind: DataType,
    read: Callable[[object, str], object],
) -> Column:
    """Apply ``read(parsed, text)`` to valid oversized payloads and return null for all others.

    Payloads that are not oversized candidates are sent to Python as nulls.
    """
    arrow_type = to_arrow_type(kind)

    def read_payload(text: str | None) -> object:
        try:
            parsed = parse_json(text or "")
        except ValueError:
            return None
        return read(parsed, text)

    @F.arrow_udf(kind)
    def read_oversized(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array([read_payload(text) for text in texts.to_pylist()], arrow_type)

    return read_oversized(F.when(_is_suspect(text, serialization), to_column(text)))


def _get_at_path(value: object, path: Sequence[str | None]) -> object:
    for segment in path:
        if segment is SOLE_ARGUMENT:
            value = (
                value[0] if isinstance(value, list) and len(value) == 1 else _MISSING
            )
        else:
            value = (
                value.get(segment, _MISSING) if isinstance(value, dict) else _MISSING
            )
    return value


def is_readable(
    text: Column | str, serialization: Column | str | None = None
) -> Column:
    """Check whether a payload can be parsed, extending ``payload.is_readable`` to payloads of any size."""
    fallback_result = _apply_fallback_udf(
        text, serialization, BooleanType(), lambda *_: True
    )
    return payload.is_readable(text, serialization) | fallback_result.isNotNull()


def readable_text_or_null(text: Column | str) -> Column:
    """Return the stored text of a payload of any size, or null if it cannot be parsed."""
    return F.when(is_readable(text, "serialization"), to_column(text))


def error_message() -> Column:
    """Extract the message from an error of any size, or return its raw text if it is unreadable or has no message."""

    def extract_message(error: object, _: str) -> object:
        return (
            _replace_lone_surrogates(message)
            if type(message := _get_at_path(error, [payload.ERROR_MESSAGE])) is str
            else None
        )

    return F.coalesce(
        _apply_fallback_udf("error", "serialization", StringType(), extract_message),
        payload.error_message(),
    )


def _serialise_value(value: object, text: str) -> dict[str, object]:
    """Serialise a value parsed from ``text``, using the ``string`` field for strings and ``json`` otherwise."""
    if isinstance(value, JsonObject | JsonArray):
        return {"json": text[value.span]}
    if isinstance(value, JsonNumber):
        return {
            "json": (
                value
                if len(value) <= _NUMBER_LENGTH
                else f"{float(value):.17e}".replace("inf", "1e999")
            )
        }
    return (
        {"string": _replace_lone_surrogates(value)}
        if isinstance(value, str)
        else {"json": json.dumps(value)}
    )


def _to_variant(serialised: Column) -> Column:
    as_bytes = serialised["json"].cast("binary").cast("variant")
    return F.coalesce(
        serialised["string"].cast("variant"),
        F.try_parse_json(serialised["json"]),
        as_bytes,
    )


def pick(
    text: Column | str, *path: str | None, serialization: Column | str | None = None
) -> Column:
    """Extract the value at ``path`` from a payload of any size as a VARIANT, or null if it is missing.

    Each path segment is a field name or ``SOLE_ARGUMENT``; an empty path selects the whole payload.
    If Spark cannot parse an array, or an object nested in the extracted one, its JSON text is returned
    as bytes so that no data is lost. Use a longer path to access its contents.
    """

    def extract_value(parsed: object, text: str) -> dict[str, object] | None:
        if isinstance(value := _get_at_path(parsed, path), dict):
            return {
                "members": [
                    (_replace_lone_surrogates(name), _serialise_value(member, text))
                    for name, member in value.items()
                ]
            }
        return None if value is _MISSING else {"value": _serialise_value(value, text)}

    native_result = payload.parse(text, serialization)
    for segment in path:
        native_result = (
            payload.get_single_argument(native_result)
            if segment is SOLE_ARGUMENT
            else payload.get_field(native_result, segment)
        )
    fallback_result = _apply_fallback_udf(
        text, serialization, _EXTRACTED_VALUE_SCHEMA, extract_value
    )
    as_object = F.to_variant_object(
        F.transform_values(
            fallback_result["members"], lambda _, member: _to_variant(member)
        )
    )
    return F.coalesce(native_result, _to_variant(fallback_result["value"]), as_object)


def get_output_field(name: str, output: Column | str = "output") -> Column:
    """Extract a top-level field from an output payload of any size."""
    return pick(
        F.when(payload.may_contain(output, name), to_column(output)),
        name,
        serialization="serialization",
    )
