"""Convert payloads to typed columns using their inferred schemas.

A source's *shape* is its set of field paths and their merged kinds. Objects become structs, arrays and sets
become arrays, and scalars map to SQL types. If kinds conflict or a tag has no reader, the column falls back to
a VARIANT holding the original value. If a value still cannot be represented exactly, such as a 50-digit decimal
or an invalid date, the entire raw payload is preserved in ``stored_text``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.payload import KEYWORD_PREFIX, TAG_PREFIX
from wakeline.functions.text import is_true, matches
from wakeline.operators.payload_schemas import ARRAY_ELEMENT, merged_places

MAX_FIELD_PATHS = 200
MAX_NESTING_DEPTH = 8

_SET_TAG = TAG_PREFIX + "set"
# Matches numbers and timestamps that may exceed the precision or exponent range of their SQL types, and strings
# with an unknown prefix, which would be indistinguishable from plain text after conversion.
_MAYBE_INEXACT_PATTERN = r'[0-9.]{16}|\.[0-9]{7}|[0-9][eE][+-]?[0-9]{3,}\s*(?:[,\]}]|\z)|"~[^~^`:#ufntr]|"\\u007[eE]'


def _strip_prefix(value: Column) -> Column:
    return payload.strip_prefix(payload.as_string(value))


def _unescape_text(value: Column) -> Column:
    return F.regexp_replace(payload.as_string(value), r"\A~(?=[~^`])", "")


def _parse_big_integer(value: Column) -> Column:
    digits = _strip_prefix(value)
    return F.when(matches(digits, "-?[0-9]+"), digits).try_cast("decimal(38, 0)")


_SCALAR_READERS: dict[str, payload.Reader] = {
    "integer": payload.as_integer,
    "float": lambda value: value.try_cast("double"),
    "boolean": lambda value: value.try_cast("boolean"),
    "string": _unescape_text,
    "null": payload.as_string,
    "keyword": _strip_prefix,
    "uuid": _strip_prefix,
    "uri": _strip_prefix,
    "decimal": payload.as_decimal,
    "bigint": _parse_big_integer,
    "instant": lambda value: payload.as_instant(_strip_prefix(value).cast("variant")),
}


def shapes(
    walked_df: DataFrame, group_cols: Sequence[str], most_places: int = MAX_FIELD_PATHS
) -> DataFrame:
    """Return each group's ``shape``, an ``is_partial`` flag, and a ``table_name`` shared by identical shapes.

    A shape is limited to the ``most_places`` most frequent field paths within ``MAX_NESTING_DEPTH``, since objects
    keyed by ID have unbounded fields. Deeper values stay VARIANTs, and rows with a partial shape keep their raw text.
    """
    paths_df = merged_places(walked_df, group_cols, F.col("places.steps")).filter(
        F.size("path") <= MAX_NESTING_DEPTH
    )
    # A path is never more frequent than its parent, so the parent always ranks first.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            F.desc("payloads"), F.size("path"), "path"
        )
    )
    retained_field = F.when(
        F.col("rank") <= most_places, F.struct("path", "merged_kind", "wrapped")
    )
    return (
        paths_df.withColumn("rank", rank)
        .filter(F.col("rank") <= most_places + 1)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(retained_field)).alias("shape"),
            (F.max("rank") > most_places).alias("is_partial"),
        )
        .withColumn(
            "table_name",
            F.expr(
                "'shape_' || left(sha2(to_json(struct(shape, is_partial)), 256), 16)"
            ),
        )
    )


def _sanitize_column_names(fields: Iterable[str]) -> list[str]:
    """Return column names that need no SQL quoting and are unique regardless of case."""
    names: list[str] = []
    for field in fields:
        name = (
            re.sub(r"[^a-z0-9]+", "_", field.removeprefix(KEYWORD_PREFIX)[:100].lower())
            or "_"
        )
        while name in names:
            name += "_"
        names.append(name)
    return names


def _member(value: Column, name: str) -> Column:
    """Extract an object field, using a map lookup for names that a variant path cannot express."""
    if re.fullmatch(r'[^"?]+', name):
        return payload.get_field(value, name)
    return F.try_element_at(payload.as_map(value), F.lit(name))


class PayloadSchema:
    """A payload schema built from one row of :func:`shapes` and the caller's ``readers`` for tagged values."""

    def __init__(self, row: Row, readers: Mapping[str, payload.Reader]) -> None:
        self._is_partial = row.is_partial
        self._readers = readers
        self._places = {tuple(field.path): field for field in row.shape}
        self._steps_from: dict[tuple, list[str]] = defaultdict(list)
        for path in filter(None, self._places):
            self._steps_from[path[:-1]].append(path[-1])

    def apply(self, payloads_df: DataFrame, text: str = "text") -> DataFrame:
        """Replace parseable payloads of this shape with a typed ``value`` and, where needed, ``stored_text``."""
        value = F.col("value")
        other_cols = payloads_df.drop(text).columns
        # Using a generator prevents the optimizer from inlining the JSON parse into every field.
        parsed_df = payloads_df.select(
            *other_cols, text, F.explode(F.array(F.try_parse_json(text))).alias("value")
        )
        is_inexact = (
            value.isNull()
            | F.col(text).rlike(_MAYBE_INEXACT_PATTERN)
            | self._loses(value, ())
            | self._is_partial
        )
        stored_text = F.when(is_inexact, F.col(text))
        return parsed_df.select(
            *other_cols,
            self._typed(value, ()).alias("value"),
            stored_text.alias("stored_text"),
        )

    def _scalar_reader(self, kind: str) -> payload.Reader | None:
        if (
            kind.startswith(TAG_PREFIX)
            and kind != _SET_TAG
            and (read := self._readers.get(tag := kind.removeprefix(TAG_PREFIX)))
        ):
            return lambda value: read(payload.get_tagged_value(value, tag))
        return _SCALAR_READERS.get(kind)

    def _typed(self, value: Column, path: tuple) -> Column:
        field = self._places[path]
        children = self._steps_from[path]
        value, kind = (
            payload.unwrap_scalar(value) if field.wrapped else value
        ), field.merged_kind
        if read := self._scalar_reader(kind):
            return read(value)
        if not children or kind not in ("array", "object", _SET_TAG):
            return value
        if kind == "array":
            return F.transform(
                payload.elements(value),
                lambda element: self._typed(element, (*path, ARRAY_ELEMENT)),
            )
        members = [
            self._typed(_member(value, child[1:]), (*path, child)) for child in children
        ]
        if kind == _SET_TAG:
            return members[0]
        names = _sanitize_column_names(child[1:] for child in children)
        return F.when(
            payload.is_object(value),
            F.struct(*(member.alias(name) for member, name in zip(members, names))),
        )

    def _loses(self, value: Column, path: tuple) -> Column:
        """Check whether :meth:`_typed` would lose data by converting a non-null value to null."""
        field = self._places[path]
        children = self._steps_from[path]
        conditions = [F.lit(False)]
        value, kind = (
            payload.unwrap_scalar(value) if field.wrapped else value
        ), field.merged_kind
        if field.wrapped:
            conditions.append(
                payload.get_tagged_value(value, payload.SCALAR_TAG).isNotNull()
            )
        if read := self._scalar_reader(kind):
            if kind in ("decimal", "bigint", "instant") or kind.startswith(TAG_PREFIX):
                conditions.append(
                    value.isNotNull() & ~F.is_variant_null(value) & read(value).isNull()
                )
        elif children and kind == "array":
            conditions.append(
                F.exists(
                    payload.elements(value),
                    lambda element: self._loses(element, (*path, ARRAY_ELEMENT)),
                )
            )
        elif kind in ("object", _SET_TAG):
            conditions += (
                self._loses(_member(value, child[1:]), (*path, child))
                for child in children
            )
        return is_true(reduce(or_, conditions))
