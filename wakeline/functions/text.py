"""String column helpers for workflow history: blank values, workflow keys, event keys and generated IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as defined by the JVM, which excludes non-breaking spaces.
WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
UUID_PATTERN = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
INSTANT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z"


def to_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, this does not allow a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return to_column(text).isNull() | matches(text, WHITESPACE_PATTERN + "*+")


def null_if_blank(text: Column | str) -> Column:
    """Return the untrimmed text, or null if it is blank."""
    return F.when(~is_blank(text), to_column(text))


def class_name(workflow_key: Column | str) -> Column:
    """Return the part of a workflow key before the first slash, or null if there is no slash."""
    return F.when(
        to_column(workflow_key).contains("/"), F.substring_index(workflow_key, "/", 1)
    )


def workflow_name(workflow_key: Column | str) -> Column:
    """Return the part of a workflow key after the first slash, or the whole key if there is no slash."""
    return F.substr(workflow_key, F.instr(workflow_key, "/") + 1)


def workflow_key() -> Column:
    """Build the workflow key from ``class_name`` and ``workflow_name``; null if the class is null."""
    return F.concat("class_name", F.lit("/"), "workflow_name")


def event_name(event_key: Column | str) -> Column:
    """A keyword key such as ``:order/phase`` keeps only ``phase``; any other key is its own name."""
    key = to_column(event_key)
    name_start = F.greatest(F.instr(key, "/"), F.lit(1)) + 1
    return F.when(key.startswith(":"), F.substr(key, name_start)).otherwise(key)


def byte_length(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text).cast("long"), F.lit(0))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the values with SHA-256 to avoid shuffling long strings."""
    return F.sha2(
        F.to_json(F.array(*(to_column(column).cast("string") for column in columns))),
        256,
    )


def stable_uuid(*columns: Column | str) -> Column:
    """Derive a deterministic version 8 UUID from the values, so task and job retries assign the same ID."""
    return F.regexp_replace(
        fingerprint(*columns), r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
