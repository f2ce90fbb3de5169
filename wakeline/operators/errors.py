"""Parse the cause chains of stored errors and group recurring failures by signature."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.payload import (
    ERROR_CAUSE,
    ERROR_CLASS,
    ERROR_DATA,
    ERROR_MESSAGE,
)
from wakeline.functions.steps import is_user_step
from wakeline.functions.text import UUID_PATTERN
from wakeline.operators import oversized
from wakeline.operators.oversized import parse_json

# Fallback for errors that have no message.
DEFAULT_ERROR_MESSAGE = "workflow error"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CAUSE_SCHEMA = """
    link_number int, error_class string, message string, data_json string, data_keys array<string>, is_last boolean"""


def _with_cause_chain(df: DataFrame) -> DataFrame:
    """Filter to rows with an error and add ``links``, an array of the error and its causes, outermost first."""

    def get_cause(error: Column) -> Column:
        return F.filter(
            F.array(payload.get_field(error, ERROR_CAUSE)), payload.is_object
        )

    parsed = df.filter(F.isnotnull("error")).withColumn(
        "links", payload.parse("error", "serialization")
    )
    max_depth = F.when(F.isnull("links"), 0).otherwise(payload.depth_bound("error"))
    return parsed.withColumn(
        "links", payload.expand_levels(F.col("links"), get_cause, max_depth)
    )


def _extract_class_and_message(error: Column) -> dict[str, Column]:
    """Extract an error's class and message. If it is not a readable object, use the raw text as the message."""
    message = F.coalesce(
        payload.as_string(payload.get_field(error, ERROR_MESSAGE)),
        F.lit(DEFAULT_ERROR_MESSAGE),
    )
    return {
        "error_class": payload.as_string(payload.get_field(error, ERROR_CLASS)),
        "message": F.when(payload.is_object(error), message).otherwise(F.col("error")),
    }


def _parse_oversized_causes(text: str) -> Iterator[tuple]:
    """Yield the :func:`error_chains` rows for one oversized error."""
    error, depth = parse_json(text), 0
    if not isinstance(error, dict):
        yield 0, None, text, "{}", [], True
    while isinstance(error, dict):
        string_fields = {
            name: value for name, value in error.items() if type(value) is str
        }
        data, error = error.get(ERROR_DATA), error.get(ERROR_CAUSE)
        class_and_message = string_fields.get(ERROR_CLASS), string_fields.get(
            ERROR_MESSAGE, DEFAULT_ERROR_MESSAGE
        )
        data_json_and_keys = (
            (text[data.span], sorted(data)) if isinstance(data, dict) else ("{}", [])
        )
        yield depth, *class_and_message, *data_json_and_keys, not isinstance(
            error, dict
        )
        depth += 1


def error_chains(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each stored error's cause chain, at any depth, into one row per entry with its attached data."""
    data_fields = payload.as_map(payload.get_field(F.col("link"), ERROR_DATA))
    # Extract from the raw text, because a VARIANT would serialise the float 1.0 as the integer 1.
    data_path = F.concat(
        F.lit("$"),
        F.repeat(F.lit(f"['{ERROR_CAUSE}']"), "link_number"),
        F.lit(f"['{ERROR_DATA}']"),
    )
    data_json = F.call_function("get_json_object", "error", data_path)
    regular_df, oversized_df = oversized.split(
        df.select(*keys, "error", "serialization"), "error"
    )
    causes = (
        _with_cause_chain(regular_df)
        .select(
            *keys,
            "error",
            F.array_size("links").alias("length"),
            F.posexplode_outer("links").alias("link_number", "link"),
        )
        .select(
            *keys,
            "link_number",
            *(
                value.alias(name)
                for name, value in _extract_class_and_message(F.col("link")).items()
            ),
            F.when(data_fields.isNull(), "{}").otherwise(data_json).alias("data_json"),
            F.coalesce(F.sort_array(F.map_keys(data_fields)), F.array()).alias(
                "data_keys"
            ),
            (F.col("link_number") == F.col("length") - 1).alias("is_last"),
        )
    )
    if oversized_df is None:
        return causes
    return causes.union(
        oversized.explode_payloads(
            oversized_df.select(*keys, "error"),
            "error",
            _CAUSE_SCHEMA,
            _parse_oversized_causes,
        )
    )


def extract_innermost_causes(df: DataFrame) -> DataFrame:
    """Filter to rows with an error and replace it with its innermost cause's ``error_class`` and ``message``."""
    regular_df, oversized_df = oversized.split(df, "error")
    innermost = _with_cause_chain(regular_df).withColumn(
        "links", F.element_at("links", -1)
    )
    causes = innermost.withColumns(_extract_class_and_message(F.col("links"))).drop(
        "links", "error"
    )
    if oversized_df is None:
        return causes
    oversized_causes = oversized.explode_payloads(
        oversized_df,
        "error",
        _CAUSE_SCHEMA,
        lambda text: deque(_parse_oversized_causes(text), maxlen=1),
    )
    return causes.union(oversized_causes.select(causes.columns))


def normalise_message(message: Column | str) -> Column:
    """Lowercase a message's ASCII letters, mask UUIDs and numbers, and collapse whitespace."""
    text = F.translate(message, _UPPER, _UPPER.lower())
    for pattern, replacement in (
        (UUID_PATTERN, "<uuid>"),
        ("[0-9]+", "<n>"),
        (r"[ \t\r\n]+", " "),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def count_error_signatures(steps: DataFrame) -> DataFrame:
    """Count failed user steps by the class and signature of their innermost cause."""
    return (
        extract_innermost_causes(steps.filter(is_user_step()))
        .groupBy("error_class", normalise_message("message").alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.countDistinct("workflow_id").alias("workflows"),
            F.countDistinct("function_name").alias("step_names"),
            F.min("completed_at_epoch_ms").alias("first_ms"),
            F.max("completed_at_epoch_ms").alias("last_ms"),
        )
    )
