"""Payloads and errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.jobs.imports import convert_history
from wakeline.jobs.typed_tables import write_typed_tables
from wakeline.operators import errors, oversized, payloads
from wakeline.operators.schema_drift import detect_schema_drift
from wakeline.sources.history import History, Workspace
from wakeline.sources.schemas import REPLAYED_STEPS

TAG_READERS = {
    "time/local-date": payload.as_date,
    "time/instant": payload.as_instant,
    "set": payload.as_keywords,
}
TEXT_READERS = {"text_base64": payload.from_base64}
FORMAT_READERS = {**TEXT_READERS, "packed_base64": payload.from_base64}
# Boxed classes that a reader can deserialize using only the Java standard library.
PLATFORM_CLASSES = (
    "java.time.Duration",
    "java.time.Instant",
    "java.time.OffsetDateTime",
    "java.io.File",
)


def decode_payloads(
    spark: SparkSession, source: str, target: str | None = None, column: str = "output"
) -> DataFrame:
    """Flatten workflow payloads into typed leaf values. Unreadable payloads are flagged and quarantined."""
    workspace = Workspace(spark, source, target)
    workflows = workspace.source.workflows
    workspace.quarantine(f"unreadable_{column}s").replace(
        payloads.find_unreadable_payloads(workflows, column, ["workflow_id"])
    )
    return payloads.flatten_payloads(workflows, column, ["workflow_id"])


def typed_payload_fields(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    readers: Mapping[str, payload.Reader] = TAG_READERS,
) -> DataFrame:
    """Parse invoice workflow inputs into typed columns, decoding tagged values with ``readers``."""
    workspace = Workspace(spark, source, target)
    invoices = workspace.source.workflows.filter(
        (F.col("class_name") == "billing") & (F.col("workflow_name") == "issue-invoice")
    )
    workspace.quarantine("unreadable_invoices").replace(
        payloads.find_unreadable_payloads(invoices, "input", ["workflow_id"])
    )
    column_specs = {
        "account": ("~:account", payload.as_integer),
        "plan_name": ("~:plan", payload.as_keyword),
        "amount": ("~:amount", partial(payload.as_decimal, precision=18, scale=2)),
        "due_date": ("~:due", payloads.make_tag_reader(readers, "time/local-date")),
        "flags": ("~:flags", payloads.make_tag_reader(readers, "set")),
    }
    return payloads.parse_typed_inputs(invoices, column_specs)


def infer_payload_schemas(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    readers: Mapping[str, payload.Reader] = TAG_READERS,
) -> DataFrame:
    """Infer each workflow's payload schema, report type conflicts, and write all payloads as typed tables."""
    return write_typed_tables(Workspace(spark, source, target), readers)


def payload_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect each workflow's payload schema drift between releases, flagging changes that break an upgrade or rollback."""
    history = History(spark, source)
    return detect_schema_drift(history.workflows, history.steps, history.versions)


def payload_tag_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the type tags in each step's results to show which readers an application needs."""
    tag_counts = payloads.count_tags(
        History(spark, source).steps, "output", "function_name"
    )
    return tag_counts.withColumnRenamed("payloads", "steps")


def boxed_objects(
    spark: SparkSession, source: str, known_classes: Sequence[str] = PLATFORM_CLASSES
) -> DataFrame:
    """Find boxed host objects in stored results, flagging classes that a reader cannot deserialize."""
    history = History(spark, source)
    return payloads.find_boxed_objects(history.workflows, history.steps, known_classes)


def decode_custom_format(
    spark: SparkSession,
    source: str,
    readers: Mapping[str, payload.FormatReader] = FORMAT_READERS,
) -> DataFrame:
    """Decode every stored payload to standard text, using the supplied reader for its row's serialization format."""
    history = History(spark, source)
    return payloads.decode_by_format(history.workflows, history.steps, readers)


def convert_history_format(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    readers: Mapping[str, payload.FormatReader] = TEXT_READERS,
    steps_table: str = REPLAYED_STEPS,
) -> DataFrame:
    """Convert a history from a custom payload format to the standard one, so that all reports can read it."""
    converted = convert_history(Workspace(spark, source, target), readers, steps_table)
    message = oversized.error_message().alias("error_message")
    return converted.select(
        "workflow_id",
        "function_id",
        "outcome",
        "serialization",
        "input",
        "output",
        message,
    )


def error_chains(spark: SparkSession, source: str) -> DataFrame:
    """Explode each workflow's stored error into one row per exception in its cause chain."""
    return errors.error_chains(History(spark, source).workflows, ["workflow_id"])


def error_signatures(spark: SparkSession, source: str) -> DataFrame:
    """Count failed steps by root cause, with ids and numbers masked."""
    return errors.count_error_signatures(History(spark, source).steps)
