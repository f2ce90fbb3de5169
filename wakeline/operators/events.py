"""Query events: key-value pairs published by a workflow, with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import is_active
from wakeline.functions.text import event_name
from wakeline.operators import oversized
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import MICROSECOND_BLOCK_BITS, as_of_join

EVENT_KEYS = ("workflow_id", "event_name")


def named(df: DataFrame) -> DataFrame:
    """Add ``event_name``, the join key derived from ``event_key`` that matches reads to writes."""
    return df.withColumn("event_name", event_name("event_key"))


def _write_struct() -> Column:
    return F.struct("ts", "seq", "value")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per workflow and event name. ``writes`` must already have ``event_name``."""
    return (
        writes.groupBy(*EVENT_KEYS)
        .agg(F.max(_write_struct()).alias("last"))
        .select(*EVENT_KEYS, "last.value", "last.ts", "last.seq")
    )


def get_current_values(events: DataFrame) -> DataFrame:
    """Return the latest write per workflow and event name. Also supports streaming DataFrames."""
    return get_latest_writes(named(events))


def lookup_current(calls: DataFrame, current_values: DataFrame) -> DataFrame:
    """Look up each ``(seq, workflow_id, event_key)`` in the output of :func:`get_current_values`; null if unmatched."""
    lookup_df = current_values.select(
        *EVENT_KEYS, F.col("seq").alias("event_seq"), "value"
    )
    return salted_lookup_join(named(calls), lookup_df, EVENT_KEYS, "seq").select(
        "seq", *EVENT_KEYS, "event_seq", "value"
    )


def lookup_as_of(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Join each ``(seq, ts, workflow_id, event_key)`` call to the latest write as of its ``ts``."""
    writes = named(events).select(
        *EVENT_KEYS, F.unix_micros("ts").alias("at"), _write_struct().alias("write")
    )
    reads = named(calls).withColumn("at", F.unix_micros("ts"))
    return as_of_join(
        reads, writes, EVENT_KEYS, "at", "write", "seq", MICROSECOND_BLOCK_BITS
    ).select("seq", *EVENT_KEYS, F.col("write.seq").alias("event_seq"), "write.value")


def progress_report(workflows: DataFrame, events: DataFrame) -> DataFrame:
    """Report each active workflow's progress from ``done`` and ``total`` in its latest ``progress`` event."""
    latest_progress = get_current_values(
        events.filter(event_name("event_key") == "progress")
    )
    done, total = (
        payload.as_integer(oversized.pick("value", name))
        for name in ("~:done", "~:total")
    )
    return (
        workflows.filter(is_active())
        .select("workflow_id")
        .join(latest_progress, "workflow_id", "left")
        .select(
            "workflow_id",
            F.col("ts").alias("reported_at"),
            done.alias("done"),
            total.alias("total"),
        )
        .withColumn(
            "fraction", F.when(F.col("total") > 0, F.col("done") / F.col("total"))
        )
    )
