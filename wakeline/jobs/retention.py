"""History retention jobs: archive by date and purge finished workflow trees."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.status import is_unknown
from wakeline.functions.text import any_null, is_blank, byte_length
from wakeline.functions.times import utc_date
from wakeline.operators.ancestry import get_finished_trees
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import PRIMARY_KEYS, STEPS, WORKFLOWS
from wakeline.sources.table import Table

STORED = "stored"


def get_archive_table(workspace: Workspace, name: str) -> Table:
    """Return a table's archive, partitioned by ``shelf`` (``archive`` or ``quarantine``) and date, sorted by key."""
    return workspace.table(
        f"archive/{name}", PRIMARY_KEYS[name], partition_by=["shelf", "created_date"]
    )


def _flag_invalid_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add a ``key_fault`` column that flags null or duplicate keys and is null for valid rows."""
    duplicate_keys = materialize(
        df.groupBy(*key_columns).count().filter(F.col("count") > 1)
    )
    key_error = F.when(any_null(key_columns), "null_key").when(
        F.isnotnull("count"), "repeated_key"
    )
    return salted_lookup_join(df, duplicate_keys, key_columns, df.columns).select(
        *df.columns, key_error.alias("key_fault")
    )


def archive_history(workspace: Workspace) -> DataFrame:
    """Archive both history tables, partitioned by workflow creation date, and return row counts and output sizes.

    Rows with a null or duplicate key are rejected. All other steps inherit their workflow's ``disposition``.
    Rejected rows are stored unchanged in the quarantine partition, with ``disposition`` as the reason. A table's
    archive and quarantine partitions share a single write, so an interruption cannot leave them inconsistent.
    """
    key_error = F.when(F.isnotnull("key_fault"), F.col("key_fault")).when(
        is_blank("workflow_id"), "blank_id"
    )
    workflows = _flag_invalid_keys(
        workspace.source.workflows, PRIMARY_KEYS[WORKFLOWS]
    ).withColumns(
        {
            "disposition": key_error.when(is_unknown(), "unknown_status").otherwise(
                STORED
            ),
            "created_date": utc_date(F.unix_millis("created_at")),
        }
    )
    dispositions = workflows.groupBy("workflow_id", "disposition").agg(
        F.min("created_date").alias("created_date")
    )
    steps = salted_lookup_join(
        _flag_invalid_keys(workspace.source.steps, PRIMARY_KEYS[STEPS]),
        dispositions,
        "workflow_id",
        "function_id",
    ).withColumn(
        "disposition", F.coalesce("key_fault", "disposition", F.lit("no_workflow"))
    )

    def write_and_summarize(name: str, df: DataFrame) -> DataFrame:
        partition_value = F.when(F.col("disposition") == STORED, "archive").otherwise(
            "quarantine"
        )
        written = get_archive_table(workspace, name).replace(
            df.drop("key_fault").withColumn("shelf", partition_value)
        )
        return written.groupBy(
            F.lit(name).alias("table_name"), "created_date", "disposition"
        ).agg(
            F.count("*").alias("row_count"),
            F.sum(byte_length("output")).alias("output_bytes"),
        )

    return write_and_summarize(WORKFLOWS, workflows).unionByName(
        write_and_summarize(STEPS, steps)
    )


def purge_finished_trees(workspace: Workspace, cutoff: datetime) -> DataFrame:
    """Copy the history, excluding trees that had fully finished by ``cutoff``, and return one row per purged tree.

    The status table defines the trees, so it is written last. If a run is interrupted, the next one
    finds the same trees and completes the purge.
    """
    tables = {
        name: workspace.source.read(name) for name in (STEPS, "event_log", WORKFLOWS)
    }
    expired_workflows = materialize(get_finished_trees(tables[WORKFLOWS], cutoff))
    for name, df in tables.items():
        retained = salted_lookup_join(
            df,
            expired_workflows.select("workflow_id"),
            "workflow_id",
            PRIMARY_KEYS[name],
            "left_anti",
        )
        workspace.history_table(name).replace(retained)

    step_counts = tables[STEPS].groupBy("workflow_id").agg(F.count("*").alias("steps"))
    write_counts = (
        tables["event_log"]
        .groupBy("workflow_id")
        .agg(F.countDistinct("seq").alias("event_writes"))
    )
    return (
        expired_workflows.join(step_counts, "workflow_id", "left")
        .join(write_counts, "workflow_id", "left")
        .fillna(0, ["steps", "event_writes"])
        .groupBy("root_id")
        .agg(
            F.count("*").alias("workflows"),
            F.sum("steps").alias("steps"),
            F.sum("event_writes").alias("event_writes"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
