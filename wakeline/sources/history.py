"""Access to source history tables and job output locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.plans.scratch import create_scratch_folder
from wakeline.sources import files
from wakeline.sources.schemas import PRIMARY_KEYS, STEPS, WORKFLOWS, schema_of
from wakeline.sources.table import Table


def _table_property(name: str) -> property:
    return property(lambda history: history.read(name), doc=f"The table ``{name}``.")


class History:
    """Reader for the tables in one directory, using their declared schemas.

    A table is either plain Parquet at ``NAME.parquet`` or job output at ``NAME``, so any
    report can also run on a job's output.
    """

    workflows = _table_property(WORKFLOWS)
    steps = _table_property(STEPS)
    status_feed = _table_property("status_feed")
    requests = _table_property("dispatch_requests")
    events = _table_property("event_log")
    calls = _table_property("api_calls")
    logs = _table_property("log_lines")
    definitions = _table_property("workflow_definitions")
    step_specs = _table_property("step_specs")
    deployed_step_specs = _table_property("deployed_step_specs")
    queues = _table_property("work_queues")
    executors = _table_property("executors")
    versions = _table_property("app_versions")

    def __init__(self, spark: SparkSession, location: str) -> None:
        if not location:
            raise ValueError(
                "no history location given: pass the folder that holds the tables"
            )
        self.spark = spark
        self.location = str(location).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists in this directory."""
        return any(
            files.exists(self.spark, f"{self.location}/{name}{suffix}")
            for suffix in (".parquet", "")
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        schema = schema_of(name)
        parquet_path = f"{self.location}/{name}.parquet"
        if files.exists(self.spark, parquet_path):
            return self.spark.read.schema(schema).parquet(parquet_path)
        table = Table(
            self.spark, f"{self.location}/{name}", PRIMARY_KEYS.get(name, ()), schema
        )
        if not table.exists():
            raise FileNotFoundError(f"no table {name!r} in {self.location}")
        return table.read()


class Workspace:
    """A job's read-only source history and the target directory for all of its output.

    If no target is given, output goes to a scratch directory that is deleted on application exit.
    """

    def __init__(
        self, spark: SparkSession, source: str, target: str | None = None
    ) -> None:
        self.spark = spark
        self.source = History(spark, source)
        self.target = (
            str(target).rstrip("/") if target else create_scratch_folder(spark, "job")
        )

    def path(self, name: str) -> str:
        """Return the path to ``name`` in the target directory."""
        return f"{self.target}/{name}"

    def new_path(self, name: str) -> str:
        """Return a new timestamped path under ``name``. Paths sort chronologically."""
        return self.path(f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")

    def table(
        self,
        name: str,
        key_columns: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return an output table in the target directory."""
        return Table(self.spark, self.path(name), key_columns, schema, partition_by)

    def quarantine(
        self,
        name: str,
        key_columns: Sequence[str] = (),
        schema: StructType | str | None = None,
    ) -> Table:
        """Return a quarantine table for rejected rows, each of which has a ``reason``."""
        return self.table(f"quarantine/{name}", key_columns, schema)

    def history_table(self, name: str) -> Table:
        """Return a history table in the target directory. The table may not exist yet."""
        return self.table(name, PRIMARY_KEYS[name], schema_of(name))

    def latest(self, name: str) -> DataFrame:
        """Read a history table from the target, falling back to the source if no job has written it yet."""
        table = self.history_table(name)
        return table.read() if table.exists() else self.source.read(name)

    def copy_of(self, name: str, or_empty: bool = False) -> Table:
        """Return a working copy of a history table, copying from the source only if the target lacks it.

        If ``or_empty`` is set, a missing source table does not raise an error.
        """
        table = self.history_table(name)
        if not table.exists() and (not or_empty or self.source.has(name)):
            table.replace(self.source.read(name), "copy")
        return table
