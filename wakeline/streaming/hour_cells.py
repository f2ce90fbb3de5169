"""Time-indexed keyed state, for queries such as which workflows are due and which is the oldest.

Spark's state store supports key lookups but not time range scans, and its timeouts scan all state in
every batch. So each workflow is also indexed in a *cell*: a bucket for one hour and one shard of the ids.
A batch reads only the cells that its workflows enter or leave and those of the hours that its clock passes.
Cell size scales with hourly traffic rather than with the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.text import is_true
from wakeline.functions.times import HOUR_MS
from wakeline.sources import files
from wakeline.sources.history import Workspace
from wakeline.streaming.change_log import ChangeLog

CELL_KEYS = ["hour", "shard"]
CELL_SCHEMA = "hour BIGINT, shard BIGINT"
_MIN_TIME = -(1 << 63)
_MAX_VERSION = (1 << 63) - 1


class HourCells:
    """An index of workflows by hour and shard. Each member has a ``workflow_id`` and the columns in ``member_ddl``.

    One stage of a job calls :meth:`file` in each batch, and the next stage consumes :meth:`watch`. The
    shard count is pinned to the session's number of shuffle partitions on the job's first run.
    """

    def __init__(self, workspace: Workspace, name: str, member_ddl: str) -> None:
        self._spark = workspace.spark
        self._member = StructType.fromDDL(f"workflow_id STRING, {member_ddl}")
        routing_ddl = f"{CELL_SCHEMA}, clock BIGINT, version BIGINT, belongs BOOLEAN"
        self._messages = ChangeLog(
            workspace,
            f"{name}/messages",
            schema=f"{routing_ddl}, {self._member.toDDL()}",
        )
        shard_count_path = workspace.path(f"{name}/shards")
        if not files.list_names(self._spark, shard_count_path):
            files.make_folder(
                self._spark,
                f"{shard_count_path}/{self._spark.conf.get('spark.sql.shuffle.partitions')}",
            )
        self._shards = int(files.list_names(self._spark, shard_count_path)[0])

    @staticmethod
    def bookkeeping(hour: Column) -> list[Column]:
        """Return per-workflow state aggregates: all ``hours`` it may have been indexed under, and a ``version``."""
        return [F.collect_set(hour).alias("hours"), F.count("*").alias("version")]

    def file(
        self,
        changed_df: DataFrame,
        target_hour: Column,
        batch_id: int,
        clock: int | None = None,
        active_hours: Sequence[int] = (),
    ) -> None:
        """Index a batch's changed workflows under ``target_hour``, or remove them from the index if it is null.

        ``changed_df`` must include the :meth:`bookkeeping` columns. A new ``clock`` is also sent to the
        ``active_hours`` that it has reached since the previous batch.
        """
        previous = (
            self._messages.of_batch(batch_id - 1)
            .filter(F.isnull("hour"))
            .select("clock")
            .first()
        )
        clock_ms = max(
            previous.clock if previous else _MIN_TIME,
            _MIN_TIME if clock is None else clock,
        )
        due_hours = [
            h
            for h in active_hours
            if previous and previous.clock // HOUR_MS <= h <= clock_ms // HOUR_MS
        ]
        shards_df = self._spark.range(self._shards, numPartitions=1).toDF("shard")
        ticks_df = shards_df.withColumn(
            "hour", F.explode(F.lit(due_hours).cast("array<bigint>"))
        )
        routed_df = changed_df.withColumn("hour", F.explode("hours")).withColumns(
            {
                "shard": F.pmod(F.xxhash64("workflow_id"), F.lit(self._shards)),
                "belongs": is_true(F.col("hour") == target_hour),
            }
        )
        # Add a sentinel message with a null hour to persist the clock for the next batch.
        messages_df = routed_df.unionByName(ticks_df, True).unionByName(
            shards_df.filter("shard = 0"), True
        )
        self._messages.write(messages_df.withColumn("clock", F.lit(clock_ms)), batch_id)

    def watch(self, compare: bool = False) -> DataFrame:
        """Stream the workflows of each updated cell, with their columns in a ``member`` struct (null if they left).

        By default a workflow must never re-enter a cell that it has left. With ``compare`` it may, though not
        with values that it had before, and the stream contains the entries that :meth:`members` expects.
        """
        member = F.when(
            F.col("belongs") & F.isnotnull("workflow_id"),
            F.struct(*self._member.names[1:]),
        )
        messages_df = (
            self._messages.follow()
            .filter(F.isnotnull("hour"))
            .withColumn("member", member)
        )
        return (
            self._all_entries(messages_df)
            if compare
            else self._last_entries(messages_df)
        )

    @staticmethod
    def members(entries_df: DataFrame) -> DataFrame:
        """Return the columns ``before`` and ``after`` the batch, per updated cell and workflow; null for non-members.

        If a workflow has several entries, the one with the highest version is used.
        """
        return entries_df.groupBy(
            *CELL_KEYS, "workflow_id", "clock_before", "clock"
        ).agg(
            F.max_by("member", F.when(~F.col("is_new"), F.col("version"))).alias(
                "before"
            ),
            F.max_by("member", "version").alias("after"),
        )

    @staticmethod
    def _last_entries(messages_df: DataFrame) -> DataFrame:
        """Return the entry with the highest version for each updated cell and workflow."""
        # Removal is permanent, so all tombstones share the maximum version and collect_set deduplicates them.
        version = F.when(F.isnotnull("member"), F.col("version")).otherwise(
            _MAX_VERSION
        )
        entry = F.struct("workflow_id", version.alias("version"), "member")
        cells_df = messages_df.groupBy(*CELL_KEYS).agg(
            F.sort_array(F.collect_set(entry)).alias("entries")
        )

        def is_latest(element: Column, index: Column) -> Column:
            return ~element["workflow_id"].eqNullSafe(
                F.get("entries", index + 1)["workflow_id"]
            )

        return cells_df.select(*CELL_KEYS, F.inline(F.filter("entries", is_latest)))

    def _all_entries(self, messages_df: DataFrame) -> DataFrame:
        """Return all entries of the updated cells, with ``is_new``, ``clock`` and ``clock_before``.

        Duplicate messages do not trigger a cell update.
        """
        tick = F.when(F.isnull("workflow_id"), F.col("clock"))
        deduped_df = messages_df.withColumn("tick", tick).dropDuplicates(
            [*CELL_KEYS, "tick", *self._member.names]
        )
        # Constant within a micro-batch. Used only to distinguish this batch's entries from earlier ones.
        batch_ts = F.current_timestamp()
        entry = F.struct(
            "workflow_id", "version", "member", "stamp", F.col("clock").alias("told")
        )
        cells_df = (
            deduped_df.withColumn("stamp", batch_ts)
            .groupBy(*CELL_KEYS)
            .agg(F.collect_list(entry).alias("entries"), F.max("clock").alias("clock"))
            .withColumn(
                "clock_before",
                F.array_max(
                    F.filter("entries", lambda x: x["stamp"] != batch_ts)["told"]
                ),
            )
        )
        entries_df = cells_df.select(
            *CELL_KEYS, "clock", "clock_before", F.inline("entries")
        )
        return entries_df.withColumn("is_new", F.col("stamp") == batch_ts).drop(
            "stamp", "told"
        )
