"""Shared infrastructure for streaming jobs: checkpointing, triggers, and a result that can be read at any time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.plans.scratch import scratch_scope
from wakeline.sources.history import Workspace
from wakeline.sources.streams import Replay

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition's state store preallocates megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that has not been started. ``result()`` reads what it has written so far.

    A job that needs state under two different keys has two ``stages``, and the second consumes the
    output of the first.

    Watermarks are opt-in, so retries and changes are processed however late they arrive. State therefore
    grows with the number of distinct keys, but a batch accesses only the state of its own keys.
    The state store is RocksDB unless the session configures another provider.
    """

    spark: SparkSession
    stages: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 minute") -> list[StreamingQuery]:
        """Start one query per stage, resuming from the job's checkpoint and running until stopped."""
        return [
            self._start(stage, processingTime=trigger_interval) for stage in self.stages
        ]

    def catch_up(self) -> None:
        """Process all data available since the job's checkpoint, then stop."""
        for stage in self.stages:
            self._start(stage, availableNow=True).awaitTermination()

    def _start(self, stage: DataStreamWriter, **trigger: str | bool) -> StreamingQuery:
        """Start a stage. A query copies the session config at startup, so state store defaults are set only until then."""
        with _start_lock:
            missing_settings = [
                name
                for name in STATE_SETTINGS
                if self.spark.conf.get(name, None) is None
            ]
            try:
                for name in missing_settings:
                    self.spark.conf.set(name, STATE_SETTINGS[name])
                return stage.trigger(**trigger).start()
            finally:
                for name in missing_settings:
                    self.spark.conf.unset(name)

    def replay(self, *feeds: Replay) -> DataFrame:
        """Replay the feeds one delivery at a time, restarting the job for each, and return the result."""
        for delivery_index in range(max(feed.deliveries for feed in feeds)):
            for feed in feeds:
                feed.deliver(delivery_index)
            self.catch_up()
        return self.result()


def build_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints its offsets and state in the workspace under the job's name.

    The job's tables track writes by batch id, so they must be kept or reset together with the checkpoint.
    """
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )


def build_foreach_batch_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that passes each batch's new or changed rows to ``process_batch``.

    An interrupted batch is reprocessed on restart. Scratch tables created by ``process_batch`` are
    released as soon as it returns.
    """
    return (
        build_checkpointed_writer(stream_df, workspace, name)
        .outputMode("update")
        .foreachBatch(scratch_scope()(process_batch))
    )
