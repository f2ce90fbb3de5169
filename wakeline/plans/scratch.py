"""Truncate lineage by materializing DataFrames in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import files

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application or scratch scope ends."""
    path = f"{get_shared_folder(spark)}/wakeline-{purpose}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, path)
    if scope := _current_scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives Spark
    accurate size statistics, so later joins are not planned from compounded estimates.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _write_and_reload(compute(), folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`materialize` the input, collecting the total (``rows``) and per-condition row counts in the same pass."""
    observation = Observation()
    counts = {
        "rows": F.count("*"),
        **{name: F.count_if(condition) for name, condition in conditions.items()},
    }
    table = materialize(
        rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
    )
    return table, observation.get
