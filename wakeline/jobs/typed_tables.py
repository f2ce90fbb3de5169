"""Convert all payloads in a history to typed tables using schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.text import fingerprint
from wakeline.operators.payload_schemas import (
    SOURCE_KEYS,
    union_payloads,
    count_typed_paths,
    infer_schemas,
    with_skeletons,
)
from wakeline.operators.typed_payloads import MAX_FIELD_PATHS, PayloadSchema, shapes
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize, create_scratch_folder, scratch_scope
from wakeline.sources.history import Workspace

_MAX_CONCURRENT_TABLES = 8
_SHAPES_PER_BATCH = 256


@scratch_scope()
def write_typed_tables(
    space: Workspace,
    readers: Mapping[str, payload.Reader],
    most_places: int = MAX_FIELD_PATHS,
) -> DataFrame:
    """Infer the schema of each workflow's inputs, outputs and step results, write typed tables, and return the schemas.

    The target receives ``payload_schemas``, one table under ``typed/`` per distinct shape, and ``typed_tables``,
    which maps each source to its table (see :func:`read_typed_payloads`). Unreadable payloads are quarantined.
    ``readers`` provides custom readers for tagged values.
    """
    payloads = materialize(
        with_skeletons(union_payloads(space.source.workflows, space.source.steps))
    )
    id_columns = [*SOURCE_KEYS, "workflow_id", "function_id"]
    reason = F.when(
        payload.format_name() != payload.DEFAULT_FORMAT, "foreign_format"
    ).otherwise("invalid_json")
    quarantine_columns = {"format_name": payload.format_name(), "reason": reason}
    unreadable = payloads.filter(F.isnull("outline")).withColumns(quarantine_columns)
    space.quarantine("unreadable_payloads").replace(
        unreadable.select(*id_columns, "text", "format_name", "reason")
    )

    path_counts = materialize(count_typed_paths(payloads))
    source_shapes = materialize(shapes(path_counts, SOURCE_KEYS, most_places))
    readable = payloads.filter(F.isnotnull("outline")).select(*id_columns, "text")
    staging_path = _stage_by_table(readable, source_shapes)

    @inheritable_thread_target(space.spark)
    def write_table(shape: Row) -> None:
        table_payloads = space.spark.read.schema(readable.schema).parquet(
            f"{staging_path}/table_name={shape.table_name}"
        )
        space.table(f"typed/{shape.table_name}").replace(
            PayloadSchema(shape, readers).apply(table_payloads)
        )

    distinct_shapes = (
        source_shapes.drop(*SOURCE_KEYS)
        .dropDuplicates(["table_name"])
        .toLocalIterator()
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        while batch := list(islice(distinct_shapes, _SHAPES_PER_BATCH)):
            list(pool.map(write_table, batch))
    space.table("typed_tables").replace(
        source_shapes.select(*SOURCE_KEYS, "table_name")
    )
    return space.table("payload_schemas").replace(infer_schemas(path_counts))


def _stage_by_table(payloads: DataFrame, source_shapes: DataFrame) -> str:
    """Stage payloads partitioned by table, so each job reads only its own partition. Return the scratch path."""
    keyed_payloads, keyed_shapes = (
        df.withColumn("key", fingerprint(*SOURCE_KEYS))
        for df in (payloads, source_shapes)
    )
    joined = salted_lookup_join(
        keyed_payloads,
        keyed_shapes.select("key", "table_name"),
        "key",
        ["workflow_id", "function_id"],
        "inner",
    )
    staging_path = f"{create_scratch_folder(payloads.sparkSession, 'typed')}/rows"
    joined.drop("key").hint("rebalance", "table_name").write.partitionBy(
        "table_name"
    ).parquet(staging_path)
    return staging_path


def read_typed_payloads(
    spark: SparkSession,
    target: str,
    class_name: str | None,
    workflow_name: str,
    source: str,
) -> DataFrame:
    """Read a workflow's typed payloads for one ``source``: ``input``, ``output`` or ``step:<name>``."""
    workspace = Workspace(spark, target, target)
    matches_source = F.col("class_name").eqNullSafe(class_name) & (
        F.col("workflow_name") == workflow_name
    )
    matches_source &= F.col("source") == source
    if (
        entry := workspace.table("typed_tables").read().filter(matches_source).first()
    ) is None:
        raise FileNotFoundError(f"{target} has no readable {source} of {workflow_name}")
    return (
        workspace.table(f"typed/{entry.table_name}")
        .read()
        .filter(matches_source)
        .drop(*SOURCE_KEYS)
    )
