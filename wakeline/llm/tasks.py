"""Helpers for running NumPy code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.plans.joins import estimated_bytes, get_shuffle_partitions

Columns = Sequence[np.ndarray | pa.Array | list]
"""Output column values, in schema order."""

SLICE_SIZE = 1 << 21
"""Text bytes or list elements passed to NumPy code per call. Its working memory is a multiple of this."""
MOST_BROADCAST_ROWS = 500_000
_LEAST_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 1 << 27
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    while name.lower() in map(str.lower, rows.columns):
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise the join shuffles. Assumes fixed-width rows."""
    return F.broadcast(df) if row_count <= MOST_BROADCAST_ROWS else df


def repartition_if_underparallelised(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file-backed table by ``key`` if its scan would leave at least half of the cores idle.

    A Parquet row group is read by one task, however expensive its texts are to process. A table with at
    least one row group's worth of bytes per core is returned unchanged, without listing its files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    num_partitions = min(num_cores, size // _LEAST_TASK_BYTES)
    if size >= num_cores * _ROW_GROUP_BYTES or num_partitions < 2 * max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions, key)


def hash_sample(rows: DataFrame, key: str, row_count: int, size: int) -> DataFrame:
    """From ``row_count`` rows with distinct keys, return the ``size`` with the smallest key hashes, in hash order.

    A loose pre-filter keeps the single merge task from receiving ``size`` rows from every partition.
    """
    fraction = min(1.0, 2 * (size + 100) / max(row_count, 1))
    return (
        rows.where(F.xxhash64(key) <= (2 * fraction - 1) * 2.0**63)
        .orderBy(F.xxhash64(key))
        .limit(size)
    )


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices covering about ``size`` text bytes or list elements each, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).to_numpy(zero_copy_only=False)) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def create_lookup_table(
    spark: SparkSession, schema: str, columns: Columns
) -> DataFrame:
    """Create a lookup table for broadcast joins. Unlike one built from a list of rows, it needs no Python worker."""
    spark_schema, arrow_schema = _parse_schemas(schema)
    return F.broadcast(
        spark.createDataFrame(
            pa.Table.from_batches([_batch(columns, arrow_schema)]), spark_schema
        )
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless already configured, as several copies of each batch are held in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns returned by applying ``compute`` to ``source``, a non-null string or array column.

    Only ``source`` is sent to Python. Existing columns with the same names are replaced, as in ``withColumn``.
    """
    spark_schema, arrow_schema = _parse_schemas(schema)
    _limit_arrow_batch_size(rows.sparkSession)

    @F.arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in slices(values, size):
                yield _batch(compute(values[part]), arrow_schema).to_struct_array()
            pa.default_memory_pool().release_unused()

    # The inline generator stops the optimizer from duplicating the UDF call in each filter on its result.
    rename_map = {
        unique_column_name(rows, f"new_{name}"): name for name in spark_schema.names
    }
    new_columns = F.inline(F.array(compute_udf(source))).alias(*rename_map)
    return (
        rows.select("*", new_columns)
        .drop(*spark_schema.names)
        .withColumnsRenamed(rename_map)
    )


def map_batches(
    rows: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column values instead of record batches."""
    spark_schema, arrow_schema = _parse_schemas(schema)
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in compute(batches)),
        spark_schema,
    )


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    tile_index: Column,
    schema: str,
    compute: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Call ``compute`` once per tile, a group of rows with the same ``keys``. The caller must bound the tile size.

    Tiles are compute-heavy for their size, so they are assigned to partitions round-robin rather than hash
    partitioned or coalesced by size. ``tile_index`` numbers the tiles and must be determined by ``keys``.
    """
    spark_schema, arrow_schema = _parse_schemas(schema)
    num_partitions = get_shuffle_partitions(rows)

    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_batch(compute(tile.combine_chunks().to_batches()[0]), arrow_schema)]
        )

    partitioned_df = rows.withColumn(
        "task", F.pmod(tile_index, F.lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.groupBy("task", *keys).applyInArrow(
        process_tile, spark_schema
    )


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count - 1``, or no rows if ``count`` is 0."""
    count = F.lit(count)
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
