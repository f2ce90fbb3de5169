"""Bucketed Parquet folders that Spark can join and group on the bucket key without a shuffle.

Spark stores bucketing metadata in its catalog. Each call registers the folder as a uniquely named external
table and then drops the table, which leaves the files intact. No metastore is required, but the caller must
keep track of the bucket count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.plans.scratch import create_scratch_folder
from wakeline.sources.files import qualify_path


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wakeline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_max_buckets(spark: SparkSession) -> int:
    """Return the session's maximum number of buckets per table."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows by ``key`` into ``count`` buckets and sorts each file by ``key`` and ``then_by``."""

    key: str
    count: int
    then_by: Sequence[str] = ()

    def write(
        self, df: DataFrame, folder: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Write ``df`` to a new folder without a shuffle. Each task writes one file per bucket it has rows for."""
        writer = df.write.bucketBy(self.count, self.key).sortBy(self.key, *self.then_by)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=qualify_path(df.sparkSession, folder),
                **(options or {}),
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with the same bucket spec."""
        sort_cols = ", ".join(f"`{name}`" for name in (self.key, *self.then_by))
        location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY ({sort_cols}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name).select(*schema.names)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into a bucketed scratch table and return that table."""
        folder = f"{create_scratch_folder(df.sparkSession, 'buckets')}/rows"
        self.write(df, folder)
        return self.read(df.sparkSession, folder, df.schema)
