"""Parquet tables with idempotent writes, so a job can be rerun safely after an interruption.

Plain Parquet has no transactions: ``append`` duplicates rows when a job is rerun, and ``overwrite``
deletes the old rows before the new ones are committed. So every write here goes to a new numbered
folder, and readers load only the folders that contain Spark's ``_SUCCESS`` marker. Commits are never
modified or deleted, and the cost of a write scales with the change rather than the table. Each table
supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.plans.joins import prefilter_sparse_matches
from wakeline.plans.scratch import scratch_scope
from wakeline.sources import files
from wakeline.sources.schemas import conform_to_schema

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"commit=([0-9]+)-(append|upsert|replace)(?:-({_LABEL_PATTERN}))?"
)
_UPSERTS_BEFORE_COMPACTION = 64
_MARK_SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Check = Callable[[DataFrame], None]
"""Callback that validates staged rows before they are visible to readers. Raising aborts the commit."""


class Commit(NamedTuple):
    """Metadata for a single write to a table."""

    folder: str
    number: int
    kind: str
    label: str

    @classmethod
    def named(cls, table_path: str, folder_name: str) -> Commit:
        """Parse a commit from its folder name."""
        number, kind, label = _COMMIT_FOLDER_PATTERN.fullmatch(folder_name).groups("")
        return cls(f"{table_path}/{folder_name}", int(number), kind, label)


class Table:
    """A table stored as a folder of Parquet commits.

    A write with a ``label`` is idempotent: if that label is already committed, nothing is written.
    Every write returns the rows of its commit, read back from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._finished: set[str] = set()

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return bool(self._current())

    def written(self, label: str) -> DataFrame | None:
        """Return the rows of the commit with this label, or None if there is no such commit."""
        commit = self._labelled(label)
        return commit and self._merged([commit])

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the commit labelled ``before``.

        Later writes do not affect the returned DataFrame.
        """
        return self._merged(self._current(before))

    def written_after(
        self, commit_number: int, exclude_prefix: str
    ) -> DataFrame | None:
        """Return the rows of later commits whose label does not start with ``exclude_prefix``, or None if none match."""
        candidates = (
            c
            for c in self._attempts()
            if c.number > commit_number and not c.label.startswith(exclude_prefix)
        )
        commits = list(filter(self._is_finished, candidates))
        return self._scan(commits).drop("commit") if commits else None

    def changes_after(
        self, commit_number: int, kinds: Sequence[str]
    ) -> tuple[int, DataFrame | None]:
        """Return the latest commit number and the rows changed since ``commit_number``.

        The rows are None if the table has no commits or a newer commit's kind is not in ``kinds``.
        """
        if not (commits := self._current()):
            return 0, None
        newer_commits = [commit for commit in commits if commit.number > commit_number]
        return commits[-1].number, (
            self._merged(newer_commits)
            if all(c.kind in kinds for c in newer_commits)
            else None
        )

    def append(
        self, rows: DataFrame, label: str = "", check: Check | None = None
    ) -> DataFrame:
        """Append rows if they pass ``check``. In a keyed table, their keys must not already exist."""
        return self._commit("append", rows, label, check)

    @scratch_scope()
    def insert_missing(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert the rows whose key is not in the table yet. ``rows`` must be unique by key."""
        commits = self._current()
        if commits:
            existing_df = self._scan(commits).drop("commit")
            rows = conform_to_schema(rows, existing_df.schema)
            rows = self._without_keys(
                rows,
                prefilter_sparse_matches(existing_df.select(*self.key), rows, self.key),
            )
        return self.append(rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``rows``, which must be unique by key. Compact the table first if many upserts have accumulated."""
        if (
            sum(commit.kind == "upsert" for commit in self._current())
            >= _UPSERTS_BEFORE_COMPACTION
        ):
            self.compact()
        return self._commit("upsert", rows, label)

    def upsert_changed(self, rows: DataFrame) -> DataFrame:
        """:meth:`upsert` only the rows that are new or changed."""
        return self.upsert(
            rows.subtract(self.read().select(*rows.columns)) if self.exists() else rows
        )

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Replace the contents of the table with ``rows``."""
        return self._commit("replace", rows, label)

    def compact(self) -> None:
        """Rewrite the table as one commit. Earlier folders are no longer read, and may be expired."""
        self.replace(self.read())

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        if not upserts:
            return self._scan(base_commits).drop("commit")
        latest_df = self._scan(upserts)
        if len(upserts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("commit"))
            )
            latest_df = (
                latest_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        if base_commits:
            latest_df = self._without_keys(
                self._scan(base_commits), self._scan(upserts)
            ).unionByName(latest_df)
        return latest_df.drop("commit")

    def _without_keys(self, rows: DataFrame, exclude_df: DataFrame) -> DataFrame:
        if not self.key:
            raise ValueError(f"the table at {self.path} was opened without a key")
        keys_df = exclude_df.select(
            *(F.col(name).alias(f"_known_{name}") for name in self.key)
        )
        return rows.join(
            keys_df,
            [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in self.key],
            "left_anti",
        )

    def _attempts(self) -> list[Commit]:
        folder_names = filter(
            _COMMIT_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [Commit.named(self.path, name) for name in folder_names]

    def _is_finished(self, attempt: Commit) -> bool:
        if attempt.folder not in self._finished and files.exists(
            self.spark, f"{attempt.folder}/_SUCCESS"
        ):
            self._finished.add(attempt.folder)
        return attempt.folder in self._finished

    def _labelled(self, label: str | None) -> Commit | None:
        attempts = self._attempts() if label else []
        return next(
            (
                attempt
                for attempt in attempts
                if attempt.label == label and self._is_finished(attempt)
            ),
            None,
        )

    def _current(self, before: str | None = None) -> list[Commit]:
        """Return the completed commits from the latest ``replace`` onward, oldest first."""
        cutoff, commits = self._labelled(before), []
        for attempt in reversed(self._attempts()):
            if (cutoff is None or attempt.number < cutoff.number) and self._is_finished(
                attempt
            ):
                commits.append(attempt)
                if attempt.kind == "replace":
                    break
        return commits[::-1]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return conform_to_schema(self.spark.range(0).select(), self.schema).filter(
                F.lit(False)
            )
        reader = self.spark.read.option("basePath", self.path)
        paths = [commit.folder for commit in commits]
        if self.schema is None:
            return reader.parquet(*paths)
        rows = reader.schema(self.schema).parquet(*paths)
        return rows.select(*self.schema.names, *({"commit"} & set(rows.columns)))

    def _commit(
        self, kind: str, rows: DataFrame, label: str, check: Check | None = None
    ) -> DataFrame:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.schema is None:
            self.schema = rows.schema.toNullable()
        if (committed_df := self.written(label)) is not None:
            return committed_df
        attempts = self._attempts()
        commit_number = attempts[-1].number + 1 if attempts else 1
        commit = Commit.named(
            self.path,
            "-".join(filter(None, (f"commit={commit_number:09d}", kind, label))),
        )
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.key
            )
        writer = rows.write.partitionBy(*self.partition_by)
        if check is None:
            writer.option(_MARK_SUCCESS_OPTION, "true").parquet(commit.folder)
        else:
            self._write_checked(writer, commit.folder, check)
        return self._scan([commit]).drop("commit")

    def _write_checked(
        self, writer: DataFrameWriter, commit_folder: str, check: Check
    ) -> None:
        """Stage, validate and publish a commit. Spark hides the staging folder, even from file streaming sources."""
        staging_folder = f"{self.path}/_unchecked-{uuid.uuid4().hex}"
        cleanup = files.make_temporary_folder(self.spark, staging_folder)
        try:
            writer.option(_MARK_SUCCESS_OPTION, "false").parquet(
                staged_path := f"{staging_folder}/rows"
            )
            check(self.spark.read.schema(self.schema).parquet(staged_path))
            files.publish_folder(self.spark, staged_path, commit_folder)
            # Write the marker last, since folder renames are not atomic on object stores.
            files.make_empty_file(self.spark, f"{commit_folder}/_SUCCESS")
        finally:
            cleanup()


def apply_partial_updates(
    existing_df: DataFrame, updates_df: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Build full rows for an upsert that updates only some columns.

    An update that matches an existing row takes ``update_cols`` from the update and the remaining
    columns from that row. An unmatched update is used as is.
    """
    previous_df = existing_df.select(key, F.struct(*existing_df.columns).alias("_old"))
    preserved_cols = [
        name for name in existing_df.columns if name != key and name not in update_cols
    ]
    return (
        conform_to_schema(updates_df, existing_df.schema)
        .join(previous_df, key, "left")
        .withColumns(
            {
                c: F.when(F.isnull("_old"), F.col(c)).otherwise(F.col("_old")[c])
                for c in preserved_cols
            }
        )
        .select(*existing_df.columns)
    )
