"""A copy of the history optimized for lookups by workflow id, using only built-in Spark and Parquet features.

Workflows and steps are bucketed identically, so they join without a shuffle. A filter on the id prunes the scan
to one bucket file. That file is sorted and has small row groups, so min/max statistics narrow the scan to one
row group, and a Bloom filter skips that too if the id is absent.

Buckets hold the first steps of each workflow. The remaining steps of a long workflow, such as a large fan-out,
go to separate *overflow* files, split by size to avoid task skew.

Changes since the build are stored in a second set of the same tables, the *recent* tables. A refresh rewrites
only those, so a read opens at most two sets regardless of the number of refreshes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.steps import references_child
from wakeline.functions.text import any_null, is_true
from wakeline.plans.buckets import BucketSpec, get_max_buckets
from wakeline.plans.joins import salted_inner_join, estimated_bytes, salted_lookup_join
from wakeline.plans.scratch import materialize, materialize_with_counts, scratch_scope
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import (
    PRIMARY_KEYS,
    STEPS,
    WORKFLOWS,
    conform_to_schema,
    schema_of,
)
from wakeline.sources.table import Table

MAX_STEPS_IN_BUCKET = 1_024
ROW_GROUP_BYTES = 4 << 20
_TARGET_BUCKET_BYTES = 256 << 20
_MIN_BUCKETS = 8
_MAX_PUSHDOWN_IDS = 100

_ID = "workflow_id"
_CHILD = "child_workflow_id"
_LINKS = "links"
_WAITING = "waiting_links"
_LINK_SCHEMA = "workflow_id STRING, child_workflow_id STRING, function_id BIGINT"

Ids = Sequence[str] | DataFrame
"""Workflow ids: a list, or a DataFrame of any size with a ``workflow_id`` column. Unknown ids match no rows."""


class _Manifest(NamedTuple):
    """The store's current directories and storage layout settings."""

    generation: str
    buckets: int
    steps_in_bucket: int
    row_group_bytes: int
    recent: str | None = None


def _open_manifest_table(spark: SparkSession, location: str) -> Table:
    schema_ddl = "generation STRING, buckets INT, steps_in_bucket INT, row_group_bytes BIGINT, recent STRING"
    return Table(spark, f"{location}/lookup_store", schema=schema_ddl)


class LookupStore:
    """A snapshot of the latest published store in a directory. Reads return the stored rows unchanged.

    The snapshot is immutable: a later build or refresh returns a new store. ``generation`` identifies its build.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._space = Workspace(spark, location, location)
        if (
            row := _open_manifest_table(spark, self._space.target).read().first()
        ) is None:
            raise FileNotFoundError(f"no lookup store has been built in {location}")
        self._manifest = _Manifest(*row)
        self.generation = row.generation
        self._folders = [
            self._space.path(name) for name in (row.generation, row.recent) if name
        ]
        self._opened: dict[tuple[str, str], list[DataFrame]] = {}

    @classmethod
    def build(
        cls,
        workspace: Workspace,
        buckets: int | None = None,
        steps_in_bucket: int = MAX_STEPS_IN_BUCKET,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ) -> LookupStore:
        """Write the source workflows and steps to the target, using one bucket per 256 MB by default.

        Each build writes to a new directory that is published once complete. It also stores a narrow table of
        links to children that have a status row, so trees can be traversed without scanning the step ledger.
        """
        workflows = workspace.source.workflows
        steps = workspace.source.steps
        output_dir = workspace.new_path("lookup_tables")
        estimated_buckets = math.ceil(
            max(map(estimated_bytes, (workflows, steps))) / _TARGET_BUCKET_BYTES
        )
        num_buckets = buckets or min(
            max(estimated_buckets, _MIN_BUCKETS), get_max_buckets(workspace.spark)
        )
        manifest = _Manifest(
            output_dir.removeprefix(f"{workspace.target}/"),
            num_buckets,
            steps_in_bucket,
            row_group_bytes,
        )
        with scratch_scope():
            links, pending_links = _build_child_links(
                steps.filter(references_child()), workflows
            )
            _write_tables(
                output_dir,
                manifest,
                {WORKFLOWS: workflows, STEPS: steps, _LINKS: links},
                pending_links,
            )
        return cls._publish(workspace, manifest)

    @scratch_scope()
    def refresh(
        self, workflows: DataFrame | None = None, steps: DataFrame | None = None
    ) -> LookupStore:
        """Upsert status rows by workflow id, insert new steps and return the refreshed store.

        Input status rows are deduplicated by latest ``updated_at``. Null keys raise an error. A refresh is
        idempotent, and an interrupted one leaves the store unchanged. Each refresh rewrites all changes
        since the build, so rebuild once those make up a large share of the history.
        """
        updated_workflows = self._one_per_key(WORKFLOWS, workflows, "updated_at")
        input_steps = self._one_per_key(STEPS, steps)
        new_steps = materialize(
            input_steps.join(
                self.steps(input_steps), list(PRIMARY_KEYS[STEPS]), "left_anti"
            )
        )
        # A link stays pending until its child has a status row.
        child_refs = self._plain(_LINKS, f"{self._folders[-1]}/{_WAITING}")
        child_refs = child_refs.union(
            new_steps.filter(references_child()).select(*child_refs.columns)
        )
        children = (
            self.statuses(child_refs.select(F.col(_CHILD).alias(_ID)))
            .select(_ID)
            .union(updated_workflows.select(_ID))
        )
        links, pending_links = _build_child_links(child_refs, children.distinct())

        tables = {WORKFLOWS: updated_workflows, STEPS: new_steps, _LINKS: links}
        if self._manifest.recent:
            for name, df in tables.items():
                previous_df = self._plain(
                    name,
                    *(
                        f"{self._folders[-1]}/{name}/{part}"
                        for part in _get_table_parts(name)
                    ),
                )
                tables[name] = _merge_table_versions(name, previous_df, df)
        output_dir = self._space.new_path("recent_tables")
        _write_tables(output_dir, self._manifest, tables, pending_links)
        return self._publish(
            self._space,
            self._manifest._replace(
                recent=output_dir.removeprefix(f"{self._space.target}/")
            ),
        )

    def statuses(self, ids: Ids) -> DataFrame:
        """Return the status rows of the given workflows."""
        return self._fetch(WORKFLOWS, ids)

    def steps(self, ids: Ids) -> DataFrame:
        """Return the steps of the given workflows, including workflows without a status row."""
        return self._fetch(STEPS, ids)

    def status(self, workflow_id: str) -> DataFrame:
        """Return a workflow's status row, or an empty DataFrame if it has none."""
        return self.statuses([workflow_id])

    def step_list(self, workflow_id: str) -> DataFrame:
        """Return a workflow's steps in execution order."""
        return self.steps([workflow_id]).orderBy("function_id")

    def tree(
        self, workflow_id: str, max_depth: int = 10
    ) -> tuple[DataFrame, DataFrame]:
        """Return the status rows and steps of a workflow and its descendants up to ``max_depth``."""
        members = self.members(
            self.status(workflow_id).withColumn("max_depth", F.lit(max_depth))
        )
        return self.statuses(members), self.steps(members)

    def members(self, roots: DataFrame) -> DataFrame:
        """Return one row per ``root_id`` and ``workflow_id`` in its tree, with the minimum ``depth``.

        ``roots`` must have one row per ``workflow_id``, with its ``max_depth``. Only workflows with a status row
        are included or traversed. Traversal is breadth-first: each level reads only the links of newly visited nodes.
        """
        roots = roots.select(_ID, "max_depth")
        existing_roots = roots.join(self.statuses(roots), _ID, "left_semi").withColumn(
            "root_id", F.col(_ID)
        )
        members = None
        can_expand = F.col("depth") < F.col("max_depth")
        frontier = existing_roots.withColumn("depth", F.lit(0))
        while True:
            frontier, counts = materialize_with_counts(frontier, going_on=can_expand)
            members = frontier if members is None else members.unionByName(frontier)
            if not counts["going_on"]:
                return members.select("root_id", _ID, "depth")
            parents = frontier.filter(can_expand)
            children = salted_inner_join(
                self._fetch(_LINKS, parents),
                parents,
                _ID,
                "child_workflow_id",
                "root_id",
            )
            children = children.selectExpr(
                f"child_workflow_id AS {_ID}",
                "max_depth",
                "root_id",
                "depth + 1 AS depth",
            )
            frontier = children.distinct().join(
                members.select("root_id", _ID), ["root_id", _ID], "left_anti"
            )

    def paired(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Left join all steps to the given workflow columns, returning two DataFrames with the same schema.

        The first holds the bucketed steps, which are joined and can be grouped by workflow without a shuffle.
        The second holds the overflow steps, which use a salted join, and the steps added since the build.
        """
        overflow = self._overflow(STEPS)
        overflow_workflows = self.statuses(overflow.select(_ID).distinct()).select(
            _ID, *columns
        )
        joined_overflow = salted_lookup_join(
            overflow, materialize(overflow_workflows), _ID, "function_id"
        )

        # Join the base and recent tables separately, because Spark would shuffle their union.
        def join_workflow_columns(steps: DataFrame) -> DataFrame:
            joined = steps.withColumn("_workflow", F.lit(None))
            for workflows in self._sets(WORKFLOWS, "bucketed"):
                joined = joined.join(
                    workflows.select(_ID, F.struct(_ID, *columns).alias("_later")),
                    _ID,
                    "left",
                )
                joined = joined.withColumn(
                    "_workflow", F.coalesce("_later", "_workflow")
                ).drop("_later")
            return joined.select(
                *steps.columns, *(f"_workflow.{name}" for name in columns)
            )

        base_df, *recent_dfs = map(join_workflow_columns, self._sets(STEPS, "bucketed"))
        return base_df, _merge_table_versions(STEPS, joined_overflow, *recent_dfs)

    def _fetch(self, name: str, ids: Ids) -> DataFrame:
        """Fetch rows by id, using predicate pushdown for lists and small DataFrames and a bucketed semi join otherwise."""
        if (
            isinstance(ids, DataFrame)
            and len(id_rows := ids.select(_ID).take(_MAX_PUSHDOWN_IDS + 1))
            <= _MAX_PUSHDOWN_IDS
        ):
            ids = [row[_ID] for row in id_rows]
        if isinstance(ids, DataFrame):
            distinct_ids = ids.select(_ID).distinct()
            bucketed_ids = distinct_ids.repartition(self._manifest.buckets, _ID)
            df = _merge_table_versions(
                name,
                *(
                    table_df.join(bucketed_ids, _ID, "left_semi")
                    for table_df in self._sets(name, "bucketed")
                ),
            )
            if name == WORKFLOWS:
                return df
            return df.unionByName(
                salted_lookup_join(
                    self._overflow(name), distinct_ids, _ID, "function_id", "left_semi"
                )
            )
        df = _merge_table_versions(name, *self._sets(name, "bucketed"))
        df = (
            df
            if name == WORKFLOWS
            else df.unionByName(
                _merge_table_versions(name, *self._sets(name, "overflow"))
            )
        )
        return df.filter(
            F.col(_ID).isin(
                [workflow_id for workflow_id in ids if workflow_id is not None]
            )
        )

    def _sets(self, name: str, part: str) -> list[DataFrame]:
        """Return the base DataFrame for a table part, followed by the recent one if the store has been refreshed."""
        if (name, part) not in self._opened:
            bucket_spec = BucketSpec(_ID, self._manifest.buckets)
            paths = [f"{folder}/{name}/{part}" for folder in self._folders]
            self._opened[name, part] = [
                bucket_spec.read(self.spark, path, _get_schema(name)) for path in paths
            ]
        return self._opened[name, part]

    def _overflow(self, name: str) -> DataFrame:
        """Read the overflow as plain Parquet so that Spark splits it by size rather than by bucket."""
        return self._plain(
            name, *(f"{folder}/{name}/overflow" for folder in self._folders)
        )

    def _plain(self, name: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(_get_schema(name)).parquet(*paths)

    def _one_per_key(
        self, name: str, df: DataFrame | None, *order_by: str
    ) -> DataFrame:
        df = conform_to_schema(
            self.spark.range(0).select() if df is None else df, schema_of(name)
        )
        latest_row = F.max(
            F.struct(*order_by, F.struct(*df.columns).alias("row"))
        ).alias("last")
        deduplicated = (
            df.groupBy(*PRIMARY_KEYS[name]).agg(latest_row).select("last.row.*")
        )
        deduplicated, counts = materialize_with_counts(
            deduplicated, keyless=any_null(PRIMARY_KEYS[name])
        )
        if counts["keyless"]:
            raise ValueError(
                f"every row for {name} needs its {' and '.join(PRIMARY_KEYS[name])}"
            )
        return deduplicated

    @classmethod
    def _publish(cls, workspace: Workspace, manifest: _Manifest) -> LookupStore:
        columns = {name: F.lit(value) for name, value in manifest._asdict().items()}
        _open_manifest_table(workspace.spark, workspace.target).replace(
            workspace.spark.range(1, numPartitions=1).withColumns(columns)
        )
        return cls(workspace.spark, workspace.target)


def _get_table_parts(name: str) -> tuple[str, ...]:
    return ("bucketed",) if name == WORKFLOWS else ("bucketed", "overflow")


def _merge_table_versions(
    name: str, base_df: DataFrame, updates_df: DataFrame | None = None
) -> DataFrame:
    """Merge two versions of a table. Status rows are upserted; steps and links are appended."""
    if updates_df is None:
        return base_df
    return (
        base_df.join(updates_df.select(_ID), _ID, "left_anti")
        if name == WORKFLOWS
        else base_df
    ).unionByName(updates_df)


def _build_child_links(
    child_refs: DataFrame, workflows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each parent's first reference to each child into resolved (child in ``workflows``) and pending links."""
    first_refs = child_refs.groupBy(_ID, _CHILD).agg(
        F.min("function_id").alias("function_id")
    )
    known_ids = workflows.select(F.col(_ID).alias(_CHILD), F.lit(True).alias("known"))
    links = materialize(
        salted_lookup_join(first_refs, known_ids, _CHILD, _ID, sample_from=child_refs)
    )
    return links.filter("known").drop("known"), links.filter(F.isnull("known")).drop(
        "known"
    )


def _write_tables(
    output_dir: str,
    manifest: _Manifest,
    tables: dict[str, DataFrame],
    pending_links: DataFrame,
) -> None:
    num_buckets = manifest.buckets
    options = {
        "parquet.block.size": str(manifest.row_group_bytes),
        f"parquet.bloom.filter.enabled#{_ID}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(manifest.row_group_bytes // 16),
    }
    parts = {(WORKFLOWS, "bucketed"): tables[WORKFLOWS].repartition(num_buckets, _ID)}
    in_bucket = is_true(F.col("function_id").between(0, manifest.steps_in_bucket - 1))
    bucket_id = F.pmod(F.hash(_ID), F.lit(num_buckets))
    for name in (STEPS, _LINKS):
        parts[name, "bucketed"] = (
            tables[name].filter(in_bucket).repartition(num_buckets, _ID)
        )
        parts[name, "overflow"] = (
            tables[name]
            .filter(~in_bucket)
            .repartitionByRange(bucket_id, _ID, "function_id")
        )

    @inheritable_thread_target(pending_links.sparkSession)
    def write_part(part: tuple[str, str]) -> None:
        secondary_sort_columns = () if part[0] == WORKFLOWS else ("function_id",)
        BucketSpec(_ID, num_buckets, secondary_sort_columns).write(
            parts[part], "/".join([output_dir, *part]), options
        )

    with ThreadPoolExecutor() as pool:
        write_results = pool.map(write_part, parts)
        pending_links.write.parquet(f"{output_dir}/{_WAITING}")
        list(write_results)


def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(_LINK_SCHEMA) if name == _LINKS else schema_of(name)
