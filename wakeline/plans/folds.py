"""Ordered aggregation over groups of any size with a user-defined Python reducer.

Rows are range-partitioned by group key and sort order, so a large group spans as many tasks as it needs. Each
task folds its part of a group into a *summary* (a partial aggregate), one batch at a time. Only the first and
last group of a partition can cross its boundaries, so only their summaries are shuffled and merged in order.
All other groups are finalized locally.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Summary = TypeVar("Summary")
_GROUPS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Reducer(Generic[Summary]):
    """An aggregation that may depend on row order.

    ``of_row`` converts one row, given as a dict, to a summary. ``merge(earlier, later)`` combines the summaries of
    two adjacent row ranges; it must be associative, need not be commutative, and may mutate ``earlier``.
    ``start`` is the initial summary for every group. ``finish`` converts the final summary to the values of
    ``columns``, a DDL schema such as ``"total BIGINT, name STRING"``.
    """

    start: Summary
    of_row: Callable[[dict], Summary]
    merge: Callable[[Summary, Summary], Summary]
    finish: Callable[[Summary], Sequence]
    columns: str


def fold_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Group by ``keys``, including null keys, and apply ``reducer`` to each group's rows sorted by ``order_by``.

    The sort is ascending with nulls first, and the order of ties is undefined. Every column is passed to the
    reducer, so select only the required columns beforehand.
    """
    start = reducer.start
    of_row = reducer.of_row
    merge = reducer.merge
    finish = reducer.finish
    # Copy the initial summary for each group if a merge could mutate it.
    is_start_immutable = _is_immutable(start)
    partitioned_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    agg_schema = StructType.fromDDL(reducer.columns)
    partial_schema = (
        StructType([*df.select(*keys, *order_by).schema])
        .add("_summary", "binary")
        .add("_totals", agg_schema)
    )
    result_schema = StructType([*df.select(*keys).schema, *agg_schema])

    def merge_and_finish(summaries: Iterable[Summary]) -> Sequence:
        return finish(
            reduce(merge, summaries, start if is_start_immutable else deepcopy(start))
        )

    def aggregate_partial(
        first_row: dict,
        group_rows: Iterable[dict],
        is_interior_group: Callable[[], bool],
    ) -> list:
        sort_values = [first_row[name] for name in order_by]
        summary = reduce(merge, map(of_row, group_rows))
        if is_interior_group():
            return [
                *sort_values,
                None,
                dict(zip(agg_schema.names, merge_and_finish([summary]), strict=True)),
            ]
        return [*sort_values, cloudpickle.dumps(summary), None]

    def aggregate_final(
        first_row: dict, partial_rows: Iterable[dict], _: Callable[[], bool]
    ) -> Iterable:
        if first_row["_summary"] is None:
            return first_row["_totals"].values()
        return merge_and_finish(pickle.loads(row["_summary"]) for row in partial_rows)

    partials_df = _map_sorted_groups(
        partitioned_df, keys, partial_schema, aggregate_partial
    )
    sorted_partials_df = partials_df.repartition(*keys).sortWithinPartitions(
        *keys, *order_by
    )
    return _map_sorted_groups(sorted_partials_df, keys, result_schema, aggregate_final)


def _is_immutable(value: object) -> bool:
    if isinstance(value, tuple):
        return not hasattr(value, "__dict__") and all(map(_is_immutable, value))
    return value is None or type(value) in (bool, int, float, str, bytes)


def _map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: StructType,
    group_func: Callable[[dict, Iterable[dict], Callable[[], bool]], Iterable],
) -> DataFrame:
    """Map each run of equal keys in a partition to one row: the keys followed by the output of ``group_func``.

    ``group_func`` receives the group's first row, all of its rows, and a callback. After consuming the rows, it
    may use the callback to check whether the group is interior, i.e. neither first nor last in the partition.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        is_first, is_last = True, False

        def iter_rows() -> Iterator[dict]:
            nonlocal is_last
            for batch in batches:
                yield from batch.to_pylist()
            is_last = True

        def is_interior_group() -> bool:
            return not (is_first or is_last)

        for _, group in groupby(iter_rows(), itemgetter(*keys)):
            first_row = next(group)
            values = [
                *(first_row[name] for name in keys),
                *group_func(first_row, chain([first_row], group), is_interior_group),
            ]
            yield dict(zip(schema.names, values, strict=True))
            is_first = False

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = map_groups(batches)
        while batch_rows := list(islice(output_rows, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
