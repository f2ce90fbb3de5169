"""Size-balanced sharding by histogram sort (Kale and Krishnan, "A comparison based parallel sorting algorithm").

Candidate boundaries (*probes*) are sent to all partitions, which count the exact bytes between them.
Probes are refined around every boundary that is still too far from its target. This search uses only
keys and sizes; the documents themselves are shuffled once, after the splitters are known.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.text import to_column, byte_length
from wakeline.llm.tasks import unique_column_name
from wakeline.plans.joins import get_shuffle_partitions
from wakeline.plans.scratch import materialize

ROW_OVERHEAD = 16
"""Per-row overhead in bytes, added to the size of the text."""
_PROBES_PER_SPLITTER = 16
_RANGE_TOLERANCE = 0.25
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class _HistogramBin:
    """Row count and byte size for keys from ``low`` to ``high``. A key packs two 64-bit integers into one."""

    low: int
    high: int
    rows: int
    size: int


def _pack_key(major: int, minor: int) -> int:
    return (major + _SIGN_BIT) << 64 | (minor + _SIGN_BIT)


def _bin_index(boundaries: Sequence[int], major: Column, minor: Column) -> Column:
    """Return the key's bin index: the number of sorted boundaries less than or equal to it."""
    boundary_bytes = np.array(
        [boundary.to_bytes(16, "big") for boundary in boundaries], "S16"
    )

    @F.arrow_udf("int")
    def find_bin(majors: pa.Array, minors: pa.Array) -> pa.Array:
        key_parts = np.column_stack([majors.to_numpy(), minors.to_numpy()]).view(
            np.uint64
        ) ^ np.uint64(_SIGN_BIT)
        return pa.array(
            np.searchsorted(
                boundary_bytes, key_parts.astype(">u8").view("S16").ravel(), "right"
            ),
            pa.int32(),
        )

    return find_bin(major, minor)


def _build_histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the probes in order, with bounds tightened to the keys they contain."""
    bin_stats_df = keys_df.groupBy(
        _bin_index(probes, F.col("major"), F.col("minor")).alias("bin")
    ).agg(
        F.min("major"),
        F.min("minor"),
        F.max("major"),
        F.max("minor"),
        F.count("*"),
        F.sum("size"),
    )
    edges = [0, *probes, 1 << 128]
    return [
        _HistogramBin(
            max(_pack_key(*bounds[:2]), edges[bin_idx]),
            min(_pack_key(*bounds[2:]), edges[bin_idx + 1] - 1),
            row_count,
            size,
        )
        for bin_idx, *bounds, row_count, size in sorted(bin_stats_df.collect())
    ]


def _find_splitters(
    keys_df: DataFrame, tolerances: Sequence[float]
) -> tuple[list[int], list[int]]:
    """Return the splitters for ``len(tolerances) + 1`` ranges of equal byte size, and each range's row offset.

    A splitter may miss its target by its tolerance, a fraction of the total bytes, or by less than one
    key's bytes. Trailing empty ranges have no splitter.
    """
    probes: list[int] = []
    while bins := _build_histogram(keys_df, probes):
        byte_offsets = [0, *accumulate(b.size for b in bins)]
        split_edges, bins_to_refine = [], {}
        for i, tolerance in enumerate(tolerances, 1):
            target = byte_offsets[-1] * i / (len(tolerances) + 1)
            bin_idx = bisect_right(byte_offsets, target) - 1
            split_edges.append(
                min(
                    bin_idx,
                    bin_idx + 1,
                    key=lambda edge: abs(byte_offsets[edge] - target),
                )
            )
            if (
                abs(byte_offsets[split_edges[-1]] - target)
                > tolerance * byte_offsets[-1]
                and bins[bin_idx].low < bins[bin_idx].high
            ):
                bins_to_refine[bins[bin_idx]] = (
                    bins_to_refine.get(bins[bin_idx], 0) + _PROBES_PER_SPLITTER
                )
        if not bins_to_refine:
            row_offsets = [0, *accumulate(b.rows for b in bins)]
            return [bins[edge].low for edge in split_edges if edge < len(bins)], [
                row_offsets[edge] for edge in [0, *split_edges]
            ]
        # Drop probes far from every target to keep the probe count proportional to the number of splitters.
        nearby_probes = {
            bins[edge].low
            for split in split_edges
            for edge in range(max(split - 1, 0), min(split + 2, len(bins)))
        }
        refined_probes = {
            b.high - (b.high - b.low) * step // n
            for b, n in bins_to_refine.items()
            for step in range(n)
        }
        probes = sorted(nearby_probes | refined_probes)
    return [], [0]


def shard_by_bytes(
    documents: DataFrame,
    num_shards: int,
    order_by: Column | str | None = None,
    tolerance: float = 0.001,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot`` (a contiguous zero-based index within the shard).

    Shards and slots are ordered by the integer column ``order_by``, nulls first; the default is a random order
    determined by ``seed``. Ties are broken by a hash of id and text, so one value may span many shards. Every
    boundary is within ``tolerance`` times a shard's byte size of its target, or as close as whole rows allow.
    A shard is sorted as several ranges in parallel, so no task has to hold an entire shard.

    The size is the text's UTF-8 byte length (0 if null) plus :data:`ROW_OVERHEAD`. All rows are preserved,
    including those with null ids; duplicates get adjacent slots in one shard. Shards may be empty if rows are
    few or very large. Existing columns with the output names are replaced. The input is read twice and must
    not change between reads.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("there must be a shard, and the tolerance cannot be negative")
    size = byte_length(text_col) + ROW_OVERHEAD
    major = (
        F.xxhash64(F.lit(seed), id_col)
        if order_by is None
        else to_column(order_by).cast("long")
    )
    major = F.coalesce(major, F.lit(-_SIGN_BIT))
    minor = F.xxhash64(id_col, text_col, F.lit(seed))
    keys_df = materialize(
        documents.select(major.alias("major"), minor.alias("minor"), size.alias("size"))
    )

    ranges_per_shard = math.ceil(get_shuffle_partitions(documents) / num_shards)
    num_ranges = num_shards * ranges_per_shard
    tolerances = [
        (
            _RANGE_TOLERANCE / num_ranges
            if edge % ranges_per_shard
            else tolerance / num_shards
        )
        for edge in range(1, num_ranges)
    ]
    splitters, row_offsets = _find_splitters(keys_df, tolerances)
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    range_col = unique_column_name(documents, "range")
    partitioned_df = documents.withColumn(
        range_col, _bin_index(splitters, major, minor)
    ).repartitionById(num_ranges, range_col)
    slot_offset = F.from_json(F.lit(str(slot_offsets)), "array<long>")[F.col(range_col)]
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(major, minor)) - 1
    )
    new_columns = {
        "size": size,
        "shard": F.floor(F.col(range_col) / ranges_per_shard).cast("int"),
        "slot": slot_offset + index_in_range,
    }
    return partitioned_df.withColumns(new_columns).drop(range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_by_bytes` to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
