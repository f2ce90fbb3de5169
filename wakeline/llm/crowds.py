"""Exact, linear-time pruning of dense LSH prefix buckets before pairwise comparison.

A bucket becomes dense for two reasons. The first is near-duplicates: those close to the bucket's consensus
set form its *core* and are all linked by the triangle inequality. The second is boilerplate shared by
unrelated texts. A shingle is *private* if no other text in a dense bucket contains it, and the overlap of two
texts is bounded by the smaller of their shared shingle counts. They can therefore link only if their
private-to-shared ratios sum to at most ``1 / threshold - 1``.
This budget is split into ``NUM_GRADES`` equal steps, and a text's *grade* is the number of steps its ratio
exceeds. Two texts whose grades sum to ``NUM_GRADES`` or more cannot link and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import from_binary, to_binary
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.shingles import shingle_batch
from wakeline.llm.tasks import Columns, explode_range, map_batches, map_tiles, slices

NUM_GRADES = 4
_SHINGLES_PER_RANGE = 1 << 20


def classify_dense_nodes(dense_nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the ``grade`` and ``core`` flag of each ``node`` in a dense bucket. Core nodes have grade 0.

    ``dense_nodes`` must be materialized and contain each node's ``text``, ``digest`` and ``size``, its group's
    ``anchor`` and block count (``parts``), and its own block index (``part``).
    """
    threshold = forest.exact_threshold
    private_count = F.coalesce("private", F.lit(0))
    in_core = F.isnotnull("core")
    budget = (F.col("size") - private_count) * (
        threshold.denominator - threshold.numerator
    )
    exceeds_step = (
        private_count * threshold.numerator * NUM_GRADES > step * budget
        for step in range(1, NUM_GRADES + 1)
    )
    grade = F.when(in_core, 0).otherwise(sum(flag.cast("int") for flag in exceeds_step))
    return (
        dense_nodes.select("node", "size")
        .distinct()
        .join(_count_unique_shingles(dense_nodes, forest), "node", "left")
        .join(
            _find_core_nodes(dense_nodes, forest).withColumn("core", F.lit(True)),
            "node",
            "left",
        )
        .select("node", grade.alias("grade"), in_core.alias("core"))
    )


def _count_unique_shingles(dense_nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Count each node's shingles that occur in no other dense node, partitioning shingles by hash range."""
    num_ranges = dense_nodes.agg(F.sum("size")).first()[0] // _SHINGLES_PER_RANGE + 1

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            rows, shingle_sets = shingle_batch(rows, forest.shingle_words)
            if not shingle_sets:
                continue
            order = np.argsort(shingles := np.concatenate(shingle_sets))
            shingles = shingles[order]
            nodes = np.repeat(rows["node"].to_numpy(), list(map(len, shingle_sets)))[
                order
            ]
            # Two occurrences are enough to show that a shingle is shared.
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[2:] = shingles[2:] != shingles[:-2]
            postings = np.column_stack([shingles.view(np.int64), nodes])[keep_mask]
            range_ids, starts = np.unique(
                (shingles[keep_mask] >> 32) * num_ranges >> 32, return_index=True
            )
            yield range_ids, to_binary(
                postings.view(np.uint8).ravel(), 16 * np.append(starts, len(postings))
            )

    def count_private_shingles(tile: pa.RecordBatch) -> Columns:
        shingles, nodes = from_binary(tile["held"])[0].view(np.int64).reshape(-1, 2).T
        _, first_indices, frequencies = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return np.unique(nodes[first_indices[frequencies == 1]], return_counts=True)

    partitioned = map_batches(
        dense_nodes.select("node", "digest", "text"),
        "range long, held binary",
        partition_shingles,
    )
    partial_counts = map_tiles(
        partitioned,
        ["range"],
        F.col("range"),
        "node long, private long",
        count_private_shingles,
    )
    return partial_counts.groupBy("node").agg(F.sum("private").alias("private"))


def _find_core_nodes(dense_nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the nodes within half the Jaccard distance threshold of their group's consensus set.

    Any set is a valid centre; using the shingles found in most texts of one block gives a large core.
    """
    radius = (1 - forest.exact_threshold) / 2

    def compute_consensus(block: pa.RecordBatch) -> Columns:
        block, shingle_sets = shingle_batch(block, forest.shingle_words)
        shingles, frequencies = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *shingle_sets]), return_counts=True
        )
        return (
            block["anchor"][:1],
            block["parts"][:1],
            [shingles[2 * frequencies > len(shingle_sets)].tobytes()],
        )

    def filter_within_radius(block: pa.RecordBatch) -> Columns:
        centre = np.frombuffer(
            b"".join(block["centre"].drop_null().to_pylist()), np.uint64
        )
        block, shingle_sets = shingle_batch(
            block.filter(block["centre"].is_null()), forest.shingle_words
        )
        overlaps = np.array(
            [
                len(np.intersect1d(shingles, centre, assume_unique=True))
                for shingles in shingle_sets
            ],
            np.int64,
        )
        union_sizes = (
            np.array(list(map(len, shingle_sets)), np.int64) + len(centre) - overlaps
        )
        return [
            block["node"].filter(
                (union_sizes - overlaps) * radius.denominator
                <= union_sizes * radius.numerator
            )
        ]

    keys = ["anchor", "part"]
    partition_key = F.hash("anchor") + F.col("part")
    centres = map_tiles(
        dense_nodes.filter("part = 0"),
        keys,
        partition_key,
        "anchor long, parts long, centre binary",
        compute_consensus,
    )
    with_centres = dense_nodes.unionByName(
        centres.withColumn("part", explode_range(F.col("parts"))), True
    )
    return map_tiles(
        with_centres, keys, partition_key, "node long", filter_within_radius
    )
