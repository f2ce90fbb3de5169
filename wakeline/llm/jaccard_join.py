"""Document self-join on the Jaccard similarity of word shingles.

1. Documents with the same shingle set are deduplicated into one *node*, so duplicates add no further cost.
2. The LSH forest finds candidate nodes that share a prefix, shortened until the target recall is met.
3. Candidates are grouped by the smallest node they share a prefix with. Each group (``home``) is split
   into blocks of bounded size.
4. Two blocks that share a prefix form a *tile*, in which similarities are computed exactly.
   Each pair of nodes belongs to at most one tile, and pairs are never materialized as rows.
5. Dense prefix buckets are pruned first (see ``crowds``), so neither tight clusters of near-duplicates
   nor texts that share common boilerplate need pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.components import (
    LINK_STATS_SCHEMA,
    assign_clusters,
    compute_link_stats,
)
from wakeline.llm.crowds import NUM_GRADES, classify_dense_nodes
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.shingles import count_overlaps, shingle_batch
from wakeline.llm.tasks import Columns, broadcast_if_small, map_tiles, text_or_empty
from wakeline.plans.joins import salted_inner_join, salted_lookup_join
from wakeline.plans.scratch import (
    materialize,
    materialize_with_counts,
    materialize_result,
)

BLOCK_NODES = 384
"""Target number of nodes per block. A long text counts as several nodes."""
_SHINGLES_PER_NODE = 2048
_CROWD_NODES = 32
# Private shingles are counted only for dense nodes, so other nodes get a grade that never prunes a pair.
_SPARSE_NODE_DEFAULTS = {"grade": -1, "core": False}

TextJoin = Callable[[DataFrame, int], DataFrame]
"""Joins ``text`` onto a DataFrame by ``node``, given the DataFrame's row count."""


def jaccard_join(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least the forest's threshold.

    Returns one row per integer id: ``class_id`` (the smallest id in its connected component), ``n_links``
    (other documents linked directly, including duplicates), ``n_copies`` (documents with the same shingle set,
    including itself) and ``kept`` (whether ``class_id`` is the row's own id). Every link is verified on the full
    texts, with shingles compared by 64-bit hashes.

    Words are split on ASCII whitespace and lowercased. Null, empty or blank texts are never
    linked. Rows with a null id are dropped. Rows that share an id are treated as one document; if their texts
    differ, the one with the smallest digest is used. Other columns are ignored, and empty
    input gives an empty result.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    clusters = materialize_result(
        texts.sparkSession,
        partial(_cluster_texts, texts.dropna(subset="id"), forest, block_nodes),
    )
    return clusters.select(
        F.col("id").alias(id_col), "class_id", "n_links", "n_copies", "kept"
    )


def _cluster_texts(texts: DataFrame, forest: LSHForest, block_nodes: int) -> DataFrame:
    signed = materialize(forest.sign(texts))
    content = F.min(F.when(F.col("size") > 0, F.struct("digest", "size"))).alias(
        "content"
    )
    by_id = (
        signed.groupBy("id")
        .agg(content, F.count("*").alias("times"))
        .select("id", "content.*", "times")
    )
    members, counts = materialize_with_counts(by_id, repeated=F.col("times") > 1)
    by_digest = members.dropna().groupBy("digest", "size")
    nodes = materialize(
        by_digest.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )

    def join_texts(df: DataFrame, row_count: int) -> DataFrame:
        joined = texts.withColumnRenamed("id", "node").join(
            broadcast_if_small(df, row_count), "node"
        )
        return joined.distinct() if counts["repeated"] else joined

    blocks = _blocks(
        _find_candidates(signed, nodes, forest), join_texts, forest, block_nodes
    )
    core_stats = blocks.filter("core").selectExpr(
        "node", "home_copies - copies AS links", "home AS root"
    )
    link_stats = materialize(
        _verify_tiles(blocks, join_texts, forest).unionByName(core_stats)
    )
    return assign_clusters(members.select("id", "digest"), nodes, link_stats)


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each :func:`jaccard_join` cluster.

    Rows with a null id belong to no cluster and are retained.
    """
    ids = documents.select(F.col(id_col).cast("long").alias("id"))
    keep_flags = jaccard_join(documents, forest, id_col, text_col).select(
        F.col(id_col).alias("id"), "kept"
    )
    duplicate_ids = keep_flags.join(ids.groupBy("id").count(), "id").filter(
        "NOT kept OR count > 1"
    )
    duplicate_ids, counts = materialize_with_counts(
        duplicate_ids, repeated=F.col("kept")
    )

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = broadcast_if_small(
            ids_df.select(F.col("id").alias(id_col)), counts["rows"]
        )
        return documents.join(ids_df, documents[id_col] == ids_df[id_col], how)

    unique_documents = filter_by_ids(duplicate_ids, "left_anti")
    if not counts["repeated"]:
        return unique_documents
    return unique_documents.union(
        filter_by_ids(duplicate_ids.filter("kept"), "left_semi").dropDuplicates(
            [id_col]
        )
    )


def _find_candidates(
    signed: DataFrame, nodes: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return the nodes that share a prefix bucket with another node.

    Each row has the shared ``prefixes``, their smallest node (``anchor``) and largest bucket size (``crowd``).
    """
    prefix_length = forest.prefix_length(
        dict(signed.filter("size > 0").groupBy("reach").count().collect())
    )
    leaves = signed.withColumnRenamed("id", "node").join(nodes, ["node", "digest"])
    matched = materialize(forest.matched_prefixes(leaves, prefix_length))
    bucket_stats = matched.groupBy("prefix").agg(
        F.min("node").alias("anchor"), F.count("*").alias("crowd")
    )
    candidates = (
        salted_lookup_join(
            matched, bucket_stats.filter("crowd > 1"), "prefix", "node", "inner"
        )
        .groupBy("node")
        .agg(
            F.min("anchor").alias("anchor"),
            F.collect_set("prefix").alias("prefixes"),
            F.max("crowd").alias("crowd"),
        )
    )
    return materialize(candidates.join(nodes, "node"))


def _num_blocks(block_nodes: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes needs."""
    total_size = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_NODE)))
    return F.ceil(total_size / (_SHINGLES_PER_NODE * block_nodes)).alias("parts")


def _block_index() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("parts"))


def _blocks(
    candidates: DataFrame, join_texts: TextJoin, forest: LSHForest, block_nodes: int
) -> DataFrame:
    """Classify candidates, group them by anchor, grade and core flag (``home``), and assign blocks (``part``)."""
    dense_nodes = candidates.filter(F.col("crowd") > _CROWD_NODES).select(
        "anchor", "node", "digest", "size"
    )
    dense_nodes = salted_lookup_join(
        dense_nodes,
        dense_nodes.groupBy("anchor").agg(_num_blocks(block_nodes)),
        "anchor",
        "node",
    )
    dense_nodes, counts = materialize_with_counts(
        dense_nodes.withColumn("part", _block_index())
    )
    if counts["rows"]:
        classified = materialize(
            classify_dense_nodes(
                materialize(join_texts(dense_nodes, counts["rows"])), forest
            )
        )
        candidates = candidates.join(classified, "node", "left").fillna(
            _SPARSE_NODE_DEFAULTS
        )
    else:
        candidates = candidates.withColumns(
            {name: F.lit(value) for name, value in _SPARSE_NODE_DEFAULTS.items()}
        )
    groups = candidates.groupBy("anchor", *_SPARSE_NODE_DEFAULTS).agg(
        F.min("node").alias("home"),
        F.sum("copies").alias("home_copies"),
        _num_blocks(block_nodes),
    )
    return materialize(
        salted_lookup_join(
            candidates, groups, ["anchor", *_SPARSE_NODE_DEFAULTS], "node"
        ).withColumn("part", _block_index())
    )


def _find_partner_blocks(blocks: DataFrame) -> DataFrame:
    """For each ``node``, find the blocks (``other``) that share one of its prefixes and may hold a new link.

    Groups are joined only to compatible grades, so the many groups that share boilerplate are never paired.
    """
    leaves = blocks.withColumn("prefix", F.explode("prefixes"))
    grade = F.col("grade")
    prefix_blocks = materialize(
        leaves.select("prefix", "grade", "core", "home", "part", "parts").distinct()
    )
    compatible_grades = F.explode(
        F.sequence(F.lit(_SPARSE_NODE_DEFAULTS["grade"]), NUM_GRADES - 1 - grade)
    )
    query_groups = (
        prefix_blocks.select("prefix", "grade", "core", "home")
        .distinct()
        .withColumn("grade", compatible_grades)
    )
    target_blocks = prefix_blocks.select(
        "prefix", "grade", F.struct("home", "part", "parts").alias("other")
    )
    pairs = salted_inner_join(
        query_groups, target_blocks, ["prefix", "grade"], "home", "other"
    )
    is_same_core = F.col("core") & (F.col("home") == F.col("other.home"))
    pairs = materialize(pairs.filter(~is_same_core).select("prefix", "home", "other"))
    partners = salted_inner_join(
        leaves.select("prefix", "home", "node"),
        pairs,
        ["prefix", "home"],
        "node",
        "other",
    )
    return partners.select("node", "other").distinct()


def _verify_tiles(
    blocks: DataFrame, join_texts: TextJoin, forest: LSHForest
) -> DataFrame:
    """Replicate each text to the tiles its block forms with its partners, and compute link statistics per tile."""
    own_block = F.struct("home", "part", "parts")
    other_block = F.col("other")
    assignments, counts = materialize_with_counts(
        blocks.join(_find_partner_blocks(blocks), "node").select(
            "node",
            "digest",
            "copies",
            F.least(own_block, other_block).alias("first"),
            F.greatest(own_block, other_block).alias("second"),
            (own_block <= other_block).alias("in_first"),
            (own_block >= other_block).alias("in_second"),
        )
    )
    partition_key = F.hash("first.home", "second.home") + F.expr(
        "first.part * second.parts + second.part"
    )
    tiles = join_texts(assignments, counts["rows"])
    return map_tiles(
        tiles,
        ["first", "second"],
        partition_key,
        LINK_STATS_SCHEMA,
        partial(_verify, forest=forest),
    )


def _verify(tile: pa.RecordBatch, forest: LSHForest) -> Columns:
    tile, shingle_sets = shingle_batch(tile, forest.shingle_words)
    in_first, in_second = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("in_first", "in_second")
    )
    first = np.flatnonzero(in_first)
    second = np.flatnonzero(in_second)
    sizes = np.array(list(map(len, shingle_sets)))
    threshold = forest.exact_threshold
    overlaps = count_overlaps(shingle_sets, in_first, in_second)
    union_sizes = sizes[first, None] + sizes[second] - overlaps
    is_linked = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    left, right = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(first, second) else is_linked
    )
    return compute_link_stats(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), first[left], second[right]
    )
