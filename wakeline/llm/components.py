"""Clustering from pairwise links: link counts and connected components without materializing every link.

Each tile aggregates its links into one row of *link stats* per node: the node's neighbour count and the
smallest node reachable from it within the tile. A dense cluster therefore produces only one row per member.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tasks import Columns
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize_with_counts

LINK_STATS_SCHEMA = "node long, links long, root long"


def compute_link_stats(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Compute stats for links ``left[i]``-``right[i]`` (indices into ``nodes``), weighting neighbours by copy count."""
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])

    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    parent = np.arange(len(unique_nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    has_links = link_counts > 0
    return (
        nodes[has_links],
        link_counts[has_links],
        unique_nodes[parent[inverse[has_links]]],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges with ``node > root``, map each non-root ``node`` to ``root``, the smallest node in its component.

    Each iteration attaches a node to its smallest neighbour, redirects its other edges to that neighbour and
    shortcuts one level (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").
    The edge count never grows, and the number of iterations is logarithmic in the component size.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("least"))
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("least").alias("above")
        )
        joined = salted_lookup_join(
            salted_lookup_join(edges, parents, "node", "root"),
            grandparents,
            "root",
            "node",
            sample_from=edges,
        )
        is_parent_edge = F.col("root") == F.col("least")
        endpoints = (
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("least")),
            F.coalesce("above", "root"),
        )
        updated_edges = (
            joined.groupBy(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
            )
            .agg(F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("moved"))
            .filter("node > root")
        )
        edges, counts = materialize_with_counts(updated_edges, moved=F.col("moved"))
        edges = edges.drop("moved")
        if not counts["moved"]:
            return edges


def assign_clusters(
    members: DataFrame, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Assign each member to a cluster, returning ``id``, ``n_copies``, ``n_links``, ``class_id`` and ``kept``.

    ``members`` has ``id`` and a content ``digest``, which is null for members that cannot be linked.
    ``nodes`` has one row per digest, with its smallest id as ``node`` and its number of ``copies``.
    ``link_stats`` is read several times and should be materialized.
    """
    link_counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(
        link_stats.filter("node > root").select("node", "root")
    )
    linked_nodes = (
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    copy_count = F.coalesce("copies", F.lit(1))
    cluster_id = F.coalesce("root", "node", "id")
    return salted_lookup_join(members, linked_nodes, "digest", "id").select(
        "id",
        copy_count.alias("n_copies"),
        (copy_count - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        cluster_id.alias("class_id"),
        (cluster_id == F.col("id")).alias("kept"),
    )
