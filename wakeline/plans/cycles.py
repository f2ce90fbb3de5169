"""Find the edges of a directed graph that belong to a cycle of any length.

The transitive closure is never built; every iteration holds one row per edge. Three reductions
alternate, and a more expensive one runs only when the cheaper ones stop making enough progress:

1. Trimming drops dangling edges. This removes shallow trees, which account for nearly all edges.
2. Contraction collapses each non-branching chain into a single edge. The number of iterations is
   logarithmic in the chain length.
3. Splitting separates strongly connected components by bidirectional label propagation. The number
   of iterations grows with the remaining graph's diameter, regardless of how many cycles share a node.

Each row keeps its original edge in ``link`` while ``source`` and ``sink`` are rewritten. Once those
two are equal (a self-loop), the edge is known to be on a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize, materialize_with_counts
from wakeline.plans.walks import find_terminal_nodes

_MIN_SHRINK_FACTOR = 0.75


def _trim_dangling_edges(links: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose sink has no outgoing edge."""
    nodes_with_incoming = links.select(F.col("sink").alias("source")).distinct()
    nodes_with_outgoing = links.select(F.col("source").alias("sink")).distinct()
    return salted_lookup_join(
        salted_lookup_join(links, nodes_with_outgoing, "sink", "link", "left_semi"),
        nodes_with_incoming,
        "source",
        "link",
        "left_semi",
    )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Emit each distinct edge in both directions as ``(id, next)``, with ``forward`` marking the original."""
    forward = F.struct(
        F.lit(True).alias("forward"),
        F.col("source").alias("id"),
        F.col("sink").alias("next"),
    )
    backward = F.struct(
        F.lit(False).alias("forward"),
        F.col("sink").alias("id"),
        F.col("source").alias("next"),
    )
    return (
        links.select("source", "sink")
        .distinct()
        .select(F.inline(F.array(forward, backward)))
    )


def _with_endpoint_values(
    links: DataFrame, nodes: DataFrame, value_col: str
) -> DataFrame:
    """Add ``at_source`` and ``at_sink`` structs with each endpoint's ``forward`` and ``backward`` ``value_col``."""
    direction_aggs = (
        F.max(F.when(F.col("forward") == is_forward, F.col(value_col))).alias(direction)
        for direction, is_forward in (("forward", True), ("backward", False))
    )
    node_values = nodes.groupBy("id").agg(F.struct(*direction_aggs))
    for endpoint in ("source", "sink"):
        links = salted_lookup_join(
            links, node_values.toDF(endpoint, f"at_{endpoint}"), endpoint, "link"
        )
    return links


def _contract_chains(links: DataFrame) -> DataFrame:
    """Contract chains of nodes with in-degree and out-degree 1, rewriting each edge to span its whole chain."""
    single_neighbor_edges = (
        _to_bidirectional_edges(links)
        .groupBy("forward", "id")
        .agg(F.min("next").alias("next"), F.count("*").alias("ways"))
        .filter(F.col("ways") == 1)
    )
    neighbors_by_node = single_neighbor_edges.groupBy("id").agg(
        F.collect_list(F.struct("forward", "next")).alias("steps")
    )
    pointers = (
        neighbors_by_node.filter(F.array_size("steps") == 2)
        .select("id", F.inline("steps"))
        .select(
            F.struct("forward", "id").alias("node"),
            F.struct("forward", F.col("next").alias("id")).alias("target"),
        )
    )
    chain_endpoints = find_terminal_nodes(materialize(pointers)).select(
        "node.*", F.col("end.id").alias("end")
    )
    # A chain with no terminal node is itself a cycle.
    is_cycle = F.isnotnull("at_source") & F.isnull("at_source.backward")
    return _with_endpoint_values(links, chain_endpoints, "end").select(
        "link",
        F.coalesce("at_source.backward", "source").alias("source"),
        F.when(is_cycle, F.col("source"))
        .otherwise(F.coalesce("at_sink.forward", "sink"))
        .alias("sink"),
    )


def _split_components(links: DataFrame) -> DataFrame:
    """Drop edges between strongly connected components and collapse at least one component to self-loops.

    Each node is labeled with the minimum node that can reach it and the minimum node it can reach,
    ordered by hash. All nodes in a component share both labels. Nodes whose two labels identify the
    same node make up that node's component.
    """
    bidirectional_edges = materialize(_to_bidirectional_edges(links))
    join_keys = ["forward", "id"]
    labels = (
        bidirectional_edges.select("id")
        .distinct()
        .select(
            "id",
            F.explode(F.lit([True, False])).alias("forward"),
            F.struct(F.xxhash64("id"), "id").alias("label"),
        )
    )
    frontier = labels
    while True:
        candidate_labels = (
            salted_lookup_join(
                bidirectional_edges, frontier, join_keys, "next", "inner"
            )
            .groupBy("forward", F.col("next").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        has_smaller_label = F.col("offer") < F.col("label")
        joined_labels, counts = materialize_with_counts(
            labels.join(candidate_labels, join_keys, "left"), improved=has_smaller_label
        )
        labels = joined_labels.select(
            *join_keys, F.least("label", "offer").alias("label")
        )
        frontier = joined_labels.filter(has_smaller_label).select(
            *join_keys, F.col("offer").alias("label")
        )
        if not counts["improved"]:
            break
    is_resolved = F.col("at_source.forward") == F.col("at_source.backward")
    return (
        _with_endpoint_values(links, labels, "label")
        .filter(F.col("at_source") == F.col("at_sink"))
        .select(
            "link",
            "source",
            F.when(is_resolved, F.col("source")).otherwise(F.col("sink")).alias("sink"),
        )
    )


def find_cycle_edges(links: DataFrame, source_col: str, sink_col: str) -> DataFrame:
    """Given distinct ``(source_col, sink_col)`` edges, return those whose source is reachable from their sink."""
    is_self_loop = F.col("source") == F.col("sink")
    remaining_edges = links.select(
        F.struct(source_col, sink_col).alias("link"),
        F.col(source_col).alias("source"),
        F.col(sink_col).alias("sink"),
    )
    cycle_edges = remaining_edges.filter(is_self_loop)
    previous_count = float("inf")
    while True:
        for reduction in (
            _trim_dangling_edges,
            _contract_chains,
            _trim_dangling_edges,
            _split_components,
        ):
            remaining_edges, counts = materialize_with_counts(
                reduction(remaining_edges.filter(~is_self_loop)),
                undecided=~is_self_loop,
            )
            if counts["rows"] > counts["undecided"]:
                cycle_edges = cycle_edges.unionByName(
                    remaining_edges.filter(is_self_loop)
                )
            if not counts["undecided"]:
                return cycle_edges.select("link.*")
            if counts["undecided"] <= previous_count * _MIN_SHRINK_FACTOR:
                break
        previous_count = counts["undecided"]
