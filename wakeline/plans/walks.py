"""Graph traversals over pointers, such as child to parent, with no depth limit.

``pointers`` is a DataFrame with at most one row per ``node`` and a non-null ``target``. Every
function doubles the distance each pointer spans per iteration (pointer jumping), so a chain of
depth d takes about log2(d) joins and no iteration holds more than one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import STEP_BLOCK_BITS, with_running_aggregates
from wakeline.plans.scratch import materialize, materialize_with_counts


def _filter_target_nodes(df: DataFrame) -> DataFrame:
    """Keep the rows whose node is the target of some row. In a wide tree this is a small subset."""
    return df.join(
        df.select(F.col("target").alias("node")).distinct(), "node", "left_semi"
    )


def _jump_pointers(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join each row to its target's row in ``lookup``, added as the struct column ``ahead``."""
    targets = lookup.select(
        F.col("node").alias("target"),
        F.struct(*lookup.drop("node").columns).alias("ahead"),
    )
    return salted_lookup_join(df, targets, "target", "node", how)


def find_terminal_nodes(pointers: DataFrame) -> DataFrame:
    """Return the terminal node (``end``) of each ``node`` and the distance to it (``hops``).

    A terminal node has no pointer. Both columns are null if the path leads into a cycle.
    """

    def advance(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return _jump_pointers(df, lookup, "left").select(
            "node",
            F.coalesce("ahead.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.coalesce("ahead.walking", F.lit(False)).alias("walking"),
        )

    is_active = F.col("walking")
    initial = pointers.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(True).alias("walking"),
    )
    internal_nodes, counts = materialize_with_counts(
        _filter_target_nodes(initial), walking=is_active
    )
    previous_count = None
    # Every unresolved chain resolves at least one node per iteration, so no progress means only cycles remain.
    while counts["walking"] not in (0, previous_count):
        previous_count = counts["walking"]
        advanced = internal_nodes.filter(~is_active).unionByName(
            advance(internal_nodes.filter(is_active), internal_nodes)
        )
        internal_nodes, counts = materialize_with_counts(advanced, walking=is_active)
    return advance(initial, internal_nodes).select(
        "node",
        F.when(~is_active, F.col("target")).alias("end"),
        F.when(~is_active, F.col("hops")).alias("hops"),
    )


def min_over_reachable(nodes: DataFrame, value_col: str) -> DataFrame:
    """Return the minimum of ``value_col`` over each ``node`` and all nodes it reaches, or null if all are null.

    Traversal stops at a ``target`` that is null or has no row, and covers each cycle once.
    """

    def advance(df: DataFrame, lookup: DataFrame) -> DataFrame:
        min_value = F.least(value_col, F.col("ahead")[value_col])
        advanced = _jump_pointers(
            df.filter(F.isnotnull("target")), lookup, "left"
        ).select(
            "node",
            "ahead.target",
            min_value.alias(value_col),
            (~min_value.eqNullSafe(F.col(value_col))).alias("improved"),
        )
        return advanced.unionByName(
            df.filter(F.isnull("target")), allowMissingColumns=True
        )

    initial = materialize(nodes.select("node", "target", value_col))
    internal_nodes, counts = materialize_with_counts(
        _filter_target_nodes(initial), improved=F.isnotnull("target")
    )
    # If an iteration lowers no node's minimum, no later iteration can, so the result has converged.
    while counts["improved"]:
        materialized, counts = materialize_with_counts(
            advance(internal_nodes, internal_nodes), improved=F.col("improved")
        )
        internal_nodes = materialized.drop("improved")
    return advance(initial, internal_nodes).select("node", value_col)


def find_cycle_members(pointers: DataFrame) -> DataFrame:
    """Return the nodes that are on a cycle, each with the cycle's smallest node (``cycle``), its
    distance to that node (``place``) and the cycle's ``length``.
    """
    initial_min = F.struct(
        F.col("node").alias("cycle"), F.lit(0).cast("long").alias("place")
    )
    candidates = pointers.select("node", "target", initial_min.alias("smallest"))
    jump_size, previous_count = 1, None
    while True:
        # Each iteration prunes chains from both ends; only cycles keep all their nodes.
        target_min = F.struct(
            F.col("ahead.smallest.cycle").alias("cycle"),
            (F.col("ahead.smallest.place") + jump_size).alias("place"),
        )
        advanced = _jump_pointers(
            _filter_target_nodes(candidates), candidates, "inner"
        ).select(
            "node",
            F.col("ahead.target").alias("target"),
            F.least("smallest", target_min).alias("smallest"),
            (target_min < F.col("smallest")).alias("improved"),
        )
        materialized, counts = materialize_with_counts(
            advanced, improved=F.col("improved")
        )
        candidates = materialized.drop("improved")
        if counts["rows"] in (0, previous_count) and not counts["improved"]:
            break
        jump_size = jump_size * 2
        previous_count = counts["rows"]
    members = candidates.select("node", "smallest.*")
    return salted_lookup_join(
        members,
        members.groupBy("cycle").agg(F.count("*").alias("length")),
        "cycle",
        "node",
        "inner",
    )


def aggregate_upstream(
    pointers: DataFrame, sum_cols: Sequence[str], max_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the upstream nodes of each ``node`` that has any; ``height`` is their maximum distance in hops.

    ``sum_cols`` and ``max_cols`` name columns of ``pointers``. Each upstream node is counted once, and
    a node is excluded from its own aggregates, even on a cycle. Only partial aggregates are
    propagated, so no list of ancestors or descendants is ever built.
    """
    agg_fns = {
        **dict.fromkeys(sum_cols, F.sum),
        **dict.fromkeys([*max_cols, "height"], F.max),
    }

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )

    def propagate_to(destination_col: str, df: DataFrame, height: Column) -> DataFrame:
        return df.select(
            F.col(destination_col).alias("node"),
            *sum_cols,
            *max_cols,
            height.cast("long").alias("height"),
        )

    cycle_members = find_cycle_members(pointers)
    forest = pointers.join(cycle_members, "node", "left_anti")
    frontier, counts = materialize_with_counts(
        aggregate_by_node(propagate_to("target", forest, F.lit(1))).join(
            forest.select("node", "target"), "node", "left"
        ),
        pointing=F.col("target").isNotNull(),
    )
    partial_aggs = [frontier.drop("target")]
    jump_size = 1
    # Invariant: each row aggregates the nodes up to `jump_size` hops upstream and points `jump_size` hops downstream.
    while counts["pointing"]:
        frontier = frontier.filter(F.col("target").isNotNull())
        partial_aggs.append(
            propagate_to("target", frontier, F.col("height") + jump_size)
        )
        edges = frontier.select("node", "target")
        doubled = _jump_pointers(edges, edges, "inner").select(
            "node", F.col("ahead.target").alias("target")
        )
        frontier, counts = materialize_with_counts(
            aggregate_by_node(
                frontier.drop("target").unionByName(partial_aggs[-1])
            ).join(doubled, "node"),
            pointing=F.lit(True),
        )
        jump_size *= 2
    forest_aggs = aggregate_by_node(reduce(DataFrame.unionByName, partial_aggs))
    if cycle_members.isEmpty():
        return forest_aggs

    # A cycle member is also reachable from every other member and its subtrees: members with a higher
    # `place` reach it directly, and those with a lower one wrap around once through the smallest node.
    forest_aggs = materialize(forest_aggs)
    member_values = (
        propagate_to("node", pointers, F.lit(0))
        .unionByName(forest_aggs)
        .join(cycle_members, "node", "left_semi")
    )
    member_aggs = (
        aggregate_by_node(member_values)
        .join(cycle_members, "node")
        .withColumn("side", F.explode(F.lit([-1, 1])))
    )
    wrap_offset = F.when(F.col("side") == 1, F.col("length")).otherwise(0)
    cycle_aggs = with_running_aggregates(
        member_aggs.withColumns(
            {
                "order": F.col("side") * F.col("place"),
                "height": F.col("height") + F.col("place"),
            }
        ),
        ["cycle", "side"],
        "order",
        {name: (agg_fn, name) for name, agg_fn in agg_fns.items()},
        inclusive=False,
        block_bits=STEP_BLOCK_BITS,
    ).filter(F.col("height").isNotNull())
    return aggregate_by_node(
        forest_aggs.unionByName(
            propagate_to(
                "node", cycle_aggs, F.col("height") - F.col("place") + wrap_offset
            )
        )
    )
