"""Exact integer percentiles without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS_PER_DOUBLING = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each percentile p per group as the value at position ``ceil(p * n / 100)`` in ascending order.

    ``value_col`` must hold non-negative integers, such as durations. Null values are ignored, and null
    keys form their own group. A log-scale histogram locates the block containing each target position,
    and only the distinct values in those blocks are sorted.
    """
    block = F.floor(F.log2(F.col(value_col) + 1.0) * _BLOCKS_PER_DOUBLING)
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("key"), value_col, block.alias("block")
    )

    # Positions are scaled by 100 so that comparisons need no rounding.
    positions = {
        name: F.col("total") * percentile for name, percentile in percentiles.items()
    }
    running_window = Window.partitionBy("key").orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def is_in_block(position: Column) -> Column:
        return (F.col("before") * 100 < position) & (
            position <= (F.col("before") + F.col("count")) * 100
        )

    target_blocks_df = (
        values_df.groupBy("key", "block")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(running_window) - F.col("count"),
                "total": F.sum("count").over(full_window),
            }
        )
        .filter(F.exists(F.array(*positions.values()), is_in_block))
        .drop("count")
    )
    rank = F.col("before") + F.sum("count").over(
        Window.partitionBy("key", "block").orderBy(value_col)
    )
    percentile_aggs = (
        F.min(F.when(F.col("rank") * 100 >= position, F.col(value_col))).alias(name)
        for name, position in positions.items()
    )
    return (
        values_df.groupBy("key", "block", value_col)
        .count()
        .join(target_blocks_df, ["key", "block"])
        .withColumn("rank", rank)
        .groupBy("key")
        .agg(*percentile_aggs)
        .select("key.*", *percentiles)
    )
