"""Running totals, ranks and as-of joins over groups of any size.

A window over ``partitionBy(key)`` sorts all rows of a key in one task. Here each key is split into
ordered blocks instead. One small window over the block totals computes each block's prefix aggregate,
and the blocks are then scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.text import to_column
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize

BLOCK_BITS = 16
"""A block spans 65,536 positions: about one minute at millisecond resolution."""
STEP_BLOCK_BITS = 12
"""Step ordinals are dense, so their blocks are full and can be narrower."""
MICROSECOND_BLOCK_BITS = 26
"""A block spans about one minute at microsecond resolution."""

Fold = tuple[Callable[[Column | str], Column], Column | str]
"""An aggregate function that can merge its own partial results (sum, min, max), and its input column."""


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Fold],
    inclusive: bool,
) -> DataFrame:
    """Compute running aggregates per key. Requires a ``_block`` column that is non-decreasing along ``order_by``."""
    input_cols = {name: f"_{name}" for name in aggregates}
    df = df.withColumns(
        {input_cols[name]: to_column(value) for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {
        name: agg_func(input_cols[name]) for name, (agg_func, _) in aggregates.items()
    }

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes_df = (
        df.groupBy(*keys, "_block")
        .agg(*(expr.alias(input_cols[name]) for name, expr in agg_exprs.items()))
        .withColumns(
            {
                input_cols[name]: expr.over(prefix_window)
                for name, expr in agg_exprs.items()
            }
        )
        .dropna("all", subset=list(input_cols.values()))
    )
    # Seed each block with its prefix aggregate as an extra row that sorts first.
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_own"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.withColumn("_own", F.lit(True))
        .unionByName(prefixes_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_own")
        .drop("_own", "_block", *input_cols.values())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, Fold],
    inclusive: bool = True,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by an integer position column.

    Pre-aggregate to one row per key and position so that no task sorts more than
    ``2 ** block_bits`` rows of one key. With ``inclusive=False`` the current row is excluded.
    """
    blocked_df = df.withColumn("_block", F.shiftright(position_col, block_bits))
    return _scan_blocks(blocked_df, keys, [position_col], aggregates, inclusive)


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a range partition ID that increases with ``order_by``, giving balanced blocks for any value distribution.

    Spark determines range boundaries by sampling, so materialize the result
    before reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        output_col, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted ascending by ``order_by``, which must have no ties."""
    blocked_df = materialize(with_range_partition_id(df, [*keys, *order_by], "_block"))
    return _scan_blocks(
        blocked_df, keys, order_by, {output_col: (F.sum, F.lit(1))}, inclusive=True
    )


def carry_forward(
    probes: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add to each probe the maximum ``value_col`` among updates with the same keys at or before its position.

    ``probes`` must be unique per key and position; :func:`as_of_join` accepts duplicates. To get the latest update,
    use a struct value with the position as its first field. Probes and updates are never joined pairwise.
    """
    max_values_df = updates.groupBy(*keys, position_col).agg(
        F.max(value_col).alias(value_col)
    )
    combined_df = probes.withColumn("_probe", F.lit(True)).unionByName(
        max_values_df, allowMissingColumns=True
    )
    blocked_df = combined_df.withColumn(
        "_block", F.shiftright(position_col, block_bits)
    )
    filled_df = _scan_blocks(
        blocked_df,
        keys,
        [position_col, "_probe"],
        {value_col: (F.max, value_col)},
        inclusive=True,
    )
    return filled_df.filter("_probe").drop("_probe")


def as_of_join(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    salt_by: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Apply :func:`carry_forward` to rows that may share the same keys and position. Null keys never match."""
    probes = df.select(*keys, position_col).dropna().distinct()
    return salted_lookup_join(
        df,
        carry_forward(probes, updates, keys, position_col, value_col, block_bits),
        [*keys, position_col],
        salt_by,
    )
