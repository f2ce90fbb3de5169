"""Skew-resistant range joins between points in time and the spans that contain them.

Joining on the key alone would produce the Cartesian product of each key's points and spans. Both
joins here add a time bin (``cell``) to the join key. Cell widths are powers of two (``level``), a
span covers at most two cells, and a point is assigned to one cell for each width its key uses.

Points have the integer column ``at``; spans have ``first`` and ``last``, both inclusive. Points are
deduplicated before matching, so rows that share a timestamp add no join cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import BLOCK_BITS, carry_forward
from wakeline.plans.scratch import materialize

_LEVEL_STEP = 4
_SIGN_BIT = 63


def _bit_length(value: Column) -> Column:
    return F.length(F.bin(value))


def _span_length() -> Column:
    return F.coalesce(F.try_subtract("last", "first"), F.lit(2**_SIGN_BIT - 1))


def _cell_index(time_col: str) -> Column:
    return F.call_function("shiftright", F.col(time_col), F.col("level"))


def _with_span_levels(points: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Deduplicate points and add their key's bitmask of span ``levels`` and ``longest`` span length."""
    level_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level"))
    span_stats = spans.groupBy(key).agg(
        F.bit_or(level_bit).alias("levels"), F.max(_span_length()).alias("longest")
    )
    distinct_points = points.select(key, "at").dropna().distinct()
    # Use an outer join; otherwise Spark might broadcast the points and explode an entire key in a single task.
    return salted_lookup_join(
        distinct_points, span_stats, key, "at", sample_from=points
    ).fillna({"levels": 0})


def _explode_point_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row per level, with the cell that contains it."""
    bits = F.sequence(F.lit(0), _bit_length(F.col("levels")) - 1)
    levels = F.filter(bits, lambda bit: F.getbit("levels", bit) == 1)
    return (
        points.withColumn("level", F.explode(levels))
        .withColumn("cell", _cell_index("at"))
        .drop("levels")
    )


def join_containing_spans(
    points: DataFrame, spans: DataFrame, key: str, span_id_col: str
) -> DataFrame:
    """Join each distinct ``(key, at)`` to every span of that key with ``first <= at <= last``.

    Cell width roughly matches span length, so each span is only compared with nearby points.
    """
    level = F.least(
        F.ceil(_bit_length(_span_length()) / _LEVEL_STEP).cast("int") * _LEVEL_STEP,
        F.lit(_SIGN_BIT),
    )
    spans = spans.filter(F.col("first") <= F.col("last")).withColumn("level", level)
    span_cells = spans.withColumn(
        "cell", F.explode(F.sequence(_cell_index("first"), _cell_index("last")))
    )
    point_cells = _explode_point_cells(_with_span_levels(points, spans, key))
    return (
        salted_lookup_join(
            span_cells, point_cells, [key, "level", "cell"], span_id_col, "inner"
        )
        .filter(F.col("at").between(F.col("first"), F.col("last")))
        .drop("level", "cell", "longest")
    )


def max_over_containing_spans(
    points: DataFrame, spans: DataFrame, key: str, value_col: str
) -> DataFrame:
    """For each distinct ``(key, at)`` inside a span, return the maximum ``value_col`` of its containing spans.

    The cost is independent of how heavily spans overlap. Each span is split at the coarsest cell
    boundary inside it, so both segments extend from that boundary into their cell. A segment contains
    the points of its cell that are no farther from the boundary than its own endpoint. The result is
    therefore a running maximum over each cell, ordered towards the boundary.
    """

    def get_boundary_offset(time_col: str) -> Column:
        """Return the negated distance from the boundary. Unlike other bits, the sign bit is set left of the boundary."""
        is_right_side = (F.getbit(time_col, "level") == 1) != (
            F.col("level") == _SIGN_BIT
        )
        high_bits = F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("level"))
        return (
            F.when(is_right_side, F.bitwise_not(time_col))
            .otherwise(F.col(time_col))
            .bitwiseOR(high_bits)
            .alias("position")
        )

    cell_keys = [key, "level", "cell"]
    level = _bit_length(F.col("first").bitwiseXOR(F.col("last"))) - 1
    spans = spans.filter(F.col("first") <= F.col("last")).withColumn("level", level)
    segments = spans.withColumn("end", F.explode(F.array("first", "last"))).select(
        key,
        "level",
        _cell_index("end").alias("cell"),
        get_boundary_offset("end"),
        value_col,
    )
    point_cells = (
        _explode_point_cells(materialize(_with_span_levels(points, spans, key)))
        .select(*cell_keys, get_boundary_offset("at"), "at", "longest")
        .filter(F.bitwise_not("position") <= F.col("longest"))
        .drop("longest")
    )
    # Most cells are too narrow to cause skew, so a regular window is sufficient for them.
    is_narrow = F.col("level") <= BLOCK_BITS
    running_max = F.max(value_col).over(
        Window.partitionBy(*cell_keys).orderBy("position")
    )
    segment_maxima = (
        segments.filter(is_narrow)
        .groupBy(*cell_keys, "position")
        .agg(F.max(value_col).alias(value_col))
    )
    narrow = (
        point_cells.filter(is_narrow)
        .unionByName(segment_maxima, allowMissingColumns=True)
        .withColumn(value_col, running_max)
    )
    wide = carry_forward(
        point_cells.filter(~is_narrow),
        segments.filter(~is_narrow),
        cell_keys,
        "position",
        value_col,
    )
    return (
        narrow.unionByName(wide)
        .dropna(subset=["at", value_col])
        .groupBy(key, "at")
        .agg(F.max(value_col).alias(value_col))
    )
