"""Data quality checks on the stored history: inconsistent records, serialization format drift, oversized outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import ERROR, has_status, is_unknown
from wakeline.functions.steps import has_valid_timestamps
from wakeline.functions.text import byte_length

_BITMAP_WORD_SHIFT = 6


def _unpivot_findings(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    wide = df.select(
        "workflow_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    return wide.unpivot("workflow_id", list(counts), "finding", "affected").filter(
        F.col("affected") > 0
    )


def _count_step_inconsistencies(steps: DataFrame) -> DataFrame:
    """Count each workflow's ``steps``, its ``reversed`` and ``untimed`` steps, and ``gaps`` in its step ids.

    Step ids are packed into 64-bit bitmap words before the shuffle; a gap is a set bit just above an unset one.
    A step in a word's highest bit is also emitted to the next word, since it precedes that word's lowest bit.
    """
    word_index = F.shiftright("function_id", _BITMAP_WORD_SHIFT)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("function_id").bitwiseAND(63).cast("int"),
    )
    is_own_word = F.col("word") == word_index
    bitmaps = (
        steps.withColumn(
            "word",
            F.explode(
                F.when(bit_mask < 0, F.array(word_index, word_index + 1)).otherwise(
                    F.array(word_index)
                )
            ),
        )
        .groupBy("workflow_id", "word")
        .agg(
            F.bit_or(F.when(is_own_word & (F.col("function_id") > 0), bit_mask)).alias(
                "following"
            ),
            F.bit_or(F.when(is_own_word, F.shiftleft(bit_mask, 1)).otherwise(1)).alias(
                "preceded"
            ),
            F.count_if(is_own_word).alias("steps"),
            F.count_if(is_own_word & ~has_valid_timestamps()).alias("reversed"),
            F.count_if(is_own_word & has_valid_timestamps().isNull()).alias("untimed"),
        )
    )
    gap_count = F.bit_count(F.col("following").bitwiseAND(F.bitwise_not("preceded")))
    return bitmaps.groupBy("workflow_id").agg(
        F.sum(gap_count).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("steps", "reversed", "untimed")),
    )


def history_audit(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per workflow id and inconsistency, with the number of records ``affected``."""
    workflow_checks = workflows.select(
        "workflow_id",
        is_unknown().alias("unknown_status"),
        (F.col("updated_at") < F.col("created_at")).alias("updated_before_created"),
        (has_status(ERROR) & F.isnull("error")).alias("error_missing"),
    )
    return _unpivot_findings(
        workflow_checks.join(_count_step_inconsistencies(steps), "workflow_id", "full"),
        {
            **{name: F.col(name) for name in workflow_checks.columns[1:]},
            "orphan_steps": F.when(F.isnull("error_missing"), F.col("steps")),
            "step_gaps": F.col("gaps"),
            "reversed_steps": F.col("reversed"),
            "untimed_steps": F.col("untimed"),
        },
    )


def format_drift(
    workflows: DataFrame,
    steps: DataFrame,
    expected_format: str = payload.DEFAULT_FORMAT,
) -> DataFrame:
    """Return workflows with rows in a format other than ``expected_format``, flagging those that mix formats."""
    row_formats = workflows.select("workflow_id", "serialization").unionByName(
        steps.select("workflow_id", "serialization")
    )
    unexpected_formats = (
        row_formats.filter(F.col("serialization") != expected_format)
        .groupBy("workflow_id")
        .agg(
            F.collect_set("serialization").alias("formats"),
            F.count("*").alias("foreign_rows"),
        )
    )
    has_expected = F.col("total_rows") > F.col("foreign_rows")
    formats = F.sort_array(
        F.when(has_expected, F.array_append("formats", expected_format)).otherwise(
            F.col("formats")
        )
    )
    return (
        row_formats.groupBy("workflow_id")
        .agg(F.count("*").alias("total_rows"))
        .join(unexpected_formats, "workflow_id")
        .select(
            "workflow_id",
            formats.alias("formats"),
            "total_rows",
            "foreign_rows",
            (F.array_size(formats) > 1).alias("mixed"),
        )
    )


def find_largest_outputs(steps: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` steps by stored output size for each step name, with the totals for that name."""
    sizes = steps.filter(F.isnotnull("output")).select(
        "function_name",
        "workflow_id",
        "function_id",
        byte_length("output").alias("output_bytes"),
    )
    totals = sizes.groupBy("function_name").agg(
        F.sum("output_bytes").alias("name_bytes"), F.count("*").alias("name_steps")
    )
    # Spark also applies the limit map-side, so only `top_n` rows per name and task are shuffled.
    size_window = Window.partitionBy("function_name").orderBy(
        F.desc("output_bytes"), "workflow_id", "function_id"
    )
    return (
        sizes.withColumn("size_rank", F.row_number().over(size_window))
        .filter(F.col("size_rank") <= top_n)
        .join(totals, "function_name")
        .select(
            "function_name",
            "size_rank",
            "workflow_id",
            "function_id",
            "output_bytes",
            "name_bytes",
            "name_steps",
        )
    )
