"""Audit of document filter interactions: what each filter removes at every step of every ordering.

A document's outcome under every ordering depends only on its *mask*, the bitmask of filters it fails.
Each mask maps to one packed integer with a field for every outcome of every step. Adding these integers
adds all fields at once, so a group's entire audit is a single sum, unpacked at the end. The fields are wide
enough that no count can overflow into the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import to_column, is_true
from wakeline.llm.tasks import Columns, map_tiles

_OUTCOME_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "shapley")
_FIELD_DTYPE = np.dtype("<u8")
_MAX_FILTERS = 7


def audit_filters(
    documents: DataFrame,
    fail_conditions: Mapping[str, Column | str],
    group_col: Column | str,
    loss_conditions: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Return document counts per group (``part``), ``filter_order`` and 1-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter's one-letter name to the condition under which a document fails it. At
    most seven filters are supported, as the number of orderings grows factorially. The counts are ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing
    only its filter), one column per entry of ``loss_conditions`` (removed documents that meet the condition), and
    ``shapley`` (documents removed by the step's filter, summed over all orderings).

    A null condition is treated as false, and a null ``group_col`` value as the empty string. Duplicate rows are
    all counted. Other columns are ignored, and empty input gives an empty result.
    """
    letters, loss_conditions = "".join(fail_conditions), dict(loss_conditions or {})
    if not 1 <= len(fail_conditions) <= _MAX_FILTERS or any(
        len(name) != 1 for name in fail_conditions
    ):
        raise ValueError(f"name from 1 to {_MAX_FILTERS} filters, each by one letter")
    if conflicts := loss_conditions.keys() & {
        "part",
        "filter_order",
        "step",
        *_OUTCOME_COLUMNS,
    }:
        raise ValueError(f"the audit has its own column {min(conflicts)}")

    mask = sum(
        is_true(to_column(condition)).cast("int") * (1 << bit)
        for bit, condition in enumerate(fail_conditions.values())
    )
    counts = F.array(
        F.count("*"),
        *(F.count_if(to_column(condition)) for condition in loss_conditions.values()),
    )
    group_key = F.coalesce(to_column(group_col).cast("string"), F.lit(""))
    masks = documents.groupBy(group_key.alias("part"), mask.alias("mask")).agg(
        counts.alias("counts")
    )
    count_fields = ", ".join(
        f"`{name}` long"
        for name in (*_OUTCOME_COLUMNS[:-1], *loss_conditions, _OUTCOME_COLUMNS[-1])
    )
    schema = f"part string, filter_order string, step int, {count_fields}"
    return map_tiles(
        masks,
        ["part"],
        F.xxhash64("part"),
        schema,
        partial(_audit_part, letters=letters),
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest ``filter_order`` per ``part``, its cost (``work``) and the highest cost (``most_work``).

    All orderings keep the same documents, but a filter skips those already removed. ``costs`` gives each
    filter's cost per document, defaulting to zero. Ties go to the ordering that sorts first.
    """
    letter = F.substr("filter_order", "step", F.lit(1))
    cost = F.coalesce(
        *(F.when(letter == name, float(value)) for name, value in costs.items()),
        F.lit(0.0),
    )
    # Decimal sums are order-independent, so ties do not depend on the partitioning.
    total_cost = F.sum(
        ((F.col("kept") + F.col("removed")) * cost).cast("decimal(38, 9)")
    ).cast("double")
    order_costs = audit.groupBy("part", "filter_order").agg(total_cost.alias("work"))
    cheapest = F.min(F.struct("work", "filter_order")).alias("least")
    max_cost = F.max("work").alias("most_work")
    return (
        order_costs.groupBy("part")
        .agg(cheapest, max_cost)
        .select("part", "least.filter_order", "least.work", "most_work")
    )


@cache
def packed_outcomes(mask: int, filters: int) -> int:
    """Pack into one integer what a document with this mask contributes to each outcome, ordering and step."""
    orders = np.array(list(permutations(range(filters))))
    fails = (mask >> orders & 1).astype(bool)
    cumulative_failures = fails.cumsum(axis=1)
    removed = fails & (cumulative_failures == 1)
    shapley = np.bincount(orders[removed], minlength=filters)[orders]
    fields = np.stack(
        [
            cumulative_failures == 0,
            removed,
            fails & ~removed,
            mask == 1 << orders,
            shapley,
        ]
    )
    return int.from_bytes(fields.astype(_FIELD_DTYPE).tobytes(), "little")


def aggregate_outcomes(
    masks: Sequence[int], counts: Sequence[int], filters: int
) -> dict[str, np.ndarray]:
    """Return each outcome's count per ordering and step, given the document count for each mask."""
    num_orders = len(list(permutations(range(filters))))
    if sum(counts) * num_orders >= 1 << 63:
        raise OverflowError("the counts over all orders do not fit 64 bits")
    total = sum(
        count * packed_outcomes(mask, filters)
        for mask, count in zip(masks, counts, strict=True)
    )
    fields = np.frombuffer(
        total.to_bytes(
            len(_OUTCOME_COLUMNS) * num_orders * filters * _FIELD_DTYPE.itemsize,
            "little",
        ),
        _FIELD_DTYPE,
    )
    return dict(
        zip(
            _OUTCOME_COLUMNS, fields.astype(np.int64).reshape(len(_OUTCOME_COLUMNS), -1)
        )
    )


def _audit_part(masks: pa.RecordBatch, letters: str) -> Columns:
    total_outcomes, *loss_outcomes = (
        aggregate_outcomes(masks["mask"].to_pylist(), counts, len(letters))
        for counts in zip(*masks["counts"].to_pylist())
    )
    orders = ["".join(order) for order in permutations(letters) for _ in letters]
    return (
        pa.repeat(masks["part"][0], len(orders)),
        orders,
        np.arange(len(orders)) % len(letters) + 1,
        *(total_outcomes[name] for name in _OUTCOME_COLUMNS[:-1]),
        *(outcomes["removed"] for outcomes in loss_outcomes),
        total_outcomes[_OUTCOME_COLUMNS[-1]],
    )
