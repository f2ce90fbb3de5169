"""Parallel Viterbi decoding over the chunks of long conversations.

This follows Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence".
Each chunk runs a backward pass from a speculative cost vector. A fix-up pass then recomputes it from its
successor's output vector, stopping once the old and new vectors differ by a constant, usually within a few
rows. Passes repeat until no chunk's vector changes. The converged vectors then determine the optimal path.

Some sequences, such as thousands of consecutive duplicates, stay dependent on the initial vector and would
need one pass per chunk. Conversations that have not converged after a few passes are solved exactly by
multiplying transfer matrices instead.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import turn_edits
from wakeline.llm.tasks import with_computed_columns
from wakeline.llm.turn_edits import INITIAL_COST_VECTOR, START, STATES, EditCosts
from wakeline.plans.scratch import materialize_with_counts

CHUNK_KEYS = ["conversation", "chunk"]
_TURN_COLUMNS = ("initials", "faults")
_MAX_FIX_UP_PASSES = 3
_CHUNK_BATCH_SIZE = 256


def compute_optimal_edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's part of the conversation's minimum-cost repair: ``cost``, ``audit`` and ``edits``.

    ``chunks`` is a materialized DataFrame with columns ``conversation``, ``chunk`` (consecutive within a
    conversation), ``is_first``, ``is_last``, ``initials`` and ``faults``.
    """
    is_single_chunk = F.col("is_first") & F.col("is_last")
    resolved = chunks.filter(is_single_chunk).withColumns(
        {"after": F.lit(list(costs.at_end)), "entry": F.lit(START)}
    )
    if (
        converged := _resolve_boundary_vectors(chunks.filter(~is_single_chunk), costs)
    ) is not None:
        resolved = resolved.unionByName(
            _with_entry_states(converged, costs).select(*resolved.columns)
        )

    def trace_edits(
        initials: str, faults: str, after: list[float], entry: int, is_last: bool
    ) -> tuple:
        cost, edits = turn_edits.trace_best_path(
            turn_edits.backward_pass(initials, faults, after, costs),
            entry,
            is_last,
            costs,
        )
        return cost, "".join(edit_code for _, edit_code, _ in edits), edits

    schema = "cost long, audit string, edits array<struct<offset: int, edit: string, new_role: string>>"
    return _map_chunks(
        resolved, ["after", "entry", "is_last"], schema, trace_edits
    ).drop("after", "entry")


def _map_chunks(
    chunks: DataFrame, input_cols: list[str], schema: str, compute: Callable[..., tuple]
) -> DataFrame:
    """Add the columns returned by ``compute``, passing each chunk's turn columns and ``input_cols`` by keyword."""

    def compute_batch(batch) -> list[list]:
        return list(
            map(list, zip(*(compute(**chunk) for chunk in batch.flatten().to_pylist())))
        )

    return with_computed_columns(
        chunks,
        F.array(F.struct(*_TURN_COLUMNS, *input_cols)),
        schema,
        compute_batch,
        _CHUNK_BATCH_SIZE,
    )


def with_neighbour(
    chunks: DataFrame, lookup: DataFrame, offset: int, **values: Column
) -> DataFrame:
    """Add ``values`` from the row of ``lookup`` at ``chunk + offset``, or null if outside the conversation."""
    shifted_chunk = (F.col("chunk") - offset).alias("chunk")
    neighbours = lookup.select(
        "conversation",
        shifted_chunk,
        *(value.alias(name) for name, value in values.items()),
    )
    return chunks.join(neighbours, CHUNK_KEYS, "left")


def _resolve_boundary_vectors(chunks: DataFrame, costs: EditCosts) -> DataFrame | None:
    """Return the chunks with their converged ``after`` cost vectors, or None if there are no chunks."""

    def run_speculative_pass(initials: str, faults: str, is_last: bool) -> tuple:
        after = costs.at_end if is_last else INITIAL_COST_VECTOR
        return (
            after,
            turn_edits.backward_pass(initials, faults, after, costs)[0].vector,
            True,
        )

    def run_fix_up_pass(
        initials: str,
        faults: str,
        after: list[float],
        before: list[float],
        offered: list[float],
    ) -> tuple:
        updated_before = turn_edits.fix_up_cost_vector(
            initials, faults, after, offered or after, costs
        )
        return offered or after, updated_before or before, updated_before is not None

    schema = "after array<double>, before array<double>, changed boolean"
    invalidates_predecessor = F.col("changed") & ~F.col("is_first")
    chunks = _map_chunks(chunks, ["is_last"], schema, run_speculative_pass)
    for num_passes in count():
        chunks, counts = materialize_with_counts(
            chunks, unsettling=invalidates_predecessor
        )
        if not counts["unsettling"]:
            return chunks if counts["rows"] else None
        boundary_vectors = chunks
        if num_passes == _MAX_FIX_UP_PASSES:
            unconverged = (
                chunks.filter(invalidates_predecessor).select("conversation").distinct()
            )
            exact_vectors = _compute_exact_vectors(
                chunks.join(unconverged, "conversation", "left_semi"), costs
            )
            boundary_vectors = chunks.join(
                exact_vectors, CHUNK_KEYS, "left"
            ).withColumn("before", F.coalesce("exact", "before"))
        fix_up_inputs = with_neighbour(
            chunks, boundary_vectors, 1, offered=F.col("before")
        )
        chunks = _map_chunks(
            fix_up_inputs, ["after", "before", "offered"], schema, run_fix_up_pass
        ).drop("offered")


def _scan_by_doubling(
    chunks: DataFrame, direction: int, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Run a parallel scan over ``value``, doubling the neighbour offset each step until all chunks are ``final``."""
    for step in count():
        chunks, counts = materialize_with_counts(
            chunks.select(*CHUNK_KEYS, "value", "final"), open=~F.col("final")
        )
        if not counts["open"]:
            return chunks
        chunks = with_neighbour(
            chunks, chunks, direction << step, other=F.col("value"), ends=F.col("final")
        )
        value = F.when(F.col("final"), F.col("value")).otherwise(
            combine(F.col("value"), F.col("other"))
        )
        chunks = chunks.withColumns(
            {"value": value, "final": F.col("final") | F.col("ends")}
        )


def _compute_exact_vectors(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``exact`` cost vector before each chunk as a min-plus suffix product of transfer matrices."""

    def build_matrix(
        initials: str, faults: str, before: list[float], is_last: bool
    ) -> tuple:
        if is_last:
            return [[cost] * len(STATES) for cost in before], True
        return turn_edits.compute_transfer_matrix(initials, faults, costs), False

    def min_plus_product(left: Column, right: Column) -> Column:
        def min_cost(row: Column, target: int) -> Column:
            return F.least(*(row[via] + right[via][target] for via in STATES))

        return F.transform(
            left, lambda row: F.array(*(min_cost(row, target) for target in STATES))
        )

    matrices = _map_chunks(
        chunks,
        ["before", "is_last"],
        "value array<array<double>>, final boolean",
        build_matrix,
    )
    suffix_costs = _scan_by_doubling(matrices, 1, min_plus_product).withColumn(
        "value", F.transform("value", lambda row: row[0])
    )
    return suffix_costs.select(
        *CHUNK_KEYS,
        F.transform("value", lambda cost: cost - F.array_min("value")).alias("exact"),
    )


def _with_entry_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``entry`` state on the optimal path.

    A chunk's exit state is usually independent of its entry state. Otherwise, its entry-to-exit mapping is
    composed with those of the preceding chunks.
    """

    def compute_exit_states(
        initials: str, faults: str, after: list[float], is_first: bool
    ) -> tuple:
        steps = turn_edits.backward_pass(initials, faults, after, costs)
        states = [
            turn_edits.find_exit_state(steps, START if is_first else state)
            for state in STATES
        ]
        return states, len(set(states)) == 1

    local_exits = _map_chunks(
        chunks.filter("NOT is_last"),
        ["after", "is_first"],
        "value array<int>, final boolean",
        compute_exit_states,
    )
    resolved_exits = _scan_by_doubling(
        local_exits,
        -1,
        lambda current, previous: F.transform(previous, lambda state: current[state]),
    )
    return with_neighbour(chunks, resolved_exits, -1, entry=F.col("value")[0]).fillna(
        START, ["entry"]
    )
