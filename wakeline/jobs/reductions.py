"""Reduce each parent workflow's child results in the order they were awaited."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.steps import AWAIT_STEP, has_name
from wakeline.operators import oversized
from wakeline.plans.folds import Reducer, fold_in_order
from wakeline.sources.history import Workspace

_BASE, _MODULUS = 31, 1_000_000_007


def get_awaited_results(steps: DataFrame, reader: payload.Reader) -> DataFrame:
    """Return each await step's ``workflow_id``, ``function_id``, ``failed`` flag and ``value``.

    ``reader`` extracts the value from the step's output. It receives null if the step failed or the output is unreadable.
    """
    output = oversized.pick(
        F.when(F.isnull("error"), F.col("output")), serialization="serialization"
    )
    await_steps = steps.filter(has_name(AWAIT_STEP))
    parsed = await_steps.select(
        "workflow_id",
        "function_id",
        F.isnotnull("error").alias("failed"),
        output.alias("value"),
    )
    return parsed.withColumn("value", reader(F.col("value")))


def reduce_results(
    workspace: Workspace, table_name: str, reducer: Reducer, reader: payload.Reader
) -> DataFrame:
    """Reduce :func:`get_awaited_results` to one row per parent and upsert into the target table ``table_name``.

    A rerun writes only parents that are new or whose aggregate has changed.
    """
    aggregates = fold_in_order(
        get_awaited_results(workspace.source.steps, reader),
        ["workflow_id"],
        ["function_id"],
        reducer,
    )
    table = workspace.table(table_name, ["workflow_id"], aggregates.schema)
    table.upsert_changed(aggregates)
    return table.read()


def squared_or_units(output: Column) -> Column:
    """Return the output's integer ``squared`` field, falling back to its integer ``units`` field, then 0."""
    return F.coalesce(
        *(
            payload.as_integer(payload.get_field(output, name))
            for name in ("~:squared", "~:units")
        ),
        F.lit(0),
    )


class _FailureStreak(NamedTuple):
    """The number of consecutive failures and the ``function_id`` of the first."""

    length: int = 0
    start: int | None = None

    def then(self, other: _FailureStreak) -> _FailureStreak:
        return _FailureStreak(
            self.length + other.length, self.start if self.length else other.start
        )


class _SegmentSummary(NamedTuple):
    """A partial aggregate of consecutive results. It maps a checksum ``c`` to ``c * factor + checksum``."""

    results: int = 0
    factor: int = 1
    checksum: int = 0
    opening: _FailureStreak = _FailureStreak()
    longest: _FailureStreak = _FailureStreak()
    closing: _FailureStreak = _FailureStreak()

    @classmethod
    def of(cls, result: dict) -> _SegmentSummary:
        streak = (
            _FailureStreak(1, result["function_id"])
            if result["failed"]
            else _FailureStreak()
        )
        return cls(1, _BASE, result["value"] % _MODULUS, streak, streak, streak)

    def then(self, other: _SegmentSummary) -> _SegmentSummary:
        boundary_streak = self.closing.then(other.opening)
        return _SegmentSummary(
            self.results + other.results,
            self.factor * other.factor % _MODULUS,
            (self.checksum * other.factor + other.checksum) % _MODULUS,
            boundary_streak if self.opening.length == self.results else self.opening,
            max(
                self.longest,
                boundary_streak,
                other.longest,
                key=lambda streak: streak.length,
            ),
            boundary_streak if other.closing.length == other.results else other.closing,
        )

    def totals(self) -> tuple:
        return self.results, self.checksum, *self.longest


def make_checksum_and_failures_reducer(seed: int = 0) -> Reducer:
    """Build a reducer that computes a rolling checksum of the values, for comparing runs, and the longest failure streak."""
    schema = "results BIGINT, checksum BIGINT, longest_failure_run BIGINT, failure_run_start BIGINT"
    return Reducer(
        _SegmentSummary(checksum=seed),
        _SegmentSummary.of,
        _SegmentSummary.then,
        _SegmentSummary.totals,
        schema,
    )
