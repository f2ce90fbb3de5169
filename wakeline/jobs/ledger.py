"""Run a step for a batch of workflows, tracking completed steps in a ledger.

Execution is at-least-once: an interruption between execution and the ledger write causes the step to
run again. Once recorded, a step never reruns, and later runs replay the recorded result.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.text import to_column
from wakeline.functions.times import epoch_ms
from wakeline.plans.joins import prefilter_sparse_matches
from wakeline.plans.scratch import materialize_with_counts
from wakeline.sources.table import Table

StepFn = Callable[[DataFrame], DataFrame]
"""Takes a step's pending items; returns one row per item with ``workflow_id`` and, optionally,
``output``, ``error``, ``serialization`` and other ledger columns."""

_RESULT_COLUMNS = ("output", "error", "serialization")


@dataclass(frozen=True)
class Step:
    """A workflow step. If ``keep_output`` is false, its completion is recorded without the output."""

    function_id: int
    name: str
    work: StepFn
    keep_output: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.name, str) or not self.name.strip():
            raise ValueError("a step needs a name that is not blank")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, backoff between attempts, and which errors are retryable."""

    max_attempts: int = 1
    interval: timedelta = timedelta(seconds=1)
    backoff_rate: float = 2.0
    should_retry: Callable[[Exception], bool] | None = None

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")


def make_column_step_fn(output: Column | str) -> StepFn:
    """Build a step function that evaluates a column expression per item, entirely in the JVM."""
    return lambda items: items.select("workflow_id", to_column(output).alias("output"))


def make_python_step_fn(
    func: Callable[[dict], str | None], retry: RetryPolicy = RetryPolicy()
) -> StepFn:
    """Build a step function that calls ``func`` with each item as a dict, in Arrow batches on the executors.

    An error that persists after any retries is recorded with its cause chain and fails only that item.
    """
    # The task closure captures only plain values, so executors do not need this package installed.
    max_attempts = retry.max_attempts
    interval = retry.interval
    backoff = retry.backoff_rate
    should_retry = retry.should_retry
    error_fields = (
        payload.ERROR_CLASS,
        payload.ERROR_MESSAGE,
        payload.ERROR_DATA,
        payload.ERROR_CAUSE,
    )
    reserved_prefixes = payload.RESERVED_PREFIXES

    def error_to_dict(error: BaseException | None) -> dict | None:
        if error is None:
            return None
        message = (
            "~" + str(error) if str(error).startswith(reserved_prefixes) else str(error)
        )
        return dict(
            zip(
                error_fields,
                (
                    type(error).__qualname__,
                    message,
                    None,
                    error_to_dict(error.__cause__),
                ),
            )
        )

    def call_with_retry(item: dict) -> dict:
        for attempt in range(1, max_attempts + 1):
            try:
                return {"output": func(item)}
            except Exception as error:
                if attempt == max_attempts or (
                    should_retry and not should_retry(error)
                ):
                    return {
                        "error": json.dumps(error_to_dict(error), separators=(",", ":"))
                    }
                time.sleep(interval.total_seconds() * backoff ** (attempt - 1))

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(name, pa.string()) for name in ("workflow_id", "output", "error")]
        )
        for batch in batches:
            results = [
                {"workflow_id": item["workflow_id"], **call_with_retry(item)}
                for item in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    return lambda items: items.mapInArrow(
        run_batches, "workflow_id STRING, output STRING, error STRING"
    )


def to_ledger_rows(df: DataFrame, now: datetime | None) -> DataFrame:
    """Add missing ledger columns: the default serialization format, and timestamps of ``now`` or the current time."""
    now_ms = (
        F.unix_millis(F.current_timestamp()) if now is None else F.lit(epoch_ms(now))
    )
    defaults = {
        "serialization": F.lit(payload.DEFAULT_FORMAT),
        "started_at_epoch_ms": now_ms,
        "completed_at_epoch_ms": now_ms,
    }
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def _results(steps: DataFrame) -> DataFrame:
    return steps.select("workflow_id", F.struct(*_RESULT_COLUMNS).alias("_result"))


def _validate_one_result_per_item(
    items: DataFrame, step: Step, results: DataFrame
) -> None:
    """Raise an error unless each item has exactly one result. Only the IDs are shuffled."""
    inputs = (results, True), (items, False)
    result_ids, item_ids = (
        df.select("workflow_id", F.lit(is_result).alias("is_result"))
        for df, is_result in inputs
    )
    result_count = F.count_if("is_result")
    item_count = F.count_if(~F.col("is_result"))
    message = F.format_string(
        "%s gave %s results for %s items %s",
        F.lit(step.name),
        result_count,
        item_count,
        "workflow_id",
    )
    violation = F.when((result_count != 1) | (item_count != 1), message).alias("fault")
    violations = (
        result_ids.union(item_ids)
        .groupBy("workflow_id")
        .agg(violation)
        .filter(F.isnotnull("fault"))
    )
    violations.select(F.raise_error(F.col("fault"))).collect()


def record_step(
    items: DataFrame,
    ledger: Table,
    step: Step,
    now: datetime | None = None,
    label: str = "",
) -> DataFrame:
    """Run the step for items known to have no record of it, and return the rows appended to the ledger.

    If the ledger already has a write with this ``label``, skip execution and return that write's rows.
    """
    if (existing_rows := ledger.written(label)) is not None:
        return existing_rows
    results = step.work(items).withColumns(
        {"function_id": F.lit(step.function_id), "function_name": F.lit(step.name)}
    )
    ledger_rows = to_ledger_rows(
        results if step.keep_output else results.drop("output"), now
    )
    return ledger.append(
        ledger_rows, label, partial(_validate_one_result_per_item, items, step)
    )


def run_step(
    items: DataFrame,
    ledger: Table,
    step: Step,
    now: datetime | None = None,
    label: str = "",
) -> DataFrame:
    """Run the step for items (unique by ``workflow_id``) that have no record of it in the ledger.

    Returns the items with the step's ``output``, ``error`` and ``serialization`` and a ``replayed``
    flag. Results are read back from the ledger, so callers only see recorded results.
    Repeating a call with the same items and ``label`` does not mark that call's results as replayed.
    Missing, duplicate or unexpected results fail the step before anything is recorded.
    """
    recorded = ledger.read(before=label).filter(
        F.col("function_id") == step.function_id
    )
    joined = items.join(
        _results(prefilter_sparse_matches(recorded, items, ["workflow_id"])),
        "workflow_id",
        "left",
    )
    is_new = F.isnull("_result")
    joined, counts = materialize_with_counts(joined, new=is_new)
    results = joined.filter(~is_new).withColumn("replayed", F.lit(True))
    if counts["new"]:
        new_items = joined.filter(is_new).drop("_result")
        executed = new_items.join(
            _results(record_step(new_items, ledger, step, now, label)), "workflow_id"
        )
        results = results.unionByName(executed.withColumn("replayed", F.lit(False)))
    return results.drop(*_RESULT_COLUMNS).select("*", "_result.*").drop("_result")
