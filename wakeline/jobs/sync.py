"""Sync records to an external target in two durable steps: fetch, then push."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wakeline.jobs.ledger import Step, StepFn, run_step
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import PRIMARY_KEYS, STEPS, schema_of
from wakeline.sources.table import Table

FETCH, PUSH = 0, 1


def get_sync_ledger(workspace: Workspace) -> Table:
    """Return the sync ledger, which stores each step with the number of the run that recorded it."""
    schema = StructType(
        [*schema_of(STEPS), StructField("recorded_in_run", IntegerType())]
    )
    return workspace.table("sync_ledger", PRIMARY_KEYS[STEPS], schema)


def _with_run_number(step_fn: StepFn, run: int) -> StepFn:
    return lambda items: step_fn(items).withColumn("recorded_in_run", F.lit(run))


def fetch_records(records: DataFrame, ledger: Table, fetch: StepFn, run: int) -> None:
    """Run ``fetch`` on records whose ``workflow_id`` has no result yet, and write the results to the ledger."""
    run_step(records, ledger, Step(FETCH, "fetch", _with_run_number(fetch, run)))


def push_fetched_records(
    ledger: Table, send: Callable[[DataFrame], object], run: int
) -> None:
    """Pass fetched ``(workflow_id, value)`` rows that have not been pushed to ``send``, then record the push.

    Only the ledger is read, so a sync can resume without its source records. Delivery is at-least-once: a
    failure between ``send`` and the ledger write causes a resend, so the target must tolerate duplicates.
    """

    def push(items: DataFrame) -> DataFrame:
        send(items)
        return items.select("workflow_id")

    fetched = ledger.read().filter((F.col("function_id") == FETCH) & F.isnull("error"))
    values = fetched.select("workflow_id", F.col("output").alias("value"))
    run_step(
        values,
        ledger,
        Step(PUSH, "push", _with_run_number(push, run), keep_output=False),
    )
