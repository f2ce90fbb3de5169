"""Test helpers that build history rows with defaults and turn them into DataFrames or Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.functions.times import epoch_ms
from wakeline.queries.period import HISTORY_START, SNAPSHOT
from wakeline.sources.schemas import TABLES, schema_of

NOW = (SNAPSHOT - HISTORY_START).total_seconds()
"""The default report time, as an offset in seconds to pass to :func:`at`."""


def at(seconds: float):
    """Return the timestamp ``seconds`` after the start of the history."""
    return HISTORY_START + timedelta(seconds=seconds)


def at_ms(seconds: float) -> int:
    """Return the result of :func:`at` in epoch milliseconds."""
    return epoch_ms(at(seconds))


def text(value) -> str:
    """Serialize a value as compact JSON."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def workflow(workflow_id, status="SUCCESS", parent=None, **columns) -> dict:
    defaults = {
        "workflow_name": "job",
        "class_name": "app",
        "created_at": at(0),
        "updated_at": at(1),
    }
    return {
        "workflow_id": workflow_id,
        "status": status,
        "parent_workflow_id": parent,
        **defaults,
        **columns,
    }


def step(
    workflow_id, function_id, name="work", child=None, span=(None, None), **columns
) -> dict:
    timestamps = dict(zip(("started_at_epoch_ms", "completed_at_epoch_ms"), span))
    ids = {
        "workflow_id": workflow_id,
        "function_id": function_id,
        "function_name": name,
        "child_workflow_id": child,
    }
    return {**ids, **timestamps, **columns}


def make_request(request_id, workflow_id, workflow_key="app/job", **columns) -> dict:
    defaults = {"requested_at": at(request_id), "route": "start", "opts_form": "map"}
    return {
        "request_id": request_id,
        "workflow_id": workflow_id,
        "workflow_key": workflow_key,
        **defaults,
        **columns,
    }


def make_status_change(change_id, workflow_id, status, second, **columns) -> dict:
    timestamps = {
        "created_at": at(0),
        "updated_at": at(second),
        "received_at": at(second),
    }
    return {
        "change_id": change_id,
        "workflow_id": workflow_id,
        "status": status,
        "workflow_name": "job",
        **timestamps,
        **columns,
    }


def make_event(seq, workflow_id, key, value, second=None) -> dict:
    return {
        "seq": seq,
        "ts": at(seq if second is None else second),
        "workflow_id": workflow_id,
        "event_key": key,
        "value": value,
    }


def make_call(seq, command, workflow_id, **columns) -> dict:
    return {
        "seq": seq,
        "ts": at(seq),
        "command": command,
        "workflow_id": workflow_id,
        **columns,
    }


def make_definition(
    definition_id, workflow_key="app/job", cron=None, **columns
) -> dict:
    defaults = {
        "registered_at": at(0),
        "has_fn": True,
        "schedule": None if cron is None else {"cron": cron},
    }
    return {
        "definition_id": definition_id,
        "workflow_key": workflow_key,
        **defaults,
        **columns,
    }


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    schema = to_arrow_schema(schema_of(name))
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"a row has a column that {name} lacks"
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named history table."""
    return spark.createDataFrame(_to_arrow_table(name, rows), schema_of(name))


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_history(directory: Path, **tables: Iterable[dict]) -> str:
    """Write every history table as Parquet, empty unless rows are given, and return the directory path."""
    assert tables.keys() <= set(TABLES)
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def deliver(directory: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows to a new Parquet part file in a streaming source directory."""
    pq.write_table(
        _to_arrow_table(name, rows),
        directory / f"part-{len(list(directory.iterdir()))}.parquet",
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
