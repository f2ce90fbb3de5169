"""Table schemas and primary keys. Schemas are never inferred from files."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORKFLOWS = "workflow_status"
STEPS = "operation_outputs"
REPLAYED_STEPS = "replay_outputs"
VERSIONS = "app_versions"

_TABLE_DDL = {
    WORKFLOWS: """
        workflow_id STRING, parent_workflow_id STRING, status STRING, workflow_name STRING,
        class_name STRING, executor_id STRING, created_at TIMESTAMP, updated_at TIMESTAMP,
        app_version STRING, recovery_attempts INT, queue_name STRING, timeout_ms BIGINT,
        deadline_epoch_ms BIGINT, started_at_epoch_ms BIGINT, priority INT, input STRING,
        output STRING, error STRING, deduplication_id STRING, queue_partition_key STRING,
        serialization STRING""",
    STEPS: """
        workflow_id STRING, function_id BIGINT, function_name STRING, output STRING, error STRING,
        child_workflow_id STRING, started_at_epoch_ms BIGINT, completed_at_epoch_ms BIGINT,
        serialization STRING""",
    "status_feed": """
        change_id BIGINT, workflow_id STRING, status STRING, workflow_name STRING, class_name STRING,
        queue_name STRING, executor_id STRING, app_version STRING, recovery_attempts INT,
        deadline_epoch_ms BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP, received_at TIMESTAMP""",
    "dispatch_requests": """
        request_id BIGINT, requested_at TIMESTAMP, route STRING, opts_form STRING, workflow_key STRING,
        workflow_id STRING, queue_name STRING, timeout_ms BIGINT, deduplication_id STRING, priority INT,
        delay_ms BIGINT, app_version STRING, deadline TIMESTAMP, queue_partition_key STRING,
        input STRING""",
    "event_log": "seq BIGINT, ts TIMESTAMP, workflow_id STRING, event_key STRING, value STRING",
    "api_calls": "seq BIGINT, ts TIMESTAMP, command STRING, workflow_id STRING, event_key STRING, max_depth INT",
    "log_lines": "logged_at TIMESTAMP, workflow_id STRING, executor_id STRING, severity STRING, message STRING",
    "workflow_definitions": """
        definition_id BIGINT, registered_at TIMESTAMP, workflow_key STRING, has_fn BOOLEAN,
        max_recovery_attempts STRING, schedule STRUCT<cron: STRING, queue: STRING>""",
    "step_specs": """
        call_id BIGINT, workflow_key STRING, spec_kind STRING, name STRING,
        options ARRAY<STRUCT<opt: STRING, kind: STRING, literal: STRING>>, body_size INT""",
    "work_queues": """
        queue_name STRING, concurrency INT, worker_concurrency INT, rate_limit INT,
        rate_period_ms BIGINT, priority_enabled BOOLEAN, partitioning_enabled BOOLEAN""",
    "executors": "executor_id STRING, app_version STRING, listen_queues ARRAY<STRING>",
    VERSIONS: """
        version_id STRING, version_name STRING, version_timestamp TIMESTAMP, created_at TIMESTAMP,
        pinned_at TIMESTAMP""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "lineitem": "l_orderkey BIGINT, l_suppkey BIGINT, l_shipdate TIMESTAMP_NTZ",
}
_TABLE_DDL[REPLAYED_STEPS] = _TABLE_DDL[STEPS]
_TABLE_DDL["deployed_step_specs"] = _TABLE_DDL["step_specs"] + ", app_version STRING"

TABLES = tuple(_TABLE_DDL)

PRIMARY_KEYS = {
    WORKFLOWS: ("workflow_id",),
    STEPS: ("workflow_id", "function_id"),
    "event_log": ("seq",),
    VERSIONS: ("version_id",),
}
"""Primary key columns of the tables that jobs write to."""


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of a table."""
    if table not in _TABLE_DDL:
        raise ValueError(
            f"unknown table {table!r}; expected one of {', '.join(TABLES)}"
        )
    return StructType.fromDDL(_TABLE_DDL[table])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
