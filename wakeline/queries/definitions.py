"""Workflow definitions, step declarations, schedules and versions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import registry
from wakeline.operators import definitions, schedules, step_specs, versions
from wakeline.queries.period import (
    HISTORY_START,
    FORECAST_END,
    FORECAST_START,
    ROLLBACK_PINS,
    SNAPSHOT,
)
from wakeline.sources.history import History, Workspace


def definition_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return all validation errors for each submitted workflow definition, in a deterministic order."""
    return definitions.with_validation_errors(
        History(spark, source).definitions
    ).select("definition_id", "workflow_key", "errors")


def register_workflows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the registry from the latest valid definition of each workflow key."""
    return registry.register_workflows(Workspace(spark, source, target)).drop(
        "registered_at"
    )


def resolve_step_options(spark: SparkSession, source: str) -> DataFrame:
    """Return each declared step with its effective name and retry settings."""
    return step_specs.resolve_step_options(History(spark, source).step_specs)


def step_spec_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report invalid step declarations, silently ignored options and empty step bodies."""
    return step_specs.step_spec_findings(History(spark, source).step_specs)


def apply_schedules(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Install a schedule, named after its workflow, for every registered workflow that defines one."""
    return registry.apply_schedules(Workspace(spark, source, target)).drop(
        "workflow_key", "registered_at"
    )


def expand_schedule_ticks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = FORECAST_START,
    end: datetime = FORECAST_END,
) -> DataFrame:
    """Expand each active schedule into one row per tick in an upcoming period."""
    return schedules.expand_ticks(
        registry.active_schedules(Workspace(spark, source, target)), start, end
    )


def match_schedule_ticks(
    spark: SparkSession,
    source: str,
    start: datetime = HISTORY_START,
    end: datetime = SNAPSHOT,
    tolerance: timedelta = timedelta(seconds=12),
) -> DataFrame:
    """Match past schedule ticks to their runs to identify late, missed and duplicated ticks."""
    history = History(spark, source)
    installed_schedules = schedules.get_installed_schedules(
        definitions.build_registry(history.definitions)
    )
    return schedules.match_ticks(
        installed_schedules, history.workflows, start, end, tolerance
    )


def version_drain_report(
    spark: SparkSession, source: str, now: datetime = SNAPSHOT
) -> DataFrame:
    """Report which application version is the latest, which can be retired, and which have stranded work."""
    history = History(spark, source)
    return versions.drain_report(
        history.versions, history.workflows, history.executors, now
    )


def pin_latest_version(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pins: Mapping[str, datetime] = ROLLBACK_PINS,
) -> DataFrame:
    """Roll back by storing pins that override the latest version, and return the rerouted requests."""
    workspace = Workspace(spark, source, target)
    return versions.rerouted_requests(
        workspace.source.requests,
        workspace.source.versions,
        registry.store_pins(workspace, pins),
    )


def version_regression(spark: SparkSession, source: str) -> DataFrame:
    """Compare each workflow's error rate and median run time between consecutive releases."""
    history = History(spark, source)
    return versions.version_regression(history.workflows, history.versions)
