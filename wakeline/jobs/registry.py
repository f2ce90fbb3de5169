"""Jobs that maintain the metadata tables used for dispatch: registry, schedules and versions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_us
from wakeline.operators import definitions
from wakeline.operators.schedules import get_installed_schedules
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace
from wakeline.sources.schemas import VERSIONS


def register_workflows(workspace: Workspace) -> DataFrame:
    """Upsert and return the registry. Invalid definitions are quarantined with all their validation errors."""
    submitted = workspace.source.definitions
    invalid = definitions.with_validation_errors(submitted).filter(
        F.isnotnull("errors")
    )
    quarantine = workspace.quarantine("definitions", ["definition_id"])
    quarantine.insert_missing(invalid.withColumn("reason", F.lit("invalid_definition")))
    table = workspace.table("registry", ["workflow_key"])
    table.upsert_changed(definitions.build_registry(submitted))
    return table.read()


def apply_schedules(workspace: Workspace) -> DataFrame:
    """Upsert the registry's schedules into the schedule table by name, and return them."""
    schedules = materialize(
        get_installed_schedules(
            definitions.build_registry(workspace.source.definitions)
        )
    )
    workspace.table("schedules", ["schedule_name"]).upsert_changed(schedules)
    return schedules


def active_schedules(workspace: Workspace) -> DataFrame:
    """Return the schedules with a valid cron expression and quarantine the invalid ones."""
    schedules = materialize(
        get_installed_schedules(
            definitions.build_registry(workspace.source.definitions)
        )
    )
    invalid = schedules.filter(~F.col("cron_valid")).select(
        "definition_id", "workflow_key", "cron"
    )
    workspace.quarantine("schedules", ["definition_id"]).insert_missing(
        invalid.withColumn("reason", F.lit("invalid_cron"))
    )
    return schedules.filter("cron_valid")
