"""Validate workflow definitions and build the registry from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import class_name, is_true, matches, workflow_name


def _validation_errors() -> Column:
    """Return a definition's validation error codes, or null if it is valid. Cron syntax is not checked here."""
    error_conditions = {
        "key": ~is_true(
            (class_name("workflow_key") != "") & (workflow_name("workflow_key") != "")
        ),
        "fn": ~is_true(F.col("has_fn")),
        "max_recovery_attempts": ~matches("max_recovery_attempts", "-?[0-9]{1,9}"),
        "schedule": F.isnotnull("schedule") & F.isnull("schedule.cron"),
    }
    codes = F.concat_ws(
        ",", *(F.when(condition, code) for code, condition in error_conditions.items())
    )
    return F.split(F.nullif(codes, F.lit("")), ",")


def with_validation_errors(definitions: DataFrame) -> DataFrame:
    """Add an ``errors`` column listing the invalid fields (key, fn, max_recovery_attempts, schedule), or null."""
    return definitions.withColumn("errors", _validation_errors())


def get_latest_definitions(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Return the row with the highest ``definition_id`` for each ``key``, along with that key's row count."""
    value_columns = df.drop(key, "definition_id").columns
    return (
        df.groupBy(key)
        .agg(
            F.max(F.struct("definition_id", *value_columns)).alias("winner"),
            F.count("*").alias(count_column),
        )
        .select(key, "winner.*", count_column)
    )


def build_registry(definitions: DataFrame) -> DataFrame:
    """Return the latest valid definition for each workflow key. Invalid definitions are ignored, even if newer."""
    valid_definitions = definitions.filter(_validation_errors().isNull()).drop("has_fn")
    return get_latest_definitions(
        valid_definitions, "workflow_key", "registrations"
    ).select(
        "workflow_key",
        "definition_id",
        class_name("workflow_key").alias("class_name"),
        workflow_name("workflow_key").alias("workflow_name"),
        F.col("max_recovery_attempts").cast("int").alias("max_recovery_attempts"),
        "schedule.cron",
        F.col("schedule.queue").alias("schedule_queue"),
        "registrations",
        "registered_at",
    )
