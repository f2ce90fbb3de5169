"""Step timing, step logs and comparisons between runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.payload import FormatReader
from wakeline.operators import compare, logs, replay, spans, versions
from wakeline.queries.payloads import TEXT_READERS
from wakeline.queries.period import SNAPSHOT
from wakeline.sources.history import History
from wakeline.sources.schemas import REPLAYED_STEPS


def step_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find steps, child starts, sleeps and event writes nested inside another step, all of which break replay."""
    return spans.step_overlaps(History(spark, source).steps)


def workflow_time_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down each finished workflow's duration into queueing, its own steps, awaiting children and other time."""
    history = History(spark, source)
    return spans.compute_time_breakdown(history.workflows, history.steps)


def tag_log_lines(spark: SparkSession, source: str) -> DataFrame:
    """Tag each log line with the innermost step that was running at the time."""
    history = History(spark, source)
    return logs.tag_log_lines(history.logs, history.steps)


def step_retry_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count logged attempts per step name to identify flaky steps."""
    history = History(spark, source)
    return logs.step_retry_counts(history.logs, history.steps)


def retry_budget(spark: SparkSession, source: str) -> DataFrame:
    """Compare each step's logged attempts with the maximum declared in the release that ran it."""
    history = History(spark, source)
    return logs.retry_budget(
        history.logs, history.steps, history.workflows, history.deployed_step_specs
    )


def scrub_steps(spark: SparkSession, source: str) -> DataFrame:
    """Remove run-specific values from each step so that runs can be compared."""
    return compare.normalise_steps(History(spark, source).steps)


def diff_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find step differences between repeated runs of the same workflow and input."""
    history = History(spark, source)
    return compare.diff_runs(history.workflows, history.steps)


def diff_histories(
    spark: SparkSession,
    source: str,
    replay: str | None = None,
    readers: Mapping[str, FormatReader] = TEXT_READERS,
) -> DataFrame:
    """Find step differences between two complete ledgers, such as production and its replay.

    The second ledger is read from the ``replay`` history if given, otherwise from the source's ``replay_outputs`` table.
    """
    history = History(spark, source)
    replayed_steps = (
        History(spark, replay).steps if replay else history.read(REPLAYED_STEPS)
    )
    return compare.diff_histories(history.steps, replayed_steps, readers)


def step_sequence_variants(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct step sequences per workflow and version to reveal branches and code changes."""
    history = History(spark, source)
    return compare.step_sequence_variants(history.workflows, history.steps)


def replay_compatibility(
    spark: SparkSession, source: str, now: datetime = SNAPSHOT
) -> DataFrame:
    """Check which running workflows can replay on the latest version, and at which step the others diverge."""
    history = History(spark, source)
    return replay.replay_compatibility(
        history.workflows, history.steps, versions.latest_version(history.versions, now)
    )


def stale_awaits(spark: SparkSession, source: str) -> DataFrame:
    """Find recorded child results that no longer match the child workflow but would be reused on replay."""
    history = History(spark, source)
    return replay.stale_awaits(history.workflows, history.steps)
