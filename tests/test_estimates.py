"""Test sketch estimates against exact results, and models against held-out data."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import at, step, table, text, to_sorted_tuples, workflow
from wakeline.functions.times import epoch_ms
from wakeline.models import anomalies, faults, load
from wakeline.queries import estimates
from wakeline.queries.period import LAST_WEEK_START
from wakeline.sources.history import History

CUTOFF = f"'{LAST_WEEK_START.isoformat()}'"


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def exact(large):
    """Return a function that runs a DuckDB query against the large sample."""
    connection = connect_duckdb(large)
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(params=["large", "awkward"])
def sketched(request):
    """Return a dataset path and a function that runs a DuckDB query against it."""
    source = request.getfixturevalue(request.param)
    connection = connect_duckdb(source)
    return source, lambda query: connection.sql(query).fetchall()


def test_latency_quantiles_are_within_rank_error_tolerance(spark, sketched):
    source, run_sql = sketched
    durations = dict(run_sql("""
            SELECT function_name, list(completed_at_epoch_ms - started_at_epoch_ms) FROM operation_outputs
            WHERE completed_at_epoch_ms >= started_at_epoch_ms GROUP BY ALL
        """))
    actual = estimates.approx_step_latency(spark, source).collect()
    assert {row[:3] for row in actual} == {
        (name, len(values), max(values)) for name, values in durations.items()
    }
    for row in actual:
        values = durations[row.function_name]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.002
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.002
            ) * len(values)


def test_active_workflow_counts_are_within_five_percent(spark, sketched):
    source, run_sql = sketched
    ids_by_day = dict(run_sql("""
            SELECT completed_at_epoch_ms // 86400000 AS day, list(workflow_id) FROM operation_outputs
            WHERE day IS NOT NULL GROUP BY ALL
        """))
    actual = estimates.approx_active_workflows(spark, source).collect()
    assert len(actual) == len(ids_by_day)
    for row in actual:
        day = (row.activity_date - date(1970, 1, 1)).days
        weekly_ids = {
            workflow_id
            for offset in range(7)
            for workflow_id in ids_by_day.get(day - offset, [])
        }
        assert row.steps == len(ids_by_day[day])
        assert (row.active_day, row.active_week) == pytest.approx(
            (len(set(ids_by_day[day])), len(weekly_ids)), rel=0.05, abs=3
        )


def test_most_polled_finds_all_heavy_hitters(spark, sketched):
    source, run_sql = sketched
    calls = dict(
        run_sql(
            "SELECT workflow_id, count(*) FROM api_calls WHERE workflow_id IS NOT NULL GROUP BY ALL"
        )
    )
    total = sum(calls.values())
    expected = sorted(
        (workflow_id, count, total)
        for workflow_id, count in calls.items()
        if count * 200 >= total
    )
    assert (
        expected
        and to_sorted_tuples(estimates.approx_most_polled(spark, source)) == expected
    )


def test_failure_model_meets_auc_threshold_on_holdout(
    spark, large, exact, target, written
):
    holdout = dict(
        exact(
            f"SELECT workflow_id, status FROM workflow_status WHERE created_at >= {CUTOFF}"
        )
    )
    scores = dict(estimates.predict_failure(spark, large, target).collect())
    assert scores.keys() == holdout.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    positives, negatives = (
        Counter(
            scores[workflow_id]
            for workflow_id, status in holdout.items()
            if status == label
        )
        for label in ("ERROR", "SUCCESS")
    )
    u_statistic = sum(
        positives[a] * negatives[b] * ((a > b) + (a == b) / 2)
        for a in positives
        for b in negatives
    )
    auc = u_statistic / positives.total() / negatives.total()
    assert auc >= 0.75
    assert written("failure_model_quality").first().area_under_roc == pytest.approx(auc)


def test_run_time_predictions_beat_median_baseline(
    spark, large, exact, target, written
):
    runs = exact(f"""
        SELECT workflow_id, ln(1 + epoch_us(updated_at) // 1000 - started_at_epoch_ms), updated_at < {CUTOFF}
        FROM workflow_status WHERE status = 'SUCCESS' AND epoch_us(updated_at) // 1000 >= started_at_epoch_ms
    """)
    predicted = dict(estimates.predict_run_time(spark, large, target).collect())
    median = statistics.median(actual for _, actual, is_training in runs if is_training)
    holdout = {
        workflow_id: actual
        for workflow_id, actual, _ in runs
        if workflow_id in predicted
    }
    loss = statistics.fmean(
        abs(math.log1p(predicted[workflow_id]) - actual)
        for workflow_id, actual in holdout.items()
    )
    assert loss <= 0.5 * statistics.fmean(
        abs(median - actual) for actual in holdout.values()
    )
    assert written("run_time_model_quality").first().mean_log_error == pytest.approx(
        loss
    )


@pytest.mark.parametrize(
    "predict", [estimates.predict_failure, estimates.predict_run_time]
)
def test_predictions_have_no_target_leakage(spark, history, predict):
    start_ms = epoch_ms(at(0))
    training_rows = [
        workflow(
            f"old-{i}", "ERROR" if i < 3 else "SUCCESS", started_at_epoch_ms=start_ms
        )
        for i in range(9)
    ]
    shared_columns = {"created_at": LAST_WEEK_START, "input": '[{"~:size":8}]'}
    holdout_rows = [
        workflow("passed", **shared_columns, output="1", started_at_epoch_ms=start_ms),
        workflow(
            "erred",
            "ERROR",
            **shared_columns,
            error="boom",
            recovery_attempts=9,
            executor_id="x",
            updated_at=at(9e6),
        ),
        workflow(
            "strange",
            "?",
            created_at=LAST_WEEK_START,
            class_name=None,
            workflow_name="unseen",
            input="[{",
        ),
    ]
    scores = dict(
        predict(spark, history(workflow_status=training_rows + holdout_rows)).collect()
    )
    assert scores["passed"] == scores["erred"] and 0 <= scores["strange"] < math.inf


def test_forecast_preserves_weekly_totals_and_beats_flat_baseline(
    spark, large, exact, target, written
):
    training_counts = dict(
        exact(
            f"SELECT queue_name, count(*) FROM workflow_status WHERE created_at < {CUTOFF} GROUP BY ALL"
        )
    )
    forecast_df = estimates.forecast_queue_load(spark, large, target)
    weekly_df = forecast_df.groupBy("queue_name").agg(
        F.count("*"), F.min("expected_arrivals"), F.sum("expected_arrivals")
    )
    for queue, hours, min_arrivals, total in weekly_df.collect():
        assert (
            hours == 168
            and min_arrivals >= 0
            and total == pytest.approx(training_counts.get(queue, 0) / 3)
        )
    busy_queues = [
        row
        for row in written("queue_forecast_errors").collect()
        if training_counts.get(row.queue_name, 0) >= 1_000
    ]
    assert (
        sum(row.squared_error < row.flat_squared_error for row in busy_queues)
        > len(busy_queues) / 2
    )


def test_forecast_ignores_rows_after_training_cutoff(spark, sample):
    history = History(spark, sample)
    training_df = history.workflows.filter(F.col("created_at") < LAST_WEEK_START)
    assert_same_rows(
        *(
            load.forecast_arrivals(df, history.queues, LAST_WEEK_START, 3)
            for df in (history.workflows, training_df)
        )
    )


def test_similar_error_messages_share_a_cluster(spark):
    # The messages and stack traces are synthetic test data.
    messages = [f"cannot open {name}.bin" for name in ("alpha", "beta", "gamma")] + [
        "cannot open the file delta.bin"
    ]
    errors = [("io.OpenError", message) for message in messages]
    errors += [
        ("app.Refused", f"balance short by {cents} cents") for cents in range(5)
    ] + [("app.Refused", "account is frozen")]
    rows = [
        step(
            "w",
            ordinal,
            error=text({"~:ex/class": error_class, "~:ex/message": message}),
        )
        for ordinal, (error_class, message) in enumerate(errors)
    ]
    lines = [
        "app.Refused: Balance is short by 9 cents\n\tat app.pay(line 3)\n\tat app.main(line 1)",
        "all is well",
    ]
    logs_df = table(
        spark,
        "log_lines",
        [{"logged_at": at(0), "severity": "info", "message": line} for line in lines],
    )

    clusters = defaultdict(Counter)
    for row in faults.cluster_error_messages(
        table(spark, "operation_outputs", rows), logs_df
    ).collect():
        clusters[row.cluster_id, row.cluster_texts].update(
            steps=row.step_errors, logs=row.log_lines
        )
    assert sorted(
        (size, counts["steps"], counts["logs"])
        for (_, size), counts in clusters.items()
    ) == [
        (1, 1, 0),
        (4, 4, 0),
        (6, 5, 1),
    ]


def test_detects_injected_anomalies(spark):
    def make_run(
        workflow_id, order=("load", "check", "save"), duration_ms=100, size=20
    ):
        return [
            step(workflow_id, ordinal, name, span=(0, duration_ms), output="x" * size)
            for ordinal, name in enumerate(order)
        ]

    runs = [
        make_run(f"usual-{i}", duration_ms=80 + i // 5, size=18 + i // 50)
        for i in range(300)
    ]
    runs += [
        make_run("reordered", order=("load", "save", "check")),
        make_run("slow", duration_ms=90_000),
        make_run("bloated", size=50_000),
    ]
    workflows_df = table(
        spark, "workflow_status", [workflow(steps[0]["workflow_id"]) for steps in runs]
    )
    steps_df = table(spark, "operation_outputs", [row for rows in runs for row in rows])
    anomalies_df = anomalies.score_run_anomalies(
        workflows_df, steps_df, threshold=5
    ).filter("unusual")
    assert to_sorted_tuples(anomalies_df, "workflow_id", "main_reason") == [
        ("bloated", "size"),
        ("reordered", "order"),
        ("slow", "duration"),
    ]
