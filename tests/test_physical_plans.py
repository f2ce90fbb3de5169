"""Tests for physical plan properties that the queries rely on at scale. Cross joins raise errors in all tests."""

from __future__ import annotations

import re

import pytest

from wakeline.queries.catalog import build_catalog


@pytest.fixture
def plan_of(no_broadcast, awkward, capsys):
    def explain(name: str) -> str:
        build_catalog()[name](no_broadcast, awkward).explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_pagination_uses_predicate_pushdown_and_top_k(plan_of):
    plan = plan_of("list_workflows_page")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert (
        "StringStartsWith(workflow_id,inv-)" in plan
        and "EqualTo(workflow_name,issue-invoice)" in plan
    )


def test_excluded_payload_columns_are_pruned(plan_of):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of("list_workflows_filtered"))
    payload_cols = [re.findall("input|output", schema) for schema in read_schemas]
    assert payload_cols == [["input"], ["input", "output"], [], ["output"]]


@pytest.mark.parametrize("name", ["largest_step_outputs", "idempotency_conflicts"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "decode_payloads",
        "decode_custom_format",
        "typed_payload_fields",
        "error_chains",
        "step_spec_findings",
    ],
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(plan_of, name):
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "list_workflow_steps",
        "lookup_events",
        "concurrency_peaks",
        "queue_claim_order",
        "queue_wait_percentiles",
    ],
)
def test_windows_use_blocks_block_totals_or_top_k(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    top_k = re.findall(r"row_number\(\), \d+, Final", plan)
    assert windows and sum("block" not in window for window in windows) == len(top_k)


def test_queue_concurrency_limit_is_applied_before_shuffle(spark, awkward, capsys):
    build_catalog()["queue_claim_order"](spark, awkward).explain("formatted")
    assert re.search(r"row_number\(\), \d+, Partial", capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [
        "lookup_statuses",
        "claimable_work",
        "rate_limit_breaches",
        "version_drain_report",
    ],
)
def test_queries_respect_broadcast_threshold(plan_of, name):
    assert "Broadcast" not in plan_of(name)
