"""Test deadline propagation through workflow trees."""

from __future__ import annotations

import random

import pytest

from tests.rows import at, make_df, at_ms, table, to_sorted_tuples, workflow
from wakeline.jobs import deadlines
from wakeline.plans.walks import min_over_reachable
from wakeline.sources.schemas import WORKFLOWS

WORKFLOW_TREE = [
    workflow("late", "PENDING", deadline_epoch_ms=at_ms(5)),
    workflow("child", "ENQUEUED", "late", updated_at=at(20)),
    workflow("done", "SUCCESS", "late"),
    workflow("on time", "PENDING", deadline_epoch_ms=at_ms(10)),
]


def test_min_over_reachable_matches_naive_traversal(no_broadcast):
    rng = random.Random(3)
    chain = {node: node + 1 for node in range(40)}
    cycle = {node: 100 + (node + 1) % 25 for node in range(100, 125)}
    targets = (
        chain
        | cycle
        | {node: rng.choice([None, node, *range(300)]) for node in range(130, 300)}
    )
    costs = {
        node: rng.randrange(100) if node >= 100 and rng.random() < 0.1 else None
        for node in targets
    } | {39: -1}

    def find_min_cost(node: int) -> int | None:
        visited = set()
        while node in targets and node not in visited:
            visited.add(node)
            node = targets[node]
        return min((costs[n] for n in visited if costs[n] is not None), default=None)

    nodes_df = make_df(
        no_broadcast,
        "node INT, target INT, cost INT",
        [(n, targets[n], costs[n]) for n in targets],
    )
    assert to_sorted_tuples(min_over_reachable(nodes_df, "cost")) == [
        (node, find_min_cost(node)) for node in targets
    ]


def test_effective_deadline_is_earliest_of_self_and_ancestors_without_result(spark):
    rows = [
        workflow("a", "CANCELLED", "missing", deadline_epoch_ms=50),
        workflow("finished", "SUCCESS", "a", deadline_epoch_ms=10),
        workflow("inherits", "PENDING", "finished", deadline_epoch_ms=70),
        workflow("ties", "ENQUEUED", "a", deadline_epoch_ms=50),
        workflow("under tie", "PENDING", "ties"),
        workflow("stricter", "PENDING", "a", deadline_epoch_ms=20),
        workflow("unknown", "paused", "a"),
        workflow("free", "PENDING", "free"),
    ]
    assert to_sorted_tuples(
        deadlines.get_effective_deadlines(table(spark, WORKFLOWS, rows)).drop("status")
    ) == [
        ("inherits", 50, "a"),
        ("stricter", 20, "stricter"),
        ("ties", 50, "ties"),
        ("under tie", 50, "a"),
    ]
