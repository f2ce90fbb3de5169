"""Test the parent-child reports against hand-computed results, covering each outcome, tie and boundary case."""

from __future__ import annotations

from tests.rows import at, step, text, workflow

AWAIT_STEP = "SYS.getResult"


def test_child_links(expect):
    expect(
        "child_links",
        [
            ("p", "twice", 4, 0, 2, True, 30, False),
            ("p", "forgotten", 1, 4, None, False, None, None),
            ("p", "foreign", 1, None, 5, True, None, True),
            ("p", "early", 2, 7, 6, True, -8, False),
        ],
        operation_outputs=[
            step("p", 0, child="twice", span=(10, 11)),
            step("p", 1, child="twice", span=(1, 2)),
            step("p", 2, AWAIT_STEP, "twice", (20, 40)),
            step("p", 3, AWAIT_STEP, "twice", (20, 30), error="later"),
            step("p", 4, child="forgotten", span=(1, 2)),
            step("p", 5, AWAIT_STEP, "foreign", (1, 2), error=""),
            step("p", 6, AWAIT_STEP, "early", (None, 1)),
            step("p", 7, child="early", span=(9, None)),
            step("p", 8),
        ],
    )


def test_gather_child_results(expect):
    units = {"b": 7, "B": 7, "small": -2, "fraction": 9.0, "text": "9"}
    statuses = {"cancelled": "CANCELLED", "waiting": "ENQUEUED", "odd": "success"}
    expect(
        "gather_child_results",
        [("p", 9, 5, 1, 3, 3, 12, "B"), ("q", 1, 0, 0, 1, 0, 0, None)],
        workflow_status=[
            *(
                workflow(name, output=text({"~:units": value}))
                for name, value in units.items()
            ),
            *(
                workflow(name, status, output='{"~:units":99}')
                for name, status in statuses.items()
            ),
        ],
        operation_outputs=[
            *(
                step("p", ordinal, child=child)
                for ordinal, child in enumerate([*units, *statuses, "no-row", "b"])
            ),
            step("q", 0, AWAIT_STEP, "waiting"),
        ],
    )


def test_resolve_roots(expect):
    parents = {
        "r": None,
        "c": "r",
        "g": "c",
        "lost": "R",
        "below-lost": "lost",
        "x": "y",
        "y": "x",
        "below": "x",
    }
    expect(
        "resolve_roots",
        [
            *(
                (name, "rooted", "r", "r-job", depth)
                for depth, name in enumerate("rcg")
            ),
            *(
                (name, "dangling", "lost", "lost-job", depth)
                for depth, name in enumerate(["lost", "below-lost"])
            ),
            *((name, "cyclic", None, None, None) for name in ("x", "y", "below")),
        ],
        workflow_status=[
            workflow(name, parent=parent, workflow_name=f"{name}-job")
            for name, parent in parents.items()
        ],
    )


def test_aggregate_subtrees(expect):
    expect(
        "subtree_rollup",
        [
            ("root", 3, 2, 1, 2, 2, at(7), True),
            ("live", 1, 1, 0, 2, 1, at(7), False),
            ("x", 1, 0, 0, 0, 1, at(1), False),
            ("y", 1, 0, 1, 0, 1, at(1), False),
        ],
        workflow_status=[
            workflow("root", updated_at=at(99)),
            workflow("live", "PENDING", "root"),
            workflow("cancelled", "CANCELLED", "root"),
            workflow("leaf", "ENQUEUED", "live", updated_at=at(7)),
            workflow("x", "ERROR", "y"),
            workflow("y", parent="x"),
        ],
        operation_outputs=[step("root", 0), step("leaf", 0), step("leaf", 1)],
    )


def test_find_critical_paths(expect):
    nodes = {
        "r": (None, 10),
        "b": ("r", 8),
        "B": ("r", 8),
        "early": ("r", 7),
        "unawaited": ("r", 9),
        "g": ("B", 20),
    }
    nodes |= {"adopted": ("b", 30), "alone": (None, 1)}
    await_edges = [("r", "b"), ("r", "B"), ("r", "early"), ("r", "adopted"), ("B", "g")]
    expect(
        "critical_path",
        [
            ("r", 0, "r", "job", 10_000, 2_000),
            ("r", 1, "B", "job", 8_000, -12_000),
            ("r", 2, "g", "job", 20_000, 20_000),
        ],
        workflow_status=[
            workflow(name, parent=parent, updated_at=at(end))
            for name, (parent, end) in nodes.items()
        ],
        operation_outputs=[
            *(
                step(parent, ordinal, AWAIT_STEP, child)
                for ordinal, (parent, child) in enumerate(await_edges)
            ),
            step("r", 9, child="unawaited"),
        ],
    )


def test_find_failure_root_causes(expect):
    failed_awaits = {
        "top": "middle",
        "middle": "origin",
        "x": "y",
        "y": "x",
        "bereft": "no-row",
        "recovered": "origin",
    }
    root_cause = ("CANCELLED", "job", "charge", "declined")
    expect(
        "failure_root_causes",
        [
            ("top", "origin", 2, *root_cause),
            ("middle", "origin", 1, *root_cause),
            ("x", "y", 1, "ERROR", "job", AWAIT_STEP, None),
            ("y", "x", 1, "ERROR", "job", AWAIT_STEP, None),
            ("bereft", "bereft", 0, "ERROR", "job", AWAIT_STEP, None),
            ("recovered", "recovered", 0, "ERROR", "job", None, None),
        ],
        workflow_status=[
            *(workflow(name, "ERROR") for name in failed_awaits),
            workflow("origin", "CANCELLED", error='{"~:ex/message":"declined"}'),
        ],
        operation_outputs=[
            *(
                step(parent, 0, AWAIT_STEP, child, error="child failed")
                for parent, child in failed_awaits.items()
            ),
            step("recovered", 1),
            step("origin", 0, "charge", error="in other words"),
        ],
    )
