"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tests.rows import at, make_request, to_sorted_tuples, workflow
from wakeline.cli import main
from wakeline.queries.catalog import build_catalog


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in build_catalog())


def test_options_are_passed_to_query(spark, history, target):
    source = history(
        workflow_status=[
            workflow("quiet", "PENDING"),
            workflow("busy", "PENDING", updated_at=at(55)),
        ]
    )
    main(
        [
            "stalled_workflows",
            "--source",
            source,
            "--now",
            "2025-03-01T00:01",
            "--quiet-for",
            "10",
            "--output",
            target,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(target), "workflow_id", "reason") == [
        ("quiet", "stuck")
    ]


def test_key_value_options_are_passed_as_mapping(spark, history, target):
    source = history(
        app_versions=[{"version_id": "v1"}],
        dispatch_requests=[make_request(60, "w", app_version=":latest")],
    )
    main(
        [
            "pin_latest_version",
            "--source",
            source,
            "--pins",
            "v1=2025-03-01T00:01",
            "--output",
            target,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(target)) == [(60, None, "v1", True)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["archive_history"], "--source"),
        (["purge_finished_trees", "--source", "anywhere"], "--before"),
        (
            ["pin_latest_version", "--source", "anywhere", "--pins", "v1"],
            "expected ID=TIME",
        ),
        (["rename_workflows", "--source", "anywhere"], "--renamings"),
        (
            ["rename_workflows", "--source", "anywhere", "--renamings", "a/b=c"],
            "needs a namespace",
        ),
        (["follow_database", "--url", "", "--target", "anywhere"], "JDBC address"),
        (
            ["enqueue_in_database", "--source", "anywhere", "--target", "elsewhere"],
            "--url",
        ),
        (
            ["archive_history", "--source", "no-such-folder"],
            "no table 'workflow_status'",
        ),
        (
            ["archive_history", "--source", "anywhere", "--output", "."],
            "exists already",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code and complaint in capsys.readouterr().err
