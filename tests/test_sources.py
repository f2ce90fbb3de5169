"""Tests for output tables, text exports and the database import."""

from __future__ import annotations

import random
import uuid
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tests.rows import at, make_df, step, table, to_sorted_tuples
from wakeline.functions.times import epoch_ms
from wakeline.queries.trees import child_links
from wakeline.sources import exports
from wakeline.sources.table import Table


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key STRING, n INT", rows)


def test_upsert_replaces_rows_by_key_including_null_keys(spark, target, pairs):
    target_table = Table(spark, target, ["key"])
    target_table.append(pairs(("a", 1), ("b", 1), (None, 1)))
    snapshot_df = target_table.read()
    target_table.upsert(pairs(("a", 2), (None, 2)), "second")
    target_table.upsert(pairs(("a", 3), ("c", 3)))
    assert to_sorted_tuples(
        target_table.insert_missing(pairs(("c", 4), (None, 4), ("d", 4)))
    ) == [("d", 4)]
    assert to_sorted_tuples(target_table.upsert_changed(pairs(("b", 1), ("d", 5)))) == [
        ("d", 5)
    ]

    expected = [(None, 2), ("a", 3), ("b", 1), ("c", 3), ("d", 5)]
    assert to_sorted_tuples(Table(spark, target, ["key"]).read()) == expected
    assert (
        to_sorted_tuples(snapshot_df)
        == to_sorted_tuples(target_table.read(before="second"))
        == [(None, 1), ("a", 1), ("b", 1)]
    )
    target_table.compact()
    assert (
        to_sorted_tuples(target_table.read()) == expected
        and len({Path(path).parent for path in target_table.read().inputFiles()}) == 1
    )


def test_labelled_write_is_idempotent(spark, target, pairs):
    Table(spark, target).append(pairs(("a", 1)), "batch-1")
    assert (
        to_sorted_tuples(Table(spark, target).append(pairs(("a", 2)), "batch-1"))
        == to_sorted_tuples(Table(spark, target).read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="label"):
        Table(spark, target).append(pairs(), "../elsewhere")


def test_incomplete_write_leaves_table_unchanged(spark, target, pairs):
    target_table = Table(spark, target, ["key"])
    target_table.replace(pairs(("a", 1)))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        target_table.replace(
            target_table.read().withColumn("n", F.raise_error(F.lit("disk full"))),
            "again",
        )
    no_marker_writer = pairs(("half", 0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{target}/commit=000000003-replace-again")
    assert to_sorted_tuples(target_table.read()) == [("a", 1)]
    target_table.replace(pairs(("b", 2)), "again")
    assert to_sorted_tuples(target_table.read()) == [("b", 2)]


def test_rows_are_not_visible_until_validation_passes(spark, target, pairs):
    def read_all_files():
        return to_sorted_tuples(
            spark.read.option("recursiveFileLookup", "true").parquet(target)
        )

    def validate_non_negative(df):
        assert read_all_files() == to_sorted_tuples(target_table.read()) == [("a", 1)]
        if not df.filter("n < 0").isEmpty():
            raise ValueError("negative")

    target_table = Table(spark, target, ["key"])
    target_table.append(pairs(("a", 1)))
    with pytest.raises(ValueError, match="negative"):
        target_table.append(pairs(("b", -2)), "second", validate_non_negative)
    assert to_sorted_tuples(
        target_table.append(pairs(("b", 2)), "second", validate_non_negative)
    ) == [("b", 2)]
    assert (
        read_all_files()
        == to_sorted_tuples(Table(spark, target).read())
        == [("a", 1), ("b", 2)]
    )
    assert len(list(Path(target).iterdir())) == 2


def generate_edge_case_strings(count: int) -> list[str | None]:
    """Generate strings that exercise quoting, escaping and encoding edge cases in text formats."""
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "\N{GRINNING FACE}",
        "\N{BYTE ORDER MARK}",
        "null",
        "\\N",
    ]
    return [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(count)),
        "x" * 100_000,
    ]


@pytest.fixture
def native_tables(spark):
    step_fields = [
        ("order", "c"),
        ("ENGINE.getResult", "c"),
        ("engine.sleep", None),
        ("myENGINE.x", None),
    ]
    return {
        "workflow_status": make_df(
            spark,
            "WORKFLOW_UUID STRING, NAME STRING, INPUTS STRING, CREATED_AT BIGINT, OWNER STRING",
            [("p", "job", "[1]", epoch_ms(at(1.5)), "ignored")],
        ),
        "operation_outputs": make_df(
            spark,
            "WORKFLOW_UUID STRING, FUNCTION_ID INT, FUNCTION_NAME STRING, CHILD_WORKFLOW_ID STRING",
            [("p", ordinal, *fields) for ordinal, fields in enumerate(step_fields)],
        ),
    }
