"""Tests for the payload and comparison operators. The corrupt payloads are synthetic."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import step, table, text, to_sorted_tuples, workflow
from wakeline.functions import payload
from wakeline.operators import compare, errors, payloads
from wakeline.queries.payloads import (
    convert_history_format,
    decode_custom_format,
    decode_payloads,
    error_chains,
    typed_payload_fields,
)
from wakeline.sources.history import History


def test_corrupt_payloads_are_distinguished_from_nulls(spark, history, target, written):
    outputs = {
        "absent": None,
        "cut": '{"~:a":',
        "mystery": '{"~#mystery":[42]}',
        "nil": '{"~#\'":null}',
    }
    rows = [workflow(name, output=output) for name, output in outputs.items()]
    source = history(
        workflow_status=[*rows, workflow("packed", output="1", serialization="packed")]
    )
    assert to_sorted_tuples(decode_payloads(spark, source, target)) == [
        ("cut", [], None, "unreadable", None, None),
        ("mystery", ["0"], "mystery", "number", None, 42.0),
        ("nil", [], None, "null", None, None),
        ("packed", [], None, "unreadable", None, None),
    ]
    assert to_sorted_tuples(written("quarantine/unreadable_outputs")) == [
        ("cut", '{"~:a":', None, "invalid_json"),
        ("packed", "1", "packed", "foreign_format"),
    ]


def test_typed_payload_fields_uses_custom_tag_readers(spark, history, target, written):
    invoice_cols = {"class_name": "billing", "workflow_name": "issue-invoice"}
    argument = {
        "~:due": {"~#time/local-date": "2025-02-28"},
        "~:flags": {"~#set": ["~:a"]},
    }
    source = history(
        workflow_status=[
            workflow("a", input=text([argument]), **invoice_cols),
            workflow("b", input="[{", **invoice_cols),
        ]
    )
    actual = typed_payload_fields(
        spark,
        source,
        target,
        {"time/local-date": lambda value: F.year(payload.as_date(value))},
    )
    assert to_sorted_tuples(actual, "workflow_id", "input_ok", "due_date", "flags") == [
        ("a", True, 2025, '["~:a"]'),
        ("b", False, None, None),
    ]
    assert to_sorted_tuples(
        written("quarantine/unreadable_invoices"), "workflow_id"
    ) == [("b",)]


def test_rows_are_decoded_by_serialization_format(spark, history):
    encoded_outputs = [
        (None, "[1]"),
        ("packed", base64.b64encode(b'{"a":1}').decode()),
        ("packed", base64.b64encode(b"\xff\x00").decode()),
        ("packed", "not base64!"),
        ("mirrored", "]2["),
        ("unheard-of", "[3]"),
    ]
    steps = [
        step("w", ordinal, serialization=fmt, output=output)
        for ordinal, (fmt, output) in enumerate(encoded_outputs)
    ]
    readers = {"packed": payload.from_base64, "mirrored": F.reverse}
    decoded = decode_custom_format(
        spark,
        history(operation_outputs=steps, workflow_status=[workflow("w", input="[")]),
        readers,
    )
    assert to_sorted_tuples(decoded, "function_id", "state", "decoded") == [
        (None, "unreadable", None),
        (0, "decoded", "[1]"),
        (1, "decoded", '{"a":1}'),
        (2, "opaque", None),
        (3, "unreadable", None),
        (4, "decoded", "[2]"),
        (5, "no_reader", None),
    ]


def test_converted_history_is_readable_by_other_reports(
    spark, history, tmp_path, target, written
):
    error = base64.b64encode(
        text({"~:ex/message": "outer", "~:ex/cause": {"~:ex/message": "é"}}).encode()
    ).decode()
    custom_format = {"serialization": "text_base64"}
    source = history(
        workflow_status=[
            workflow("converted", input="", error=error, **custom_format),
            workflow("damaged", output="/w==", error=error, **custom_format),
            workflow("foreign", output="MQ==", serialization="Text_base64"),
            workflow("standard", output="MQ=="),
        ],
        replay_outputs=[
            step("s", 0, output="eyI=", **custom_format),
            step("s", 1, output="MQ", **custom_format),
        ],
    )
    assert to_sorted_tuples(convert_history_format(spark, source, target)) == [
        ("converted", None, "converted", payload.DEFAULT_FORMAT, "", None, "outer"),
        ("damaged", None, "damaged", "text_base64", None, "/w==", error),
        ("foreign", None, "no_reader", "Text_base64", None, "MQ==", None),
        ("s", 0, "converted", payload.DEFAULT_FORMAT, None, '{"', None),
        ("s", 1, "damaged", "text_base64", None, "MQ", None),
        ("standard", None, "standard", None, None, "MQ==", None),
    ]
    assert to_sorted_tuples(
        error_chains(spark, target).filter("workflow_id = 'converted'"), "message"
    ) == [("outer",), ("é",)]
    assert to_sorted_tuples(written("quarantine/unconverted_workflow_status")) == [
        ("damaged", "damaged", "text_base64"),
        ("foreign", "no_reader", "Text_base64"),
    ]
    convert_history_format(
        spark, target, str(tmp_path / "again"), steps_table="operation_outputs"
    )
    for name in ("workflow_status", "operation_outputs"):
        assert_same_rows(
            History(spark, str(tmp_path / "again")).read(name),
            History(spark, target).read(name),
        )


def test_detects_tags_and_boxed_objects_despite_json_escapes_and_whitespace(spark):
    escaped_tilde, escaped_j = ("\\u%04x" % ord(char) for char in "~j")
    outputs = [
        f'[ "{escaped_tilde}:a" ]',
        '{ "~#set" : [ "~:a" ] , "~:name" : 1 }',
        f'{{"~#{escaped_j}ava-object":1}}',
    ]
    steps = table(
        spark,
        "operation_outputs",
        [step("w", ordinal, output=output) for ordinal, output in enumerate(outputs)],
    )
    tag_counts = payloads.count_tags(steps, "output", "workflow_id")
    assert to_sorted_tuples(tag_counts, "tag", "occurrences") == [
        ("~#java-object", 1),
        ("~#set", 1),
        ("~:", 2),
    ]
    assert to_sorted_tuples(
        payloads.find_boxed_objects(table(spark, "workflow_status", []), steps, [])
    ) == [("w", 2, None, None, 1, False)]


def test_long_error_chain_is_fully_exploded(spark):
    error = {"~:ex/message": "0"}
    for depth in range(1, 300):
        error = {"~:ex/message": str(depth), "~:ex/cause": error}
    links = errors.error_chains(
        table(spark, "workflow_status", [workflow("w", error=text(error))]),
        ["workflow_id"],
    )
    assert to_sorted_tuples(links, "link_number", "message", "is_last") == [
        (link_number, str(299 - link_number), link_number == 299)
        for link_number in range(300)
    ]


def test_diff_histories_ignores_nondeterministic_values(spark):
    def make_steps(digit: str, total: str):
        volatile_output = f"~u{digit * 8}-0000-4000-8000-{digit * 12} at 2025-03-0{digit}T00:00:00.{digit}Z"
        rows = [
            step("w", 0, output=volatile_output),
            step("w", 1, "SYS.sleep", output=digit),
            step("w", 2, output=total),
        ]
        return table(spark, "operation_outputs", rows)

    assert compare.diff_histories(
        make_steps("1", "55"), make_steps("2", "55"), {}
    ).isEmpty()
    diff = compare.diff_histories(make_steps("1", "55"), make_steps("2", None), {})
    assert to_sorted_tuples(diff) == [
        ("w", 2, "changed", ["output"], "work", "work", "55", None, True)
    ]
