"""Table-driven tests for column expressions. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.rows import make_df
from wakeline.functions import cron, payload, status, text, times


def assert_expression_results(
    spark, expression, cases: dict, input_type: str = "STRING"
) -> None:
    """Assert that ``expression`` maps each input in ``cases`` to its expected value."""
    df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
    assert dict(df.select("given", expression(F.col("given"))).collect()) == cases


def test_active_and_terminal_statuses_partition_known_statuses():
    assert (
        set(status.ACTIVE_STATUSES) | set(status.TERMINAL_STATUSES)
        == set(status.KNOWN_STATUSES)
        and len(status.KNOWN_STATUSES) == 6
    )
    assert not set(status.ACTIVE_STATUSES) & set(status.TERMINAL_STATUSES)
    assert set(status.TERMINAL_STATUSES) - set(status.FAILED_STATUSES) == {"SUCCESS"}


def test_is_blank_matches_whitespace_except_non_breaking_spaces(spark):
    blank = [None, "", "  ", "\t\r\n\x1c", "\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"]
    non_blank = ["\N{NO-BREAK SPACE}", "\N{FIGURE SPACE}", "\x85", " a "]
    assert_expression_results(
        spark,
        text.is_blank,
        {**dict.fromkeys(blank, True), **dict.fromkeys(non_blank, False)},
    )


def test_workflow_key_splits_on_first_slash(spark):
    cases = {
        "orders/create": ["orders", "create"],
        "a/b/c": ["a", "b/c"],
        "bare": [None, "bare"],
        "/": ["", ""],
    }
    assert_expression_results(
        spark, lambda key: F.array(text.class_name(key), text.workflow_name(key)), cases
    )


def test_event_name_strips_namespace_only_from_keyword_keys(spark):
    cases = {
        ":order/phase": "phase",
        ":phase": "phase",
        "order/phase": "order/phase",
        ":a/b/c": "b/c",
        None: None,
    }
    assert_expression_results(spark, text.event_name, cases)


def test_time_functions_ignore_session_time_zone(no_broadcast):
    dst_gap_millis = 1_741_487_400_000
    instants = {dst_gap_millis: "2025-03-09T02:30:00Z", 1_500: "1970-01-01T00:00:01.5Z"}
    assert_expression_results(
        no_broadcast,
        lambda millis: times.format_iso_instant(F.timestamp_millis(millis)),
        instants,
        "BIGINT",
    )
    assert_expression_results(
        no_broadcast,
        times.utc_date,
        {0: date(1970, 1, 1), -1: date(1969, 12, 31), None: None},
        "BIGINT",
    )


def test_parse_accepts_only_a_single_complete_json_value(spark):
    valid = {" 42\n": "42", "null": "null", '"a"': '"a"', '{"a": [1]}': '{"a":[1]}'}
    malformed = [
        None,
        "",
        "404 not found",
        "1,2",
        "1]",
        '{"a":1} x',
        '{"a":1',
        '[{"a":1,"a":1}]',
        "NaN",
        "[1,]",
        "01",
    ]
    assert_expression_results(
        spark,
        lambda col: F.to_json(payload.parse(col)),
        {**valid, **dict.fromkeys(malformed)},
    )


def test_typed_accessors_do_not_coerce_values(spark):
    integers = {
        "7": 7,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(["7.0", "7e0", '"7"', "true", "[7]", str(2**63)]),
    }
    assert_expression_results(
        spark, lambda col: payload.as_integer(payload.parse(col)), integers
    )
    decimals = {
        '"~f2.675"': Decimal("2.68"),
        '"~f-0.005"': Decimal("-0.01"),
        '"~f1000"': None,
        '"~f1e1"': None,
        "2.5": None,
    }
    assert_expression_results(
        spark, lambda col: payload.as_decimal(payload.parse(col), 5, 2), decimals
    )
    instants = {
        '"1970-01-01T00:00:01.5Z"': 1_500,
        '"1970-02-30T00:00:00Z"': None,
        '"1970-01-01"': None,
    }
    assert_expression_results(
        spark,
        lambda col: F.unix_millis(payload.as_instant(payload.parse(col))),
        instants,
    )


def test_set_fields_preserves_other_fields(spark):
    cases = {
        ' {"x":1.0,"y":{}} ': '{"x":1.0,"y":{},"new":1}',
        "{ }": '{ "new":1}',
        '{"new":0}': '{"new":1}',
    }
    cases |= {'{"new":0,"x":null}': '{"x":null,"new":1}', "[1]": None, '{"x":': None}
    assert_expression_results(
        spark, lambda col: payload.set_fields(col, {"new": F.lit(1)}), cases
    )


def test_replacing_a_field_preserves_other_fields_verbatim(spark):
    other_fields = [
        '"a":1.0',
        '"b" : 2.50',
        f'"c":{"1234567" * 6}',
        r'"d":{"x":0,"new":[1e2,"new"]}',
        r'"e":"}\",\"new\":"',
    ]
    cases = {
        "{"
        + ",".join([*other_fields[:i], old_field, *other_fields[i:]])
        + "}": "{"
        + ",".join([*other_fields, '"new":1'])
        + "}"
        for i in range(6)
        for old_field in ('"new":0', ' "new"\n: {"y":[",",{}]} ', r'"n\u0065w":"]"')
    }
    assert_expression_results(
        spark, lambda col: payload.set_fields(col, {"new": F.lit(1)}), cases
    )
    two_field_cases = {
        '{"p":0,"k":1.0,"q":0}': '{"k":1.0,"p":1,"q":2}',
        '{"q":0,"p":0}': '{"p":1,"q":2}',
    }
    assert_expression_results(
        spark,
        lambda col: payload.set_fields(col, {"p": F.lit(1), "q": F.lit(2)}),
        two_field_cases,
    )


def test_serialized_strings_are_escaped(spark):
    cases = {
        "~a": "~~a",
        "^": "~^",
        "`": "~`",
        'a~"\\\n': 'a~"\\\n',
        "": "",
        None: None,
    }
    json_cases = {
        raw: json.dumps({"v": escaped}, separators=(",", ":"))
        for raw, escaped in cases.items()
    }
    assert_expression_results(
        spark,
        lambda col: payload.write_object({"v": payload.escape_string(col)}),
        json_cases,
    )


def test_cron_fields_expand_to_their_values(spark):
    cases = {
        "*/20 5,1-3,2 10-20/5 */15 */6 7": [
            [0, 20, 40],
            [1, 2, 3, 5],
            [10, 15, 20],
            [1, 16, 31],
            [1, 7],
            [7],
        ]
    }
    assert_expression_results(spark, cron.field_values, cases)


def test_malformed_cron_expressions_are_invalid(spark):
    invalid = [
        None,
        "",
        "* * * * *",
        "* * * * * * *",
        "* * * * * * ",
        "60 * * * * *",
        "5/2 * * * * *",
        "*/0 * * * * *",
    ]
    invalid += [
        "3-1 * * * * *",
        "* * * 0 * *",
        "* * * * * MON",
        "*\t* * * * *",
        "1,,2 * * * * *",
    ]
    assert_expression_results(
        spark,
        cron.is_valid,
        {"*  * * * * *": True, "0 0 3 * * 0-7": True, **dict.fromkeys(invalid, False)},
    )
