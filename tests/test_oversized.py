"""Tests for payloads that are very wide or exceed Spark's JSON parser limits. All payloads are synthetic."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import (
    make_call,
    make_event,
    make_request,
    step,
    table,
    text,
    to_sorted_tuples,
    workflow,
)
from wakeline.functions import payload
from wakeline.operators import oversized, payloads
from wakeline.operators.payload_schemas import (
    union_payloads,
    infer_schemas,
    with_typed_paths,
)
from wakeline.queries import execution, listing, trees
from wakeline.queries import payloads as queries
from wakeline.sources.history import History

JAVA_OBJECT_PAYLOAD = (
    '{"~#java-object":{"~:java-object/class":"java.io.File","~:java-object/repr":"f"}}'
)
OVERSIZED_PAYLOADS = {
    "deep": "[" * 1500 + '"~:end"' + "]" * 1500,
    "digits": "1" + "0" * 1000 + "e-999",
    "long": '"' + "x" * 21_000_000 + '"',
    "name": '{"' + "n" * 60_000 + '":true}',
}


def reference_parse(json_text: str):
    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else int("repeated field")

    return json.loads(
        json_text,
        object_pairs_hook=reject_duplicate_keys,
        parse_int=str,
        parse_float=str,
        parse_constant=int,
    )


def test_fallback_parser_matches_reference_parser():
    rng = random.Random(1)
    tokens = [
        *'[]{},:"',
        '"a"',
        '"a":',
        '"b":',
        "1",
        "-0.5e3",
        "01",
        " ",
        "null",
        "true",
        "NaN",
        r'"é"',
        '"\n"',
    ]
    fuzz_inputs = [
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(100_000)
    ]
    valid_count = 0
    for json_text in [
        *fuzz_inputs,
        '{"a":1,"a":1}',
        '{"a":{"a":[[],{}]},"b":[1,[2]]}',
        "[1,]",
        '{"a":1,}',
    ]:
        try:
            expected = reference_parse(json_text)
        except ValueError:
            with pytest.raises(ValueError):
                oversized.parse_json(json_text)
        else:
            valid_count += 1
            assert oversized.parse_json(json_text) == expected
    assert valid_count > 1000


def inferred_schemas(spark, source):
    history = History(spark, source)
    return infer_schemas(
        with_typed_paths(union_payloads(history.workflows, history.steps))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.decode_payloads,
        queries.payload_tag_census,
        queries.boxed_objects,
        queries.error_chains,
        queries.error_signatures,
        queries.typed_payload_fields,
        inferred_schemas,
    ],
)
def test_forcing_fallback_parser_does_not_change_results(
    spark, awkward, monkeypatch, query
):
    def collect_normalized():
        df = query(spark, awkward)
        normalized_columns = {
            name: F.to_json(F.parse_json(name))
            for name in df.columns
            if name == "data_json"
        }
        return df.withColumns(normalized_columns).toArrow()

    def force_fallback(payload_col, serialization):
        return F.isnotnull(payload_col) & (
            serialization is None or payload.format_name() == payload.DEFAULT_FORMAT
        )

    expected = collect_normalized()
    monkeypatch.setattr(oversized, "_is_suspect", force_fallback)
    assert_same_rows(collect_normalized(), expected)


def test_oversized_outputs_are_fully_parsed(spark, history, target, written):
    outputs = {
        name: f'{{"~:box":{JAVA_OBJECT_PAYLOAD},"~:value":{value}}}'
        for name, value in OVERSIZED_PAYLOADS.items()
    }
    outputs["cut"] = outputs["deep"][:-1]
    source = history(
        workflow_status=[
            workflow(name, output=output) for name, output in outputs.items()
        ],
        operation_outputs=[
            step(name, 0, output=output) for name, output in outputs.items()
        ],
    )
    leaves = queries.decode_payloads(spark, source, target).filter("tag IS NULL")
    assert to_sorted_tuples(
        leaves.select(
            "workflow_id",
            F.size("path"),
            "kind",
            F.length("text_value"),
            "number_value",
        )
    ) == [
        ("cut", 0, "unreadable", None, None),
        ("deep", 1501, "keyword", 3, None),
        ("digits", 1, "number", None, 10.0),
        ("long", 1, "string", 21_000_000, None),
        ("name", 2, "boolean", 4, None),
    ]
    assert to_sorted_tuples(
        written("quarantine/unreadable_outputs"), "workflow_id", "reason"
    ) == [("cut", "invalid_json")]
    assert to_sorted_tuples(queries.payload_tag_census(spark, source)) == [
        ("work", "~#java-object", 4, 4),
        ("work", "~:", 1, 1),
    ]
    assert to_sorted_tuples(queries.boxed_objects(spark, source)) == [
        (name, ordinal, "java.io.File", "f", 1, True)
        for name in OVERSIZED_PAYLOADS
        for ordinal in (None, 0)
    ]


def test_error_chain_with_1500_causes_is_fully_traversed(spark, history):
    cause_fragments = (
        f'{{"~:ex/class":"C{n}","~:ex/message":"at {n}","~:ex/data":{{"n":1.0}},"~:ex/cause":'
        for n in range(1500)
    )
    error = "".join(cause_fragments) + "null" + "}" * 1500
    source = history(
        workflow_status=[workflow("w", error=error)],
        operation_outputs=[step("w", 0, error=error)],
    )
    assert to_sorted_tuples(queries.error_chains(spark, source)) == [
        ("w", n, f"C{n}", f"at {n}", '{"n":1.0}', ["n"], n == 1499) for n in range(1500)
    ]
    assert to_sorted_tuples(
        queries.error_signatures(spark, source), "error_class", "signature"
    ) == [("C1499", "at <n>")]


def test_fields_are_extracted_from_oversized_payloads(spark, history):
    payload_json = f'{{"~:ex/message":"boom","~:units":3,"~:done":1,"~:trace":{OVERSIZED_PAYLOADS["deep"]}}}'
    source = history(
        workflow_status=[
            workflow("w", "ERROR", error=payload_json),
            workflow("c", output=payload_json),
            workflow("live", "PENDING"),
        ],
        operation_outputs=[
            step("w", 0, child="c", error=payload_json),
            step("w", 1, error=payload_json[:-1]),
        ],
        api_calls=[make_call(1, "get_status", "w"), make_call(2, "list_steps", "w")],
        event_log=[make_event(1, "live", "progress", payload_json)],
    )
    assert to_sorted_tuples(
        listing.lookup_statuses(spark, source), "error_message"
    ) == [("boom",)]
    assert to_sorted_tuples(
        listing.list_workflows_page(spark, source, None, "w", offset=0), "error"
    ) == [("boom",)]
    assert to_sorted_tuples(listing.list_workflow_steps(spark, source), "error") == [
        ("boom",),
        (payload_json[:-1],),
    ]
    assert to_sorted_tuples(listing.progress_report(spark, source), "done") == [(1,)]
    assert to_sorted_tuples(
        trees.gather_child_results(spark, source), "total_units"
    ) == [(3,)]
    assert to_sorted_tuples(
        trees.failure_root_causes(spark, source), "origin_message"
    ) == [("boom",)]


def test_stamp_and_relay_preserve_oversized_input_fields_verbatim(spark, history):
    fields_json = f'"~:note":"hi","~:trace":{OVERSIZED_PAYLOADS["deep"]},"~:serial":{OVERSIZED_PAYLOADS["digits"]}'
    workflow_keys = {"s": "docs/stamp-note", "r": "docs/relay-note"}
    input_json = f'{{"~:state":"~:new",{fields_json}}}'
    source = history(
        dispatch_requests=[
            make_request(seq, *id_and_key, input=input_json)
            for seq, id_and_key in enumerate(workflow_keys.items())
        ]
    )
    final_step = (
        execution.run_stamp_workflow(spark, source).filter("function_id = 2").first()
    )
    assert final_step.note == "hi"
    for output in (
        final_step.output,
        execution.run_parent_child(spark, source).first().child_result,
    ):
        assert (
            output.startswith("{" + fields_json) and '"~:state":"~:completed"' in output
        )


def test_oversized_error_message_is_not_truncated(spark, history, target):
    error_json = f'{{"~:ex/message":{OVERSIZED_PAYLOADS["long"]}}}'
    source = history(
        workflow_status=[workflow("w", "ERROR", error=error_json)],
        operation_outputs=[step("w", 0, error=error_json)],
        api_calls=[make_call(1, "get_status", "w"), make_call(2, "list_steps", "w")],
    )
    message_dfs = [
        listing.lookup_statuses(spark, source).select("error_message"),
        listing.list_workflows_page(spark, source, None, "w", offset=0).select("error"),
        listing.list_workflow_steps(spark, source).select("error"),
        trees.failure_root_causes(spark, source).select("origin_message"),
        queries.convert_history_format(spark, source, target).select("error_message"),
    ]
    for df in message_dfs:
        assert to_sorted_tuples(
            df.select(F.length(df[0]), F.btrim(df[0], F.lit("x")))
        ) == [(21_000_000, "")]


def test_input_with_single_oversized_field_name_produces_valid_json(spark, history):
    workflow_keys = {"s": "docs/stamp-note", "r": "docs/relay-note"}
    requests = [
        make_request(seq, *id_and_key, input=OVERSIZED_PAYLOADS["name"])
        for seq, id_and_key in enumerate(workflow_keys.items())
    ]
    source = history(dispatch_requests=requests)
    final_step = (
        execution.run_stamp_workflow(spark, source).filter("function_id = 2").first()
    )
    for output in map(
        json.loads,
        (
            final_step.output,
            execution.run_parent_child(spark, source).first().child_result,
        ),
    ):
        assert output["n" * 60_000] is True and output["~:state"] == "~:completed"


def test_extracted_oversized_value_is_not_truncated(spark):
    steps_df = table(
        spark,
        "operation_outputs",
        [
            step(name, 0, output=f'{{"v":{v}}}')
            for name, v in OVERSIZED_PAYLOADS.items()
        ],
    )
    extracted_df = steps_df.select(
        "workflow_id", oversized.get_output_field("v").alias("value")
    )
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    length = F.length(F.col("value").try_cast("binary"))
    is_object = payload.is_object(F.col("value"))
    assert to_sorted_tuples(
        extracted_df.select("workflow_id", variant_type, length, is_object)
    ) == [
        ("deep", "BINARY", len(OVERSIZED_PAYLOADS["deep"]), False),
        ("digits", "DOUBLE", None, False),
        ("long", "STRING", 21_000_000, False),
        ("name", "OBJECT", None, True),
    ]


@pytest.mark.parametrize(
    "query",
    [listing.lookup_statuses, listing.list_workflow_steps, listing.list_workflows_page],
)
def test_lookup_queries_are_lazy(spark, sample, bytes_read, query):
    bytes_before = bytes_read()
    query(spark, sample)
    assert bytes_read() == bytes_before


def test_list_of_50000_objects_is_processed_in_linear_time(spark):
    # An implementation that is quadratic in the number of objects takes over ten minutes on this row.
    output = text(
        [{"~:item": item} for item in range(50_000)] + [json.loads(JAVA_OBJECT_PAYLOAD)]
    )
    workflows = table(spark, "workflow_status", [workflow("w", output=output)])
    start_time = time.monotonic()
    assert (
        payloads.flatten_payloads(workflows, "output", ["workflow_id"]).count()
        == 50_002
    )
    assert (
        payloads.find_boxed_objects(
            workflows, table(spark, "operation_outputs", []), []
        ).count()
        == 1
    )
    assert time.monotonic() - start_time < 60
