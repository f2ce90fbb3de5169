"""Tests for schema inference and the resulting typed tables. All payloads, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import step, table, text, to_sorted_tuples, workflow, write_history
from wakeline.jobs.typed_tables import read_typed_payloads, write_typed_tables
from wakeline.operators import payload_schemas, schema_drift, typed_payloads
from wakeline.operators.payload_schemas import (
    union_payloads,
    merged_places,
    infer_schemas,
    with_typed_paths,
)
from wakeline.queries.payloads import TAG_READERS
from wakeline.sources.history import Workspace

PREFIXES = {
    "~:": "keyword",
    "~u": "uuid",
    "~f": "decimal",
    "~n": "bigint",
    "~t": "instant",
    "~r": "uri",
}


def generate_random_value(rng: random.Random, depth: int = 0):
    scalars = [
        None,
        True,
        0,
        -(2**63),
        2**63,
        1.0,
        1e30,
        "",
        "~",
        "~~:a",
        *(prefix + "x" for prefix in PREFIXES),
    ]
    if rng.random() < depth / 4:
        return rng.choice(scalars)
    children = [
        generate_random_value(rng, depth + 1) for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return (
        children
        if rng.random() < 0.3
        else dict(zip(rng.sample(["a", "a.a", "a[]", "", "~#'", "~#set"], 2), children))
    )


def iter_typed_paths(value, path="$"):
    """Recursively yield (path, kind) for every path in a value."""
    if isinstance(value, dict) and list(value) == ["~#'"]:
        yield from iter_typed_paths(value["~#'"], path)
    elif isinstance(value, dict):
        yield path, "~#set" if list(value) == ["~#set"] else "object"
        for name, child in value.items():
            yield from iter_typed_paths(child, f"{path}.{name}")
    elif isinstance(value, list):
        yield path, "array"
        for child in value:
            yield from iter_typed_paths(child, f"{path}[]")
    elif isinstance(value, str):
        yield path, PREFIXES.get(value[:2], "string")
    elif type(value) is int and value < 2**63:
        yield path, "integer"
    else:
        yield path, {type(None): "null", bool: "boolean"}.get(type(value), "float")


def test_inferred_schemas_match_python_reference(spark):
    rng = random.Random(1)
    kinds = defaultdict(set)
    counts = Counter()
    values = [
        (rng.choice(["app", None]), generate_random_value(rng, rng.choice([0, 0, 3])))
        for _ in range(400)
    ]
    for class_name, value in values:
        counts.update({(class_name, path) for path, _ in iter_typed_paths(value)})
        for path, kind in iter_typed_paths(value):
            kinds[class_name, path].add(kind)

    def merge_kinds(path_kinds: set) -> str:
        path_kinds = path_kinds - {"null"} or {"null"}
        return (
            min(path_kinds)
            if len(path_kinds) == 1 or path_kinds == {"float", "integer"}
            else "conflict"
        )

    rows = [
        workflow(str(n), class_name=class_name, output=text(value))
        for n, (class_name, value) in enumerate(values)
    ]
    workflows = table(spark, "workflow_status", rows).repartition(5)
    steps = table(spark, "operation_outputs", [])
    actual = infer_schemas(with_typed_paths(union_payloads(workflows, steps))).collect()
    assert {(row.class_name, row.path): row[4:] for row in actual} == {
        key: (sorted(path_kinds), counts[key], merge_kinds(path_kinds))
        for key, path_kinds in kinds.items()
    }


def test_skeleton_schemas_match_full_payload_schemas(spark):
    rng = random.Random(2)
    scalars = [
        "-0",
        "7",
        "1.0",
        "-2.5E+3",
        "1e5",
        "true",
        "false",
        "null",
        "9" * 18,
        "8" * 19,
        "9" * 19,
        "1" * 1200,
    ]
    scalars += [str(sign * 2**63 + offset) for sign in (1, -1) for offset in (-1, 0)]
    scalars += [
        r'"\u007e:a"',
        r'"~\u0074x"',
        r'"\u007E\u0075"',
        r'"~\\"',
        r'"~\""',
        r'"\\u007e:"',
        r'"~\ud83d\ude00"',
    ]
    scalars += [
        '"~"',
        '"1.5"',
        '"false"',
        r'"a\":"',
        r'"\u0002\u0003"',
        '"[0,0]"',
        '"{},{}]"',
        '"~: "',
    ]
    texts = [
        template.replace("@", scalar)
        for scalar in scalars
        for template in ("@", "[@, @ ,0,0.5]", '{"":@,@ :[{@:@},{@:@}]}')
    ]
    texts += [
        json.dumps(
            [generate_random_value(rng, 1)] * 2 + [generate_random_value(rng)],
            indent=n % 2 or None,
        )
        for n in range(200)
    ]
    texts += [
        "",
        "01",
        "1.",
        "1 2",
        "[1,1,]",
        '"a\tb"',
        r'"\x"',
        '{"a":1,"a":1}',
        "[" * 1100 + "1,2.5" + "]" * 1100,
    ]
    texts += [text([{"n": n, "half": n / 2} for n in range(20_000)] + [{"n": None}])]
    rows = [
        workflow(f"{n}/{k}", class_name=str(n), output=output)
        for n, output in enumerate(texts)
        for k in range(2)
    ]
    payloads = union_payloads(
        table(spark, "workflow_status", rows), table(spark, "operation_outputs", [])
    )
    path_counts = payload_schemas.count_typed_paths(
        payload_schemas.with_skeletons(payloads)
    )
    assert_same_rows(
        infer_schemas(path_counts), infer_schemas(with_typed_paths(payloads))
    )


def test_payloads_are_deduplicated_by_skeleton_before_traversal(
    spark, history, target, monkeypatch
):
    def merged_places_spy(df, *args):
        row_counts.append(df.count())
        return merged_places(df, *args)

    row_counts = []
    for module in (payload_schemas, typed_payloads, schema_drift):
        monkeypatch.setattr(module, "merged_places", merged_places_spy)
    outputs = [
        {
            "~:id": f"~u{n}",
            "~:paid": n % 2 == 0,
            "~:lines": [n / 7] * (1 + n % 9),
            "~:n": n,
        }
        for n in range(300)
    ]
    workflows = [
        workflow(str(n), output=text(output))
        for n, output in enumerate([*outputs, {"~:n": "many"}])
    ]
    workspace = Workspace(spark, history(workflow_status=workflows), target)
    actual = write_typed_tables(workspace, TAG_READERS).filter(
        "path IN ('$.~:n', '$.~:lines[]')"
    )
    assert to_sorted_tuples(actual, "kinds", "payloads") == [
        (["float"], 300),
        (["integer", "string"], 301),
    ]
    assert (
        read_typed_payloads(spark, target, "app", "job", "output")
        .select("value.id")
        .distinct()
        .count()
        == 301
    )
    root_schemas = schema_drift.infer_release_schemas(
        workspace.source.workflows, workspace.source.steps
    ).filter("size(path) = 0")
    assert to_sorted_tuples(root_schemas, "payloads", "objects") == [(301, 301)]
    assert row_counts == [2, 2, 2]


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory) -> Workspace:
    typical_output = {
        "~:Due-on": {"~#time/local-date": "2025-03-04"},
        "~:due_on": "~~plain",
        "~:amount": "~f12.50",
        "~:at": "~t1970-01-01T00:00:01Z",
        "~:flags": {"~#set": ["~:a/b"]},
        "~:lines": [{"n?": 1}, {"n?": 2.5}, None],
        "~:mixed": 1,
        "~:money": {"~#shop/money": [5, "EUR"]},
    }
    outputs = {
        "usual": typical_output,
        "sparse": {"~:mixed": "1", "~:lines": None},
        "no such day": {"~:Due-on": {"~#time/local-date": "2025-02-30"}},
        "too precise": {"~:lines": [{"n?": 2**53 + 1}]},
        "unknown prefix": {"~:due_on": "~xmine"},
        "too deep": {"~:mixed": json.loads("[" * 12 + "]" * 12)},
    }
    workflows = [
        workflow(name, output=text(output)) for name, output in outputs.items()
    ]
    workflows += [
        workflow("cut", output="{"),
        workflow("packed", input="e30=", serialization="packed_base64"),
    ]
    workflows += [
        workflow(f"keyed-{n}", input=text({"~:always": n, f"id-{n}": n}))
        for n in range(30)
    ]
    steps = [
        step("usual", 0, "count", output="1"),
        step("usual", 1, "count", output=text({"~#'": 2})),
    ]
    steps += [
        step("usual", 2, "count", output=text({"~#'": {"~#'": 3}})),
        step("nobody", 0, "count", output="{}"),
    ]
    steps += [
        step("usual", 3, "sum", output=text({"~#'": 4})),
        step("usual", 4, "SYS.sleep", output="5"),
    ]
    base_dir = tmp_path_factory.mktemp("typed")
    workspace = Workspace(
        spark,
        write_history(base_dir, workflow_status=workflows, operation_outputs=steps),
        f"{base_dir}/out",
    )
    write_typed_tables(workspace, TAG_READERS, most_places=25)
    return workspace


def test_casts_fields_and_preserves_type_conflicts_and_unknown_tags(spark, typed):
    outputs = read_typed_payloads(spark, typed.target, "app", "job", "output").select(
        "workflow_id", "stored_text", "value.*"
    )
    comparable_cols = {
        "mixed": F.to_json("mixed"),
        "money": F.to_json("money"),
        "at": F.unix_millis("at"),
    }
    rows = {
        row.workflow_id: row.asDict(recursive=True)
        for row in outputs.withColumns(comparable_cols).collect()
    }
    assert rows["usual"] == {
        "workflow_id": "usual",
        "stored_text": None,
        "due_on": date(2025, 3, 4),
        "due_on_": "~plain",
        "amount": Decimal("12.5"),
        "at": 1_000,
        "flags": ["a/b"],
        "lines": [{"n_": 1.0}, {"n_": 2.5}, None],
        "mixed": "1",
        "money": '{"~#shop/money":[5,"EUR"]}',
    }
    assert (rows["sparse"]["mixed"], rows["too deep"]["mixed"]) == (
        '"1"',
        "[" * 12 + "]" * 12,
    )
    assert {
        name: row["stored_text"] for name, row in rows.items() if row["stored_text"]
    } == {
        "no such day": '{"~:Due-on":{"~#time/local-date":"2025-02-30"}}',
        "too precise": '{"~:lines":[{"n?":9007199254740993}]}',
        "unknown prefix": '{"~:due_on":"~xmine"}',
    }


def test_sources_with_same_schema_share_table_and_wrapped_values_are_unwrapped(
    spark, typed
):
    tables = dict(
        to_sorted_tuples(typed.table("typed_tables").read(), "source", "table_name")
    )
    assert (
        tables.keys() == {"input", "output", "step:count", "step:sum"}
        and tables["step:count"] == tables["step:sum"]
    )
    assert to_sorted_tuples(
        read_typed_payloads(spark, typed.target, "app", "job", "step:count")
    ) == [
        ("usual", 0, 1, None),
        ("usual", 1, 2, None),
        ("usual", 2, None, text({"~#'": {"~#'": 3}})),
    ]


def test_high_cardinality_keys_produce_bounded_schema_without_data_loss(spark, typed):
    inputs = read_typed_payloads(spark, typed.target, "app", "job", "input")
    assert len(inputs.schema["value"].dataType) == 24
    expected = [(n, text({"~:always": n, f"id-{n}": n})) for n in range(30)]
    assert to_sorted_tuples(inputs, "value.always", "stored_text") == expected
    assert (
        typed.table("payload_schemas").read().filter("source = 'input'").count() == 32
    )


def test_unreadable_payloads_are_quarantined(typed):
    assert to_sorted_tuples(
        typed.quarantine("unreadable_payloads").read(),
        "workflow_id",
        "source",
        "text",
        "format_name",
    ) == [
        ("cut", "output", "{", "transit_json_verbose"),
        ("packed", "input", "e30=", "packed_base64"),
    ]
