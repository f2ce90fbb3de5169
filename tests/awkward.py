"""Generate a small synthetic workflow history that covers as many edge cases as the schemas allow.

Values are drawn from short lists, so ties, duplicates, cycles and collisions are common. The data is skewed:
one workflow accounts for about a third of every table. Many payloads and cron expressions are deliberately malformed.
"""

from __future__ import annotations

import random
from base64 import b64encode
from datetime import datetime, timedelta

from tests.rows import (
    at,
    make_call,
    make_status_change,
    make_definition,
    make_event,
    make_request,
    step,
    text,
    workflow,
)
from wakeline.functions.status import KNOWN_STATUSES
from wakeline.functions.times import epoch_ms

HOT_WORKFLOW_ID = "reindex-all-2025-03"
SECONDS_PER_DAY = 86_400
SAMPLE_UUID = "0a1B2c3d-0000-4000-8000-00000000abcd"

EDGE_CASE_IDS = [
    "",
    " ",
    "\t\N{EM SPACE}",
    "\N{NO-BREAK SPACE}",
    "inv_1",
    "invX1",
    "a%b",
    "a.+(b",
    'q"\\',
    "é",
    "\N{GRINNING FACE}",
    "￮",
]
STATUSES = [
    *KNOWN_STATUSES,
    "SUCCESS",
    "SUCCESS",
    "PENDING",
    "ENQUEUED",
    "ERROR",
    "success",
    "PENDING ",
]
WORKFLOW_KEYS = [
    "billing/issue-invoice",
    "billing/issue-invoice",
    "crm/send-notice",
    "a/b/c",
    "x/beat",
    "y/beat",
    "z/sweep",
    "bare",
    "/x",
    "x/",
]
RUNNABLE_WORKFLOW_KEYS = ["calc/square-batch", "docs/stamp-note", "docs/relay-note"]
QUEUES = [
    "billing",
    "billing",
    "billing",
    "lanes",
    "lanes",
    "open",
    "Billing",
    "",
    " ",
    None,
]
VERSIONS = ["1.0", "1.9", "1.10", "2.0", "unlisted", None]
FORMATS = ["transit_json_verbose"] * 6 + [
    None,
    None,
    "packed_base64",
    "",
    "Transit_json_verbose",
]
STEP_NAMES = [
    "load",
    "load",
    "save",
    "Save",
    "SYS.sleep",
    "SYS.setEvent",
    "SYS.getResult",
    "sys.sleep",
]
EVENT_KEYS = [
    "progress",
    ":progress",
    ":job/progress",
    "job/progress",
    "Progress",
    ":a/b/c",
    "b/c",
    ":",
    ":/",
    "",
]
CRONS = [
    "0 0 */6 * * *",
    "10,50-55/5  0,59 0,12,23 * * 0-7",
    "*/20 0 12 30,31,1 3-4 *",
    "0,0 0-1,1 0 * * 7",
    "59 59 11 1 * 2",
    "007 */99999999999 0 * * *",
    "0 0 0 31 2 *",
    "0 0 * * *",
    " 0 0 0 * * *",
    "0 0 0 * * *\n",
    "0 5/2 0 * * *",
    "*/0 0 0 * * *",
    "0 9-3 0 * * *",
    "0 0 24 * * *",
    "0 0 0 0 * *",
    "0, 0 0 * * *",
    "",
]
MALFORMED_PAYLOADS = [
    '{"~:units":3',
    '{"~:units":1,"~:units":2}',
    '[{"a":{"b":1,"b":1}}]',
    "404 not found",
    '{"~:n":2} x',
    "1,2",
    "1] ",
    "",
    "plain",
]
SCALARS = [
    *(None, True, False, 0, 3, -2, 1.0, 2.5, 2**70),
    *("", "~", "text", "\\", "~~tilde", "~^up", 'say "~#set": {"~#java-object":'),
    *(
        "~:key/word",
        "~f1.005",
        "~n9",
        "~rhttp://x.invalid",
        f"~u{SAMPLE_UUID}",
        "~t2025-03-01T04:05:06.7Z",
    ),
    *('~"', "~\\", "~\n", "~é", "~#set"),
]
FIELDS = [
    "~:units",
    "~:done",
    "~:total",
    "~:squared",
    "~:note",
    "plain",
    "~#set",
    "~#'",
    "~#money",
    "~:a.b",
    'q"',
    "~ufield",
]


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def second(self) -> float:
        """Return an offset in seconds at or near a time boundary used by the queries."""
        day = self.pick(0, 7, 13, 14, 21, 21, 21, 27, 28)
        return (
            day * SECONDS_PER_DAY
            + self.pick(0, 0, 3600, 43200)
            + self.pick(-0.000001, 0, 0, 0.0004, 0.001, 1, 12, 12.001, 70, 600, 900)
        )

    def millis(self) -> int:
        return epoch_ms(at(self.second()))

    def value(self, depth: int = 3):
        type_selector = self.random() if depth else 1
        if type_selector < 0.35:
            return {
                self.choice(FIELDS): self.value(depth - 1)
                for _ in range(self.randrange(4))
            }
        if type_selector < 0.5:
            return [self.value(depth - 1) for _ in range(self.randrange(3))]
        if type_selector < 0.6:
            java_object = {
                "~:java-object/class": self.pick("java.io.File", "app.Gone", 7),
                "~:java-object/repr": self.value(depth - 1),
            }
            return {
                "~#java-object": self.pick(
                    java_object, java_object, self.value(depth - 1)
                )
            }
        return self.choice(SCALARS)

    def cause(self, depth: int):
        message = self.pick(
            "Lost  row 17\n", f"lost row {SAMPLE_UUID}", "Übel 3", "~~x", None, 5
        )
        data = self.pick(None, {}, {"~:z": 1.0, "~:a": [1]}, [1])
        nested_cause = self.cause(depth - 1) if depth else self.pick(None, "text")
        return {
            "~:ex/class": self.pick("app.Boom", None, 1),
            "~:ex/message": message,
            "~:ex/data": data,
            "~:ex/cause": nested_cause,
        }

    def stored(self, *values) -> str | None:
        """Serialize a randomly chosen value, or return a null or malformed payload 30% of the time."""
        return (
            self.pick(None, self.choice(MALFORMED_PAYLOADS))
            if self.random() < 0.3
            else text(self.choice(values))
        )

    def error(self) -> str | None:
        return self.stored(
            self.cause(self.pick(0, 0, 1, 30)), self.cause(0), "just text", [1], {}
        )

    def invoice(self) -> dict:
        return {
            "~:account": self.pick(7, 7.0, "7", 2**63, None),
            "~:size": self.pick(1, 40, -5, 2**62),
            "~:plan": self.pick("~:tier/gold", "gold", "~:", 1),
            "~:amount": self.pick(
                "~f1.005", "~f-2.675", "~f7", "~f1e3", "~f" + "9" * 17, "1.5", 1.5
            ),
            "~:due": self.pick(
                *(
                    {"~#time/local-date": day}
                    for day in ("2025-02-28", "2025-02-30", "2025-2-3", 5)
                ),
                "2025-02-28",
            ),
            "~:flags": self.pick(
                {"~#set": ["~:b", "~:a", "~:b", "c", 1]},
                {"~#set": []},
                {"~#set": 1},
                {"~#set": [], "x": 1},
                ["~:a"],
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_workflows(rng: _RandomDataGenerator, ids: list[str]) -> list[dict]:
    def make_row(
        workflow_id: str, parent_id: str | None, status: str | None = None
    ) -> dict:
        class_name, _, name = rng.choice(WORKFLOW_KEYS).rpartition("/")
        return workflow(
            workflow_id,
            status or rng.choice(STATUSES),
            parent_id,
            workflow_name=name,
            class_name=class_name or None,
            executor_id=rng.pick("worker-4-1-0-a", "other", None),
            created_at=at(rng.second()),
            updated_at=at(rng.second()),
            app_version=rng.choice(VERSIONS),
            recovery_attempts=rng.pick(None, 0, 1, 3, 100, 2**31 - 1),
            queue_name=rng.choice(QUEUES),
            started_at_epoch_ms=rng.pick(
                None, rng.millis(), rng.millis(), rng.millis()
            ),
            priority=rng.pick(None, 0, 1, 2, 3, 5, 8, -1, 2**31 - 1, -(2**31)),
            input=rng.stored([rng.invoice()], [rng.invoice()], [1], [1], [{}, {}], {}),
            output=rng.stored(
                rng.value(), rng.value(), {"~:units": rng.pick(-1, 4, 4, 4.0, "4")}
            ),
            error=rng.pick(None, rng.error()),
            queue_partition_key=rng.pick("a", "b", None),
            serialization=rng.choice(FORMATS),
        )

    rows = [make_row(HOT_WORKFLOW_ID, None, "PENDING")]
    rows += [
        make_row(
            workflow_id,
            rng.pick(
                None,
                None,
                None,
                HOT_WORKFLOW_ID,
                HOT_WORKFLOW_ID,
                rng.choice(ids),
                rng.choice(ids),
                "gone",
            ),
        )
        for workflow_id in ids[1:]
    ]
    rows += [
        make_row(f"chain-{index}", f"chain-{index - 1}" if index else None, "ERROR")
        for index in range(14)
    ]
    for length in (1, 2, 5):
        rows += [
            make_row(
                f"ring{length}-{index}", f"ring{length}-{(index + 1) % length}", "ERROR"
            )
            for index in range(length)
        ]
    return rows + [
        make_row("tail-0", "ring5-3"),
        make_row("tail-1", "tail-0"),
        make_row("into-ring", None, "ERROR"),
    ]


def _generate_steps(
    rng: _RandomDataGenerator, ids: list[str], workflows: list[dict]
) -> list[dict]:
    def make_row(
        workflow_id: str, function_id: int, name: str, child_id: str | None
    ) -> dict:
        start_ms = rng.millis() + rng.pick(0, 0, 1, 5)
        end_ms = start_ms + rng.pick(
            -1, 0, 1, 2, 999, 1000, 70_000, 7_200_000, 9 * SECONDS_PER_DAY * 1000
        )
        wake_ms = rng.millis()
        return step(
            workflow_id,
            function_id,
            name,
            child_id,
            rng.choice([(start_ms, end_ms)] * 10 + [(None, end_ms), (start_ms, None)]),
            output=rng.stored(
                rng.value(),
                wake_ms,
                {"~#'": wake_ms},
                {"~:squared": 9, "~:stamp-id": "~uold", "~:of": workflow_id},
            ),
            error=rng.pick(None, None, rng.error()),
            serialization=rng.choice(FORMATS),
        )

    rows = []
    for workflow_id in [
        *ids,
        "gone",
        *(f"new-{index}{suffix}" for index in range(12) for suffix in ("", "|item-2")),
    ]:
        ordinals = (
            [*range(-1, 140), *range(4000, 4200)]
            if workflow_id == HOT_WORKFLOW_ID
            else range(rng.randrange(7))
        )
        for function_id in (ordinal for ordinal in ordinals if rng.random() < 0.9):
            child_id = (
                rng.pick(rng.choice(ids[1:]), rng.choice(ids[1:20]), "gone")
                if rng.random() < 0.2
                else None
            )
            rows.append(
                make_row(workflow_id, function_id, rng.choice(STEP_NAMES), child_id)
            )
    edges = [
        (child["parent_workflow_id"], child["workflow_id"])
        for child in workflows
        if child["parent_workflow_id"] is not None
    ]
    for index, (parent_id, child_id) in enumerate([*edges, ("into-ring", "ring2-1")]):
        if parent_id not in ids or rng.random() < 0.6:
            rows.append(make_row(parent_id, 9000 - 2 * index, "start", child_id))
            rows.append(
                {
                    **make_row(parent_id, 9001 - 2 * index, "SYS.getResult", child_id),
                    "error": "child failed",
                }
            )
    return rows


def _generate_requests(rng: _RandomDataGenerator, pick_id) -> list[dict]:
    return [
        make_request(
            request_id,
            rng.pick(
                pick_id(),
                pick_id(),
                f"new-{rng.randrange(30)}",
                f"new-{rng.randrange(30)}",
                None,
                " ",
            ),
            rng.pick(rng.choice(WORKFLOW_KEYS), rng.choice(RUNNABLE_WORKFLOW_KEYS)),
            requested_at=at(rng.second()),
            route=rng.pick("start", "start", "enqueue", "enqueue", "Start"),
            opts_form=rng.pick("id", "map", "built"),
            queue_name=rng.choice(QUEUES),
            timeout_ms=rng.pick(None, 0, 1000, 30 * SECONDS_PER_DAY * 1000),
            deduplication_id=rng.pick(None, "", "d", "D"),
            priority=rng.pick(None, 3),
            delay_ms=rng.pick(None, -5, 0, SECONDS_PER_DAY * 1000),
            app_version=rng.pick(
                None, "", "1.0", ":latest", ":latest", ":Latest", " :latest"
            ),
            deadline=rng.pick(None, at(rng.second())),
            queue_partition_key=rng.pick(None, "\n", "a"),
            input=rng.stored(
                {"~:n": rng.pick(3, 3, 0, -1, 2.0, None)},
                {},
                {"~:note": "~~n", "~:state": 1, "~:stamp-id": 2},
                [1],
            ),
        )
        for request_id in range(400)
    ]


def _generate_status_feed(rng: _RandomDataGenerator, pick_id) -> list[dict]:
    def make_row(change_id: int, offset_seconds: float) -> dict:
        class_name, _, name = rng.choice(WORKFLOW_KEYS).partition("/")
        return make_status_change(
            change_id,
            rng.pick(pick_id(), pick_id(), f"new-{rng.randrange(30)}"),
            rng.choice(STATUSES),
            offset_seconds,
            workflow_name=name,
            class_name=rng.pick(class_name, class_name, None),
            queue_name=rng.choice(QUEUES),
            executor_id=rng.pick("other", None),
            recovery_attempts=rng.pick(None, 2),
            deadline_epoch_ms=rng.pick(None, rng.millis(), rng.millis()),
            created_at=at(rng.second()),
            received_at=at(offset_seconds + rng.pick(0, 600, 600.000001)),
        )

    return [make_row(change_id, rng.second()) for change_id in range(700)]


def _generate_declarations(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_option() -> dict | None:
        name = rng.pick(
            "name",
            "name",
            "max-attempts",
            "retry-interval",
            "backoff-rate",
            "retry?",
            "Name",
            None,
        )
        kind = rng.pick(
            "string",
            "string",
            "integer",
            "integer",
            "float",
            "duration",
            "keyword",
            "computed",
            None,
        )
        return {
            "opt": name,
            "kind": kind,
            "literal": rng.pick(
                "3", "3", "0", "-2", "2.5", "1e2", "NaN", " ", "9" * 30, None
            ),
        }

    scheduled_definitions = [
        make_definition(index, f"cron/s{index}", cron, registered_at=at(rng.second()))
        for index, cron in enumerate(CRONS)
    ]
    random_definitions = [
        make_definition(
            100 + index,
            rng.choice([*WORKFLOW_KEYS, *RUNNABLE_WORKFLOW_KEYS, None]),
            registered_at=at(rng.second()),
            has_fn=rng.pick(True, True, True, True, False, None),
            max_recovery_attempts=rng.pick(
                None, None, None, "3", "-1", "007", "3\n", '"3"', "1234567890"
            ),
            schedule=rng.pick(
                None,
                {"cron": None, "queue": "q"},
                *({"cron": cron, "queue": "q"} for cron in CRONS[:2]),
            ),
        )
        for index in range(90)
    ]
    step_specs = [
        {
            "call_id": call_id,
            "spec_kind": rng.pick(
                "map", "map", "map", "map", "string", "built", "computed", "nil"
            ),
            "name": rng.pick("load ", "", None),
            "options": rng.pick(
                None, [None], *[[make_option() for _ in range(rng.randrange(8))]] * 6
            ),
            "body_size": rng.randrange(3),
        }
        for call_id in range(400)
    ]
    return {
        "workflow_definitions": scheduled_definitions + random_definitions,
        "step_specs": step_specs,
    }


def _build_config_tables() -> dict[str, list[dict]]:
    limits = {
        "concurrency": 3,
        "worker_concurrency": 1,
        "rate_limit": 2,
        "rate_period_ms": 1000,
        "priority_enabled": True,
    }
    return {
        "work_queues": [
            {"queue_name": "billing", **limits},
            {
                "queue_name": "lanes",
                **limits,
                "rate_period_ms": 3_600_000,
                "partitioning_enabled": True,
            },
            {"queue_name": "open", "rate_limit": 0, "rate_period_ms": 0},
            {"queue_name": "", "concurrency": 0},
            {"queue_name": "unused"},
        ],
        "executors": [
            {
                "executor_id": "a",
                "app_version": "1.0",
                "listen_queues": ["billing", "billing", "Billing", None],
            },
            {"executor_id": "B", "app_version": "1.0", "listen_queues": []},
            {"executor_id": "c", "app_version": "1.9", "listen_queues": None},
            {"executor_id": "d", "app_version": "1.10", "listen_queues": [None]},
            {"executor_id": "A", "app_version": None, "listen_queues": ["lanes"]},
        ],
        "app_versions": [
            {
                "version_id": "1.0",
                "version_timestamp": at(7 * SECONDS_PER_DAY),
                "pinned_at": at(21 * SECONDS_PER_DAY + 1),
            },
            {"version_id": "1.9", "version_timestamp": at(14 * SECONDS_PER_DAY)},
            {
                "version_id": "1.10",
                "version_timestamp": at(14 * SECONDS_PER_DAY),
                "pinned_at": at(29 * SECONDS_PER_DAY),
            },
            {"version_id": "2.0"},
            {
                "version_id": "unused",
                "version_name": "spare",
                "version_timestamp": at(28 * SECONDS_PER_DAY),
            },
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    ids = [
        HOT_WORKFLOW_ID,
        *EDGE_CASE_IDS,
        *(f"inv-{index}" for index in range(260)),
        *(f"new-{index}|child" for index in range(15)),
    ]

    def pick_id() -> str:
        return rng.pick(HOT_WORKFLOW_ID, rng.choice(ids[:30]), rng.choice(ids))

    commands = (
        "get_status",
        "list_steps",
        "get_event",
        "get_event",
        "cancel",
        "resume",
        "cancel",
        "resume",
        "CANCEL",
    )
    calls = [
        make_call(
            seq,
            rng.choice(commands),
            rng.choice([pick_id()] * 8 + [None, "gone"]),
            ts=at(rng.second()),
            event_key=rng.choice([*EVENT_KEYS, None]),
        )
        for seq in range(600)
    ]
    root_ids = [
        HOT_WORKFLOW_ID,
        "chain-0",
        "ring5-0",
        "ring1-0",
        "gone",
        None,
        *ids[1:20],
    ]
    calls += [
        make_call(
            1000 + seq, "get_tree", root_id, max_depth=rng.pick(None, 10, -1, 0, 1, 2)
        )
        for seq, root_id in enumerate(root_ids * 2)
    ]
    progress_payloads = [
        {"~:done": rng.pick(1, 9, 1.0), "~:total": rng.pick(4, 0, -1, None)}
        for _ in range(9)
    ]
    events = [
        make_event(
            seq,
            pick_id(),
            rng.choice(EVENT_KEYS),
            rng.stored(*progress_payloads, [1]),
            rng.second(),
        )
        for seq in range(600)
    ]
    logs = [
        {
            "logged_at": at(rng.second())
            + timedelta(milliseconds=rng.pick(0, 0, 1, 2, 6)),
            "workflow_id": rng.choice([pick_id()] * 8 + [None]),
            "severity": rng.pick("info", "ERROR", None),
            "message": rng.pick(
                "Step start",
                "Step start",
                "step start",
                "",
                None,
                "app.Boom: lost row 4\n\tat app.call(line 1)",
            ),
        }
        for _ in range(700)
    ]
    priorities = [
        "1-URGENT",
        "~x",
        "^",
        "`",
        'a"\\/\n',
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        None,
    ]
    orders = [
        {
            "o_orderkey": key - 3,
            "o_custkey": rng.pick(1, None),
            "o_orderstatus": rng.pick("O", "O", "O", "o", None),
            "o_orderdate": rng.pick(datetime(1999, 1, 31, 23, 59), None),
            "o_orderpriority": priority,
        }
        for key, priority in enumerate(priorities * 4)
    ]
    workflows = _generate_workflows(rng, ids)
    tables = {
        "workflow_status": workflows,
        "operation_outputs": _generate_steps(rng, ids, workflows),
        "status_feed": rng.with_repeats(_generate_status_feed(rng, pick_id)),
        "dispatch_requests": rng.with_repeats(_generate_requests(rng, pick_id)),
        "event_log": rng.with_repeats(events),
        "api_calls": rng.with_repeats(calls),
        "log_lines": rng.with_repeats(logs),
        "orders": orders,
        "customer": [
            {"c_custkey": key, "c_name": name}
            for key, name in enumerate([*EDGE_CASE_IDS, None])
        ],
        **_generate_declarations(rng),
        **_build_config_tables(),
    }
    return tables | _generate_derived_tables(rng, tables)


def _generate_derived_tables(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Generate replay outputs with random mismatches, deployed specs for the recorded steps, and order line items."""

    def make_replay_row(row: dict) -> dict:
        if rng.random() < 0.3:
            encoded = {
                column: row[column] and b64encode(row[column].encode()).decode()
                for column in ("output", "error")
            }
            row = (
                row
                | encoded
                | {
                    "serialization": rng.pick(
                        "text_base64", "text_base64", "Text_base64"
                    )
                }
            )
        corrupt_output = {"output": rng.pick("", None, "/w==", "MQ", "MQ==\n", "M===")}
        mutations = (
            corrupt_output,
            {"function_name": "other", "error": None},
            {"child_workflow_id": row["workflow_id"]},
        )
        return row | rng.pick(
            *mutations, {"function_id": row["function_id"] + 20_000}, *[{}] * 12
        )

    def make_deployed_spec(call_id: int) -> dict:
        name_opt = {
            "opt": "name",
            "kind": rng.pick("string", "string", "keyword"),
            "literal": rng.pick("load", "save"),
        }
        attempts_opt = {
            "opt": "max-attempts",
            "kind": "integer",
            "literal": rng.pick("1", "2", "3", "-1", "+2", "9" * 30),
        }
        return {
            "call_id": call_id,
            "workflow_key": rng.choice([*WORKFLOW_KEYS, None]),
            "spec_kind": rng.pick(
                "map", "map", "map", "string", "string", "built", "computed"
            ),
            "name": rng.pick("load", "Save", " "),
            "options": rng.pick(
                [name_opt],
                [name_opt, attempts_opt],
                [{**attempts_opt, "kind": "float"}, attempts_opt, name_opt],
            ),
            "body_size": 1,
            "app_version": rng.choice(VERSIONS),
        }

    ship_dates = (datetime(1999, 1, 31, 23, 59), datetime(1998, 5, 1), None)
    line_items = [
        {
            "l_orderkey": rng.randrange(-3, 40),
            "l_suppkey": rng.pick(1, 2, 3, None),
            "l_shipdate": rng.pick(*ship_dates),
        }
        for _ in range(60)
    ]
    return {
        "replay_outputs": list(map(make_replay_row, tables["operation_outputs"])),
        "deployed_step_specs": list(map(make_deployed_spec, range(300))),
        "lineitem": rng.with_repeats(line_items),
    }
