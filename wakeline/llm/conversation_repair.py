"""Defect detection and minimum-cost structural repair for conversations.

Turns are globally sorted and split into fixed-size chunks, so a conversation of any length can be
repaired in parallel. The repair uses only single-letter codes for each turn's role and defect; the texts
are joined to the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import is_true
from wakeline.functions.times import floor_div
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.parallel_viterbi import (
    CHUNK_KEYS,
    compute_optimal_edits,
    with_neighbour,
)
from wakeline.llm.tasks import Columns, map_batches, create_lookup_table, text_or_empty
from wakeline.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    REROLE,
    SOUND,
    TRUNCATED,
    EditCosts,
)
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.running import with_running_aggregates
from wakeline.plans.scratch import materialize, materialize_result

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_DEFECT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}


@dataclass(frozen=True)
class RepairResult:
    """The result of :func:`repair_conversations`. All methods read from materialized tables."""

    rows: DataFrame
    chunks: DataFrame
    id_col: str

    def _named(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(F.col("conversation.id").alias(self.id_col), *columns)

    def turns(self) -> DataFrame:
        """Return the repaired turns: the id, 0-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``."""
        non_deletes = F.filter("edits", lambda edit: edit["edit"] != DELETE)
        chunks = self.chunks.select(
            *CHUNK_KEYS, "first_place", non_deletes.alias("stays")
        )
        with_offsets = with_running_aggregates(
            chunks,
            ["conversation"],
            "chunk",
            {"earlier": (F.sum, F.size("stays"))},
            inclusive=False,
        )
        edits = with_offsets.select(
            "*", F.posexplode("stays").alias("index", "one")
        ).select(
            (F.col("first_place") + F.col("one.offset")).alias("place"),
            (F.coalesce("earlier", F.lit(0)) + F.col("index")).alias("new_turn"),
            "one.edit",
            "one.new_role",
        )
        is_source_turn = F.col("edit") != INSERT
        return self._named(
            edits.join(self.rows, "place"),
            F.col("new_turn").alias("turn"),
            F.coalesce("new_role", "role").alias("role"),
            F.when(is_source_turn, F.col("text")).otherwise("").alias("text"),
            "edit",
            F.when(is_source_turn, F.col("turn")).alias("source_turn"),
        )

    def deleted(self) -> DataFrame:
        """Return the rows omitted from :meth:`turns`: the id, original ``turn``, ``role``, ``text`` and ``reason``.

        The reason is the row's defect, or ``out_of_turn`` for a valid row that was cheaper to delete than to keep.
        """
        deletes = F.filter("edits", lambda edit: edit["edit"] == DELETE)
        defect = F.substr("faults", F.col("offset") + 1, F.lit(1))
        reason = F.coalesce(
            *(F.when(defect == code, name) for name, code in _DEFECT_CODES.items()),
            F.lit("out_of_turn"),
        )
        edits = self.chunks.select("first_place", "faults", F.inline(deletes))
        edits = edits.select(
            (F.col("first_place") + F.col("offset")).alias("place"),
            reason.alias("reason"),
        )
        return self._named(
            edits.join(self.rows, "place"), "turn", "role", "text", "reason"
        )

    def findings(self) -> DataFrame:
        """Return per-conversation counts of turn number ``gaps``, ``blank``, ``duplicate`` and ``truncated`` rows
        and ``illegal`` role transitions, plus the repair ``cost``.
        """
        non_first_chunks = self.chunks.filter("NOT is_first")
        chunks = with_neighbour(
            self.chunks, non_first_chunks, 1, following=F.left("initials", F.lit(1))
        )
        initials = F.concat_ws("", "initials", "following")
        invalid_count = (
            F.length(initials)
            - 1
            - F.regexp_count(
                initials, F.lit(f"(?={'|'.join(_VALID_ROLE_TRANSITIONS)}).")
            )
        )
        totals = chunks.groupBy("conversation").agg(
            *(
                F.sum(F.regexp_count("faults", F.lit(code))).alias(name)
                for name, code in _DEFECT_CODES.items()
            ),
            F.sum(invalid_count).alias("illegal"),
            F.sum("cost").alias("cost"),
        )
        missing_count = (
            F.max("turn").cast("decimal(20, 0)")
            - F.min("turn")
            + 1
            - F.countDistinct("turn")
        )
        gaps = self.rows.groupBy("conversation").agg(
            F.coalesce(missing_count, F.lit(0)).try_cast("long").alias("gaps")
        )
        return self._named(
            gaps.join(totals, "conversation"), "gaps", *_DEFECT_CODES, "illegal", "cost"
        )

    def audits(self) -> DataFrame:
        """Return each conversation's ``audit``: a single string of its edit initials in order, one byte per edit."""
        chunk_audits = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
        audits_df = self.chunks.groupBy("conversation").agg(
            F.array_join(chunk_audits["audit"], "").alias("audit")
        )
        return self._named(audits_df, "audit")

    def digests(self) -> DataFrame:
        """Return each conversation's ``repaired_sha256``, a hash of the ``role:text`` lines of its :meth:`turns`.

        SHA-256 is sequential, so each conversation is streamed through a single task, one batch at a time.
        Each chunk's edits are sorted just before its rows and applied in that task, which avoids joining the texts.
        """
        conversation_id = F.col("conversation.id").alias("id")
        new_roles = F.filter("edits", lambda edit: edit["edit"].isin(INSERT, REROLE))[
            "new_role"
        ].alias("new_roles")
        edit_scripts = self.chunks.select(
            conversation_id,
            F.col("first_place").alias("place"),
            "is_first",
            "audit",
            new_roles,
        )
        rows = self.rows.select(conversation_id, "place", "role", "text")
        combined = edit_scripts.unionByName(rows, allowMissingColumns=True).repartition(
            "id"
        )
        ordered = combined.sortWithinPartitions("place", F.isnull("audit")).drop(
            "place"
        )
        schema = (
            f"id {rows.schema['id'].dataType.simpleString()}, repaired_sha256 string"
        )
        return map_batches(
            ordered, schema, _hash_edited_conversations
        ).withColumnRenamed("id", self.id_col)

    def report(self, ids: DataFrame | None = None) -> DataFrame:
        """Join the findings, audit and digest for every conversation, or for each one in ``ids`` even if it has no rows."""
        id_col = self.id_col
        parts = [self.findings(), self.audits(), self.digests()]
        report = parts.pop(0) if ids is None else ids.select(id_col).distinct()
        for part in parts:
            part = part.withColumnRenamed(id_col, "_id")
            report = report.join(
                part, F.col(id_col).eqNullSafe(F.col("_id")), "left"
            ).drop("_id")
        default_counts = dict.fromkeys(["gaps", *_DEFECT_CODES, "illegal", "cost"], 0)
        return report.fillna(
            {
                **default_counts,
                "audit": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    chunk_rows: int = 256,
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    Each row gets the first defect that applies: *blank*, a *duplicate* of an earlier row's role and text, or
    *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are deleted. Other rows may be
    kept, reassigned the expected role or deleted, and empty turns may be inserted. Roles are compared by initial.
    Ties between minimum-cost repairs are broken lexicographically by edit initials (Delete, Insert, Keep, Rerole).

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, a repeated
    row is a duplicate, and rows with a null id form one conversation. Texts may have any length. Other columns
    are ignored, and empty input yields no conversations. ``chunk_rows`` does not affect the result.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    rows = _add_global_position(
        turns.select(
            F.struct(F.col(id_col).alias("id")).alias("conversation"),
            F.col(turn_col).cast("long").alias("turn"),
            text_or_empty(role_col).alias("role"),
            text_or_empty(text_col).alias("text"),
        )
    )
    chunks = materialize_result(
        rows.sparkSession,
        lambda: compute_optimal_edits(
            materialize(_build_chunks(rows, chunk_rows)), costs
        ),
    )
    return RepairResult(rows, chunks, id_col)


def _add_global_position(turns: DataFrame) -> DataFrame:
    """Add a contiguous global row index, ``place``, along with each row's role initial, defect code and digest."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    # Range boundaries are sampled on the driver, so use only a prefix of the text in the partition key.
    partitioned = turns.repartitionByRange(
        "conversation.id", "turn", "role", F.left("text", F.lit(32))
    )
    derived_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
        "fault": F.when(last_char == "", BLANK)
        .when(last_char.isin(*_SENTENCE_TERMINATORS), SOUND)
        .otherwise(TRUNCATED),
        "digest": F.unhex(
            F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
        ),
    }
    rows = materialize(
        partitioned.sortWithinPartitions(
            "conversation.id", "turn", "role", "text"
        ).withColumns(derived_cols)
    )
    partition_stats = (
        rows.groupBy("range")
        .agg(F.count("*"), F.min("serial"))
        .toArrow()
        .sort_by("range")
    )
    partition_ids, counts, min_serials = (
        column.to_numpy() for column in partition_stats.columns
    )
    offsets = create_lookup_table(
        turns.sparkSession,
        "range int, shift long",
        [partition_ids, lengths_to_offsets(counts)[:-1] - min_serials],
    )
    return rows.join(offsets, "range").withColumn(
        "place", F.col("serial") + F.col("shift")
    )


def _build_chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Split conversations every ``chunk_rows`` global positions, encoding each chunk's roles and defects as strings."""
    first_occurrences = rows.groupBy("conversation", "digest").agg(
        F.min("place").alias("place")
    )
    flagged = rows.join(
        first_occurrences.select("place", F.lit(True).alias("is_original")),
        "place",
        "left",
    )
    defect = F.when(
        is_true(F.col("is_original")) | (F.col("fault") == BLANK), F.col("fault")
    ).otherwise(DUPLICATE)
    chunks = materialize(
        flagged.groupBy("conversation", floor_div("place", chunk_rows).alias("chunk"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "initial", defect.alias("fault")))
            ).alias("rows")
        )
        .select(
            *CHUNK_KEYS,
            F.col("rows")[0]["place"].alias("first_place"),
            F.array_join("rows.initial", "").alias("initials"),
            F.array_join("rows.fault", "").alias("faults"),
        )
    )
    bounds = chunks.groupBy("conversation").agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last")
    )
    boundary_flags = {
        f"is_{bound}": F.coalesce(bound, "chunk") == F.col("chunk")
        for bound in ("first", "last")
    }
    return (
        salted_lookup_join(
            chunks, bounds.filter("first < last"), "conversation", "chunk"
        )
        .withColumns(boundary_flags)
        .drop("first", "last")
    )


class _TranscriptHasher:
    """Incrementally hashes one conversation's ``role:text`` lines."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.hash = hashlib.sha256()
        self._separator = ""

    def add(self, role: str, text: str) -> None:
        self.hash.update(f"{self._separator}{role}:{text}".encode())
        self._separator = "\n"


def _hash_edited_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def to_columns(finished: list[_TranscriptHasher]) -> Columns:
        return [hasher.conversation for hasher in finished], [
            hasher.hash.hexdigest() for hasher in finished
        ]

    hashers, edits, roles = [], deque(), deque()
    for batch in batches:
        for conversation, is_first, audit, new_roles, role, text in zip(
            *batch.to_pydict().values()
        ):
            if is_first:
                hashers.append(_TranscriptHasher(conversation))
            if audit is not None:
                edits.extend(audit)
                roles.extend(new_roles)
            elif (edit := edits.popleft()) != DELETE:
                hashers[-1].add(roles.popleft() if edit == REROLE else role, text)
            while edits and edits[0] == INSERT:
                edits.popleft()
                hashers[-1].add(roles.popleft(), "")
        yield to_columns(hashers[:-1])
        hashers = hashers[-1:]
    yield to_columns(hashers)
