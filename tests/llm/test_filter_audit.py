from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm import expected, queries
from wakeline.llm.filter_audit import (
    audit_filters,
    find_cheapest_orders,
    aggregate_outcomes,
)
from wakeline.llm.text_filters import build_failure_conditions, compute_text_metrics


def brute_force_audit(rows: list[tuple], letters: str) -> list[tuple]:
    """Apply the filters sequentially, in every order, to rows of (group, failed filter letters, flag)."""
    results, shapley = [], Counter()
    for group in {row[0] or "" for row in rows}:
        group_rows = [row for row in rows if (row[0] or "") == group]
        for order in map("".join, permutations(letters)):
            remaining, already_removed = group_rows, []
            for step, letter in enumerate(order, 1):
                removed = [row for row in remaining if letter in row[1]]
                remaining = [row for row in remaining if letter not in row[1]]
                redundant = sum(letter in row[1] for row in already_removed)
                unique = sum(row[1] == letter for row in group_rows)
                flagged_removed = sum(bool(row[2]) for row in removed)
                results.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        flagged_removed,
                    )
                )
                already_removed += removed
                shapley[group, letter] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in results)


@pytest.mark.parametrize("letters", ["ABCDE", "ZX", "Q"])
def test_every_step_of_every_order_matches_brute_force(spark, letters):
    rng = random.Random(1)
    failures = (
        "".join(letter for letter in letters if rng.random() < 0.4) for _ in range(300)
    )
    rows = [
        (rng.choice(["en", "", None]), failed, rng.choice([True, False, None]))
        for failed in failures
    ]
    rows += [("clean", "", True)] * 2
    df = spark.createDataFrame(rows, "mask string, part string, counts boolean")
    failure_conditions = {
        letter: F.when(F.col("part").contains(letter), True) for letter in letters
    }
    audit_df = audit_filters(df, failure_conditions, "mask", {"lost": "counts"})
    assert sorted(map(tuple, audit_df.collect())) == brute_force_audit(rows, letters)
    assert audit_filters(df.limit(0), failure_conditions, "mask").collect() == []


def test_cheapest_order_balances_filter_selectivity_and_cost(spark):
    df = spark.range(110).withColumn("lang", F.when(F.col("id") < 100, "en"))
    audit_df = audit_filters(df, {"A": F.col("id") < 10, "B": F.col("id") < 90}, "lang")
    actual = find_cheapest_orders(audit_df, {"A": 1, "B": 2}).collect()
    assert sorted(map(tuple, actual)) == [
        ("", "AB", 30, 30),
        ("en", "BA", 100 * 2 + 10, 100 + 90 * 2),
    ]


def test_large_counts_do_not_overflow_into_adjacent_counters():
    max_count = (2**63 - 1) // 120
    outcomes = aggregate_outcomes([0b00001], [max_count], 5)
    assert set(outcomes["shapley"]) == {0, 120 * max_count} and set(
        outcomes["kept"]
    ) == {0, max_count}
    assert not outcomes["redundant"].any()
    with pytest.raises(OverflowError):
        aggregate_outcomes([0b00001], [max_count + 1], 5)


def test_computes_metrics_for_edge_case_long_and_duplicate_texts(no_broadcast):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000) + " END|"]),
        (3, "x"),
        (50, "x"),
        (None, "x"),
    ]
    df = documents(no_broadcast, rows).withColumns(
        dict.fromkeys(["words", "row", "digest"], F.lit("mine"))
    )

    def expected_metrics(doc_id: int | None, text: str) -> tuple:
        words = text.encode().split()
        n_uppercase = sum("A" <= char <= "Z" for char in text)
        return (
            doc_id,
            "mine",
            len(words),
            len(set(words)),
            n_uppercase,
            len(text),
            "|" in text,
            doc_id in (1, 50),
        )

    actual = compute_text_metrics(df, ["words", "row"]).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_metrics(doc_id, text or "") for doc_id, text in rows
    )


def test_each_filter_rejects_text_just_past_its_threshold(spark):
    def make_text(n_words: int, n_distinct: int) -> str:
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    texts = [
        make_text(100, 80),
        make_text(99, 99),
        make_text(100, 79),
        "Aaaaaaaaa😀",
        "Aaaaaaaa😀",
        "50%",
        make_text(100, 80),
    ]
    failed_filters = F.concat_ws(
        "",
        *(
            F.when(condition, letter)
            for letter, condition in build_failure_conditions().items()
        ),
    )
    actual = (
        compute_text_metrics(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(failed_filters)
        .collect()
    )
    assert [row[0] for row in actual] == ["", "A", "B", "A", "AC", "AD", "E"]


def test_filter_interactions_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected_table = connection.sql(
            expected.FILTER_INTERACTIONS_SQL
        ).to_arrow_table()
    assert_same_rows(queries.filter_interactions(spark, sample), expected_table)
