from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm import byte_pairs, queries
from wakeline.llm.byte_ranks import SPLIT_PATTERN, TiktokenVocabulary
from wakeline.llm.corpus import BYTE_RANKS
from wakeline.llm.tokenizer_files import resolve_tokenizer_path

LONG_TEXTS = [
    generate_text(1, 300_000),
    generate_text(2, 5_000).replace(" ", ""),
    " " * 333 + "a" * 777,
    "漢字" * 400 + "=" * 200,
]


@pytest.fixture(scope="module")
def vocabulary() -> TiktokenVocabulary:
    return TiktokenVocabulary(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def encode_text(vocabulary: TiktokenVocabulary, text: str) -> list[int]:
    words = [word for _, chunk in vocabulary.words(pa.array([text])) for word in chunk]
    return [token for word in words for token in vocabulary.merge(word.encode())]


@given(st.text(max_size=60) | st.text("aab  e's\r\n=1é", max_size=200))
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, library, text):
    assert encode_text(vocabulary, text) == library.encode_ordinary(text)


def test_splitting_matches_tiktoken_across_unicode_versions(vocabulary, library):
    text = "".join(
        f"a{chr(codepoint)}'s"
        for codepoint in range(0, 0x34000, 5)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert encode_text(vocabulary, text) == library.encode_ordinary(text)


@pytest.mark.parametrize("block_bytes", [1, 300, byte_pairs.BLOCK_BYTES])
def test_round_trip_preserves_edge_case_long_and_duplicate_rows(
    no_broadcast, vocabulary, library, block_bytes
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]),
        (3, "x"),
        (3, "y"),
        (None, "no id"),
    ]
    conflicting_cols = dict.fromkeys(
        ["token_ids", "id", "block", "word", "row", "decoded"], F.lit("mine")
    )
    df = documents(no_broadcast, rows).withColumns(conflicting_cols)
    encoded_df = byte_pairs.encode(df, vocabulary, block_bytes=block_bytes)
    expected = [(doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows]
    assert sorted(map(tuple, encoded_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    decoded_rows = byte_pairs.decode(
        encoded_df.withColumn("row", F.lit(1)), vocabulary, ["doc_id", "row"]
    ).collect()
    actual = [(row.doc_id, bytes(row.decoded).decode()) for row in decoded_rows]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )


def test_single_pass_round_trip_handles_edge_case_rows(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    actual = byte_pairs.round_trip(
        documents(spark, rows).withColumn("n_tokens", F.lit("mine")), vocabulary
    ).collect()
    expected = [
        (doc_id, len(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(
        ((*row[:2], bytes(row.decoded)) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert {row.ids_sha256 for row in actual if not row.n_tokens} == {
        hashlib.sha256().hexdigest()
    }


def test_merges_each_distinct_word_once_across_blocks(spark):
    merge_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(TiktokenVocabulary):
        def merge(self, word: bytes) -> list[int]:
            merge_count.add(1)
            return super().merge(word)

    df = spark.range(0, 600, 1, 4).select(
        F.col("id").alias("doc_id"), F.lit("one two two three").alias("text")
    )
    assert (
        byte_pairs.encode(
            df, CountingVocabulary(resolve_tokenizer_path(BYTE_RANKS)), block_bytes=100
        )
        .toArrow()
        .num_rows
        == 600
    )
    assert merge_count.value == 3


def test_decode_handles_null_ids_truncated_utf8_and_empty_input(spark, vocabulary):
    first_byte_id = vocabulary.ranks["é".encode()[:1]]
    tokens_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, first_byte_id])],
        "doc_id int, token_ids array<long>",
    )
    assert [
        bytes(row.decoded) for row in byte_pairs.decode(tokens_df, vocabulary).collect()
    ] == [b"", b"", b"\xc3"]
    assert (
        byte_pairs.decode(
            byte_pairs.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    with pytest.raises(Exception, match="unknown id 50256"):
        byte_pairs.decode(
            spark.sql("SELECT 1 doc_id, array(5, 50256) token_ids"), vocabulary
        ).collect()


def test_query_digests_match_tiktoken(spark, sample, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        hash_inputs = ",".join(map(str, ids)).encode(), library.decode_bytes(ids)
        return len(ids), *(hashlib.sha256(data).hexdigest() for data in hash_inputs)

    source_rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = sorted(
        (row["doc_id"], *compute_digests(row["text"] or "")) for row in source_rows
    )
    assert (
        sorted(map(tuple, queries.byte_pair_digests(spark, sample).collect()))
        == expected
    )
