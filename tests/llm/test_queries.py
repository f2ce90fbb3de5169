"""Tests for the built-in queries on the sample corpus."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.test_licenses import tokenize_words
from wakeline.llm import expected, queries
from wakeline.llm.__main__ import main
from wakeline.llm.corpus import BYTE_TOKENIZER, PIECE_MODEL, Corpus, is_held_out
from wakeline.llm.tokenizer_files import resolve_tokenizer_path


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(sample) -> list[dict]:
    return pq.read_table(f"{sample}/labels.parquet").to_pylist()


def collect_by_id(result_df, texts) -> dict:
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.similar_documents, "documents", expected.SIMILAR_DOCUMENTS_SQL),
        (queries.nearest_embeddings, "embeddings", expected.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["similar_documents", "nearest_embeddings"],
)
def test_queries_match_reference_sql(spark, sample, query, table, statement):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        assert_same_rows(
            query(spark, sample), connection.sql(statement).to_arrow_table()
        )


def test_piece_digests(spark, sample, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    for doc_id, row in collect_by_id(
        queries.piece_digests(spark, sample), texts
    ).items():
        ids = tokenizer.encode(texts[doc_id], add_bos=True, add_eos=True)
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids).encode(),
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )


def test_document_shards(spark, sample, texts):
    rows = collect_by_id(queries.document_shards(spark, sample), texts)
    sizes = Counter()
    for doc_id, row in rows.items():
        data = texts[doc_id].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 16,
            zlib.crc32(data),
            "bytes",
            None,
        )
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sizes.total() / 40) <= max(row.size for row in rows.values())
        for size in sizes.values()
    )


def test_cli_runs_query(spark, sample, target):
    main(["document_shards", "--source", sample, "--shards", "2", "--output", target])
    assert set(pq.read_table(target)["shard"].to_pylist()) == {0, 1}


def test_source_mix(spark, sample, texts):
    rows = collect_by_id(queries.source_mix(spark, sample), texts)
    sampled_words = Counter()
    for doc_id, row in rows.items():
        assert (
            row.size == len(texts[doc_id].encode().split())
            and row.taken <= 3 * row.size
        )
        sampled_words[row.source, row.target] += row.taken
    assert all(
        0 <= target - n_words < 1 for (_, target), n_words in sampled_words.items()
    )
    targets = [target for _, target in sorted(sampled_words)]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows.values()))
    assert [target / targets[0] for target in targets[:5]] == pytest.approx(
        [1, 2, 3, 1, 2]
    )


def test_token_counts(spark, sample, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    for doc_id, row in collect_by_id(
        queries.token_counts(spark, sample), texts
    ).items():
        n_tokens = len(tokenizer.encode(texts[doc_id], add_special_tokens=False))
        assert row[1:] == (len(texts[doc_id].encode()), n_tokens, n_tokens > 1024)


def test_similar_embeddings(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet")
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = dict(
        zip(table["vec_id"].to_pylist(), (vectors @ vectors.T >= 0.95).sum(axis=1) - 1)
    )
    assert {
        row.vec_id: row.n_links
        for row in queries.similar_embeddings(spark, sample).collect()
    } == link_counts


def test_license_findings(spark, sample, texts):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    rows = collect_by_id(queries.license_findings(spark, sample), texts)
    for doc_id, row in rows.items():
        words = tokenize_words(texts[doc_id])
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        base_labels = sorted(set(matches.values()))
        first_offset = min(matches, default=None)
        last_offset = max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            first_offset,
            last_offset,
            ",".join(base_labels),
        )
        assert set(base_labels) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert {"", "gpl", "mit"} <= {row.labels for row in rows.values()}


def test_toxicity_scores_predict_held_out_labels(
    spark, sample, texts, labels, tmp_path
):
    corpus = Corpus(spark, sample)
    corpus.documents.write.parquet(str(tmp_path / "documents.parquet"))
    corpus.labels.filter("doc_id % 4 != 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)), texts)
    confusion = Counter(
        (label["toxic"], rows[label["doc_id"]].toxic)
        for label in labels
        if label["doc_id"] % 4 == 0
    )
    assert (
        confusion[1, True] >= 2 * confusion[1, False]
        and confusion[0, True] <= 0.03 * confusion[0, False]
    )


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, sample, texts, labels, tmp_path
):
    rows = collect_by_id(queries.quality_scores(spark, sample), texts)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    held_out = [
        (rows[label["doc_id"]], label["quality"])
        for label in labels
        if rows[label["doc_id"]].held_out
    ]
    assert np.mean([row.predicted == quality for row, quality in held_out]) >= 0.97

    corpus = Corpus(spark, sample)
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corpus.documents.select("doc_id", "text").repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus.labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rescored = collect_by_id(queries.quality_scores(spark, str(tmp_path)), texts)
    assert [rescored[doc_id].score for doc_id in rows] == pytest.approx(
        [row.score for row in rows.values()]
    )
