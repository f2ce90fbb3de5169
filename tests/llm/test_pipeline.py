"""Tests for the corpus pipeline. The toxic and garbled texts are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS
from wakeline.llm.corpus import PIECE_MODEL, Corpus
from wakeline.llm.tokenizer_files import resolve_tokenizer_path

ENCODED_COLUMNS = ["n_tokens", "packed_ids", "lossless"]
CONFLICTING_COLUMNS = [
    "row",
    "toxic",
    "score",
    "predicted",
    "id",
    "kept",
    "key",
    "size",
    "decoded",
    *ENCODED_COLUMNS,
]


def test_each_stage_consumes_previous_stage_output(spark, sample, monkeypatch):
    inputs = []
    schemas = []
    checkpoint_counts = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def count_checkpoints() -> int:
        return len(list(checkpoint_dir.glob("*/rows")))

    def spy_on(stage):
        def run(session, docs_df, corpus_dir):
            inputs.append(docs_df.collect())
            schemas.append(docs_df.dtypes)
            checkpoint_counts.append(count_checkpoints())
            return stage(session, docs_df, corpus_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, sample).collect()
    assert (
        schemas == schemas[:1] * 5
        and [*checkpoint_counts[1:], count_checkpoints()]
        == [checkpoint_counts[0] + 1] * 5
    )
    raw, non_toxic, high_quality, deduplicated, mixed = inputs
    assert set(deduplicated) < set(high_quality) < set(non_toxic) < set(raw)

    labels = Corpus(spark, sample).labels.collect()
    retained_ids = {row.doc_id for row in high_quality}
    label_matches = [
        (label.doc_id in retained_ids) == (label.quality == 1 and label.toxic == 0)
        for label in labels
    ]
    assert sum(label_matches) >= 0.98 * len(labels)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in high_quality})
    )
    assert {row.doc_id for row in mixed} < {row.doc_id for row in deduplicated}
    assert 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3
    assert all(row.n_chars == len(row.text) for row in mixed)
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.packed_ids, "<u4").tolist()))
        for row in encoded
    ]
    assert Counter(decoded) == Counter(row[:2] for row in mixed) and all(
        row.lossless for row in encoded
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, sample, name, stage
):
    corpus = Corpus(spark, sample)
    clean_df = corpus.documents.join(corpus.labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en'"
    )
    short_text, long_text = (
        row.text for row in clean_df.filter("n_chars > 2000").orderBy("doc_id").take(2)
    )
    rows = [(100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (n, text, "en", None, len(text))
        for n, text in [
            (1, short_text),
            (1, short_text),
            (2, short_text),
            (None, long_text * 200),
        ]
    ]
    rows += [
        (3, f"{short_text} you stupid worthless idiot", "en", None, 0),
        (4, "THE!! OF!! AND!! " * 60, "en", None, 0),
    ]
    docs_df = spark.createDataFrame(rows, corpus.documents.schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )

    output_df = stage(spark, docs_df, sample)
    assert set(output_df.columns) - set(docs_df.columns) == {
        f"_{column}" for column in ENCODED_COLUMNS if name == "sentencepiece"
    }
    actual = output_df.select("doc_id", *CONFLICTING_COLUMNS).collect()
    assert {row[1:] for row in actual} == {("mine",) * len(CONFLICTING_COLUMNS)}
    dropped_ids = {"toxicity": [3], "quality": [4], "near_duplicates": [1, 2, 3]}.get(
        name, []
    )
    expected = Counter([1, 1, 2, 3, 4, None]) - Counter(dropped_ids)
    assert Counter(row.doc_id for row in actual if (row.doc_id or 0) < 100) == expected
    assert stage(spark, docs_df.limit(0), sample).collect() == []
