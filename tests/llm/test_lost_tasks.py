"""Test that operators recover when tasks fail after doing their work, as happens on executor loss."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from wakeline.llm import queries, tasks


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.nearest_embeddings,
        queries.token_counts,
        queries.similar_embeddings,
        queries.license_findings,
        queries.repaired_conversations,
        queries.filter_interactions,
        queries.byte_pair_digests,
    ],
)
def test_task_retries_return_same_rows_and_leave_no_persisted_rdds(
    spark, data_dir, tmp_path, monkeypatch, query
):
    corpus_dir = str(data_dir / "sf0.001")
    make_batch = tasks._batch
    expected = Counter(query(spark, corpus_dir).collect())

    def fail_once_per_stage(columns, schema):
        context = TaskContext.get()
        if (
            context
            and not context.attemptNumber()
            and not (marker := tmp_path / f"stage-{context.stageId()}").exists()
        ):
            marker.touch()
            raise ConnectionError("this task is lost on purpose")
        return make_batch(columns, schema)

    monkeypatch.setattr(tasks, "_batch", fail_once_per_stage)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    result_df = query(spark, corpus_dir)
    assert Counter(result_df.collect()) == expected and any(tmp_path.iterdir())
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
