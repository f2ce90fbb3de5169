"""Corpus table access, plus the models and settings used by the built-in queries and the pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.quality import QualityClassifier, fit_quality_classifier
from wakeline.llm.random_indexing import learn_word_vectors
from wakeline.llm.tasks import repartition_if_underparallelised
from wakeline.llm.toxicity import (
    SEED_WORDS,
    ToxicityClassifierChain,
    fit_chain,
    with_seeded_categories,
)
from wakeline.llm.training import MAX_EXAMPLES_PER_CLASS, sample_labelled_examples

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate matching the third of documents whose quality labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


class Corpus:
    """Reads the ``documents``, ``labels``, ``embeddings`` and ``conversations`` Parquet tables from one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def spread_documents(self) -> DataFrame:
        """The documents, repartitioned if needed so compute-heavy work runs in parallel even on a single file."""
        return repartition_if_underparallelised(self.documents, "doc_id")

    @property
    def labels(self) -> DataFrame:
        """The ``quality`` and ``toxic`` labels (0 or 1) for a subset of documents, keyed by ``doc_id``."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table, with columns ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """The conversations table, with columns ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def toxicity_chain(
        self, max_per_class: int = MAX_EXAMPLES_PER_CLASS
    ) -> ToxicityClassifierChain:
        """Fit a classifier chain on the seed-word toxicity categories, followed by the ``toxic`` label."""
        examples = sample_labelled_examples(
            self.documents, self.labels, ["toxic"], max_per_class
        )
        return fit_chain(with_seeded_categories(examples), [*SEED_WORDS, "toxic"])

    def quality_classifier(
        self, max_per_class: int = MAX_EXAMPLES_PER_CLASS
    ) -> QualityClassifier:
        """Learn word vectors from all documents, then fit a neural classifier on the labels that are not held out."""
        examples = sample_labelled_examples(
            self.documents,
            self.labels.filter(~is_held_out()),
            ["quality"],
            max_per_class,
        )
        return fit_quality_classifier(
            examples, learn_word_vectors(self.spread_documents)
        )
