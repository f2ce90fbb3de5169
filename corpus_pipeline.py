"""Preprocess raw documents into token ids: filter by toxicity and quality, deduplicate, mix sources, and tokenize.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a Spark session, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the classifiers. All stages treat null text as empty, process texts without
truncation, pass through extra columns regardless of name, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import PIECE_MODEL, Corpus, cycling_weights
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.mixing import mix_sources
from wakeline.llm.sentence_pieces import Vocabulary, round_trip
from wakeline.llm.tasks import unique_column_name
from wakeline.llm.tokenizer_files import resolve_tokenizer_path
from wakeline.plans.scratch import materialize_result
from wakeline.session import build_session


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that score columns cannot overwrite input columns of the same name."""
    return docs.select(F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that the classifier chain flags as toxic. Each row is scored on its text only."""
    scored_df = (
        Corpus(spark, sf_dir)
        .toxicity_chain()
        .score(_wrap_rows_in_struct(docs), text_col="row.text")
    )
    return scored_df.filter("NOT toxic").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Each row is scored on its text only."""
    scored_df = (
        Corpus(spark, sf_dir)
        .quality_classifier()
        .score(_wrap_rows_in_struct(docs), text_col="row.text")
    )
    return scored_df.filter("predicted = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts and null ids are not clustered."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources using the cyclic weights 1, 2, 3, 1, ..., with the null source ordered last.

    A row is emitted once per epoch that samples it, up to three times, and blank texts are dropped. If only
    some of a row's blocks are sampled, ``text`` and ``n_chars`` reflect just the sampled words.
    """
    passages_df = mix_sources(docs, cycling_weights).passages()
    return passages_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing ``text`` with ``packed_ids`` and ``n_tokens`` (BOS and EOS included).

    ``lossless`` indicates whether decoding the ids reproduces the original text. If the input already has a
    column with one of these three names, it is preserved and the new column is prefixed with an underscore.
    """
    encoded_df = round_trip(
        _wrap_rows_in_struct(docs),
        Vocabulary(resolve_tokenizer_path(PIECE_MODEL)),
        "row.text",
    )
    encoded_df = encoded_df.withColumn(
        "lossless", F.col("decoded") == F.coalesce("row.text", F.lit(""))
    )
    new_cols = (
        F.col(name).alias(unique_column_name(docs, name))
        for name in ("n_tokens", "packed_ids", "lossless")
    )
    return encoded_df.select("row.*", *new_cols).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage and released once the next stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return Corpus(spark, sf_dir).spread_documents
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
