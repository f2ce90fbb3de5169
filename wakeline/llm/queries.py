"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import byte_pairs, sentence_pieces
from wakeline.llm.bit_sliced_search import top_k
from wakeline.llm.byte_ranks import TiktokenVocabulary
from wakeline.llm.conversation_repair import repair_conversations
from wakeline.llm.corpus import (
    BYTE_RANKS,
    BYTE_TOKENIZER,
    PIECE_MODEL,
    Corpus,
    cycling_weights,
    is_held_out,
)
from wakeline.llm.embedding_dedup import find_near_duplicate_vectors
from wakeline.llm.filter_audit import audit_filters
from wakeline.llm.jaccard_join import jaccard_join
from wakeline.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.mixing import mix_sources
from wakeline.llm.pre_tokens import TokenCounter
from wakeline.llm.sharding import shard_by_bytes
from wakeline.llm.text_filters import build_failure_conditions, compute_text_metrics
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.tokenizer_files import resolve_tokenizer_path
from wakeline.llm.training import MAX_EXAMPLES_PER_CLASS


def similar_documents(
    spark: SparkSession, source: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, based on shingle Jaccard similarity."""
    return jaccard_join(
        Corpus(spark, source).spread_documents, LSHForest(threshold, shingle_words)
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other rows by integer inner product for each id divisible by ``query_every``."""
    embeddings = Corpus(spark, source).embeddings
    return top_k(embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k)


def piece_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and return digests of the token ids and decoded text."""
    vocabulary = sentence_pieces.Vocabulary(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return sentence_pieces.round_trip(
        Corpus(spark, source).spread_documents, vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Return each document's position in shuffled shards of similar byte size, with a checksum of its text after sharding."""
    return shard_by_bytes(Corpus(spark, source).documents, shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words taken from each document when mixing sources with weights 1, 2, 3, 1, ..."""
    return mix_sources(Corpus(spark, source).documents, cycling_weights).usage()


def token_counts(
    spark: SparkSession,
    source: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag token counts above the context window ``limit``."""
    counter = TokenCounter(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(
        Corpus(spark, source).spread_documents.select("doc_id", "text"), counter
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document's license matches: base phrase positions, all labels and the highest containment score."""
    scanned_df = scan_licenses(
        Corpus(spark, source).spread_documents, (*BASE_PHRASES, *NOTICE_TEMPLATES)
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(
    spark: SparkSession, source: str, per_class: int = MAX_EXAMPLES_PER_CLASS
) -> DataFrame:
    """Return each document's toxicity probability, overall and by category."""
    corpus = Corpus(spark, source)
    chain = corpus.toxicity_chain(per_class)
    category_cols = (
        F.col("categories")[category].alias(category)
        for category in chain.categories[:-1]
    )
    return chain.score(corpus.spread_documents).select(
        "doc_id", "toxicity", "toxic", *category_cols
    )


def similar_embeddings(
    spark: SparkSession, source: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's connected component of near-duplicates and match count, based on cosine similarity."""
    return find_near_duplicate_vectors(Corpus(spark, source).embeddings, threshold)


def quality_scores(
    spark: SparkSession, source: str, per_class: int = MAX_EXAMPLES_PER_CLASS
) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels is held out from training."""
    corpus = Corpus(spark, source)
    scored_df = corpus.quality_classifier(per_class).score(corpus.spread_documents)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation's turns after a minimum-cost structural repair."""
    return repair_conversations(Corpus(spark, source).conversations).turns()


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Report, per language, what five text filters remove at each step of every ordering, including losses by label."""
    corpus = Corpus(spark, source)
    label_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    labels_df = corpus.labels.groupBy("doc_id").agg(
        *(
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        )
    )
    metrics_df = compute_text_metrics(corpus.spread_documents, ["lang"]).join(
        labels_df, "doc_id", "left"
    )
    return audit_filters(
        metrics_df,
        build_failure_conditions(),
        "lang",
        {name: name for name in label_conditions},
    )


def byte_pair_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    vocabulary = TiktokenVocabulary(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    round_trip_df = byte_pairs.round_trip(
        Corpus(spark, source).spread_documents, vocabulary
    )
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
