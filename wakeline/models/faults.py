"""Clustering of step errors and logged stack traces that describe the same fault.

Messages are masked and aggregated into distinct templates. Weighted MinHash assigns similar templates
to shared LSH buckets, and each is compared only with the most frequent template in each of its buckets,
so the cost is linear regardless of cluster size. A template joins the cluster of its most frequent match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.text import fingerprint, is_blank
from wakeline.operators.errors import (
    DEFAULT_ERROR_MESSAGE,
    extract_innermost_causes,
    normalise_message,
)
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize
from wakeline.plans.walks import find_terminal_nodes

_NUM_BANDS = 16
_HASHES_PER_BAND = 2
_STACK_FRAME_PATTERN = r"\n\s+at \S"
# Placeholders and the field names of a truncated serialized error do not help identify the fault.
_PLACEHOLDER_PATTERN = r"<n>|<uuid>|<name>|~:ex/[a-z]*"
# File paths, hosts and addresses are variable, so they are masked like numbers. The leading exception class is kept.
_QUALIFIED_NAME_PATTERN = r"(?<= )[^\s./]*+(?:[./]++[^\s./]++)++"
_WORD_PATTERN = r"\p{L}++(?:[._-]++\p{L}++)*+"


def _extract_error_texts(steps: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each error ``text``, formatted like the start of a stack trace, with a ``logged`` flag."""
    parseable_errors = steps.filter(
        (payload.format_name() == payload.DEFAULT_FORMAT) & ~is_blank("error")
    )
    text = F.concat_ws(
        ": ", "error_class", F.nullif("message", F.lit(DEFAULT_ERROR_MESSAGE))
    )
    step_errors = extract_innermost_causes(parseable_errors).select(
        text.alias("text"), F.lit(False).alias("logged")
    )
    error_logs = logs.filter(
        (F.lower("severity") == "error") | F.col("message").rlike(_STACK_FRAME_PATTERN)
    )
    return step_errors.union(
        error_logs.filter(~is_blank("message")).select("message", F.lit(True))
    )


def _build_message_templates(texts: DataFrame) -> DataFrame:
    """Return the distinct masked messages with their counts and a ``weights`` map from word to weight.

    The first line identifies the fault, so each of its words has weight 1. The other words share a total weight of 1.
    """

    def tokenize(text: Column) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(
                F.regexp_replace(text, _PLACEHOLDER_PATTERN, ""),
                F.lit(_WORD_PATTERN),
                0,
            )
        )

    lines = F.split(
        F.regexp_replace(
            F.btrim("text", F.lit(" \t\r\n")), _QUALIFIED_NAME_PATTERN, "<name>"
        ),
        "\n",
        2,
    )
    template_counts = texts.groupBy(
        normalise_message(lines[0]).alias("headline"),
        normalise_message(F.coalesce(F.get(lines, 1), F.lit(""))).alias("details"),
    ).agg(
        F.count_if(~F.col("logged")).alias("step_errors"),
        F.count_if("logged").alias("log_lines"),
    )
    num_headline_words = F.array_size("main")
    num_detail_words = F.array_size("rest")
    weights = F.concat(
        F.array_repeat(F.lit(1.0), num_headline_words),
        F.array_repeat(F.try_divide(F.lit(1.0), num_detail_words), num_detail_words),
    )
    return (
        template_counts.withColumn("main", tokenize(F.col("headline")))
        .withColumn("rest", F.array_except(tokenize(F.col("details")), "main"))
        .select(
            fingerprint("headline", "details").alias("node"),
            "headline",
            "step_errors",
            "log_lines",
            F.map_from_arrays(F.concat("main", "rest"), weights).alias("weights"),
        )
    )


def _lsh_buckets() -> Column:
    """Return one LSH bucket per band. Each hash samples a word with probability proportional to its weight."""

    def sample_word(seed: Column) -> Column:
        def exponential_key(entry: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(seed, entry["key"]), 12) + 1
            ) / 2.0**52
            return F.struct(
                (-F.log(uniform) / entry["value"]).alias("time"),
                entry["key"].alias("word"),
            )

        return F.array_min(F.transform(F.map_entries("weights"), exponential_key))[
            "word"
        ]

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            band,
            *(
                sample_word(band * _HASHES_PER_BAND + index)
                for index in range(_HASHES_PER_BAND)
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(_NUM_BANDS - 1)), hash_band)


def _weighted_jaccard(left: str, right: str) -> Column:
    """Compute the weighted Jaccard similarity of two weight maps."""

    def sum_weights(combine) -> Column:
        combined = F.map_zip_with(
            left,
            right,
            lambda _, a, b: combine(
                F.coalesce(a, F.lit(0.0)), F.coalesce(b, F.lit(0.0))
            ),
        )
        return F.aggregate(
            F.map_values(combined), F.lit(0.0), lambda acc, weight: acc + weight
        )

    return F.try_divide(sum_weights(F.least), sum_weights(F.greatest))


def _find_more_frequent_matches(
    templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Link each template (``node``) that matches a more frequent one to its most frequent match (``target``)."""
    rank = F.struct("texts", "node").alias("rank")
    bucketed = materialize(
        templates.select(rank, F.explode_outer(_lsh_buckets()).alias("bucket"))
    )
    bucket_leaders = bucketed.groupBy("bucket").agg(F.max("rank").alias("leader"))
    weights = templates.select("node", "weights")
    candidates = (
        salted_lookup_join(bucketed, bucket_leaders, "bucket", "rank", "inner")
        .filter(F.col("rank") < F.col("leader"))
        .select("rank.node", "leader", F.col("leader.node").alias("target"))
        .distinct()
        .join(weights, "node")
    )
    return (
        salted_lookup_join(
            candidates, weights.toDF("target", "theirs"), "target", "node", "inner"
        )
        .filter(_weighted_jaccard("weights", "theirs") >= min_similarity)
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("target"))
    )


def cluster_error_messages(
    steps: DataFrame, logs: DataFrame, min_similarity: float = 0.45
) -> DataFrame:
    """Return step error and log line counts per fault (``cluster_id``) and masked first line.

    ``cluster_label`` is the first line of the cluster's most frequent template, and ``cluster_texts`` is
    its total number of step errors and log lines.
    """
    message_count = F.col("step_errors") + F.col("log_lines")
    templates = materialize(
        _build_message_templates(_extract_error_texts(steps, logs)).withColumn(
            "texts", message_count
        )
    )
    pointers = materialize(_find_more_frequent_matches(templates, min_similarity))
    members = templates.join(find_terminal_nodes(pointers), "node", "left").withColumn(
        "cluster_id", F.coalesce("end", "node")
    )
    clusters = members.groupBy("cluster_id").agg(
        F.max(F.when(F.isnull("end"), F.col("headline"))).alias("cluster_label"),
        F.sum(message_count).alias("cluster_texts"),
    )
    headline_counts = members.groupBy("cluster_id", "headline").agg(
        *(F.sum(name).alias(name) for name in ("step_errors", "log_lines"))
    )
    return salted_lookup_join(
        headline_counts, clusters, "cluster_id", "headline", "inner"
    ).select(
        "cluster_id",
        "cluster_label",
        "cluster_texts",
        "headline",
        "step_errors",
        "log_lines",
    )
