"""Five heuristic text quality filters, evaluated on full texts in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import is_true
from wakeline.llm.tasks import text_or_empty
from wakeline.plans.joins import salted_lookup_join
from wakeline.plans.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#$%&*|"
_METRIC_COLUMNS = (
    "words",
    "distinct_words",
    "capitals",
    "characters",
    "has_symbol",
    "is_copy",
)


def compute_text_metrics(
    documents: DataFrame,
    keep_cols: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``keep_cols``, along with the text metrics used by the filters.

    The metrics are counts of ``words``, ``distinct_words``, ``capitals`` (A to Z) and ``characters``, plus the
    flags ``has_symbol`` and ``is_copy`` (a row with a smaller id has the same text). Null text is treated as
    empty. Rows with the same id are not duplicates of each other, and a row with a null id is never a
    duplicate. Metrics replace any ``keep_cols`` of the same name. Digests are shuffled instead of texts, and
    large duplicate groups are salted.
    """
    text, words = F.col("text"), F.col("words")
    row = F.struct(id_col, *keep_cols).alias("row")
    texts_df = documents.select(
        row, F.explode(F.array(text_or_empty(text_col))).alias("text")
    )
    metrics_df = materialize(
        texts_df.withColumn(
            "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        ).select(
            "row",
            F.col("row")[id_col].alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.size(words).cast("long").alias("words"),
            F.size(F.array_distinct(words)).cast("long").alias("distinct_words"),
            F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
            .cast("long")
            .alias("capitals"),
            F.length(text).cast("long").alias("characters"),
            text.rlike(f"[{_SYMBOLS}]").alias("has_symbol"),
        )
    )
    groups_df = metrics_df.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    flagged_df = salted_lookup_join(
        metrics_df,
        groups_df.filter("first_id < last_id").drop("last_id"),
        "digest",
        "id",
    )
    flagged_df = flagged_df.withColumn(
        "is_copy", is_true(F.col("id") > F.col("first_id"))
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in (id_col, *keep_cols)
        if name.lower() not in _METRIC_COLUMNS
    )
    return flagged_df.select(*passthrough_cols, *_METRIC_COLUMNS)


def build_failure_conditions(
    min_words: int = 100, min_distinct_pct: int = 80, max_uppercase_pct: int = 10
) -> dict[str, Column]:
    """Return each filter's failure condition over the output of :func:`compute_text_metrics`.

    A: too few words. B: too low a percentage of distinct words. C: too high a percentage of uppercase
    characters. D: contains markup symbols. E: exact duplicate.
    """
    return {
        "A": F.col("words") < min_words,
        "B": 100 * F.col("distinct_words") < min_distinct_pct * F.col("words"),
        "C": 100 * F.col("capitals") > max_uppercase_pct * F.col("characters"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
