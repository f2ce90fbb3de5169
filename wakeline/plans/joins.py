"""Equi-joins for inputs with skewed keys or very different sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.scratch import materialize

# A key is hot if it has about 500 rows or more and would fill over half of an average task. A key outside
# the 256 most frequent holds at most 0.4 percent of the rows and is left to adaptive query execution.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 256
_SALTS_PER_TASK = 2
_MIN_SALTS = 16

# The ratio of in-memory size to Parquet size, and the size of a row that holds one hash.
_COMPRESSION_RATIO = 8
_BYTES_PER_HASH = 16

# Cache statistics for the lifetime of each DataFrame, since computing each one triggers a Spark job.
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_key_frequency_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, float]]
] = WeakKeyDictionary()


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if auto-broadcast is disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a full table, this is its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits under the broadcast threshold with a safety margin.

    Spark's estimates are based on compressed file sizes, and it abandons a broadcast if the data turns
    out larger. The estimate is never used to add a broadcast hint: Spark still picks the join strategy.
    """
    return estimated_bytes(rows) * _COMPRESSION_RATIO <= _get_broadcast_threshold(rows)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, since equal values would hash differently and rows would be silently lost."""
    for key in keys:
        types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"the key {key} has different types: {' and '.join(sorted(types))}"
            )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salts needed for its frequency.

    Sampling affects only partitioning, never the join result. It runs once per DataFrame and key list.
    """
    cached_frequencies = _key_frequency_cache.setdefault(df, {})
    if tuple(keys) not in cached_frequencies:
        cached_frequencies[tuple(keys)] = _estimate_key_frequencies(
            df.select(F.xxhash64(*keys).alias("key"))
        )
    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(df)
    salt_counts = {
        key: math.ceil(fraction * total_salts)
        for key, fraction in cached_frequencies[tuple(keys)].items()
    }
    # Enforce a minimum: salts are hash-partitioned, so a small number would often collide in one partition.
    return {
        key: max(num_salts, _MIN_SALTS)
        for key, num_salts in salt_counts.items()
        if num_salts > 1
    }


def _estimate_key_frequencies(key_hashes: DataFrame) -> dict[int, float]:
    """Estimate the fraction of rows held by each of the most frequent key hashes."""
    if _is_broadcastable(key_hashes):
        return {}
    counts_df = (
        key_hashes.sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    counts = dict(counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    total = counts.pop(None, 0)
    return {key: count / total for key, count in counts.items()}


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table``, keeping at least every row whose key appears in ``rows``.

    Spark cannot broadcast the preserved side of an outer or anti join, so looking up a small batch in a
    large table would shuffle the table. If a count shows that the batch's key hashes fit the broadcast
    threshold, they filter the table during its scan. Otherwise the table is returned unfiltered.
    """
    _require_same_types(rows, table, keys)
    threshold = _get_broadcast_threshold(table)
    if threshold <= 0 or estimated_bytes(table) <= threshold:
        return table
    if rows not in _row_count_cache:
        _row_count_cache[rows] = rows.count()
    if _row_count_cache[rows] * _BYTES_PER_HASH > threshold:
        return table
    key_hashes = rows.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def prefilter_sparse_matches(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter like :func:`prefilter_by_keys`, but also handle large batches with few or no matches.

    A direct join would shuffle both sides in full to find almost no matches. Instead, only the distinct hashes of
    the first key are shuffled. If the sides share few hashes, the matching table rows are materialized to a scratch
    table that Spark can broadcast, which avoids shuffling the batch. Otherwise the table is returned unfiltered.
    """
    if (
        filtered := prefilter_by_keys(table, rows, keys)
    ) is not table or estimated_bytes(table) <= _get_broadcast_threshold(table):
        return filtered
    table_hashes, batch_hashes = (
        side.select(F.xxhash64(keys[0]).alias("_wanted")).distinct()
        for side in (table, rows)
    )
    shared_hashes = materialize(table_hashes.join(batch_hashes, "_wanted"))
    if not (count := shared_hashes.count()):
        return table.limit(0)
    if count * _BYTES_PER_HASH > _get_broadcast_threshold(table):
        return table
    return materialize(
        table.join(
            F.broadcast(shared_hashes),
            F.xxhash64(keys[0]) == F.col("_wanted"),
            "left_semi",
        )
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_counts: dict[int, int],
    salt_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides: each hot-key row gets one salt in ``skewed`` and is replicated for every salt in ``other``."""
    salt_count_map = F.expr(
        "map("
        + ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
        + ")"
    )
    num_salts = F.when(
        F.xxhash64(*keys).isin(list(salt_counts)), salt_count_map[F.xxhash64(*keys)]
    ).otherwise(1)
    return (
        skewed.withColumn(salt_col, F.pmod(F.hash(*salt_by), num_salts)),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def salted_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: str | Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts_df.join(lookup_df, on, how)``, salting hot keys to spread them across tasks.

    A lookup table under the session's broadcast threshold uses a plain join. Otherwise the fact rows of each
    hot key are salted using ``salt_by``, columns that distinguish them, and only the lookup rows for those
    keys are replicated per salt. Adaptive query execution alone is not enough: it does not split a join whose
    lookup side comes directly from an aggregation. The join keys must have the same types on both sides.

    Hot keys are detected by sampling ``facts_df``. If it is expensive to compute, pass its upstream
    DataFrame as ``sample_from``. Streaming DataFrames cannot be sampled, so they use a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or filters its facts; {how!r} does neither")
    keys = _as_column_list(on)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys)
    _require_same_types(facts_df, lookup_df, keys)
    source_df = facts_df if sample_from is None else sample_from
    salt_counts = (
        {}
        if source_df.isStreaming or _is_broadcastable(lookup_df)
        else _get_hot_key_salt_counts(source_df, keys)
    )
    if not salt_counts:
        return facts_df.join(lookup_df, keys, how)
    facts_df, lookup_df = _add_salt(
        facts_df, lookup_df, keys, salt_counts, _as_column_list(salt_by), "_salt"
    )
    return facts_df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    salt_left_by: str | Sequence[str],
    salt_right_by: str | Sequence[str],
    sample_left_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys, salting each as in :func:`salted_lookup_join`."""
    keys, salt_cols = _as_column_list(on), []
    _require_same_types(left, right, keys)
    if _is_broadcastable(left) or _is_broadcastable(right):
        return left.join(right, keys)
    left_salt_counts = _get_hot_key_salt_counts(
        left if sample_left_from is None else sample_left_from, keys
    )
    right_salt_counts = _get_hot_key_salt_counts(right, keys)
    if left_salt_counts:
        salt_cols.append("_left_salt")
        left, right = _add_salt(
            left,
            right,
            keys,
            left_salt_counts,
            _as_column_list(salt_left_by),
            salt_cols[-1],
        )
    if right_salt_counts:
        salt_cols.append("_right_salt")
        right, left = _add_salt(
            right,
            left,
            keys,
            right_salt_counts,
            _as_column_list(salt_right_by),
            salt_cols[-1],
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
