"""Exact top-k inner product search on a bit-sliced index.

Each block of rows is stored as one bitmap per dimension and bit position. Scores for the whole block
are computed by adding those bitmaps, 64 rows per machine word, and the top rows are selected from the
bit slices of the sum (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_matrix
from wakeline.llm.tasks import Columns, explode_range, map_tiles
from wakeline.llm.vectors import get_count_and_dimension, clean_vectors
from wakeline.plans.scratch import materialize

# Queries are scored in batches whose bitmaps total this many words, which still fits in a core's cache.
_WORDS_AT_ONCE = 4096


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, the id column and ``score``.

    Components are quantised to ``floor(scale * x)``, and the score is the integer inner product. Ties go to
    the smaller id; with fewer than ``k`` candidates all are returned. Each pair of index block and query block
    is processed as a tile of bounded size, so neither input needs to fit in memory.

    Null ids, null vectors and vectors with a null or non-finite component are dropped. A scaled component
    of magnitude ``2 ** 62`` or more, or a returned score that overflows 64 bits, raises an error.
    Shorter vectors are zero-padded and rows are deduplicated by id. Other columns are ignored. If either
    input is empty, so is the result.
    """
    if min(k, scale, block_rows, block_queries) < 1:
        raise ValueError("k, the scale and the block sizes must be positive")
    queries, candidates = (
        materialize(_quantise_vectors(df, id_col, vector_col, scale))
        for df in (queries, candidates)
    )
    (query_count, query_width), (row_count, row_width) = get_count_and_dimension(
        queries
    ), get_count_and_dimension(candidates)
    num_query_blocks = math.ceil(query_count / block_queries)
    num_row_blocks = math.ceil(row_count / block_rows)
    width = max(query_width, row_width)

    index = map_tiles(
        candidates.withColumn(
            "row_block", F.pmod(F.xxhash64("id"), F.lit(max(num_row_blocks, 1)))
        ),
        ["row_block"],
        F.col("row_block"),
        "row_block long, ids binary, base long, slices binary",
        partial(_build_bit_slices, width=width),
    )
    blocked_queries = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("id"), F.lit(max(num_query_blocks, 1)))
    )
    tiles = index.withColumn(
        "query_block", explode_range(num_query_blocks)
    ).unionByName(
        blocked_queries.withColumn("row_block", explode_range(num_row_blocks)),
        allowMissingColumns=True,
    )
    top_k_per_tile = map_tiles(
        tiles,
        ["row_block", "query_block"],
        F.col("row_block") * num_query_blocks + F.col("query_block"),
        "query_id long, id long, score long",
        partial(_search_tile, k=k, width=width, exclude_own_id=exclude_own_id),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = top_k_per_tile.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _quantise_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string(
                "a scaled component of vector %s does not fit 63 bits", "id"
            )
        )
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled)).otherwise(
            overflow_error
        )

    return (
        clean_vectors(df, id_col, vector_col)
        .dropna()
        .withColumn("vector", F.transform("vector", quantise))
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags into 64-bit words."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _build_bit_slices(block: pa.RecordBatch, width: int) -> Columns:
    """Build one index row: the sorted ids, the minimum value, and bit slices of each value's offset from it."""
    block = block.sort_by("id")
    values = to_matrix(block["vector"], width, np.int64)
    offsets = (values - values.min()).T
    slices = np.stack(
        [
            _pack_bitmaps(offsets >> bit & 1)
            for bit in range(max(1, int(offsets.max()).bit_length()))
        ]
    )
    return (
        block["row_block"][:1],
        [block["id"].to_numpy().tobytes()],
        [values.min()],
        [slices.tobytes()],
    )


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the bit slices of each query's sum of ``abs(weight) * component``, least significant first.

    ``slices[bit]`` holds one bitmap per dimension, then their complements (used for negative weights), then
    an all-zero bitmap. Multiplication is shift-and-add: a component is added once per set bit of its weight.
    """
    width = weights.shape[1]
    bitmap_indices = np.arange(width) + width * (weights < 0)
    terms = []
    for shift in range(int(np.abs(weights).max()).bit_length()):
        is_set = np.abs(weights) >> shift & 1
        terms.append(
            np.sort(np.where(is_set, bitmap_indices, 2 * width), axis=1)
            .T[: is_set.sum(axis=1).max()]
            .copy()
        )

    def iter_addends(bit: int) -> Iterator[np.ndarray]:
        for shift, shift_terms in enumerate(terms):
            if 0 <= bit - shift < len(slices):
                yield from (
                    slices[bit - shift].take(term, axis=0) for term in shift_terms
                )

    zeros = np.zeros((len(weights), slices.shape[2]), np.uint64)
    sum_slices, carries = [], []
    while carries or len(sum_slices) < len(slices) + len(terms):
        pending = chain(carries, iter_addends(len(sum_slices)))
        carries = []
        sum_slice = zeros
        for first in pending:
            second = next(pending, zeros)
            half_sum = sum_slice ^ first
            carries.append(sum_slice & first | half_sum & second)
            sum_slice = half_sum ^ second
        sum_slices.append(sum_slice)
        if len(carries) == 1 and not carries[0].any():
            carries = []
    return sum_slices


def _select_top_k(
    sum_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of each query's ``k`` largest sums, scanning from the most significant slice down."""
    selected, tied = np.zeros_like(eligible), eligible
    for sum_slice in reversed(sum_slices):
        tentative = selected | tied & sum_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, sum_slice, ~sum_slice)
    # The remaining tied rows have equal sums and are sorted by id, so ties go to the smaller id.
    selected = _unpack_bitmaps(selected)
    tied = _unpack_bitmaps(tied)
    return selected | tied & (
        tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True)
    )


def _search_tile(
    tile: pa.RecordBatch, k: int, width: int, exclude_own_id: bool
) -> Columns:
    blocks = tile.filter(tile["id"].is_null()).to_pylist()
    queries = tile.filter(tile["id"].is_valid())
    if not blocks or not len(queries):
        return [], [], []
    ids = np.frombuffer(blocks[0]["ids"], np.int64)
    base = blocks[0]["base"]
    slices = np.frombuffer(blocks[0]["slices"], "<u8").reshape(
        -1, width, -(-len(ids) // 64)
    )
    slices = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)

    results = []
    batch_size = max(1, _WORDS_AT_ONCE // slices.shape[2])
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_ids = batch["id"].to_numpy()
        weights = to_matrix(batch["vector"], width, np.int64)
        sum_slices = _weighted_sum(slices, weights)
        eligible = _pack_bitmaps((query_ids[:, None] != ids) | (not exclude_own_id))
        query, row = np.nonzero(_select_top_k(sum_slices, eligible, k))
        # Decode the selected sums and correct for the base and complements using arbitrary-precision integers.
        row_bit, weights = (row % 64).astype(np.uint64), weights.astype(object)
        sums = sum(
            (bitmap[query, row // 64] >> row_bit & 1).astype(object) << bit
            for bit, bitmap in enumerate(sum_slices)
        )
        correction = weights.sum(axis=1) * base + np.minimum(weights, 0).sum(axis=1) * (
            (1 << len(slices)) - 1
        )
        scores = sums + correction[query]
        if (overflows := (scores < -(2**63)) | (scores >= 2**63)).any():
            raise OverflowError(
                f"a score of query {query_ids[query[overflows][0]]} does not fit 64 bits"
            )
        results.append((query_ids[query], ids[row], scores.astype(np.int64)))
    return [np.concatenate(column) for column in zip(*results)]
