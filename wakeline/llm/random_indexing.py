"""Word vectors built with random indexing (Sahlgren, "An introduction to random indexing").

Every key has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its neighbours'
index vectors over all occurrences in the corpus. A word has two keys: one of a fixed number of hash
buckets, and its word shape, which provides a representation for rare and out-of-vocabulary words. The size
of the context vector table is independent of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import offsets_to_row_indices, rows_to_binary, splitmix64
from wakeline.llm.tasks import Columns, map_batches, slices, text_or_empty
from wakeline.llm.words import NON_SPACE, WordSpans

# A word shape encodes the character classes of its first two and last two bytes. Class 0 is other ASCII, 7 is non-ASCII.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(value) in chars
        )
        for value in range(128)
    ]
    + [7] * 128
)
_NUM_WORD_SHAPES = 8**4
_KEYS_PER_BLOCK = 256
_MERGE_FAN_IN = 512
_WORDS_AT_ONCE = 4096
_BLOCK_SUMS_SCHEMA = "slab int, sums binary"


def _compute_word_keys(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's shape and bucket keys (row indices into the vector table), and per-text word offsets."""
    words = WordSpans.of(texts, NON_SPACE)
    first, last = words.starts, words.ends - 1
    shape_keys = np.zeros(len(first), np.int64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shape_keys = shape_keys * 8 + _BYTE_TO_CHAR_CLASS[words.data[position]]
    return (
        shape_keys,
        _NUM_WORD_SHAPES + (words.hashes() % np.uint64(num_buckets)).astype(np.int64),
        words.bounds,
    )


@dataclass(frozen=True)
class WordVectors:
    """A table with one unit context vector per key. A word's vector is the sum of its shape and bucket vectors."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features :meth:`pool` returns per text."""
        return self.table.shape[1] + 5

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors and append five summary statistics.

        These are the norm of the mean, the standard deviation around it, the RMS distance and mean Gaussian
        similarity between adjacent words, and the log word count.
        """
        shape_keys, bucket_keys, offsets = _compute_word_keys(
            texts, len(self.table) - _NUM_WORD_SHAPES
        )
        sums, (squared_norm_sums, squared_distance_sums, similarity_sums) = np.zeros(
            (len(texts), self.table.shape[1])
        ), np.zeros((3, len(texts)))
        for row, (text_start, text_end) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            for start in range(text_start, text_end, _WORDS_AT_ONCE):
                overlapping_slice = slice(
                    start, min(start + _WORDS_AT_ONCE + 1, text_end)
                )
                vectors = self.table.take(
                    shape_keys[overlapping_slice], axis=0
                ) + self.table.take(bucket_keys[overlapping_slice], axis=0)
                chunk_vectors = vectors[:_WORDS_AT_ONCE]
                deltas = vectors[1:] - vectors[:-1]
                squared_distances = np.einsum("ij,ij->i", deltas, deltas)
                sums[row] += np.einsum("ij->j", chunk_vectors)
                squared_norm_sums[row] += np.vdot(chunk_vectors, chunk_vectors)
                squared_distance_sums[row] += squared_distances.sum()
                similarity_sums[row] += np.exp(-4 * squared_distances).sum()
        counts = np.diff(offsets)
        num_words = np.maximum(counts, 1)
        num_pairs = np.maximum(counts - 1, 1)
        mean = sums / num_words[:, None]
        norm = np.linalg.norm(mean, axis=1)
        std = np.sqrt(np.maximum(squared_norm_sums / num_words - norm**2, 0))
        return np.column_stack(
            [
                mean,
                norm,
                std,
                np.sqrt(squared_distance_sums / num_pairs),
                similarity_sums / num_pairs,
                np.log1p(counts),
            ]
        )


def learn_word_vectors(
    documents: DataFrame,
    dimensions: int = 32,
    num_buckets: int = 32_768,
    text_col: str = "text",
) -> WordVectors:
    """Learn word vectors by summing contexts over all documents. Integer sums make the result order-independent.

    Each task builds a partial table. These are tree-aggregated block by block, first within groups of tasks
    and then across groups, so that no task reads from all the others.
    """
    if dimensions < 2 or num_buckets < 1 or num_buckets % _KEYS_PER_BLOCK:
        raise ValueError(
            f"vectors need two dimensions, and the buckets must be a multiple of {_KEYS_PER_BLOCK}"
        )
    num_keys = _NUM_WORD_SHAPES + num_buckets
    # Pick the +1 and -1 dimensions of each key's index vector, separately for left and right contexts.
    hashes = (
        (splitmix64(np.arange(4 * num_keys)) >> np.uint64(1))
        .astype(np.int64)
        .reshape(2, 2, num_keys)
    )
    positive_dims = hashes[0] % dimensions
    negative_dims = (positive_dims + 1 + hashes[1] % (dimensions - 1)) % dimensions
    positive_dims, negative_dims = positive_dims.astype(np.int16), negative_dims.astype(
        np.int16
    )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(num_keys * dimensions, np.int64)
        for texts in (
            batch["text"][batch_slice]
            for batch in batches
            for batch_slice in slices(batch["text"])
        ):
            shape_keys, bucket_keys, offsets = _compute_word_keys(texts, num_buckets)
            left = np.flatnonzero(np.diff(offsets_to_row_indices(offsets)) == 0)
            pairs = (shape_keys[left], bucket_keys[left]), (
                shape_keys[left + 1],
                bucket_keys[left + 1],
            )
            for side, (neighbours, targets) in enumerate((pairs, pairs[::-1])):
                row_offsets = [target * dimensions for target in targets]
                for neighbour in neighbours:
                    for dim_indices, sign in (
                        (positive_dims[side][neighbour], 1),
                        (negative_dims[side][neighbour], -1),
                    ):
                        for row_offset in row_offsets:
                            np.add.at(sums, row_offset + dim_indices, sign)
        blocks = sums.reshape(-1, _KEYS_PER_BLOCK * dimensions)
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        yield nonzero_block_ids, rows_to_binary(blocks[nonzero_block_ids])

    task_sums_df = map_batches(
        documents.select(text_or_empty(text_col).alias("text")),
        _BLOCK_SUMS_SCHEMA,
        compute_partial_sums,
    )
    task_sums_df = task_sums_df.withColumn(
        "group", F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    )
    group_sums_df = map_batches(
        task_sums_df.repartition("slab", "group"), _BLOCK_SUMS_SCHEMA, _sum_blocks
    )
    table = np.zeros((num_keys // _KEYS_PER_BLOCK, _KEYS_PER_BLOCK * dimensions))
    for block_id, sums in map_batches(
        group_sums_df.repartition("slab"), _BLOCK_SUMS_SCHEMA, _sum_blocks
    ).collect():
        table[block_id] = np.frombuffer(sums, np.int64)
    table = table.reshape(num_keys, dimensions)
    return WordVectors(
        (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
            np.float32
        )
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, sums in zip(batch["slab"].to_pylist(), batch["sums"]):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                sums.as_py(), np.int64
            )
    yield list(totals), [sums.tobytes() for sums in totals.values()]
