"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, "LSH Forest").

Each tree labels a text with a sequence of MinHash symbols. Sorting by label puts the texts in the leaf
order of that tree's prefix trie, so texts that share a prefix are adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import from_binary, rows_to_binary, splitmix64
from wakeline.llm.shingles import set_digest, compute_shingle_sets
from wakeline.llm.tasks import (
    Columns,
    explode_range,
    map_batches,
    with_computed_columns,
)

_SYMBOL_BYTES = 2
_SHINGLE_BATCH_SIZE = 512


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation (multiplication modulo 2 ** 32)."""
    hashes = shingles.astype(np.uint32) | np.uint32(1)
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest and its similarity settings for near-duplicate detection.

    ``recall`` is the target recall in the worst case: pairs whose similarity is exactly ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 30
    depth: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if min(self.shingle_words, self.depth) < 1 or not 1 <= self.trees <= 256:
            raise ValueError(
                "shingles and labels cannot be empty, and a forest has 1 to 256 trees"
            )
        if self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction without floating-point error, so that 4/5 meets 0.8."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def expected_recall(self, length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**length) ** self.trees

    def _sign(self, texts: pa.Array) -> Columns:
        multipliers = splitmix64(np.arange(self.trees * self.depth)).astype(
            np.uint32
        ) | np.uint32(1)
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        threshold = self.exact_threshold
        minhashes, subset_minhashes = (
            np.empty((len(shingle_sets), len(multipliers)), np.uint32) for _ in range(2)
        )
        for row, shingles in enumerate(shingle_sets):
            subset_size = math.ceil(threshold * len(shingles))
            subset_minhashes[row] = _compute_minhashes(
                shingles[:subset_size], multipliers
            )
            minhashes[row] = np.minimum(
                subset_minhashes[row],
                _compute_minhashes(shingles[subset_size:], multipliers),
            )
        is_match = (minhashes == subset_minhashes).reshape(
            len(shingle_sets), self.trees, self.depth
        )
        max_prefix_lengths = (
            np.logical_and.accumulate(is_match, axis=2).sum(axis=2).max(axis=1)
        )
        symbols = (minhashes >> 1).astype(f"<u{_SYMBOL_BYTES}")
        return (
            list(map(set_digest, shingle_sets)),
            list(map(len, shingle_sets)),
            rows_to_binary(symbols),
            max_prefix_lengths,
        )

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``digest``, ``size``, MinHash ``signature`` and ``reach`` of its shingle set.

        ``reach`` is used to measure recall on the corpus. It is the length of the longest prefix, in any
        tree, that the text shares with a worst-case match: a random subset that just meets the threshold.
        """
        schema = "digest binary, size int, signature binary, reach int"
        return with_computed_columns(texts, F.col("text"), schema, self._sign).drop(
            "text"
        )

    def prefix_length(self, reach_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length whose measured and expected recall meet the target, falling back to 1.

        ``reach_counts`` maps each ``reach`` value to the number of texts that have it.
        """
        num_matched = 0
        for length in range(self.depth, 1, -1):
            num_matched += reach_counts.get(length, 0)
            if (
                num_matched >= self.recall * sum(reach_counts.values())
                and self.expected_recall(length) >= self.recall
            ):
                return length
        return 1

    def matched_prefixes(self, signatures: DataFrame, length: int) -> DataFrame:
        """Sort the trees and return ``(prefix, node)`` for leaves that share ``length`` symbols with a neighbour.

        Range partitioning spreads a skewed prefix across tasks. The first and last leaves of a batch
        cannot be compared with both neighbours, so they are always returned.
        """
        label_bytes = _SYMBOL_BYTES * self.depth
        prefix_bytes = 1 + _SYMBOL_BYTES * length

        def find_shared_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                prefixes = from_binary(batch["label"])[0].reshape(len(batch), -1)[
                    :, :prefix_bytes
                ]
                is_shared = np.concatenate(
                    [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
                )
                is_candidate = is_shared[:-1] | is_shared[1:]
                yield rows_to_binary(prefixes[is_candidate]), batch["node"].to_numpy()[
                    is_candidate
                ]

        tree = F.col("tree")
        symbols = F.substring("signature", tree * label_bytes + 1, label_bytes)
        leaves = signatures.withColumn("tree", explode_range(self.trees)).select(
            F.concat(F.unhex(F.hex(tree)), symbols).alias("label"), "node"
        )
        sorted_leaves = leaves.repartitionByRange("label", "node").sortWithinPartitions(
            "label"
        )
        return map_batches(
            sorted_leaves, "prefix binary, node long", find_shared_prefixes
        )
