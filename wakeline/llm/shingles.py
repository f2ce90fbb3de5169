"""Word shingle sets as sorted arrays of 64-bit hashes, and their exact intersection sizes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import offsets_to_row_indices, splitmix64
from wakeline.llm.tasks import slices
from wakeline.llm.words import NON_SPACE, WordSpans

_SHINGLES_PER_MATMUL = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    words = WordSpans.of(pc.utf8_lower(texts), NON_SPACE)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    padded_hashes = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded_hashes[
        np.arange(len(words.starts)) + width * offsets_to_row_indices(words.bounds)
    ] = words.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    hashes = splitmix64(rolling_hashes)
    shingle_sets = []
    for text_idx, word_count in enumerate(np.diff(words.bounds).tolist()):
        start = words.bounds[text_idx] + width * text_idx
        shingles = np.sort(
            hashes[start : start + max(word_count - width + 1, min(word_count, 1))]
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Return a 16-byte digest of a shingle set, or ``None`` if the set is empty."""
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def shingle_batch(
    batch: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Return one row per ``node`` whose ``text`` matches its ``digest``, along with those rows' shingle sets.

    The digest is checked because rows that share an id may have different texts.
    """
    texts = batch["text"]
    shingle_sets = [
        shingles
        for part in slices(texts)
        for shingles in compute_shingle_sets(texts[part], width)
    ]
    candidates = enumerate(zip(batch["node"].to_pylist(), batch["digest"].to_pylist()))
    matched_indices = list(
        {
            node: i
            for i, (node, digest) in candidates
            if set_digest(shingle_sets[i]) == digest
        }.values()
    )
    return batch.drop_columns("text").take(pa.array(matched_indices, pa.int64())), [
        shingle_sets[i] for i in matched_indices
    ]


def count_overlaps(
    shingle_sets: list[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left and right set using binary matrix products.

    Counts for a set paired with itself are not meaningful.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        order
    ]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    counts = np.diff(starts, append=len(shingles))
    is_shared = counts > 1
    for mask in (left_mask, right_mask):
        is_shared &= np.logical_or.reduceat(mask[set_idx], starts)
    set_idx = set_idx[np.repeat(is_shared, counts)]
    col_idx = np.repeat(np.arange(is_shared.sum()), counts[is_shared])

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_MATMUL):
        block = slice(*np.searchsorted(col_idx, [start, start + _SHINGLES_PER_MATMUL]))
        incidence = np.zeros(
            (len(shingle_sets), col_idx[block][-1] + 1 - start), np.float32
        )
        incidence[set_idx[block], col_idx[block] - start] = 1
        overlaps += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int64)
    return overlaps
