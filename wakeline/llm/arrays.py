"""Numpy helpers for the ragged arrays that tasks work on: flat values plus the bounds of each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts in the flat values, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array without nulls. The bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`from_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return to_binary(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a list array without nulls."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), bounds - bounds[0]


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`from_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one list."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """One row per list, filled up with zeros."""
    values, bounds = from_lists(lists)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrix
