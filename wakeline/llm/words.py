"""Word tokenization and hashing on the UTF-8 bytes of a batch of texts, without allocating per-word strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    splitmix64,
    to_binary,
)

# Lookup tables marking which of the 256 byte values belong to a word. All non-ASCII bytes do.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value >= 0x80 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes marked in ``word_byte_table``."""
        data, text_offsets = from_binary(texts)
        is_word_byte = np.frombuffer(
            b"\0" + data.tobytes().translate(word_byte_table) + b"\0", bool
        )
        word_before = is_word_byte[:-1]
        word_after = is_word_byte[1:]
        is_boundary = word_before != word_after
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & word_before),
            np.searchsorted(starts, text_offsets),
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.heads()) + lengths.astype(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_hashes = splitmix64(
            self._read(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
            + splitmix64(block_offsets)
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def positions_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 if it is absent."""
        if not len(self.starts):
            return np.zeros(0, np.int32)
        words_and_gaps = to_binary(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return (
            pc.index_in(words_and_gaps, vocabulary.cast(pa.large_binary()))
            .fill_null(-1)
            .to_numpy()[::2]
        )
