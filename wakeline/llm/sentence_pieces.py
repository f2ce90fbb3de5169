"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A text starts as one symbol per character. Adjacent pairs that form a piece are merge candidates,
ordered by the piece's score and then by position. The best pair is merged and the neighbouring pairs are
updated until no candidates remain. Texts are first split wherever no piece could span two adjacent
characters, so each distinct segment in a batch is encoded only once.

The sentencepiece library supplies the vocabulary and the normalizer. It also encodes and decodes the
same Arrow batches as a reference, and any mismatch fails the job.

Every text is validated in full. Very long texts are passed to the library in *chunks*, split at a space that
no piece can span. The model restores that space as each chunk's dummy prefix and strips it when decoding.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wakeline.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_binary,
    concat_ranges,
    to_binary,
    to_lists,
)
from wakeline.llm.tasks import Columns, slices, text_or_empty, with_computed_columns

_SPACE_MARK = "▁"
_NO_MERGE = (1 << 31) - 1
_MERGED_SENTINEL = -1
_MAX_VECTORISED_SEGMENT_LENGTH = 64
_SLICE_BYTES = 1 << 23
_STRETCH = 1 << 18
_MAX_IDS_PER_BATCH = 1 << 17
_MAX_WORD_BYTES_PER_BATCH = 1 << 18
_IS_PRINTABLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))


class Vocabulary:
    """Lookup tables for a SentencePiece model. A *symbol* is a piece id, or ``size`` plus an unknown character's code point."""

    def __init__(self, model_file: str | Path) -> None:
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self.size = processor.get_piece_size()
        ids = list(range(self.size))
        self.is_control = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        )
        piece_texts = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        is_text = ~(self.is_control | is_byte | np.array(processor.is_unknown(ids)))
        self._index_merges(
            {
                piece_texts[piece_id]: piece_id
                for piece_id in np.flatnonzero(is_text).tolist()
            }
        )

        # Surface table layout: each piece's mid-text form, then its start-of-text form, then an invalid UTF-8 byte.
        initial_forms = [
            text.encode()
            for text in processor.decode(
                [[piece_id] for piece_id in ids], num_threads=1
            )
        ]
        for value, piece_id in enumerate(self.byte_ids):
            initial_forms[piece_id] = bytes([value])
        mid_text_forms = [
            (
                piece_texts[piece_id].encode()
                if is_text[piece_id]
                else initial_forms[piece_id]
            )
            for piece_id in ids
        ]
        self.surfaces = pa.array(
            [*mid_text_forms, *initial_forms, b"\xff"], pa.large_binary()
        )

        adds_dummy_prefix = processor.normalize("a") == _SPACE_MARK + "a"
        self.ends_word = (
            _IS_PRINTABLE_ASCII & ~self.may_join[:, 0x20] & adds_dummy_prefix
        )
        word_end_chars = re.escape(
            bytes(np.flatnonzero(self.ends_word).tolist()).decode()
        )
        self.seam = re.compile(
            f"(?<=[{word_end_chars}]) (?=[!-~])" if word_end_chars else "(?!)"
        )
        self.opens_word = np.array(
            [
                len(initial) > 0 and b" " + initial == mid_text
                for initial, mid_text in zip(initial_forms, mid_text_forms)
            ]
        )

    def _index_merges(self, piece_to_id: dict[str, int]) -> None:
        def to_symbol(text: str) -> int | None:
            return piece_to_id.get(
                text, self.size + ord(text) if len(text) == 1 else None
            )

        merges = {}
        self.may_join = np.zeros((256, 256), bool)
        for text, piece_id in piece_to_id.items():
            for split in range(1, len(text)):
                self.may_join[text[split - 1].encode()[-1], text[split].encode()[0]] = (
                    True
                )
                left = to_symbol(text[:split])
                right = to_symbol(text[split:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = piece_id
        self.may_join[:, 0x80:0xC0] = True
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array(list(merges.values()))
        # Equal scores share a rank. The trailing sentinel handles pairs that are not found (index -1).
        scores = np.array(self.library.get_score(self.merged.tolist()))
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_MERGE)
        self.characters = pd.Series(
            {
                ord(text): piece_id
                for text, piece_id in piece_to_id.items()
                if len(text) == 1
            }
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to many short segments. Each vectorised pass merges one pair per segment."""
        positions = concat_ranges(starts, lengths)
        pair_ranks = self.ranks[
            self._find(symbols[positions], symbols[np.roll(positions, -1)])
        ]
        pair_ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(pair_ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            merge_indices = best[has_merge] & 0xFFFFFFFF
            symbols[positions[merge_indices]] = self.merged[
                self._find(
                    symbols[positions[merge_indices]],
                    symbols[positions[merge_indices + 1]],
                )
            ]
            symbols[positions[merge_indices + 1]] = _MERGED_SENTINEL

            left_pairs = merge_indices[merge_indices > offsets[:-1][has_merge]] - 1
            right_pairs = merge_indices[merge_indices + 2 < offsets[1:][has_merge]]
            pair_ranks[merge_indices] = _NO_MERGE
            pair_ranks[left_pairs] = self.ranks[
                self._find(
                    symbols[positions[left_pairs]], symbols[positions[left_pairs + 1]]
                )
            ]
            pair_ranks[right_pairs] = self.ranks[
                self._find(
                    symbols[positions[right_pairs]], symbols[positions[right_pairs + 2]]
                )
            ]
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            pair_ranks = pair_ranks[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, segment: np.ndarray) -> None:
        """Apply BPE merges in place to one long segment using a min-heap, skipping stale entries."""
        symbols, end = segment.tolist(), len(segment)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        ranks = self.ranks[self._find(segment[:-1], segment[1:])]
        heap = np.sort((ranks << 32 | np.arange(end - 1))[ranks != _NO_MERGE]).tolist()

        def find_pair(left: int) -> int:
            key = (
                symbols[left] << 32 | symbols[next_index[left]]
                if left >= 0 and next_index[left] < end
                else -1
            )
            return self.pairs.get_loc(key) if key in self.pairs else -1

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if self.ranks[pair := find_pair(left)] != rank:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = int(self.merged[pair]), _MERGED_SENTINEL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for start in (prev_index[left], left):
                if (pair := find_pair(start)) >= 0:
                    heapq.heappush(heap, int(self.ranks[pair]) << 32 | start)
        segment[:] = symbols

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = from_binary(segments)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_indices = self.characters.index.get_indexer(code_points)
        symbols = np.where(
            char_indices >= 0,
            self.characters.to_numpy()[char_indices],
            self.size + code_points,
        )

        is_char_start = data & 0xC0 != 0x80
        byte_to_char_offset = lengths_to_offsets(is_char_start)
        offsets = byte_to_char_offset[byte_offsets]
        is_short = np.diff(offsets) <= _MAX_VECTORISED_SEGMENT_LENGTH
        self._merge_in_lockstep(
            symbols, offsets[:-1][is_short], np.diff(offsets)[is_short]
        )
        for segment_index in np.flatnonzero(~is_short):
            self._merge_by_heap(
                symbols[offsets[segment_index] : offsets[segment_index + 1]]
            )

        byte_symbols = symbols[byte_to_char_offset[1:] - 1]
        is_unknown = byte_symbols >= self.size
        emits_token = is_unknown | is_char_start & (byte_symbols != _MERGED_SENTINEL)
        return (
            np.where(is_unknown, self.byte_ids[data], byte_symbols)[emits_token].astype(
                np.int32
            ),
            lengths_to_offsets(emits_token)[byte_offsets],
        )

    def _encode_stretches(self, chunks: list[str]) -> pa.Array:
        normalized = [
            text.replace(_SPACE_MARK, " ") for text in self.library.normalize(chunks)
        ]
        data, text_offsets = from_binary(pa.array(normalized, pa.large_string()))
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.may_join.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_binary(data, split_points).dictionary_encode()
        ids, offsets = from_lists(
            to_lists(*self._encode_segments(segments.dictionary)).take(segments.indices)
        )
        return to_lists(ids, offsets[np.searchsorted(split_points, text_offsets)])

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while separator := self.seam.search(text, start + _STRETCH):
            yield text[start : separator.start()]
            start = separator.end()
        yield text[start:]

    def _check_encoding(self, text: str, ids: np.ndarray) -> None:
        """Validate ``ids`` against the library's encoding of the original text, which also checks word splitting and rejoining."""
        num_checked, all_match = 0, True
        for expected in map(self.library.encode, self._stretches(text)):
            all_match &= (
                ids[num_checked : num_checked + len(expected)].tolist() == expected
            )
            num_checked += len(expected)
        if not all_match or num_checked != len(ids):
            raise ValueError(
                f"sentencepiece encodes this text differently: {text!r:.200}"
            )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at every space that is safe to drop. Return dictionary-encoded words and per-text word offsets."""
        data, text_offsets = from_binary(texts)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        spaces = np.flatnonzero(
            (data == 0x20) & ~is_text_boundary[:-1] & ~is_text_boundary[1:]
        )
        separators = spaces[
            self.ends_word[data[spaces - 1]] & _IS_PRINTABLE_ASCII[data[spaces + 1]]
        ]
        text_offsets = text_offsets - np.searchsorted(separators, text_offsets)
        split_points = np.sort(
            np.concatenate(
                [np.unique(text_offsets), separators - np.arange(len(separators))]
            )
        )
        words = to_binary(np.delete(data, separators), split_points).cast(
            pa.large_string()
        )
        return words.dictionary_encode(), np.searchsorted(split_points, text_offsets)

    def encode(
        self, texts: pa.Array, begin: bool, end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        words, word_offsets = self._words(texts)
        unique_words = words.dictionary
        encoded_batches = [
            self._encode_stretches(unique_words[batch_slice].to_pylist())
            for batch_slice in slices(unique_words, _MAX_WORD_BYTES_PER_BATCH)
        ]
        ids, offsets = from_lists(
            pa.chunked_array(encoded_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        offsets = offsets[word_offsets]
        for text, (start, stop) in zip(texts, pairwise(offsets.tolist()), strict=True):
            self._check_encoding(text.as_py(), ids[start:stop])
        if begin:
            ids = np.insert(ids, offsets[:-1], self.library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self.library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def _decode_stretches(self, chunks: pa.Array) -> list[str]:
        ids, offsets = from_lists(chunks)
        surface_indices = ids.copy()
        is_control = self.is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        initial_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices[initial_positions[initial_positions < offsets[1:]]] += self.size
        # A multi-byte character cannot span a control piece.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        surface_indices[
            after_control[np.isin(ids[after_control], self.byte_ids[0x80:0xC0])]
        ] = (2 * self.size)
        data, piece_offsets = from_binary(self.surfaces.take(surface_indices))
        texts = list(
            map(_decode_utf8, to_binary(data, piece_offsets[offsets]).to_pylist())
        )

        expected_texts = self.library.decode(
            [chunk_ids.tolist() for chunk_ids in np.split(ids, offsets[1:-1])],
            num_threads=1,
        )
        for actual, expected in zip(texts, expected_texts, strict=True):
            if actual != expected:
                raise ValueError(
                    f"sentencepiece decodes this text differently: {actual!r:.200}"
                )
        return texts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids into text."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        chunk_starts, chunk_counts = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            # Never split at the first word: it may start the text, where its leading space is stripped.
            word_starts = (
                np.flatnonzero(self.opens_word[ids[start:end]])
                if end - start > _STRETCH
                else np.zeros(0, int)
            )
            split_points = word_starts[1:][np.diff(word_starts // _STRETCH) > 0]
            chunk_starts += [start, *(start + split_points)]
            chunk_counts.append(1 + len(split_points))
        chunks = to_lists(ids, np.array([*chunk_starts, len(ids)]))
        texts = (
            text
            for batch_slice in slices(chunks, _MAX_IDS_PER_BATCH)
            for text in self._decode_stretches(chunks[batch_slice])
        )
        return [" ".join(islice(texts, count)) for count in chunk_counts]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    begin: bool = True,
    end: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text, with optional BOS (``begin``) and EOS (``end``) ids.

    Null text is treated as empty and gets only the BOS and EOS ids. Rows are encoded independently without a
    shuffle, so duplicates are preserved and empty input gives empty output. An existing ``token_ids`` column is replaced.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return [to_lists(*vocabulary.encode(texts, begin, end))]

    return with_computed_columns(
        documents,
        text_or_empty(text_col),
        "token_ids array<int>",
        encode_batch,
        _SLICE_BYTES,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null ids are skipped, and a null array gives an empty string."""
    ids = F.array_compact(
        F.coalesce(F.col(ids_col).cast("array<int>"), F.array().cast("array<int>"))
    )
    return with_computed_columns(
        rows,
        ids,
        "decoded string",
        lambda id_lists: [vocabulary.decode(*from_lists(id_lists))],
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` (with BOS and EOS ids) and :func:`decode` in one pass, with the same edge case handling.

    Adds ``n_tokens``, ``packed_ids`` (little-endian uint32, the layout that data loaders memory-map from
    files) and ``decoded``.
    """

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, offsets = vocabulary.encode(texts, begin=True, end=True)
        return (
            np.diff(offsets),
            to_binary(ids.astype("<u4").view(np.uint8), 4 * offsets),
            vocabulary.decode(ids, offsets),
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    return with_computed_columns(
        documents, text_or_empty(text_col), schema, round_trip_batch, _SLICE_BYTES
    )
