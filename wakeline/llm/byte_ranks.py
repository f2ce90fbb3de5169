"""A rank-based byte-level BPE vocabulary that pre-tokenizes text into words and encodes words as tokens."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Pre-tokenization pattern for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_AT_ONCE = 1 << 18


@cache
def _build_newer_unicode_class() -> str:
    """Build a character class of letters and digits in ``regex`` but missing from tiktoken's older Unicode tables."""
    alnum_pattern = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(
            alnum_pattern,
            np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le"),
        )
    )
    single_bytes = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    code_points = np.array(
        sorted(
            map(
                ord,
                set(regex_chars)
                - set(bytes(probe.encode_ordinary(regex_chars)).decode()),
            )
        )
        or [0x10FFFF]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


class TiktokenVocabulary:
    """A ``.tiktoken`` file and its split pattern. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, rank_file: str | Path, pattern: str = SPLIT_PATTERN) -> None:
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(f"{rank_file} lacks a token for some byte")
        self._newer = _build_newer_unicode_class()
        self._pattern = regex.compile(pattern)
        compat_pattern = regex.sub(
            r"\\p\{[LN]\w?\}", lambda match: f"[{match[0]}--{self._newer}]", pattern
        )
        self._pattern_for_newer = regex.compile(compat_pattern, regex.VERSION1)

    def words(self, texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
        """Yield each text's row index and split pattern matches. Long texts are yielded in multiple chunks."""
        for row, has_newer_chars in enumerate(
            pc.match_substring_regex(texts, self._newer).to_pylist()
        ):
            text = texts[row].as_py()
            pattern = self._pattern_for_newer if has_newer_chars else self._pattern
            if len(text) <= _WORDS_AT_ONCE and not pattern.groups:
                yield row, pattern.findall(text, concurrent=False)
                continue
            matches = pattern.finditer(text, concurrent=False)
            while chunk := [match[0] for match in islice(matches, _WORDS_AT_ONCE)]:
                yield row, chunk

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token ids by merging adjacent pairs, lowest rank first and leftmost on ties."""
        get_rank, end = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        heap = [
            (rank, i, i + 2)
            for i in range(end - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = next_pos[start]
            if middle is None or next_pos[middle] != stop:
                continue
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, None, start
            for left, right in (prev_pos[start], stop), (start, next_pos[stop]):
                if (
                    left >= 0
                    and right <= end
                    and (rank := get_rank(word[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [
            get_rank(word[start:stop])
            for start, stop in enumerate(next_pos[:end])
            if stop is not None
        ]
