"""Vectorized pre-tokenization for byte-level BPE tokenizers, with offsets and token counts.

These tokenizers extract added tokens, then split the remaining text into runs of letters, digits or other
symbols (each with an optional leading space), English contractions and whitespace. No token crosses a
boundary between these *pre-tokens*. This module finds the boundaries directly in a batch's bytes, so the
BPE model only runs on distinct pre-tokens. Character classes are inferred from the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wakeline.llm.arrays import lengths_to_offsets, from_binary, to_binary

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LOOKAHEAD = 2

# Byte-level models map visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_IS_PRINTABLE = np.array(
    [chr(value).isprintable() and value != 0x20 for value in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


class TokenCounter:
    """Count tokens using a ``tokenizers`` JSON file. Only plain byte-level tokenizers are supported."""

    def __init__(self, tokenizer_file: str | Path) -> None:
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        changes_text = (
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or config["model"].get("dropout")
        )
        is_context_sensitive = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if not is_byte_level or changes_text or is_context_sensitive:
            raise ValueError(
                f"{tokenizer_file} is no plain byte-level tokenizer, so no boundary is proven stable"
            )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self.sight = _LOOKAHEAD + max(map(len, self.added), default=0)
        """Maximum lookahead: the number of characters after a boundary that can affect it."""
        self._ascii_kinds = bytes(self._kind(chr(value)) for value in range(128)) * 2

    def _kind(self, character: str) -> int:
        """Classify a character by which example it forms a single pre-token with, defaulting to whitespace."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + character)) == 1
            ),
            _SPACE,
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of UTF-8 data."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = pa.array(
            np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
        ).dictionary_encode()
        class_lookup = np.array(
            [
                self._kind(chr(code_point))
                for code_point in code_points.dictionary.to_pylist()
            ],
            np.uint8,
        )
        char_classes[non_ascii] = class_lookup[code_points.indices.to_numpy()][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-token boundaries."""
        added_pattern = re.compile(b"|".join(map(re.escape, self.added)) or b"(?!)")
        raw_bytes = data.tobytes()
        text_spans = zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist())
        added_spans = [
            match.span()
            for start, end in text_spans
            for match in added_pattern.finditer(raw_bytes, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_bounds] = is_hard_boundary[
            np.array(added_spans, np.int64)
        ] = True
        char_classes = self._kinds(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run: a space prefixes the next pre-token, others form their own.
        after_space = (
            np.flatnonzero(
                (char_classes[:-1] == _SPACE)
                & (char_classes[1:] != _SPACE)
                & ~is_hard_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        is_boundary[after_space] = data[last_space] != 0x20
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for offset in range(1, len(contraction)):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[data[starts + offset] == contraction[offset]]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's boundary byte offsets, the cumulative token count at each, and text boundary indices."""
        data, text_bounds = from_binary(texts)
        boundaries = self._cuts(data, text_bounds)
        pre_tokens = to_binary(data, boundaries).dictionary_encode()
        distinct_bytes, offsets = from_binary(pre_tokens.dictionary)
        encoded = _BYTE_TO_UNICODE[distinct_bytes].tobytes().decode("utf-16-le")
        tokenize = self.tokenizer.model.tokenize
        distinct_pre_tokens = map(
            encoded.__getitem__, map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
        )
        counts = np.fromiter(map(len, map(tokenize, distinct_pre_tokens)), np.int32)
        for added_token in self.added:
            if (index := pre_tokens.dictionary.index(added_token).as_py()) >= 0:
                counts[index] = 1
        return (
            boundaries,
            lengths_to_offsets(counts[pre_tokens.indices.to_numpy()]),
            np.searchsorted(boundaries, text_bounds),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        _, cumulative_counts, text_bounds = self.scan(texts)
        return np.diff(cumulative_counts[text_bounds])
