"""Synthetic texts and DataFrames for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be ko ri tu mal nes ö ché dra pi lum sor ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  spaces   and a tail  ",
    "line\r\nbreaks\n\n\nand\ttabs\x0b\x0c",
    "nul\x00inside \x1c and \x7f",
    "no\u00a0break \u3000 wide\u2003 \u0085 spaces\u180e x",
    "Ünïcödé 漢字のテキスト 😀👩\u200d👩\u200d👧 \U0010ffff",
    "<s> </s> <unk> <0x41> ▁mark ▁▁ a   <|endoftext|> b<|endoftext|><|endoftext",
    "it's we're I'll 'quoted' 1234567 3.14",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words of one to three syllables, separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def compute_components(adjacency: Mapping[int, set[int]]) -> dict[int, tuple[int, int]]:
    """Map each node to a tuple of the smallest ID in its connected component and the node's degree."""
    components: dict[int, tuple[int, int]] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = (root, len(adjacency[node]))
                stack.extend(adjacency[node])
    return components
