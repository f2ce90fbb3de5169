from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm.corpus import BYTE_TOKENIZER
from wakeline.llm.pre_tokens import TokenCounter
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.tokenizer_files import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t'!1aé漢😀\u00a0\u3000\u0085\x1c",
    "  ",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    st.lists(
        st.text(max_size=40)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_counts_from_distinct_pre_tokens_match_full_text_encoding(
    counter, whole, texts
):
    assert counter.count(pa.array(texts)).tolist() == list(map(whole, texts))


def test_pre_token_boundaries_match_tokenizers_library(counter):
    rng = random.Random(1)
    fragments = [
        fragment for fragment in EDGE_CASE_FRAGMENTS if "|" not in fragment
    ] + [*"stmdvel"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts.append(
        "".join(
            f"{character} {character * 2}a{character}1"
            for character in map(chr, range(0x3100))
        )
    )
    offsets, _, bounds = counter.scan(pa.array(texts))
    for text, first, last in zip(texts, bounds, bounds[1:]):
        data, relative_offsets = (
            text.encode(),
            offsets[first : last + 1] - offsets[first],
        )
        expected = [
            text[start:end]
            for _, (start, end) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert [
            data[start:end].decode()
            for start, end in zip(relative_offsets, relative_offsets[1:])
        ] == expected


@pytest.mark.parametrize(
    ("chunk_size", "overlap"), [(40, 20), (200, 2)], ids=["merging", "widening"]
)
def test_chunked_counts_match_full_text_counts(
    spark, counter, whole, chunk_size, overlap
):
    rng = random.Random(chunk_size)
    runs = [
        "a" * 700,
        " " * 450,
        "\n" * 333,
        "7" * 500,
        "漢" * 300,
        "!?" * 200,
        "<|endoftext|>" * 40,
        "'s" * 300,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *runs,
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 400)))
            for _ in range(150)
        ),
        *(
            f"{generate_text(seed, seed * 9)}{run}{generate_text(seed, 90)}{run[:100]}"
            for seed, run in enumerate(runs)
        ),
        *(
            generate_text(1, 100)[:length]
            for length in range(chunk_size - 1, chunk_size + 20)
        ),
    ]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)),
        counter,
        chunk_size=chunk_size,
        overlap=overlap,
    )
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == dict(
        enumerate(map(whole, texts))
    )


def test_count_tokens_preserves_rows_and_unrelated_columns(spark, counter, whole):
    long_text = generate_text(1, 40_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text + " é"),
        (2, None),
        (3, "short"),
        (3, "short"),
    ]
    df = documents(spark, rows).withColumns(
        dict.fromkeys(["n_tokens", "n_bytes", "key", "row"], F.lit("mine"))
    )
    actual = (
        count_tokens(df, counter)
        .select("n_bytes", "n_tokens", "doc_id", "key", "row")
        .collect()
    )
    expected = [
        (len((text or "").encode()), whole(text), doc_id, "mine", "mine")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert count_tokens(df.limit(0), counter).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"))
