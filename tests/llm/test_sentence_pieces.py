from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from wakeline.llm import sentence_pieces
from wakeline.llm.arrays import lengths_to_offsets, to_lists
from wakeline.llm.corpus import PIECE_MODEL
from wakeline.llm.sentence_pieces import Vocabulary
from wakeline.llm.tokenizer_files import resolve_tokenizer_path

LONG_TEXTS = [
    generate_text(1, 50_000),
    generate_text(2, 5_000).replace(" ", ""),
    " " * 333 + "a" * 777,
    "漢字" * 400 + "=" * 200,
]


@pytest.fixture(
    scope="module",
    params=[sentence_pieces._STRETCH, 3],
    ids=["usual stretches", "tiny stretches"],
)
def vocabulary(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "_STRETCH", request.param)
        yield Vocabulary(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@given(
    st.lists(st.text(max_size=60) | st.text("ab  e\r\n=-▁é", max_size=200), max_size=5),
    st.booleans(),
    st.booleans(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_encode_matches_sentencepiece(vocabulary, library, texts, add_bos, add_eos):
    actual = to_lists(
        *vocabulary.encode(pa.array(texts, pa.string()), add_bos, add_eos)
    ).to_pylist()
    assert actual == [
        library.encode(text, add_bos=add_bos, add_eos=add_eos) for text in texts
    ]


@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 229, 153, 132, 28705])
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_decode_matches_sentencepiece(vocabulary, library, id_lists):
    flat_ids = np.array([token_id for ids in id_lists for token_id in ids], np.int32)
    expected = [library.decode([ids])[0] for ids in id_lists]
    assert (
        vocabulary.decode(
            flat_ids, lengths_to_offsets(np.array(list(map(len, id_lists)), int))
        )
        == expected
    )


def test_encode_raises_on_mismatch_with_sentencepiece():
    corrupted_vocab = Vocabulary(resolve_tokenizer_path(PIECE_MODEL))
    corrupted_vocab.ranks[:-1] = (
        corrupted_vocab.ranks[:-1].max() - corrupted_vocab.ranks[:-1]
    )
    with pytest.raises(ValueError, match="differently"):
        corrupted_vocab.encode(pa.array(["", generate_text(1, 100)]), True, True)


@pytest.mark.parametrize(
    "faulty", [0, 17, 39], ids=["first", "any", "end of a long one"]
)
def test_encode_raises_when_any_text_is_reassembled_incorrectly(
    vocabulary, monkeypatch, faulty
):
    texts = [
        *(f"{generate_text(seed, 9)} end" for seed in range(39)),
        f"{generate_text(1, 150_000)} end",
    ]
    split_words = vocabulary._words

    def split_and_swap_last_words(batch):
        words, offsets = split_words(batch)
        order = np.arange(len(words))
        last = offsets[faulty + 1] - 1
        order[[last - 1, last]] = last, last - 1
        return words.take(order), offsets

    monkeypatch.setattr(
        Vocabulary, "_words", lambda _, batch: split_and_swap_last_words(batch)
    )
    with pytest.raises(ValueError, match="differently"):
        vocabulary.encode(pa.array(texts), True, True)


def test_round_trip_handles_edge_case_long_and_duplicate_rows(
    spark, vocabulary, library
):
    rows = [*enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]), (3, "x"), (None, "no id")]
    df = documents(spark, rows).withColumns(
        dict.fromkeys(["token_ids", "decoded", "other"], F.lit("mine"))
    )
    two_step_rows = sentence_pieces.decode(
        sentence_pieces.encode(df, vocabulary), vocabulary
    ).collect()
    fused_rows = sentence_pieces.round_trip(df, vocabulary).collect()
    assert [(row.doc_id, row.text, row.other) for row in two_step_rows] == [
        (*row, "mine") for row in rows
    ]
    for row, fused_row in zip(two_step_rows, fused_rows, strict=True):
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.token_ids == ids
        assert (fused_row.n_tokens, fused_row.packed_ids) == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert row.decoded == fused_row.decoded == (row.text or "").replace("▁", " ")


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([264, None, 264],)], "token_ids array<long>"
    )
    assert [
        row.decoded
        for row in sentence_pieces.decode(token_ids_df, vocabulary).collect()
    ] == ["", "", "a a"]
    assert sentence_pieces.round_trip(documents(spark, []), vocabulary).collect() == []
