"""Exact token counts for byte-level BPE tokenizers, with large documents split across tasks.

These tokenizers split text into *pre-tokens* using a pattern with no lookbehind, and no token spans
two pre-tokens. Two scans that share a pre-token boundary therefore agree from that point on.
A large document is split into overlapping chunks, which are encoded with offsets. The first chunk is
correct from its start, and any boundary whose lookahead does not reach past the chunk's end is a true
boundary. If the next chunk shares that boundary, it is correct from there, and so on. When two chunks
share no such boundary, their overlap is widened; as a last resort they are merged into one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.text import byte_length
from wakeline.llm.arrays import lengths_to_offsets, from_binary
from wakeline.llm.pre_tokens import TokenCounter
from wakeline.llm.tasks import (
    Columns,
    map_batches,
    slices,
    text_or_empty,
    with_computed_columns,
)
from wakeline.plans.joins import get_shuffle_partitions
from wakeline.plans.scratch import materialize_with_counts

_OVERLAP_GROWTH_FACTOR = 8
_SLICE_BYTES = 1 << 23
_CHUNKS_PER_TASK = 64
_EXTENT_SCHEMA = (
    "key long, extent struct<start: long, head: int, stop: long, tail: int>"
)


def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    text_col: str = "text",
    chunk_size: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, matching the tokenizer library without special tokens.

    Texts larger than ``chunk_size`` bytes are counted in chunks of that many characters. A pre-token
    longer than a chunk, such as a very long run of letters, has to be encoded in one piece.

    Null text is treated as empty and has no tokens. All rows and columns are preserved, including duplicate
    rows; existing columns with the output names are replaced. Empty input produces empty output.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("the overlap must be positive and at most the chunk size")
    row_struct = (
        F.struct("*").withField("n_bytes", byte_length(text_col)).dropFields("n_tokens")
    )
    rows_df = documents.select(
        row_struct.alias("row"), text_or_empty(text_col).alias("text")
    )
    is_large = F.col("row.n_bytes") > chunk_size
    counts_df = with_computed_columns(
        rows_df.filter(~is_large),
        F.col("text"),
        "n_tokens long",
        lambda texts: [counter.count(texts)],
        _SLICE_BYTES,
    ).select("row", "n_tokens")

    large_df, large_stats = materialize_with_counts(
        rows_df.filter(is_large).select(
            "row", F.monotonically_increasing_id().alias("key")
        )
    )
    if large_stats["rows"]:
        texts_df = large_df.select(
            "key", text_or_empty(f"row.{text_col}").alias("text")
        )
        large_counts_df = large_df.join(
            _count_tokens_in_chunks(texts_df, counter, chunk_size, overlap), "key"
        )
        counts_df = counts_df.union(large_counts_df.select("row", "n_tokens"))
    return counts_df.select("row.*", "n_tokens")


def _count_tokens_in_chunks(
    texts_df: DataFrame, counter: TokenCounter, chunk_size: int, overlap: int
) -> DataFrame:
    """Compute ``n_tokens`` per ``key`` by encoding overlapping chunks.

    A chunk covers the characters from ``start`` to ``stop`` plus an overlap of ``tail`` characters, which is
    the next chunk's ``head``. Each window partition holds only one document's chunk metadata, not its text.
    """
    last_start = F.greatest(F.length("text").cast("long") - overlap, F.lit(0))
    starts_df = texts_df.select(
        "key",
        F.explode(F.sequence(F.lit(0), last_start, F.lit(chunk_size))).alias("start"),
    )
    extents_df, extent_stats = materialize_with_counts(
        _with_extents(starts_df.withColumn("head", F.lit(overlap)))
    )
    chunks_df = _encode_chunks(extents_df, extent_stats["rows"], texts_df, counter)
    while True:
        chunks_df, splice_stats = materialize_with_counts(
            _with_splice_points(chunks_df), failed=F.col("entry").isNull()
        )
        if not splice_stats["failed"]:
            return chunks_df.groupBy("key").agg(
                F.sum(F.col("exit") - F.col("entry")).alias("n_tokens")
            )
        head = F.col("extent.head") * F.when(
            F.col("entry").isNull(), _OVERLAP_GROWTH_FACTOR
        ).otherwise(1)
        widened_df = chunks_df.withColumns(
            {"start": F.col("extent.start"), "head": head, "encoded": F.col("extent")}
        )
        extents_df = _with_extents(widened_df.filter(F.col("head") <= chunk_size))
        reencoded_df = _encode_chunks(
            extents_df.filter("extent != encoded"),
            2 * splice_stats["failed"],
            texts_df,
            counter,
        )
        chunks_df = reencoded_df.union(
            extents_df.filter("extent = encoded").select(reencoded_df.columns)
        )


def _with_extents(chunks_df: DataFrame) -> DataFrame:
    """Add an ``extent`` that runs to the end of the next chunk's head. The last chunk's ``stop`` is null."""
    window = Window.partitionBy("key").orderBy("start")
    stop = F.lead("start").over(window)
    tail = F.lead("head").over(window)
    return chunks_df.withColumn(
        "extent", F.struct("start", "head", stop.alias("stop"), tail.alias("tail"))
    )


def _encode_chunks(
    extents_df: DataFrame,
    estimated_chunks: int,
    texts_df: DataFrame,
    counter: TokenCounter,
) -> DataFrame:
    """Slice the texts into chunks at the given extents, repartition based on ``estimated_chunks`` and encode."""
    text_extents_df = texts_df.join(
        extents_df.groupBy("key").agg(F.collect_list("extent").alias("extents")), "key"
    )
    chunks_df = map_batches(
        text_extents_df, f"{_EXTENT_SCHEMA}, text string", _slice_chunks
    )
    partitioned_df = chunks_df.repartition(
        min(get_shuffle_partitions(texts_df), estimated_chunks // _CHUNKS_PER_TASK + 1),
        "key",
        "extent",
    )
    schema = f"{_EXTENT_SCHEMA}, tokens long, head_marks map<long, long>, tail_marks map<long, long>"
    return map_batches(
        partitioned_df, schema, partial(_encode_batches, counter=counter)
    )


def _slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for key, text, extents in zip(batch["key"], batch["text"], batch["extents"]):
            text, extents = text.as_py(), extents.as_py()
            chunks = [
                text[
                    extent["start"] : extent["stop"] and extent["stop"] + extent["tail"]
                ]
                for extent in extents
            ]
            yield [key.as_py()] * len(chunks), extents, chunks


def _encode_batches(
    batches: Iterator[pa.RecordBatch], counter: TokenCounter
) -> Iterator[Columns]:
    """Yield each chunk's token count, with head and tail maps from boundary character offset to token offset."""
    for chunks in (
        batch[part] for batch in batches for part in slices(batch["text"], _SLICE_BYTES)
    ):
        data, (byte_offsets, token_offsets, bounds) = from_binary(chunks["text"])[
            0
        ], counter.scan(chunks["text"])
        heads, tails = [], []
        for extent, first, last in zip(
            chunks["extent"].to_pylist(), bounds, bounds[1:]
        ):
            byte_to_char = extent["start"] + lengths_to_offsets(
                data[byte_offsets[first] : byte_offsets[last]] & 0xC0 != 0x80
            )
            char_offsets = byte_to_char[byte_offsets[first:last] - byte_offsets[first]]
            offset_pairs = np.column_stack(
                [char_offsets, token_offsets[first:last] - token_offsets[first]]
            )
            is_stable = char_offsets <= byte_to_char[-1] - counter.sight
            heads.append(
                dict(
                    offset_pairs[
                        is_stable & (char_offsets < extent["start"] + extent["head"])
                    ].tolist()
                )
            )
            tails.append(
                dict(
                    offset_pairs[is_stable & (char_offsets >= extent["stop"])].tolist()
                )
                if extent["stop"]
                else {}
            )
        yield chunks["key"], chunks["extent"], np.diff(
            token_offsets[bounds]
        ), heads, tails


def _with_splice_points(chunks_df: DataFrame) -> DataFrame:
    """Add the token offsets where each chunk joins the previous (``entry``) and next (``exit``) chunk.

    An offset is null if the two chunks share no boundary.
    """
    window = Window.partitionBy("key").orderBy("extent.start")
    prev_tail = F.lag("tail_marks").over(window)
    next_head = F.lead("head_marks").over(window)
    boundary_maps = {
        "entry": (F.col("head_marks"), prev_tail),
        "exit": (F.col("tail_marks"), next_head),
    }
    splice_points = {
        name: F.try_element_at(
            current,
            F.array_min(F.array_intersect(F.map_keys(current), F.map_keys(adjacent))),
        )
        for name, (current, adjacent) in boundary_maps.items()
    }
    return chunks_df.withColumns(
        {
            "entry": F.when(F.col("extent.start") == 0, 0).otherwise(
                splice_points["entry"]
            ),
            "exit": F.when(F.col("extent.stop").isNull(), F.col("tokens")).otherwise(
                splice_points["exit"]
            ),
        }
    )
