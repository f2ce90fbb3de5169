"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a join.

Merging is the expensive step of BPE and depends only on the word, so it needs to run just once per
distinct word in the corpus:

1. Each task groups its texts into blocks and pre-tokenizes them into words. Blocks are dictionary-encoded:
   each distinct word gets a *slot* (its dictionary index), and each position stores the slot of its word.
2. The slots are exploded and shuffled by *lane*, the word's hash bucket. Words from the same block and lane
   are sent as one compressed *packet*. Even the most frequent word takes only one slot per block, which
   avoids skew. Identical words are co-located and merged once.
3. The token ids are joined back to their blocks and reassembled by position. The blocks are bucketed, so
   the join shuffles only the ids, never the texts or positions.

Decoding works the same way in reverse. Each task's distinct ids are joined to a token-to-bytes lookup
table, and the bytes are reassembled by position.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_binary,
    to_binary,
    to_lists,
)
from wakeline.llm.byte_ranks import TiktokenVocabulary
from wakeline.llm.tasks import (
    Columns,
    map_batches,
    slices,
    create_lookup_table,
    text_or_empty,
)
from wakeline.plans.buckets import BucketSpec, get_max_buckets
from wakeline.plans.joins import get_shuffle_partitions

BLOCK_BYTES = 1 << 24
"""Target bytes of text per block. Larger blocks shuffle fewer words, but task memory is a multiple of this."""
_MIN_LANES = 256
_MIN_BUCKETS = 64
_WORDS_PER_BATCH = 1 << 18
_IDS_PER_CHUNK = 1 << 18
# Delimits the words in a packet. This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_END_OF_WORD_FLAG = 1 << 31


def encode(
    documents: DataFrame,
    vocabulary: TiktokenVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its id and the ``token_ids`` of its full text, without special tokens.

    Each task caches the distinct words of one lane at a time. The number of lanes equals the session's
    shuffle partition count, with a minimum of 256.

    Null or empty text yields no tokens, and invalid UTF-8 is read as replacement characters. A text larger than
    a block is not split. Document ids are only passed through, so null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input gives empty output.
    """
    blocks = _encode_blocks(documents, vocabulary, id_col, text_col, block_bytes)
    return map_batches(
        blocks,
        f"`{id_col}` {_get_id_type(blocks)}, token_ids array<int>",
        _assemble_token_ids,
    )


def _get_id_type(blocks: DataFrame) -> str:
    return blocks.schema["ids"].dataType.elementType.simpleString()


def _encode_blocks(
    documents: DataFrame,
    vocabulary: TiktokenVocabulary,
    id_col: str,
    text_col: str,
    block_bytes: int,
) -> DataFrame:
    """Group the texts into blocks and attach the token ids of each block's packets as ``answers``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    num_partitions = get_shuffle_partitions(texts)
    bucket_spec = BucketSpec(
        "block",
        min(max(num_partitions, _MIN_BUCKETS), get_max_buckets(texts.sparkSession)),
    )
    block_schema = f"""
        ids array<{id_type}>, lengths array<int>, positions binary, lanes binary,
        packets array<struct<lane: int, words: binary>>"""
    pretokenize = partial(
        _pretokenize,
        vocabulary=vocabulary,
        block_bytes=block_bytes,
        lanes=max(num_partitions, _MIN_LANES),
    )
    # Materialize the blocks because a retried task might produce different block boundaries.
    blocks = map_batches(texts, block_schema, pretokenize).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = bucket_spec.materialize(blocks)

    packets = (
        blocks.select("block", F.inline("packets"))
        .repartition("lane")
        .sortWithinPartitions("lane")
    )
    merged = map_batches(
        packets,
        "block long, lane int, tokens binary",
        partial(_apply_bpe_merges, vocabulary=vocabulary),
    )
    tokens_by_lane = F.sort_array(F.collect_list(F.struct("lane", "tokens")))["tokens"]
    block_tokens = (
        merged.repartition(bucket_spec.count, "block")
        .groupBy("block")
        .agg(tokens_by_lane.alias("answers"))
    )
    return blocks.drop("packets").join(block_tokens.hint("merge"), "block", "left")


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, least significant first, because each plane compresses well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )


def _pretokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: TiktokenVocabulary,
    block_bytes: int,
    lanes: int,
) -> Iterator[Columns]:
    ids = []
    lengths = []
    words = []
    buffered_bytes = 0
    for rows in (
        batch[part]
        for batch in batches
        for part in slices(batch["text"], block_bytes // 16 + 1)
    ):
        word_counts = np.zeros(len(rows), np.int32)
        word_chunks = [pa.array([], pa.string())]
        for row, chunk in vocabulary.words(rows["text"]):
            word_counts[row] += len(chunk)
            word_chunks.append(pa.array(chunk, pa.string()))
        # Copy the ids, since a slice would keep the batch's texts in memory.
        ids.append(pa.concat_arrays([rows["id"]]))
        lengths.append(word_counts)
        words.append(pa.concat_arrays(word_chunks))
        buffered_bytes += rows.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(ids, lengths, words, lanes)
            ids = []
            lengths = []
            words = []
            buffered_bytes = 0
            pa.default_memory_pool().release_unused()
    if ids:
        yield _build_block(ids, lengths, words, lanes)


def _build_block(
    ids: list[pa.Array], lengths: list[np.ndarray], words: list[pa.Array], lanes: int
) -> Columns:
    """Dictionary-encode texts into one block row. More frequent words get lower slots; each packet is in slot order."""
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    codes = encoded.indices.to_numpy()
    dictionary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_lanes = (
        np.fromiter(map(zlib.crc32, dictionary), np.int64, len(dictionary)) % lanes
    )
    slot_order = np.lexsort((word_lanes, -np.bincount(codes)))
    dictionary = dictionary[slot_order]
    word_lanes = word_lanes[slot_order]
    lane_order = np.argsort(word_lanes, kind="stable")
    used_lanes, starts = np.unique(word_lanes[lane_order], return_index=True)
    payloads = map(_WORD_SEPARATOR.join, np.split(dictionary[lane_order], starts[1:]))
    packets = list(
        zip(used_lanes.tolist(), map(zstandard.ZstdCompressor(1).compress, payloads))
    )
    doc_columns = (
        to_lists(values, np.array([0, len(values)]))
        for values in (pa.concat_arrays(ids), np.hstack(lengths))
    )
    return (
        *doc_columns,
        [_compress_ints(np.argsort(slot_order).astype(np.uint32)[codes])],
        [_compress_ints(word_lanes)],
        [packets],
    )


def _apply_bpe_merges(
    batches: Iterator[pa.RecordBatch], vocabulary: TiktokenVocabulary
) -> Iterator[Columns]:
    """Encode lane-sorted packets into token ids, flagging the last id of each word."""

    @cache
    def encode_word(word: bytes) -> bytes:
        ids = vocabulary.merge(word)
        ids[-1] |= _END_OF_WORD_FLAG
        return struct.pack(f"<{len(ids)}I", *ids)

    current_lane = None
    for batch in batches:
        encoded_packets = []
        for lane, packet in zip(batch["lane"].to_pylist(), batch["words"].to_pylist()):
            if lane != current_lane:
                encode_word.cache_clear()
                current_lane = lane
            words = zstandard.decompress(packet).split(_WORD_SEPARATOR)
            encoded_packets.append(
                _compress_ints(np.frombuffer(b"".join(map(encode_word, words)), "<u4"))
            )
        yield batch["block"], batch["lane"], encoded_packets


def _get_ids_by_slot(block: pa.RecordBatch) -> pa.Array:
    flagged = np.hstack(
        [
            np.zeros(0, "<u4"),
            *map(_decompress_ints, block["answers"].flatten().to_pylist()),
        ]
    )
    ids_by_lane = to_lists(
        (flagged % _END_OF_WORD_FLAG).astype(np.int32),
        np.append(0, np.flatnonzero(flagged >= _END_OF_WORD_FLAG) + 1),
    )
    return ids_by_lane.take(
        np.argsort(
            np.argsort(_decompress_ints(block["lanes"][0].as_py()), kind="stable")
        )
    )


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        doc_ids, (lengths, _), tokens_by_slot = (
            block["ids"].flatten(),
            from_lists(block["lengths"]),
            _get_ids_by_slot(block),
        )
        doc_slots = to_lists(
            _decompress_ints(block["positions"][0].as_py()), lengths_to_offsets(lengths)
        )
        for part in slices(doc_slots, _WORDS_PER_BATCH):
            slots, doc_offsets = from_lists(doc_slots[part])
            token_ids, word_offsets = from_lists(tokens_by_slot.take(slots))
            yield doc_ids[part], to_lists(token_ids, word_offsets[doc_offsets])
        pa.default_memory_pool().release_unused()


def build_token_table(spark: SparkSession, vocabulary: TiktokenVocabulary) -> DataFrame:
    """Build a broadcast lookup table from ``token`` id to ``bytes``, about the size of the vocabulary file."""
    return create_lookup_table(
        spark,
        "token int, bytes binary",
        [list(vocabulary.ranks.values()), list(vocabulary.ranks)],
    )


def decode(
    df: DataFrame,
    vocabulary: TiktokenVocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning ``keep_cols`` and the bytes as ``decoded``.

    The output is binary because a truncated list may end mid-character. Null ids are skipped, a null or empty list
    gives empty bytes, and an out-of-vocabulary id raises an error. There is no shuffle: duplicate rows are preserved
    and empty input gives empty output. A column named ``decoded`` in ``keep_cols`` is replaced.
    """
    keep_cols = [name for name in keep_cols if name.lower() != "decoded"]
    if not keep_cols:
        raise ValueError("keep at least one column to tell the rows apart")
    tokens_df = df.select(
        F.struct(*keep_cols).alias("row"),
        F.col(ids_col).cast("array<int>").alias("ids"),
    )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ((batch["row"], batch["ids"].fill_null([])) for batch in batches)

    return _decode_rows(
        tokens_df,
        tokens_df.select("row").schema.toNullable().toDDL(),
        unpack_batches,
        vocabulary,
    )


def round_trip(
    documents: DataFrame,
    vocabulary: TiktokenVocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to save one Python worker per task, with the same edge-case handling.

    Returns the id, ``n_tokens``, ``ids_sha256`` (a hash of the comma-separated decimal ids) and ``decoded``.
    """
    id_strings = pa.array(
        [f"{token}," for token in range(max(vocabulary.ranks.values()) + 1)],
        pa.large_binary(),
    )

    def assemble_with_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, token_lists in _assemble_token_ids(batches):
            tokens, offsets = from_lists(token_lists)
            data, starts = from_binary(id_strings.take(tokens))
            digests = [
                hashlib.sha256(data[start:end][:-1]).hexdigest()
                for start, end in pairwise(starts[offsets])
            ]
            yield pa.StructArray.from_arrays(
                [doc_ids, np.diff(offsets), digests], ["id", "n_tokens", "ids_sha256"]
            ), token_lists

    blocks = _encode_blocks(documents, vocabulary, id_col, text_col, block_bytes)
    row_schema = (
        f"row struct<id: {_get_id_type(blocks)}, n_tokens: long, ids_sha256: string>"
    )
    return _decode_rows(
        blocks, row_schema, assemble_with_stats, vocabulary
    ).withColumnRenamed("id", id_col)


def _decode_rows(
    df: DataFrame,
    row_schema: str,
    read_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    vocabulary: TiktokenVocabulary,
) -> DataFrame:
    """Apply ``read_rows`` to ``df`` and replace each resulting row's token ids with their decoded bytes."""
    lookups = map_batches(
        df,
        f"token int, {row_schema}, ids binary",
        lambda batches: _emit_token_lookups(read_rows(batches)),
    )
    joined = lookups.join(
        build_token_table(df.sparkSession, vocabulary), "token", "left"
    )
    return map_batches(joined, f"{row_schema}, decoded binary", _assemble_bytes).select(
        "row.*", "decoded"
    )


def _emit_token_lookups(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Yield rows with their ids packed, preceded by one lookup row per ``token`` the task has not seen yet."""
    seen_tokens = pa.array([], pa.int32())
    for rows, token_lists in (
        (rows[part], ids[part])
        for rows, ids in batches
        for part in slices(ids, _IDS_PER_CHUNK)
    ):
        flat_ids = token_lists.flatten()
        tokens = flat_ids.unique().drop_null()
        new_tokens = tokens.filter(pc.invert(pc.is_in(tokens, seen_tokens)))
        seen_tokens = pa.concat_arrays([seen_tokens, new_tokens])
        yield new_tokens, pa.nulls(len(new_tokens), rows.type), pa.nulls(
            len(new_tokens), pa.binary()
        )
        is_valid = flat_ids.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        yield pa.nulls(len(rows), pa.int32()), rows, to_binary(
            flat_ids.drop_null().to_numpy().view(np.uint8), 4 * offsets
        )


def _assemble_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assemble each row's bytes. A broadcast join preserves partitioning and order, so its lookup rows arrive first."""
    tokens = pa.array([], pa.int32())
    token_bytes = pa.array([], pa.large_binary())
    for batch in batches:
        lookups = batch.filter(batch["bytes"].is_valid())
        rows = batch.filter(batch["token"].is_null())
        tokens = pa.concat_arrays([tokens, lookups["token"]])
        token_bytes = pa.concat_arrays(
            [token_bytes, lookups["bytes"].cast(pa.large_binary())]
        )
        for part in slices(rows["ids"], 4 * _IDS_PER_CHUNK):
            packed, row_offsets = from_binary(rows["ids"][part])
            ids = np.frombuffer(packed.tobytes(), np.int32)
            indices = pc.index_in(ids, tokens)
            if indices.null_count:
                raise ValueError(
                    f"unknown id {ids[pc.index(indices.is_null(), True).as_py()]}"
                )
            data, token_offsets = from_binary(token_bytes.take(indices))
            yield rows["row"][part], to_binary(data, token_offsets[row_offsets // 4])
        pa.default_memory_pool().release_unused()
