"""Mix sources according to target weights, in fixed-size token blocks.

Each source's documents are shuffled and packed contiguously into blocks. Each output shard samples the
number of slots to allocate to each source; a source's n-th slot is assigned the n-th block in that
source's pseudorandom permutation. Slots and blocks are then joined on the block index. Planning uses
only token counts; the tokens are not extracted until a caller requests them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import concat_ranges, splitmix64
from wakeline.llm.tasks import Columns, map_batches, create_lookup_table, text_or_empty
from wakeline.plans.joins import salted_lookup_join, get_shuffle_partitions
from wakeline.plans.running import with_running_aggregates
from wakeline.plans.scratch import materialize

MAX_SOURCES = 100_000
"""Limit on the number of sources, as they are held on the driver with their weights. Exceeding it raises an error."""
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACING_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_FEISTEL_ROUNDS = 4

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
"""A source-to-weight mapping (default 0), or a function from all sources (code point order, null last) to weights."""


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    weights, caps = list(map(Fraction, weights)), [
        Fraction(max_epochs) * size for size in sizes
    ]
    targets = [Fraction(0)] * len(sizes)
    remaining_budget = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            caps[source], remaining_budget * weights[source] / remaining_weight
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    value = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        mask = (np.uint64(1) << half_bits[pending]) - np.uint64(1)
        high = value[pending] >> half_bits[pending]
        low = value[pending] & mask
        round_key = key[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = splitmix64(round_key)
            high, low = low, high ^ splitmix64(low ^ round_key) & mask
        value[pending] = high << half_bits[pending] | low
        pending = pending[value[pending] >= size[pending]]
    return value.astype(np.int64)


def compute_shard_counts(
    shard: int, quotas: np.ndarray, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards and in this shard.

    The shard range is bisected repeatedly, sampling the first half's counts from a multinomial over the
    range's counts. Draws that exceed a source's available slots are resampled, so the counts sum exactly
    to the quotas and each shard can be computed independently.
    """
    start = 0
    end = -(-int(quotas.sum()) // shard_blocks)
    preceding_counts = np.zeros_like(quotas)
    counts = quotas
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = np.zeros_like(quotas)
        while num_unassigned := (middle - start) * shard_blocks - left_counts.sum():
            available = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(num_unassigned, available / available.sum()), available
            )
        if shard < middle:
            end, counts = middle, left_counts
        else:
            start = middle
            preceding_counts = preceding_counts + left_counts
            counts = counts - left_counts
    return preceding_counts, counts


def _assign_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    token_budgets: np.ndarray,
    block_size: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of tokens used (``length``)."""
    blocks_per_epoch = -(-sizes // block_size)
    full_blocks = sizes // block_size
    full_epochs, remaining_tokens = np.divmod(token_budgets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch + -(-remaining_tokens // block_size)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            preceding_counts, counts = compute_shard_counts(
                shard, quotas, shard_blocks, seed
            )
            source = np.repeat(np.arange(len(counts)), counts)
            epoch, index_in_epoch = np.divmod(
                concat_ranges(preceding_counts, counts), blocks_per_epoch[source]
            )
            # A source's trailing partial block comes last in each epoch and is not permuted.
            block = index_in_epoch.copy()
            is_full = index_in_epoch < full_blocks[source]
            key = splitmix64(splitmix64(source << 32 | epoch) + np.uint64(seed))
            block[is_full] = permute(
                index_in_epoch[is_full], full_blocks[source][is_full], key[is_full]
            )
            available_tokens = (
                np.minimum(sizes[source], token_budgets[source] - epoch * sizes[source])
                - index_in_epoch * block_size
            )
            slot = np.random.default_rng([seed, shard]).permutation(len(source))
            yield np.full(len(source), shard), slot, source, epoch, block, np.minimum(
                available_tokens, block_size
            )

    shards = spark.range(-(-int(quotas.sum()) // shard_blocks))
    return map_batches(
        shards,
        "shard long, slot int, source_number int, epoch int, block long, length int",
        assign_blocks,
    )


def _row_key(id_col: str, source_col: str, text_col: str) -> Column:
    """Build a composite key of id, source and text hash to distinguish documents that share an id."""
    source = F.col(source_col).cast("string")
    return F.struct(
        F.col(id_col).alias("id"),
        source.alias("source"),
        F.xxhash64(text_col).alias("hash"),
    )


def _slice_tokens(tokens: Column, spans_col: str) -> Column:
    """Return each span's tokens. Binding the tokens to a lambda variable avoids re-tokenizing for every span."""
    return F.transform(
        F.array(tokens),
        lambda bound_tokens: F.transform(
            spans_col, lambda span: F.slice(bound_tokens, span.start + 1, span.length)
        ),
    )[0]


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan that assigns document spans to output slots.

    ``spans`` has one row per document span in a slot: ``shard``, ``slot``, ``position`` in the slot,
    ``epoch``, the document's ``key`` and ``offset`` in its source, and ``start`` and ``length`` in tokens.
    """

    documents: DataFrame
    layout: DataFrame
    spans: DataFrame
    id_col: str
    source_col: str
    text_col: str

    def usage(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target``, tokens ``taken`` and source."""
        sampled_counts = self.spans.groupBy("key", "offset").agg(
            F.sum("length").alias("taken")
        )
        return self.layout.join(sampled_counts, ["key", "offset"], "left").select(
            F.col("key.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("key.source").alias(self.source_col),
        )

    def _with_rows(self, *span_fields: str) -> DataFrame:
        """Return the input ``row`` and its sorted ``spans`` for each document and epoch."""
        spans = F.sort_array(
            F.collect_list(F.struct("start", "length", *span_fields))
        ).alias("spans")
        grouped_spans = self.spans.groupBy("key", "offset", "epoch", "size").agg(
            spans, F.sum("length").alias("taken")
        )
        # Cast to the exact type of the materialized keys, or the join would shuffle the texts a second time.
        key = _row_key(self.id_col, self.source_col, self.text_col).cast(
            self.layout.schema["key"].dataType
        )
        rows = self.documents.select(
            key.alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        return salted_lookup_join(
            grouped_spans, rows, "key", "offset", "inner", sample_from=self.layout
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks: ``shard``, ``slot``, source, ``tokens`` and the contributing ``doc_ids``."""
        words = F.regexp_extract_all(
            F.col("row")[self.text_col], F.lit(WORD_PATTERN), 0
        )
        token_spans = self._with_rows("shard", "slot", "position").select(
            "key",
            F.inline(
                F.arrays_zip("spans", _slice_tokens(words, "spans").alias("tokens"))
            ),
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("spans.position", "key.id", "tokens"))
        ).alias("pieces")
        return (
            token_spans.groupBy(
                "spans.shard", "spans.slot", F.col("key.source").alias(self.source_col)
            )
            .agg(sorted_spans)
            .withColumns(
                {"tokens": F.flatten("pieces.tokens"), "doc_ids": F.col("pieces.id")}
            )
            .drop("pieces")
        )

    def passages(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch that samples from it.

        Fully sampled texts are unchanged. Others are replaced by their sampled spans, preserving whitespace.
        """
        text = F.col("row")[self.text_col]
        span_text = F.array_join(
            F.flatten(
                _slice_tokens(
                    F.regexp_extract_all(text, F.lit(_WORD_WITH_SPACING_PATTERN), 0),
                    "spans",
                )
            ),
            "",
        )
        sampled_text = F.when(F.col("taken") == F.col("size"), text).otherwise(
            span_text
        )
        return (
            self._with_rows()
            .select(F.col("row").withField(self.text_col, sampled_text).alias("row"))
            .select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    block_size: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, using each token at most ``max_epochs`` times.

    Tokens are words delimited by ASCII whitespace. Each source contributes exactly its target token count,
    rounded down. Blocks are full except for the last of an epoch and the last of a source. The plan is
    deterministic for the same rows and ``seed``, regardless of row order or partitioning.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Long texts
    span multiple blocks. Rows with null ids and duplicate rows count as separate documents. When rows have
    the same id, source and text, an arbitrary one supplies the other columns, which may have any name.
    Empty input produces an empty mix.
    """
    if min(block_size, shard_blocks) < 1 or min(share, max_epochs, seed) < 0:
        raise ValueError(
            "blocks and shards need a positive size; share, epochs and seed cannot be negative"
        )
    spark = documents.sparkSession
    token_count = F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    keyed = documents.select(
        _row_key(id_col, source_col, text_col).alias("key"), token_count.alias("size")
    )
    document_sizes = materialize(keyed)

    tokens_by_source = dict(
        document_sizes.groupBy("key.source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(tokens_by_source) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(tokens_by_source, key=lambda name: (name is None, name))
    sizes = [tokens_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(source_weights) != len(names) or any(
        weight < 0 for weight in source_weights
    ):
        raise ValueError("every source needs a weight that is not negative")
    targets = compute_capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), max_epochs
    )
    sources = create_lookup_table(
        spark,
        "source_number int, name string, source_size long, target double",
        [np.arange(len(names)), names, sizes, list(map(float, targets))],
    )

    shuffled = document_sizes.join(
        sources, F.col("key.source").eqNullSafe(F.col("name"))
    )
    shuffled = shuffled.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    block_bits = 64 - get_shuffle_partitions(documents).bit_length()
    packed = with_running_aggregates(
        shuffled,
        ["source_number"],
        "draw",
        {"end": (F.sum, "size")},
        block_bits=block_bits,
    )
    layout = materialize(
        packed.withColumn("offset", F.col("end") - F.col("size")).drop(
            "name", "draw", "end"
        )
    )

    token_budgets = np.array(list(map(math.floor, targets)), np.int64)
    slots = _assign_slots(
        spark, np.array(sizes, np.int64), token_budgets, block_size, shard_blocks, seed
    )
    return MixPlan(
        documents,
        layout,
        _build_spans(slots, layout, block_size),
        id_col,
        source_col,
        text_col,
    )


def _build_spans(slots: DataFrame, layout: DataFrame, block_size: int) -> DataFrame:
    """Pack documents into blocks, join the blocks to slots, and clip each document to its slot."""
    block_indices = F.expr(
        f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
    )
    blocks = (
        layout.filter("size > 0")
        .withColumn("block", F.explode(block_indices))
        .groupBy("source_number", "block")
        .agg(F.collect_list(F.struct("key", "offset", "size")).alias("documents"))
    )
    # Force a sort-merge join: Spark would estimate the size of slots from the few shard ids and broadcast it.
    slot_documents = (
        slots.hint("merge")
        .join(blocks, ["source_number", "block"])
        .select("*", F.inline("documents"))
    )
    block_start = F.col("block") * block_size
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + F.col("length"))
    return slot_documents.filter(start < end).select(
        "shard",
        "slot",
        (start - block_start).cast("int").alias("position"),
        "epoch",
        "key",
        "offset",
        "size",
        (start - F.col("offset")).cast("int").alias("start"),
        (end - start).cast("int").alias("length"),
    )
