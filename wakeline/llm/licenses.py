"""License detection as an exact set-similarity join between text blocks and templates.

Words are ranked by corpus frequency, rarest first. To meet a template's containment threshold, a block must
contain one of the template's rarest words (prefix filter), enough vocabulary words overall (length filter),
and enough words ranked after the last prefix match (positional filter). These filters produce no false
negatives; see Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection".

A template's *stride* is its word count rounded up to a power of two, with a minimum of 8. Blocks start at
every multiple of the stride and are two strides long, so any template-length passage fits within one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import rows_to_lists, to_lists
from wakeline.llm.license_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from wakeline.llm.tasks import (
    Columns,
    map_batches,
    slices,
    create_lookup_table,
    text_or_empty,
    with_computed_columns,
)
from wakeline.llm.words import ALPHANUMERIC, WordSpans
from wakeline.plans.scratch import materialize

_MIN_STRIDE = 8
_TEMPLATE_INDEX_SCHEMA = "template int, label string, verbatim boolean, stride int, needed int, phrase array<int>, wanted array<int>"
_BLOCKS_SCHEMA = (
    "n_words long, blocks array<struct<stride: int, start: long, words: array<int>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *NOTICE_TEMPLATES),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and license ``matches``, with matches sorted by start offset.

    Each match has zero-based ``start`` and ``end`` word offsets, the ``template`` index, the template's
    ``label`` and the ``containment`` score. Verbatim templates produce one match per occurrence; other
    templates produce one per matching block. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased.

    Null text is treated as empty and has no words or matches. Null ids and duplicate rows are scanned like
    any other row. Other columns are ignored, and empty input produces an empty result.
    """
    if not templates:
        raise ValueError("there is no template to scan for")
    texts = documents.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    vocabulary = _sort_words_by_frequency(
        texts, sorted({word for template in templates for word in template.words})
    )
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    entries = [
        _index_template(template_id, template, ranks)
        for template_id, template in enumerate(templates)
    ]

    # For each stride, a mask of the ranks in any template's prefix. The last element covers unknown words (-1).
    in_prefix = {entry["stride"]: np.zeros(len(ranks) + 1, bool) for entry in entries}
    for entry in entries:
        in_prefix[entry["stride"]][
            entry["wanted"][: len(entry["wanted"]) - entry["needed"] + 1]
        ] = True
    split_blocks = partial(
        _split_into_blocks, vocabulary=pa.array(vocabulary), in_prefix=in_prefix
    )
    scanned = with_computed_columns(
        texts, F.col("text"), _BLOCKS_SCHEMA, split_blocks
    ).drop("text")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    template_lookup = create_lookup_table(
        documents.sparkSession,
        _TEMPLATE_INDEX_SCHEMA,
        [[entry[name] for entry in entries] for name in entries[0]],
    )
    matches = _verify_candidates(
        _find_candidates(
            scanned.select("row", "n_words", F.inline("blocks")), template_lookup
        ),
        template_lookup,
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _sort_words_by_frequency(texts: DataFrame, words: list[bytes]) -> list[bytes]:
    """Sort template words by ascending corpus frequency. Other words cannot contribute to an overlap."""
    vocabulary = pa.array(words)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for batch_slice in slices(batch["text"]):
                counts += np.bincount(
                    _words(batch["text"][batch_slice]).positions_in(vocabulary) + 1,
                    minlength=len(counts),
                )
        yield np.arange(len(vocabulary)), counts[1:]

    partial_counts = map_batches(
        texts.select("text"), "word int, times long", count_words
    )
    frequency = dict(partial_counts.groupBy("word").sum("times").collect())
    return [
        words[word_id]
        for word_id in sorted(
            range(len(words)), key=lambda word_id: frequency.get(word_id, 0)
        )
    ]


def _index_template(
    template_id: int, template: LicenseTemplate, ranks: dict[bytes, int]
) -> dict:
    phrase = [ranks[word] for word in template.words]
    return {
        "template": template_id,
        "label": template.label,
        "verbatim": template.verbatim,
        "stride": max(_MIN_STRIDE, 1 << (len(phrase) - 1).bit_length()),
        "needed": math.ceil(
            Fraction(template.containment).limit_denominator(1_000_000)
            * len(set(phrase))
        ),
        "phrase": phrase,
        "wanted": sorted(set(phrase)),
    }


def _split_into_blocks(
    texts: pa.Array, vocabulary: pa.Array, in_prefix: dict[int, np.ndarray]
) -> Columns:
    """Return each text's word count and its blocks containing a prefix word, encoded as ranks (-1 if unknown)."""
    words = _words(texts)
    ranks = words.positions_in(vocabulary)
    text_indices_by_stride = []
    blocks = []
    for stride, prefix_mask in in_prefix.items():
        hits = np.flatnonzero(prefix_mask[ranks])
        text_starts = words.bounds[np.searchsorted(words.bounds, hits, "right") - 1]
        aligned_starts = hits - (hits - text_starts) % stride
        starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - stride, text_starts)
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        positions = starts[:, None] + np.arange(2 * stride)
        block_ranks = np.where(
            positions < words.bounds[text_indices + 1, None],
            ranks.take(positions, mode="clip"),
            -1,
        )
        columns = [
            np.full(len(starts), stride, np.int32),
            starts - words.bounds[text_indices],
            rows_to_lists(block_ranks),
        ]
        blocks.append(pa.StructArray.from_arrays(columns, ["stride", "start", "words"]))
        text_indices_by_stride.append(text_indices)
    text_indices = np.concatenate(text_indices_by_stride)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    return np.diff(words.bounds), to_lists(
        pa.concat_arrays(blocks).take(order), offsets
    )


def _find_candidates(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix, length and positional filters."""
    prefix_index = templates.selectExpr(
        "template",
        "stride",
        "needed",
        "size(wanted) AS wanted_size",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)",
    )
    rank_sets = blocks.withColumn(
        "held", F.array_sort(F.array_remove(F.array_distinct("words"), -1))
    )
    probes = rank_sets.select("*", F.posexplode("held").alias("held_at", "rank"))
    max_remaining_overlap = (
        F.least(
            F.size("held") - F.col("held_at"), F.col("wanted_size") - F.col("wanted_at")
        )
        - 1
    )
    return (
        probes.join(prefix_index, ["stride", "rank"])
        .filter("size(held) >= needed AND held_at <= size(held) - needed")
        .groupBy("row", "n_words", "start", "words", "template", "needed")
        .agg((F.count("*") + F.min(max_remaining_overlap)).alias("at_most"))
        .filter("at_most >= needed")
        .drop("at_most", "needed")
    )


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one ``match`` per block that meets the threshold, or per verbatim match starting in its first stride."""
    overlap = F.size(F.array_intersect("wanted", "words"))
    is_verbatim = F.col("verbatim")
    phrase_offsets = F.expr(
        "filter(sequence(0, stride - 1), at -> slice(words, at + 1, size(phrase)) = phrase)"
    )
    verified = candidates.join(templates, "template").filter(overlap >= F.col("needed"))
    verified = verified.withColumn(
        "at",
        F.explode(F.when(is_verbatim, phrase_offsets).otherwise(F.array(F.lit(0)))),
    )
    start = F.col("start") + F.col("at")
    end = F.least(
        start + F.when(is_verbatim, F.size("phrase")).otherwise(2 * F.col("stride")),
        "n_words",
    )
    containment = (overlap / F.size("wanted")).alias("containment")
    match = F.struct(
        start.alias("start"), end.alias("end"), "template", "label", containment
    )
    return verified.select("row", match.alias("match"))
