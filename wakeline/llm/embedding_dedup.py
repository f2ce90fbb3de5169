"""Near-duplicate embedding detection by cosine similarity, using a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated into one *node*. Each node is a member of one inverted list and probes
every list whose boundary is close enough for a link to cross it. Table lookups shortlist candidate pairs,
allowing for each member's quantisation error to avoid false negatives, and the candidates are verified in
double precision. Lists are packed into *bundles*, and a query is sent to a bundle once no matter how many
of its lists it probes. Bundles are split into tiles of bounded size.
Nodes within half the threshold angle of their list's centroid form its *core*. They are all linked to each
other without being compared, so a tight cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    from_lists,
    from_binary,
    offsets_to_row_indices,
    rows_to_binary,
    to_lists,
    to_matrix,
)
from wakeline.llm.components import (
    LINK_STATS_SCHEMA,
    assign_clusters,
    compute_link_stats,
)
from wakeline.llm.product_quantiser import (
    ProductQuantiser,
    choose_num_subspaces,
    normalise_rows,
)
from wakeline.llm.tasks import (
    Columns,
    explode_range,
    hash_sample,
    map_batches,
    map_tiles,
)
from wakeline.llm.vectors import get_count_and_dimension, clean_vectors
from wakeline.plans.scratch import materialize, materialize_result

_POINTS_PER_LIST = 16
_COMPONENTS_PER_BLOCK = 1 << 20
_MAX_BLOCK_NODES = 8192
_NODES_PER_BATCH = 1024
# Approximate per-pair speedup of a matrix multiplication over row-wise dot products.
_DENSE_SPEEDUP = 64
_COSINE_TOLERANCE = 1e-9
# Bundles are assigned to tasks round-robin, with the tiles of one bundle offset by a large prime.
_TILE_STRIDE = 7919


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per ``id``, with ``vector`` set to null if it is invalid or all zeros."""
    vectors = clean_vectors(df, id_col, vector_col)
    return vectors.withColumn(
        "vector", F.when(F.exists("vector", lambda x: x != 0), F.col("vector"))
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 1.0,
    sample_size: int = 32_768,
    subspaces: int | None = None,
    block_nodes: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, with no false positives.

    Returns one row per integer id: ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id in its connected component), ``kept`` (whether that is the row's own id) and ``n_copies``.

    The index is trained on at most ``sample_size`` distinct vectors, then populated with all of them. The
    number of lists is about the square root of the distinct vector count, capped at a sixteenth of the sample.
    By default every link is found regardless of the sample, which takes quadratic time on unclustered data.
    A ``recall`` below 1 probes fewer lists and finds about that fraction of the pairs right at the threshold,
    as estimated on vectors held out of the sample; see :func:`measure_recall`. By default there is one subspace
    per 8 dimensions, so the codes also prune high-dimensional vectors, and a block holds about a million
    vector components.

    Vectors that are null, zero or have a null or non-finite component are never linked. Shorter vectors
    are zero-padded. Null ids are dropped and duplicate ids count once. Other columns are
    ignored, and empty input gives an empty result.
    """
    sizes = (sample_size, subspaces, block_nodes)
    if not (0 < threshold <= 1 and 0 < recall <= 1) or any(
        size is not None and size < 1 for size in sizes
    ):
        raise ValueError(
            "threshold and recall must be in (0, 1], and all sizes positive"
        )
    vectors = _prepare_vectors(df, id_col, vector_col)

    def build_link_stats(nodes: DataFrame) -> DataFrame:
        count, dimension = get_count_and_dimension(nodes)
        if not count:
            return df.sparkSession.createDataFrame([], LINK_STATS_SCHEMA)
        sample = (
            hash_sample(nodes, "node", count, sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
        sample = normalise_rows(to_matrix(sample.combine_chunks(), dimension))
        num_lists = max(1, min(math.isqrt(count), len(sample) // _POINTS_PER_LIST))
        quantiser = ProductQuantiser.fit(
            sample,
            num_lists,
            subspaces or choose_num_subspaces(dimension),
            threshold,
            recall,
        )
        block_size = block_nodes or min(
            max(_COMPONENTS_PER_BLOCK // dimension, _NODES_PER_BATCH), _MAX_BLOCK_NODES
        )
        return materialize(
            _search_index(
                materialize(_build_index(nodes, quantiser, threshold)),
                quantiser,
                threshold,
                block_size,
            )
        )

    def find_components() -> DataFrame:
        digest = F.when(
            F.col("vector").isNotNull(),
            F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")),
        )
        members = materialize(vectors.withColumn("digest", digest))
        nodes = materialize(
            members.dropna()
            .groupBy("digest")
            .agg(
                F.min("id").alias("node"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        return assign_clusters(
            members.drop("vector"), nodes.drop("vector"), build_link_stats(nodes)
        )

    clusters = materialize_result(df.sparkSession, find_components)
    return clusters.selectExpr(
        f"id AS `{id_col}`", "n_links", "class_id AS component_id", "kept", "n_copies"
    )


def _build_index(
    nodes: DataFrame, quantiser: ProductQuantiser, threshold: float
) -> DataFrame:
    """Add each node's probed lists (``probes``), PQ ``codes``, quantisation ``error`` and ``core`` flag."""
    min_core_cosine = math.sqrt((1 + threshold) / 2) + _COSINE_TOLERANCE
    unit_centroids = normalise_rows(quantiser.centres.astype(np.float64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = normalise_rows(to_matrix(batch["vector"], unit_centroids.shape[1]))
            probed_cells, offsets = quantiser.probes(points)
            cells = probed_cells[offsets[:-1]]
            codes, error = quantiser.encode(points, cells)
            in_core = (points * unit_centroids[cells]).sum(axis=1) >= min_core_cosine
            yield *batch.columns, to_lists(probed_cells, offsets), rows_to_binary(
                codes
            ), error, in_core

    input_schema = f"node long, copies long, vector {nodes.schema['vector'].dataType.simpleString()}"
    index_fields = "probes array<int>, codes binary, error float, core boolean"
    return map_batches(
        nodes.select("node", "copies", "vector"),
        f"{input_schema}, {index_fields}",
        encode,
    )


def _assign_list_bundles(
    index: DataFrame, num_lists: int, block_nodes: int
) -> tuple[list[int], list[int]]:
    """Return each list's bundle id, and the lists whose core is large enough to get a dedicated bundle."""
    list_counts = index.groupBy(F.col("probes")[0]).agg(
        F.count("*"), F.count_if("core")
    )
    bundle_by_cell = [0] * num_lists
    large_core_cells = []
    bundle = 0
    bundle_size = 0
    for cell, member_count, core_count in sorted(list_counts.collect()):
        if core_count > max(1, block_nodes // 8):
            large_core_cells.append(cell)
            bundle_by_cell[cell] = -len(large_core_cells)
            continue
        if bundle_size and bundle_size + member_count > block_nodes:
            bundle, bundle_size = bundle + 1, 0
        bundle_by_cell[cell], bundle_size = bundle, bundle_size + member_count
    return bundle_by_cell, large_core_cells


def _search_index(
    index: DataFrame, quantiser: ProductQuantiser, threshold: float, block_nodes: int
) -> DataFrame:
    """Search all inverted lists and return their link statistics."""
    bundle_by_cell, large_core_cells = _assign_list_bundles(
        index, len(quantiser.centres), block_nodes
    )
    bundle_by_cell = F.from_json(F.lit(str(bundle_by_cell)), "array<int>")
    bundles = F.array_distinct(F.transform("probes", lambda cell: bundle_by_cell[cell]))
    assignments = index.select("*", F.posexplode(bundles).alias("choice", "bundle"))
    assignments = assignments.withColumn(
        "core",
        F.col("core")
        & (F.col("choice") == 0)
        & F.col("probes")[0].isin(large_core_cells),
    )
    bundle_stats = assignments.groupBy("bundle").agg(
        F.ceil(F.count_if(~F.col("core") & (F.col("choice") == 0)) / block_nodes).alias(
            "member_blocks"
        ),
        F.ceil(F.count_if(~F.col("core")) / block_nodes).alias("query_blocks"),
        F.ceil(F.count_if("core") / block_nodes).alias("core_blocks"),
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
        F.min(F.when(F.col("core"), F.col("node"))).alias("core_root"),
    )
    # Safe to broadcast: there are fewer bundles than sampled vectors.
    assignments = assignments.join(F.broadcast(bundle_stats), "bundle")

    def assign_tiles(side_df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Replicate rows to their tiles. Core blocks are numbered last and never paired with each other."""
        node_hash = F.xxhash64("node")
        in_core = F.col("core")
        core_block = F.col(f"{side}_blocks") + F.pmod(node_hash, F.col("core_blocks"))
        block = F.when(in_core, core_block).otherwise(
            F.pmod(node_hash, F.col(f"{side}_blocks"))
        )
        num_partners = F.col(f"{other_side}_blocks") + F.when(in_core, 0).otherwise(
            F.col("core_blocks")
        )
        return side_df.withColumn(f"{side}_block", block).withColumn(
            f"{other_side}_block", explode_range(num_partners)
        )

    keys = ["bundle", "member_block", "query_block"]
    common_cols = [
        *keys,
        F.expr("query_blocks + core_blocks AS stride"),
        "node",
        "copies",
        "vector",
    ]
    bundle_probes = F.filter(
        "probes", lambda cell: bundle_by_cell[cell] == F.col("bundle")
    ).alias("probes")
    members = assign_tiles(assignments.filter("choice = 0"), "member", "query").select(
        *common_cols, "probes", "codes", "error"
    )
    queries = assign_tiles(assignments, "query", "member").select(
        *common_cols, bundle_probes, F.col("probes")[0].alias("own_cell")
    )
    partition_key = (
        F.col("bundle")
        + (F.col("member_block") * F.col("stride") + F.col("query_block"))
        * _TILE_STRIDE
    )
    tiles = members.unionByName(queries, allowMissingColumns=True)
    link_stats = map_tiles(
        tiles,
        keys,
        partition_key,
        LINK_STATS_SCHEMA,
        partial(_compare_tile, quantiser=quantiser, threshold=threshold),
    )
    return link_stats.union(
        assignments.filter("core").selectExpr(
            "node", "core_copies - copies", "core_root"
        )
    )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _NODES_PER_BATCH]
        for start in range(0, len(rows), _NODES_PER_BATCH)
    ]


def _compare_tile(
    tile: pa.RecordBatch, quantiser: ProductQuantiser, threshold: float
) -> Columns:
    is_member = tile["codes"].is_valid().to_numpy(zero_copy_only=False)
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    nodes, copies, own_cell = (
        tile[name].fill_null(0).to_numpy() for name in ("node", "copies", "own_cell")
    )
    points = normalise_rows(to_matrix(tile["vector"], quantiser.centres.shape[1]))
    probe_mask, (cells, offsets) = np.zeros(
        (len(tile), len(quantiser.centres)), bool
    ), from_lists(tile["probes"])
    probe_mask[offsets_to_row_indices(offsets), cells] = True

    link_stats = [[np.zeros(0, np.int64)] * 3]
    member_cells = cells[offsets[members]]
    for cell in np.unique(member_cells):
        for member_batch, query_batch in product(
            _split_into_batches(members[member_cells == cell]),
            _split_into_batches(queries[probe_mask[queries, cell]]),
        ):
            codes = from_binary(tile["codes"].take(member_batch))[0].reshape(
                len(member_batch), -1
            )
            errors = tile["error"].take(member_batch).to_numpy()
            left, right = np.nonzero(
                quantiser.shortlist(cell, codes, errors, points[query_batch], threshold)
            )
            # If two nodes probe each other's lists, count the pair only when the smaller id is the query.
            is_canonical = (
                nodes[query_batch[right]] < nodes[member_batch[left]]
            ) | ~probe_mask[member_batch[left], own_cell[query_batch[right]]]
            left = left[is_canonical]
            right = right[is_canonical]
            row_indices = np.append(member_batch, query_batch)
            is_linked = (
                _compute_cosines(points[member_batch], points[query_batch], left, right)
                >= threshold
            )
            link_stats.append(
                compute_link_stats(
                    nodes[row_indices],
                    copies[row_indices],
                    left[is_linked],
                    len(member_batch) + right[is_linked],
                )
            )
    return [np.concatenate(column) for column in zip(*link_stats)]


def _compute_cosines(
    members: np.ndarray, queries: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities of the candidate pairs, using a full matrix product when that is cheaper."""
    if len(left) * _DENSE_SPEEDUP > len(members) * len(queries):
        return (members @ queries.T)[left, right]
    batch_cosines = (
        np.einsum("ij,ij->i", members[left_batch], queries[right_batch])
        for left_batch, right_batch in zip(
            _split_into_batches(left), _split_into_batches(right)
        )
    )
    return np.concatenate([np.zeros(0), *batch_cosines])


def measure_recall(
    df: DataFrame,
    result: DataFrame,
    is_query: Column,
    threshold: float = 0.95,
    block_nodes: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall of ``result`` on the query rows against a brute-force search, or 1 if they have no true links.

    ``is_query`` is a predicate on the id. Results contain no false positives, so comparing counts is enough.
    """
    vectors = materialize(
        _prepare_vectors(df, id_col, vector_col)
        .dropna()
        .withColumnRenamed("id", id_col)
    )
    queries = vectors.filter(is_query)
    count, dimension = get_count_and_dimension(vectors)
    num_blocks = {
        "row": count // block_nodes + 1,
        "query": queries.count() // block_nodes + 1,
    }

    def assign_tiles(side_df: DataFrame, side: str, other_side: str) -> DataFrame:
        block = F.pmod(F.xxhash64(id_col), F.lit(num_blocks[side]))
        query_flag = F.lit(side == "query").alias("asks")
        return side_df.select(
            id_col,
            "vector",
            query_flag,
            block.alias(side),
            explode_range(num_blocks[other_side]).alias(other_side),
        )

    def count_links(tile: pa.RecordBatch) -> Columns:
        query_mask = tile["asks"].to_numpy(zero_copy_only=False)
        ids = tile[id_col].to_numpy()
        points = normalise_rows(to_matrix(tile["vector"], dimension))
        return [
            [
                (
                    (points[query_mask] @ points[~query_mask].T >= threshold)
                    & (ids[query_mask, None] != ids[~query_mask])
                ).sum()
            ]
        ]

    tiles = assign_tiles(vectors, "row", "query").unionByName(
        assign_tiles(queries, "query", "row")
    )
    partition_key = F.col("row") * num_blocks["query"] + F.col("query")
    true_link_count = (
        map_tiles(tiles, ["row", "query"], partition_key, "links long", count_links)
        .agg(F.sum("links"))
        .first()[0]
    )
    return (
        result.filter(is_query).agg(F.sum("n_links")).first()[0] / true_link_count
        if true_link_count
        else 1.0
    )
