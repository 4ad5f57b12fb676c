"""Find near-duplicate embeddings within each label using an inverted multi-index and exact verification.

Identical vectors are collapsed into one node. Each node is compared with the residents (the nodes assigned to a cell)
of its home cell and of nearby cells with a higher id, so no pair is compared twice. Neighbouring cells are grouped into
a zone for the shuffle, and a vector is sent once to each zone in which it probes a cell. Oversized zones are split into
blocks, and each pair of blocks forms a tile that is processed by one task. A task returns a link count and one edge per
node, never the full list of pairs. Results are joined back to the input rows on a fingerprint, so no vector is shuffled
after the comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from ledgerwright.llm.classes import find_component_roots, with_component_roots
from ledgerwright.llm.multi_index import MultiIndex
from ledgerwright.llm.tasks import Columns, map_batches, map_groups
from ledgerwright.operators.joins import broadcast_if_small, join_summary
from ledgerwright.sources.workspace import materialize

_IS_VALID_EMBEDDING = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

# Fraction of a block filled by the residents of an average-density zone. The rest is left for probes from other zones.
_RESIDENT_SHARE = 1 / 8
_MATMUL_BATCH_ROWS = 128


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Cosine similarity threshold, target recall and index sizing for embedding deduplication.

    The codebooks are trained on at most ``sample_rows`` vectors, sampled by hash; all vectors are indexed. The number
    of centroids targets ``cell_rows`` vectors per cell in the largest label, capped at one per 20 sample rows.
    A task holds at most two blocks of about ``block_rows`` vectors each; the block size does not affect the result.
    """

    threshold: float = 0.98
    target_recall: float = 0.999
    sample_rows: int = 20_000
    cell_rows: int = 32
    block_rows: int = 4096


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and vector. The validity flag is included because hashing skips nulls."""
    hashes = [
        xxhash64(lit(salt), expr(_IS_VALID_EMBEDDING), "label", "embedding")
        for salt in (1, 2)
    ]
    return struct(*hashes).alias("fingerprint")


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """The vectors in double precision and of length 1, then cut or filled with zeros to one dimension."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), max(dimension, sizes.max())))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimension]


def _fit_index(
    nodes: DataFrame, config: EmbeddingDedupConfig
) -> tuple[MultiIndex, int]:
    """Fit the index on a sample and return it with the number of cells per zone."""
    largest_group = nodes.groupBy("label", size("embedding").alias("dimension")).count()
    largest_group = largest_group.orderBy(desc("count"), "dimension").first()
    if largest_group is None:
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1)))), 1
    node_hashes = nodes.select("node", xxhash64("label", "embedding").alias("lot"))
    sampled_nodes = node_hashes.orderBy("lot").limit(config.sample_rows)
    sample = (
        nodes.join(broadcast(sampled_nodes), "node")
        .select("lot", "embedding")
        .toArrow()
        .sort_by("lot")
    )
    num_centroids = math.ceil(
        min(
            math.sqrt(largest_group["count"] / config.cell_rows),
            config.sample_rows / 20,
        )
    )
    vectors = _normalize_vectors(sample["embedding"], largest_group["dimension"])
    cells_per_zone = math.ceil(
        _RESIDENT_SHARE * config.block_rows * num_centroids**2 / largest_group["count"]
    )
    return (
        MultiIndex.fit(vectors, num_centroids, config.threshold, config.target_recall),
        cells_per_zone,
    )


def _assign_probe_cells(
    nodes: DataFrame, index: MultiIndex, cells_per_zone: int
) -> DataFrame:
    """Return one row per node and ``zone``, with the ``cells`` probed there and whether they include its ``home``."""
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), 1024):
            chunk = batch.slice(start, 1024)
            nearby_cells = broadcast_index.value.cells(
                _normalize_vectors(chunk["embedding"], broadcast_index.value.dimension)
            )
            probe_cells = [
                [cell for cell in cells if cell >= cells[0]] for cells in nearby_cells
            ]
            yield {name: chunk[name] for name in chunk.column_names} | {
                "cells": probe_cells
            }

    vectors = nodes.select("node", "label", "embedding", "copies")
    assigned = map_batches(
        vectors,
        assign_cells,
        vectors.withColumn("cells", lit(None).cast("array<int>")).schema,
    )
    zone_expr = f"cell - cell % {index.width} % {cells_per_zone}"
    return (
        materialize(assigned, "routes")
        .select(
            "*",
            posexplode(expr(f"array_distinct(transform(cells, cell -> {zone_expr}))")),
        )
        .selectExpr(
            *vectors.columns,
            "size(embedding) AS dimension",
            "col AS zone",
            "pos = 0 AS resident",
            "cells[0] AS home",
            f"filter(cells, cell -> {zone_expr} = col) AS cells",
        )
    )


def _replicate_to_tiles(probes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each probe row to the block pairs (``low``, ``high``) of its zone in which it must be compared.

    Residents are hashed into the first blocks and non-residents into the rest, except that a small zone is a single
    block. Non-residents need not be compared with each other, so a zone without residents produces no tiles.
    """
    zone_keys = ["label", "dimension", "zone"]
    block_counts = (
        probes.groupBy(*zone_keys)
        .agg(expr("count_if(resident) AS residents"), expr("count(*) AS members"))
        .where("residents > 0 AND members > 1")
        .selectExpr(
            *zone_keys,
            f"ceil(residents / {block_rows}) AS own_blocks",
            f"if(members <= {block_rows}, 0, ceil((members - residents) / {block_rows})) AS guest_blocks",
        )
    )
    block_expr = """if(resident OR guest_blocks = 0,
        pmod(xxhash64(node), own_blocks), own_blocks + pmod(xxhash64(node), guest_blocks))"""
    return (
        probes.join(broadcast_if_small(materialize(block_counts, "zones")), zone_keys)
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0, own_blocks + if(resident, guest_blocks, 0) - 1))"
            ),
        )
        .selectExpr(
            *probes.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges (``left``, ``right``) into ``roots`` and return the smallest index in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        for _ in range(len(roots).bit_length()):
            roots = roots[roots]
    return roots


def _iter_candidate_batches(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each cell's residents, paired with the rows of the tile's other block that probe that cell."""
    home, block, is_resident = (
        tile[name].to_numpy() for name in ("home", "block", "resident")
    )
    probe_rows = pc.list_parent_indices(tile["cells"]).to_numpy()
    probe_cells = pc.list_flatten(tile["cells"]).to_numpy()
    blocks = tile["low"][0].as_py(), tile["high"][0].as_py()
    for cell, (resident_block, query_block) in product(
        np.unique(home[is_resident]), {blocks, blocks[::-1]}
    ):
        residents = np.flatnonzero((home == cell) & (block == resident_block))
        queries = probe_rows[(probe_cells == cell) & (block[probe_rows] == query_block)]
        for start in range(0, len(residents), _MATMUL_BATCH_ROWS):
            yield residents[start : start + _MATMUL_BATCH_ROWS], queries[
                (home[queries] != cell) | (queries > residents[start])
            ]


def _compare_tile(tile: pa.Table, threshold: float) -> Columns:
    """Return the tile's linked nodes, each with its count of linked rows and its local component root, ``anchor``."""
    tile = tile.sort_by("node").combine_chunks()
    node_ids, copies, home = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _normalize_vectors(tile["embedding"], tile["dimension"][0].as_py())
    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    for residents, queries in _iter_candidate_batches(tile):
        is_candidate = (home[queries] != home[residents[0]]) | (
            residents[:, None] < queries
        )
        is_match = is_candidate & (vectors[residents] @ vectors[queries].T >= threshold)
        link_counts[residents] += is_match @ copies[queries]
        link_counts[queries] += copies[residents] @ is_match
        left, right = np.nonzero(is_match & (roots[residents, None] != roots[queries]))
        roots = _union_components(roots, residents[left], queries[right])
    has_links = link_counts > 0
    return {
        "node": node_ids[has_links],
        "links": link_counts[has_links],
        "anchor": node_ids[roots[has_links]],
    }


def deduplicate_embeddings(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of (``vec_id``, ``embedding``, ``label``).

    Two rows can be linked if they have the same label and their cosine similarity is at least the threshold. Each
    connected component is identified by its smallest id, and that vector is kept. A row has no links if its label is
    null, or its vector is null, empty, all zeros or contains a null or non-finite element. Vectors of different
    dimensions are never linked. Duplicate rows each yield an output row and count as links of each other. Rows with a
    null id are linked as usual but never kept.
    """
    input_df = embeddings.select("vec_id", "label", "embedding")
    grouped = input_df.where(_IS_VALID_EMBEDDING).groupBy("label", "embedding")
    nodes = grouped.agg(expr("min(vec_id) AS id"), expr("count(*) AS copies"))
    nodes = materialize(
        nodes.select("*", _fingerprint(), monotonically_increasing_id().alias("node")),
        "vectors",
    )

    tiles = _replicate_to_tiles(
        _assign_probe_cells(nodes, *_fit_index(nodes, config)), config.block_rows
    )
    tile_keys = ["label", "dimension", "zone", "low", "high"]
    matches = map_groups(
        tiles,
        tile_keys,
        lambda tile: _compare_tile(tile, config.threshold),
        "node long, links long, anchor long",
    )
    matches = materialize(matches, "neighbours")

    roots = find_component_roots(
        matches.where("node <> anchor")
        .selectExpr("node AS src", "anchor AS dst")
        .distinct()
    )
    nodes_with_roots = with_component_roots(
        nodes.select("node", "fingerprint", "id", "copies"), roots
    )
    component_ids = nodes_with_roots.groupBy("leader").agg(expr("min(id) AS first_id"))
    link_counts = matches.groupBy("node").agg(expr("sum(links) AS links"))
    results = join_summary(nodes_with_roots, component_ids, ["leader"]).join(
        link_counts, "node", "left"
    )
    return (
        input_df.select("vec_id", _fingerprint())
        .join(results, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0L) + coalesce(copies - 1, 0L) AS n_links",
            "coalesce(first_id, vec_id) AS component_id",
            "coalesce(vec_id = coalesce(first_id, vec_id), false) AS kept",
        )
    )
