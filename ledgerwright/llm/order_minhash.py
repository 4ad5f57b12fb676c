"""Near-duplicate detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each text is represented as a sequence of word shingles. The similarity of two texts is one minus the edit distance
between their sequences divided by the longer length. For each of several hash permutations, a sketch selects the few
smallest shingles, each labelled with its occurrence number, and records their order in the text. Texts with an equal
sketch share a bucket, and the resulting clusters are identical to those from an all-pairs comparison in every bucket.

Buckets are never expanded into all their pairs. Exact duplicates are collapsed into one node. Each node is compared
with the pivot (most central member) of each of its buckets, which connects large groups of near-duplicates in linear
time. The remaining pairs span different clusters, and can only reach the threshold if they share one of their rarest
shingles (prefix filtering). A passage quoted by thousands of otherwise different documents therefore adds no pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ledgerwright.llm.alignment import banded_edit_distance
from ledgerwright.llm.bloom import BloomFilter
from ledgerwright.llm.classes import find_component_roots, with_component_roots
from ledgerwright.llm.tasks import Columns, annotate_texts, map_rows, map_texts
from ledgerwright.llm.words import (
    extend_hashes,
    mix_hashes,
    ngram_hashes,
    tokenize_whitespace,
)
from ledgerwright.operators.joins import broadcast_if_small, join_summary
from ledgerwright.sources.workspace import materialize

_BLOCK_CELLS = 1 << 20
_ROUNDING = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters: words per shingle, similarity threshold, and the number and size of sketches.

    At a similarity of 0.8, at least two thirds of the shingles of both texts are shared and in order, so a sketch of
    size 3 collides with probability of about 0.3, and all 24 sketches miss for about 2 in 10,000 pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 24
    sketch_size: int = 3

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes. A text shorter than one shingle is padded to a single shingle."""
        words = words.astype(np.int64)
        if len(words) < self.shingle_words:
            words = np.pad(words, (0, self.shingle_words - len(words)))
        return ngram_hashes(words, self.shingle_words)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return the smallest occurrence-labelled shingles under each hash permutation, in text order."""
        occurrence_hashes = hash_shingle_occurrences(shingles)
        hashes32 = (occurrence_hashes >> 32).astype(np.uint32)
        multipliers = mix_hashes(np.arange(1, self.sketches + 1)).astype(np.uint32) | 1
        positions = np.empty((self.sketches, self.sketch_size), np.intp)
        block_size = max(1, _BLOCK_CELLS // len(hashes32))
        for start in range(0, self.sketches, block_size):
            ranks = multipliers[start : start + block_size, None] * hashes32
            for i in range(self.sketch_size):
                positions[start : start + block_size, i] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = 0xFFFFFFFF
        return occurrence_hashes[np.sort(positions, axis=1)]

    def similar(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_edits = int((1 - self.threshold + _ROUNDING) * max(len(one), len(other)))
        sorted_other = np.sort(other)
        num_missing = np.count_nonzero(
            sorted_other[np.searchsorted(sorted_other[:-1], one)] != one
        )
        return (
            num_missing <= max_edits
            and banded_edit_distance(one, other, max_edits) is not None
        )

    def within_reach(self, part: str, whole: str) -> Column:
        """Return a predicate for whether ``part`` matching shingles out of ``whole`` would meet the threshold."""
        return expr(part) >= (self.threshold - _ROUNDING) * expr(whole)


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return mix_hashes(mix_hashes(shingles))
    prior_counts = np.empty_like(shingles)
    prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
        len(sorted_shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return mix_hashes(extend_hashes(shingles, prior_counts))


def _hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on whitespace and return the 32-bit hashes of its lowercased words."""
    words = tokenize_whitespace(texts)
    hashes = words.respelled(pc.utf8_lower(words.vocabulary)).hashes().astype(np.int32)
    return [hashes[start:stop] for start, stop in pairwise(words.offsets.tolist())]


def _text_digest() -> Column:
    return expr("substring(unhex(sha2(coalesce(string(text), ''), 256)), 1, 16)")


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        sequences = [method.shingles(words) for words in _hashed_words(texts)]
        sketches = np.array([method.sketch(shingles) for shingles in sequences])
        buckets = np.tile(np.arange(method.sketches), len(texts))
        for i in range(method.sketch_size):
            buckets = extend_hashes(buckets, sketches[:, :, i].ravel())
        offsets = np.arange(len(texts) + 1) * method.sketches
        return {
            "size": list(map(len, sequences)),
            "buckets": pa.ListArray.from_arrays(offsets, buckets),
        }

    keyed_docs = docs.select("doc_id", _text_digest().alias("digest"), "text")
    return annotate_texts(
        keyed_docs, sketch_batch, "size int, buckets array<long>", ["doc_id", "digest"]
    )


def _filter_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one node, with the bucket size in ``members``."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    colliding_buckets = (
        node_buckets.groupBy("bucket")
        .agg(expr("count(*) AS members"))
        .where("members > 1")
    )
    return join_summary(node_buckets, colliding_buckets, ["bucket"])


def _with_pivots(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each member's ``size`` and its bucket's ``pivot``, the member with the largest sum of bucket sizes."""
    members = members.join(candidates.select("node", "size", "company"), "node")
    pivots = members.groupBy("bucket").agg(
        expr("max(struct(company, node, size)) AS pivot")
    )
    return join_summary(members, pivots, ["bucket"])


def _load_node_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Load the hashed ``words`` of the candidate nodes. A Bloom filter avoids tokenizing or shuffling other texts."""
    candidate_filter = BloomFilter.of(candidates, "xxhash64(digest)")

    def pack_words(texts: pa.Array, batch: pa.RecordBatch) -> Columns:
        matches = candidate_filter.find(batch["key"].to_numpy())
        packed_words = [words.tobytes() for words in _hashed_words(texts.take(matches))]
        return {"digest": batch["digest"].take(matches), "words": packed_words}

    keyed_docs = docs.select(_text_digest().alias("digest"), "text").withColumn(
        "key", xxhash64("digest")
    )
    packed_df = map_texts(
        keyed_docs, pack_words, "digest binary, words binary"
    ).distinct()
    return packed_df.join(candidates, "digest").select("node", "buckets", "words")


def _verify(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the candidate pairs that share a bucket and meet the similarity threshold."""

    def filter_similar(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if method.similar(
                *(
                    method.shingles(np.frombuffer(row[side], np.int32))
                    for side in ("one", "other")
                )
            ):
                yield {"src": row["src"], "dst": row["dst"]}

    pairs_with_words = (
        pairs.distinct()
        .join(words.toDF("src", "src_buckets", "one"), "src")
        .join(words.toDF("dst", "dst_buckets", "other"), "dst")
        .where("arrays_overlap(src_buckets, dst_buckets)")
    )
    return map_rows(
        pairs_with_words.select("src", "dst", "one", "other"),
        filter_similar,
        "src long, dst long",
    )


def _find_cross_cluster_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another cluster, each with its cluster root (``leader``)."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(leader) < max(leader) AS mixed"))
        .where("mixed")
    )
    return (
        join_summary(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "leader")
        .distinct()
    )


def _prefix_filter_shingles(
    nodes: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return each node's prefix shingles, at least one of which any similar text in another cluster must contain.

    Shingles that occur in the same set of nodes are grouped under one hash, ``holders``. Groups are ordered rarest
    first, and ``rest`` counts a node's shingles from that group onward. This is an upper bound on its overlap with
    any text that shares no rarer shingle.
    """

    def add_shingles(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {
                "shingles": hash_shingle_occurrences(
                    method.shingles(np.frombuffer(row["words"], np.int32))
                )
            }

    node_words = words.drop("buckets").join(nodes, "node")
    schema = "node long, leader long, shingles array<long>"
    shingle_arrays = map_rows(
        node_words, add_shingles, schema, lambda row: 2 * row["shingles"].nbytes
    )
    shingles = shingle_arrays.selectExpr(
        "node", "leader", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        expr("min(leader) < max(leader) AS mixed"),
        expr("count(*) AS frequency"),
        expr("bit_xor(xxhash64(node)) AS holders"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "holders")
    return (
        join_summary(shingles, shingle_stats.where("mixed"), ["shingle"])
        .groupBy("node", "leader", "size", "frequency", "holders")
        .count()
        .select(
            "holders",
            "node",
            "leader",
            "size",
            F.sum("count").over(frequency_window).alias("rest"),
        )
        .where(method.within_reach("rest", "size"))
    )


def _remaining_candidate_pairs(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the pairs that could still merge two clusters, without self-joining members of the largest cluster."""
    prefixes = materialize(
        _prefix_filter_shingles(
            materialize(_find_cross_cluster_nodes(members), "contested"), words, method
        ),
        "rarest",
    )
    cluster_sizes = prefixes.groupBy("holders", "leader").count()
    largest_clusters = cluster_sizes.groupBy("holders").agg(
        expr("max(struct(count, leader)).leader AS largest")
    )
    smaller_cluster_nodes = join_summary(prefixes, largest_clusters, ["holders"]).where(
        "leader <> largest"
    )
    return (
        smaller_cluster_nodes.select(
            "holders", "largest", struct("node", "leader", "size", "rest").alias("own")
        )
        .join(prefixes, "holders")
        .where("leader = largest OR own.leader < leader")
        .where(method.within_reach("least(own.rest, rest)", "greatest(own.size, size)"))
        .selectExpr("own.node AS src", "node AS dst")
    )


def _cluster_near_duplicates(
    docs: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the cluster root (``leader``) of each node that has a near-duplicate."""
    members = materialize(_filter_colliding_buckets(nodes), "members")
    centrality = members.groupBy("node").agg(expr("sum(members) AS company"))
    candidates = materialize(nodes.join(centrality, "node"), "candidates")
    words = materialize(_load_node_words(docs, candidates), "words")

    non_pivots = materialize(
        _with_pivots(members, candidates).where("node <> pivot.node"), "pivots"
    )
    pivot_pairs = non_pivots.where(
        method.within_reach("least(size, pivot.size)", "greatest(size, pivot.size)")
    )
    roots = find_component_roots(
        _verify(
            pivot_pairs.selectExpr("node AS src", "pivot.node AS dst"), words, method
        )
    )

    remaining_pairs = _remaining_candidate_pairs(
        with_component_roots(non_pivots.where("members > 2"), roots), words, method
    )
    new_edges = materialize(_verify(remaining_pairs, words, method), "links")
    return (
        roots if new_edges.isEmpty() else find_component_roots(new_edges.union(roots))
    )


def _build_dedup_decisions(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and text ``digest``, and a keep/drop decision per digest in multi-row clusters."""
    sketches = materialize(_compute_sketches(docs, method), "sketches")
    nodes = sketches.groupBy("digest", "size", "buckets").agg(
        expr("min(doc_id) AS id"), expr("count(*) AS rows")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    clustered_nodes = with_component_roots(
        nodes.drop("buckets"), _cluster_near_duplicates(docs, nodes, method)
    )
    clusters = clustered_nodes.groupBy("leader").agg(
        expr("min(struct(id IS NULL, id, digest)) AS keeper"),
        expr("sum(rows) AS class_size"),
    )
    decisions = join_summary(
        clustered_nodes, clusters.where("class_size > 1"), ["leader"]
    ).selectExpr(
        "digest",
        "keeper.id AS class_id",
        "class_size",
        "digest = keeper.digest AS kept_text",
    )
    return sketches.select("doc_id", "digest"), broadcast_if_small(
        materialize(decisions, "decisions")
    )


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept`` flag.

    Whole texts are compared, ignoring case and whitespace differences. Null, empty and blank texts form one cluster,
    and other texts shorter than a shingle only match texts with the same words. Duplicate input rows each produce an
    identical output row. Rows with the same id but different texts are evaluated independently. A row with a null id
    is kept only if every id in its cluster is null.
    """
    doc_digests, decisions = _build_dedup_decisions(docs, method)
    return doc_digests.join(decisions, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1L) AS class_size",
        "class_size IS NULL OR kept_text AND doc_id <=> class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`find_near_duplicates`."""
    _, decisions = _build_dedup_decisions(docs, method)
    keyed_docs = docs.select(struct("*").alias("row"), _text_digest().alias("digest"))
    representatives = keyed_docs.join(decisions.where("kept_text"), "digest").where(
        "row.doc_id <=> class_id"
    )
    deduplicated = representatives.dropDuplicates(["digest"])
    return (
        keyed_docs.join(decisions, "digest", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
