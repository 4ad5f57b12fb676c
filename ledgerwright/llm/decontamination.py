"""Detect verbatim or edited copies of benchmark items in training documents using seed-and-align search.

An item's seeds are the word n-grams that are unlikely to occur by chance, based on corpus-wide word frequencies.
Estimating rarity from word frequencies rather than n-gram counts keeps an item detectable no matter how often it has
leaked. Candidate passages around seed matches are joined to the items on those seeds, and each distinct (passage, item)
pair is aligned once with Smith-Waterman. The search never shuffles the documents themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, row_number, size, struct, xxhash64

from ledgerwright.llm.alignment import MATCH, smith_waterman
from ledgerwright.llm.bloom import BloomFilter, anti_join_hashes
from ledgerwright.llm.tasks import Columns, annotate_texts, map_rows, map_texts
from ledgerwright.llm.words import mix_hashes, ngram_hashes, tokenize_alphanumeric
from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.sources.workspace import materialize

# Catch-all key in the word counts for words that appear in no benchmark item.
_DEFAULT_WORD_KEY = 0


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and contamination matching.

    An n-gram of length ``seed_words`` is a seed if the product of its words' relative corpus frequencies is at most
    ``max_chance``; an item's ``min_seeds`` rarest n-grams are always seeds. An alignment scores +2 per matching word
    and -1 per substitution, insertion or deletion. It counts as a match if it reaches ``min_score`` times the score of
    a verbatim copy, or the score of ``excerpt_words`` verbatim words. Items with fewer than ``min_item_words`` words
    are skipped because their matches are indistinguishable from chance.
    """

    seed_words: int = 3
    max_chance: float = 1e-9
    min_seeds: int = 8
    min_score: float = 0.5
    excerpt_words: int = 13
    min_item_words: int = 6

    def least_points(self, item_length: int) -> float:
        """Return the minimum alignment score for a passage to match an item of ``item_length`` words."""
        return MATCH * max(
            self.min_item_words, min(self.min_score * item_length, self.excerpt_words)
        )

    def ngrams(self, word_hashes: np.ndarray) -> np.ndarray:
        return mix_hashes(ngram_hashes(word_hashes, self.seed_words))


def _text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64(col("text").cast("string")).alias("text_key")


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each ``item_id`` with its hashed ``item_words``, their n-grams and a content hash ``item``."""

    def tokenize_items(texts: pa.Array) -> Columns:
        words = tokenize_alphanumeric(texts)
        item_words = np.split(words.hashes(), words.offsets[1:-1])
        keys = [xxhash.xxh3_128_digest(item) for item in item_words]
        return {
            "item": keys,
            "item_words": item_words,
            "ngrams": [config.ngrams(item) for item in item_words],
        }

    items = annotate_texts(
        benchmark,
        tokenize_items,
        "item binary, item_words array<long>, ngrams array<long>",
        ["item_id"],
    )
    return items.where(
        size("item_words") >= max(config.min_item_words, config.seed_words)
    ).distinct()


def _select_rare_seeds(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``seed`` n-grams of each ``item``."""
    item_word_filter = BloomFilter.of(
        items.select(explode("item_words").alias("word")), "word"
    )

    def count_words(texts: pa.Array, _: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(texts)
        hashes = words.distinct_hashes()
        frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
        hits = item_word_filter.find(hashes)
        other_count = len(words.codes) - frequencies[hits].sum()
        return {
            "word": np.append(hashes[hits], _DEFAULT_WORD_KEY),
            "n": np.append(frequencies[hits], other_count),
        }

    counts = (
        map_texts(docs.select("text"), count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "word-counts")
    (total,) = counts.agg(expr("coalesce(sum(n), 0) + 1")).first()
    log_probs = (
        items.selectExpr(
            "item",
            f"inline(transform(ngrams, (seed, at) -> (seed, slice(item_words, at + 1, {config.seed_words}))))",
        )
        .toDF("item", "seed", "words")
        .distinct()
        .select("item", "seed", explode("words").alias("word"))
        .join(broadcast_if_small(counts), "word", "left")
        .groupBy("item", "seed")
        .agg(expr(f"round(sum(ln((coalesce(n, 0) + 1) / {total})), 6) AS log_chance"))
    )
    ranked = log_probs.withColumn(
        "rank",
        row_number().over(Window.partitionBy("item").orderBy("log_chance", "seed")),
    )
    is_seed = (col("log_chance") <= math.log(config.max_chance)) | (
        col("rank") <= config.min_seeds
    )
    return ranked.where(is_seed).select("seed", "item")


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, radius: int, config: ContaminationConfig
) -> DataFrame:
    """Return the document spans within ``radius`` words of a seed, each with a content hash ``passage``."""
    seed_filter = BloomFilter.of(seeds, "seed")

    def extract_passages(texts: pa.Array, batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(texts)
        hashes, offsets = words.hashes(), words.offsets
        ngrams = config.ngrams(hashes)
        hits = seed_filter.find(ngrams)
        doc_idx = np.searchsorted(offsets, hits, "right") - 1
        in_bounds = hits + config.seed_words <= offsets[doc_idx + 1]
        hits, doc_idx = hits[in_bounds], doc_idx[in_bounds]
        starts = np.maximum(hits - radius, offsets[doc_idx])
        stops = np.minimum(hits + radius, offsets[doc_idx + 1])
        run_starts = np.flatnonzero(starts >= np.append(0, stops)[:-1])
        runs = list(pairwise([*run_starts.tolist(), len(hits)]))
        passages = [
            hashes[starts[begin] : stops[end - 1]].astype(np.int32).tobytes()
            for begin, end in runs
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_idx[run_starts]),
            "text_key": batch["text_key"].take(doc_idx[run_starts]),
            "offset": starts[run_starts] - offsets[doc_idx[run_starts]],
            "passage": [xxhash.xxh3_128_digest(passage) for passage in passages],
            "words": passages,
            "seeds": [np.unique(ngrams[hits[begin:end]]) for begin, end in runs],
        }

    schema = "doc_id long, text_key long, offset long, passage binary, words binary, seeds array<long>"
    return map_texts(
        docs.select("doc_id", _text_key(), "text"), extract_passages, schema
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find copies of benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Returns the best match per passage and item, with its ``score`` (1 for a verbatim copy) and the aligned word range
    from ``first_word`` up to ``end_word``. Case and punctuation are ignored. Null, empty and too-short texts never
    match. Duplicate rows in either table count once, and null ids are passed through; ``text_key``, a hash of the
    text, distinguishes such documents.
    """
    items_with_ids = materialize(_prepare_benchmark_items(benchmark, config), "items")
    items = items_with_ids.drop("item_id").distinct()
    seeds = materialize(_select_rare_seeds(docs, items, config), "seeds")
    (max_item_length,) = items_with_ids.agg(
        expr("coalesce(max(size(item_words)), 0)")
    ).first()
    passages = materialize(
        _extract_candidate_passages(docs, seeds, 2 * max_item_length, config),
        "passages",
    )

    def align_pairs(pairs: Iterator[dict]) -> Iterator[dict]:
        for pair in pairs:
            item = np.array(pair.pop("item_words")).astype(np.int32)
            match = smith_waterman(item, np.frombuffer(pair.pop("words"), np.int32))
            if match.score >= config.least_points(len(item)):
                yield pair | match._asdict() | {
                    "score": match.score / (MATCH * len(item))
                }

    candidate_pairs = (
        passages.select("passage", explode("seeds").alias("seed"))
        .join(broadcast_if_small(seeds), "seed")
        .select("passage", "item")
        .distinct()
        .join(items.select("item", "item_words"), "item")
        .join(passages.select("passage", "words").distinct(), "passage")
    )
    matches = map_rows(
        candidate_pairs,
        align_pairs,
        "passage binary, item binary, score double, start long, end long",
    )
    return (
        passages.join(matches, "passage")
        .join(broadcast_if_small(items_with_ids.select("item", "item_id")), "item")
        .selectExpr(
            "doc_id",
            "text_key",
            "item_id",
            "score",
            "offset + start first_word",
            "offset + end end_word",
        )
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the number of matched items and the best match.

    Match columns are as in ``find_contamination``, with ties broken by the smallest ``item_id``. Clean documents have
    score 0 and a null ``item_id``. Every input row yields one output row, including duplicates and rows with a null
    id. If the benchmark is empty, all documents are clean.
    """
    best_matches = (
        find_contamination(docs, benchmark, config)
        .groupBy("text_key")
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n_items"),
            expr(
                "min(struct(-score AS rank, item_id, first_word, end_word, score)) AS leak"
            ),
        )
    )
    doc_keys = docs.select("doc_id", _text_key())
    return doc_keys.join(
        broadcast_if_small(materialize(best_matches, "leaks")), "text_key", "left"
    ).selectExpr(
        "doc_id",
        "leak IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "leak.item_id",
        "coalesce(leak.score, 0D) AS score",
        "leak.first_word",
        "leak.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns.

    Few clean rows are shuffled, even when millions of rows are contaminated.
    """
    contaminated_keys = materialize(
        find_contamination(docs, benchmark, config).select("text_key").distinct(),
        "leaked",
    )
    return anti_join_hashes(
        docs.select(struct("*").alias("row"), _text_key()),
        contaminated_keys,
        "text_key",
    ).select("row.*")
