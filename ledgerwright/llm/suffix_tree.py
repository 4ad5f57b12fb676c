"""Score texts with a word-level probabilistic suffix tree.

A text is tokenized into ASCII-lowercased words plus an end token, which also serves as the context of the first word.
The root is a unigram model with add-0.5 smoothing. Every other state is a context of up to ``max_depth`` tokens. It
assigns discounted probabilities to its frequent successors and backs off to its parent, the context without its oldest
token, for the remaining mass. A context becomes a state if its predictions diverge enough from its parent's, or if it
is a suffix of a context that does. Each token is scored in the state matching the longest suffix of its history.

Words and contexts are identified by 64-bit hashes. The vocabulary, states and transitions all grow with the corpus, so
they remain DataFrames. Each step materializes its result and releases its shuffle files, which limits disk usage to
one step at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerwright.llm.bloom import BloomFilter
from ledgerwright.llm.short_codes import PACKED_SCHEMA, HashDictionary
from ledgerwright.llm.tasks import Columns, annotate_texts, map_groups, map_texts
from ledgerwright.llm.words import extend_hashes, tokenize_whitespace
from ledgerwright.sources.lookups import create_empty_df
from ledgerwright.sources.workspace import (
    discarding_intermediates,
    materialize,
    releasing_shuffles,
)

ROOT, END = 0, 1
BROADCAST_TRANSITIONS = 5_000_000

_SHARD_TOKENS = 500_000
_SHORT_CODES = 2_000_000
_TOKENS_PER_JOINED_KEY = 8


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters for the suffix tree.

    Every context that occurs at least ``min_count`` times is tested for divergence. A successor is frequent if it
    follows the context at least ``min_count`` times.

    The test statistic is the Kullback-Leibler divergence of the observed successors from the parent's prediction, minus
    their divergence from the context's own. Multiplied by the context's count, it must exceed ``penalty * log(count)``
    per frequent successor. A penalty of 0.5 gives the Bayesian information criterion (BIC).
    """

    max_depth: int = 3
    min_count: int = 5
    discount: float = 0.75
    penalty: float = 0.5


@dataclass(frozen=True)
class SuffixTree:
    """A trained tree, stored so that a token's log10 probability is a sum along the path to its state.

    The root contributes ``root_escape``. Each of the up to ``depth`` further states on the path adds its backoff weight
    from ``escapes``. Each state that has the token as a frequent successor also adds the matching ``gain`` from
    ``transitions``, which replaces the parent's weighted prediction with the state's own.
    """

    train_tokens: int
    depth: int
    root_escape: float
    escapes: DataFrame
    transitions: DataFrame


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as a flat array, and the token count of each text."""
    words = tokenize_whitespace(texts)
    return np.insert(words.hashes(), words.offsets[1:], END), words.lengths + 1


def _extend_contexts(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each token's context by one token. A context that crosses a text boundary never matches a known one."""
    return np.roll(extend_hashes(contexts, tokens), 1)


def _build_hash_dictionary(ngrams: DataFrame) -> HashDictionary:
    """Build a dictionary encoding for the ``key`` of the most frequent n-grams."""
    return HashDictionary.of(
        ngrams.where(col("n") >= _rare_count_threshold(ngrams, _SHORT_CODES)), "key"
    )


def _count_successors(
    docs: DataFrame,
    frequent_filter: BloomFilter,
    context_dictionary: HashDictionary,
    word_dictionary: HashDictionary,
    depth: int,
    num_tokens: int,
    min_count: int,
) -> DataFrame:
    """Count the (``context``, ``word``) pairs at one depth, keeping those that occur at least ``min_count`` times.

    An n-gram cannot be more frequent than its substrings, so a pair is counted only if its first and last ``depth``
    tokens both pass ``frequent_filter``, the Bloom filter of n-grams that reach ``min_count``.

    Most pairs are rare, so their partial counts are shuffled in dictionary-encoded form, one row per batch and shard.
    Pairs are hash-partitioned, and the number of shards scales with ``num_tokens`` to keep each shard small.
    """
    num_shards = max(
        2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_tokens // _SHARD_TOKENS,
    )

    def count_batch(texts: pa.Array, _: pa.RecordBatch) -> Columns:
        words = _tokens(texts)[0]
        token_contexts = np.full_like(words, ROOT)
        for _ in range(depth):
            token_contexts = _extend_contexts(token_contexts, words)
        mask = np.zeros(len(words), bool)
        mask[frequent_filter.find(token_contexts)] = True
        mask &= np.roll(mask, -1)
        (word_ids, words), (context_ids, contexts) = pd.factorize(
            words[mask]
        ), pd.factorize(token_contexts[mask])
        pairs, counts = np.unique(word_ids << 32 | context_ids, return_counts=True)
        context_ids = pairs & 0xFFFFFFFF
        word_ids = pairs >> 32
        shard_ids = extend_hashes(contexts[context_ids], words[word_ids]) % num_shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        offsets = np.append(starts, len(order))
        return {
            "shard": shard_ids[order[starts]],
            "context": context_dictionary.pack(contexts, context_ids[order], offsets),
            "word": word_dictionary.pack(words, word_ids[order], offsets),
            "n": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)[order]),
        }

    def aggregate_shard(shard: pa.Table) -> Columns:
        context = context_dictionary.unpack(shard["context"].combine_chunks())
        word = word_dictionary.unpack(shard["word"].combine_chunks())
        pairs = pa.table(
            {"context": context, "word": word, "n": pc.list_flatten(shard["n"])}
        )
        sums = pairs.group_by(["context", "word"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        sums = sums.filter(pc.greater_equal(sums["n_sum"], min_count))
        context = sums["context"].to_numpy()
        word = sums["word"].to_numpy()
        return {
            "context": context,
            "word": word,
            "key": extend_hashes(context, word),
            "n": sums["n_sum"],
        }

    schema = f"shard long, context {PACKED_SCHEMA}, word {PACKED_SCHEMA}, n array<int>"
    partial_counts = map_texts(docs, count_batch, schema)
    return map_groups(
        partial_counts,
        ["shard"],
        aggregate_shard,
        "context long, word long, key long, n long",
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return the unigram counts as successors of the root context."""

    def count_batch(texts: pa.Array, _: pa.RecordBatch) -> Columns:
        words, counts = np.unique(_tokens(texts)[0], return_counts=True)
        return {"word": words, "n": counts}

    word_counts = (
        map_texts(docs, count_batch, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return word_counts.selectExpr(f"{ROOT}L AS context", "word", "word AS key", "n")


def _estimate_successor_probabilities(
    docs: DataFrame,
    parent_level: DataFrame,
    word_dictionary: HashDictionary,
    depth: int,
    settings: TreeSettings,
) -> DataFrame | None:
    """Estimate frequent-successor probabilities at ``depth`` from the previous level, or None if it has no contexts.

    ``p`` is the context's prediction and ``q`` its parent's. ``suffix`` is the ``key`` without its oldest token.
    """
    frequent_ngrams = parent_level.where(col("n") >= settings.min_count)
    contexts = frequent_ngrams.where(f"{depth} = 1 OR word <> {END}")
    num_tokens = contexts.agg(F.sum("n")).first()[0]
    if not num_tokens:
        return None
    frequent_filter = BloomFilter.sized_for(frequent_ngrams, "key")
    context_dictionary = (
        word_dictionary if depth == 1 else _build_hash_dictionary(contexts)
    )
    successors = _count_successors(
        docs,
        frequent_filter,
        context_dictionary,
        word_dictionary,
        depth,
        num_tokens,
        settings.min_count,
    )
    with discarding_intermediates(docs.sparkSession) as materialize_result:
        predictions = (
            materialize(successors, "successors")
            .join(
                contexts.selectExpr("key AS context", "suffix AS parent", "n AS total"),
                "context",
            )
            .join(
                frequent_ngrams.selectExpr(
                    "context AS parent", "word", "key AS suffix", "p AS q"
                ),
                ["parent", "word"],
            )
        )
        return materialize_result(predictions, "predictions").withColumn(
            "p", F.expr(f"(n - {settings.discount}D) / total")
        )


def _test_context_divergence(predictions: DataFrame, penalty: float) -> DataFrame:
    """Return each context's count ``n``, log10 backoff weight ``escape`` and whether it diverges from its parent."""
    return (
        predictions.groupBy("context", "parent", "total")
        .agg(
            F.expr("total - sum(n) AS rest"),
            F.expr("ln((1 - sum(p)) / (1 - sum(q))) AS escape"),
            F.expr("sum(n * ln(p / q)) AS divergence"),
            F.expr("count(*) AS successors"),
        )
        .selectExpr(
            "context",
            "parent",
            "total AS n",
            "escape / ln(10) AS escape",
            f"divergence + rest * escape > {penalty} * successors * ln(total) AS diverges",
        )
    )


def _select_states(levels: Sequence[DataFrame], penalty: float) -> DataFrame:
    """Select the contexts that pass the divergence test and all their non-root suffixes, working bottom-up."""
    schema = StructType.fromDDL("context long, parent long, n long, escape double")
    states = [create_empty_df(levels[0].sparkSession, schema)]
    for predictions in reversed(levels[1:]):
        parents = (
            states[-1].selectExpr("parent AS context", "true AS has_child").distinct()
        )
        level_states = (
            _test_context_divergence(predictions, penalty)
            .join(parents, "context", "left")
            .where("diverges OR has_child")
        )
        states.append(materialize(level_states.select(schema.names), "states"))
    return reduce(DataFrame.union, states).drop("parent")


def _build_tree(docs: DataFrame, settings: TreeSettings) -> SuffixTree:
    """Build the tree as lazy views over the materialized intermediate tables."""
    word_counts = materialize(_count_words(docs), "words")
    num_tokens, vocab_size = word_counts.agg(
        F.expr("coalesce(sum(n), 0)"), count("*")
    ).first()
    smoothed_total = num_tokens + 0.5 * (vocab_size + 1)
    word_dictionary = _build_hash_dictionary(
        word_counts.where(col("n") >= settings.min_count)
    )

    levels = [
        word_counts.selectExpr(
            "*", f"{ROOT}L AS suffix", f"(n + 0.5D) / {smoothed_total}D AS p"
        )
    ]
    for depth in range(1, settings.max_depth + 1):
        predictions = _estimate_successor_probabilities(
            docs, levels[-1], word_dictionary, depth, settings
        )
        if predictions is None:
            break
        levels.append(predictions)
    escapes = _select_states(levels, settings.penalty)

    transitions = word_counts.selectExpr(
        "key", "n", "log10(2 * n + 1) AS gain", "true AS at_root"
    )
    for predictions in levels[1:]:
        state_successors = predictions.selectExpr(
            "context", "key", "n", "log10(p / q) AS lift"
        ).join(escapes.drop("n"), "context")
        gains = state_successors.selectExpr(
            "key", "n", "lift - escape AS gain", "false AS at_root"
        )
        transitions = transitions.union(materialize(gains, "gains"))
    return SuffixTree(
        num_tokens,
        len(levels) - 1,
        math.log10(0.5 / smoothed_total),
        escapes,
        transitions,
    )


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row, with one scan per depth.

    A null or empty text contributes only an end token, and duplicate rows are counted each time. Empty input produces
    a root-only tree that assigns probability 1 to every token.
    """
    with releasing_shuffles(docs.sparkSession), discarding_intermediates(
        docs.sparkSession
    ) as materialize_result:
        tree = _build_tree(docs.select("text"), settings)
        return replace(
            tree,
            escapes=materialize_result(tree.escapes, "escapes"),
            transitions=materialize_result(tree.transitions, "transitions"),
        )


def _build_weight_table(tree: SuffixTree) -> DataFrame:
    """Union transitions and escapes. State hashes are bit-inverted to avoid colliding with the incoming transition."""
    return tree.transitions.union(
        tree.escapes.selectExpr("~context", "n", "escape", "false")
    )


def _rare_count_threshold(weights: DataFrame, limit: int) -> int:
    """Return a count threshold that at most ``limit`` rows reach, or 0 if all rows fit within the limit."""
    histogram = weights.groupBy(floor(8 * log2("n"))).agg(
        F.max("n").alias("most"), count("*").alias("rows")
    )
    for bucket in sorted(histogram.collect(), reverse=True):
        limit -= bucket.rows
        if limit < 0:
            return bucket.most + 1
    return 0


def _broadcast_weights(weights: DataFrame) -> Broadcast:
    """Broadcast an index of the weight keys and their gains, with a trailing zero as the default for missing keys."""
    table = weights.select("key", "gain").toArrow()
    model = (
        pd.Index(table["key"].to_numpy()),
        np.append(table["gain"].to_numpy(), 0.0),
    )
    return weights.sparkSession.sparkContext.broadcast(model)


def _sum_common_weights(
    docs: DataFrame,
    keep: Sequence[str],
    tree: SuffixTree,
    common_weights: Broadcast,
    rare: BloomFilter,
) -> DataFrame:
    """Sum each text's broadcast weights, and collect the keys that may have a rare weight in ``pending``.

    Each token descends from the root while its context may be a state. If a false positive takes it too deep, its keys
    match nothing. A frequent successor of a state is also one of its parent, so other transitions are not looked up.
    """
    depth, root_escape = tree.depth, tree.root_escape

    def score_batch(texts: pa.Array) -> Columns:
        key_index, gains = common_weights.value
        tokens, lengths = _tokens(texts)
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        pending = []

        def lookup_weights(
            positions: np.ndarray, keys: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return per-text sums of common weights, the positions that have one, and all that may have any weight."""
            indices = key_index.get_indexer(keys)
            misses = np.flatnonzero(indices < 0)
            may_have_weight = indices >= 0
            misses = misses[rare.find(keys[misses])]
            may_have_weight[misses] = True
            pending.append((text_ids[positions[misses]], keys[misses]))
            return (
                np.bincount(text_ids[positions], gains[indices], len(texts)),
                positions[indices >= 0],
                positions[may_have_weight],
            )

        contexts = np.full_like(tokens, ROOT)
        active_pos = np.arange(len(tokens))
        root_gain, known_pos, successor_pos = lookup_weights(active_pos, tokens)
        score = root_gain + lengths * root_escape
        for _ in range(depth):
            contexts = _extend_contexts(contexts, tokens)
            escape, _, active_pos = lookup_weights(active_pos, ~contexts[active_pos])
            successor_pos = successor_pos[
                np.isin(successor_pos, active_pos, kind="table")
            ]
            gain, _, successor_pos = lookup_weights(
                successor_pos,
                extend_hashes(contexts[successor_pos], tokens[successor_pos]),
            )
            score += escape + gain
        n_known = np.bincount(text_ids[known_pos], minlength=len(texts))
        sums = {
            "n_tokens": lengths,
            "n_known": n_known,
            "root_gain": root_gain,
            "score": score,
        }
        pending_text_ids, pending_keys = map(np.concatenate, zip(*pending, strict=True))
        offsets = np.append(
            0, np.cumsum(np.bincount(pending_text_ids, minlength=len(texts)))
        )
        return sums | {
            "pending": pa.ListArray.from_arrays(
                offsets, pending_keys[np.argsort(pending_text_ids, kind="stable")]
            )
        }

    schema = "n_tokens long, n_known long, root_gain double, score double, pending array<long>"
    return annotate_texts(docs, score_batch, schema, keep)


def _add_rare(partial: DataFrame, rare: DataFrame) -> DataFrame:
    """Complete the partial scores by joining the ``pending`` keys with the rare weights table."""
    partial = materialize(
        partial.withColumn("_row", monotonically_increasing_id()), "partial-scores"
    )
    agg_exprs = {
        "n_known": "count_if(at_root)",
        "root_gain": "sum(if(at_root, gain, 0))",
        "score": "sum(gain)",
    }
    rare_sums = (
        partial.select("_row", explode("pending").alias("key"))
        .join(rare, "key")
        .groupBy("_row")
        .agg(
            struct(
                *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
            ).alias("_more")
        )
    )
    updated_columns = {
        name: F.expr(f"{name} + coalesce(_more.{name}, 0)") for name in agg_exprs
    }
    return partial.join(rare_sums, "_row", "left").withColumns(updated_columns)


def _split_into_batches(
    docs: DataFrame, rare: DataFrame, train_tokens: int
) -> list[DataFrame]:
    """Split the rows into enough batches that each joins few keys relative to the total token count.

    A weight is looked up about as often as it was counted in training, and a token needs at most two weights per depth
    plus one. The number of batches is therefore bounded regardless of corpus size.
    """
    num_batches = math.ceil(
        _TOKENS_PER_JOINED_KEY * rare.agg(F.sum("n")).first()[0] / train_tokens
    )
    batch_id = pmod(xxhash64("text"), lit(num_batches))
    return (
        [docs]
        if num_batches == 1
        else [docs.where(batch_id == i) for i in range(num_batches)]
    )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    keep: Sequence[str] = ("doc_id",),
    broadcast_rows: int = BROADCAST_TRANSITIONS,
) -> DataFrame:
    """Return each row's ``keep`` columns with the log10 probability of its full ``text``.

    ``score`` uses the whole tree and ``base_score`` only the root. ``n_known`` is how many of the ``n_tokens`` were
    seen in training. A null or empty text is scored as a single end token. Every input row produces one output row,
    including duplicates and rows with a null id.

    The most frequent states and transitions, up to ``broadcast_rows`` in total, are broadcast and looked up map-side.
    The rest are joined, so the model can be any size and frequent words never skew the join. The join runs in batches
    to bound disk usage, so ``docs`` must be deterministic across reads.
    """
    keep = [
        name
        for name in keep
        if name not in ("n_tokens", "n_known", "base_score", "score")
    ]
    base_score = col("root_gain") + col("n_tokens") * tree.root_escape
    columns = [*keep, "n_tokens", "n_known", base_score.alias("base_score"), "score"]
    spark = docs.sparkSession
    weights = _build_weight_table(tree)
    with releasing_shuffles(spark):
        threshold = _rare_count_threshold(weights, broadcast_rows)
        common_weights = _broadcast_weights(weights.where(col("n") >= threshold))
        rare_weights = weights.where(col("n") < threshold)
        rare_filter = BloomFilter.sized_for(rare_weights, "key")
        if not threshold:
            return _sum_common_weights(
                docs, keep, tree, common_weights, rare_filter
            ).select(columns)
        scores = []
        for batch in _split_into_batches(docs, rare_weights, tree.train_tokens):
            with discarding_intermediates(spark) as materialize_result:
                batch_scores = _add_rare(
                    _sum_common_weights(batch, keep, tree, common_weights, rare_filter),
                    rare_weights,
                )
                scores.append(
                    materialize_result(batch_scores.select(columns), "scores")
                )
    return reduce(DataFrame.union, scores)
