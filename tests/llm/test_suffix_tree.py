import math
import re
import string
import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from ledgerwright.llm import bloom, queries, suffix_tree
from ledgerwright.llm.bloom import BloomFilter
from ledgerwright.llm.queries_sql import UNIGRAM_SCORES
from ledgerwright.llm.suffix_tree import TreeSettings, train_suffix_tree, score_texts
from ledgerwright.sources import workspace
from tests.llm.samples import documents, make_edge_case_rows, run_sql
from tests.support.tables import to_multiset

SETTINGS = TreeSettings(min_count=3)
END = " end"


def tokenize(text):
    lower = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


def tokens_with_context(text):
    history = (END,)
    for token in tokenize(text):
        yield history, token
        history = (*history, token)[-SETTINGS.max_depth :]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model, using word tuples as contexts."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for history, token in (
            pair for text in texts for pair in tokens_with_context(text)
        ):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        candidates = [
            context
            for context, counts in self.counts.items()
            if context and counts.total() >= SETTINGS.min_count
        ]
        self.states = {
            context[start:]
            for context in filter(self.diverges, candidates)
            for start in range(len(context))
        }

    def regular(self, context):
        counts = self.counts[context]
        return {
            word: (n - SETTINGS.discount) / counts.total()
            for word, n in counts.items()
            if n >= SETTINGS.min_count
        }

    def chance(self, context, word):
        if not context:
            return (self.counts[()][word] + 0.5) / (
                self.counts[()].total() + 0.5 * (len(self.counts[()]) + 1)
            )
        probs = self.regular(context)
        backoff_weight = (1 - sum(probs.values())) / (
            1 - sum(self.chance(context[1:], other) for other in probs)
        )
        return probs.get(word) or backoff_weight * self.chance(context[1:], word)

    def diverges(self, context):
        assert sum(
            self.chance(context, word) for word in [*self.counts[()], " new"]
        ) == pytest.approx(1)
        counts = self.counts[context]
        n_frequent = len(self.regular(context))
        gain = sum(
            counts[word]
            * math.log(self.chance(context, word) / self.chance(context[1:], word))
            for word in counts
        )
        return n_frequent and gain > SETTINGS.penalty * n_frequent * math.log(
            counts.total()
        )

    def score(self, text):
        def find_state(history):
            return next(
                (
                    history[start:]
                    for start in range(len(history))
                    if history[start:] in self.states
                ),
                (),
            )

        transitions = Counter(
            (find_state(history), token) for history, token in tokens_with_context(text)
        )
        return sum(
            count * math.log10(self.chance(*transition))
            for transition, count in transitions.items()
        )


def generate_texts(seed, count):
    rng = Random(seed)
    phrases = ["a b c d", "x b c y", "B q", "c a", "y", "q q x", "d"]
    return [
        " ".join(rng.choices([*phrases, f"rare{rng.randrange(40)}"], k=12))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def training():
    return [*generate_texts(1, 120), None, ""]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_suffix_tree(
        documents(spark, list(enumerate(training)), "word", "n"), SETTINGS
    )


@pytest.mark.parametrize(
    "broadcast_rows", [10**6, 30, 0], ids=["broadcast", "mixed", "joined"]
)
def test_scores_match_reference_implementation(spark, tree, training, broadcast_rows):
    reference = ReferenceSuffixTree(training)
    rows = [*make_edge_case_rows(), *enumerate(generate_texts(2, 10), 100)]
    assert {len(state) for state in reference.states} == {
        1,
        2,
        3,
    } and tree.escapes.count() == len(reference.states)

    scored = score_texts(
        documents(spark, rows, "score", "n_tokens", "_row"),
        tree,
        broadcast_rows=broadcast_rows,
    )
    actual = scored.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        words = tokenize(text := dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum(word in reference.counts[()] for word in words),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.chance((), word)) for word in words)
        )
        assert row.score == pytest.approx(reference.score(text))


def test_rare_context_becomes_state_in_large_corpus(spark):
    texts = ["filler " * 1000] * 300 + ["zig zag zog"] * SETTINGS.min_count
    reference = ReferenceSuffixTree(texts)
    model = train_suffix_tree(documents(spark, list(enumerate(texts))), SETTINGS)
    assert ("zig",) in reference.states
    scored = score_texts(documents(spark, [(1, texts[-1])]), model)
    assert scored.first().score == pytest.approx(reference.score(texts[-1]))
    assert model.escapes.count() == len(reference.states)


def test_bloom_filter_false_positives_do_not_affect_scores(
    spark, training, monkeypatch
):
    saturated_filter = BloomFilter(spark.sparkContext.broadcast(np.full(1, -1)))
    monkeypatch.setattr(BloomFilter, "of", lambda df, column: saturated_filter)
    reference = ReferenceSuffixTree(training)
    texts = ["", "unseen a b", *generate_texts(2, 10)]
    model = train_suffix_tree(documents(spark, list(enumerate(training))), SETTINGS)
    scored = score_texts(
        documents(spark, list(enumerate(texts))), model, broadcast_rows=30
    ).orderBy("doc_id")
    assert [row.score for row in scored.collect()] == pytest.approx(
        [reference.score(text) for text in texts]
    )


def test_contexts_of_independent_words_fail_the_divergence_test(spark):
    rng = Random(3)
    texts = [" ".join(rng.choices("abcdef", k=2000)) for _ in range(4)]
    model = train_suffix_tree(documents(spark, list(enumerate(texts))), SETTINGS)
    n_states = 1 + model.escapes.count()
    n_candidates = 6 + 6**2 + 6**3
    assert n_states < 0.02 * n_candidates


def test_empty_training_set_gives_zero_log_probability(spark):
    empty_model = train_suffix_tree(documents(spark, []))
    assert (
        empty_model.train_tokens == 0
        and score_texts(documents(spark, []), empty_model).isEmpty()
    )
    assert to_multiset(
        score_texts(documents(spark, [(1, "two words")]), empty_model)
    ) == {(1, 3, 0, 0.0, 0.0): 1}


def test_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir, sample
):
    docs = sample("documents")
    train_ids = [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    expected = run_sql(
        UNIGRAM_SCORES, documents=docs, training=pa.table({"doc_id": train_ids})
    ).sort_by("doc_id")
    scored = (
        queries.suffix_tree_scores(spark, medium_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    for name in expected.column_names:
        assert np.allclose(scored[name], expected[name], rtol=1e-10, atol=0)
    assert list(scored.doc_id[~scored.held_out]) == sorted(train_ids)
    assert (
        scored.base_score[scored.held_out].sum()
        < scored.score[scored.held_out].sum()
        < 0
    )


def test_hashes_without_short_code_are_still_counted(
    spark, tree, training, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_SHORT_CODES", 6)
    model = train_suffix_tree(documents(spark, list(enumerate(training))), SETTINGS)
    assert to_multiset(model.transitions) == to_multiset(
        tree.transitions
    ) and to_multiset(model.escapes) == to_multiset(tree.escapes)


def test_joins_rare_weights_in_batches_and_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(
        suffix_tree, "_add_rare", add_rare_spy := Mock(wraps=suffix_tree._add_rare)
    )
    docs = documents(spark, [(doc_id, f"a a a word{doc_id}") for doc_id in range(40)])
    model = train_suffix_tree(docs, TreeSettings(max_depth=1))
    assert to_multiset(score_texts(docs, model, broadcast_rows=10)) == to_multiset(
        score_texts(docs, model)
    )
    assert add_rare_spy.call_count == 2
    assert {folder.name.rpartition("-")[0] for folder in tmp_path.iterdir()} == {
        "escapes",
        "transitions",
        "scores",
    }
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def test_bloom_filter_grows_to_keep_false_positive_rate_low(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MIN_LOG_BITS", 10)
    bloom_filter = BloomFilter.sized_for(
        spark.range(20_000).selectExpr("xxhash64(id) AS key"), "key"
    )
    absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 10_000)
    assert len(bloom_filter.find(absent_keys)) < 200
