from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgerwright.llm import order_minhash
from ledgerwright.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicates,
    hash_shingle_occurrences,
)
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_alignment import edit_distance
from tests.support.tables import to_multiset


class SingleBucketHasher(OrderMinHash):
    """Hashes all texts to the same bucket, so candidate generation is not probabilistic."""

    def sketch(self, shingles):
        return np.zeros((self.sketches, self.sketch_size), np.int64)


def brute_force_classes(texts):
    tokenized_texts = [text.lower().split() for text in texts]
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(1, len(words) - 4))
        ]
        for words in tokenized_texts
    ]
    class_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        max_length = max(len(shingles[i]), len(shingles[j]))
        if (
            set(shingles[i]) & set(shingles[j])
            and 5 * edit_distance(shingles[i], shingles[j]) <= max_length
        ):
            merged_ids = {class_ids[i], class_ids[j]}
            class_ids = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    return class_ids


@pytest.fixture(scope="module")
def families():
    """Return chains of progressively edited copies, texts with swapped halves, and texts that share a passage."""
    rng, texts = Random(1), []
    for _ in range(8):
        texts.append(original := generate_text(rng, 70))
        for _ in range(5):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 4)))
        texts.append(" ".join(original.split()[35:] + original.split()[:35]))
    shared_passage = generate_text(rng, 60)
    texts += [
        f"{shared_passage} {generate_text(rng, num_words)}"
        for num_words in (2, 5, 14, 30, 30, 60)
    ]
    return rng.sample(texts, len(texts))


def test_repeated_shingles_get_distinct_hashes():
    base_hashes = hash_shingle_occurrences(np.array([7, 8]))
    repeated_hashes = hash_shingle_occurrences(np.array([7, 7, 8, 7]))
    assert len(set(repeated_hashes)) == 4 and list(repeated_hashes[[0, 2]]) == list(
        base_hashes
    )


def test_sketches_are_order_sensitive():
    hasher = OrderMinHash(sketches=600)
    shingles = np.arange(1, 1001)

    def compute_collision_rate(other_shingles):
        return (
            (hasher.sketch(shingles) == hasher.sketch(other_shingles))
            .all(axis=1)
            .mean()
        )

    assert compute_collision_rate(shingles[::-1]) == 0
    assert compute_collision_rate(np.roll(shingles, 500)) == pytest.approx(
        0.25, abs=0.06
    )
    assert compute_collision_rate(
        np.where(shingles % 5, shingles, -1 - shingles)
    ) == pytest.approx((2 / 3) ** 3, abs=0.06)


@pytest.mark.parametrize(
    "method",
    [OrderMinHash(), SingleBucketHasher(sketches=1)],
    ids=["sketched", "one bucket"],
)
def test_duplicate_classes_match_brute_force(spark, families, method):
    expected = brute_force_classes(families)
    assert 20 < len(set(expected)) < len(expected) - 15
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(families))), method
    )
    class_sizes = Counter(expected)
    assert to_multiset(result_df) == Counter(
        (doc_id, class_id, class_sizes[class_id], doc_id == class_id)
        for doc_id, class_id in enumerate(expected)
    )


def test_comparison_count_is_linear_with_many_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng, pair_counts = Random(2), []
    original = generate_text(rng, 150)
    shared_passage = generate_text(rng, 100)
    texts = [original] * 300 + [
        apply_random_edits(rng, original, 2) for _ in range(600)
    ]
    unique_passages = [generate_text(rng, 60) for _ in range(300)]
    texts += [
        f"{prefix} {suffix}"
        for passage in unique_passages
        for prefix, suffix in ((shared_passage, passage), (passage, shared_passage))
    ]

    def verify_spy(pairs, words, hasher, original_verify=order_minhash._verify):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, words, hasher)

    monkeypatch.setattr(order_minhash, "_verify", verify_spy)
    result_df = find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert to_multiset(result_df.select("class_id")) == {(0,): 900} | {
        (doc_id,): 1 for doc_id in range(900, 1500)
    }
    assert sum(pair_counts) < 10 * len(texts)


def test_assigns_classes_to_edge_case_rows_and_keeps_one_row_per_class(spark):
    rows = make_edge_case_rows()
    rows += [
        (20, apply_random_edits(Random(3), rows[12][1], 300)),
        (21, " WORD\n"),
        (21, "same id"),
        (None, "word"),
        rows[-1],
    ]
    docs = documents(spark, rows, "digest", "row", "class_id", "node")
    class_by_doc_id = {1: 0, 2: 0, 3: 0, 20: 12}
    expected = [
        (
            doc_id,
            (
                5
                if (text or "").lower().strip() == "word"
                else class_by_doc_id.get(doc_id, doc_id)
            ),
        )
        for doc_id, text in rows
    ]
    result_df = find_near_duplicates(docs).drop("class_size")
    assert to_multiset(result_df) == Counter(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected
    )

    deduplicated_rows = {
        row
        for row, (doc_id, class_id) in zip(rows, expected, strict=True)
        if doc_id == class_id
    }
    assert to_multiset(drop_near_duplicates(docs)) == Counter(
        (*row, *["extra"] * 4) for row in deduplicated_rows
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
