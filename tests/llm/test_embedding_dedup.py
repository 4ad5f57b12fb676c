from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from ledgerwright.llm import queries
from ledgerwright.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    deduplicate_embeddings,
)
from ledgerwright.llm.multi_index import MultiIndex, multi_sequence
from ledgerwright.llm.queries_sql import EMBEDDING_COMPONENTS
from tests.llm.samples import run_sql, table, with_extra_columns
from tests.support.tables import to_multiset

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, vectors, labels):
    return table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels, strict=True)),
        SCHEMA,
    )


def test_multi_sequence_orders_cells_by_distance():
    row_distances, column_distances = np.sort(np.random.default_rng(0).random((2, 12)))
    cell_distances = sorted(
        (row_distances[row] + column_distances[column], row, column)
        for row in range(12)
        for column in range(12)
    )
    assert multi_sequence(row_distances, column_distances, 0.9) == [
        (row, column) for distance, row, column in cell_distances if distance <= 0.9
    ]


@pytest.mark.parametrize("target", [0.7, 0.99])
def test_index_reaches_target_recall_while_probing_few_cells(target):
    rng = np.random.default_rng(1)
    train_vectors, query_vectors = l2_normalize(rng.standard_normal((2, 3000, 64)))
    index = MultiIndex.fit(train_vectors, 32, 0.98, target)
    probed_cells = index.cells(query_vectors)
    neighbor_cells = index.cells(rotate_vectors(rng, query_vectors, 0.98))
    recall = np.mean(
        [
            neighbor[0] in probed
            for probed, neighbor in zip(probed_cells, neighbor_cells, strict=True)
        ]
    )
    assert recall == pytest.approx(target, abs=0.12 if target < 0.9 else 0.02)
    assert np.mean(list(map(len, probed_cells))) < 0.05 * 32**2


def test_links_pairs_just_above_similarity_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((700, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors, 0.9801),
            rotate_vectors(rng, base_vectors, 0.9799),
        ]
    )
    exact_link_counts = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    result_df = deduplicate_embeddings(
        embeddings(spark, vectors, [1] * len(vectors)),
        EmbeddingDedupConfig(sample_rows=1000),
    )
    link_counts = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (
        link_counts <= exact_link_counts
    ).all() and link_counts.sum() >= 0.98 * exact_link_counts.sum() > 1000


def test_dense_cell_and_long_chain_match_brute_force(spark):
    rng = np.random.default_rng(3)
    dense_cluster = rotate_vectors(
        rng, np.repeat(l2_normalize(rng.standard_normal((1, 16))), 300, axis=0), 0.989
    )
    angles = np.arange(25) * 0.15
    vectors = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 14))),
            ]
        )
    )
    embeddings_df = embeddings(
        spark, np.vstack([vectors, vectors[:40]]), [0] * len(vectors) + [1] * 40
    )
    result_df = deduplicate_embeddings(
        embeddings_df, EmbeddingDedupConfig(target_recall=1, block_rows=16)
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(EMBEDDING_COMPONENTS, embeddings=embeddings_df.toArrow())
    )


def test_links_are_independent_of_zone_and_block_partitioning(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((500, 32)))
    embeddings_df = embeddings(
        spark,
        np.vstack([base_vectors, rotate_vectors(rng, base_vectors, 0.981)]),
        [1] * 1000,
    )
    configs = [
        EmbeddingDedupConfig(target_recall=0.7, block_rows=size)
        for size in (24, 600, 4096)
    ]
    results = [
        to_multiset(deduplicate_embeddings(embeddings_df, config)) for config in configs
    ]
    assert results[0] == results[1] == results[2]
    assert 500 < sum(n_links for _, n_links, *_ in results[0]) < 900


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    unlinked_rows = [
        (100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (None, [1e-300, 1e-302], 1),
    ]
    result_df = deduplicate_embeddings(
        with_extra_columns(
            table(spark, unlinked_rows + linked_rows, SCHEMA), "node", "kept", "copies"
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows] + [
        (vec_id, 3, 2, vec_id == 2) for vec_id, *_ in linked_rows
    ]
    assert to_multiset(result_df) == Counter(expected)


def test_null_elements_are_not_ignored_when_comparing_vectors(spark):
    rows = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1.0, None, 2.0], 1),
        (4, [1.0, 2.0, None], 1),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert to_multiset(deduplicate_embeddings(table(spark, rows, SCHEMA))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [2.0], 1), (2, [3.0], 1)]], ids=["no rows", "one dimension"]
)
def test_handles_input_too_small_to_index(spark, rows):
    assert to_multiset(deduplicate_embeddings(table(spark, rows, SCHEMA))) == Counter(
        (vec_id, 1, 1, vec_id == 1) for vec_id, *_ in rows
    )


def test_sample_results_match_reference_sql(spark, medium_dir, sample):
    expected = run_sql(EMBEDDING_COMPONENTS, embeddings=sample("embeddings"))
    assert to_multiset(queries.embedding_duplicates(spark, medium_dir)) == to_multiset(
        expected
    )
