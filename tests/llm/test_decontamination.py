"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from collections import Counter
from random import Random

import pytest

from ledgerwright.llm import queries
from ledgerwright.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import to_multiset, session_settings

ITEM_SCHEMA = "item_id long, text string"

_random = Random(1)
ITEM = generate_text(_random, 40)
LONG_ITEM = generate_text(_random, 300)
POPULAR_ITEM = generate_text(_random, 30)
PLAIN_ITEM = "th he in er an re on at th in an on he er"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (9, ITEM),
    (2, LONG_ITEM),
    (3, POPULAR_ITEM),
    (None, PLAIN_ITEM),
]
ITEMS += [(5, None), (6, ""), (7, "word")]

CONTAMINATED_TEXTS = {
    100: ITEM,
    101: ",\n".join(ITEM.upper().split()),
    102: apply_random_edits(_random, ITEM, 8),
    103: " ".join(
        word if position % 4 else "other" for position, word in enumerate(ITEM.split())
    ),
    104: " ".join(LONG_ITEM.split()[100:120]),
    105: f"{apply_random_edits(_random, ITEM, 3)} {generate_text(_random, 30_000)} {LONG_ITEM}",
    106: PLAIN_ITEM,
    **dict.fromkeys(range(1000, 1300), apply_random_edits(_random, POPULAR_ITEM, 4)),
}
CLEAN_TEXTS = {
    200: " ".join(ITEM.split()[:6]),
    201: " ".join(_random.sample(ITEM.split(), 40)),
}
ROWS = [
    (doc_id, f"{generate_text(_random, 50)} {text} {generate_text(_random, 20)}")
    for doc_id, text in (CONTAMINATED_TEXTS | CLEAN_TEXTS).items()
]
ROWS += [
    *make_edge_case_rows(),
    ROWS[0],
    (None, ITEM),
    (300, " ".join(ITEM.split()[:10])),
    (301, " ".join(ITEM.split()[10:20])),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "item_id", "score", "row", "leak", "text_key")


@pytest.fixture(scope="module")
def items(spark):
    return with_extra_columns(table(spark, ITEMS, ITEM_SCHEMA), "doc_id", "item")


@pytest.fixture(scope="module")
def flagged(docs, items):
    return flag_contaminated(docs, items).collect()


def test_flags_only_verbatim_edited_and_partial_copies(flagged):
    assert Counter(row.doc_id for row in flagged) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert Counter(row.doc_id for row in flagged if row.contaminated) == Counter(
        [*CONTAMINATED_TEXTS, 100, None]
    )


def test_reports_score_and_span_of_best_match(flagged):
    results_by_id = {row.doc_id: tuple(row)[2:] for row in flagged}
    assert results_by_id[100] == results_by_id[101] == (2, 1, 1.0, 50, 90)
    assert results_by_id[103] == (2, 1, (2 * 30 - 9) / 80, 51, 90)
    assert results_by_id[105][:3] == (3, 2, 1.0) and results_by_id[105][3] > 30_000
    assert results_by_id[106] == (1, None, 1.0, 50, 64)
    assert results_by_id[200] == (0, None, 0.0, None, None)


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["few leaks", "too many to broadcast"]
)
def test_drop_contaminated_preserves_clean_rows(spark, docs, items, broadcast_bytes):
    clean_rows = [
        (doc_id, text, *["extra"] * 5)
        for doc_id, text in ROWS
        if doc_id not in CONTAMINATED_TEXTS and text != ITEM
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert to_multiset(drop_contaminated(docs, items)) == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark(spark, items):
    assert flag_contaminated(documents(spark, []), items).isEmpty()
    assert (
        not flag_contaminated(
            documents(spark, [(1, ITEM)]), table(spark, [], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir, sample):
    item_texts = [
        " ".join(text.split()) for text in sample("benchmark")["text"].to_pylist()
    ]
    doc_texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in sample("documents").to_pylist()
    }
    expected_ids = {
        doc_id
        for doc_id, text in doc_texts.items()
        if any(item_text in text for item_text in item_texts)
    }
    contaminated_df = queries.benchmark_contamination(spark, medium_dir).where(
        "contaminated"
    )
    assert (
        expected_ids
        and {row.doc_id for row in contaminated_df.collect()} == expected_ids
    )
