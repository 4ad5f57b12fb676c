"""Tests for the toxicity classifier chain. Made-up words stand in for insults and threats."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from ledgerwright.llm import queries, toxicity
from ledgerwright.llm.logistic import Feature, fit_logistic
from ledgerwright.llm.toxicity import (
    ChainSettings,
    drop_flagged,
    train_classifier_chain,
    score_categories,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import to_multiset

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def labelled(seed, count):
    rng, docs, labels = Random(seed), [], []
    for doc_id in range(count):
        is_insult, is_threat = rng.random() < 0.15, rng.random() < 0.15
        words = generate_text(rng, 100).split()
        words += [
            f"{stem}{generate_text(rng, 1)}"
            for stem in ["grumb"] * 3 * is_insult + ["krax"] * 3 * is_threat
        ]
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return docs, labels


@pytest.fixture(scope="module")
def fits():
    """Collect the chained inputs, training mask and predictions of each classifier fitted by the chain."""
    return []


@pytest.fixture(scope="module")
def chain(spark, fits):
    def fit_and_record(
        inputs,
        terms,
        targets,
        train_mask,
        settings,
        original_fit=toxicity._fit_classifier,
    ):
        result = original_fit(inputs, terms, targets, train_mask, settings)
        fits.append((list(inputs), train_mask, result[2]))
        return result

    docs, labels = labelled(1, 400)
    docs += [docs[0], (None, "no id"), (900, None), (901, "half known")]
    docs = documents(spark, docs, "targets", "lot", "toxic")
    labels += [
        labels[1],
        (None, 1, 1, 1),
        (900, 0, 0, 0),
        (901, None, 0, None),
        (902, 1, 1, 1),
        (2, None, None, None),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_fit_classifier", fit_and_record)
        return train_classifier_chain(
            docs,
            with_extra_columns(table(spark, labels, LABEL_SCHEMA), "text"),
            CATEGORIES,
        )


def test_fit_logistic_minimises_regularised_loss():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((300, 4))
    rows = np.arange(300)
    targets = matrix @ [2, -1, 0, 0] + rng.logistic(size=300) > 0
    weights, probs = fit_logistic(
        [Feature(rows, column, 25) for column in matrix.T], targets, rows >= 0, l2=0.1
    )
    gradient = matrix.T @ (probs - targets) + 0.1 * weights
    assert (
        np.allclose(gradient[:2], [-25, 25])
        and not weights[2:].any()
        and (abs(gradient[2:]) < 25).all()
    )


def test_predicts_each_category_on_unseen_documents(spark, chain):
    docs, labels = labelled(2, 200)
    scores = np.array(
        score_categories(documents(spark, docs), chain).orderBy("doc_id").collect()
    )
    assert ((scores[:, 1:] >= 0.5) == np.array(labels)[:, 1:]).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(chain, fits):
    (_, full_mask, _), *fold_fits = fits[: 1 + ChainSettings().folds]
    chained_probs = fits[-1][0][-2]
    for _, train_mask, probs in fold_fits:
        held_out_mask = full_mask & ~train_mask
        assert (
            held_out_mask.any()
            and (chained_probs[held_out_mask] == probs[held_out_mask]).all()
        )
    assert (
        list(np.diff(list(map(len, chain.chained)))) == [1, 1]
        and (chain.chained[2][-2:] > 1).all()
    )


def test_distinguishes_benign_word_from_toxic_words_with_same_prefix(spark):
    rng = Random(5)
    endings = [
        f"grumb{generate_text(rng, 1)}" if doc_id % 4 == 0 else "grumb" * (doc_id % 2)
        for doc_id in range(300)
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(rng, 60)} {ending}")
            for doc_id, ending in enumerate(endings)
        ],
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)],
        "doc_id long, insult int",
    )
    filtered_df = drop_flagged(
        docs.where("doc_id >= 200"),
        train_classifier_chain(docs, labels, ["insult"]),
        ["insult"],
        0.5,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(200, 300) if doc_id % 4
    ]


def test_scores_edge_case_rows_and_drops_only_flagged_rows(spark, chain):
    text_with_toxic_suffix = (
        generate_text(Random(3), 20_000) + " GRUMBLY, kraxed!" * 400
    )
    docs = documents(
        spark, [*make_edge_case_rows(), (99, text_with_toxic_suffix)], "toxic_score"
    )
    rows = score_categories(docs, chain).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [*(doc_id for doc_id, _ in make_edge_case_rows()), 99]
    )
    assert {row.doc_id for row in rows if row.toxic_score == 0} == {0, 1, 2, 3}
    assert to_multiset(drop_flagged(docs, chain, ["toxic"], 0.5)) == to_multiset(
        docs.where("NOT doc_id <=> 99")
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, 0, 0)]], ids=["no labels", "no positives"]
)
def test_scores_are_zero_without_positive_examples(spark, labels):
    docs = documents(spark, [(1, "grumb")])
    empty_model = train_classifier_chain(
        docs, table(spark, labels, LABEL_SCHEMA), CATEGORIES
    )
    assert to_multiset(score_categories(docs, empty_model)) == {(1, 0.0, 0.0, 0.0): 1}
    assert score_categories(documents(spark, []), empty_model).isEmpty()


def test_training_sample_respects_row_limit(spark):
    docs, labels = labelled(4, 50)
    sample = toxicity._training_sample(
        documents(spark, docs), table(spark, labels, LABEL_SCHEMA), CATEGORIES, rows=7
    )
    assert sample.count() == 7


def test_predicts_held_out_sample_labels(spark, sample_data):
    docs, labels = (
        spark.read.parquet(f"{sample_data}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = score_categories(
        docs, queries.train_toxicity_classifier(docs, labels.where("doc_id % 4 <> 0"))
    )
    held_out = scored.join(labels.where("doc_id % 4 = 0"), "doc_id")
    toxic_confusion = to_multiset(
        held_out.selectExpr("toxic = 1", f"toxic_score >= {queries.TOXICITY_THRESHOLD}")
    )
    assert (
        toxic_confusion[True, True] > 9 * toxic_confusion[True, False]
        and toxic_confusion[False, False] > 200 * toxic_confusion[False, True]
    )
    junk_confusion = to_multiset(
        held_out.selectExpr("quality = 0", "junk_score >= 0.5")
    )
    assert junk_confusion[True, True] > 2 * (
        junk_confusion[True, False] + junk_confusion[False, True]
    )
