import math
import string
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerwright.llm import queries
from ledgerwright.llm.language_id import (
    LanguageModel,
    Lattice,
    PieceTrie,
    filter_by_language,
    identify_languages,
    train_language_model,
)
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support.tables import to_multiset

PIECES = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba", b" abab"]
WORDS = ["a", "abab", "bbaba", "ababa"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark, ranks_path):
    rng = Random(1)
    rows = [
        (lang, generate_text(rng, 80, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    invalid_rows = [(None, generate_text(rng, 50)), ("xx", None), ("xx", "123")]
    return train_language_model(
        table(spark, rows + invalid_rows, "lang string, text string"), ranks_path
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    expected = [
        sum(
            probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    actual = Lattice(pa.array(WORDS), PieceTrie.of(PIECES)).log_likelihoods(
        np.log(probs)
    )
    assert np.allclose(actual, np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    word_counts = np.array([1, 2, 3, 4])
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts, strict=True):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count
                * probs[piece_ids].prod()
                / sum(probs[other_ids].prod() for other_ids in segmentations),
            )
    assert np.allclose(
        Lattice(pa.array(WORDS), PieceTrie.of(PIECES)).expected_counts(
            np.log(probs), word_counts
        ),
        expected,
    )


def test_tie_resolves_to_first_language():
    uniform_model = LanguageModel(
        ["aa", "bb"],
        PieceTrie.of(PIECES),
        np.full((len(PIECES), 2), -math.log(len(PIECES))),
    )
    assert {
        name: list(values)
        for name, values in uniform_model.predict(pa.array(["ab"])).items()
    } == {
        "lang_pred": ["aa"],
        "score": [0.5],
    }


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == sorted(SYLLABLES) and np.allclose(
        np.exp(model.log_p).sum(axis=0), 1
    )
    rng, languages = Random(2), sorted(SYLLABLES) * 20
    docs = documents(
        spark,
        [
            (doc_id, generate_text(rng, 8, lang).title())
            for doc_id, lang in enumerate(languages)
        ],
    )
    assert [
        row.lang_pred
        for row in identify_languages(docs, model).orderBy("doc_id").collect()
    ] == languages


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = (
        f"{generate_text(Random(3), 3000, 'en')} {generate_text(Random(4), 9000, 'de')}"
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = documents(spark, make_edge_case_rows(), "score", "lang_pred")
    predictions = identify_languages(docs, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in range(5)}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert to_multiset(filter_by_language(docs, model, min_score=0)) == to_multiset(
        docs.where("doc_id >= 5 OR doc_id IS NULL")
    )
    assert filter_by_language(
        docs.where("doc_id = 12"), model, languages=["de"]
    ).isEmpty()


def test_filter_drops_gibberish_and_unknown_languages_but_keeps_clean_texts(
    spark, model
):
    rng = Random(5)
    clean_texts = [
        generate_text(rng, num_words, lang)
        for lang in SYLLABLES
        for num_words in (3, 8, 200)
    ]
    # Synthetic gibberish and sentences in languages the model was not trained on.
    unknown_texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(50)),
        "".join(rng.sample(clean_texts[2], len(clean_texts[2]))),
        "huomenna menemme kaikki yhdessä järvelle kalastamaan ja uimaan",
        "αύριο θα πάμε όλοι μαζί στη λίμνη για ψάρεμα",
        "明日はみんなで湖へ釣りに行きます",
    ]
    filtered_df = filter_by_language(
        documents(spark, list(enumerate(clean_texts + unknown_texts))), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, ranks_path):
    empty_df = table(spark, [], "doc_id long, lang string, text string")
    empty_model = train_language_model(empty_df, ranks_path)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert to_multiset(
        identify_languages(documents(spark, [(1, "word")]), empty_model)
    ) == {(1, "und", 0.0): 1}


def test_identifies_language_of_held_out_sample_documents(spark, medium_dir, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in sample("documents").to_pylist()
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
