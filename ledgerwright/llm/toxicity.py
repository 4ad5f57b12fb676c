"""Toxicity scoring with a chain of linear classifiers, one per category.

Each classifier uses term features, style features and the probabilities predicted by earlier classifiers. Training
uses out-of-fold probabilities, so later classifiers do not rely on them more than is justified on unseen text. Terms
are words and their prefixes (stems), which match word forms missing from the labelled data.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    xxhash64,
)

from ledgerwright.llm.logistic import Feature, fit_logistic, sigmoid
from ledgerwright.llm.tasks import (
    BATCH_BYTES,
    Columns,
    annotate_texts,
    filter_texts,
    map_texts,
)
from ledgerwright.llm.words import TokenizedTexts, tokenize_alphanumeric, to_byte_buffer
from ledgerwright.sources.workspace import discarding_intermediates, materialize

STEM_LETTERS = (3, 4, 5, 6, 7)
STYLE = ("shouting", "symbols", "stammering", "brevity")

_IS_CAPITAL, _IS_SYMBOL = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_uppercase, string.punctuation)
)


@dataclass(frozen=True)
class ChainSettings:
    """Training limits and regularization settings.

    Training uses at most ``sample_rows`` labelled documents, sampled by hash, and collects at most ``max_terms`` terms
    per category. A classifier selects a term if it is overrepresented among the positives in its own training rows by
    at least ``min_z`` standard errors. Terms get only the ``l2`` penalty: insults tend to co-occur, so an L1 penalty
    would keep one of them and miss texts that contain only the others.
    """

    sample_rows: int = 20_000
    max_terms: int = 2_000
    min_z: float = 4.0
    folds: int = 3
    style_l1: float = 0.3
    l2: float = 0.02


def _word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems at each length, with null where a word is too short.

    A word is never its own stem, because it may be harmless on its own.
    """
    yield vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "*", ""
        )
        yield pc.if_else(pc.greater(word_lengths, stem_length), stems, None)


def _compute_term_features(
    words: TokenizedTexts, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term features as arrays of text index, term index and value.

    The value is the square root of the term frequency in percent. Text lengths are smoothed so that a single word
    cannot have unbounded weight in a short text.
    """
    term_ids = np.array(
        [
            pc.index_in(form, terms).fill_null(-1).to_numpy()
            for form in _word_forms(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    matches = term_ids[:, words.codes[positions]]
    pairs, counts = np.unique(
        (text_ids << 32 | matches)[matches >= 0], return_counts=True
    )
    pair_text_ids = pairs >> 32
    return (
        pair_text_ids,
        pairs & 0xFFFFFFFF,
        np.sqrt(100 * counts / (words.lengths[pair_text_ids] + 20)),
    )


def _compute_style_features(texts: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    """Return each text's uppercase, punctuation and consecutive-repeated-word ratios (times 10), and its brevity."""

    def scaled_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            10
            * np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
            / np.maximum(np.diff(offsets), 1)
        )

    data, offsets = to_byte_buffer(texts)
    is_repeat = np.diff(words.codes, prepend=-1, append=-1) == 0
    is_repeat[words.offsets] = False
    byte_ratios = [
        scaled_ratio(char_class[data], offsets)
        for char_class in (_IS_CAPITAL, _IS_SYMBOL)
    ]
    return [
        *byte_ratios,
        scaled_ratio(is_repeat, words.offsets),
        (words.lengths + 1.0) ** -0.5,
    ]


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain with one classifier per category.

    ``weights`` holds each classifier's term weights. ``chained`` holds its bias and its weights for the style features
    and earlier categories.
    """

    categories: tuple[str, ...]
    terms: pa.Array
    weights: np.ndarray
    chained: list[np.ndarray]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of per-text probabilities for each category."""
        words = tokenize_alphanumeric(texts)
        text_ids, term_ids, values = _compute_term_features(words, self.terms)
        inputs = [np.ones(len(texts)), *_compute_style_features(texts, words)]
        for weights, chained in zip(self.weights, self.chained, strict=True):
            inputs.append(
                sigmoid(
                    np.bincount(text_ids, weights[term_ids] * values, len(texts))
                    + chained @ inputs
                )
            )
        return [
            np.where(words.lengths > 0, probs, 0.0)
            for probs in inputs[-len(self.categories) :]
        ]


def _z_score(hits, occurrences, positives, rows):
    """Return the z-score of a term's ``hits`` among the positives relative to chance. Accepts columns or arrays."""
    base_rate = positives / max(rows, 1)
    return (hits - occurrences * base_rate) / (
        occurrences * base_rate * (1 - base_rate) + 1e-9
    ) ** 0.5


def _training_sample(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int
) -> DataFrame:
    """Sample labelled ids by hash, with their ``text``, ``targets`` (-1 if unknown) and text hash (``lot``)."""
    label_cols = [
        coalesce(F.max((col(name).cast("double") > 0).cast("int")), lit(-1))
        for name in categories
    ]
    targets = (
        labels.groupBy("doc_id")
        .agg(array(*label_cols).alias("targets"))
        .where("array_max(targets) >= 0")
    )
    sampled = (
        targets.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(materialize(sampled, "labelled")), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "targets")
        .agg(F.max("text").alias("text"))
        .withColumn("lot", xxhash64("text"))
    )


def _select_candidate_terms(
    sample: DataFrame, n_categories: int, settings: ChainSettings
) -> pa.Array:
    """Preselect terms associated with any category. Each classifier then selects from these using its own rows."""

    def count_terms(texts: pa.Array, rows: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(texts)
        terms = (
            pa.concat_arrays(list(_word_forms(words.vocabulary))).drop_null().unique()
        )
        text_ids, term_ids, _ = _compute_term_features(words, terms)
        columns = {"term": terms}
        for category, targets in enumerate(
            rows["targets"].flatten().to_numpy().reshape(-1, n_categories).T
        ):
            columns[f"hits{category}"] = np.bincount(
                term_ids[targets[text_ids] > 0], minlength=len(terms)
            )
            columns[f"seen{category}"] = np.bincount(
                term_ids[targets[text_ids] >= 0], minlength=len(terms)
            )
        return columns

    count_cols = [
        f"{prefix}{category}"
        for category in range(n_categories)
        for prefix in ("hits", "seen")
    ]
    schema = "term string, " + ", ".join(f"{name} long" for name in count_cols)
    batch_counts = map_texts(sample, count_terms, schema, BATCH_BYTES // 2)
    counts = materialize(
        batch_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        ),
        "terms",
    )
    terms = set()
    for category in range(n_categories):
        target = col("targets")[category]
        n_positives, n_labelled = sample.agg(
            count_if(target > 0), count_if(target >= 0)
        ).first()
        z_score = _z_score(
            col(f"hits{category}"), col(f"seen{category}"), n_positives, n_labelled
        )
        top = (
            counts.where(z_score > 0.75 * settings.min_z)
            .orderBy(z_score.desc(), "term")
            .take(settings.max_terms)
        )
        terms.update(row.term for row in top)
    return pa.array(sorted(terms), pa.string())


def _collect_features(
    sample: DataFrame, terms: pa.Array
) -> tuple[pa.Table, list[Feature]]:
    """Collect the sample's rows and style features in ``doc_id`` order, plus one sparse feature per term."""

    def featurize(texts: pa.Array) -> Columns:
        words = tokenize_alphanumeric(texts)
        text_ids, term_ids, values = _compute_term_features(words, terms)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return dict(zip(STYLE, _compute_style_features(texts, words), strict=True)) | {
            "numbers": pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
        }

    fields = "numbers array<int>, shares array<float>, " + ", ".join(
        f"{name} double" for name in STYLE
    )
    features_df = annotate_texts(
        sample, featurize, fields, ["doc_id", "lot", "targets"]
    )
    table = features_df.toArrow().sort_by("doc_id").combine_chunks()
    term_ids, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("numbers", "shares")
    )
    order = np.argsort(term_ids, kind="stable")
    rows, values = (
        pc.list_parent_indices(table["numbers"]).to_numpy()[order],
        values[order],
    )
    bounds = pairwise(np.searchsorted(term_ids[order], np.arange(len(terms) + 1)))
    return table, [
        Feature(rows[start:stop], values[start:stop], nonnegative=True)
        for start, stop in bounds
    ]


def _fit_classifier(
    inputs: list[np.ndarray],
    terms: list[Feature],
    targets: np.ndarray,
    used: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on the ``used`` rows only, and return the input weights, term weights and predictions for all rows.

    The inputs are the intercept, the style features and the earlier categories. Only style features get an L1 penalty.
    """
    is_positive = used & (targets > 0)
    hits, occurrences = (
        np.array([mask[term.rows].sum() for term in terms])
        for mask in (is_positive, used)
    )
    z_scores = _z_score(hits, occurrences, is_positive.sum(), used.sum())
    selected = [
        term_id
        for term_id in np.argsort(-z_scores, kind="stable")
        if z_scores[term_id] >= settings.min_z
    ]
    rows = np.arange(len(targets))
    l1 = settings.style_l1
    features = [
        Feature(rows, values, l1 * (0 < i <= len(STYLE)))
        for i, values in enumerate(inputs)
    ]
    coefs, probs = fit_logistic(
        features + [terms[term_id] for term_id in selected], targets, used, settings.l2
    )
    term_weights = np.zeros(len(terms))
    term_weights[selected] = coefs[len(inputs) :]
    if not is_positive.any():
        coefs[0], probs = -np.inf, np.zeros(len(targets))
    return coefs[: len(inputs)], term_weights, probs


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Train one classifier per category, in the order given. ``labels`` has ``doc_id`` and a 0/1 column per category.

    A null label excludes its row from that category. Conflicting labels resolve to positive, duplicate ids are used
    once, and null ids are ignored. A category with no positive examples is never predicted.
    """
    with discarding_intermediates(docs.sparkSession):
        sample = materialize(
            _training_sample(docs, labels, categories, settings.sample_rows), "sample"
        )
        terms = _select_candidate_terms(sample, len(categories), settings)
        table, features = _collect_features(sample, terms)

    fold_ids = table["lot"].to_numpy() % settings.folds
    inputs = [np.ones(len(table)), *(table[name].to_numpy() for name in STYLE)]
    chained = []
    weights = []
    for targets in (
        pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(categories)).T
    ):
        input_weights, term_weights, _ = _fit_classifier(
            inputs, features, targets, targets >= 0, settings
        )
        chained.append(input_weights)
        weights.append(term_weights)
        out_of_fold = np.zeros(len(table))
        for fold in range(settings.folds if len(chained) < len(categories) else 0):
            *_, probs = _fit_classifier(
                inputs, features, targets, (targets >= 0) & (fold_ids != fold), settings
            )
            out_of_fold[fold_ids == fold] = probs[fold_ids == fold]
        inputs.append(out_of_fold)

    active_ids = np.flatnonzero(np.any(weights, axis=0))
    return ClassifierChain(
        tuple(categories),
        terms.take(active_ids),
        np.array(weights)[:, active_ids],
        chained,
    )


def score_categories(
    docs: DataFrame, chain: ClassifierChain, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns plus a ``<category>_score`` probability per category for its full ``text``.

    Null texts and texts with no words score 0. Every input row produces one output row, including duplicates and rows
    with a null id. Does not shuffle.
    """
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    score_cols = [f"{category}_score" for category in chain.categories]

    def predict(texts: pa.Array) -> Columns:
        return dict(zip(score_cols, chain_bc.value.predict(texts), strict=True))

    return annotate_texts(
        docs, predict, ", ".join(f"`{name}` double" for name in score_cols), keep
    )


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, categories: Sequence[str], threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold`` in all of the ``categories``, preserving all columns."""
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    indices = [chain.categories.index(category) for category in categories]
    return filter_texts(
        docs,
        lambda texts: (
            np.array(chain_bc.value.predict(texts))[indices] < threshold
        ).all(axis=0),
    )
