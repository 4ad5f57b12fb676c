"""Language identification using unigram models over the subword pieces of a fixed public vocabulary.

Each language assigns a probability to every piece. The likelihood of a word is the sum over all its segmentations,
computed with the forward algorithm, and the likelihood of a text is the product over its words. The probabilities
are trained by expectation maximisation (EM) on the word counts of all training documents.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwright.llm.tasks import (
    Columns,
    annotate_texts,
    slice_by_bytes,
    filter_texts,
    map_batches,
    map_texts,
)
from ledgerwright.llm.vocabularies import parse_ranks, read_vocabulary
from ledgerwright.llm.words import TokenizedTexts, tokenize_alphanumeric, to_byte_buffer
from ledgerwright.sources.workspace import discarding_intermediates, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Size budget for one lattice, measured as byte positions times languages.
_LATTICE_CELLS = 500_000


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie over the vocabulary pieces.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``parent * 256 + byte``. ``pieces[i]`` is the id of
    the piece that ends at that node, or -1 if there is none.
    """

    steps: pd.Index
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> Self:
        piece_ids = {
            piece: piece_id for piece_id, piece in enumerate(filter(None, vocabulary))
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        transitions = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        return cls(
            transitions,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(piece_ids),
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece in ``data`` that ends at or before ``limits[start]``."""
        starts = ends = np.arange(len(data))
        nodes, matches = np.zeros(len(data), np.int64), []
        while len(starts):
            transition = self.steps.get_indexer(nodes * 256 + data[ends])
            ends = ends + 1
            pieces = np.where(transition >= 0, self.pieces[transition], -1)
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((transition >= 0) & (ends < limits[starts]))
            matches.append((starts[matched], ends[matched], pieces[matched]))
            starts = starts[active]
            ends = ends[active]
            nodes = transition[active] + 1
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def spell_out(self, counts: np.ndarray) -> np.ndarray:
        """Return the piece counts after decomposing every piece into single-byte pieces."""
        parents, last_bytes = np.divmod(self.steps.to_numpy(), 256)
        transitions = np.flatnonzero(self.pieces >= 0)
        single_bytes = transitions[parents[transitions] == 0]
        weights = counts[self.pieces[transitions]]
        byte_counts = np.zeros(256)
        while len(transitions):
            byte_counts += np.bincount(last_bytes[transitions], weights, 256)
            has_prefix = parents[transitions] > 0
            transitions = parents[transitions[has_prefix]] - 1
            weights = weights[has_prefix]
        return np.bincount(
            self.pieces[single_bytes], byte_counts[last_bytes[single_bytes]], self.size
        )


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words, with a node per byte boundary and an edge per piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_byte_buffer(pc.binary_join_element_wise(" ", words, ""))
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, ends, self.pieces = trie.occurrences(data, offsets[1:][byte_to_word])
        self.words = byte_to_word[starts]
        self.tails, self.heads = starts + self.words, ends + self.words
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = offsets[1:] + np.arange(len(words))

    def _sweep(
        self,
        log_p: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return, per node and language, the log of the total probability of all paths from the word's origin node."""
        totals = np.zeros((self.lasts[-1] + 1, log_p.shape[1]))
        distance = np.abs(targets - origins[self.words])
        order = np.argsort(distance * len(totals) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        distance = distance[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(distance[edge_offsets[:-1]], prepend=-1, append=-1)
        )
        for low, high in pairwise(level_offsets.tolist()):
            level = slice(edge_offsets[low], edge_offsets[high])
            path_scores = totals.take(sources[level], axis=0) + log_p.take(
                pieces[level], axis=0
            )
            totals[targets[edge_offsets[low:high]]] = np.logaddexp.reduceat(
                path_scores, edge_offsets[low:high] - edge_offsets[low]
            )
        return totals

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, summing over segmentations with the forward algorithm."""
        return self._sweep(log_p, self.firsts, self.tails, self.heads)[self.lasts]

    def expected_counts(self, log_p: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece for one language, weighting the words by ``word_counts``."""
        forward = self._sweep(log_p[:, None], self.firsts, self.tails, self.heads)[:, 0]
        backward = self._sweep(log_p[:, None], self.lasts, self.heads, self.tails)[:, 0]
        log_posterior = (
            forward[self.tails]
            + log_p[self.pieces]
            + backward[self.heads]
            - forward[self.lasts][self.words]
        )
        return np.bincount(
            self.pieces, np.exp(log_posterior) * word_counts[self.words], len(log_p)
        )


def _alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    words = tokenize_alphanumeric(texts)
    return words.respelled(
        pc.if_else(
            pc.match_substring_regex(words.vocabulary, r"\pL"), words.vocabulary, ""
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the alphabetically sorted ``languages``, with ``log_p`` indexed by piece and language."""

    languages: list[str]
    trie: PieceTrie
    log_p: np.ndarray

    def with_background(self) -> Self:
        """Return this model with two background classes, both labelled ``und``, for texts in no known language.

        The first is uniform over pieces and catches unseen scripts. The second follows the byte frequencies of the
        known languages and catches familiar letters in unfamiliar sequences.
        """
        if not self.languages:
            return self
        uniform = np.full(self.trie.size, 1 / self.trie.size)
        byte_counts = self.trie.spell_out(np.exp(self.log_p).sum(axis=1))
        with np.errstate(divide="ignore"):
            background = np.log([uniform, byte_counts / byte_counts.sum()]).T
        return type(self)(
            [*self.languages, UNDETERMINED, UNDETERMINED],
            self.trie,
            np.hstack([self.log_p, background]),
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        words = _alphabetic_words(texts)
        if not self.languages or not len(words.codes):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        chunks = slice_by_bytes(words.vocabulary, _LATTICE_CELLS // len(self.languages))
        word_scores = np.vstack(
            [
                Lattice(words.vocabulary[chunk], self.trie).log_likelihoods(self.log_p)
                for chunk in chunks
            ]
        )
        text_idx = words.owners
        has_letters = words.lengths > 0
        text_scores = np.array(
            [
                np.bincount(text_idx, scores[words.codes], len(texts))
                for scores in word_scores.T.copy()
            ]
        )
        return {
            "lang_pred": np.where(
                has_letters,
                np.array(self.languages, object)[text_scores.argmax(axis=0)],
                UNDETERMINED,
            ),
            "score": np.where(
                has_letters,
                1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0),
                0.0,
            ),
        }


def _count_words(texts: pa.Array, rows: pa.RecordBatch) -> Columns:
    words = _alphabetic_words(texts)
    languages = rows["lang"].dictionary_encode()
    num_langs = len(languages.dictionary)
    pairs, counts = np.unique(
        words.codes.astype(np.int64) * num_langs
        + languages.indices.to_numpy()[words.owners],
        return_counts=True,
    )
    return {
        "lang": languages.dictionary.take(pairs % num_langs),
        "word": words.vocabulary.take(pairs // num_langs),
        "n": counts,
    }


def _run_em_step(
    model: LanguageModel, word_counts: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one EM iteration, collecting at most one value per piece and language to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        current_model = broadcast_model.value
        for lang in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            lang_idx = current_model.languages.index(lang)
            for chunk in slice_by_bytes(rows["word"], _LATTICE_CELLS):
                lattice = Lattice(rows["word"][chunk], current_model.trie)
                counts = lattice.expected_counts(
                    current_model.log_p[:, lang_idx], rows["n"][chunk].to_numpy()
                )
                piece_ids = np.flatnonzero(counts)
                yield {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), lang_idx),
                    "n": counts[piece_ids],
                }

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "piece long, language long, n double"
    )
    totals = (
        partial_counts.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros_like(model.log_p)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=0
    ) + smoothing / model.trie.size
    return LanguageModel(model.languages, model.trie, np.log(probabilities))


def train_language_model(
    docs: DataFrame, ranks_path: str, iterations: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Train piece probabilities on the ``text`` and ``lang`` of all rows, using a ranks file as the vocabulary.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. ``smoothing`` is the
    probability mass spread uniformly over all pieces. Because the model is broadcast, more than ``MAX_LANGUAGES``
    languages raises ``ValueError``.
    """
    trie = PieceTrie.of(parse_ranks(read_vocabulary(ranks_path)))
    labelled = docs.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    partial_counts = map_texts(
        labelled, _count_words, "lang string, word string, n long"
    )
    with discarding_intermediates(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")),
            "language-words",
        )
        languages = sorted(
            row.lang
            for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        model = LanguageModel(
            languages, trie, np.full((trie.size, len(languages)), -np.log(trie.size))
        )
        for _ in range(iterations if languages else 0):
            model = _run_em_step(model, word_counts, smoothing)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` with the ``lang_pred`` for its full ``text`` and a ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Every input row yields one output row, including duplicates and rows with a null
    id. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        keep_cols,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. The model's background classes are scored too, so gibberish and unknown languages are
    dropped whenever a background class fits them better. A ``min_score`` of 0 disables both the confidence threshold
    and the background classes.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model.with_background() if min_score > 0 else model
    )
    allowed_languages = list(model.languages if languages is None else languages)

    def should_keep(texts: pa.Array) -> np.ndarray:
        predictions = broadcast_model.value.predict(texts)
        return np.isin(predictions["lang_pred"], allowed_languages) & (
            predictions["score"] >= min_score
        )

    return filter_texts(docs, should_keep)
