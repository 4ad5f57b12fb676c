"""Token counting with a public tokenizer, without returning token ids to Spark."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwright.llm.tasks import BATCH_BYTES, Columns, annotate_texts, slice_by_bytes
from ledgerwright.llm.vocabularies import read_vocabulary
from ledgerwright.llm.words import TokenizedTexts, split_at_safe_boundaries

# A tokenizer needs a few hundred bytes of memory per token, so encode batches are much smaller than task batches.
ENCODE_BYTES = 64 * 1024
REMEMBERED_PIECES = 500_000
REMEMBERED_LENGTH = 32

# Synthetic texts that detect whether a tokenizer merges tokens across a given kind of split point.
_PROBES = [
    "One two  three .",
    "End.\n\nNext;\n  line\n",
    "1 2\n3 of the ",
    "東 京\né !\n",
]


class _HuggingFaceTokenizer:
    """Adapter for a ``.json`` tokenizer. Special-token strings in a text count as that token (the library default)."""

    cuts = (b" \n", b" ", b"")

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def cut(self, texts: pa.Array, delimiters: bytes) -> TokenizedTexts:
        return split_at_safe_boundaries(texts, delimiters)

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            )
        )


class _SentencePieceTokenizer:
    """Adapter for a ``.model`` tokenizer. The space it prepends to each piece replaces the space at the split point."""

    cuts = (b" ", b"")

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._lead = " " if self._processor.normalize("a") != "a" else ""
        self._final_space = len(self._processor.encode("a ")) - len(
            self._processor.encode("a")
        )

    def cut(self, texts: pa.Array, delimiters: bytes) -> TokenizedTexts:
        prefixed = pc.binary_join_element_wise(self._lead, texts, "")
        return split_at_safe_boundaries(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), delimiters
        )

    def lengths(self, pieces: list[str]) -> list[int]:
        stripped = [piece.removeprefix(self._lead) for piece in pieces]
        encoded = zip(
            stripped, self._processor.encode(stripped, num_threads=1), strict=True
        )
        return [len(ids) if piece else self._final_space for piece, ids in encoded]


_FORMATS = {".json": _HuggingFaceTokenizer, ".model": _SentencePieceTokenizer}


class TokenCounter:
    """Counts tokens by splitting texts at safe boundaries and encoding uncached pieces in size-balanced batches.

    Not every tokenizer ends a token before a newline or a space. The counter uses the finest split that preserves the
    token counts of the probe texts, and falls back to no splitting.
    """

    def __init__(self, suffix: str, content: bytes):
        if suffix not in _FORMATS:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_FORMATS)}, not in {suffix!r}"
            )
        self._tokenizer = _FORMATS[suffix](content)
        self._known: dict[str, int] = {}
        probes = pa.array(_PROBES)
        no_split = self._tokenizer.cuts[-1]
        expected = self._count(probes, no_split)
        self._cut = next(
            delims
            for delims in self._tokenizer.cuts
            if (self._count(probes, delims) == expected).all()
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self._count(texts, self._cut)

    def _count(self, texts: pa.Array, delimiters: bytes) -> np.ndarray:
        pieces = self._tokenizer.cut(texts, delimiters)
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(self._lengths(pieces.vocabulary)[pieces.codes])]
        )
        return np.diff(cumulative_counts[pieces.offsets])

    def _lengths(self, distinct_pieces: pa.Array) -> np.ndarray:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            map(self._known.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        uncached = np.flatnonzero(lengths < 0)
        for batch_slice in slice_by_bytes(distinct_pieces.take(uncached), ENCODE_BYTES):
            lengths[uncached[batch_slice]] = self._tokenizer.lengths(
                pieces[uncached[batch_slice]].tolist()
            )
        if len(self._known) + len(uncached) > REMEMBERED_PIECES:
            self._known, uncached = {}, slice(REMEMBERED_PIECES)
        cache_entries = zip(pieces[uncached], lengths[uncached].tolist(), strict=True)
        self._known.update(
            entry for entry in cache_entries if len(entry[0]) <= REMEMBERED_LENGTH
        )
        return lengths


@lru_cache(maxsize=1)
def _load_token_counter(suffix: str, content: bytes) -> TokenCounter:
    return TokenCounter(suffix, content)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns plus the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full ``text``.

    Counts match the tokenizer's own, without BOS, EOS or padding tokens and without truncation. Texts of any length
    are split only at boundaries that no token can span. Null and empty texts have 0 bytes and 0 tokens. Every input
    row produces one output row, including duplicates and rows with a null id. Does not shuffle.
    """
    suffix = Path(tokenizer_path).suffix
    content = read_vocabulary(tokenizer_path)
    _load_token_counter(suffix, content)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(content)

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": _load_token_counter(suffix, vocab_bc.value).count(texts),
        }

    return annotate_texts(
        docs, count_batch, "n_bytes long, n_tokens long", keep, batch_bytes
    )
