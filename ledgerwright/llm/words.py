"""Dictionary-encoded tokenization of text batches, so that per-word operations run once per distinct word."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def respelled(self, vocabulary: pa.Array) -> Self:
        """Return a copy with the vocabulary replaced, dropping words whose new entry is empty."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        drop = np.flatnonzero(is_empty[self.codes])
        return type(self)(
            vocabulary,
            np.delete(self.codes, drop),
            self.offsets - np.searchsorted(drop, self.offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry. Hashes are stable across batches."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64).view(
            np.int64
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word in the texts."""
        return self.distinct_hashes()[self.codes]


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = TokenizedTexts.of(word_lists.flatten(), word_lists.offsets.to_numpy())
    return words.respelled(words.vocabulary)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and punctuation, lowercase them, and keep only letters, marks and digits."""
    data, offsets = to_byte_buffer(texts)
    words = tokenize_whitespace(
        _from_byte_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )
    return words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
        )
    )


def split_at_safe_boundaries(
    texts: pa.Array, delimiters: bytes = b" \n"
) -> TokenizedTexts:
    """Split texts losslessly before each whitespace run that starts with one of the bytes in ``delimiters``.

    Subword tokenizers attach whitespace to the text that follows it, so no token spans such a boundary. Every non-ASCII
    whitespace character starts with the byte C2, E1, E2 or E3, so texts are never split after a character that does.
    """
    data, offsets = to_byte_buffer(texts)
    candidates = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in delimiters])
    )
    prev1, prev2, prev3 = (data[np.maximum(candidates - lag, 0)] for lag in (1, 2, 3))
    after_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~after_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        _from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finalizer."""
    bits = hashes.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word. The empty sequence hashes to 0."""
    return mix_hashes(sequence_hashes) + word_hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram of ``n`` consecutive words."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_ngrams]
    for offset in range(1, n):
        hashes = (
            hashes * np.int64(0x2545F4914F6CDD1D)
            + word_hashes[offset : offset + n_ngrams]
        )
    return hashes
