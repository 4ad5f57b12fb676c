"""Byte-level BPE: encode text to token ids using a ranks file, and decode ids back to bytes."""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from ledgerwright.llm.pair_merging import PairMerger
from ledgerwright.llm.tasks import Columns, annotate_texts, slice_by_bytes, map_batches
from ledgerwright.llm.vocabularies import parse_ranks, read_vocabulary
from ledgerwright.llm.words import TokenizedTexts, split_at_safe_boundaries

# Pre-tokenization pattern for GPT-2-style vocabularies. Each match (pre-token) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens are bucketed by the smallest width that exceeds their length and merged in vectorized batches.
# Those too long for any bucket are merged individually.
_WIDTHS = (8, 16, 32, 64, 128, 256)
_MERGE_BYTES = 64 * 1024


def _concatenate_token_ids(ids: pa.ListArray, parts: TokenizedTexts) -> pa.ListArray:
    """Assemble each text's token ids from the ids of its dictionary-encoded parts."""
    ids_per_part = ids.take(parts.codes)
    return pa.ListArray.from_arrays(
        ids_per_part.offsets.take(parts.offsets), ids_per_part.values
    )


class ByteBpe:
    """A BPE codec for Arrow batches. Duplicate pieces within a batch are split and merged only once."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._merger = PairMerger(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = split_at_safe_boundaries(texts)
        matches = pa.array(
            map(self._split, pieces.vocabulary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.binary()),
        )
        pretokens = TokenizedTexts.of(matches.flatten(), matches.offsets.to_numpy())
        return _concatenate_token_ids(
            _concatenate_token_ids(
                self._encode_matches(pretokens.vocabulary), pretokens
            ),
            pieces,
        )

    def _encode_matches(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens. Any found in the vocabulary map directly to their id, even if merging would differ."""
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        buckets = np.searchsorted(
            _WIDTHS, pc.binary_length(pretokens).to_numpy(), "right"
        )
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        oversized = np.flatnonzero((vocab_ids < 0) & (buckets == len(_WIDTHS)))
        indices = [in_vocab, oversized]
        encoded = [
            pa.ListArray.from_arrays(np.arange(len(in_vocab) + 1), vocab_ids[in_vocab]),
            pa.array(
                map(self._merger.merge_one, pretokens.take(oversized).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        for bucket, width in enumerate(_WIDTHS):
            indices.append(np.flatnonzero((vocab_ids < 0) & (buckets == bucket)))
            batch = pretokens.take(indices[-1])
            encoded += [
                self._merger.merge_many(batch[chunk], width)
                for chunk in slice_by_bytes(batch, _MERGE_BYTES)
            ]
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(content))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    keep_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row's full ``text``, returning ``keep_cols`` and ``token_ids``. No special tokens are used.

    ``round_trip`` also decodes the ids in the same task, into the binary column ``decoded``. Null and empty texts
    produce no tokens. Every input row, including duplicates and rows without an id, produces one output row.
    No shuffle is required.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def encode(texts: pa.Array) -> Columns:
        codec = _load_codec(ranks.value)
        ids = codec.encode(texts)
        return (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    return annotate_texts(
        docs,
        encode,
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        keep_cols,
    )


def decode_ids(
    encoded: DataFrame, ranks_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``keep_cols`` and the binary column ``decoded``.

    The output is binary because a list of ids may end in the middle of a character. A null or empty list decodes to
    empty bytes; a null or out-of-vocabulary id raises an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    passthrough_cols = [name for name in keep_cols if name != "decoded"]
    schema = StructType([encoded.schema[name] for name in passthrough_cols]).add(
        "decoded", BinaryType()
    )

    def decode(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {name: batch[name] for name in passthrough_cols} | {
            "decoded": _load_codec(ranks.value).decode(batch["token_ids"])
        }

    return map_batches(
        encoded.select(*dict.fromkeys([*passthrough_cols, "token_ids"])), decode, schema
    )
