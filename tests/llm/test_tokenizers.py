import hashlib
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from ledgerwright.llm import queries, token_counts
from ledgerwright.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from ledgerwright.llm.pair_merging import NO_RANK, PairMerger, PairTree
from ledgerwright.llm.tasks import slice_by_bytes
from ledgerwright.llm.token_counts import TokenCounter, count_tokens
from ledgerwright.llm.vocabularies import (
    parse_ranks,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import to_multiset

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
WHITESPACE_CHARS = " \n\t\r\x1c\x85\u00a0\u2003\u2028\u3000\u2581"

fragments = st.sampled_from(
    [*WHITESPACE_CHARS, *"aé東1.'🙂", "'s", "  ", "<|endoftext|>", "the"]
)
edge_case_texts = st.lists(
    st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=6
)


@cache
def library_count(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@cache
def counter(name):
    return TokenCounter(
        Path(name).suffix, read_vocabulary(resolve_tokenizer_path(name))
    )


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return parse_ranks(read_vocabulary(ranks_path))


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteBpe(ranks)


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_slice_by_bytes_limits_batch_size_and_isolates_oversized_text():
    texts = pa.array(["aaaa", None, "bbbbbb", "c", "d" * 30, "é" * 5, ""])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=edge_case_texts)
def test_splitting_text_preserves_token_count(name, texts):
    assert counter(name).count(pa.array(texts)).tolist() == list(
        map(library_count(name), texts)
    )


@pytest.mark.parametrize("joined", [(".", "\n"), ("e", " ")])
def test_does_not_split_where_tokenizer_merges_across_whitespace(joined):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["?", *joined, "".join(joined)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [joined], unk_token="?"))
    assert TokenCounter(".json", tokenizer.to_str().encode()).count(
        pa.array(["the end.\nmore"])
    ) == [12]


def test_counts_are_correct_when_piece_cache_overflows(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 50)
    for seed in range(4):
        text = generate_text(Random(seed), 40 * seed)
        assert counter(TOKENIZERS[0]).count(pa.array([text])) == [
            library_count(TOKENIZERS[0])(text)
        ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows(), "n_tokens"),
        resolve_tokenizer_path(name),
        batch_bytes=2000,
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(name)(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(counts_df) == Counter(expected)


def test_token_counts_query_flags_documents_over_context_limit(
    spark, medium_dir, sample
):
    expected_counts = {
        row["doc_id"]: library_count(TOKENIZERS[0])(row["text"])
        for row in sample("documents").to_pylist()
    }
    counts_df = queries.token_counts(spark, medium_dir).drop("n_bytes")
    assert to_multiset(counts_df) == Counter(
        (doc_id, count, count > 1024) for doc_id, count in expected_counts.items()
    )


def test_unknown_tokenizer_format_fails_fast(spark, ranks_path):
    with pytest.raises(ValueError, match="tiktoken"):
        count_tokens(documents(spark, []), ranks_path)


@pytest.mark.parametrize("size", [1, 2, 7, 16, 37])
def test_pair_tree_returns_leftmost_minimum_rank(size):
    rng = Random(size)
    leaves = [rng.choice([NO_RANK, 1, 2, 3]) for _ in range(size)]
    tree = PairTree(leaves)
    for _ in range(300):
        assert tree.best() == (min(leaves), leaves.index(min(leaves)))
        position = rng.randrange(size)
        leaves[position] = rng.choice([NO_RANK, NO_RANK, 0, 1, 2, 3])
        tree.update(position, leaves[position])


def test_single_and_batch_merges_break_ties_by_leftmost_pair():
    merger = PairMerger(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"ab": 257, b"aab": 258}
    )
    assert merger.merge_one(b"aaab") == [256, 257]
    strings = [
        bytes(Random(seed).choices(b"ab", k=1 + seed % 15)) for seed in range(300)
    ]
    assert merger.merge_many(pa.array(strings), 16).to_pylist() == list(
        map(merger.merge_one, strings)
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=edge_case_texts
    | st.lists(st.text(st.characters(max_codepoint=0x7FF)), min_size=1, max_size=3)
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_word_encoding_matches_tiktoken(codec, library_ids):
    word = generate_text(Random(1), 10_000).replace(" ", "")
    assert codec.encode(pa.array([word])).to_pylist() == [library_ids(word)]


def test_edge_case_rows_round_trip_with_separate_encode_and_decode(
    spark, ranks_path, library_ids
):
    encoded = encode_texts(
        documents(spark, make_edge_case_rows(), "token_ids", "decoded"), ranks_path
    )
    assert to_multiset(encoded) == Counter(
        (doc_id, tuple(library_ids(text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert to_multiset(decode_ids(encoded, ranks_path)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    )


def test_decode_treats_null_list_as_empty_and_rejects_invalid_ids(codec):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    for ids in ([None], [10**6], [-1]):
        with pytest.raises((ValueError, IndexError)):
            codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_bpe_round_trip_query_digests_match_tiktoken(
    spark, medium_dir, sample, library_ids
):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *digests

    assert to_multiset(queries.bpe_round_trip(spark, medium_dir)) == Counter(
        map(build_expected_row, sample("documents").to_pylist())
    )


@pytest.mark.parametrize(
    "rows", [[], list(enumerate(EDGE_CASE_TEXTS[:2]))], ids=["no rows", "no bytes"]
)
def test_empty_input_produces_no_tokens(spark, ranks_path, rows):
    docs = documents(spark, rows)
    assert to_multiset(
        count_tokens(docs, resolve_tokenizer_path(TOKENIZERS[0]))
    ) == Counter((doc_id, 0, 0) for doc_id, _ in rows)
    assert to_multiset(encode_texts(docs, ranks_path, round_trip=True)) == Counter(
        (doc_id, (), b"") for doc_id, _ in rows
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks_path):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_texts(docs, ranks_path, round_trip=True).first().decoded
        == "a\ufffdb".encode()
    )
