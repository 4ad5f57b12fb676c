"""Predefined corpus queries. Each takes a SparkSession and a directory containing ``<table>.parquet`` files."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from ledgerwright.llm.byte_bpe import encode_texts
from ledgerwright.llm.decontamination import flag_contaminated
from ledgerwright.llm.embedding_dedup import deduplicate_embeddings
from ledgerwright.llm.language_id import identify_languages, train_language_model
from ledgerwright.llm.order_minhash import find_near_duplicates
from ledgerwright.llm.suffix_tree import train_suffix_tree, score_texts
from ledgerwright.llm.token_counts import count_tokens
from ledgerwright.llm.toxicity import (
    ClassifierChain,
    train_classifier_chain,
    score_categories,
)
from ledgerwright.llm.vocabularies import resolve_tokenizer_path
from ledgerwright.llm.warc import index_pages, read_archives, write_archives
from ledgerwright.sources.extracts import read_raw_table
from ledgerwright.sources.workspace import make_unique_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.5


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test membership in a deterministic fold. A null ``doc_id`` yields null, which excludes the row from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on the two labelled categories of unwanted text: ``junk``, then ``toxic``."""
    return train_classifier_chain(
        docs,
        labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic"),
        ["junk", "toxic"],
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared directory, read them back and return a page index."""
    archives = write_archives(
        read_raw_table(spark, data_dir, "pages"),
        make_unique_path(spark, "warc"),
        datetime.now(UTC),
    )
    return index_pages(read_archives(archives))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its toxic and junk probabilities."""
    docs = read_raw_table(spark, data_dir, "documents")
    scored = score_categories(
        docs, train_toxicity_classifier(docs, read_raw_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        (col("toxic_score") >= TOXICITY_THRESHOLD).alias("toxic"),
        "toxic_score",
        "junk_score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and locate each document's best match."""
    return flag_contaminated(
        read_raw_table(spark, data_dir, "documents"),
        read_raw_table(spark, data_dir, "benchmark"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component and its ``kept`` flag."""
    return deduplicate_embeddings(read_raw_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its ``kept`` flag."""
    return find_near_duplicates(read_raw_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_raw_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on an 80% split, and under its root."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    tree = train_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on a 75% split."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_language_model(
        docs.where(~held_out), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    docs = read_raw_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(MULTILINGUAL_RANKS), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
