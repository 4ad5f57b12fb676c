"""Corpus preprocessing pipeline: language filter, toxicity filter, near-dedup, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
All stages but the last only filter ``docs``, leaving rows unchanged. See the operators' docstrings for edge cases.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerwright import build_session
from ledgerwright.llm.byte_bpe import encode_texts
from ledgerwright.llm.decontamination import drop_contaminated
from ledgerwright.llm.language_id import filter_by_language, train_language_model
from ledgerwright.llm.order_minhash import drop_near_duplicates
from ledgerwright.llm.queries import (
    MULTILINGUAL_RANKS,
    TOXICITY_THRESHOLD,
    train_toxicity_classifier,
)
from ledgerwright.llm.toxicity import drop_flagged
from ledgerwright.llm.vocabularies import resolve_tokenizer_path
from ledgerwright.sources.extracts import read_raw_table
from ledgerwright.sources.files import remove_managed_folder, write_new_folder
from ledgerwright.sources.workspace import discarding_intermediates, make_unique_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one of the corpus languages."""
    return filter_by_language(
        docs, train_language_model(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    return drop_flagged(
        docs,
        train_toxicity_classifier(docs, read_raw_table(spark, sf_dir, "labels")),
        ["toxic"],
        TOXICITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = encode_texts(
        docs,
        resolve_tokenizer_path(MULTILINGUAL_RANKS),
        ["doc_id", "text"],
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS lossless",
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in shared storage until the next one is written."""
    docs = read_raw_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        stage_path = make_unique_path(spark, name)
        with discarding_intermediates(spark):
            write_new_folder(stage(spark, docs, sf_dir), stage_path)
        if previous_path:
            remove_managed_folder(spark, previous_path)
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
