"""End-to-end tests for the corpus pipeline. The corpus is synthetic, including its toxic content."""

from random import Random

import pytest

import corpus_pipeline
from ledgerwright.llm.byte_bpe import decode_ids
from tests.llm.samples import (
    apply_random_edits,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import to_multiset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(**tables):
        for name, schema in SCHEMAS.items():
            df = with_extra_columns(
                table(spark, tables.get(name, []), schema),
                "score",
                "row",
                "token_ids",
                "odd.name",
            )
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_rows(spark, corpus, ranks_path):
    rng = Random(1)
    benchmark_item = generate_text(rng, 30)
    texts = {
        doc_id: generate_text(rng, 120, "de" if doc_id % 2 else "en")
        for doc_id in range(160)
    }
    texts |= {
        doc_id: f"{texts[doc_id]} grumbler, grumbling Grumb!"
        for doc_id in range(120, 160)
    }
    texts |= {
        200: None,
        202: "",
        204: "404 ...",
        300: texts[0],
        302: apply_random_edits(rng, texts[2], 2),
    }
    texts |= {
        400: f"{generate_text(rng, 90)} {apply_random_edits(rng, benchmark_item, 2)}"
    }
    texts |= {500: generate_text(rng, 30_000), None: generate_text(rng, 60)}
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (None, 4) else ["en", "de"][doc_id % 2],
            None,
            None,
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id >= 120)) for doc_id in range(150)]
    corpus_dir = corpus(
        documents=[*rows, rows[6]], labels=labels, benchmark=[(1, benchmark_item)]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids_by_stage = [{200, 202, 204}, set(range(120, 160)), {6, 300, 302}, {400}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes and to_multiset(docs) <= to_multiset(
            input_docs
        )
        assert sorted(
            row[0] for row in (to_multiset(input_docs) - to_multiset(docs)).elements()
        ) == sorted(dropped_ids)

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert to_multiset(
        decode_ids(encoded_df.where("lossless"), ranks_path)
    ) == to_multiset(docs.selectExpr("doc_id", "binary(text)"))


def test_empty_corpus_returns_empty_output_with_expected_columns(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus())
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "token_ids",
        "lossless",
    ]
