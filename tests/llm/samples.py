"""Data and helpers for the corpus tests. All texts are synthetic, including the corrupted and toxic ones."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th he in er an re on at ing ly wh ou st ed".split(),
    "de": "sch ein ung ber keit ach zu ver ü ö ß pf tz ge".split(),
    "ru": "пр ост ени ка ов ть ны ск ро ще ий жу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "12 345 ?!",
    "word",
    "it's  they're\n\n we'll   I'd \n",
    "a\u00a0 b\u2003 \u2003c\u3000  d\x85\n\ne\x1c \x1f f\u2581 \u2581g\u180e \ufeff h",
    "naïve café ŞİŞ 東京タワー 🙂🙂 e\u0301 \x00 zero",
    "before <|endoftext|> after<|endoftext|>\n</s> <s> <unk>",
    "a" * 3001,
    " " * 700 + "x" + "\n" * 300,
]


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        position, num_deleted, num_inserted = rng.randrange(len(words)), *rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [
            f"new{rng.randrange(10**9)}"
        ] * num_inserted
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' own columns."""
    return with_extra_columns(
        table(spark, rows, "doc_id long, text string"), *conflicting_columns
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts and a very long text, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 40_000)]))
    return [*rows, rows[5], (None, "without an id")]


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(query))
