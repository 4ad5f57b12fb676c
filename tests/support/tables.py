"""Helpers for writing test tables and comparing Spark results against DuckDB."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ledgerwright.schemas import TABLE_SCHEMAS


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def _to_hashable(value):
    if isinstance(value, float):
        # Add a small offset so that simple fractions do not fall on rounding boundaries.
        return round(value + 3.7e-11, 8)
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(tuple(map(_to_hashable, row.values())) for row in table.to_pylist())


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [(field.name, field.dataType.simpleString()) for field in schema]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _layout(actual) == _layout(
        expected
    ), f"columns differ: {set(_layout(actual)) ^ set(_layout(expected))}"
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus rows {list(unexpected)[:3]}, missing rows {list(missing)[:3]}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
