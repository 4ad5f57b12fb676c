"""Read source tables from a folder that stores each as ``<name>.parquet`` (a file or a directory).

The DataFrames are neither trimmed nor deduplicated. Each operator cleans only the rows and columns
it needs, which preserves predicate pushdown and column pruning.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerwright.concurrency import run_concurrently
from ledgerwright.schemas import TABLE_SCHEMAS
from ledgerwright.sources.conform import require_columns
from ledgerwright.sources.task_sizes import tune_task_sizes


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table in an extract folder."""
    return f"{folder}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with the schema inferred from its files."""
    raw_df = spark.read.parquet(table_path(folder, name))
    if name in TABLE_SCHEMAS:
        tune_task_sizes(raw_df)
    return raw_df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. A missing column raises instead of being filled with nulls."""
    raw_df = read_raw_table(spark, folder, name)
    require_columns(raw_df, TABLE_SCHEMAS[name].names, name)
    return raw_df.to(TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several source tables concurrently, since each needs a file listing and a Parquet footer read."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


@dataclass(frozen=True)
class Ledger:
    """Audit input tables: invoice lines and headers, the unit master and the account rules."""

    lines: DataFrame
    headers: DataFrame
    units: DataFrame
    rules: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            *read_tables(
                spark,
                folder,
                "invoice_lines",
                "invoice_headers",
                "units",
                "account_rules",
            )
        )


@dataclass(frozen=True)
class Routing:
    """Issue owner lookups: routes by branch or salesperson, and overrides for salespeople routed by their own code."""

    routes: DataFrame
    overrides: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*read_tables(spark, folder, "routes", "route_overrides"))


@dataclass(frozen=True)
class Journals:
    """CDC records (inserts, updates and deletes) for lines and headers since the ledger was extracted."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*read_tables(spark, folder, "line_changes", "header_changes"))
