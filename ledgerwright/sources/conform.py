"""Validate loaded DataFrames and conform them to their declared schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def quote_identifier(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name that matches ``name`` case-insensitively, or None if there is no match."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> list[str]:
    """Resolve column names case-insensitively. Raises :class:`SchemaError` listing all missing columns."""
    resolved = [(name, find_column(df, name)) for name in names]
    missing = [name for name, column in resolved if column is None]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")
    return [column for _, column in resolved]


def verify_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise :class:`SchemaError` unless every declared column is present with its declared type."""
    actual_types = dict(df.dtypes)
    type_mismatches = [
        f"{field.name} is {actual_types[column]} instead of {field.dataType.simpleString()}"
        for field, column in zip(schema, require_columns(df, schema.names, table_name))
        if actual_types[column] != field.dataType.simpleString()
    ]
    if type_mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(type_mismatches)}")


def rtrim_columns(df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Trim trailing fixed-width padding from all string columns, or from those listed in ``only``.

    Trimming a column prevents predicate pushdown on it. Operators therefore take untrimmed tables,
    filter on single-character codes and numeric columns first, and trim afterwards.
    """
    return df.selectExpr(
        *(
            (
                f"rtrim({quote_identifier(name)}) AS {quote_identifier(name)}"
                if dtype == "string" and (only is None or name in only)
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


def conform_schema(
    df: DataFrame, schema: StructType, table_name: str = "the extract"
) -> DataFrame:
    """Select, cast and right-trim the declared columns in schema order, ignoring name case. No rows are dropped."""
    cast_exprs = [
        f"CAST({quote_identifier(column)} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field, column in zip(schema, require_columns(df, schema.names, table_name))
    ]
    return rtrim_columns(df.selectExpr(*cast_exprs))
